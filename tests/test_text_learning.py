"""Test the star rating model, part-of-speech tagger and lemmatiser. Inline corpora are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from oddsmith.operators.frames import create_local_df
from oddsmith.plans import text
from oddsmith.sources.workspace import Workspace
from oddsmith.text.base_forms import Lemmatiser
from oddsmith.text.markov import HiddenMarkovModel, normalise
from oddsmith.text.star_model import StarRatingModel, hash_ngrams
from oddsmith.text.tagging import Tagger, train_tagger
from tests.support import (
    collect_by_key,
    collect_single_row,
    read_table,
    collect_dicts,
    write_tables,
)


def is_held_out(word):
    return zlib.crc32(word.encode()) % 5 == 0


def test_hashed_features_have_unit_norm_and_bigrams_do_not_span_texts():
    row_indices, _, values = hash_ngrams(pa.array(["a B, a", "", "?!", "c"]), 2**20)
    assert row_indices.tolist() == [0, 0, 0, 0, 3]
    assert np.bincount(row_indices, values**2) == pytest.approx([1, 0, 0, 1])


def test_star_model_learns_words_and_word_order_from_train_split_only(spark, tmp_path):
    rng, posts = random.Random(1), []
    stars_by_phrase = {"fine not poor": 5, "poor not fine": 1, "so so": 3}
    for post_id in range(400):
        phrase = rng.choice(list(stars_by_phrase))
        stars = (
            stars_by_phrase[phrase]
            if not is_held_out(str(post_id)) or post_id % 4
            else 2
        )
        logits = [float(star == stars) for star in range(1, 6)]
        filler = " ".join(rng.choices("abcdefgh", k=3))
        posts.append({"title": filler, "selftext": phrase, "star_logits": logits})
    posts += [{"title": "Fine not poor"}, {"title": "FINE NOT POOR"}, {}]
    posts = [post | {"hit_id": n, "post_id": str(n)} for n, post in enumerate(posts)]
    input_dir = write_tables(spark, tmp_path / "in", posts=posts)
    output_dir = tmp_path / "out"
    actual = collect_by_key(
        text.train_text_model(spark, input_dir, output_dir, batch_size=7), "hit_id"
    )

    assert all(
        (row["split"] == "test") == is_held_out(str(n)) for n, row in actual.items()
    )
    assert all(
        actual[n]["bert_label"] == stars_by_phrase[posts[n]["selftext"]]
        for n in range(400)
    )
    assert max(actual[n]["probabilities"][1] for n in range(400)) < 0.1
    for row in actual.values():
        assert min(row["probabilities"]) > 0 and sum(
            row["probabilities"]
        ) == pytest.approx(1)
        assert row["bert_score"] == pytest.approx(
            np.dot(row["probabilities"], range(1, 6)) / 5
        )
    assert actual[400]["probabilities"] == actual[401]["probabilities"]
    report = collect_single_row(
        Workspace(spark, output_dir).read_report("star_model_accuracy")
    )
    assert report["accuracy"] > report["baseline_accuracy"] + 0.3

    model_dir = f"{output_dir}/models/star_model"
    assert StarRatingModel.load(model_dir)([]).shape == (0, 5)
    title_scores = collect_by_key(
        text.text_model_inference(spark, input_dir, model_dir=model_dir), "hit_id"
    )
    assert title_scores[400]["bert_score"] == actual[400]["bert_score"]


def test_star_model_generalises_to_held_out_posts(spark, data_root):
    rated_pdf = text.train_text_model(spark, f"{data_root}/sf0.1").dropna().toPandas()
    train = rated_pdf[rated_pdf.split == "train"]
    test = rated_pdf[rated_pdf.split == "test"]
    assert len(test) > 1000 and test.bert_score.corr(test.given_score) > 0.15
    label_probs = [
        probs[label - 1] for probs, label in zip(test.probabilities, test.given_label)
    ]
    prior_probs = test.given_label.map(train.given_label.value_counts(normalize=True))
    assert np.log(label_probs).mean() > np.log(prior_probs).mean()


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_paths_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_states = 3
    n_symbols = 9
    emission = np.vstack(
        [np.eye(n_states), rng.random((n_symbols - n_states, n_states))]
    )
    start, *transition = normalise(rng.random((n_states + 1, n_states)) ** 3)
    model = HiddenMarkovModel(start, np.array(transition), normalise(emission, axis=0))
    sequences = [rng.integers(n_symbols, size=rng.integers(1, 7)) for _ in range(25)]

    counts = [np.zeros_like(table) for table in model]
    log_likelihood = 0
    best_states = []
    for symbols in sequences:
        paths = np.array(list(product(range(n_states), repeat=len(symbols))))
        state_pairs = (paths[:, :-1], paths[:, 1:])
        path_probs = model.start[paths[:, 0]] * model.transition[state_pairs].prod(
            axis=1
        )
        path_probs *= model.emission[symbols, paths].prod(axis=1)
        best_states = [*best_states, *paths[path_probs.argmax()]]
        log_likelihood = log_likelihood + np.log(path_probs.sum())
        for table, indices in zip(
            counts, (paths[:, :1], state_pairs, (symbols, paths))
        ):
            np.add.at(table, indices, normalise(path_probs)[:, None])

    flat_inputs = np.concatenate(sequences), np.concatenate(
        [np.arange(len(seq)) == 0 for seq in sequences]
    )
    assert model.likeliest_states(*flat_inputs).tolist() == best_states
    for actual, expected in zip(
        model.expected_counts(*flat_inputs), [*counts, [log_likelihood]], strict=True
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_tagger_disambiguates_homographs_by_context(spark, tmp_path):
    rng = random.Random(2)
    nouns, verbs = ([f"{prefix}{n}ork" for n in range(10, 30)] for prefix in "nv")
    known_words = [("the", "article"), ("we", "pronoun")]
    known_words += [*product(nouns, ["noun"]), *product(verbs, ["verb"])]
    sentences = [
        ["we", rng.choice(verbs), "the", rng.choice([*nouns, "zork"])]
        for _ in range(80)
    ]
    texts_df = create_local_df(
        spark, zip([*sentences, [], None, ["odd"] * 3000]), "words array<string>"
    )
    lexicon_df = create_local_df(spark, known_words, "word string, word_class string")
    train_tagger(texts_df.where("size(words) < 9 OR words IS NULL"), lexicon_df).save(
        str(tmp_path)
    )
    tagger = Tagger.load(str(tmp_path))
    assert tagger.log_likelihoods[-1] > tagger.log_likelihoods[0]

    unseen_df = create_local_df(
        spark, [(["we", "blork", "the", "blork"],)], "words array<string>"
    )
    unseen_row, *_, empty_row, null_row, long_row = (
        unseen_df.union(texts_df).select(tagger.classes_of("words")).collect()
    )
    assert unseen_row[0] == ["pronoun", "verb", "article", "noun"]
    assert (empty_row[0], null_row[0], len(long_row[0])) == ([], [], 3000)
    with pytest.raises(ValueError, match="known words"):
        train_tagger(texts_df, lexicon_df, max_words=5)


def test_tag_post_words_on_sample_data(spark, data_dir, tmp_path):
    tags = collect_dicts(text.tag_post_words(spark, data_dir, tmp_path))
    class_by_word = {
        row["word"]: row["word_class"] for row in read_table(data_dir, "lexicon")
    }
    counts_by_suffix = defaultdict(Counter)
    correct_by_word = defaultdict(list)
    for word, word_class in class_by_word.items():
        counts_by_suffix[word[-2:]].update(
            [word_class] if word_class and not is_held_out(word) else []
        )
    for row in tags:
        true_class = class_by_word.get(row["token"])
        origin = "held_out" if is_held_out(row["token"]) else "known"
        assert (
            row["origin"] == (origin if true_class else "unknown") and row["word_class"]
        )
        assert row["origin"] != "known" or row["word_class"] == true_class
        if row["origin"] == "held_out":
            correct_by_word[row["token"]].append(row["word_class"] == true_class)
    suffix_baseline_correct = [
        class_by_word[word] in dict(counts_by_suffix[word[-2:]].most_common(1))
        for word in correct_by_word
    ]

    workspace = Workspace(spark, tmp_path)
    report = collect_single_row(workspace.read_report("tagger_accuracy"))
    assert report["accuracy"] == pytest.approx(
        np.mean(list(map(np.mean, correct_by_word.values())))
    )
    assert report["accuracy"] > max(
        np.mean(suffix_baseline_correct) - 0.04, report["baseline_accuracy"] + 0.2
    )
    keywords = collect_dicts(workspace.read_report("tagged_keywords"))
    assert {row["keyword_rank"] for row in keywords} == {1, 2, 3, 4, 5}
    assert {row["keyword"] for row in keywords} - class_by_word.keys()


@pytest.mark.parametrize("query", [text.tag_post_words, text.learn_base_forms])
def test_held_out_entries_do_not_leak_into_training(spark, small_dir, tmp_path, query):
    def corrupt_if_held_out(entry):
        wrong_labels = {
            name: entry[name] and "wrong" for name in ("lemma", "word_class")
        }
        return entry | wrong_labels if is_held_out(entry["word"]) else entry

    lexicon = list(map(corrupt_if_held_out, read_table(small_dir, "lexicon")))
    corrupted_dir = write_tables(
        spark, tmp_path, lexicon=lexicon, posts=read_table(small_dir, "posts")
    )
    assert sorted(query(spark, corrupted_dir).collect()) == sorted(
        query(spark, small_dir).collect()
    )


def test_lemmatiser_prefers_longest_suffix_and_learns_no_rules_from_irregular_words(
    spark, as_if_large
):
    pairs = "cats cat, dogs dog, hats hat, bees bee, pens pen, cities city, ladies lady, mice mouse"
    pairs += ", glass glass, chess chess, tree tree, cat cat, pen pen, dog dog, hat hat, city city"
    lexicon_df = create_local_df(
        spark, map(str.split, pairs.split(",")), "word string, lemma string"
    )
    lemmatiser = Lemmatiser.learn(lexicon_df)
    expected = {
        "frogs": "frog",
        "ponies": "pony",
        "moss": "moss",
        "dice": "dice",
        "mice": "mouse",
    }
    expected |= {"s": "s", "": "", "é" * 5000 + "s": "é" * 5000}
    tokens_df = create_local_df(
        spark, [(word,) for word in [*expected] * 2], "word string"
    )
    assert sorted(lemmatiser.with_lemmas(tokens_df).collect()) == sorted(
        [*expected.items()] * 2
    )
    rules = {row.ending: (row.cut, row.added) for row in lemmatiser.rules.collect()}
    assert rules["s"] == (1, "") and rules["ies"] == (3, "y") and "ts" not in rules


def test_learn_base_forms_on_sample_data(spark, small_dir, tmp_path):
    actual = collect_by_key(text.learn_base_forms(spark, small_dir, tmp_path), "word")
    lemma_by_word = {
        row["word"]: row["lemma"] for row in read_table(small_dir, "lexicon")
    }
    tokens = collect_dicts(text.tag_post_words(spark, small_dir, hold_out=False))
    expected_counts = dict.fromkeys(lemma_by_word, 0) | Counter(
        row["token"] for row in tokens
    )
    assert {word: row["occurrences"] for word, row in actual.items()} == expected_counts
    assert all(
        row["lemma"] == lemma_by_word[w]
        for w, row in actual.items()
        if row["origin"] == "known"
    )
    report = collect_single_row(
        Workspace(spark, tmp_path).read_report("lemmatiser_accuracy")
    )
    assert report["n_words"] == sum(
        is_held_out(word) for word in lemma_by_word if lemma_by_word[word]
    )
    assert report["accuracy"] > 0.95 > 0.6 > report["baseline_accuracy"]
