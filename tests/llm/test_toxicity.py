"""Tests for toxicity features, training and scoring. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import toxicity
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.toxicity import train_toxicity_model
from oddsmith.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_text_features
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_random_words,
    with_conflicting_columns,
)

INSULTS = ["grumblik", "grumblot", "grumblaz", "snarkel", "idiot"]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def text(rng, is_toxic, n_words=100):
    words = generate_random_words(rng, n_words, vocabulary=300) + rng.choices(
        INSULTS, k=is_toxic * (2 + n_words // 50)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    texts = {n: text(rng, n % 5 == 0, rng.randrange(300)) for n in range(400)} | {
        400: None
    }
    valid_labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 0),
        (5, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    return with_conflicting_columns(documents(spark, texts)), labels(
        spark, valid_labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["idiot", "grum*"]), np.array([1.0, 0.5]))
    texts = [
        "You are an 1d10t! REALLY, Bob is grumpy today now",
        "idiot",
        "you",
        " ",
        "i.d.i.o.t",
    ]
    rows = [
        dict(zip(FEATURE_NAMES, row))
        for row in extract_text_features(pa.array(texts), lexicon)
    ]
    assert rows[0] == pytest.approx(
        {
            "log_words": np.log(11),
            "strongest_term": 1,
            "weighted_density": 0.125,
            "density_over_0.3": 0.2,
            "variety_over_0.3": 2 / 11**0.5,
            "density_over_0.45": 0.2,
            "variety_over_0.45": 2 / 11**0.5,
            "density_over_0.6": 0.1,
            "variety_over_0.6": 1 / 11**0.5,
            "second_person_rate": 0.1,
            "second_person_proximity": 0.1,
            "capitalised_rate": 0.2,
            "shouted_rate": 0.1,
            "punctuation_rate": 2 / 49,
            "exclamation_rate": 1 / 49,
            "obfuscation_rate": 0.1,
            "obfuscated_term_rate": 0.1,
        }
    )
    assert rows[1]["second_person_proximity"] == 0
    assert not any(rows[3].values())
    assert rows[4]["obfuscated_term_rate"] == 1


def test_classifies_new_texts_including_unseen_and_obfuscated_terms(spark, model):
    rng = random.Random(1)
    texts = {n: text(rng, n % 2) for n in range(60)}
    texts[61] = text(rng, False) + " grumblux grumblix grumblew grumblay"
    texts[63] = text(rng, False) + " 1d10t sn@rkel IDIOOOT s.n.a.r.k.e.l"
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "score")
    assert {n for n, (score,) in scores.items() if score >= 0.7} == {
        n for n in texts if n % 2
    }


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    long_text = text(rng, False, 100_000)
    toxic_suffix = " ".join(INSULTS * 600)
    rows = [(1, None), (2, ""), (3, long_text), (4, f"{long_text} {toxic_suffix}")]
    rows += [(None, "w1"), (5, "w2"), (5, "w2")]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = model.score(docs).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    filtered_df = model.remove(docs, 0.7)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        1,
        2,
        3,
        5,
        5,
    ]
    assert model.score(documents(spark, {})).collect() == []


def test_lexicon_matches_reference_counts_and_raises_instead_of_truncating(
    spark, monkeypatch
):
    rng = random.Random(3)
    words = [first + second for first in "abcdefgh" for second in "klmnop"]
    rows = [
        (set(rng.choices(words[8 * (n % 4 > 0) :], k=9)), int(n % 4 == 0))
        for n in range(200)
    ]
    records = [
        (" ".join(doc_words), label, n % 10)
        for n, (doc_words, label) in enumerate(rows)
    ]
    sample_df = create_local_df(spark, records, "text string, label int, fold bigint")
    strengths = {
        word: sum(label for doc_words, label in rows if word in doc_words)
        / (sum(word in doc_words for doc_words, _ in rows) + 4)
        for word in words
    }
    with ScratchDir(spark) as scratch:
        monkeypatch.setattr(toxicity, "MAX_TERMS", 30)
        lexicon, _ = toxicity._learn_lexicons(sample_df, scratch)
        monkeypatch.setattr(toxicity, "MAX_TERMS", 7)
        with pytest.raises(ValueError, match="Over 7 terms"):
            toxicity._learn_lexicons(sample_df, scratch)
    learned = {
        t: s for t, s in zip(lexicon.terms.tolist(), lexicon.strengths) if t in words
    }
    assert learned == {
        word: strength for word, strength in strengths.items() if strength >= 0.3
    }


def test_model_is_independent_of_partitioning(training, model):
    docs, labels_df = training
    retrained = train_toxicity_model(docs.repartition(7), labels_df.repartition(2))
    assert collect_by_doc_id(retrained.score(docs), "score") == collect_by_doc_id(
        model.score(docs), "score"
    )


@pytest.mark.parametrize("known, rate", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_without_both_classes(spark, known, rate):
    docs = documents(spark, {1: "one text", 2: None})
    model = train_toxicity_model(docs, labels(spark, known))
    assert collect_by_doc_id(model.score(docs), "score") == {1: (rate,), 2: (rate,)}


def test_training_succeeds_without_repeated_terms(spark):
    docs = documents(spark, {n: str(n) for n in range(20)})
    model = train_toxicity_model(
        docs, labels(spark, [(n, n % 2) for n in range(20)]), trees=2
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
