"""Test the text queries against a pure Python reference implementation."""

import html
import math
import re
import string
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from oddsmith.plans import ingestion, streams, text
from oddsmith.sources.tables import Tables
from oddsmith.text.cleaning import clean_text
from oddsmith.text.sentiment import with_sentiment
from oddsmith.text.stars import with_lexicon_model_scores
from tests.awkward import LEXICON
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    read_table,
    collect_dicts,
    table,
    write_tables,
)

ALLOWED_CHARS = set(string.ascii_letters + string.digits + ".,!?'-")


def reference_clean_text(raw_text, length=512):
    decoded = html.unescape(raw_text or "")
    for pattern in (r"(http://|https://|www\.)\S+", r"@\w+", r"#(?=\w)"):
        decoded = re.sub(pattern, "", decoded)
    return " ".join("".join(c if c in ALLOWED_CHARS else " " for c in decoded).split())[
        :length
    ]


def reference_tokenize(cleaned_text):
    return re.findall("[a-z0-9']+", cleaned_text.lower())


def instant(seconds):
    return (
        datetime.fromtimestamp(seconds, UTC)
        if seconds and abs(seconds) < 1e11
        else None
    )


def get_latest_posts(posts, *keys):
    sorted_posts = sorted(posts, key=lambda post: (post["fetched_at"], post["hit_id"]))
    return {tuple(post[key] for key in keys): post for post in sorted_posts}.values()


class ReferenceTextAnalyser:
    """Compute expected lemmas, noun counts and sentiment for the posts in a data directory."""

    def __init__(self, folder):
        self.posts = read_table(folder, "posts")
        self.entries = {entry["word"]: entry for entry in read_table(folder, "lexicon")}

    def field(self, word, name):
        return self.entries.get(word, {}).get(name)

    def valence(self, word):
        value = self.field(word, "valence") or 0.0
        return value if math.isfinite(value) else 0.0

    def base_words(self, post, class_filter):
        full_text = f"{reference_clean_text(post['title'], None)} {reference_clean_text(post['selftext'], None)}"
        return [
            self.field(word, "lemma") or word
            for word in reference_tokenize(full_text)
            if len(word) > 2 and class_filter(self.field(word, "word_class"))
        ]

    def nouns(self, post):
        return Counter(
            self.base_words(post, lambda word_class: word_class in ("noun", "name"))
        )

    def sentiment(self, raw_text):
        words = reference_tokenize(reference_clean_text(raw_text))
        valences = []
        for index, word in enumerate(words):
            prev_classes = [
                self.field(w, "word_class") for w in words[max(0, index - 3) : index]
            ]
            value = self.valence(word)
            if value and prev_classes[-1:] == ["booster"]:
                value += math.copysign(0.293, value)
            valences.append(value * -0.74 if "negation" in prev_classes else value)
        totals = {
            "vader_neg": sum(1 - value for value in valences if value < 0),
            "vader_neu": valences.count(0) if valences else 1,
            "vader_pos": sum(1 + value for value in valences if value > 0),
        }
        proportions = {
            name: total / sum(totals.values()) for name, total in totals.items()
        }
        return proportions | {
            "vader_compound": sum(valences) / math.sqrt(sum(valences) ** 2 + 15)
        }


@pytest.fixture
def reader(any_dir):
    return ReferenceTextAnalyser(any_dir)


def test_clean_text_applies_rules_in_order(spark):
    # The URLs and handles are synthetic.
    cases = {
        None: "",
        "a &amp;amp; b&excl;": "a amp b!",
        "&#64;hidden @émile_2 stays": "stays",
        "see https://x.test/a?b=1 now or xwww.y.test": "see now or x",
        "HTTP://loud www. http://": "HTTP loud www. http",
        "a#tag ## #": "atag",
        "café 🙂 it's": "caf it's",
        "x" * 511 + " y": "x" * 511 + " ",
    }
    posts_df = table(spark, "posts", [{"title": title} for title in cases])
    actual = collect_by_key(
        posts_df.select("title", clean_text("title").alias("plain")), "title"
    )
    assert {title: row["plain"] for title, row in actual.items()} == cases


def test_boosters_apply_to_next_token_and_negations_to_next_three(spark):
    valence_sums = {
        "very good": 1.9 + 0.293,
        "very bad": -1.9 - 0.293,
        "very much good": 1.9,
        "not not very good": (1.9 + 0.293) * -0.74,
        "not a b good": 1.9 * -0.74,
        "not a b c good": 1.9,
        "GOOD!!! bad": 0.0,
    }
    posts_df = table(
        spark,
        "posts",
        [{"hit_id": n, "title": title} for n, title in enumerate(valence_sums)],
    )
    actual = collect_by_key(
        with_sentiment(posts_df, table(spark, "lexicon", LEXICON), "title"), "title"
    )
    for title, total in valence_sums.items():
        assert actual[title]["vader_compound"] == pytest.approx(
            total / math.sqrt(total**2 + 15)
        )


def test_clean_post_text(spark, any_dir, reader):
    expected = [
        {"hit_id": post["hit_id"]}
        | {
            f"clean_{name}": reference_clean_text(post[name])
            for name in ("title", "selftext")
        }
        for post in reader.posts
    ]
    assert_same_rows(collect_dicts(text.clean_post_text(spark, any_dir)), expected)


def test_lemmatize_posts_uses_untruncated_text(spark, any_dir, reader):
    expected = []
    for post in reader.posts:
        lemmas = reader.base_words(post, lambda word_class: word_class != "stop")
        expected.append(
            {
                "hit_id": post["hit_id"],
                "lemmas": " ".join(lemmas),
                "n_tokens": len(lemmas),
            }
        )
    assert_same_rows(collect_dicts(text.lemmatize_posts(spark, any_dir)), expected)


def test_post_keywords(spark, any_dir, reader):
    expected = [
        {
            "hit_id": post["hit_id"],
            "keyword_rank": rank,
            "keyword": word,
            "occurrences": count,
        }
        for post in reader.posts
        for rank, (word, count) in enumerate(reader.nouns(post).most_common(5), start=1)
    ]
    assert_same_rows(collect_dicts(text.post_keywords(spark, any_dir)), expected)


def test_market_keywords(spark, any_dir, reader):
    counts_by_market, expected = {}, []
    for post in get_latest_posts(reader.posts, "market_id", "post_id"):
        counts_by_market.setdefault(post["market_id"], []).append(reader.nouns(post))
    for market_id, counts in counts_by_market.items():
        top_keywords = sorted(
            sum(counts, Counter()).items(), key=lambda item: (-item[1], item[0])
        )[:5]
        expected += [
            {
                "market_id": market_id,
                "keyword_rank": rank,
                "keyword": word,
                "occurrences": total,
            }
            | {"n_posts": sum(word in nouns for nouns in counts)}
            for rank, (word, total) in enumerate(top_keywords, start=1)
        ]
    assert_same_rows(collect_dicts(text.market_keywords(spark, any_dir)), expected)


def test_lexicon_sentiment(spark, any_dir, reader):
    expected = [
        {"hit_id": p["hit_id"]} | reader.sentiment(p["selftext"]) for p in reader.posts
    ]
    assert_same_rows(collect_dicts(text.lexicon_sentiment(spark, any_dir)), expected)


def test_ingested_posts_are_normalised_and_scored(spark, any_dir, reader):
    passthrough_columns = (
        "hit_id",
        "market_id",
        "post_id",
        "subreddit",
        "score",
        "title",
    )
    expected = [
        {name: post[name] for name in passthrough_columns}
        | {
            "run_date": post["fetched_at"].date(),
            "created_at": instant(post["created_utc"]),
        }
        | {"author": post["author"] or "[deleted]", "selftext": post["selftext"] or ""}
        | reader.sentiment(post["title"])
        for post in reader.posts
    ]
    assert_same_rows(
        collect_dicts(ingestion.ingest_sentiment(spark, any_dir)), expected
    )


def test_ingest_comments_uses_latest_fetched_thread(spark, any_dir, reader):
    expected = []
    for post in get_latest_posts(
        [post for post in reader.posts if post["comments"] is not None], "post_id"
    ):
        for position, comment in enumerate(post["comments"], start=1):
            get_field = (comment or {}).get
            expected.append(
                {name: get_field(name) for name in ("comment_id", "body", "score")}
                | {
                    "post_id": post["post_id"],
                    "created_at": instant(get_field("created_utc")),
                }
                | {"position": position, "author": get_field("author") or "[deleted]"}
            )
    assert_same_rows(collect_dicts(ingestion.ingest_comments(spark, any_dir)), expected)


def test_stream_post_scoring_keeps_latest_record_with_valid_timestamp(
    spark, any_dir, reader
):
    star_scores = collect_by_key(text.star_rating_scores(spark, any_dir), "hit_id")
    timestamped_posts = [post for post in reader.posts if instant(post["created_utc"])]
    expected = [
        {
            "market_id": post["market_id"],
            "text_id": post["post_id"],
            "source": "reddit",
            "ts": instant(post["created_utc"]),
            "vader_compound": reader.sentiment(post["title"])["vader_compound"],
            "bert_score": star_scores[post["hit_id"]]["bert_score"],
            "score": post["score"],
        }
        for post in get_latest_posts(timestamped_posts, "market_id", "post_id")
    ]
    assert_same_rows(
        collect_dicts(streams.stream_post_scoring(spark, any_dir)), expected
    )


def test_lexicon_model_batch_inference(spark, any_dir, reader):
    expected = []
    for post in reader.posts:
        total = sum(
            map(reader.valence, reference_tokenize(reference_clean_text(post["title"])))
        )
        weights = {
            k: math.exp(-((k - 3 - 2 * math.tanh(total / 4)) ** 2)) for k in range(1, 6)
        }
        score = (
            sum(k * weight for k, weight in weights.items()) / sum(weights.values()) / 5
        )
        label = max(weights, key=weights.get)
        expected.append(
            {"hit_id": post["hit_id"], "bert_score": score, "bert_label": label}
        )
    for batch_size in (64, 7):
        scored_df = text.text_model_inference(spark, any_dir, batch_size=batch_size)
        assert_same_rows(collect_dicts(scored_df), expected)
    tables = Tables(spark, any_dir)
    with pytest.raises(ValueError, match="too many to ship"):
        with_lexicon_model_scores(
            tables["posts"], tables["lexicon"], "title", max_model_words=2
        )


def _write_posts_with_titles(spark, folder, titles):
    defaults = {"market_id": "m", "created_utc": 1.0, "fetched_at": at()}
    posts = [
        defaults | {"hit_id": n, "post_id": str(n), "title": t}
        for n, t in enumerate(titles)
    ]
    return write_tables(
        spark, folder, posts=posts, lexicon=[{"word": "good", "valence": 1.0}]
    )


def test_oversized_html_character_references_do_not_fail_jobs(spark, tmp_path):
    # The adversarial titles are synthetic.
    titles = [
        f"good &#{'9' * 5000};",
        f"&#{'0' * 5000}103;ood",
        f"good &#x{'f' * 5000}",
    ]
    folder = _write_posts_with_titles(spark, tmp_path, titles)
    cleaned_rows = collect_dicts(text.clean_post_text(spark, folder))
    assert [row["clean_title"] for row in cleaned_rows] == ["good"] * 3
    for query in (ingestion.ingest_sentiment, streams.stream_post_scoring):
        assert [
            row["vader_compound"] for row in collect_dicts(query(spark, folder))
        ] == [0.25] * 3


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (ingestion.ingest_sentiment, "vader_compound"),
        (streams.stream_post_scoring, "vader_compound"),
        (text.text_model_inference, "bert_score"),
    ],
)
def test_max_length_none_disables_truncation(spark, tmp_path, query, column):
    folder = _write_posts_with_titles(spark, tmp_path, ["filler " * 100 + "good"])
    truncated_score, full_score = (
        collect_dicts(query(spark, folder, max_length=n))[0][column]
        for n in (512, None)
    )
    assert full_score > truncated_score


def test_custom_model_receives_configured_batch_size(spark, awkward_dir):
    def load_model():
        return lambda texts: [
            [float(star == len(texts)) for star in range(1, 6)]
        ] * len(texts)

    scored_rows = collect_dicts(
        text.text_model_inference(spark, awkward_dir, load_model, batch_size=4)
    )
    assert Counter(row["bert_label"] for row in scored_rows) == {4: 88, 2: 2}


def test_rejects_model_with_wrong_output_shape(spark, awkward_dir):
    with pytest.raises(PythonException, match="five logits"):
        text.text_model_inference(
            spark, awkward_dir, lambda: lambda _: [[1.0]]
        ).collect()
