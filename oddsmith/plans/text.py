"""Text processing jobs for fetched posts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import text_learning
from oddsmith.operators.sizes import repartition_for_parsing
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.text import keywords, stars
from oddsmith.text.cleaning import MAX_SCORING_LENGTH, clean_text
from oddsmith.text.sentiment import NEUTRAL_SCORES, with_sentiment
from oddsmith.text.star_model import StarRatingModel

_STAR_COLUMNS = ("hit_id", "bert_score", "bert_label")


def clean_post_text(
    spark: SparkSession, data_dir: str, max_length: int | None = MAX_SCORING_LENGTH
) -> DataFrame:
    """Clean titles and bodies of HTML entities, URLs, mentions and special characters."""
    clean_columns = {
        f"clean_{column}": clean_text(column, max_length)
        for column in ("title", "selftext")
    }
    posts_df = repartition_for_parsing(Tables(spark, data_dir)["posts"], "hit_id")
    return posts_df.withColumns(clean_columns).select("hit_id", *clean_columns)


def lemmatize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the full text of each post, dropping stop words and short tokens."""
    tables = Tables(spark, data_dir)
    return keywords.lemmatize(tables["posts"], tables["lexicon"])


def post_keywords(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the most frequent nouns and proper nouns in each post."""
    tables = Tables(spark, data_dir)
    return keywords.post_keywords(tables["posts"], tables["lexicon"], top_n)


def market_keywords(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the most frequent nouns and proper nouns across each market's posts."""
    tables = Tables(spark, data_dir)
    return keywords.market_keywords(tables["posts"], tables["lexicon"], top_n)


def lexicon_sentiment(
    spark: SparkSession, data_dir: str, max_length: int | None = MAX_SCORING_LENGTH
) -> DataFrame:
    """Score the sentiment of post bodies with the lexicon, handling negation and intensifiers."""
    tables = Tables(spark, data_dir)
    scored_df = with_sentiment(
        tables["posts"], tables["lexicon"], "selftext", max_length=max_length
    )
    return scored_df.select("hit_id", *NEUTRAL_SCORES)


def star_rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's five star-rating logits into an expected score and a star label."""
    return stars.with_star_scores(Tables(spark, data_dir)["posts"]).select(
        *_STAR_COLUMNS
    )


def text_model_inference(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], stars.TextModel] | None = None,
    batch_size: int = stars.DEFAULT_BATCH_SIZE,
    max_length: int | None = MAX_SCORING_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all titles with a five-class text model, which defaults to a lexicon-based one.

    ``model_dir`` is the path of a model saved by ``train_text_model`` under ``models/star_model``.
    """
    load_model = StarRatingModel.load(model_dir).loader() if model_dir else load_model
    tables = Tables(spark, data_dir)
    posts_df = repartition_for_parsing(tables["posts"], "hit_id")
    lexicon_df = tables["lexicon"]
    if load_model:
        scored_df = stars.with_model_scores(
            posts_df, "title", load_model, batch_size, max_length
        )
    else:
        scored_df = stars.with_lexicon_model_scores(
            posts_df, lexicon_df, "title", batch_size, max_length
        )
    return scored_df.select(*_STAR_COLUMNS)


def train_text_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = stars.DEFAULT_BATCH_SIZE,
    max_length: int | None = MAX_SCORING_LENGTH,
) -> DataFrame:
    """Train a star-rating model on rated posts, evaluate on a holdout set and score all posts."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return text_learning.rate_posts(tables, workspace, batch_size, max_length)


def tag_post_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out: bool = True,
) -> DataFrame:
    """Tag each word in each post with a part of speech learned from spelling and context."""
    return text_learning.tag_posts(
        Tables(spark, data_dir), Workspace(spark, output_dir), hold_out
    )


def learn_base_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out: bool = True,
) -> DataFrame:
    """Learn lemmatization rules from the lexicon and assign a lemma to every word in the corpus."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return text_learning.learn_base_forms(tables, workspace, hold_out)
