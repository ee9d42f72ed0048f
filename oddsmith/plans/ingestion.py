"""Ingestion jobs that parse raw API responses into typed rows in the data lake.

``run_date`` limits a job to the data fetched on that date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmith.ingestion import forum, listings, searches
from oddsmith.jobs.landing import RawIngestor
from oddsmith.plans.arguments import parse_run_dates
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.text.cleaning import MAX_SCORING_LENGTH


def _create_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_date: date | None
) -> RawIngestor:
    return RawIngestor(
        Tables(spark, data_dir), Workspace(spark, output_dir), parse_run_dates(run_date)
    )


def ingest_markets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Validate each day's open-market listing and write those that pass to the lake."""
    return _create_landing(spark, data_dir, output_dir, run_date).valid_markets()


def ingest_resolved_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract ground-truth labels from closed-market listings."""
    ingestor = _create_landing(spark, data_dir, output_dir, None)
    ingestor.unreadable("closed_markets")
    return listings.get_resolved_markets(ingestor.fetched())


def ingest_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse raw price points and write them to the lake, sorted by timestamp within each token."""
    return (
        _create_landing(spark, data_dir, output_dir, run_date)
        .prices()
        .drop("fetched_at", "position")
    )


def ingest_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse raw trades into typed rows and write them to the lake."""
    trades_df = _create_landing(spark, data_dir, output_dir, run_date).trades()
    return trades_df.drop("run_date", "fetched_at", "position")


def ingest_order_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write order books with their price levels to the lake; return best bid, ask and spread."""
    return (
        _create_landing(spark, data_dir, output_dir, run_date)
        .books()
        .drop("bids", "asks", "run_date")
    )


def ingest_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    max_length: int | None = MAX_SCORING_LENGTH,
) -> DataFrame:
    """Normalise forum posts, score title sentiment and write the posts and scores to the lake."""
    posts_df = _create_landing(spark, data_dir, output_dir, run_date).sentiment(
        max_length=max_length
    )
    return posts_df.select(
        *(
            "hit_id",
            "run_date",
            "market_id",
            "post_id",
            "subreddit",
            "author",
            "created_at",
        ),
        *(
            "score",
            "title",
            "selftext",
            "vader_neg",
            "vader_neu",
            "vader_pos",
            "vader_compound",
        ),
    )


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each post's latest comment thread into rows."""
    return forum.comments(Tables(spark, data_dir)["posts"])


def ingest_search_interest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Unpivot raw search interest batches to one row per keyword and date and write to the lake."""
    return (
        _create_landing(spark, data_dir, output_dir, run_date)
        .trends()
        .drop("fetched_at")
    )


def ingest_related_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each keyword's top and rising related queries into rows."""
    return searches.parse_related_queries(Tables(spark, data_dir)["api_responses"])


def merge_interest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each market's keyword batches on date, using the first batch for duplicate keywords."""
    responses_df = Tables(spark, data_dir)["api_responses"]
    return searches.merge_batches(searches.interest_points(responses_df)).drop(
        "fetched_at"
    )


def lake_partition_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Archive raw tables to the lake and count rows, markets, files and bytes per date partition."""
    return _create_landing(spark, data_dir, output_dir, run_date).archive()
