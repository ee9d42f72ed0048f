"""Data quality reports. Validations also save their results with one error per failed rule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmith.ingestion import listings, paging, quality, responses
from oddsmith.operators.frames import union_all
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

_FLAT_TABLES = (
    "price_history",
    "trades",
    "sentiment_scores",
    "search_interest",
    "predictions",
)


def _save_report(report: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return (
        Workspace(report.sparkSession, output_dir)
        .save_report(name, report)
        .drop("errors")
    )


def validate_market_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each day's open-market listing for required keys, duplicate ids and nulls."""
    report = listings.validate_listings(Tables(spark, data_dir)["api_responses"])
    return _save_report(report, "listing_quality", output_dir)


def validate_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each market's raw prices for out-of-range values, null timestamps and duplicates."""
    report = quality.validate_prices(Tables(spark, data_dir)["price_history"])
    return _save_report(report, "price_quality", output_dir)


def validate_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each source's sentiment scores for out-of-range values, nulls and duplicates."""
    report = quality.validate_sentiment(Tables(spark, data_dir)["sentiment_scores"])
    return _save_report(report, "sentiment_quality", output_dir)


def unreadable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw API responses with an empty or malformed body so they can be refetched."""
    responses_df = Tables(spark, data_dir)["api_responses"]
    return union_all(
        responses.unreadable_responses(responses_df, name)
        for name in responses.PAYLOAD_SPECS
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the main tables."""
    tables = Tables(spark, data_dir)
    return quality.null_counts(
        {name: tables[name] for name in ("markets", *_FLAT_TABLES)}
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate rows in the raw price history."""
    return quality.duplicate_rows(Tables(spark, data_dir)["price_history"])


def orphan_market_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market ids referenced by other tables but missing from the markets table."""
    tables = Tables(spark, data_dir)
    table_names = (*_FLAT_TABLES, "order_books", "posts", "feature_store")
    return quality.orphan_market_ids(
        {name: tables[name] for name in table_names}, tables["markets"]
    )


def fetch_completeness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_gap_minutes: float = 5,
) -> DataFrame:
    """Reconstruct each paginated fetch of trades and listings and check it reached its last page.

    Incomplete runs are saved to the ``incomplete_fetches`` report so they can be retried.
    """
    workspace = Workspace(spark, output_dir)
    responses_df = Tables(spark, data_dir)["api_responses"]
    runs_df = paging.fetch_runs(responses_df, timedelta(minutes=max_gap_minutes))
    report = workspace.save_report("fetch_runs", runs_df)
    workspace.save_report("incomplete_fetches", report.filter("status != 'complete'"))
    return report
