"""Streaming jobs. Each processes the available input files and returns its output table.

When rerun with the same ``output_dir``, a job reads only new files. With a trigger ``interval``
such as "1 minute", it runs continuously.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmith.ingestion.forum import FETCH_ORDER
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.streaming import latest, scoring, totals
from oddsmith.streaming.runner import StreamRunner
from oddsmith.streaming.windows import SlidingWindowSpec, TradeWindowStream
from oddsmith.text.cleaning import MAX_SCORING_LENGTH


def _runner(
    spark: SparkSession, data_dir: str, output_dir: str | None, interval: str | None
) -> StreamRunner:
    return StreamRunner(Tables(spark, data_dir), Workspace(spark, output_dir), interval)


def stream_price_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert fetched price points into the price table, handling corrections and rejected rows."""
    store = latest.upsert_prices(_runner(spark, data_dir, output_dir, interval))
    return store.read().select("token_id", "ts", "market_id", "price", "fetched_at")


def stream_trade_vwap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the daily trade count, volume and volume-weighted average price per market."""
    return totals.track_trading(_runner(spark, data_dir, output_dir, interval)).read()


def stream_trade_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    window_hours: float = 24,
    step_hours: float = 6,
    lateness_hours: float = 48,
) -> DataFrame:
    """Aggregate trades over sliding windows, each emitted once; late trades are merged on read."""
    durations = (
        timedelta(hours=hours) for hours in (window_hours, step_hours, lateness_hours)
    )
    window_stream = TradeWindowStream(
        _runner(spark, data_dir, output_dir, interval), SlidingWindowSpec(*durations)
    )
    window_stream.run()
    return window_stream.corrected()


def stream_snapshot_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Tune and save a pipeline that maps raw snapshots to probabilities, then score the stream."""
    return scoring.fit_and_score(_runner(spark, data_dir, output_dir, interval), refit)


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily sentiment and mention counts per market."""
    return totals.track_sentiment(_runner(spark, data_dir, output_dir, interval)).read()


def stream_post_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    max_length: int | None = MAX_SCORING_LENGTH,
) -> DataFrame:
    """Score posts as they arrive and keep one sentiment row per market and post."""
    table = latest.score_posts(
        _runner(spark, data_dir, output_dir, interval), max_length
    )
    return table.read().drop(*FETCH_ORDER)


def stream_price_momentum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each market's latest price and momentum, handling out-of-order price points."""
    table = latest.track_momentum(_runner(spark, data_dir, output_dir, interval))
    return table.read().drop("points")


def stream_brier_tracker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each model version's running Brier score, bias and skill as forecasts arrive."""
    return totals.track_brier(_runner(spark, data_dir, output_dir, interval)).read()
