"""Streaming jobs that keep the latest version of each row.

The stored table is their only state. The latest version is determined from column values, so
out-of-order arrivals and replayed batches do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.features.price_series import IS_VALID_PRICE, price_series
from oddsmith.features.prices import MOMENTUM, WINDOW_SIZES, with_price_statistics
from oddsmith.ingestion.forum import to_mentions, keep_latest_fetch, normalise_posts
from oddsmith.jobs.updating import PRICE_KEY, PRICE_REVISION_ORDER
from oddsmith.operators.frames import with_columns, project, summarise, top_per_group
from oddsmith.runtime import run_concurrently
from oddsmith.sources.batch_log import BatchLog
from oddsmith.sources.stored_table import PartitionedTable
from oddsmith.streaming.runner import StreamRunner
from oddsmith.text.cleaning import MAX_SCORING_LENGTH
from oddsmith.text.sentiment import with_sentiment

_MOMENTUM_SCHEMA = (
    "market_id string, last_ts timestamp, current_price double, "
    + "".join(f"{name} double, " for name in MOMENTUM)
    + "points array<struct<ts: timestamp, price: double, fetched_at: timestamp>>"
)
_POST_SCORES_SCHEMA = (
    "market_id string, text_id string, source string, ts timestamp, vader_compound double,"
    " bert_score double, score int, fetched_at timestamp, hit_id bigint"
)
_PRICE_REJECT_REASON = """CASE
    WHEN ts IS NULL THEN 'no time'
    WHEN price IS NULL OR isnan(price) THEN 'no price'
    ELSE 'price out of range' END"""


def upsert_prices(runner: StreamRunner) -> PartitionedTable:
    """Keep the stored price table current; rejects go to reports ``rejected_prices/<batch>``."""
    table = runner.workspace.store("price_history")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = with_columns(
            batch_df.filter(f"({IS_VALID_PRICE}) IS NOT TRUE"),
            reason=_PRICE_REJECT_REASON,
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert_latest(
                batch_df.filter(IS_VALID_PRICE), PRICE_KEY, PRICE_REVISION_ORDER
            ),
            lambda: runner.workspace.save_report(
                f"rejected_prices/{batch_id}", rejected_df
            ),
        )

    runner.run("price_upsert", runner.read("price_history"), process_batch)
    return table


def _compute_momentum(prices_df: DataFrame) -> DataFrame:
    recent_df = top_per_group(
        price_series(prices_df), ["market_id"], "ts DESC", max(WINDOW_SIZES), "age"
    )
    points_expr = "sort_array(collect_list(struct(ts, price, fetched_at)), false)"
    points_df = with_columns(
        summarise(recent_df, ["market_id"], points=points_expr),
        recent_prices="points.price",
    )
    return project(
        with_price_statistics(points_df),
        *("market_id", "points"),
        last_ts="points[0].ts",
        current_price="price",
        **MOMENTUM,
    )


def _merge_momentum(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    combined_df = stored.join(arrived, "market_id", "semi").unionByName(arrived)
    updated_df = _compute_momentum(
        combined_df.selectExpr("market_id", "inline(points)")
    )
    return stored.join(arrived, "market_id", "anti").unionByName(updated_df)


def track_momentum(runner: StreamRunner) -> PartitionedTable:
    """Maintain each market's latest price and momentum, along with its last 30 price ``points``.

    Points are never deleted upstream, so older ones cannot affect future results. Each batch is
    reduced to at most 30 points per market before the merge, regardless of volume, and only the
    buckets containing its markets are read and rewritten.
    """
    keys = ["market_id"]
    table = runner.workspace.table(
        "live/price_momentum", _MOMENTUM_SCHEMA, bucketed_by=keys
    )
    runner.run(
        "price_momentum",
        runner.read("price_history"),
        lambda batch_df, _: table.merge(
            _compute_momentum(batch_df), keys, _merge_momentum
        ),
    )
    return table


def score_posts(
    runner: StreamRunner, max_length: int | None = MAX_SCORING_LENGTH
) -> BatchLog:
    """Score sentiment per market and post, keeping the latest fetch that has a creation time.

    A batch updates posts across the whole table, so batches are appended and deduplicated on read.
    """
    table = BatchLog(
        runner.tables.spark,
        f"{runner.workspace.root}/live/scored_posts",
        _POST_SCORES_SCHEMA,
        lambda df: keep_latest_fetch(df, ["market_id", "text_id"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_sentiment(
            batch_df, runner.tables["lexicon"], "title", max_length
        )
        table.append(to_mentions(scored_df), batch_id)

    posts_df = normalise_posts(runner.read("posts")).drop("comments", "selftext")
    runner.run("scored_posts", posts_df, process_batch)
    return table
