"""Running aggregates. No watermark is set, because rows can arrive weeks late and must still count.

Spark keeps the sums in streaming state, with partial aggregation before the shuffle. Each
micro-batch emits the new values of the groups that changed, so upserting them is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import ACCURACY_AGGS, MEAN_BIAS, SKILL_SCORE, scored
from oddsmith.features.sentiment import daily_sentiment
from oddsmith.features.trading import daily_trading
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.sources.stored_table import PartitionedTable
from oddsmith.streaming.runner import StreamRunner


def _publish(
    runner: StreamRunner, name: str, totals: DataFrame, keys: list[str]
) -> PartitionedTable:
    schema = totals.schema.toNullable().toDDL()
    table = runner.workspace.table(
        f"live/{name}", schema, "day" if "day" in keys else None
    )
    runner.run(name, totals, lambda batch_df, _: table.upsert(batch_df, keys))
    return table


def _deduplicate_batches(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch.

    Streaming deduplication has no map-side combine, so all duplicates of a row would otherwise be
    shuffled to a single task.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema)


def track_trading(runner: StreamRunner) -> PartitionedTable:
    """Maintain the daily trade count, volume and volume-weighted average price per market.

    Duplicate trades count once no matter how late they arrive, so every trade is kept in state.
    """
    trades = deduplicate_within_batches(runner.read("trades").drop("token_id", "side"))
    daily = with_columns(daily_trading(trades), vwap="try_divide(turnover, volume)")
    return _publish(
        runner, "daily_trading", daily.drop("turnover"), ["market_id", "day"]
    )


def track_sentiment(runner: StreamRunner) -> PartitionedTable:
    """Maintain daily mention counts and mean sentiment per market."""
    daily = daily_sentiment(runner.read("sentiment_scores"))
    return _publish(runner, "daily_sentiment", daily, ["market_id", "day"])


def track_brier(runner: StreamRunner) -> PartitionedTable:
    """Maintain the running Brier score, bias and skill score per model version."""
    keys = ["model_name", "model_version"]
    scores = project(
        summarise(scored(runner.read("predictions")), keys, **ACCURACY_AGGS),
        *keys,
        *("n_samples", "brier_score", "base_rate"),
        mean_bias=MEAN_BIAS,
        skill_score=SKILL_SCORE,
    )
    return _publish(runner, "brier_scores", scores, keys)
