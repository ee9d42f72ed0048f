"""Event-time sliding windows of trade activity with bounded state.

The watermark trails the maximum trade time by the allowed lateness. Trades are deduplicated until
the watermark passes them, and each window is published once, when the watermark passes its end.
Spark silently drops rows that arrive behind the watermark, so each micro-batch also includes all
arrived trades and all counted trades, and the difference is written to a late-data table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from oddsmith.functions.numbers import is_finite
from oddsmith.operators.frames import with_columns, project, summarise, union_all
from oddsmith.runtime import cached, run_concurrently
from oddsmith.sources.batch_log import BatchLog
from oddsmith.streaming.runner import StreamRunner
from oddsmith.streaming.totals import deduplicate_within_batches

_TRADE_SCHEMA = (
    "trade_id string, market_id string, ts timestamp, price double, size double"
)
_WINDOW_KEY = ["market_id", "window_start", "window_end"]
_WINDOW_SCHEMA = (
    "market_id string, window_start timestamp, window_end timestamp, trade_count bigint,"
    " volume double, turnover double, vwap double"
)
_IS_USABLE = f"ts IS NOT NULL AND {is_finite('price')} AND {is_finite('size')}"
_VWAP = "try_divide(turnover, volume)"


def _to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Windows of duration ``length`` that slide by ``step``, aligned to midnight UTC."""

    length: timedelta = timedelta(hours=24)
    step: timedelta = timedelta(hours=6)
    lateness: timedelta = timedelta(days=2)

    @property
    def name(self) -> str:
        """An identifier built from the durations, so each spec has its own state and tables."""
        return "_".join(
            f"{duration.total_seconds():.0f}" for duration in vars(self).values()
        )

    def sums(self, trades: DataFrame) -> DataFrame:
        """Aggregate deduplicated trades into count, volume and turnover per market and window."""
        durations = (
            f"{_to_micros(duration)} microseconds"
            for duration in (self.length, self.step)
        )
        aggs = {
            "trade_count": "count(*)",
            "volume": "sum(size)",
            "turnover": "sum(price * size)",
        }
        aggregated = summarise(
            trades, ["market_id", F.window("ts", *durations)], **aggs
        )
        bounds = {"window_start": "window.start", "window_end": "window.end"}
        return project(aggregated, "market_id", *aggs, **bounds)


class TradeWindowStream:
    """A windowed stream with three sinks: ``published`` windows, ``counted`` and ``late`` trades."""

    def __init__(
        self, runner: StreamRunner, window_spec: SlidingWindowSpec | None = None
    ):
        self._runner = runner
        self._sliding = window_spec or SlidingWindowSpec()
        self._name = f"trade_windows/{self._sliding.name}"
        spark = runner.tables.spark
        folder = f"{runner.workspace.root}/live/{self._name}"
        self.published = BatchLog(spark, f"{folder}/published", _WINDOW_SCHEMA)
        self.counted = BatchLog(
            spark, f"{folder}/counted", "trade_id string", lambda df: df
        )
        self.late = BatchLog(
            spark, f"{folder}/late", _TRADE_SCHEMA, lambda df: df.distinct()
        )

    def run(self) -> list[StreamingQueryProgress]:
        """Process all available trades and return the query's recent progress reports."""
        valid_trades = (
            self._runner.read("trades").filter(_IS_USABLE).drop("token_id", "side")
        )
        delay = f"{_to_micros(self._sliding.lateness)} microseconds"
        watermarked = deduplicate_within_batches(valid_trades).withWatermark(
            "ts", delay
        )
        deduplicated = watermarked.dropDuplicatesWithinWatermark(["trade_id"])
        parts = {
            "arrived": valid_trades,
            "counted": deduplicated.select("trade_id"),
            "closed": self._sliding.sums(deduplicated),
        }
        tagged = union_all(
            with_columns(df, part=f"'{part}'") for part, df in parts.items()
        )
        return self._runner.run(self._name, tagged, self._store, output_mode="append")

    def corrected(self) -> DataFrame:
        """Return the closed windows, corrected to include late trades that were never counted.

        Apart from the ``late_trades`` column, the result does not depend on arrival order.
        """
        uncounted = self.late.read().join(self.counted.read(), "trade_id", "left_anti")
        is_closed = (
            f"unix_micros(window_end) <= {self.counted.facts().get('horizon', 'NULL')}"
        )
        corrections = with_columns(
            self._sliding.sums(uncounted).filter(is_closed), late_trades="trade_count"
        )
        totals = summarise(
            union_all([self.published.read(), corrections]),
            _WINDOW_KEY,
            **{name: f"sum({name})" for name in ("trade_count", "volume", "turnover")},
            late_trades="nvl(sum(late_trades), 0)",
        )
        return totals.selectExpr(
            *_WINDOW_KEY, "trade_count", "volume", f"{_VWAP} AS vwap", "late_trades"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The horizon is the maximum event time minus the allowed lateness, in microseconds.
            horizon_expr = (
                f"unix_micros(max(ts)) - {_to_micros(self._sliding.lateness)}"
            )
            batch_horizon, n_closed = batch_df.selectExpr(
                horizon_expr, "count_if(part = 'closed')"
            ).collect()[0]
            horizons = [
                h
                for h in (batch_horizon, self.counted.facts().get("horizon"))
                if h is not None
            ]
            writes = []
            if n_closed:
                closed_windows = with_columns(
                    batch_df.filter("part = 'closed'"), vwap=_VWAP
                )
                writes.append(lambda: self.published.append(closed_windows, batch_id))
            if batch_horizon is not None:
                counted_ids = batch_df.filter("part = 'counted'").select("trade_id")
                # Spark's watermark is never earlier than the Unix epoch.
                late_candidates = batch_df.filter(
                    f"part = 'arrived' AND unix_micros(ts) <= {max(0, *horizons)}"
                )
                late_trades = late_candidates.join(counted_ids, "trade_id", "left_anti")
                writes.append(lambda: self.late.append(late_trades, batch_id))
                writes.append(
                    lambda: self.counted.append(
                        counted_ids, batch_id, horizon=max(horizons)
                    )
                )
            run_concurrently(batch_df.sparkSession, *writes)
