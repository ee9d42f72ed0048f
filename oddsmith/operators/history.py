"""Full-history and point-in-time (as-of) aggregations per market."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.operators.frames import with_columns, summarise, union_all
from oddsmith.operators.ordered import CUMULATIVE_FRAME, over

_TIME_ORDER = ("day", "_is_cutoff NULLS FIRST")


def _with_recent_values(
    timeline_df: DataFrame, keys: Sequence[str], column: str, length: int
) -> DataFrame:
    counted_df = with_columns(
        timeline_df,
        _seen=f"count({column}) {over(keys, _TIME_ORDER, CUMULATIVE_FRAME)}",
    )
    # collect_list is expensive, so first drop values outside the next cutoff's lookback window.
    next_cutoff_count = (
        f"lead(IF(_is_cutoff, _seen, NULL)) IGNORE NULLS {over(keys, _TIME_ORDER)}"
    )
    lookback_df = with_columns(counted_df, _due=next_cutoff_count).filter(
        f"_is_cutoff OR _due - _seen < {length}"
    )
    window = over(keys, ["_seen"], f"RANGE {length - 1} PRECEDING")
    return with_columns(
        lookback_df, **{f"recent_{column}": f"reverse(collect_list({column}) {window})"}
    )


def aggregate_as_of(
    daily_df: DataFrame,
    cutoffs_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    recent: tuple[str, int] | None = None,
) -> DataFrame:
    """For each cutoff row, aggregate its key's daily rows up to and including its ``day``.

    ``recent`` is a ``(column, length)`` pair. It adds ``recent_<column>``, an array of the column's
    latest ``length`` values, newest first.

    Both inputs are unioned into one timeline and scanned once, which avoids a range join.
    ``daily_df`` must already have one row per key and day, so each window partition is bounded by
    the number of days, regardless of how many raw rows the key has.
    """
    cumulative_window = over(keys, _TIME_ORDER, CUMULATIVE_FRAME)
    timeline_df = with_columns(
        union_all([daily_df, with_columns(cutoffs_df, _is_cutoff="true")]),
        **{
            name: f"{aggregate} {cumulative_window}"
            for name, aggregate in aggregates.items()
        },
    )
    output_cols = [*cutoffs_df.columns, *aggregates]
    if recent:
        timeline_df = _with_recent_values(timeline_df, keys, *recent)
        output_cols.append(f"recent_{recent[0]}")
    return timeline_df.filter("_is_cutoff").select(output_cols)


def summarise_history(
    daily_df: DataFrame, cutoffs_df: DataFrame | None, /, **aggregates: str
) -> DataFrame:
    """Aggregate each market's daily rows, either in full or as of each (market_id, day) cutoff."""
    if cutoffs_df is None:
        return summarise(daily_df, ["market_id"], **aggregates)
    return aggregate_as_of(daily_df, cutoffs_df, ["market_id"], aggregates)


def history_keys(cutoffs_df: DataFrame | None) -> list[str]:
    """Return the key columns of the ``summarise_history`` output."""
    return ["market_id"] if cutoffs_df is None else ["market_id", "day"]
