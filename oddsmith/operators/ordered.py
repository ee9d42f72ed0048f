"""Exact running totals and row numbers for groups that are too large for one task.

A window over ``PARTITION BY market_id`` processes a whole market in a single task. This module
range-partitions large groups into chunks at boundaries sampled from their sort key. Windows run per
chunk, and only per-chunk aggregates are carried over to later chunks. The boundaries affect load
balancing only, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.sizes import has_small_input
from oddsmith.runtime import get_shuffle_partitions

CHUNK_COL = "_chunk"
IS_SPLIT_COL = "_is_split"

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

BOUNDARIES_PER_PARTITION = 8
SAMPLES_PER_BOUNDARY = 16
# Caps every collect and broadcast here, since split groups have at most two chunks per boundary.
MAX_BOUNDARIES = 32_768


def over(partition_by: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL window clause."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"


def _num_boundaries(df: DataFrame) -> int:
    return min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BOUNDARIES,
    )


def _sample_distinct(df: DataFrame, sample_size: int) -> DataFrame:
    """Take a uniform sample of at most ``sample_size`` rows and deduplicate it."""
    if not has_small_input(df):
        # Downsample first, or each of the many tasks would emit a full-size sample for the limit.
        df = df.sample(2 * sample_size / max(2 * sample_size, df.count()), seed=1)
    hashed_df = with_columns(df, _draw="xxhash64(monotonically_increasing_id())")
    return hashed_df.orderBy("_draw").limit(sample_size).drop("_draw").distinct()


class GroupRangePartitioner:
    """Range-partitions each ``keys`` group into chunks by ``order_by`` (ascending, nulls first).

    Boundaries are sampled from ``guide``, which can be any DataFrame with these columns and roughly
    the same distribution as the rows to split. The unfiltered input table is the cheapest choice.
    """

    def __init__(self, guide: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys, self.order = list(keys), list(order_by)
        self._sort_key = (
            order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
        )

        candidates_df = project(guide, *keys, _cut=self._sort_key)
        sample_df = _sample_distinct(
            candidates_df, _num_boundaries(guide) * SAMPLES_PER_BOUNDARY
        )
        is_boundary = f"(_, index) -> index > 0 AND index % {SAMPLES_PER_BOUNDARY} = 0"
        boundaries_df = summarise(
            sample_df,
            keys,
            _cuts=f"filter(sort_array(collect_list(_cut)), {is_boundary})",
        )
        # Collect the boundaries so that every use sees the same values, even after a task retry.
        boundaries = boundaries_df.filter("size(_cuts) > 0").toArrow()
        self._cuts = guide.sparkSession.createDataFrame(
            boundaries, boundaries_df.schema
        )
        self._most_cuts = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py() or 0

    @property
    def spread_by(self) -> list[str]:
        """The columns to repartition split rows by, so per-chunk windows need no extra shuffle."""
        # Without boundaries the chunk is a constant, which Spark would not match to the windows.
        return [*self.keys, CHUNK_COL] if self._most_cuts else self.keys

    def split(self, df: DataFrame) -> DataFrame:
        """Add ``CHUNK_COL``, by binary search over the group's boundaries, and ``IS_SPLIT_COL``."""
        df = with_columns(
            join_null_safe(df, F.broadcast(self._cuts), self.keys, "left"),
            _at=f"IF(_cuts IS NULL, NULL, {self._sort_key})",
            **{IS_SPLIT_COL: "_cuts IS NOT NULL", CHUNK_COL: "0"},
        )
        for power in reversed(range(self._most_cuts.bit_length())):
            is_above_boundary = f"get(_cuts, {CHUNK_COL} + {2**power - 1}) < _at"
            df = with_columns(
                df,
                **{CHUNK_COL: f"{CHUNK_COL} + IF({is_above_boundary}, {2**power}, 0)"},
            )
        return df.drop("_cuts", "_at")

    def over(self, frame: str = "") -> str:
        """Build a window clause partitioned by group and chunk, in sort order."""
        return over([*self.keys, CHUNK_COL], self.order, frame)


def _add_cross_chunk_totals(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    chunk_keys = [*keys, CHUNK_COL]
    chunk_sums = {}
    offset_exprs = {}
    local_exprs = {}
    combined_exprs = {}
    for name in columns:
        chunk_sums[name] = f"sum({name})"
        offset_exprs[f"_earlier_{name}"] = (
            f"sum({name}) {over(keys, [CHUNK_COL], PRECEDING_FRAME)}"
        )
        offset_exprs[f"_all_{name}"] = (
            f"sum({name}) {over(keys, [CHUNK_COL], UNBOUNDED_FRAME)}"
        )
        local_exprs[f"{name}_before"] = (
            f"sum({name}) {over(chunk_keys, order_by, PRECEDING_FRAME)}"
        )
        local_exprs[f"{name}_total"] = (
            f"sum({name}) {over(chunk_keys, order_by, UNBOUNDED_FRAME)}"
        )
        combined_exprs[f"{name}_before"] = (
            f"nvl({name}_before, 0) + nvl(_earlier_{name}, 0)"
        )
        combined_exprs[f"{name}_total"] = f"nvl(_all_{name}, {name}_total)"

    offsets_df = project(
        summarise(chunked_df.filter(IS_SPLIT_COL), chunk_keys, **chunk_sums),
        *chunk_keys,
        **offset_exprs,
    )
    joined_df = join_null_safe(
        with_columns(chunked_df, **local_exprs),
        F.broadcast(offsets_df),
        chunk_keys,
        "left",
    )
    return with_columns(joined_df, **combined_exprs).drop(
        CHUNK_COL, IS_SPLIT_COL, *offset_exprs
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_before`` (sum over preceding rows) and ``<column>_total`` (group sum)."""
    partitioner = GroupRangePartitioner(df if guide is None else guide, keys, order_by)
    return _add_cross_chunk_totals(partitioner.split(df), keys, order_by, columns)


def _number_chunked_rows(
    chunked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    counted_df = _add_cross_chunk_totals(
        with_columns(chunked_df, _row="1L"), keys, order_by, ["_row"]
    )
    numbered_df = with_columns(
        counted_df, position="_row_before + 1", group_rows="_row_total"
    )
    return numbered_df.drop("_row", "_row_before", "_row_total")


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group size ``group_rows``."""
    return _number_chunked_rows(
        GroupRangePartitioner(df, keys, order_by).split(df), keys, order_by
    )


def with_random_row_numbers(
    df: DataFrame, keys: Sequence[str], id_col: str, seed: int
) -> DataFrame:
    """Like ``with_row_numbers``, but ordered by a seeded hash of the unique column ``id_col``.

    Hashes are uniformly distributed, so their leading bits serve as chunk ids without sampling.
    Every group is split, so use this for a few large groups, such as label classes.
    """
    n_bits = _num_boundaries(df).bit_length() - 1
    hashed_df = with_columns(df, _draw=f"xxhash64({seed}L, {id_col})")
    chunked_df = with_columns(
        hashed_df,
        **{CHUNK_COL: f"shiftright(_draw, {64 - n_bits})", IS_SPLIT_COL: "true"},
    )
    return _number_chunked_rows(chunked_df, keys, ["_draw", id_col]).drop("_draw")
