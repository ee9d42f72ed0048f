"""A partitioned Parquet table with atomic upserts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmith.operators.frames import (
    with_columns,
    keep_latest,
    create_local_df,
    project,
    union_all,
)
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.key_filter import KeyBloomFilter
from oddsmith.operators.sizes import (
    repartition_by_key,
    repartition_for_write,
    has_small_input,
    is_clustered,
    sorting_waves,
)
from oddsmith.runtime import cached
from oddsmith.sources.files import HadoopDirectory
from oddsmith.sources.versions import VersionedOutput, unique_dir_name

ACTION = "action"
# Column holding the target partition of rows that are already repartitioned for writing.
GATHERED = "_gathered_in"
_PARTITION = "part"
# A merge that copies rows adds files to their partition. After this many, the next one compacts it.
MAX_COPYING_MERGES = 8

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
RepartitionFn = Callable[[DataFrame, Sequence[str]], tuple[DataFrame, list[str]]]


def upsert_rows(
    stored: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    computed: Mapping[str, str] | None = None,
    repartition_fn: RepartitionFn | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``stored``, both unique on ``keys``, and add an ``action`` column.

    A source value overwrites the stored one even if it is null. Columns missing from the source
    and ``insert_only`` columns keep their stored value.

    ``computed`` defines extra source columns as SQL over ``new``, a struct of the non-key source
    columns. They are evaluated after the shuffle, which suits values larger than their inputs.
    """
    source_exprs = {name: f"new.{name}" for name in source.columns} | dict(
        computed or {}
    )

    def pack_values(rows: DataFrame) -> str:
        return f"struct({', '.join(f'`{name}`' for name in rows.columns if name not in keys)})"

    def build_merge_expr(column: str) -> str:
        if column in keys:
            return column
        if column not in source_exprs:
            return f"old.{column}"
        keep_old = "old IS NOT NULL" if column in insert_only else "new IS NULL"
        return f"IF({keep_old}, old.{column}, {source_exprs[column]})"

    packed_dfs = [
        project(stored, *keys, old=pack_values(stored)),
        project(source, *keys, new=pack_values(source)),
    ]
    union_df, group_columns = (
        repartition_fn(union_all(packed_dfs), keys)
        if repartition_fn
        else (union_all(packed_dfs), keys)
    )
    key_window = f"OVER (PARTITION BY {', '.join(group_columns)})"
    windowed_df = with_columns(
        union_df,
        _matches=f"collect_list(new) {key_window}",
        _n_stored=f"count(old) {key_window}",
    )
    paired_df = with_columns(
        windowed_df.filter("old IS NOT NULL OR _n_stored = 0"),
        new="explode_outer(IF(old IS NULL, array(new), _matches))",
    )
    if partition_columns := [name for name in group_columns if name not in keys]:
        # Sort now; otherwise the writer would sort the rows after the computed columns are added.
        paired_df = paired_df.sortWithinPartitions(*partition_columns)
    action_expr = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    output_exprs = {column: build_merge_expr(column) for column in stored.columns} | {
        ACTION: action_expr
    }
    return project(paired_df, *partition_columns, **output_exprs)


def replace_keys(
    stored: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source`` plus the stored rows whose key is not in it. Keys need not be unique."""
    return union_all(
        [join_null_safe(stored, source.select(*keys), keys, "anti"), source]
    )


class PartitionSpec(NamedTuple):
    """A low-cardinality integer SQL partition ``expression`` and the columns it references.

    If ``days`` is set, the value is ``period * buckets + bucket``, where each period spans that
    many days.
    """

    columns: Sequence[str] = ()
    expression: str = "0"
    days: int | None = None
    buckets: int = 1


def _keys_determine_partition(keys: Sequence[str], state: dict) -> bool:
    columns = state.get("partition_columns")
    return columns is not None and set(columns) <= set(keys)


def _build_selective_key_filter(
    source: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> KeyBloomFilter | None:
    """Build a Bloom filter of the source keys if it lets most of a large table skip the shuffle."""
    if has_small_input(stored) or 2 * source.count() > stored.count():
        return None
    return KeyBloomFilter(source, keys)


class PartitionedTable:
    """A table whose writes are atomic and rewrite only the affected partitions.

    The partitioning is fixed when the table is first written.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: PartitionSpec
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partitioning = partitioning
        self._versions = VersionedOutput(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._versions.current() is not None

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self._state()["partitions"]

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self._commit(self._state(), None, {})

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the partitions that overlap the date range, without listing any other directory.

        The result is a snapshot and is not affected by later writes.
        """
        state = self._state()
        partitions, (days, buckets) = state["partitions"].items(), state.get(
            "grid", (None, 1)
        )
        if days and (first_day or last_day):
            bounds = (first_day or date.min, last_day or date.max)
            first_period, last_period = (
                int((day - date(1970, 1, 1)).days / days) for day in bounds
            )
            partition_ids = range(first_period * buckets, (last_period + 1) * buckets)
            partitions = [
                item
                for item in partitions
                if int(item[0].split("=")[1]) in partition_ids
            ]
        return self._scan(partitions, self.schema)

    def read_actions(self) -> DataFrame:
        """Read the table with each row's ``action`` in the last write: inserted, updated or kept."""
        state = self._state()
        rewritten = {
            item for item in state["partitions"].items() if item[1] == state["folder"]
        }
        rewritten_df = self._scan(rewritten, f"{self.schema}, {ACTION} string").fillna(
            {ACTION: "kept"}
        )
        unchanged_df = self._scan(state["partitions"].items() - rewritten, self.schema)
        return rewritten_df.unionByName(
            with_columns(unchanged_df, **{ACTION: "'kept'"})
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which may include an ``action`` column."""
        self._write(self._state(), rows, kept={})

    def load(self, rows: DataFrame) -> None:
        """Like ``replace``, but skip the shuffle if the input files are clustered by partition."""
        state = self._state()
        if GATHERED not in rows.columns and is_clustered(
            self._placed(state, rows), _PARTITION
        ):
            self._write(state, None, kept={}, copied=rows)
        else:
            self._write(state, rows, kept={})

    def gather(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Repartition ``rows`` to match the file layout and return them with the grouping columns.

        A single shuffle then serves both the per-key comparison and the write. Repartitioned rows
        are marked by the ``GATHERED`` column. If the keys do not determine the partition, the rows
        are returned unchanged.
        """
        state = self._state()
        if not _keys_determine_partition(keys, state):
            return rows, list(keys)
        # Ordering by time last keeps each series contiguous, which compresses well.
        ordered_keys = sorted(
            keys, key=lambda key: key in state["partition_columns"][:1]
        )
        tagged_df = with_columns(rows, **{GATHERED: state["partition_by"]})
        return repartition_by_key(tagged_df, GATHERED, ordered_keys), [
            GATHERED,
            *ordered_keys,
        ]

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        insert_only: Sequence[str] = (),
        computed: Mapping[str, str] | None = None,
    ) -> None:
        """Insert or update rows by ``keys``. See ``upsert_rows`` for details."""

        def combine(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return upsert_rows(
                stored_df, source_df, keys, insert_only, computed, self.gather
            )

        self.merge(source, keys, combine, keeps_others=True)

    def upsert_latest(
        self, source: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
    ) -> None:
        """Upsert ``source``, keeping the latest row per key regardless of arrival order."""

        def combine(*dfs: DataFrame) -> DataFrame:
            return keep_latest(*self.gather(union_all(dfs), keys), newest_by)

        self.merge(source, keys, combine)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        combine: CombineFn,
        keeps_others: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``combine(stored_rows, source)``.

        A partition is affected if a source row maps to it or it has a stored row that matches the
        source on ``keys``.

        Set ``keeps_others`` only if ``combine`` leaves unmatched stored rows unchanged. Those rows
        may then be copied without a shuffle, so shuffle volume scales with the size of the change
        rather than the size of the table.
        """
        state = self._state()
        if not state["partitions"]:
            self._write(state, combine(self._scan([], self.schema), source), kept={})
            return
        with cached(source):
            can_prune = _keys_determine_partition(keys, state)
            affected = (
                self._holding(state, source)
                if can_prune
                else state["partitions"].items()
            )
            stored = self._scan(affected, self.schema)
            key_filter = (
                _build_selective_key_filter(source, stored, keys)
                if keeps_others
                else None
            )
            if not can_prune:
                # The keys do not determine the partition, so scan the stored keys for matches.
                candidates_df = key_filter.possible(stored) if key_filter else stored
                matched_df = join_null_safe(
                    candidates_df, source.select(*keys), keys, "semi"
                )
                affected = self._holding(state, source, matched_df)
                stored = self._scan(affected, self.schema)

            unaffected = dict(state["partitions"].items() - affected)
            merge_counts = [
                state.get("copying_merges", {}).get(name, 0) for name, _ in affected
            ]
            if key_filter and merge_counts and max(merge_counts) < MAX_COPYING_MERGES:
                unmatched_df = key_filter.impossible(
                    self._scan_in_waves(affected, sorting_waves(stored))
                )
                self._write(
                    state,
                    combine(key_filter.possible(stored), source),
                    unaffected,
                    copied=unmatched_df,
                )
            else:
                self._write(state, combine(stored, source), unaffected)

    def live_folders(self) -> list[str]:
        """Return the current version's data directories; a retention job may expire all others."""
        return self._folders(self._state()["partitions"].items())

    def _state(self) -> dict:
        return self._versions.current() or {
            "version": 0,
            "folder": None,
            "partition_by": f"nvl(bigint({self._partitioning.expression}), 0)",
            "partition_columns": list(self._partitioning.columns),
            "grid": (self._partitioning.days, self._partitioning.buckets),
            "partitions": {},
        }

    def _holding(self, state: dict, *dfs: DataFrame) -> set[tuple[str, str]]:
        """Return the existing partitions that the rows of ``dfs`` map to."""
        values_df = union_all(project(df, value=state["partition_by"]) for df in dfs)
        names = {f"{_PARTITION}={value}" for (value,) in values_df.distinct().collect()}
        return {
            (name, folder)
            for name, folder in state["partitions"].items()
            if name in names
        }

    def _folders(self, partitions: Collection[tuple[str, str]]) -> list[str]:
        return sorted(f"{self.path}/{folder}/{name}" for name, folder in partitions)

    def _scan(self, partitions: Collection[tuple[str, str]], schema: str) -> DataFrame:
        paths = self._folders(partitions)
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _scan_in_waves(
        self, partitions: Collection[tuple[str, str]], n_scans: int
    ) -> DataFrame:
        """Read in several scans to get smaller tasks, as Spark splits each scan across all cores."""
        sorted_partitions, n_scans = sorted(partitions), min(n_scans, len(partitions))
        return union_all(
            self._scan(sorted_partitions[i::n_scans], self.schema)
            for i in range(n_scans)
        )

    def _placed(self, state: dict, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        cast_exprs = {
            field.name: f"CAST({field.name if field.name in input_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()})"
            for field in StructType.fromDDL(f"{self.schema}, {ACTION} string")
        }
        if GATHERED in input_columns:
            return project(rows, **cast_exprs, **{_PARTITION: GATHERED})
        return with_columns(
            project(rows, **cast_exprs), **{_PARTITION: state["partition_by"]}
        )

    def _write(
        self,
        state: dict,
        rows: DataFrame | None,
        kept: dict[str, str],
        copied: DataFrame | None = None,
    ) -> None:
        """Write ``rows`` clustered by partition and ``copied`` without a shuffle, then commit."""
        output_dfs = [
            self._placed(state, df) for df in (rows, copied) if df is not None
        ]
        if rows is not None and GATHERED not in rows.columns:
            partition_columns = [_PARTITION] if self._partitioning.columns else []
            output_dfs[0] = repartition_for_write(output_dfs[0], partition_columns)
        folder = unique_dir_name()
        output_path = f"{self.path}/{folder}"
        for output_df in output_dfs:
            output_df.write.partitionBy(_PARTITION).parquet(
                output_path, mode="append", compression="zstd"
            )
        written = [
            name
            for name in HadoopDirectory(self.spark, output_path).names()
            if name.startswith(_PARTITION)
        ]
        previous_counts = state.get("copying_merges", {})
        merge_counts = {
            name: count for name, count in previous_counts.items() if name in kept
        }
        if rows is not None and copied is not None:
            merge_counts |= {name: previous_counts.get(name, 0) + 1 for name in written}
        partitions = kept | dict.fromkeys(written, folder)
        self._commit(state | {"copying_merges": merge_counts}, folder, partitions)

    def _commit(
        self, state: dict, folder: str | None, partitions: dict[str, str]
    ) -> None:
        metadata = {name: value for name, value in state.items() if name != "version"}
        updates = {"schema": self.schema, "folder": folder, "partitions": partitions}
        self._versions.commit(state, **metadata | updates)
