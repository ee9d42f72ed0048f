"""Size checks and repartitioning from file sizes and plan stats; only ``is_clustered`` runs a job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Approximate ratio of shuffle size to Parquet size.
_EXPANSION_FACTOR = 4
# Minimum amount of compressed text that justifies a separate task.
_MIN_PARSING_BYTES = 256 * 2**10
# This much Parquet can be sorted in a few hundred MB of memory, even at 30x compression.
_SORTED_BYTES_PER_TASK = 8 * 2**20
# Spark reports Long.MaxValue for sources of unknown size, such as a streaming micro-batch.
_UNKNOWN_SIZE_BYTES = 2**63 - 1
# Skip the shuffle before a write if input files split into at most this many outputs on average.
MAX_SPLITS_PER_FILE = 16


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source files of ``rows``."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_size_bytes(sources.apply(index)) for index in range(sources.size())
    )


def _get_conf_bytes(rows: DataFrame, conf_key: str) -> int:
    conf_value = rows.sparkSession.conf.get(conf_key)
    parse_bytes = (
        rows.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return -1 if conf_value.startswith("-") else parse_bytes(conf_value)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = _get_conf_bytes(rows, "spark.sql.autoBroadcastJoinThreshold")
    return _estimate_size_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def has_small_input(rows: DataFrame) -> bool:
    """Check whether all sources of ``rows`` fit in one shuffle partition of the advisory size.

    At that scale, the overhead of launching jobs and opening files outweighs the processing time.
    """
    advisory_bytes = _get_conf_bytes(
        rows, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return input_bytes(rows) * _EXPANSION_FACTOR <= advisory_bytes


def repartition_for_parsing(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by the unique ``key`` if there are too few input files to use all cores.

    Parsing a row costs far more than shuffling it. Large inputs are returned unchanged.
    """
    size_bytes = input_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, size_bytes // _MIN_PARSING_BYTES)
    is_large = size_bytes > n_cores * _get_conf_bytes(
        rows, "spark.sql.files.maxPartitionBytes"
    )
    return (
        rows
        if is_large or len(rows.inputFiles()) >= n_tasks
        else rows.repartition(n_tasks, key)
    )


def sorting_waves(rows: DataFrame) -> int:
    """Return the number of task waves needed for each partition of ``rows`` to sort in memory."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(input_bytes(rows) / (n_cores * _SORTED_BYTES_PER_TASK)))


def is_clustered(rows: DataFrame, partition_col: str) -> bool:
    """Check whether a large file-based input is already clustered by ``partition_col``.

    If so, a partitioned write produces few files without a shuffle. This is the case for history
    tables that are appended to daily. Only the partition column is scanned.
    """
    if has_small_input(rows) or not (files := rows.inputFiles()):
        return False
    splits_df = rows.selectExpr(
        "spark_partition_id() AS task", partition_col
    ).distinct()
    n_splits, n_tasks = splits_df.selectExpr("count(*)", "count(DISTINCT task)").first()
    return n_splits <= MAX_SPLITS_PER_FILE * max(len(files), n_tasks)


def repartition_for_write(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition so that each output partition is written as a few evenly sized files.

    Adaptive rebalancing splits large partitions across tasks. It would coalesce a small input into
    one task that writes every file sequentially, so small inputs are hash-partitioned instead.
    """
    if partition_cols and has_small_input(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)


def repartition_by_key(
    rows: DataFrame, partition_col: str, keys: Sequence[str]
) -> DataFrame:
    """Like ``repartition_for_write``, but also co-locate rows with equal ``keys`` in one task.

    Windows over the partition column and keys then need no extra shuffle. Large partitions are
    split into key ranges that are small enough to sort in memory.
    """
    size_bytes = input_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if has_small_input(rows):
        return rows.repartition(n_cores, partition_col)
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return rows.repartitionByRange(partition_col, *keys)
    n_tasks = max(n_cores, math.ceil(size_bytes / _SORTED_BYTES_PER_TASK))
    return rows.repartitionByRange(n_tasks, partition_col, *keys)
