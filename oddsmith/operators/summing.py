"""Tree aggregation of per-task arrays, such as histograms, gradients and expected counts.

Each task emits one partial sum per key. If the partial sums are too large to collect, they are
first merged on the executors, level by level, with bounded fan-in. They are always added in
partition order, so reruns on the same partitions are bitwise reproducible. Callers that only need
a value derived from each sum can pass a finalizer, which also runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training runs hundreds of scans, so only collect per-task partial sums when they are very small.
MAX_COLLECTED_BYTES = 2**20
FAN_IN = 64

PartialSumFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
"""Maps a batch to (key, array of doubles) pairs. A key's array size must match across tasks."""
FinalizeFn = Callable[[int, np.ndarray], np.ndarray]
"""Maps a key and its flattened sum over all rows to the array of doubles to collect instead."""

_PART_SCHEMA = "key bigint, origin bigint, size bigint, filled binary, values binary"
_PARTS_PER_BATCH = 256


def sum_arrays(
    rows: DataFrame,
    partial_sum_fn: PartialSumFn,
    n_values: int,
    n_partitions: int | None = None,
    finish: FinalizeFn | None = None,
) -> dict[int, np.ndarray]:
    """Compute each key's flattened array sum in one scan, applying ``finish`` to it if given.

    ``n_values`` is the total array size across all keys. Callers that scan the same DataFrame
    repeatedly can pass ``n_partitions`` to avoid looking it up each time.
    """
    n_partials = rows.rdd.getNumPartitions() if n_partitions is None else n_partitions
    depth = 0
    while n_partials > 1 and (
        finish or 8 * n_values * n_partials > MAX_COLLECTED_BYTES
    ):
        n_partials = math.ceil(n_partials / FAN_IN)
        depth = depth + 1
    # Only the last stage has complete sums, so only it applies the finalizer.
    scan_finalizer, *merge_finalizers = [None] * depth + [finish]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        partition_id = TaskContext.get().partitionId()
        for batch in filter(len, batches):
            for key, values in partial_sum_fn(batch):
                sums[key] = sums[key] + values if key in sums else values
        return _encode_sparse(
            ((key, partition_id, values) for key, values in sums.items()),
            scan_finalizer,
        )

    partials_df = rows.mapInArrow(sum_partition, _PART_SCHEMA)
    for merge_finalizer in merge_finalizers:
        shuffled_df = partials_df.repartition("key", F.expr(f"origin DIV {FAN_IN}"))
        merge_fn = partial(_merged, finish=merge_finalizer)
        partials_df = shuffled_df.sortWithinPartitions("key", "origin").mapInArrow(
            merge_fn, _PART_SCHEMA
        )

    totals = {}
    for key, _, values in _decode_sparse(
        partials_df.toArrow().sort_by("origin").to_batches()
    ):
        totals[key] = totals[key] + values if key in totals else values
    return totals


def _merged(
    batches: Iterator[pa.RecordBatch], finish: FinalizeFn | None
) -> Iterator[pa.RecordBatch]:
    groups = groupby(
        _decode_sparse(batches),
        lambda partial_sum: (partial_sum[0], partial_sum[1] // FAN_IN),
    )
    sums = (
        (*group_key, sum(values for *_, values in partial_sums))
        for group_key, partial_sums in groups
    )
    return _encode_sparse(sums, finish)


def _encode_sparse(
    partial_sums: Iterable[tuple[int, int, np.ndarray]], finish: FinalizeFn | None
) -> Iterator[pa.RecordBatch]:
    """Encode each array as a bitmap plus its non-zero values, applying ``finish`` first if set."""

    def encode_record(key: int, origin: int, values: np.ndarray) -> dict:
        flat = np.asarray(values, np.float64).ravel()
        if finish:
            flat = np.asarray(finish(key, flat), np.float64).ravel()
        nonzero_mask = flat != 0
        payload = {
            "filled": np.packbits(nonzero_mask).tobytes(),
            "values": flat[nonzero_mask].tobytes(),
        }
        return {"key": int(key), "origin": origin, "size": len(flat), **payload}

    for batch in batched(partial_sums, _PARTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [encode_record(*partial_sum) for partial_sum in batch]
        )


def _decode_sparse(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for record in batch.to_pylist():
            nonzero_mask = np.unpackbits(
                np.frombuffer(record["filled"], np.uint8), count=record["size"]
            )
            values = np.zeros(record["size"])
            values[nonzero_mask.view(bool)] = np.frombuffer(record["values"])
            yield record["key"], record["origin"], values


def to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with ``width`` columns. Null elements become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
