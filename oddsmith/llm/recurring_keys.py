"""Duplicate hash detection for inputs too large to shuffle as one row per hash.

Each occurrence of a hash has a document id and a position (``place``). As in a hash join, some
occurrences build an index and the rest only probe it. Hashes are split into logical partitions
(``lane``), and each task sends them as compressed shuffle blocks (``parcel``) of about six bytes
per occurrence. The reducer holds a partition's index in memory and streams the probes through it.

Hot keys are resolved map-side to prevent skew. A hash that is frequent within one task's batch is
added to the index as a single sentinel entry, and its occurrences are spread evenly across all
partitions and passed through, so no single hash can overload a reducer.

Each task writes to at most ``FAN_OUT`` destinations, which keeps blocks large. With more partitions
than that, blocks are routed through intermediate shuffle stages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import LOW_32_MASK, KeySet, mix64, find_runs
from oddsmith.operators.frames import with_columns

OCCURRENCES_PER_LANE = 2**21
FAN_OUT = 2**12
# A hash is rekeyed by its first occurrence only if it occurs at most this many times.
MAX_AT_HOME = 64

_LANES_PER_TASK = 16
_OCCURRENCES_PER_BATCH = 2**20
_PARCELS = "lane int, kind int, count int, parcel binary"
_FREQUENT = 8
_INDEX, _PROBES, _SETTLED = range(3)
_MARK = -1


class Occurrences(NamedTuple):
    """Uniformly distributed hashes with their document ids, non-negative positions and index flags."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    indexed: np.ndarray


Extractor = Callable[[Iterator[pa.RecordBatch]], Iterable[Occurrences]]


def find_recurring_keys(
    rows: DataFrame,
    extract: Extractor,
    expected_count: int,
    home_bits: int | None = None,
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``place`` for every occurrence of a repeated, indexed hash.

    ``key`` is the truncated hash, so the result may include a few false positives, always with all
    their occurrences. ``expected_count`` is the estimated number of occurrences and determines the
    number of partitions. The first column of ``rows`` must be a unique id.

    If ``home_bits`` is set, all occurrences must be indexed. A rare hash is then rekeyed by its
    first occurrence: that document's id and the position with its low ``home_bits`` bits dropped.
    This gives the hashes along a duplicated passage the same key.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    lanes = max(parallelism, expected_count // OCCURRENCES_PER_LANE + 1)
    n_stages = max(1, math.ceil(math.log(lanes, FAN_OUT)))
    fan_out = math.ceil(lanes ** (1 / n_stages))
    span = fan_out ** (n_stages - 1)
    # Routing depends on batch contents, so a retried task must see its rows in the same order.
    sorted_df = rows.sortWithinPartitions(rows.columns[0])
    blocks_df = sorted_df.mapInArrow(
        partial(_write_shuffle_blocks, extract=extract, lanes=lanes, span=span),
        _PARCELS,
    )
    while span > 1:
        # Each group covers ``span`` partitions, and its tasks split the upstream tasks' output.
        n_groups = -(-lanes // span)
        tasks_per_group = -(-span // _LANES_PER_TASK)
        span = span // fan_out
        routed_df = with_columns(
            blocks_df,
            task=f"lane * {tasks_per_group} + spark_partition_id() % {tasks_per_group}",
        )
        shuffled_df = routed_df.repartitionById(
            n_groups * tasks_per_group, "task"
        ).drop("task")
        blocks_df = shuffled_df.mapInArrow(
            partial(_repartition_blocks, lanes=lanes, span=span), _PARCELS
        )
    n_reducers = min(lanes, max(FAN_OUT, parallelism, lanes // _LANES_PER_TASK))
    partitioned_df = blocks_df.repartitionById(n_reducers, "lane").sortWithinPartitions(
        "lane", "kind"
    )
    reduce_blocks = partial(_reduce_shuffle_blocks, home_bits=home_bits)
    return partitioned_df.mapInArrow(
        reduce_blocks, "key bigint, doc_id bigint, place bigint"
    )


def _serialize_block(table: np.ndarray) -> bytes:
    """Delta-encode the ids and positions of a (key, id, position) array, byte-shuffle and compress."""
    encoded = np.concatenate([table[:1], np.diff(table[1:], prepend=0)])
    byte_planes = encoded.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)
    return pa.compress(np.ascontiguousarray(byte_planes), "zstd", asbytes=True)


def _deserialize_block(parcel: pa.Buffer, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(parcel, 24 * count, "zstd"), np.uint8
    ).reshape(3, 8, -1)
    encoded = np.empty((3, count, 8), np.uint8)
    for byte in range(8):
        encoded[:, :, byte] = byte_planes[:, byte]
    table = encoded.view(np.int64).reshape(3, -1)
    np.cumsum(table[1:], axis=1, out=table[1:])
    return table


def _rebatch_occurrences(
    found: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Coalesce chunks into batches of at least ``_OCCURRENCES_PER_BATCH`` rows, except the last."""
    buffer, count = [], 0
    for columns in found:
        buffer.append(columns)
        count += len(columns[0])
        if count >= _OCCURRENCES_PER_BATCH:
            batch = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            count = 0
            yield batch
    if count:
        yield list(map(np.concatenate, zip(*buffer)))


def _write_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], extract: Extractor, lanes: int, span: int
) -> Iterator[pa.RecordBatch]:
    for hashes, doc_ids, positions, is_indexed in _rebatch_occurrences(
        extract(batches)
    ):
        keys = (
            ((hashes >> 32) * np.uint64(lanes)) & ~LOW_32_MASK | hashes & LOW_32_MASK
        ).view(np.int64)
        sorted_keys = np.sort(keys)
        shifted_keys = sorted_keys[_FREQUENT - 1 :]
        hot_key_set = KeySet(
            shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
        )
        kinds = np.where(is_indexed, _INDEX, _PROBES)
        kinds[hot_key_set.find(keys)[0]] = _SETTLED
        yield _route_to_partitions(lanes, span, kinds, keys, doc_ids, positions)
        if len(hot_keys := hot_key_set.keys):
            sentinels = np.full(len(hot_keys), _MARK)
            yield _route_to_partitions(
                lanes,
                span,
                np.full(len(hot_keys), _INDEX),
                hot_keys,
                sentinels,
                sentinels,
            )


def _repartition_blocks(
    batches: Iterator[pa.RecordBatch], lanes: int, span: int
) -> Iterator[pa.RecordBatch]:
    decoded = (
        (np.full(table.shape[1], kind), *table)
        for _, kind, table in _read_blocks(batches)
    )
    return (
        _route_to_partitions(lanes, span, *columns)
        for columns in _rebatch_occurrences(decoded)
    )


def _route_to_partitions(
    lanes: int, span: int, kinds: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one block per kind and range of ``span`` partitions, routing hot keys by document id."""
    keys, doc_ids, _ = columns
    partition_ids = keys >> 32
    hot_indices = np.flatnonzero(kinds == _SETTLED)
    partition_ids[hot_indices] = mix64(
        doc_ids[hot_indices].view(np.uint64)
    ) % np.uint64(lanes)
    return _build_block_batch(3 * (partition_ids // span) + kinds, *columns)


def _build_block_batch(block_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    block_ids = block_ids.astype(np.min_scalar_type(block_ids.max()))
    order = np.argsort(block_ids, kind="stable")
    starts, counts = find_runs(block_ids[order])
    partition_ids, kinds = np.divmod(block_ids[order[starts]].astype(np.int32), 3)
    tables = (
        np.stack([column[indices] for column in columns])
        for indices in np.split(order, starts[1:])
    )
    return pa.record_batch(
        {
            "lane": partition_ids,
            "kind": kinds,
            "count": counts.astype(np.int32),
            "parcel": list(map(_serialize_block, tables)),
        }
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for partition_id, kind, count, block in zip(*batch.columns):
            yield partition_id.as_py(), kind.as_py(), _deserialize_block(
                block.as_buffer(), count.as_py()
            )


def _reduce_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], home_bits: int | None
) -> Iterator[pa.RecordBatch]:
    for _, partition_blocks in groupby(
        _read_blocks(batches), key=lambda parcel: parcel[0]
    ):
        for table in _find_recurring_in_partition(partition_blocks, home_bits):
            yield pa.record_batch(
                list(np.ascontiguousarray(table)), ["key", "doc_id", "place"]
            )


def _find_recurring_in_partition(
    blocks: Iterable[tuple[int, int, np.ndarray]], home_bits: int | None
) -> Iterator[np.ndarray]:
    index = np.empty((3, 0), np.int64)
    index_keys = KeySet(index[0])
    is_matched = np.zeros(0, bool)
    for kind, kind_blocks in groupby(blocks, key=lambda parcel: parcel[1]):
        tables = (table for _, _, table in kind_blocks)
        if kind == _INDEX:
            index = np.concatenate(list(tables), axis=1)
            index_keys = KeySet(index[0])
            is_matched = np.zeros(len(index_keys.keys), bool)
        elif kind == _PROBES:
            for table in tables:
                hits, key_indices = index_keys.find(table[0])
                is_matched[key_indices] = True
                yield table[:, hits]
        else:
            yield from tables
    key_indices = np.searchsorted(index_keys.keys, index[0])
    is_sentinel = index[2] == _MARK
    is_recurring = is_matched | (
        np.bincount(key_indices, 1 + is_sentinel, len(is_matched)) > 1
    )
    recurring = index[:, is_recurring[key_indices]]
    recurring = (
        recurring if home_bits is None else _rekey_by_document(recurring, home_bits)
    )
    yield recurring[:, recurring[2] != _MARK]


def _rekey_by_document(table: np.ndarray, home_bits: int) -> np.ndarray:
    """Rekey rare hashes by the document and region of their first occurrence.

    Hashes with a sentinel entry keep their key, since some of their occurrences bypassed the index.
    """
    keys, doc_ids, positions = table = table[:, np.lexsort(table[::-1])]
    starts, counts = find_runs(keys)
    regions = (positions[starts] >> home_bits).view(np.uint64)
    region_keys = mix64(mix64(doc_ids[starts].view(np.uint64)) + regions).view(np.int64)
    is_rare = (counts <= MAX_AT_HOME) & ~np.isin(keys[starts], keys[positions == _MARK])
    keys[:] = np.repeat(np.where(is_rare, region_keys, keys[starts]), counts)
    return table
