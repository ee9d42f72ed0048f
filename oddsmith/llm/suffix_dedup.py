"""Deduplicate byte substrings with per-shard suffix arrays, keeping the first occurrence.

A single suffix array cannot span a cluster, so the corpus is sharded such that all occurrences of
any ``length``-byte window land in the same shard (see :mod:`oddsmith.llm.segments`). A window's
anchor is its minimizer, the substring that starts at the minimum hash. Anchors that occur only
once in the corpus are filtered out by hash, so their text is never shuffled. A rare anchor is
routed by the location of its first occurrence, which keeps a passage and its copies intact and in
the same shard.

Each shard's suffixes are sorted by :mod:`~oddsmith.llm.induced_sorting`, whose queues spill to the
shared directory when they exceed their memory budget. Adjacent suffixes with a common prefix of
``length`` bytes are duplicate windows, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_runs,
    starts_run,
    sliding_window_argmin,
)
from oddsmith.llm.batches import (
    MAX_BATCH_BYTES,
    to_numpy_arrays,
    iter_bytes,
    numbers,
    split_batches,
)
from oddsmith.llm.corpus import select_texts_with_unique_ids, count_text_bytes
from oddsmith.llm.disk_queue import UniqueKeyQueue, SpillManager
from oddsmith.llm.induced_sorting import sort_suffixes
from oddsmith.llm.recurring_keys import Occurrences, find_recurring_keys
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.segments import (
    EDGE_SCHEMA,
    MAX_SEGMENTS_PER_ANCHOR,
    SEGMENT_SCHEMA,
    SPANS_SCHEMA,
    compute_covered_spans,
    partition_segments,
    collect_edges_per_document,
    gaps,
    to_span_array,
)
from oddsmith.llm.words import byte_view, uint64_windows, span_hashes
from oddsmith.operators.frames import with_columns, summarise
from oddsmith.sources.files import HadoopDirectory

# A segment's ``place`` packs its window count into this many low bits, with its start above them.
_COUNT_BITS = 14
# Anchors that first occur in the same 16 kB of a document are routed to the same shard.
_HOME_BITS = _COUNT_BITS + 14
# Additional copies of an identical segment are duplicates regardless of the sort result.
_MAX_COPIES = 8
_POSITION = np.dtype([("key", np.int64)])


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 2 * 2**20,
    memory_bytes: int = 128 * 2**20,
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A byte is removed if it is part of a ``length``-byte substring that also occurs earlier, either
    in a document with a smaller id or at a lower offset in the same one. Substrings may overlap,
    never cross document boundaries and are matched against the original input. Spans are maximal,
    are measured in UTF-8 bytes and may split a character.

    Shards hold about ``shard_bytes``, or more if a single anchor requires it. Sorting a shard
    keeps at most ``memory_bytes`` of text and queues in memory. Neither setting affects the result.

    Edge cases: null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows that
    share a ``doc_id`` are deduplicated by taking the maximum text, and rows with a null id are
    dropped. Very long texts are not truncated. Other columns are ignored. Empty input returns no
    rows.
    """
    if not 8 <= length < 2**_COUNT_BITS:
        raise ValueError(f"length must be from 8 to {2**_COUNT_BITS - 1} bytes.")
    spark = docs.sparkSession
    docs = with_columns(
        select_texts_with_unique_ids(docs), text="make_valid_utf8(text)"
    )
    anchor_bytes = max(8, 2 * length // 5)
    with ScratchDir(spark) as scratch:
        extract_anchors = partial(
            _extract_anchors, length=length, anchor_bytes=anchor_bytes
        )
        n_anchors = 2 * count_text_bytes(docs) // (length - anchor_bytes + 2)
        recurring_anchors = find_recurring_keys(
            docs, extract_anchors, n_anchors, _HOME_BITS
        )
        candidates = scratch.table(
            summarise(
                recurring_anchors,
                ["doc_id"],
                anchors="collect_list(key)",
                places="collect_list(place)",
            )
        )
        segments = docs.join(candidates, "doc_id").mapInArrow(
            partial(_split_into_segments, length=length), SEGMENT_SCHEMA
        )
        starts_expr = f"sequence(1, length(body) - {length - 1})"
        windows_expr = (
            f"transform({starts_expr}, start -> substring(body, start, {length}))"
        )
        find_first_occurrences = partial(
            _find_first_occurrences,
            length=length,
            shard_bytes=shard_bytes,
            spill=SpillManager(
                HadoopDirectory(spark, f"{scratch.folder}/queues").uri(), memory_bytes
            ),
        )
        partitioned = partition_segments(
            segments, windows_expr, scratch, _MAX_COPIES, max_per_anchor
        )
        first_occurrence_edges = collect_edges_per_document(
            partitioned.mapInArrow(find_first_occurrences, EDGE_SCHEMA)
        )
        candidates_with_edges = scratch.result(
            candidates.drop("anchors").join(first_occurrence_edges, "doc_id", "left")
        )
    return docs.join(candidates_with_edges, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, length=length),
        f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary",
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[Occurrences]:
    for batch in split_batches(batches, limit=MAX_BATCH_BYTES // 4):
        data, offsets = byte_view(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        if not window_counts.any():
            continue
        anchor_positions = sliding_window_argmin(
            uint64_windows(data) * GOLDEN_GAMMA, length - anchor_bytes + 1
        )
        is_run_start = starts_run(anchor_positions)
        is_run_start[offsets[:-1][window_counts > 0]] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchor_positions)),
            offsets[rows] + window_counts[rows],
        )
        starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
        yield Occurrences(
            hashes=span_hashes(
                data, anchor_positions[starts], np.full(len(starts), anchor_bytes)
            ),
            doc_ids=batch["doc_id"].to_numpy()[rows],
            places=(starts - offsets[rows]) << _COUNT_BITS | (ends - starts),
            indexed=np.ones(len(starts), bool),
        )


def _decode_window_runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = places >> _COUNT_BITS
    return starts, starts + (places & (2**_COUNT_BITS - 1))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one segment for each run of consecutive windows routed to the same shard."""
    for batch in split_batches(batches):
        texts, rows = list(iter_bytes(batch["text"])), pc.list_parent_indices(
            batch["places"]
        )
        places, anchors = (
            batch[name].flatten().to_numpy() for name in ("places", "anchors")
        )
        order = np.lexsort([places, rows := rows.to_numpy()])
        anchors, (starts, ends) = anchors[order], _decode_window_runs(places[order])
        cumulative_gaps = starts - lengths_to_offsets(ends - starts)[:-1]
        run_starts, run_lengths = find_runs(rows, anchors, cumulative_gaps)
        rows = rows[run_starts]
        starts = starts[run_starts]
        ends = ends[run_starts + run_lengths - 1]
        segment_bounds = zip(
            rows.tolist(), starts.tolist(), (ends + length - 1).tolist()
        )
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "lead": np.zeros_like(starts),
                "body": pa.array(
                    [texts[row][start:end] for row, start, end in segment_bounds],
                    pa.binary(),
                ),
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
            }
        )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch) pairs, closing a full shard at the next anchor boundary."""
    shard_id, shard_size, last_anchor = 0, 0, None
    for batch in batches:
        while len(batch):
            anchors = batch["anchor"].to_numpy()
            offsets = byte_view(batch["body"])[1]
            is_new_anchor = np.append(
                anchors[0] != last_anchor, starts_run(anchors)[1:]
            )
            split_index = np.append(
                is_new_anchor & (shard_size + offsets[:-1] > shard_bytes), True
            ).argmax()
            if split_index:
                yield shard_id, batch[:split_index]
            shard_id, shard_size = (
                (shard_id + 1, 0)
                if split_index < len(batch)
                else (shard_id, shard_size + offsets[-1])
            )
            batch = batch[split_index:]
            last_anchor = anchors[-1]


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    spill: SpillManager,
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(
        _assign_shards(batches, shard_bytes), lambda item: item[0]
    ):
        yield from _find_first_occurrences_in_shard(
            (batch for _, batch in shard_batches), length, spill
        )


def _find_first_occurrences_in_shard(
    shard: Iterator[pa.RecordBatch], length: int, spill: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of first-occurrence windows: each segment's windows minus the duplicates."""
    segment_metadata = []

    def iter_pages() -> Iterator[bytes]:
        """Yield the segment bodies with each byte incremented, reserving zero as a terminator."""
        for batch in split_batches(shard, "body", 2 * spill.chunk_rows):
            data, offsets = byte_view(batch["body"])
            segment_metadata.append(
                np.array([*numbers(batch, "doc_id", "start"), np.diff(offsets)])
            )
            yield np.insert(data + 1, offsets[1:], 0).tobytes()

    suffixes = sort_suffixes(iter_pages(), length, spill)
    doc_ids, starts, sizes = np.hstack(segment_metadata)
    yield pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": starts + sizes - length + 1}
    )

    offsets = lengths_to_offsets(sizes + 1)
    position_queue = UniqueKeyQueue(spill, _POSITION, offsets[-1])
    for positions in _later_occurrences(suffixes, length):
        position_queue.push(positions.view(_POSITION))
    for records in position_queue.drain():
        run_starts, run_lengths = find_runs(records["key"] - np.arange(len(records)))
        positions = records["key"][run_starts]
        rows = np.searchsorted(offsets, positions, "right") - 1
        duplicate_starts = starts[rows] + positions - offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": duplicate_starts,
                "end": duplicate_starts + run_lengths,
            }
        )


def _later_occurrences(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], length: int
) -> Iterator[np.ndarray]:
    """Yield all but the earliest position in each run of suffixes sharing ``length`` bytes."""
    earliest_of_open_run = 0
    for positions, lcp_lengths in suffixes:
        positions = np.append(earliest_of_open_run, positions)
        run_starts = np.flatnonzero(np.append(True, lcp_lengths < length))
        earliest = np.minimum.reduceat(positions, run_starts)
        yield positions[
            positions != np.repeat(earliest, np.diff(run_starts, append=len(positions)))
        ]
        earliest_of_open_run = earliest[-1]


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spans = [
            compute_covered_spans(
                np.concatenate([*_decode_window_runs(places), first_occurrence_edges]),
                length,
            )
            for places, first_occurrence_edges in zip(
                to_numpy_arrays(batch["places"]), to_numpy_arrays(batch["edges"])
            )
        ]
        texts_with_gaps = zip(iter_bytes(batch["text"]), map(gaps, spans))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": to_span_array(spans),
                "kept": [
                    b"".join(text[gap] for gap in text_gaps)
                    for text, text_gaps in texts_with_gaps
                ],
            }
        )
