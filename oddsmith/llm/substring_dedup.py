"""Remove word sequences that occur more than once, using fixed-size blocks as anchors.

Every document is split into non-overlapping blocks of half a window, which are indexed. A full
window always contains a complete block, so probing the index with the block at every word position
finds all duplicates. Each hit is then extended word by word, left and right, against the other
hits of its block. A match that reaches the window length is a duplicate, and adjacent duplicates
are merged into maximal spans. Hashes only select candidates; extension compares the actual words.

Hits are never compared pairwise. The hits of a block are sorted by context, which places each next
to its longest matches, and only two copies of an identical context are kept (see
:mod:`oddsmith.llm.segments`). The cost is linear, not quadratic, in a passage's number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
    find_true_spans,
    sliding_window_argmin,
)
from oddsmith.llm.batches import (
    to_numpy_arrays,
    iter_bytes,
    list_lengths,
    numbers,
    split_batches,
    align_batches_to_groups,
)
from oddsmith.llm.corpus import select_texts_with_unique_ids, count_text_bytes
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
from oddsmith.llm.words import window_hashes, word_hashes
from oddsmith.operators.frames import with_columns, summarise

_BYTES_PER_WORD = 6
_MAX_COPIES = 2
_HIT_BATCH_SIZE = 2**13
_NO_HIT = np.iinfo(np.uint64).max


def remove_repeated_words(
    docs: DataFrame, window: int = 35, max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the removed word ``spans`` and ``kept`` text per document.

    A word is removed if it is part of ``window`` consecutive words that also occur at any other
    position, in the same document or another. Every occurrence is removed, including the first.
    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. Spans are maximal, and the remaining words are joined by single spaces.

    Edge cases: null text has no words, and invalid UTF-8 is replaced with U+FFFD. Rows that share
    a ``doc_id`` are deduplicated by taking the maximum text, and rows with a null id are dropped.
    Very long texts are not truncated. Other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least one word.")
    docs = with_columns(
        select_texts_with_unique_ids(docs), text="make_valid_utf8(text)"
    )
    tasks = _BlockTasks(window)
    with ScratchDir(docs.sparkSession) as scratch:
        recurring_blocks = find_recurring_keys(
            docs, tasks.probes, count_text_bytes(docs) // _BYTES_PER_WORD
        )
        hits = scratch.table(
            summarise(
                recurring_blocks,
                ["doc_id"],
                anchors="collect_list(key)",
                places="collect_list(place)",
            )
        )
        segments = docs.join(hits, "doc_id").mapInArrow(
            tasks.surroundings, SEGMENT_SCHEMA
        )
        words_expr = "split(string(body), ' ')"
        windows_expr = f"""transform(
            sequence(1, size({words_expr}) - {window - 1}),
            start -> binary(array_join(slice({words_expr}, start, {window}), ' ')))"""
        partitioned = partition_segments(
            segments, windows_expr, scratch, _MAX_COPIES, max_per_anchor
        )
        unique_edges = collect_edges_per_document(
            partitioned.mapInArrow(tasks.unique_windows, EDGE_SCHEMA)
        )
        hits_with_edges = scratch.result(
            hits.drop("anchors").join(unique_edges, "doc_id", "left")
        )
    return docs.join(hits_with_edges, "doc_id", "left").mapInArrow(
        tasks.remove,
        f"doc_id bigint, n_words bigint, spans {SPANS_SCHEMA}, kept string",
    )


@dataclass(frozen=True)
class _BlockTasks:
    """Executor-side batch functions for a given window length."""

    window: int

    @property
    def block(self) -> int:
        """The largest block length for which every window contains a complete block."""
        return (self.window + 1) // 2

    @property
    def margin(self) -> int:
        """The number of words a hit must extend, left and right combined, to fill a window."""
        return self.window - self.block

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Hash the block at every word position, indexing those at multiples of the block length."""
        for batch in split_batches(batches):
            hashes, counts = window_hashes(word_hashes(batch["text"]), self.block)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            positions = concat_ranges(0, counts)
            yield Occurrences(hashes, doc_ids, positions, positions % self.block == 0)

    def surroundings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each hit with its context, assigning every window to its lowest-ranked hit."""
        for batch in split_batches(batches):
            doc_words = [text.split() for text in iter_bytes(batch["text"])]
            word_counts = np.array(list(map(len, doc_words)))
            offsets = lengths_to_offsets(word_counts)
            hits = np.repeat(offsets[:-1], list_lengths(batch["places"]))
            hits += batch["places"].flatten().to_numpy()
            anchors, ranks = np.zeros(offsets[-1], np.int64), np.full(
                offsets[-1], _NO_HIT
            )
            anchors[hits] = batch["anchors"].flatten().to_numpy()
            ranks[hits] = mix64(anchors[hits].view(np.uint64)) >> 1

            window_starts = concat_ranges(
                offsets[:-1], np.maximum(word_counts - self.window + 1, 0)
            )
            min_hits = sliding_window_argmin(ranks, self.margin + 1)[window_starts]
            window_starts, min_hits = (
                values[ranks[min_hits] != _NO_HIT]
                for values in (window_starts, min_hits)
            )
            run_starts, run_lengths = find_runs(min_hits)
            window_starts, min_hits = window_starts[run_starts], min_hits[run_starts]
            rows = np.searchsorted(offsets, window_starts, "right") - 1
            starts = window_starts - offsets[rows]
            segment_bounds = zip(
                rows.tolist(),
                starts.tolist(),
                (starts + run_lengths + self.window - 1).tolist(),
            )
            bodies = [
                b" ".join(doc_words[row][start:end])
                for row, start, end in segment_bounds
            ]
            yield pa.record_batch(
                {
                    "anchor": anchors[min_hits],
                    "lead": min_hits - window_starts,
                    "body": pa.array(bodies, pa.binary()),
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                }
            )

    def unique_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges of the windows around each hit that no other hit matches."""
        for batch in align_batches_to_groups(batches, "anchor"):
            group_sizes = find_runs(batch["anchor"].to_numpy())[1]
            offsets = lengths_to_offsets(group_sizes)
            for group_slice in slice_by_weight(group_sizes, _HIT_BATCH_SIZE):
                hits = batch[offsets[group_slice.start] : offsets[group_slice.stop]]
                is_unique = np.pad(self._unmatched(hits), ((0, 0), (0, 1)))
                run_starts, run_ends = find_true_spans(is_unique.ravel())
                rows, columns = np.divmod(run_starts, is_unique.shape[1])
                body_starts, anchor_offsets = numbers(hits, "start", "lead")
                starts = (body_starts + anchor_offsets - self.margin)[rows] + columns
                yield pa.record_batch(
                    {
                        "doc_id": hits["doc_id"].take(rows),
                        "start": starts,
                        "end": starts + run_ends - run_starts,
                    }
                )

    def _unmatched(self, hits: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the windows that lie within their hit's segment and occur only once.

        The mask has one row per hit and one column per window around it, from left to right.
        """
        anchors, anchor_offsets = numbers(hits, "anchor", "lead")
        words = pc.split_pattern(hits["body"], " ")
        group = lengths_to_row_indices(find_runs(anchors)[1])
        word_counts = list_lengths(words)
        start_columns = self.margin - anchor_offsets
        # One row of dictionary-encoded words per hit, aligned on the block and padded with -1.
        word_ids = np.full((len(hits), self.window + self.margin), -1, np.int32)
        word_ids[
            lengths_to_row_indices(word_counts),
            concat_ranges(start_columns, word_counts),
        ] = (
            words.flatten().dictionary_encode().indices
        )
        left_extension = _MatchExtension(group, word_ids[:, : self.margin][:, ::-1])
        right_extension = _MatchExtension(group, word_ids[:, self.margin :])

        unmatched = (word_ids[:, : self.margin + 1] >= 0) & (
            word_ids[:, self.window - 1 :] >= 0
        )
        for column in range(self.margin + 1):
            left_classes = left_extension.classes(self.margin - column)
            right_classes = right_extension.classes(self.block + column)
            window_classes = np.unique_inverse(
                left_classes * (len(hits) + 1) + right_classes
            ).inverse_indices
            unmatched[:, column] &= np.bincount(window_classes)[window_classes] == 1
        return unmatched

    def remove(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the windows that contain a hit and were not marked as unique."""
        for batch in split_batches(batches):
            word_counts, spans, kept_texts = [], [], []
            hits_with_edges = zip(
                to_numpy_arrays(batch["places"]), to_numpy_arrays(batch["edges"])
            )
            for text, (hits, unique_edges) in zip(
                iter_bytes(batch["text"]), hits_with_edges
            ):
                words = text.split()
                candidate_edges = compute_covered_spans(
                    np.concatenate([hits, hits + 1]), self.margin + 1
                ).ravel()
                candidate_edges = np.clip(
                    candidate_edges - self.margin,
                    0,
                    max(len(words) - self.window + 1, 0),
                )
                word_counts.append(len(words))
                spans.append(
                    compute_covered_spans(
                        np.concatenate([candidate_edges, unique_edges]), self.window
                    )
                )
                fragments = (b" ".join(words[gap]) for gap in gaps(spans[-1]))
                kept_texts.append(b" ".join(filter(None, fragments)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_counts,
                    "spans": to_span_array(spans),
                    "kept": pa.array(kept_texts, pa.binary()).view(pa.string()),
                }
            )


class _MatchExtension:
    """Match lengths between each group's hits in one direction, given by the order of ``words``."""

    def __init__(self, group: np.ndarray, words: np.ndarray):
        rows = np.ascontiguousarray(np.column_stack([group.astype(np.int32), words]))
        self._order = np.argsort(rows.view(f"S{rows.shape[1] * 4}").ravel())
        sorted_rows = rows[self._order]
        mismatches = np.pad(
            sorted_rows[1:] != sorted_rows[:-1], ((1, 0), (0, 1)), constant_values=True
        )
        self._reach = mismatches.argmax(axis=1) - 1

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids, shared by a group's hits whose word prefixes match."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._reach < prefix_length)
        return class_ids
