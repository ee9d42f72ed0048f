"""Suffix array and LCP array construction for one shard, by induced sorting in bounded memory.

A suffix is L-type (``_FALLING``) if it is greater than the next one, otherwise S-type
(``_RISING``). An LMS suffix (``_VALLEY``) is an S-type suffix that follows an L-type one. Given the
sorted LMS suffixes, an ascending sweep sorts all L-type suffixes and a descending sweep sorts all
S-type ones: each suffix popped from a priority queue pushes the suffix that starts one symbol
earlier (Nong, Zhang and Chan, 2011). The LMS suffixes are sorted by assigning lexicographic names
to their leading symbols and recursively sorting the suffixes of the much shorter text of names.

The text is only read sequentially (Bingmann, Fischer and Osipov, 2013). Each queued tuple carries
its preceding symbols, back to the previous *sample*. Samples are the LMS positions plus enough
other positions to keep that context short. The recursion sorts all samples, so a tuple that has
used up its context finds its refill at the head of a buffer. At the top level, longest common
prefix (LCP) values are computed for adjacent LMS suffixes and propagated through both sweeps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from oddsmith.llm.arrays import concat_ranges, find_runs, starts_run
from oddsmith.llm.disk_queue import (
    BucketQueue,
    UniqueKeyQueue,
    Page,
    SpillManager,
    RecordBuffer,
)

_FALLING, _RISING, _VALLEY = range(3)
_KEY_VALUE_DTYPE = np.dtype([("key", np.int64), ("value", np.int64)])
_KEYS_PER_SPLITTER = 16


def sort_suffixes(
    pages: Iterable[bytes], max_lcp: int, spill: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return chunks of suffix positions in descending suffix order, with their LCP values.

    Each page holds complete zero-terminated strings, and positions are offsets across all pages.
    An LCP value is relative to the previously emitted suffix, never extends past the end of a
    string and is capped at ``max_lcp``. The pages are consumed eagerly; sorting runs lazily as
    chunks are requested.
    """
    level = _RecursionLevel(
        deque(map(spill.keep, pages)), np.dtype(np.uint8), stride=6, splitters=None
    )
    return (
        (chunk["position"], chunk["common"])
        for chunk in _sorted_suffixes(level, max_lcp, spill)
    )


class _RecursionLevel(NamedTuple):
    """The text at one recursion level. Samples are at most ``stride`` symbols apart."""

    pages: deque[Page]
    symbol: np.dtype
    stride: int
    splitters: np.ndarray | None

    def tuple_type(self) -> np.dtype:
        """Return the suffix dtype: first symbol, its run length and ``left`` preceding symbols."""
        fields = [
            ("position", np.int64),
            ("key", self.symbol),
            ("before", self.symbol, (self.stride,)),
            ("left", self.symbol),
            ("common", np.int16),
            ("run", np.int16),
        ]
        # The item size must be a multiple of the symbol size; only 64-bit symbols need padding.
        return np.dtype(fields, align=self.symbol.itemsize == 8)


def _sorted_suffixes(
    level: _RecursionLevel, max_lcp: int, spill: SpillManager
) -> Iterator[np.ndarray]:
    lms_queue = BucketQueue(spill, level.tuple_type(), level.splitters)
    l_type_refills, s_type_refills, l_type_queue = (
        lms_queue.similar() for _ in range(3)
    )
    for samples, suffix_types in _sorted_samples(level, max_lcp, spill):
        lms_queue.push(samples.compress(suffix_types == _VALLEY))
        l_type_refills.push(samples.compress(suffix_types == _FALLING))
        s_type_refills.push(
            samples.compress((suffix_types != _FALLING) & (samples["key"] > 0))
        )
    for suffixes, is_seed in _InductionSweep(
        lms_queue, l_type_refills, max_lcp, downward=False
    ):
        l_type_queue.push(suffixes.compress(~is_seed))
    for suffixes, _ in _InductionSweep(
        l_type_queue, s_type_refills, max_lcp, downward=True
    ):
        yield suffixes


def _select_samples(symbols: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample positions of a page and the type of every suffix in it."""
    run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    is_s_type = np.append(symbols[run_ends] < symbols[run_ends + 1], True)
    suffix_types = np.repeat(
        is_s_type, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
    ).view(np.uint8)
    suffix_types[1:] += suffix_types[1:] > suffix_types[:-1]
    is_anchor = suffix_types == _VALLEY
    is_anchor[0] = True
    is_anchor[1:] |= symbols[:-1] == 0
    anchors = np.flatnonzero(is_anchor)
    counts = -(-np.diff(anchors, append=len(symbols)) // stride)
    return np.repeat(anchors, counts) + stride * concat_ranges(0, counts), suffix_types


def _windows(symbols: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)])
    # View each window as one item so that it is copied as a block instead of symbol by symbol.
    window_view = np.ndarray(
        len(symbols), f"V{width * symbols.itemsize}", padded, 0, padded.strides
    )
    return window_view[positions].view(symbols.dtype).reshape(len(positions), width)


def _make_key_value_records(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        np.stack([keys, values], axis=1, dtype=np.int64).view(_KEY_VALUE_DTYPE).ravel()
    )


def _values_by_key(queue: BucketQueue) -> RecordBuffer:
    values = RecordBuffer(queue.spill, np.int64)
    for records in queue.drain():
        values.append(records["value"])
    return values


def _enqueue_sample_keys(
    level: _RecursionLevel, spill: SpillManager
) -> tuple[BucketQueue, int, list[Page]]:
    """Enqueue each sample, keyed by its next ``stride + 1`` symbols and the last one's suffix type.

    String terminators need no name and are skipped. Returns the queue, the number of enqueued
    samples and, for each page, a mask of the samples that were enqueued.
    """
    width = (level.stride + 2) * level.symbol.itemsize
    key_type = np.dtype(">u8" if width == 8 else f"S{width}")
    dtype = np.dtype(
        [("key", key_type.newbyteorder("=")), ("index", np.int64), ("ends", bool)]
    )
    pending = RecordBuffer(spill, dtype)
    page_masks = []
    splitter_candidates = []
    rng = np.random.default_rng(0)
    for _ in range(len(level.pages)):
        data = spill.take(level.pages.popleft())
        level.pages.append(spill.keep(data))
        symbols = np.frombuffer(data, level.symbol)
        positions, suffix_types = _select_samples(symbols, level.stride)
        is_named = symbols[positions] > 0
        page_masks.append(spill.keep(is_named.tobytes()))
        distance_to_end = (
            positions[~is_named][np.cumsum(~is_named)[is_named]] - positions[is_named]
        )
        positions = positions[is_named]
        reaches_end = distance_to_end <= level.stride

        keys = _windows(symbols, positions, level.stride + 2)
        keys[:, -1] = (
            suffix_types.take(positions + level.stride, mode="clip") != _FALLING
        )
        keys[reaches_end] *= (
            np.arange(level.stride + 2) < distance_to_end[reaches_end, None]
        )
        records = np.empty(len(positions), dtype)
        records["key"] = (
            keys.astype(level.symbol.newbyteorder(">")).view(key_type).ravel()
        )
        records["index"], records["ends"] = (
            len(pending) + np.arange(len(positions)),
            reaches_end,
        )
        pending.append(records)
        sampling_rate = _KEYS_PER_SPLITTER / spill.chunk_rows
        splitter_candidates.append(
            records["key"][rng.random(len(positions)) < sampling_rate]
        )

    splitters = np.sort(
        np.concatenate([np.zeros(1, dtype["key"]), *splitter_candidates])
    )[::_KEYS_PER_SPLITTER]
    queue = BucketQueue(spill, dtype, np.unique(splitters))
    count = len(pending)
    while pending:
        queue.push(pending.pop(spill.chunk_rows))
    return queue, count, page_masks


def _rank_samples(level: _RecursionLevel, spill: SpillManager) -> RecordBuffer:
    """Return the rank of every sample except string terminators, in text order."""
    by_key, count, page_masks = _enqueue_sample_keys(level, spill)
    by_index = UniqueKeyQueue(spill, _KEY_VALUE_DTYPE, count)
    chunk_max_names, last_key = [0], None
    for records in by_key.drain():
        is_new = starts_run(records["key"]) | records["ends"]
        is_new[0] = (
            last_key is None or records["key"][0] != last_key or records["ends"][0]
        )
        names = chunk_max_names[-1] + np.cumsum(is_new)
        by_index.push(_make_key_value_records(records["index"], names))
        chunk_max_names.append(int(names[-1]))
        last_key = records["key"][-1]
    names = _values_by_key(by_index)
    if chunk_max_names[-1] == count:
        for page_mask in page_masks:
            spill.take(page_mask)
        return names

    symbol_dtype = np.dtype(np.uint32 if count < 2**32 else np.uint64)
    pages = deque()
    length = 0
    for page_mask in page_masks:
        is_named = np.frombuffer(spill.take(page_mask), bool)
        page = np.zeros(len(is_named), symbol_dtype)
        page[is_named] = names.pop(int(is_named.sum()))
        pages.append(spill.keep(page.tobytes()))
        length += len(page)
    reduced = _RecursionLevel(
        pages,
        symbol_dtype,
        stride=3,
        splitters=np.unique(chunk_max_names).astype(symbol_dtype),
    )
    by_position = UniqueKeyQueue(spill, _KEY_VALUE_DTYPE, length)
    for suffixes in _sorted_suffixes(reduced, 0, spill):
        by_position.push(
            _make_key_value_records(
                suffixes["position"], count - np.arange(len(suffixes))
            )
        )
        count -= len(suffixes)
    return _values_by_key(by_position)


def _sorted_samples(
    level: _RecursionLevel, max_lcp: int, spill: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sample tuples and suffix types, ascending. Terminators come first, in text order."""
    ranks = _rank_samples(level, spill)
    tuple_type = level.tuple_type()
    dtype = np.dtype(
        [
            ("key", np.int64),
            ("suffix", f"V{tuple_type.itemsize}"),
            ("kind", np.uint8),
            ("prefix", f"V{max_lcp + 1}"),
        ]
    )
    by_rank = UniqueKeyQueue(spill, dtype, len(ranks))
    page_offset = 0
    while level.pages:
        symbols = np.frombuffer(spill.take(level.pages.popleft()), level.symbol)
        positions, suffix_types = _select_samples(symbols, level.stride)
        prev_positions = np.roll(positions, 1)
        suffixes = np.zeros(len(positions), tuple_type)
        suffixes["position"], suffixes["key"] = (
            page_offset + positions,
            symbols[positions],
        )
        suffixes["before"] = _windows(symbols, prev_positions, level.stride)
        suffixes["left"] = (positions - prev_positions) * (symbols[prev_positions] > 0)
        page_offset = page_offset + len(symbols)
        is_end = suffixes["key"] == 0
        yield suffixes.compress(is_end), suffix_types[positions[is_end]]

        suffixes, positions, end_positions = (
            suffixes.compress(~is_end),
            positions[~is_end],
            positions[is_end],
        )
        records = np.empty(len(positions), dtype)
        if max_lcp:
            # Cap the LCP at the end of the string, even if the adjacent suffix matches further.
            suffixes["common"] = np.minimum(
                end_positions[np.cumsum(is_end)[~is_end]] - positions, max_lcp
            )
            suffixes["run"] = _compute_run_lengths(symbols, positions, max_lcp)
            records["prefix"] = _windows(symbols, positions, max_lcp + 1).view(
                dtype["prefix"]
            )[:, 0]
        records["key"], records["kind"] = (
            ranks.pop(len(positions)),
            suffix_types[positions],
        )
        records["suffix"] = suffixes.view(dtype["suffix"])
        by_rank.push(records)

    last_prefix = np.zeros(max_lcp + 1, np.uint8)
    for records in by_rank.drain():
        suffixes = records["suffix"].copy().view(tuple_type)
        suffix_types = records["kind"].copy()
        if max_lcp and len(lms_rows := np.flatnonzero(suffix_types == _VALLEY)):
            prefixes = (
                records["prefix"][lms_rows].view(np.uint8).reshape(-1, max_lcp + 1)
            )
            lcp = _adjacent_lcp_lengths(prefixes, last_prefix)
            suffixes["common"][lms_rows] = np.minimum(suffixes["common"][lms_rows], lcp)
            last_prefix = prefixes[-1]
        yield suffixes, suffix_types


def _compute_run_lengths(
    symbols: np.ndarray, positions: np.ndarray, limit: int
) -> np.ndarray:
    """Return the run length from each position, up to ``limit``. None may be a terminator."""
    lengths = np.ones(len(positions), np.int16)
    equals_next = symbols[1:] == symbols[:-1]
    run_rows = np.flatnonzero(equals_next[positions])
    run_ends = np.flatnonzero(equals_next[:-1] > equals_next[1:]) + 1
    starts = positions[run_rows]
    lengths[run_rows] = np.minimum(
        run_ends[np.searchsorted(run_ends, starts)] - starts + 1, limit
    )
    return lengths


def _adjacent_lcp_lengths(prefixes: np.ndarray, prev_prefix: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row, ignoring the last column."""
    mismatches = np.empty(prefixes.shape, bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:])
    mismatches[0], mismatches[:, -1] = prefixes[0] != prev_prefix, True
    return mismatches.argmax(axis=1)


class _InductionSweep:
    """Merges sorted seeds with the suffixes they induce, yielding ``(suffixes, is_seed)`` chunks."""

    def __init__(
        self, seeds: BucketQueue, refills: BucketQueue, max_lcp: int, downward: bool
    ):
        self._seeds = seeds
        self._refills = refills
        self._queue = seeds.similar()
        self._downward = downward
        self._prefixes = _LcpInducer(max_lcp, downward) if max_lcp else None

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for bucket in range(self._queue.bucket_count)[:: -1 if self._downward else 1]:
            if self._queue.buckets.get(bucket) or self._seeds.buckets.get(bucket):
                yield from (
                    self._one_symbol(bucket)
                    if bucket % 2
                    else self._many_symbols(bucket)
                )

    def _inducers(
        self, suffixes: np.ndarray, is_seed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose predecessor is induced in this sweep, and those predecessors."""
        keys = suffixes["key"].copy()
        context_lengths = suffixes["left"].copy()
        prev_symbols = _preceding_symbols(suffixes, context_lengths)
        is_ahead = prev_symbols < keys if self._downward else prev_symbols > keys
        rows = np.flatnonzero(
            (context_lengths > 0) & (is_ahead | ((prev_symbols == keys) & ~is_seed))
        )
        if self._prefixes:
            rows = rows[np.argsort(prev_symbols[rows], kind="stable")]
        induced = suffixes.take(rows)
        induced["position"] -= 1
        induced["key"], induced["left"] = (
            prev_symbols.take(rows),
            context_lengths.take(rows) - 1,
        )
        return rows, induced

    def _one_symbol(self, bucket: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Stream a single-symbol bucket. Its suffixes arrive sorted, so it can be of any size."""
        for source, from_seeds in ((self._queue, False), (self._seeds, True)):
            while buffer := source.buckets[bucket]:
                suffixes = buffer.pop(
                    source.spill.chunk_rows, from_end=from_seeds and self._downward
                )
                is_seed = np.full(len(suffixes), from_seeds)
                if not from_seeds:
                    exhausted_rows = np.flatnonzero(suffixes["left"] == 0)
                    refills = self._refills.buckets[bucket].pop(
                        len(exhausted_rows), self._downward
                    )
                    _refill_symbols(suffixes, exhausted_rows, refills)
                rows, induced = self._inducers(suffixes, is_seed)
                if self._prefixes:
                    self._prefixes.settle(suffixes, from_seeds)
                    self._prefixes.induce(suffixes, rows, induced)
                self._queue.push(induced)
                yield suffixes, is_seed

    def _many_symbols(self, bucket: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort a bucket of rare symbols, which fits in memory with the suffixes induced into it."""
        queued = self._queue.buckets[bucket].pop(len(self._queue.buckets[bucket]))
        seeds, refills = (
            buffer.pop(len(buffer), self._downward)
            for buffer in (self._seeds.buckets[bucket], self._refills.buckets[bucket])
        )
        refills = refills.take(np.argsort(refills["position"]))
        refill_positions = refills["position"].copy()
        batches = [seeds, queued]
        successors = [np.arange(len(seeds) + len(queued))]
        row_offset = 0
        for batch in batches:
            if batch is not seeds:
                exhausted_rows = np.flatnonzero(batch["left"] == 0)
                refill_rows = np.searchsorted(
                    refill_positions, batch["position"][exhausted_rows]
                )
                _refill_symbols(batch, exhausted_rows, refills.take(refill_rows))
            rows, induced = self._inducers(batch, np.full(len(batch), batch is seeds))
            in_bucket = self._queue.lie_in_gap(induced["key"], bucket)
            if in_bucket.any():
                batches.append(induced.compress(in_bucket))
                successors.append(row_offset + rows[in_bucket])
            row_offset += len(batch)

        suffixes = np.frombuffer(
            b"".join(batch.tobytes() for batch in batches), seeds.dtype
        )
        # For equal symbols, queued suffixes sort first, then those induced here, then the seeds.
        tiebreakers = np.full(len(suffixes), len(queued))
        tiebreakers[: len(seeds)] += 1 + np.arange(len(seeds))
        tiebreakers[len(seeds) : len(seeds) + len(queued)] = np.arange(len(queued))
        symbols = suffixes["key"].astype(np.int64) * (-1 if self._downward else 1)
        keys = (symbols - symbols.min()) * (len(suffixes) + 1) + tiebreakers
        order = _sort_by_prefix_doubling(keys, np.concatenate(successors))
        suffixes = suffixes.take(order)
        is_seed = order < len(seeds)
        _, induced = self._inducers(suffixes, is_seed)
        self._queue.push(
            induced.compress(~self._queue.lie_in_gap(induced["key"], bucket))
        )
        yield suffixes, is_seed


def _preceding_symbols(suffixes: np.ndarray, context_lengths: np.ndarray) -> np.ndarray:
    """Return the last context symbol of each tuple, or an arbitrary value if it has none."""
    field_offset = suffixes.dtype.fields["before"][1] // context_lengths.itemsize
    step = suffixes.itemsize // context_lengths.itemsize
    return suffixes.view(context_lengths.dtype).take(
        np.arange(field_offset - 1, step * len(context_lengths), step) + context_lengths
    )


def _refill_symbols(
    suffixes: np.ndarray, rows: np.ndarray, refills: np.ndarray
) -> None:
    void_dtype = f"V{suffixes.dtype['before'].itemsize}"
    suffixes["before"].view(void_dtype)[:, 0][rows] = refills["before"].view(
        void_dtype
    )[:, 0]
    suffixes["left"][rows] = refills["left"]


def _sort_by_prefix_doubling(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort by key, breaking ties by successor rank and doubling the lookahead each round."""
    order = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = rows = order[tied][key_order]
        starts, lengths = find_runs(keys[key_order])
        ranks[rows] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        rows = order[tied]
        keys = ranks[rows] * len(ranks) + ranks[successors[rows]]
        successors[rows] = successors[successors[rows]]
    return order


class _LcpInducer:
    """Induces LCP values during a sweep over a byte text (Fischer, 2011).

    The LCP of adjacent suffixes in a bucket is one plus the minimum LCP between their inducers.
    """

    def __init__(self, max_lcp: int, downward: bool):
        self._depth, self._downward = max_lcp, downward
        self._least_since_induced = np.full(256, -1, np.int16)
        self._last_source: tuple[int, bool] | None = None
        self._last_run = self._held_over = 0

    def settle(self, suffixes: np.ndarray, from_seeds: bool) -> None:
        """Adjust a chunk's LCP values in place so each is relative to the previous suffix swept."""
        lcp = suffixes["common"]
        symbol = int(suffixes["key"][0])
        if from_seeds:
            if self._downward:
                lcp[:], self._held_over = np.append(self._held_over, lcp[:-1]), lcp[-1]
            if self._last_source == (symbol, False):
                # An L-type and an S-type suffix can only share a run of their first symbol.
                lcp[0] = min(self._last_run, suffixes["run"][0])
            elif self._last_source != (symbol, True):
                lcp[0] = 0
        self._last_source, self._last_run = (symbol, from_seeds), suffixes["run"][-1]

    def induce(
        self, suffixes: np.ndarray, rows: np.ndarray, induced: np.ndarray
    ) -> None:
        """Set the LCP values and run lengths of ``induced``, which must be grouped by symbol."""
        lcp = np.append(suffixes["common"], np.int16(self._depth))
        symbols = induced["key"]
        pending_min = self._least_since_induced
        starts, lengths = find_runs(symbols)
        range_min = np.roll(np.minimum.reduceat(lcp, rows + 1), 1)
        min_from_start = np.minimum.accumulate(lcp)
        range_min[starts] = np.minimum(
            pending_min[symbols[starts]], min_from_start[rows[starts]]
        )
        induced["common"] = np.minimum(range_min + 1, self._depth)
        extends_run = symbols == suffixes["key"][0]
        induced["run"] = np.minimum(induced["run"] * extends_run + 1, self._depth)

        min_to_end = np.minimum.accumulate(lcp[::-1])[::-1]
        np.minimum(pending_min, min_from_start[-1], out=pending_min)
        pending_min[symbols[starts]] = min_to_end[rows[starts + lengths - 1] + 1]
