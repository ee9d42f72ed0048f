"""NumPy idioms for the work inside tasks: hashes, runs and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_32_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Running totals from 0, one more than there are lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def starts_run(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal rows."""
    starts = np.flatnonzero(starts_run(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and exclusive end of every maximal run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most ``limit`` or hold a single row."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where each window of ``width`` hashes has its least upper half; the leftmost on ties."""
    least = (hashes & ~LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & LOW_32_MASK).view(np.int64)


class KeySet:
    """Distinct hashes in order, behind a table that turns away most absent ones in one step."""

    def __init__(self, hashes: np.ndarray):
        ordered = np.sort(hashes)
        self.keys = ordered[starts_run(ordered)]
        self._present = np.zeros(8 << len(self.keys).bit_length(), bool)
        self._present[self._slots(self.keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The indices of those ``hashes`` that are in the set, and their indices in ``keys``."""
        likely = np.flatnonzero(self._present[self._slots(hashes)])
        places = np.minimum(
            np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1
        )
        found = self.keys[places] == hashes[likely]
        return likely[found], places[found]
