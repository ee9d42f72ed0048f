"""Two skipping techniques for set-similarity joins (Wang, Qin, Lin, Zhang and Chang, 2017).

*Index-level skipping*: a shingle's posting list is split into blocks by set size, and each block
is sorted by the shingle's position in its set. A probe stops scanning a block at the first entry
whose position leaves too few shingles for a match, and skips blocks whose sets are too large.

*Answer-level skipping*: highly similar sets are grouped into a family around a pivot and stored as
deltas from it. The overlap of two pivots is computed once, and the overlap of any two members is
derived from that value and their deltas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from oddsmith.llm.arrays import (
    lengths_to_row_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
)

_BITMAP_BITS = 2048
# Members must normally be similar to their pivot. In a dense cluster (at least _CROWD sets) that
# would produce too many family pairs, so members may differ by up to _CROWD_SPREAD times the
# pivot's size. Bitmap distances become unreliable above _FAMILY_BITS.
_CROWD = 16
_CROWD_SPREAD = 0.6
_FAMILY_BITS = 0.4 * _BITMAP_BITS
_PAIR_BATCH_SIZE = 2**16
_COLUMN_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class JaccardThreshold:
    """Bounds derived from a Jaccard similarity threshold, using exact integer arithmetic."""

    threshold: Fraction

    def prefix_length(self, size: int) -> int:
        """Return the length of the prefix guaranteed to share an element with any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator + 1

    def reach(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares no element before each position."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return np.minimum(
            (sizes - positions) * (denominator + numerator) // numerator - sizes,
            2**31 - 1,
        )

    def allows(self, differences: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether set pairs meet the threshold, given their symmetric difference sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return differences * (denominator + numerator) <= summed_sizes * (
            denominator - numerator
        )


def parity_bitmap(elements: np.ndarray) -> bytes:
    """Build a bitmap in which each element toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric
    difference.
    """
    bit_counts = np.bincount(
        elements.view(np.int64) & (_BITMAP_BITS - 1), minlength=_BITMAP_BITS
    )
    return np.packbits(bit_counts.astype(np.uint8) & 1).tobytes()


def stack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Reshape concatenated bitmap bytes into one row of 64-bit words per bitmap."""
    return bitmaps.view(np.uint64).reshape(-1, _BITMAP_BITS // 64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each row."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def choose_pivots(
    bitmaps: np.ndarray, sizes: np.ndarray, jaccard: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each set to the first highly similar pivot; return the pivots and bitmap distances."""
    pivots = np.arange(len(sizes))
    distances = np.zeros(len(sizes), np.int64)
    unassigned = np.arange(len(sizes))
    while len(unassigned) > 1:
        pivot = unassigned[0]
        pivot_distances = hamming_distance(bitmaps[unassigned], bitmaps[unassigned[0]])
        is_member = jaccard.allows(
            pivot_distances, sizes[unassigned] + sizes[pivot]
        ) & (pivot_distances <= _FAMILY_BITS)
        is_nearby = pivot_distances <= min(_CROWD_SPREAD * sizes[pivot], _FAMILY_BITS)
        if np.count_nonzero(is_nearby) >= _CROWD:
            is_member |= is_nearby
        pivots[unassigned[is_member]], distances[unassigned[is_member]] = (
            pivot,
            pivot_distances[is_member],
        )
        unassigned = unassigned[~is_member]
    return pivots, distances


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries that share a posting list and meet each other's size bound."""
    order = np.lexsort((-max_sizes, sizes, list_ids))
    list_ids = list_ids[order]
    sizes = sizes[order]
    max_sizes = max_sizes[order]
    block_starts, block_lengths = find_runs(list_ids, sizes)
    block_ids = lengths_to_row_indices(block_lengths)
    block_keys = (list_ids << 32 | sizes)[block_starts]
    entry_keys = (block_ids << 32) - max_sizes

    block_counts = np.maximum(
        np.searchsorted(block_keys, list_ids << 32 | max_sizes, "right") - block_ids, 0
    )
    for entry_slice in slice_by_weight(block_counts, _PAIR_BATCH_SIZE):
        probes = entry_slice.start + lengths_to_row_indices(block_counts[entry_slice])
        blocks = concat_ranges(block_ids[entry_slice], block_counts[entry_slice])
        starts = np.maximum(block_starts[blocks], probes + 1)
        stops = np.searchsorted(entry_keys, (blocks << 32) - sizes[probes], "right")
        counts = np.maximum(stops - starts, 0)
        for probe_slice in slice_by_weight(counts, _PAIR_BATCH_SIZE):
            candidates = concat_ranges(starts[probe_slice], counts[probe_slice])
            yield order[np.repeat(probes[probe_slice], counts[probe_slice])], order[
                candidates
            ]


def _isin_sorted(elements: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, elements), mode="clip")
        == elements
    )


class SetFamily(NamedTuple):
    """Delta-encoded sets: a pivot and the elements each member adds (+1) or removes (-1)."""

    set_ids: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    changed: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls, set_ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> SetFamily:
        """Build a family from non-empty sets, using the first as the pivot."""
        sets = [np.sort(elements.view(np.int64)) for elements in sets]
        pivot, deltas = sets[0], []
        for elements in sets:
            deltas += [
                elements[~_isin_sorted(elements, pivot)],
                pivot[~_isin_sorted(pivot, elements)],
            ]
        owners, is_removed = np.divmod(
            lengths_to_row_indices(np.array(list(map(len, deltas)))), 2
        )
        return cls(
            set_ids, copies, pivot, np.concatenate(deltas), owners, 1 - 2 * is_removed
        )

    def only(self, member_mask: np.ndarray) -> SetFamily:
        """Return the members selected by ``member_mask``, encoded against the same pivot."""
        delta_mask = member_mask[self.owners]
        deltas = (
            self.changed[delta_mask],
            (np.cumsum(member_mask) - 1)[self.owners[delta_mask]],
            self.signs[delta_mask],
        )
        return SetFamily(
            self.set_ids[member_mask], self.copies[member_mask], self.pivot, *deltas
        )

    def links(self, other: SetFamily, jaccard: JaccardThreshold) -> np.ndarray:
        """Return a boolean matrix of similar members across two families, excluding self-pairs."""
        summed_sizes = self._sizes()[:, None] + other._sizes()
        pivot_overlap = np.count_nonzero(_isin_sorted(self.pivot, other.pivot))
        overlaps = (
            pivot_overlap
            + self._gains(other)[:, None]
            + other._gains(self)
            + self._joint(other)
        )
        is_similar = jaccard.allows(summed_sizes - 2 * overlaps, summed_sizes)
        return is_similar & (self.set_ids[:, None] != other.set_ids)

    def _total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.set_ids)).astype(np.int64)

    def _sizes(self) -> np.ndarray:
        return len(self.pivot) + self._total(self.signs)

    def _gains(self, other: SetFamily) -> np.ndarray:
        """Return each member's overlap with the other pivot, minus the two pivots' overlap."""
        return self._total(self.signs * _isin_sorted(self.changed, other.pivot))

    def _joint(self, other: SetFamily) -> np.ndarray:
        """Return the pairwise overlap correction for elements that are in both members' deltas."""
        if other is self:
            elements, counts = np.unique(self.changed, return_counts=True)
            shared_elements = elements[counts > 1]
        else:
            shared_elements = np.intersect1d(self.changed, other.changed)
        correction = np.zeros((len(self.set_ids), len(other.set_ids)), np.int64)
        for start in range(0, len(shared_elements), _COLUMN_BATCH_SIZE):
            columns = shared_elements[start : start + _COLUMN_BATCH_SIZE]
            correction += (
                self._sign_matrix(columns) @ other._sign_matrix(columns).T
            ).astype(np.int64)
        return correction

    def _sign_matrix(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.set_ids), len(columns)), np.float32)
        in_columns = _isin_sorted(self.changed, columns)
        matrix[
            self.owners[in_columns], np.searchsorted(columns, self.changed[in_columns])
        ] = self.signs[in_columns]
        return matrix


def split_unconnected_parts(
    left: SetFamily, left_roots: np.ndarray, right: SetFamily, right_roots: np.ndarray
) -> list[tuple[SetFamily, SetFamily]]:
    """Split two families into pairs of subfamilies to compare.

    The pair that lies entirely in the most common component of ``left`` is already connected and
    is omitted.
    """
    roots, counts = np.unique(left_roots, return_counts=True)
    left_mask, right_mask = (
        member_roots == roots[counts.argmax()]
        for member_roots in (left_roots, right_roots)
    )
    if not right_mask.any():
        return [(left, right)]
    pairs = [
        (left.only(~left_mask), right),
        (left.only(left_mask), right.only(~right_mask)),
    ]
    return [pair for pair in pairs if all(len(family.set_ids) for family in pair)]


def iter_connected_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column masks for each connected component of a bipartite adjacency matrix."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.zeros_like(unvisited)
        columns = np.zeros(adjacency.shape[1], bool)
        new_columns = adjacency[unvisited.argmax()]
        while new_columns.any():
            columns |= new_columns
            new_rows = adjacency[:, new_columns].any(axis=1) & ~rows
            rows |= new_rows
            new_columns = adjacency[new_rows].any(axis=0) & ~columns
        unvisited &= ~rows
        yield rows, columns
