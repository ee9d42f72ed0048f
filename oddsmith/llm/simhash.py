"""64-bit SimHash fingerprints and an index for searching them by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from oddsmith.llm.arrays import (
    KeySet,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
)

_PAIR_BATCH_SIZE = 2**20


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of shingles by a weighted majority vote on each bit.

    Votes are stored as prefix sums, so the cost per window is independent of its length.
    """
    in_window = spans_to_mask(len(shingles), starts, ends)
    compacted_indices = lengths_to_offsets(in_window)
    shingles = shingles[in_window]
    weights = weights[in_window]
    starts = compacted_indices[starts]
    ends = compacted_indices[ends]
    fingerprints = np.empty((len(starts), 8), np.uint8)
    votes = np.zeros((len(shingles) + 1, 8), np.int64)
    for byte_index, values in enumerate(shingles.view(np.uint8).reshape(-1, 8).T):
        signs = 2 * np.unpackbits(values).view(np.int8).reshape(-1, 8) - 1
        np.cumsum(signs * weights[:, None], axis=0, out=votes[1:])
        fingerprints[:, byte_index] = np.packbits(votes[ends] > votes[starts])
    return fingerprints.view(np.uint64).ravel()


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over fingerprints grouped by an integer kind.

    Two fingerprints within ``radius`` differ by at most ``radius // blocks`` bits in at least one
    block. Probing every such variant of every block therefore gives no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, kinds: np.ndarray, radius: int, blocks: int
    ):
        self._prints, self._radius = fingerprints, radius
        block_bounds = [64 * block // blocks for block in range(blocks + 1)]
        block_bits = [
            [1 << bit for bit in range(low, high)]
            for low, high in pairwise(block_bounds)
        ]
        probes = [
            (sum(block), sum(flipped))
            for block in block_bits
            for n_flips in range(radius // blocks + 1)
            for flipped in combinations(block, n_flips)
        ]
        self._masks, self._flips = np.array(probes, np.uint64).T
        keys = self._keys(fingerprints[:, None], kinds, np.unique(self._masks))
        order = np.argsort(keys)
        self._entries = order // blocks
        self._known = KeySet(keys)
        self._starts, self._lengths = find_runs(keys[order])

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, kinds: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        table_salts = mix64(kinds.astype(np.uint64) + np.uint64(1))[:, None] * (
            mix64(masks) | np.uint64(1)
        )
        return mix64((fingerprints & masks) ^ table_salts).ravel()

    def near(
        self, fingerprints: np.ndarray, kinds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the distinct (query, entry) index pairs of the same kind within the radius."""
        batch_size = max(1, _PAIR_BATCH_SIZE // (8 * len(self._masks)))
        for batch_start in range(0, len(fingerprints), batch_size):
            query_slice = slice(batch_start, batch_start + batch_size)
            keys = self._keys(
                fingerprints[query_slice, None] ^ self._flips,
                kinds[query_slice],
                self._masks,
            )
            probes, buckets = self._known.find(keys)
            starts = self._starts[buckets]
            lengths = self._lengths[buckets]
            pairs = set()
            for probe_slice in slice_by_weight(lengths, _PAIR_BATCH_SIZE):
                queries = np.repeat(
                    batch_start + probes[probe_slice] // len(self._masks),
                    lengths[probe_slice],
                )
                entries = self._entries[
                    concat_ranges(starts[probe_slice], lengths[probe_slice])
                ]
                in_radius = (
                    np.bitwise_count(fingerprints[queries] ^ self._prints[entries])
                    <= self._radius
                )
                pairs.update(
                    zip(queries[in_radius].tolist(), entries[in_radius].tolist())
                )
            yield from sorted(pairs)
