"""Vectorized 64-bit hashing of words and word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oddsmith.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    starts_run,
)


class Hashes(NamedTuple):
    """The concatenated hashes of several texts, with the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        offsets = lengths_to_offsets(self.counts).tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def as_sets(self) -> list[np.ndarray]:
        """Return each text's distinct hashes in ascending order."""
        return [hashes[starts_run(hashes)] for hashes in map(np.sort, self.per_text())]


def byte_view(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    binary = text.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span. Spans can be of any length but must be non-empty."""
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    values = uint64_windows(data)[
        np.repeat(starts, block_counts) + (block_indices << 3)
    ]
    values[offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    values = mix64(mix64(values) + block_indices.view(np.uint64) * GOLDEN_GAMMA)
    sums = np.diff(np.cumsum(values)[offsets[1:] - 1], prepend=np.uint64(0))
    return mix64(sums + lengths.view(np.uint64))


def find_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values, splitting at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def word_hashes(text: pa.Array) -> Hashes:
    """Split each text on ASCII whitespace and hash the words."""
    data, offsets = byte_view(text)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    starts, lengths = find_spans(in_word, offsets)
    return Hashes(
        span_hashes(data, starts, lengths), np.diff(np.searchsorted(starts, offsets))
    )


def _rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words by recursively combining half-width windows."""
    if width == 1:
        return words
    half = width // 2
    half_hashes = _rolling_hashes(words, width - half)
    return mix64(
        half_hashes[:-half] * GOLDEN_GAMMA + half_hashes[half:] + np.uint64(width)
    )


def window_hashes(words: Hashes, width: int) -> Hashes:
    """Hash every window of ``width`` words in each text, in order; shorter texts yield none."""
    counts = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    return Hashes(_rolling_hashes(words.values, width)[starts], counts)


def shingle_hashes(words: Hashes, width: int) -> Hashes:
    """Like :func:`window_hashes`, but a non-empty text under ``width`` words yields one shingle."""
    values, counts = window_hashes(words, width)
    is_short = (counts == 0) & (words.counts > 0)
    spans = zip(
        lengths_to_offsets(words.counts)[:-1][is_short], words.counts[is_short].tolist()
    )
    short_hashes = [
        _rolling_hashes(words.values[start : start + count], count)[0]
        for start, count in spans
    ]
    return Hashes(
        np.insert(values, lengths_to_offsets(counts)[:-1][is_short], short_hashes),
        counts + is_short,
    )
