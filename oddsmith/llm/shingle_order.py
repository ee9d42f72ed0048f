"""A global ordering of a corpus's shingles for prefix filtering, rarest first.

Under any fixed ordering, two similar sets must share an element in their prefixes, so the ordering
never changes the join result. Putting rare shingles first reduces the number of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from oddsmith.llm.batches import numbers, split_batches
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.words import Hashes, shingle_hashes, word_hashes
from oddsmith.operators.frames import summarise

# The broadcast lookup table has a fixed size and holds only the most frequent words and shingles.
_TABLE_SIZE = 2**24
_MAX_COMMON = 2**20
_COUNT_BATCH_BYTES = 16 * 2**20
_MIN_BATCH_FREQUENCY = 3


@dataclass(frozen=True)
class ShingleOrder:
    """A frequency-based ordering; ``levels`` maps a word or shingle hash to log2 of its count."""

    width: int
    levels: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, width: int, scratch: ScratchDir) -> ShingleOrder:
        """Build the ordering from corpus-wide counts of hashes that are frequent within a batch."""
        counts = docs.mapInArrow(
            partial(_count_frequent_hashes, width=width), "hash bigint, count bigint"
        )
        hash_levels = scratch.table(
            summarise(counts, ["hash"], level="tinyint(log2(sum(count)))")
        )
        min_level, n_hashes = 0, 0
        for level, count in sorted(
            hash_levels.groupBy("level").count().collect(), reverse=True
        ):
            n_hashes += count
            if n_hashes > _MAX_COMMON:
                min_level = level + 1
                break
        hashes, levels = numbers(
            hash_levels.filter(f"level >= {min_level}").toArrow(), "hash", "level"
        )
        lookup_table = np.zeros(_TABLE_SIZE, np.uint8)
        np.maximum.at(lookup_table, hashes & (_TABLE_SIZE - 1), levels.astype(np.uint8))
        return cls(width, lookup_table)

    def sets(self, text: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as integer keys that sort in this ordering.

        From high bits to low, a key packs the shingle's frequency level, the summed levels of its
        words, and 53 bits of its hash. The word levels rank the many shingles that were too rare
        to be counted.
        """
        words = word_hashes(pc.ascii_lower(text))
        shingles = shingle_hashes(words, self.width)
        offsets = lengths_to_offsets(words.counts)
        starts = concat_ranges(offsets[:-1], shingles.counts)
        ends = np.minimum(starts + self.width, np.repeat(offsets[1:], shingles.counts))
        cumulative_levels = lengths_to_offsets(self._level(words.values))
        word_levels = np.minimum(
            cumulative_levels[ends] - cumulative_levels[starts], 127
        ).view(np.uint64)
        shingle_levels = np.minimum(self._level(shingles.values), 15).astype(np.uint64)
        return Hashes(
            shingle_levels << 60 | word_levels << 53 | shingles.values >> 11,
            shingles.counts,
        ).as_sets()

    def _level(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[hashes.view(np.int64) & (_TABLE_SIZE - 1)]


def _count_frequent_hashes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_COUNT_BATCH_BYTES):
        hash_arrays = []
        for chunk in split_batches([batch]):
            words = word_hashes(pc.ascii_lower(chunk["text"]))
            hash_arrays += [words.values, *shingle_hashes(words, width).as_sets()]
        hashes = np.concatenate(hash_arrays).view(np.int64)
        hashes.sort()
        shifted = hashes[_MIN_BATCH_FREQUENCY - 1 :]
        frequent = shifted[shifted == hashes[: len(shifted)]]
        starts, counts = find_runs(frequent)
        yield pa.record_batch(
            {"hash": frequent[starts], "count": counts + _MIN_BATCH_FREQUENCY - 1}
        )
