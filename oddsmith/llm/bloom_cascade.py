"""Exact set membership without a join, for keys from a universe that is known in advance.

The first Bloom filter holds the member keys. The second holds the first filter's false positives
from the universe, the third holds the member keys that pass the second, and so on until a level has
no false positives. A key is a member if it passes an odd number of consecutive levels (Larisch et
al., "CRLite", 2017). Construction and lookups use only DataFrame operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.scratch import ScratchDir
from oddsmith.operators.frames import project, summarise

# The filters are embedded in the query plan. This limit fits roughly ten million member keys.
MAX_CASCADE_BYTES = 64 * 2**20


def _bit_index(key: Column, depth: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(depth), probe), F.lit(64 * n_words))


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    probes: int
    words: tuple[int, ...]

    def passes(self, key: Column) -> Column:
        # Send the words to the JVM as one string, which is constant-folded into an array literal.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.depth, probe, len(self.words))
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            return F.bit_get(word, (bit % 64).cast("int")) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


def _build_level(
    keys: DataFrame, depth: int, n_probes: int, n_words: int
) -> _BloomLevel:
    key_probes = project(keys, "key", probe=f"explode(sequence(1, {n_probes}))")
    bits = key_probes.select(
        _bit_index(F.col("key"), depth, F.col("probe"), n_words).alias("bit")
    )
    masks = project(bits, word="bit div 64", mask="shiftleft(1L, int(bit % 64))")
    mask_by_word = dict(summarise(masks, ["word"], mask="bit_or(mask)").collect())
    return _BloomLevel(
        depth, n_probes, tuple(mask_by_word.get(word, 0) for word in range(n_words))
    )


@dataclass(frozen=True)
class BloomCascade:
    """Alternating Bloom filters that distinguish member keys from the rest of a known universe."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
    ) -> BloomCascade:
        """Build a cascade that identifies the ``listed`` member keys within ``universe``.

        Both DataFrames have a single non-null column, ``key``, which may contain duplicates.

        Each level is sized to produce about half as many false positives as it has keys. The
        cascade therefore grows linearly with the member count and only logarithmically with the
        universe size. Only keys that pass the first level are ever shuffled.
        """
        levels: list[_BloomLevel] = []
        with ScratchDir(listed.sparkSession) as scratch:
            included, excluded = scratch.table(listed.distinct()), universe
            n_excluded = universe.select(F.approx_count_distinct("key")).first()[0]
            while n_included := included.count():
                n_probes = math.ceil(math.log2(max(2 * n_excluded / n_included, 2)))
                n_words = math.ceil(n_included * n_probes / math.log(2) / 64)
                if (
                    8 * (n_words + sum(len(level.words) for level in levels))
                    > max_bytes
                ):
                    raise ValueError(
                        f"The cascade needs over {max_bytes} bytes; split the list."
                    )
                levels.append(_build_level(included, len(levels), n_probes, n_words))
                false_positives = excluded.filter(levels[-1].passes(F.col("key")))
                if excluded is universe:
                    false_positives = false_positives.distinct().join(
                        included, "key", "left_anti"
                    )
                included, excluded, n_excluded = (
                    scratch.table(false_positives),
                    included,
                    n_included,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. The result is exact for every key in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
