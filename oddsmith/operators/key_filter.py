"""A Bloom filter for pre-filtering a large table by key without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.runtime import materialize

# Gives a false positive rate of about 1 in 400.
KEYS_PER_BLOCK = 40
# Caps the broadcast at about 50 MB. The false positive rate rises beyond 20 million keys.
MAX_BLOCKS = 2**19

# A key sets one bit in each of its block's eight words.
_BITS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))"
    for n in range(8)
}
_IS_SET = " AND ".join(f"({word} & {bit}) != 0" for word, bit in _BITS.items())


class KeyBloomFilter:
    """A split-block Bloom filter over a DataFrame's ``keys``. Null keys match each other.

    It splits any table into ``possible`` and ``impossible`` matches without a shuffle. Possible
    matches include false positives, so callers that need exact matches must still compare keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._types = rows.select(*keys).dtypes
        keys_sql = ", ".join(f"`{key}`" for key in keys)
        n_blocks = min(MAX_BLOCKS, rows.count() // KEYS_PER_BLOCK + 1)
        self._hashes = {
            "_block": f"pmod(xxhash64({keys_sql}), {n_blocks})",
            "_bits": f"xxhash64(0, {keys_sql})",
        }
        word_aggs = {word: f"bit_or({bit})" for word, bit in _BITS.items()}
        blocks_df = summarise(project(rows, **self._hashes), ["_block"], **word_aggs)
        self._blocks = materialize(blocks_df.withColumnRenamed("_block", "_number"))

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._tested(rows, "semi") if self._hashes_alike(rows) else rows

    def impossible(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``possible``: rows whose key is definitely not in the filter."""
        return self._tested(rows, "anti") if self._hashes_alike(rows) else rows.limit(0)

    def _hashes_alike(self, rows: DataFrame) -> bool:
        """Check that key types match, since equal values of different types hash differently."""
        return rows.select(*self._keys).dtypes == self._types

    def _tested(self, rows: DataFrame, how: str) -> DataFrame:
        might_contain = F.expr(f"_block = _number AND {_IS_SET}")
        filtered_df = with_columns(rows, **self._hashes).join(
            F.broadcast(self._blocks), might_contain, how
        )
        return filtered_df.drop(*self._hashes)
