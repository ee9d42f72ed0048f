"""Deterministic holdout split of lexicon entries for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.operators.frames import project

HOLDOUT_MODULUS = 5


def is_held_out(column: str) -> str:
    """Return a SQL predicate that deterministically selects about one in five values by hash."""
    return f"crc32({column}) % {HOLDOUT_MODULUS} = 0"


def split_lexicon_entries(lexicon: DataFrame, column: str, hold_out: bool) -> DataFrame:
    """Return the words with a non-null ``column``, with ``origin`` set to 'known' or 'held_out'."""
    origin = (
        f"IF({is_held_out('word')}, 'held_out', 'known')" if hold_out else "'known'"
    )
    return project(
        lexicon.filter(f"{column} IS NOT NULL"), "word", column, origin=origin
    )
