"""Normalisation and tokenisation of raw post text."""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.frames import explode_numbered
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import get_shuffle_partitions

# Maximum input length of the sentiment scorers, in characters.
MAX_SCORING_LENGTH = 512

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
# Alnum matches ASCII letters and digits, and is several times faster in Java than explicit ranges.
_DISALLOWED_CHARACTERS = r"[^\p{Alnum}.,!?'-]+"
_TOKEN = r"[\p{Alnum}']+"
_ASCII_TOKEN = re.compile("[a-z0-9']+")
_LONG_NUMERIC_ENTITY = re.compile("&#([0-9]{9,})")

# Maximum size of a broadcast lexicon; at this size it uses about 100 MB per worker.
MAX_BROADCAST_WORDS = 500_000


def _unescape(texts: pd.Series) -> pd.Series:
    # Python rejects integers with thousands of digits. Eight already exceed the maximum code point.
    truncated = texts.str.replace(
        _LONG_NUMERIC_ENTITY, lambda match: "&#0" + match[1].lstrip("0")[:8], regex=True
    )
    return truncated.map(html.unescape, na_action="ignore")


def decode_entities(column: str) -> Column:
    """Decode HTML5 character entities once. Only texts with an ampersand are sent to the UDF."""
    text_to_decode = F.expr(f"IF(contains({column}, '&'), {column}, NULL)")
    return F.coalesce(F.pandas_udf(_unescape, "string")(text_to_decode), column)


def strip_links(text: Column | str) -> Column:
    """Remove URLs, treating any Unicode whitespace as the end of a URL."""
    return F.regexp_replace(text, r"(?U)(?:https?://|www\.)\S+", "")


def strip_mentions(text: Column | str) -> Column:
    """Remove @mentions."""
    return F.regexp_replace(text, f"@{_WORD_CHARACTER}+", "")


def unwrap_hashtags(text: Column | str) -> Column:
    """Remove the leading # from hashtags."""
    return F.regexp_replace(text, f"#(?={_WORD_CHARACTER})", "")


def _normalise_text(decoded: Column | str, max_length: int | None) -> Column:
    stripped = unwrap_hashtags(
        strip_mentions(strip_links(F.coalesce(decoded, F.lit(""))))
    )
    normalised = F.trim(F.regexp_replace(stripped, _DISALLOWED_CHARACTERS, " "))
    return normalised if max_length is None else F.substring(normalised, 1, max_length)


def clean_text(column: str, max_length: int | None = MAX_SCORING_LENGTH) -> Column:
    """Return plain ASCII text without entities, URLs, mentions or hash signs; null becomes ''.

    Pass ``max_length=None`` to disable truncation.
    """
    return _normalise_text(decode_entities(column), max_length)


def to_token_array(*cleaned: Column) -> Column:
    """Concatenate cleaned text columns and split them into an array of lower-case tokens."""
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *cleaned)), F.lit(_TOKEN), 0)


def explode_tokens(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Clean ``columns`` and return one row per lower-case ``word`` with its 1-based ``position``.

    Texts are repartitioned by ``keys`` so that later per-text steps do not shuffle tokens. This
    happens after decoding, because Spark does not preserve partitioning across a Python UDF.
    """
    decoded = df.select(
        *keys, *(decode_entities(column).alias(column) for column in columns)
    )
    partitioned = decoded.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    tokenized = partitioned.withColumn(
        "words", to_token_array(*(_normalise_text(column, None) for column in columns))
    )
    return explode_numbered(tokenized, "words", *keys).withColumnRenamed("item", "word")


def endings(word: str, max_length: int) -> str:
    """Return SQL that explodes a word into its suffixes of 0 to ``max_length`` characters."""
    lengths = f"sequence(0, least(length({word}), {max_length}))"
    return f"explode(transform({lengths}, n -> right({word}, n)))"


def join_lexicon(
    tokens: DataFrame, lexicon: DataFrame, condition: str, how: str = "inner"
) -> DataFrame:
    """Join tokens to the lexicon entries that satisfy ``condition``."""
    return join_lookup(tokens, lexicon.where(condition), ["word"], how)


def tokenize_text(cleaned: str) -> list[str]:
    """Split one cleaned string into lower-case tokens, for scorers that run inside a task."""
    return _ASCII_TOKEN.findall(cleaned.lower())


def broadcast_lexicon(
    entries: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> Broadcast[dict]:
    """Broadcast ``entries`` as a dict keyed by the first column; raise if it exceeds ``max_words``."""
    rows = entries.limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(
            f"The lexicon has over {max_words} words that count, too many to ship."
        )
    return entries.sparkSession.sparkContext.broadcast(
        {row[0]: row[1:] for row in rows}
    )
