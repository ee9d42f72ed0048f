"""Rule-based sentiment scoring from a lexicon, with negation and intensifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numbers import snap_to_zero, finite_or_null
from oddsmith.operators.frames import with_columns, project
from oddsmith.text.cleaning import (
    MAX_SCORING_LENGTH,
    clean_text,
    broadcast_lexicon,
    tokenize_text,
)

# The published VADER constants (Hutto and Gilbert, 2014): the intensifier increment, the negation
# multiplier, the negation window in tokens, and the compound score's normalisation constant.
INTENSIFIER_BOOST = 0.293
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
NORMALISATION_ALPHA = 15

NEUTRAL_SCORES = {
    "vader_neg": 0.0,
    "vader_neu": 1.0,
    "vader_pos": 0.0,
    "vader_compound": 0.0,
}

_VALENCE_SUM_FIELDS = ("total", "negative", "neutral", "positive")
_DEFAULT_LEXICON_ENTRY = (0.0, None)


def _sum_valences(
    words: list[str], lexicon: dict[str, tuple]
) -> tuple[float, float, float, float]:
    """Return a text's total valence and its unnormalised negative, neutral and positive scores."""
    total = negative = neutral = positive = 0.0
    is_boosted, negation_remaining = False, 0
    for word in words:
        valence, word_class = lexicon.get(word, _DEFAULT_LEXICON_ENTRY)
        if valence and is_boosted:
            valence += INTENSIFIER_BOOST if valence > 0 else -INTENSIFIER_BOOST
        if negation_remaining > 0:
            valence *= NEGATION_FACTOR
        total += valence
        if valence > 0:
            positive += 1 + valence
        elif valence < 0:
            negative += 1 - valence
        else:
            neutral += 1
        is_boosted = word_class == "booster"
        negation_remaining = (
            NEGATION_WINDOW if word_class == "negation" else negation_remaining - 1
        )
    return total, negative, neutral if words else 1.0, positive


def with_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    text_column: str,
    max_length: int | None = MAX_SCORING_LENGTH,
) -> DataFrame:
    """Add negative, neutral, positive and compound scores for the cleaned ``text_column``.

    The lexicon is broadcast after a size check, so the texts are scored without a shuffle.
    """
    entries = project(
        lexicon,
        "word",
        f"nvl({finite_or_null('valence')}, 0D) AS valence",
        "word_class",
    )
    lexicon_broadcast = broadcast_lexicon(
        entries.where("valence != 0 OR word_class IN ('booster', 'negation')")
    )

    @F.pandas_udf(", ".join(f"{name} double" for name in _VALENCE_SUM_FIELDS))
    def sum_valences_udf(texts: pd.Series) -> pd.DataFrame:
        valence_sums = [
            _sum_valences(tokenize_text(text), lexicon_broadcast.value)
            for text in texts
        ]
        return pd.DataFrame(valence_sums, columns=_VALENCE_SUM_FIELDS)

    denominator = "(_mass.negative + _mass.neutral + _mass.positive)"
    return with_columns(
        df.withColumn("_mass", sum_valences_udf(clean_text(text_column, max_length))),
        vader_neg=f"_mass.negative / {denominator}",
        vader_neu=f"_mass.neutral / {denominator}",
        vader_pos=f"_mass.positive / {denominator}",
        vader_compound=snap_to_zero(
            f"_mass.total / sqrt(_mass.total * _mass.total + {NORMALISATION_ALPHA})"
        ),
    ).drop("_mass")
