"""Batched inference and logit post-processing for five-class (one to five stars) text models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numbers import array_sum, is_finite
from oddsmith.operators.frames import with_columns
from oddsmith.text.cleaning import (
    MAX_BROADCAST_WORDS,
    MAX_SCORING_LENGTH,
    clean_text,
    broadcast_lexicon,
    tokenize_text,
)

STARS = (1, 2, 3, 4, 5)
DEFAULT_BATCH_SIZE = 64

TextModel = Callable[[list[str]], Sequence[Sequence[float]]]
"""Maps a batch of texts to five logits each."""


def with_star_scores(df: DataFrame, logits: str = "star_logits") -> DataFrame:
    """Add ``bert_score`` (expected rating divided by five) and ``bert_label`` (most likely rating).

    Both are null unless the ``logits`` column contains exactly five finite numbers.
    """
    logit_exprs = [f"get({logits}, {star - 1})" for star in STARS]
    is_valid = " AND ".join(
        [f"size({logits}) = {len(STARS)}", *map(is_finite, logit_exprs)]
    )
    # Subtract the maximum logit to keep the exponentials from overflowing.
    weights = [f"exp({logit} - _peak)" for logit in logit_exprs]
    weighted_sum = " + ".join(
        f"{star} * {weight}" for star, weight in zip(STARS, weights, strict=True)
    )
    return with_columns(
        with_columns(df, _peak=f"IF({is_valid}, array_max({logits}), NULL)"),
        bert_score=f"({weighted_sum}) / ({' + '.join(weights)}) / {len(STARS)}",
        bert_label=f"int(array_position({logits}, _peak))",
    ).drop("_peak")


def probabilities(logits: str) -> str:
    """Return a SQL expression for the softmax of an array of finite logits."""
    weights = f"transform({logits}, logit -> exp(logit - array_max({logits})))"
    return f"transform({weights}, weight -> weight / {array_sum(weights)})"


def with_model_scores(
    df: DataFrame,
    text_column: str,
    load_model: Callable[[], TextModel],
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_length: int | None = MAX_SCORING_LENGTH,
) -> DataFrame:
    """Run batched inference on the cleaned ``text_column`` and add the star scores."""
    logits = predict_logits(clean_text(text_column, max_length), load_model, batch_size)
    return with_star_scores(df.withColumn("_logits", logits), "_logits").drop("_logits")


def predict_logits(
    cleaned: Column,
    load_model: Callable[[], TextModel],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Column:
    """Return the five logits of each text, computed by batched inference in a pandas UDF.

    ``load_model`` is called once per task, on the executor, so weights need not be picklable.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    n_classes = len(STARS)

    def predict(series_iter: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for series in series_iter:
            texts, logits = series.tolist(), []
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size]
                batch_logits = np.asarray(model(batch), dtype=float)
                if batch_logits.shape != (len(batch), n_classes):
                    raise ValueError(
                        f"Expected five logits per text, got shape {batch_logits.shape}"
                    )
                logits.extend(batch_logits)
            yield pd.Series(logits, dtype=object)

    return F.pandas_udf(predict, "array<double>")(cleaned)


def with_lexicon_model_scores(
    df: DataFrame,
    lexicon: DataFrame,
    text_column: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_length: int | None = MAX_SCORING_LENGTH,
    max_model_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score texts with a baseline built from the lexicon's valences instead of a trained model.

    For a text whose valences sum to ``s``, the logits peak at ``3 + 2 * tanh(s / 4)`` stars.
    Raises ``ValueError`` if the lexicon is too large to broadcast.
    """
    entries = lexicon.where(is_finite("valence")).select("word", "valence")
    lexicon_broadcast = broadcast_lexicon(entries, max_model_words)

    def load_model() -> TextModel:
        valences = {
            word: valence for word, (valence,) in lexicon_broadcast.value.items()
        }

        def predict(texts: list[str]) -> np.ndarray:
            sums = [
                [sum(valences.get(word, 0.0) for word in tokenize_text(text))]
                for text in texts
            ]
            return -np.square(np.array(STARS) - 3 - 2 * np.tanh(np.array(sums) / 4))

        return predict

    return with_model_scores(df, text_column, load_model, batch_size, max_length)
