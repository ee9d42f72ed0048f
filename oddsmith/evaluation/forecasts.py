"""Filters for scorable forecasts and the metric expressions shared by all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import snap_to_zero
from oddsmith.ingestion.listings import get_market_outcomes
from oddsmith.operators.frames import with_columns
from oddsmith.operators.joins import join_lookup

BY_MODEL = ("model_name",)
# Groups with fewer forecasts are too noisy to report.
MIN_SAMPLES = 10

ACCURACY_AGGS = {
    "n_samples": "count(*)",
    "brier_score": "avg((p - y) * (p - y))",
    "mean_prediction": "avg(p)",
    "base_rate": "avg(y)",
}
MEAN_BIAS = snap_to_zero("mean_prediction - base_rate")
# The Brier score of always forecasting the base rate.
UNCERTAINTY = "base_rate * (1 - base_rate)"
SKILL_SCORE = snap_to_zero(f"nvl(1 - try_divide(brier_score, {UNCERTAINTY}), 0D)")


def is_scorable(
    probability_col: str = "predicted_probability", outcome_col: str = "actual_outcome"
) -> str:
    """Return a SQL predicate checking that the outcome is 0 or 1 and the probability in [0, 1]."""
    return f"{outcome_col} IN (0, 1) AND {probability_col} BETWEEN 0 AND 1"


ROW_BRIER = (
    f"IF({is_scorable()},"
    " (predicted_probability - actual_outcome) * (predicted_probability - actual_outcome), NULL)"
)


def improvement_pct(score: str, baseline: str) -> str:
    """Return SQL for the percent reduction in Brier score from a baseline (null if that is 0)."""
    return f"100 * try_divide({baseline} - {score}, {baseline})"


def scored(
    predictions: DataFrame,
    probability_col: str = "predicted_probability",
    outcome_col: str = "actual_outcome",
) -> DataFrame:
    """Filter to scorable rows and add the probability as ``p`` and the outcome as ``y``."""
    scorable = predictions.filter(is_scorable(probability_col, outcome_col))
    return with_columns(
        scorable, p=f"double({probability_col})", y=f"int({outcome_col})"
    )


def settle(predictions: DataFrame, markets: DataFrame) -> DataFrame:
    """Update forecasts with the outcome of their resolved market and recompute the Brier score.

    ``changed`` flags rows where the resolved outcome differs from the stored one.
    """
    labelled = join_lookup(
        predictions, get_market_outcomes(markets), ["market_id"], "left"
    )
    settled = with_columns(
        labelled,
        changed="outcome IS NOT NULL AND NOT outcome <=> actual_outcome",
        actual_outcome="nvl(outcome, actual_outcome)",
    )
    return with_columns(settled, brier_score=ROW_BRIER).drop("outcome")
