"""Brier score decomposition and breakdowns by horizon and category."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.evaluation.forecasts import (
    ACCURACY_AGGS,
    BY_MODEL,
    MIN_SAMPLES,
    SKILL_SCORE,
    UNCERTAINTY,
)
from oddsmith.functions.bins import bin_index
from oddsmith.functions.numbers import snap_to_zero
from oddsmith.functions.times import utc_midnight, whole_days_between
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.joins import join_lookup

# Inclusive lower bound of each forecast horizon bucket, in days.
HORIZON_LOWER_BOUNDS = (0, 7, 30, 90, 365)

_PARTIAL_AGGS = {
    "n": "count(*)",
    "sum_y": "sum(y)",
    "squared_error": "sum((p - y) * (p - y))",
}
_FINAL_AGGS = {
    "n_samples": "sum(n)",
    "brier_score": "sum(squared_error) / sum(n)",
    "base_rate": "sum(sum_y) / sum(n)",
}


def brier_summary(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 10
) -> DataFrame:
    """Compute the Brier score, skill score against the base rate and Murphy decomposition."""
    binned = with_columns(forecasts, bin=bin_index("p", n_bins))
    totals = summarise(
        summarise(binned, [*by, "bin"], sum_p="sum(p)", **_PARTIAL_AGGS),
        by,
        **_FINAL_AGGS,
        miscalibration="sum(pow(sum_p - sum_y, 2) / n) / sum(n)",
        mean_square_rate="sum(pow(sum_y, 2) / n) / sum(n)",
    )
    components = project(
        totals.filter("n_samples > 0"),
        *by,
        *("n_samples", "base_rate", "brier_score"),
        uncertainty=UNCERTAINTY,
        skill_score=SKILL_SCORE,
        reliability=snap_to_zero("miscalibration"),
        resolution=snap_to_zero("mean_square_rate - base_rate * base_rate"),
    )
    return with_columns(
        components,
        decomposition_check=snap_to_zero("reliability - resolution + uncertainty"),
    )


def compute_brier_by_horizon(
    forecasts: DataFrame,
    markets: DataFrame,
    by: Sequence[str] = (),
    lower_bounds: Sequence[int] = HORIZON_LOWER_BOUNDS,
) -> DataFrame:
    """Compute accuracy by horizon, bucketing the whole days from forecast to market end."""
    lower_bounds = sorted(map(int, lower_bounds))
    labels = {low: f"{low}-{high} days" for low, high in pairwise(lower_bounds)}
    labels[lower_bounds[-1]] = f"{lower_bounds[-1]}+ days"
    cases = " ".join(
        f"WHEN days >= {low} THEN struct('{labels[low]}' AS horizon, {low} AS min_days)"
        for low in reversed(lower_bounds)
    )
    with_days = with_columns(
        join_lookup(forecasts, markets.select("market_id", "end_date"), ["market_id"]),
        days=whole_days_between(utc_midnight("prediction_date"), "end_date"),
    )
    bucketed = with_columns(
        with_days.filter(f"days >= {lower_bounds[0]}"), band=f"CASE {cases} END"
    )
    report = summarise(
        bucketed, [*by, "band.horizon", "band.min_days"], **ACCURACY_AGGS
    )
    return report.filter(f"n_samples >= {MIN_SAMPLES}")


def build_scorecard(forecasts: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the Brier and skill scores by model and category, with all subtotals.

    Forecasts are pre-aggregated so that the cube does not replicate every input row.
    """
    joined = join_lookup(
        forecasts, markets.select("market_id", "category"), ["market_id"], "left"
    )
    level = "array('model_category', 'model', 'category', 'all')[int(grouping_id())]"
    aggs = {"level": level, **_FINAL_AGGS}
    cube = (
        summarise(joined, ["model_name", "category"], **_PARTIAL_AGGS)
        .cube("model_name", "category")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggs.items()))
    )
    return project(
        cube, "level", "model_name", "category", *_FINAL_AGGS, skill_score=SKILL_SCORE
    )
