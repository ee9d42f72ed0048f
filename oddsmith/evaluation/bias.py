"""Forecast bias by probability bin, category and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import (
    ACCURACY_AGGS,
    BY_MODEL,
    MEAN_BIAS,
    MIN_SAMPLES,
)
from oddsmith.functions.bins import bin_center, bin_edge, bin_index
from oddsmith.functions.numbers import snap_to_zero, double
from oddsmith.functions.times import period_label
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.joins import join_lookup

# Thresholds between the rating bands of a category, from best to worst.
BRIER_THRESHOLDS = (0.1, 0.15, 0.2, 0.25)
BIAS_THRESHOLDS = (0.02, 0.05)
# The Brier score that maps to 0% efficiency, and the floor on reported efficiency.
WORST_BRIER = 0.3
MIN_EFFICIENCY_PCT = 5


def _bucketize(expr: str, thresholds: Sequence[float]) -> str:
    return " + ".join(
        ["1", *(f"int({expr} >= {double(threshold)})" for threshold in thresholds)]
    )


def with_half_open_bins(forecasts: DataFrame, n_bins: int) -> DataFrame:
    """Add a half-open ``bin`` column, excluding forecasts of exactly 1 as certainties."""
    return with_columns(forecasts.filter("p < 1"), bin=bin_index("p", n_bins))


def favorite_longshot_bias(
    forecasts: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Measure favourite-longshot bias as mean forecast minus observed frequency per bin."""
    bins = summarise(
        with_half_open_bins(forecasts, n_bins), [*by, "bin"], **ACCURACY_AGGS
    )
    return project(
        bins,
        *by,
        "bin",
        bin_lower=bin_edge("bin", n_bins),
        bin_upper=bin_edge("bin + 1", n_bins),
        bin_center=bin_center("bin", n_bins),
        n_samples="n_samples",
        predicted_prob="mean_prediction",
        actual_freq="base_rate",
        bias=MEAN_BIAS,
        bias_direction=f"IF({MEAN_BIAS} > 0, 'overconfident', 'underconfident')",
    )


def category_bias(
    forecasts: DataFrame, markets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Rate accuracy, bias and efficiency per category with at least ``MIN_SAMPLES`` forecasts."""
    categories = markets.filter("category IS NOT NULL").select("market_id", "category")
    categorised = join_lookup(forecasts, categories, ["market_id"])
    totals = summarise(categorised, [*by, "category"], **ACCURACY_AGGS)
    return with_columns(
        with_columns(totals.filter(f"n_samples >= {MIN_SAMPLES}"), mean_bias=MEAN_BIAS),
        brier_band=_bucketize("brier_score", BRIER_THRESHOLDS),
        bias_band=_bucketize("abs(mean_bias)", BIAS_THRESHOLDS),
        efficiency_pct=f"greatest({MIN_EFFICIENCY_PCT}D, 100 * (1 - brier_score / {WORST_BRIER}D))",
    )


def temporal_bias(
    forecasts: DataFrame,
    by: Sequence[str] = BY_MODEL,
    freqs: Sequence[str] = ("M", "W"),
) -> DataFrame:
    """Compute accuracy and bias per calendar period, rolling daily sums up to each of ``freqs``."""
    daily = summarise(
        forecasts,
        [*by, "prediction_date"],
        n="count(*)",
        error="sum(p - y)",
        squared_error="sum((p - y) * (p - y))",
    )
    periods = ", ".join(
        f"'{freq}', {period_label('prediction_date', freq)}" for freq in freqs
    )
    return summarise(
        daily.selectExpr("*", f"stack({len(freqs)}, {periods}) AS (freq, period)"),
        [*by, "freq", "period"],
        n_samples="sum(n)",
        brier_score=snap_to_zero("sum(squared_error) / sum(n)"),
        mean_bias=snap_to_zero("sum(error) / sum(n)"),
    )
