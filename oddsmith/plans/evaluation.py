"""Evaluation queries for stored forecasts. Pass ``model`` to filter a report to one model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.evaluation import (
    bias,
    brier,
    calibration,
    efficiency,
    market_prices,
    paired,
    ranking,
)
from oddsmith.evaluation.forecasts import scored
from oddsmith.functions.times import period_label
from oddsmith.operators.frames import with_columns
from oddsmith.plans.arguments import filter_by_value
from oddsmith.sources.tables import Tables


def _load_scored_predictions(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    return scored(
        filter_by_value(Tables(spark, data_dir)["predictions"], "model_name", model)
    )


def brier_summary(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute each model's Brier score, skill, reliability, resolution and uncertainty."""
    return brier.brier_summary(_load_scored_predictions(spark, data_dir, model))


def brier_by_horizon(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute accuracy by forecast horizon, the time from the forecast to the market's end."""
    markets_df = Tables(spark, data_dir)["markets"]
    return brier.compute_brier_by_horizon(
        _load_scored_predictions(spark, data_dir, model), markets_df
    )


def brier_by_model_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of Brier score and skill by model and category, with all subtotals."""
    return brier.build_scorecard(
        _load_scored_predictions(spark, data_dir), Tables(spark, data_dir)["markets"]
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, model: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Compute each model's calibration curve, with expected and maximum calibration error."""
    return calibration.calibration_curve(
        _load_scored_predictions(spark, data_dir, model), n_bins=n_bins
    )


def quantile_calibration_curve(
    spark: SparkSession, data_dir: str, model: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Compute each model's calibration curve using exact quantile bins."""
    return calibration.quantile_calibration_curve(
        _load_scored_predictions(spark, data_dir, model), n_bins=n_bins
    )


def approx_quantile_calibration(
    spark: SparkSession, data_dir: str, model: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Compute calibration curves using approximate quantile bins, for tables too large to rank."""
    return calibration.approximate_quantile_curve(
        _load_scored_predictions(spark, data_dir, model), n_bins=n_bins
    )


def reliability_diagram(
    spark: SparkSession, data_dir: str, model: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed frequency per model and bin, including empty bins."""
    return calibration.reliability_diagram(
        _load_scored_predictions(spark, data_dir, model), n_bins=n_bins
    )


def favorite_longshot_bias(
    spark: SparkSession, data_dir: str, model: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Measure whether forecasts overrate long shots and underrate favourites, by probability bin."""
    return bias.favorite_longshot_bias(
        _load_scored_predictions(spark, data_dir, model), n_bins=n_bins
    )


def category_bias(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute forecast accuracy, bias and efficiency grade by market category."""
    markets_df = Tables(spark, data_dir)["markets"]
    return bias.category_bias(
        _load_scored_predictions(spark, data_dir, model), markets_df
    )


def temporal_bias(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute each model's monthly and weekly accuracy and bias."""
    return bias.temporal_bias(_load_scored_predictions(spark, data_dir, model))


def classification_metrics(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute each model's accuracy, Brier score, log loss and exact ROC AUC."""
    return ranking.compute_classification_metrics(
        _load_scored_predictions(spark, data_dir, model)
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Approximate each model's monthly ROC AUC to within 0.003, cheaply enough for monitoring."""
    predictions_df = with_columns(
        _load_scored_predictions(spark, data_dir, model),
        month=period_label("prediction_date", "M"),
    )
    return ranking.approximate_roc_auc(predictions_df, ["model_name", "month"])


def paired_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match forecasts on market and date for each pair of models."""
    return paired.pair_forecasts(Tables(spark, data_dir)["predictions"])


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for a difference in error rates for each pair of models."""
    return paired.mcnemar_test(paired_forecasts(spark, data_dir))


def delong_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DeLong's test for a difference in ROC AUC for each pair of models."""
    return paired.delong_test(paired_forecasts(spark, data_dir))


def paired_brier_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on Brier scores, with relative improvement, for each pair of models."""
    return paired.paired_brier_test(paired_forecasts(spark, data_dir))


def market_price_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well prices predict outcomes 1, 7, 30, 90 and 365 days before a market ends."""
    tables = Tables(spark, data_dir)
    return market_prices.compute_price_accuracy(
        tables["price_history"], tables["markets"]
    )


def market_price_longshot_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure favourite-longshot bias in daily market closing prices."""
    tables = Tables(spark, data_dir)
    return market_prices.compute_price_longshot_bias(
        tables["price_history"], tables["markets"]
    )


def model_vs_market_price(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compare each model's accuracy with that of the market price as of the forecast time."""
    prices_df = Tables(spark, data_dir)["price_history"]
    return market_prices.compare_models_to_market(
        _load_scored_predictions(spark, data_dir, model), prices_df
    )


def market_efficiency_signals(
    spark: SparkSession, data_dir: str, horizon_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Test whether daily price, sentiment or search interest changes predict price, by category."""
    tables = Tables(spark, data_dir)
    history_dfs = (
        tables[name]
        for name in ("price_history", "sentiment_scores", "search_interest")
    )
    daily_df = efficiency.aggregate_daily_signals(*history_dfs)
    return efficiency.compute_efficiency_signals(
        daily_df, tables["markets"], horizon_days
    )
