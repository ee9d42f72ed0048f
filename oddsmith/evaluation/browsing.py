"""Row-level views of stored forecasts and model metadata, for dashboards and spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.evaluation.forecasts import ROW_BRIER
from oddsmith.features.catalog import build_feature_catalog
from oddsmith.functions.numbers import is_finite, nan_to_null
from oddsmith.operators.frames import with_columns, project, summarise, top_per_group
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordered import with_row_numbers

LABEL_LENGTH = 40


def _prepare_for_display(predictions: DataFrame) -> DataFrame:
    return with_columns(
        predictions,
        predicted_probability=nan_to_null("predicted_probability"),
        brier_score=ROW_BRIER,
    )


def latest_predictions(
    predictions: DataFrame, markets: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the latest date's highest-probability forecasts, with display labels and bands."""
    latest_date = summarise(predictions, [], latest="max(prediction_date)").scalar()
    latest = join_lookup(
        _prepare_for_display(
            predictions.filter(F.col("prediction_date") == latest_date)
        ),
        markets.select("market_id", "question", "category"),
        ["market_id"],
    )
    highest = latest.orderBy(F.desc("predicted_probability"), "prediction_id").limit(
        limit
    )
    return project(
        highest,
        "prediction_id",
        "row_number() OVER (PARTITION BY prediction_date"
        " ORDER BY predicted_probability DESC, prediction_id) AS position",
        *("market_id", "question", "category", "model_name"),
        *("predicted_probability", "prediction_date", "brier_score"),
        label=f"concat(left(question, {LABEL_LENGTH}), '...')",
        band="CASE WHEN predicted_probability > 0.7D THEN 'high'"
        " WHEN predicted_probability > 0.4D THEN 'medium' ELSE 'low' END",
    )


def find_most_forecast_market(predictions: DataFrame, markets: DataFrame) -> str | None:
    """Return the id of the stored market with the most forecasts, or None if none has any."""
    counts = summarise(predictions, ["market_id"], n="count(*)").join(
        markets, "market_id", "semi"
    )
    top = counts.orderBy(F.desc("n"), "market_id").first()
    return top.market_id if top else None


def get_prediction_history(
    predictions: DataFrame, markets: DataFrame, market_id: str | None
) -> DataFrame:
    """Return all forecasts for one market, numbered in chronological order."""
    market_filter = F.col("market_id") == market_id
    order_by = ["prediction_date", "prediction_id"]
    numbered = with_row_numbers(
        predictions.filter(market_filter), ["market_id"], order_by
    )
    market = markets.filter(market_filter).drop("created_at").limit(1)
    return join_lookup(_prepare_for_display(numbered), market, ["market_id"]).select(
        *("prediction_id", "position", "market_id", "model_name", "model_version"),
        *("prediction_date", "predicted_probability", "actual_outcome", "brier_score"),
        *("question", "category", "resolution_outcome"),
    )


def get_resolved_forecasts(predictions: DataFrame, markets: DataFrame) -> DataFrame:
    """Return forecasts that have an outcome, ordered by market and model.

    ``prediction_id`` is the last sort key so that range partitioning can split a large market.
    """
    resolved = _prepare_for_display(predictions.filter("actual_outcome IS NOT NULL"))
    return (
        join_lookup(resolved, markets.select("market_id", "question"), ["market_id"])
        .select(
            *("prediction_id", "market_id", "question", "model_name"),
            *("predicted_probability", "actual_outcome", "brier_score"),
        )
        .orderBy("market_id", "model_name", "prediction_id")
    )


def get_latest_feature_importance(metadata: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top features of each model's latest training run, with their feature family."""
    valid = metadata.filter(
        f"trained_at IS NOT NULL AND feature_name IS NOT NULL AND {is_finite('importance_score')}"
    )
    scores = summarise(
        valid,
        ["model_name", "trained_at", "feature_name"],
        importance_score="max(importance_score)",
    )
    order_by = "trained_at DESC, importance_score DESC, feature_name"
    top_features = top_per_group(
        scores, ["model_name"], order_by, top_n, "importance_rank"
    )
    with_latest = with_columns(
        top_features, latest="max(trained_at) OVER (PARTITION BY model_name)"
    )
    catalog = build_feature_catalog(metadata.sparkSession)
    joined = join_lookup(
        with_latest.filter("trained_at = latest"), catalog, ["feature_name"], "left"
    )
    return joined.select(
        "model_name",
        "importance_rank",
        "feature_name",
        "importance_score",
        "family",
        "trained_at",
    )
