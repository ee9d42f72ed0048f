"""Walk-forward validation and feature ablation experiments.

Each experiment fits many logistic regression models, batched so that they share a few scans.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.features.catalog import (
    FEATURE_NAMES,
    MARKET_FEATURES,
    SENTIMENT_FEATURES,
    TREND_FEATURES,
)
from oddsmith.features.snapshots import label_snapshots, parse_features
from oddsmith.functions.numbers import sigmoid
from oddsmith.functions.times import utc_day
from oddsmith.ingestion.listings import get_market_outcomes
from oddsmith.models.dataset import MIN_CLASS_ROWS, split_by_market, with_probability
from oddsmith.models.logistic import LogisticModel, fit_logistic_models
from oddsmith.models.logistic_fits import FitSpec
from oddsmith.models.scaling import fit_scaling
from oddsmith.operators.frames import with_columns, create_local_df, project, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import materialize
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

FEATURE_SETS = {
    "price": ("current_price",),
    "market": MARKET_FEATURES,
    "market_sentiment": MARKET_FEATURES + SENTIMENT_FEATURES,
    "market_trend": MARKET_FEATURES + TREND_FEATURES,
    "all": FEATURE_NAMES,
}
BASELINE_SET = "market"
# A class with fewer markets than this would have none in the test split.
MIN_CLASS_MARKETS = 5

_ABLATION_PREDICTION_SCHEMA = (
    "feature_set string, snapshot_id bigint, market_id string, outcome int, split string,"
    " probability double, test_brier double, improvement_pct double"
)
_MONTHLY_MODEL_SCHEMA = (
    "month int, n_train bigint, intercept double,"
    " terms array<struct<median: double, mean: double, slope: double>>"
)


def _month_number(date_expr: str) -> str:
    return f"year({date_expr}) * 12 + month({date_expr})"


def walk_forward(tables: Tables, workspace: Workspace, c: float) -> DataFrame:
    """Forecast each snapshot with a model trained on markets that ended before its month began.

    Only snapshots dated before their market's end date are used. Months with fewer than ten
    training rows per class are skipped. The ``walk_forward`` report compares each month's Brier
    score with that of the market price.
    """
    outcomes = get_market_outcomes(tables["markets"], "end_date")
    labelled = join_lookup(tables["feature_store"], outcomes, ["market_id"])
    with_folds = with_columns(
        labelled.filter(f"snapshot_date < {utc_day('end_date')}"),
        period_start="trunc(snapshot_date, 'month')",
        month=_month_number("snapshot_date"),
        fold=_month_number(utc_day("end_date")),
    )
    id_cols = ("snapshot_id", "market_id", "period_start")
    dataset = materialize(
        parse_features(with_folds, *id_cols, "outcome", "month", "fold")
    )

    train_sizes = _find_trainable_months(dataset)
    models = (
        fit_logistic_models(
            dataset, [FitSpec(c, month, past_only=True) for month in train_sizes]
        )
        if train_sizes
        else []
    )
    model_rows = [
        (month, train_sizes[month], model.intercept, _extract_linear_terms(model))
        for month, model in zip(train_sizes, models)
    ]
    # Small enough to broadcast: one row per calendar month.
    monthly_models = F.broadcast(
        create_local_df(tables.spark, model_rows, _MONTHLY_MODEL_SCHEMA)
    )
    terms_expr = f"""zip_with(array({", ".join(FEATURE_NAMES)}), terms,
        (value, term) -> (nvl(value, term.median) - term.mean) * term.slope)"""
    forecasts = project(
        dataset.join(monthly_models, "month"),
        *(*id_cols, "n_train", "outcome"),
        market_price="current_price",
        probability=sigmoid(
            f"aggregate({terms_expr}, intercept, (total, term) -> total + term)"
        ),
    )
    scores = summarise(
        forecasts.filter("market_price BETWEEN 0 AND 1"),
        ["period_start"],
        n_samples="count(*)",
        model_brier="avg(pow(probability - outcome, 2))",
        market_brier="avg(pow(market_price - outcome, 2))",
    )
    workspace.save_report("walk_forward", scores)
    return forecasts


def _find_trainable_months(dataset: DataFrame) -> dict[int, int]:
    """Map each month that has snapshots and enough training rows to its training set size."""
    counts = summarise(dataset, ["month", "fold", "outcome"], n="count(*)").collect()
    train_sizes = {}
    for month in sorted({row.month for row in counts}):
        class_counts = Counter()
        for row in counts:
            class_counts[row.outcome] += row.n * (row.fold < month)
        if min(class_counts[0], class_counts[1]) >= MIN_CLASS_ROWS:
            train_sizes[month] = class_counts.total()
    return train_sizes


def _extract_linear_terms(model: LogisticModel) -> list[tuple[float, float, float]]:
    return [
        (median, mean, model.coefficients[name] / stddev if stddev else 0.0)
        for name, (median, mean, stddev) in model.scaling.scales.items()
    ]


def run_feature_ablation(tables: Tables, c: float, seed: int) -> DataFrame:
    """Predict every snapshot with each of ``FEATURE_SETS`` and add the set's test Brier score.

    The train/test split is grouped by market. ``improvement_pct`` is relative to ``BASELINE_SET``.
    """
    labelled = label_snapshots(tables["feature_store"], tables["markets"])
    passthrough_cols = ("snapshot_id", "market_id", "outcome", "split")
    dataset = materialize(
        parse_features(
            split_by_market(labelled, seed), *passthrough_cols, "class_markets"
        )
    )
    markets_per_class = Counter(
        dict(dataset.select("outcome", "class_markets").distinct().collect())
    )
    if min(markets_per_class[0], markets_per_class[1]) < MIN_CLASS_MARKETS:
        return create_local_df(tables.spark, [], _ABLATION_PREDICTION_SCHEMA)

    train_df = dataset.filter("split = 'train'")
    scalers = list(map(fit_scaling(train_df).only, FEATURE_SETS.values()))
    for name, model in zip(
        FEATURE_SETS,
        fit_logistic_models(train_df, [FitSpec(c)] * len(scalers), scalers),
    ):
        dataset = with_probability(dataset, model, f"by_{name}")
    stack_args = ", ".join(f"'{name}', by_{name}" for name in FEATURE_SETS)
    unpivot_expr = (
        f"stack({len(FEATURE_SETS)}, {stack_args}) AS (feature_set, probability)"
    )
    forecasts = materialize(dataset.selectExpr(*passthrough_cols, unpivot_expr))

    test_df = forecasts.filter("split = 'test'")
    scores_df = summarise(
        test_df, ["feature_set"], brier="avg(pow(probability - outcome, 2))"
    )
    scores = dict(scores_df.collect())
    baseline = scores[BASELINE_SET]
    comparison = create_local_df(
        tables.spark,
        [
            (name, score, 100 * (baseline - score) / baseline if baseline else None)
            for name, score in scores.items()
        ],
        "feature_set string, test_brier double, improvement_pct double",
    )
    return forecasts.join(F.broadcast(comparison), "feature_set")
