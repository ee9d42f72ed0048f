"""Jobs that train models from the feature store, evaluate them and generate forecasts."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from oddsmith.evaluation.brier import brier_summary
from oddsmith.evaluation.calibration import calibration_curve
from oddsmith.evaluation.paired import delong_test, mcnemar_test, paired_brier_test
from oddsmith.evaluation.ranking import compute_classification_metrics
from oddsmith.features.snapshots import get_open_market_features, build_training_dataset
from oddsmith.functions.numbers import surrogate_key
from oddsmith.models import boosting, dataset
from oddsmith.models.boosting import BoostedModel, BoostingSettings, SearchBudget, Trial
from oddsmith.models.dataset import Classifier
from oddsmith.models.logistic import LogisticModel, fit_logistic, fit_tuned_logistic
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.training import fit_regularised_trees
from oddsmith.operators.frames import with_columns, create_local_df, project
from oddsmith.runtime import materialize, run_concurrently
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

log = logging.getLogger(__name__)

BOOSTED, LOGISTIC = "boosted_trees", "logistic"
MODEL_TYPES = {BOOSTED: BoostedModel, LOGISTIC: LogisticModel}
MODEL_VERSION = "v1"
TOP_FEATURES = 10
RANKING_SCHEMA = "feature_name string, importance double, importance_rank int"

Models = dict[str, Classifier]
TreeModel = BoostedModel | RegularisedTrees


@dataclass(frozen=True)
class TrainingData:
    """Labelled feature rows, parsed once and materialized in the shared folder, with class counts."""

    rows: DataFrame
    counts: Counter

    @classmethod
    def load(cls, tables: Tables, split: bool) -> TrainingData:
        """Read the feature store. If ``split`` is set, assign train/test splits and folds."""
        labelled = build_training_dataset(tables["feature_store"], tables["markets"])
        if split:
            labelled = dataset.assign_split_and_folds(labelled).drop("class_rows")
        df = materialize(labelled)
        counts = dataset.class_counts(df)
        log.info(
            "Labelled rows: %d of outcome 0, %d of outcome 1", counts[0], counts[1]
        )
        return cls(df, counts)

    @property
    def is_enough(self) -> bool:
        """Whether both classes have enough rows for a train/test split with cross-validation."""
        return min(self.counts[0], self.counts[1]) >= dataset.MIN_CLASS_ROWS

    @property
    def train(self) -> DataFrame:
        """The training split, the only rows that may be used for fitting and tuning."""
        return self.rows.filter("split = 'train'")


def load_model(workspace: Workspace, name: str) -> Classifier:
    """Load the model most recently saved under ``name``."""
    path = workspace.model_path(name)
    model_cls = (
        RegularisedTrees if RegularisedTrees.is_saved_at(path) else MODEL_TYPES[name]
    )
    return model_cls.load(path)


def fit_trees(df: DataFrame, settings: BoostingSettings | TreeSettings) -> TreeModel:
    """Fit the tree model that corresponds to the type of ``settings``."""
    if isinstance(settings, TreeSettings):
        return fit_regularised_trees(df, settings)
    return boosting.fit_boosted_trees(df, settings)


def save_and_reload(workspace: Workspace, name: str, model: Classifier) -> Classifier:
    """Save and reload a model so that downstream steps use the persisted version."""
    model.save(workspace.model_path(name))
    return load_model(workspace, name)


def tune_hyperparameters(
    data: TrainingData, workspace: Workspace, budget: SearchBudget
) -> list[Trial]:
    """Tune tree hyperparameters on the training folds and save the best for later training."""
    trials = boosting.tune_boosted_trees(data.train, budget)
    best_settings = asdict(boosting.select_best_trial(trials).settings)
    workspace.save_document(
        "tuning", {"best_settings": best_settings, "trials": list(map(asdict, trials))}
    )
    return trials


def load_tuned_settings(workspace: Workspace) -> BoostingSettings | TreeSettings:
    """Return the best settings from the latest search of either tree type, or the defaults."""
    if not workspace.has_document("tuning"):
        return BoostingSettings()
    tuning = workspace.read_document("tuning")
    settings_cls = TreeSettings if tuning.get("regularised") else BoostingSettings
    return settings_cls(**tuning["best_settings"])


def record_importance(
    workspace: Workspace,
    model: TreeModel,
    importance_type: str = "gain",
    trained_at: datetime | None = None,
) -> DataFrame:
    """Write the model's feature importance ranking to ``model_metadata`` and return it.

    Replaces any ranking previously written by this function.
    """
    importances = model.ranked_importance(importance_type)
    records = [(*item, rank) for rank, item in enumerate(importances, start=1)]
    id_expr = surrogate_key(f"'{BOOSTED}'", f"'{MODEL_VERSION}'", "feature_name")
    ranking = create_local_df(workspace.spark, records, RANKING_SCHEMA)
    metadata = with_columns(
        ranking,
        metadata_id=id_expr,
        model_name=f"'{BOOSTED}'",
        model_version=f"'{MODEL_VERSION}'",
        trained_at=f"TIMESTAMP '{(trained_at or datetime.now(UTC)).isoformat()}'",
    ).withColumnRenamed("importance", "importance_score")
    store = workspace.store("model_metadata")
    store.replace(
        store.read().filter(f"metadata_id != {id_expr}").unionByName(metadata)
    )
    return ranking


def _with_probabilities(df: DataFrame, models: Models) -> DataFrame:
    for name, model in models.items():
        df = dataset.with_probability(df, model, name)
    return df


def _unpivot_by_model(
    df: DataFrame, probability_column: str, *passthrough_exprs: str
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in MODEL_TYPES)
    stack_expr = (
        f"stack({len(MODEL_TYPES)}, {stack_args}) AS (model_name, {probability_column})"
    )
    return df.selectExpr(*passthrough_exprs, stack_expr)


def _evaluate(predictions: DataFrame) -> dict:
    """Compute per-model metrics and paired significance tests, collecting only the aggregates."""
    forecasts = _unpivot_by_model(predictions, "p", "outcome AS y")
    pairs = project(
        predictions,
        model_a=f"'{BOOSTED}'",
        model_b=f"'{LOGISTIC}'",
        actual_outcome="outcome",
        p_a=BOOSTED,
        p_b=LOGISTIC,
    )
    *reports, mcnemar, delong, paired_brier = run_concurrently(
        predictions.sparkSession,
        lambda: compute_classification_metrics(forecasts).collect(),
        lambda: calibration_curve(forecasts)
        .select("model_name", "ece", "mce")
        .collect(),
        lambda: brier_summary(forecasts).collect(),
        lambda: mcnemar_test(pairs).first().asDict(),
        lambda: delong_test(pairs).first().asDict(),
        lambda: paired_brier_test(pairs).first().asDict(),
    )
    metrics = {name: {} for name in MODEL_TYPES}
    for report in reports:
        for row in report:
            metrics[row.model_name] |= row.asDict()
    for name, baseline_name in ((BOOSTED, LOGISTIC), (LOGISTIC, BOOSTED)):
        score = metrics[name]["brier_score"]
        baseline = metrics[baseline_name]["brier_score"]
        metrics[name]["improvement_pct"] = (
            100 * (baseline - score) / baseline if baseline else None
        )
    tests = {"mcnemar": mcnemar, "delong": delong, "paired_brier": paired_brier}
    return {"models": metrics, "tests": tests}


def train_models(
    data: TrainingData, workspace: Workspace, budget: SearchBudget
) -> Models:
    """Tune, fit and save both models using only the training split."""

    def train_boosted() -> Classifier:
        settings = boosting.select_best_trial(
            tune_hyperparameters(data, workspace, budget)
        ).settings
        return save_and_reload(
            workspace, BOOSTED, boosting.fit_boosted_trees(data.train, settings)
        )

    def train_logistic() -> Classifier:
        return save_and_reload(workspace, LOGISTIC, fit_tuned_logistic(data.train))

    fitted = run_concurrently(workspace.spark, train_boosted, train_logistic)
    return dict(zip(MODEL_TYPES, fitted, strict=True))


def evaluate_models(data: TrainingData, workspace: Workspace, models: Models) -> dict:
    """Score the test split, save ``test_predictions``, and save and return ``training_results``."""
    scored = _with_probabilities(data.rows.filter("split = 'test'"), models)
    columns = ["snapshot_id", "market_id", "snapshot_date", "outcome", *models]
    predictions = workspace.save_report("test_predictions", scored.select(columns))
    results, _ = run_concurrently(
        workspace.spark,
        lambda: _evaluate(predictions),
        lambda: record_importance(workspace, models[BOOSTED]),
    )
    top_features = dict(models[BOOSTED].ranked_importance()[:TOP_FEATURES])
    log.info("Most important features: %s", top_features)
    results |= {
        "class_balance": {str(outcome): data.counts[outcome] for outcome in (0, 1)},
        "tree_settings": asdict(models[BOOSTED].settings),
        "logistic_c": models[LOGISTIC].c,
        "top_features": top_features,
    }
    workspace.save_document("training_results", results)
    return results


def refit_models(data: TrainingData, workspace: Workspace) -> None:
    """Refit and save both models on all labelled rows, using the tuned settings for the trees."""
    settings = load_tuned_settings(workspace)
    model_path = workspace.model_path
    run_concurrently(
        workspace.spark,
        lambda: fit_trees(data.rows, settings).save(model_path(BOOSTED)),
        lambda: fit_logistic(data.rows).save(model_path(LOGISTIC)),
    )


def forecast_open_markets(
    snapshots: DataFrame,
    markets: DataFrame,
    input_predictions: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Score each unresolved market's latest snapshot with the saved models and upsert the forecasts.

    Forecasts in ``input_predictions`` are never overwritten. The prediction ID is derived from the
    market, model and date, so a rerun replaces only the matching forecast.
    """
    models = {name: load_model(workspace, name) for name in MODEL_TYPES}
    scored = _unpivot_by_model(
        _with_probabilities(get_open_market_features(snapshots, markets), models),
        "predicted_probability",
        *(
            "market_id",
            f"'{MODEL_VERSION}' AS model_version",
            "snapshot_date AS prediction_date",
        ),
    )
    natural_key = ["market_id", "model_name", "model_version", "prediction_date"]
    forecasts = materialize(scored.select(*natural_key, "predicted_probability"))
    predictions = with_columns(
        forecasts,
        prediction_id=surrogate_key(*natural_key),
        actual_outcome="int(NULL)",
        brier_score="double(NULL)",
        created_at="current_timestamp()",
    )
    new_predictions = predictions.join(
        input_predictions.select("prediction_id"), "prediction_id", "left_anti"
    )
    store = workspace.store("predictions")
    store.upsert(
        new_predictions, ["prediction_id", *natural_key], insert_only=["created_at"]
    )
    return forecasts
