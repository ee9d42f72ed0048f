"""Training datasets, classifiers and probability calibration.

Training returns no rows unless both outcome classes have at least ten labelled snapshots. The
hyperparameter search ``budget`` is either 'full' (the default: 30 trials of 100 to 1000 trees) or
'small' (2 trials of 5 to 10 trees, for smoke tests); ``n_trials`` overrides the number of trials.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from oddsmith.evaluation import attribution, response
from oddsmith.evaluation.forecasts import BY_MODEL, scored
from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.features.snapshots import (
    SNAPSHOT_KEY,
    label_snapshots,
    get_open_market_features,
    parse_features,
    build_training_dataset,
)
from oddsmith.functions.numbers import snap_to_zero, double
from oddsmith.jobs import experiments, training, tree_training
from oddsmith.jobs.training import BOOSTED, LOGISTIC, TrainingData
from oddsmith.models import dataset, platt
from oddsmith.models.boosting import (
    BoostingSettings,
    select_best_trial,
    get_search_budget,
)
from oddsmith.models.calibrated import calibrate, fit_by_fold
from oddsmith.models.dataset import SEED, Classifier, with_probability
from oddsmith.models.isotonic import fit_isotonic_map
from oddsmith.models.logistic import (
    fit_logistic,
    fit_logistic_by_fold,
    fit_tuned_logistic,
)
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import NODE_SCHEMA, RegularisedTrees
from oddsmith.models.regularised.search import get_adaptive_budget
from oddsmith.models.regularised.training import fit_regularised_trees
from oddsmith.models.scaling import fit_scaling
from oddsmith.operators.frames import create_local_df, project
from oddsmith.runtime import materialize
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

# Strong regularisation is fine for the base model because calibration corrects the shrinkage.
CALIBRATION_BASE_C = 0.01

_ROW_COLUMNS = ("snapshot_id", "outcome", "split")
_PREDICTED = ("probability", "int(probability > 0.5D) AS predicted")
_CALIBRATED = ("raw_probability", "isotonic_probability", "sigmoid_probability")

_ROW_SCHEMA = "snapshot_id bigint, outcome int, split string"
_PREDICTED_SCHEMA = "probability double, predicted int"
_TRIAL_SCHEMA = (
    "trial int, n_trees int, max_depth int, learning_rate double, subsample double,"
    " feature_fraction double, positive_weight double, fold_briers array<double>,"
    " cv_brier double, is_best boolean"
)
_COEFFICIENT_SCHEMA = (
    "feature_name string, coefficient double, abs_coefficient double, coefficient_rank int,"
    " intercept double"
)
_EVALUATION_SCHEMA = (
    "model_name string, n_rows bigint, n_test bigint, accuracy double, brier_score double,"
    " log_loss double, roc_auc double, ece double, mce double, reliability double,"
    " resolution double, skill_score double, improvement_pct double, mcnemar_p double,"
    " delong_p double, paired_brier_p double"
)
_FORECAST_SCHEMA = (
    "market_id string, model_name string, model_version string, prediction_date date,"
    " predicted_probability double"
)


def _load_labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return label_snapshots(tables["feature_store"], tables["markets"])


def load_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots of resolved markets with their outcome and 53 typed feature columns."""
    tables = Tables(spark, data_dir)
    return build_training_dataset(tables["feature_store"], tables["markets"])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows and markets for each outcome."""
    return dataset.class_balance(_load_labelled_snapshots(spark, data_dir))


def stratified_split_and_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign labelled snapshots to a stratified 80/20 train/test split and five folds."""
    labels = _load_labelled_snapshots(spark, data_dir).select("snapshot_id", "outcome")
    return dataset.assign_split_and_folds(labels, seed=seed)


def market_grouped_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign labelled snapshots to a stratified 80/20 split and five folds, grouped by market."""
    labels = _load_labelled_snapshots(spark, data_dir).select(
        "snapshot_id", "market_id", "outcome"
    )
    return dataset.split_by_market(labels, seed)


def prepare_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardise all features, saving the statistics as ``feature_scaling``."""
    training_df = TrainingData.load(Tables(spark, data_dir), split=False).rows
    scaling = fit_scaling(training_df)
    Workspace(spark, output_dir).save_document("feature_scaling", scaling.to_document())
    feature_exprs = {name: snap_to_zero(name) for name in FEATURE_NAMES}
    return project(
        scaling.apply(training_df), "snapshot_id", "outcome", **feature_exprs
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: str = "full",
    n_trials: int | None = None,
) -> DataFrame:
    """Tune tree hyperparameters to minimise the cross-validated Brier score and save the best."""
    data = TrainingData.load(Tables(spark, data_dir), split=True)
    if not data.is_enough:
        return create_local_df(spark, [], _TRIAL_SCHEMA)
    trials = training.tune_hyperparameters(
        data, Workspace(spark, output_dir), get_search_budget(budget, n_trials)
    )
    records = [
        {
            "trial": trial.number,
            **asdict(trial.settings),
            "fold_briers": trial.fold_briers,
            "cv_brier": trial.cv_brier,
            "is_best": trial is select_best_trial(trials),
        }
        for trial in trials
    ]
    return create_local_df(spark, records, _TRIAL_SCHEMA)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Train boosted trees, save and reload the model, and score every labelled snapshot.

    If ``settings`` is omitted, use the best hyperparameters from the last search in
    ``output_dir``, falling back to the defaults.
    """
    data = TrainingData.load(Tables(spark, data_dir), split=True)
    if not data.is_enough:
        return create_local_df(spark, [], f"{_ROW_SCHEMA}, {_PREDICTED_SCHEMA}")
    workspace = Workspace(spark, output_dir)
    fitted_model = training.fit_trees(
        data.train, settings or training.load_tuned_settings(workspace)
    )
    model = training.save_and_reload(workspace, BOOSTED, fitted_model)
    return with_probability(data.rows, model).selectExpr(*_ROW_COLUMNS, *_PREDICTED)


def train_regularised_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train and save regularised second-order trees on all rows, returning one row per node."""
    data = TrainingData.load(Tables(spark, data_dir), split=False)
    if not data.is_enough:
        return create_local_df(spark, [], NODE_SCHEMA)
    model = tree_training.train_trees(
        data.rows, Workspace(spark, output_dir), settings, seed
    )
    return model.node_table(spark)


def early_stopped_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings | None = None,
    patience: int = tree_training.EARLY_STOPPING_ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """Train regularised trees with early stopping, save the best model and return the loss curve.

    Training stops after ``patience`` trees without improvement on held-out markets, or at the
    number of trees in ``settings`` (1000 if ``settings`` is omitted).
    """
    data = TrainingData.load(Tables(spark, data_dir), split=False)
    if not data.is_enough:
        return create_local_df(spark, [], tree_training.CURVE_SCHEMA)
    workspace = Workspace(spark, output_dir)
    return tree_training.train_with_early_stopping(
        data.rows, workspace, settings, patience, seed
    )


def train_monotone_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train and save trees with monotonic constraints, and compare them with unconstrained trees.

    By default, forecasts are non-decreasing in price. Custom ``settings`` specify their own
    ``rising`` and ``falling`` features.
    """
    data = TrainingData.load(Tables(spark, data_dir), split=False)
    if not data.is_enough:
        return create_local_df(spark, [], tree_training.CONSTRAINT_SCHEMA)
    workspace = Workspace(spark, output_dir)
    return tree_training.train_with_monotone_constraints(
        data.rows, workspace, settings, seed
    )


def _load_or_fit_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> RegularisedTrees | None:
    if model_dir is None:
        data = TrainingData.load(Tables(spark, data_dir), split=False)
        return fit_regularised_trees(data.rows) if data.is_enough else None
    if not RegularisedTrees.is_saved_at(model_dir):
        raise ValueError(
            f"Only regularised trees can be explained, and {model_dir} holds none."
        )
    return RegularisedTrees.load(model_dir)


def explain_forecasts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-feature Shapley values for each unresolved market's latest forecast.

    Loads regularised trees from ``model_dir``, or fits them on all labelled rows if it is omitted.
    """
    tables = Tables(spark, data_dir)
    model = _load_or_fit_trees(spark, data_dir, model_dir)
    if model is None:
        schema = (
            f"market_id string, snapshot_date date, {attribution.EXPLANATION_SCHEMA}"
        )
        return create_local_df(spark, [], schema)
    features_df = get_open_market_features(tables["feature_store"], tables["markets"])
    return attribution.explain_predictions(features_df, model, SNAPSHOT_KEY)


def monthly_feature_attribution(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features within each month by their contribution to the forecasts of all snapshots.

    Loads regularised trees from ``model_dir``, or fits them on all labelled rows if it is omitted.
    """
    model = _load_or_fit_trees(spark, data_dir, model_dir)
    if model is None:
        return create_local_df(
            spark, [], f"month date, {attribution.ATTRIBUTION_SCHEMA}"
        )
    features_df = parse_features(
        Tables(spark, data_dir)["feature_store"], "snapshot_date"
    )
    with_month_df = project(features_df, "*", month="trunc(snapshot_date, 'MONTH')")
    return attribution.compute_feature_attribution(with_month_df, model, ["month"])


def feature_response_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute how the forecasts of all snapshots vary across each feature's split thresholds.

    Loads regularised trees from ``model_dir``, or fits them on all labelled rows if it is omitted.
    """
    model = _load_or_fit_trees(spark, data_dir, model_dir)
    if model is None:
        return create_local_df(spark, [], response.RESPONSE_SCHEMA)
    return response.compute_response_curves(
        parse_features(Tables(spark, data_dir)["feature_store"]), model
    )


def adaptive_tree_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: str = "full",
    n_trials: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Tune the regularised trees' ten hyperparameters adaptively and train the best model.

    Earlier trials guide later ones. For this search, the 'small' budget is 8 trials of 5 to 15
    trees. An interrupted search resumes from ``output_dir``. Subsequent training and forecasting
    jobs in that directory use these trees.
    """
    search_budget = get_adaptive_budget(budget, n_trials)
    data = TrainingData.load(Tables(spark, data_dir), split=True)
    if not data.is_enough:
        return create_local_df(spark, [], tree_training.TRIAL_SCHEMA)
    trials = tree_training.search_and_train(
        data, Workspace(spark, output_dir), search_budget, seed
    )
    return trials.drop("trees_grown", "rungs_missed")


def pruned_tree_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: str = "full",
    n_trials: int | None = None,
    rungs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Tune tree hyperparameters on market-grouped folds, pruning weak trials early.

    This differs from ``adaptive_tree_search`` in two ways. Only the best third of a round's trials
    advance after each of the ``rungs`` (successive halving). Each market also belongs to a single
    fold, which prevents leakage from memorising markets. Returns no rows if there are too few
    markets to populate every fold.
    """
    search_budget = get_adaptive_budget(budget, n_trials)
    data = TrainingData.load(Tables(spark, data_dir), split=False)
    data = replace(data, rows=materialize(dataset.split_by_market(data.rows, seed)))
    if (
        not data.is_enough
        or data.train.select("fold").distinct().count() < dataset.N_FOLDS
    ):
        return create_local_df(spark, [], tree_training.PRUNED_TRIAL_SCHEMA)
    return tree_training.search_and_train(
        data, Workspace(spark, output_dir), search_budget, seed, rungs
    )


def boosted_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    importance_type: str = "gain",
) -> DataFrame:
    """Rank features by gain, splits or cover in trees fitted on all rows, and store the ranking."""
    data = TrainingData.load(Tables(spark, data_dir), split=False)
    if not data.is_enough:
        return create_local_df(spark, [], training.RANKING_SCHEMA)
    workspace = Workspace(spark, output_dir)
    model = training.fit_trees(data.rows, training.load_tuned_settings(workspace))
    return training.record_importance(workspace, model, importance_type)


def train_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic baseline with cross-validated regularisation; save, reload and predict."""
    data = TrainingData.load(Tables(spark, data_dir), split=True)
    if not data.is_enough:
        return create_local_df(
            spark, [], f"{_ROW_SCHEMA}, chosen_c double, {_PREDICTED_SCHEMA}"
        )
    fitted_model = fit_tuned_logistic(data.train)
    model = training.save_and_reload(
        Workspace(spark, output_dir), LOGISTIC, fitted_model
    )
    chosen_c_expr = f"{double(model.c)} AS chosen_c"
    return with_probability(data.rows, model).selectExpr(
        *_ROW_COLUMNS, chosen_c_expr, *_PREDICTED
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Fit the logistic model on all rows and rank its standardised coefficients by magnitude."""
    data = TrainingData.load(Tables(spark, data_dir), split=False)
    if not (data.counts[0] and data.counts[1]):
        return create_local_df(spark, [], _COEFFICIENT_SCHEMA)
    model = fit_logistic(data.rows, c)
    records = [
        (name, coefficient, abs(coefficient), rank, model.intercept)
        for rank, (name, coefficient) in enumerate(model.ranked_coefficients(), start=1)
    ]
    return create_local_df(spark, records, _COEFFICIENT_SCHEMA)


def calibrate_classifier(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[DataFrame], Classifier] | None = None,
) -> DataFrame:
    """Return predicted probabilities before and after five-fold isotonic and sigmoid calibration.

    ``fit`` trains the base model, e.g. ``fit_boosted_trees``; the default is logistic regression.
    """
    data = TrainingData.load(Tables(spark, data_dir), split=True)
    if not data.is_enough:
        return create_local_df(
            spark, [], _ROW_SCHEMA + "".join(f", {name} double" for name in _CALIBRATED)
        )
    if fit:
        base_model, fold_models = fit_by_fold(data.train, fit)
    else:
        base_model, fold_models = fit_logistic_by_fold(data.train, CALIBRATION_BASE_C)
    calibrated_model = calibrate(data.train, fold_models)
    predictions_df = calibrated_model.with_probabilities(
        with_probability(data.rows, base_model, "raw_probability")
    )
    return predictions_df.select(*_ROW_COLUMNS, *_CALIBRATED)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: str = "full",
    n_trials: int | None = None,
) -> DataFrame:
    """Tune and train both classifiers, compare them on the test set, and save all artifacts."""
    data = TrainingData.load(Tables(spark, data_dir), split=True)
    if not data.is_enough:
        return create_local_df(spark, [], _EVALUATION_SCHEMA)
    workspace = Workspace(spark, output_dir)
    models = training.train_models(data, workspace, get_search_budget(budget, n_trials))
    results = training.evaluate_models(data, workspace, models)
    p_values = {f"{name}_p": test["p_value"] for name, test in results["tests"].items()}
    records = [
        metrics
        | p_values
        | {"n_rows": data.counts.total(), "n_test": metrics["n_samples"]}
        for metrics in results["models"].values()
    ]
    return create_local_df(spark, records, _EVALUATION_SCHEMA)


def score_open_markets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Forecast every unresolved market with both models and store the forecasts.

    If ``refit`` is true, the models are first fitted on all labelled rows and saved.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    if refit:
        data = TrainingData.load(tables, split=False)
        if not data.is_enough:
            return create_local_df(spark, [], _FORECAST_SCHEMA)
        training.refit_models(data, workspace)
    workspace.seeded_store("predictions", tables["predictions"])
    input_dfs = (tables[name] for name in ("feature_store", "markets", "predictions"))
    return training.forecast_open_markets(*input_dfs, workspace)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Forecast each month's snapshots with a model trained on markets that ended before it."""
    return experiments.walk_forward(
        Tables(spark, data_dir), Workspace(spark, output_dir), c
    )


def feature_family_ablation(
    spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Test on held-out markets whether sentiment and search interest improve on market data."""
    return experiments.run_feature_ablation(Tables(spark, data_dir), c, seed)


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid (Platt) calibration to each model's stored forecasts."""
    return platt.platt_scaling(scored(Tables(spark, data_dir)["predictions"]), BY_MODEL)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration map to each model's stored forecasts."""
    return fit_isotonic_map(scored(Tables(spark, data_dir)["predictions"]), BY_MODEL)
