"""Test models against independent solvers and check their accuracy on held-out rows."""

import inspect
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.jobs import training
from oddsmith.models import logistic_fits
from oddsmith.models.boosting import (
    BUDGETS,
    BoostingSettings,
    sample_settings,
    fit_boosted_trees,
)
from oddsmith.models.calibrated import calibrate, fit_by_fold
from oddsmith.models.dataset import (
    class_counts,
    assign_split_and_folds,
    with_probability,
)
from oddsmith.models.logistic import (
    C_GRID,
    fit_logistic,
    fit_logistic_by_fold,
    fit_tuned_logistic,
)
from oddsmith.models.newton import minimise_batch
from oddsmith.models.platt import fit_sigmoids
from oddsmith.models.scaling import FeatureScaling, fit_scaling
from oddsmith.operators.frames import with_columns, create_local_df, project
from oddsmith.plans import modelling, modelling_sql
from oddsmith.plans.shared_sql import SCORED_PREDICTIONS
from oddsmith.plans.store_sql import STORED_FEATURES
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    reference_logistic_probabilities,
    collect_single_row,
    pairwise_auc,
    collect_dicts,
    run_duckdb,
    write_tables,
)

FEW_TREES_SETTINGS = BoostingSettings(n_trees=2)


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def load_scored_cases(input_dir):
    statement = f"WITH {SCORED_PREDICTIONS} SELECT model_name, list([y, p]) AS cases FROM scored GROUP BY 1"
    return {
        row["model_name"]: np.array(row["cases"]).T
        for row in run_duckdb(input_dir, statement)
    }


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return training.TrainingData.load(Tables(spark, data_dir), split=True)


@pytest.fixture(scope="module")
def price_auc(data):
    """Return the held-out AUC of the price alone, the baseline the models must come close to."""
    test_pdf = data.rows.where("split = 'test'").toPandas()
    return pairwise_auc(test_pdf.outcome, test_pdf.current_price.fillna(0.5))


def check_and_get_test_rows(predictions_df, data):
    """Check that every row has a prediction and keeps its split, then return the test rows."""
    columns = ["snapshot_id", "outcome", "split"]
    assert_same_rows(
        collect_dicts(predictions_df.select(columns)),
        collect_dicts(data.rows.select(columns)),
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        predictions_pdf.filter(like="probability")
        .map(lambda p: 0 <= p <= 1)
        .all(axis=None)
    )
    return predictions_pdf[predictions_pdf.split == "test"]


def test_split_and_folds_are_exactly_stratified(spark, any_dir):
    rows = collect_dicts(modelling.stratified_split_and_folds(spark, any_dir))
    for outcome, class_size in Counter(row["outcome"] for row in rows).items():
        class_rows = [row for row in rows if row["outcome"] == outcome]
        fold_sizes = Counter(row["fold"] for row in class_rows)
        assert {row["class_rows"] for row in class_rows} == {class_size}
        assert all(
            (row["fold"] is None) == (row["split"] == "test") for row in class_rows
        )
        assert abs(fold_sizes[None] - class_size / 5) <= 0.5
        assert all(
            abs(fold_sizes[fold] - (class_size - fold_sizes[None]) / 5) < 1
            for fold in range(5)
        )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    df = project(spark.range(2000), snapshot_id="id", outcome="int(id % 3 = 0)")
    baseline = collect_by_key(assign_split_and_folds(df), "snapshot_id")
    assert (
        collect_by_key(assign_split_and_folds(df.repartition(7)), "snapshot_id")
        == baseline
    )
    assert collect_by_key(assign_split_and_folds(df, seed=1), "snapshot_id") != baseline
    test_ids = [key for key, row in baseline.items() if row["split"] == "test"]
    assert np.mean(test_ids) == pytest.approx(1000, abs=100)


def test_saved_scaling_reproduces_feature_matrix(spark, awkward_dir, tmp_path):
    matrix_df = modelling.prepare_feature_matrix(spark, awkward_dir, tmp_path)
    document = Workspace(spark, tmp_path).read_document("feature_scaling")
    rescaled_df = FeatureScaling.from_document(document).apply(
        modelling.load_training_dataset(spark, awkward_dir)
    )
    assert_same_rows(
        collect_dicts(rescaled_df.select(matrix_df.columns)), collect_dicts(matrix_df)
    )


def test_logistic_coefficients_match_reference_optimum(spark, any_dir):
    rows = run_duckdb(any_dir, modelling_sql.PREPARE_FEATURE_MATRIX)
    x = np.array([[row[name] for name in FEATURE_NAMES] + [1.0] for row in rows])
    y = np.array([row["outcome"] for row in rows])
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * 53 + [0.0])
    optimum = np.zeros(54)
    for _ in range(30):
        probabilities = sigmoid(x @ optimum)
        hessian = x.T * (weights * probabilities * (1 - probabilities)) @ x + penalty
        optimum -= np.linalg.solve(
            hessian, x.T @ (weights * (probabilities - y)) + penalty @ optimum
        )

    actual = collect_by_key(
        modelling.logistic_coefficients(spark, any_dir), "feature_name"
    )
    fitted = [actual[name]["coefficient"] for name in FEATURE_NAMES] + [
        actual["vwap"]["intercept"]
    ]
    assert fitted == pytest.approx(optimum, abs=1e-6)
    ranked = sorted(
        actual.values(), key=lambda row: (-row["abs_coefficient"], row["feature_name"])
    )
    assert [row["coefficient_rank"] for row in ranked] == list(range(1, 54))


@pytest.mark.parametrize("collected_bytes", [0, logistic_fits.MAX_COLLECTED_BYTES])
def test_batched_logistic_fits_match_spark_ml(data, monkeypatch, collected_bytes):
    monkeypatch.setattr(logistic_fits, "MAX_COLLECTED_BYTES", collected_bytes)
    feature_names = list(FEATURE_NAMES[:6])
    scaled_df = fit_scaling(data.train, feature_names).apply(data.train)
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(scaled_df)
    specs = [logistic_fits.FitSpec(0.001, 0), logistic_fits.FitSpec(10.0, 3)]
    for spec, actual in zip(
        specs,
        logistic_fits.solve_logistic_fits(scaled_df, feature_names, specs),
        strict=True,
    ):
        train_df = assembled_df.where(f"fold != {spec.held_out}")
        counts = class_counts(train_df)
        weight_expr = (
            f"{counts.total()} / (2 * IF(outcome = 1, {counts[1]}, {counts[0]}))"
        )
        model = LogisticRegression(
            labelCol="outcome",
            weightCol="weight",
            regParam=1 / (spec.c * counts.total()),
            standardization=False,
            tol=1e-9,
        ).fit(with_columns(train_df, weight=weight_expr))
        assert actual.coefficients == pytest.approx(
            model.coefficients.toArray(), abs=1e-3
        )
        held_out_rows = model.transform(
            assembled_df.where(f"fold = {spec.held_out}")
        ).collect()
        brier = np.mean(
            [(row.probability[1] - row.outcome) ** 2 for row in held_out_rows]
        )
        assert actual.held_out_brier == pytest.approx(brier, abs=1e-5)


def test_newton_steps_that_overshoot_are_halved():
    def evaluate_objective(_, points):
        loss = np.sqrt(1 + points**2)
        return loss[:, 0], points / loss, (loss**-3)[..., None]

    solutions = minimise_batch(
        evaluate_objective, np.array([[0.5], [30.0]]), tolerance=1e-12
    )
    assert solutions == pytest.approx(0, abs=1e-9)


def test_logistic_model_on_held_out_rows(spark, data_dir, data, price_auc):
    test_pdf = check_and_get_test_rows(modelling.train_logistic(spark, data_dir), data)
    assert set(test_pdf.chosen_c) < set(C_GRID)
    assert (test_pdf.predicted == (test_pdf.probability > 0.5)).all()
    assert pairwise_auc(test_pdf.outcome, test_pdf.probability) > price_auc - 0.15


def test_boosted_trees_on_held_out_rows(spark, data_dir, data, price_auc):
    test_pdf = check_and_get_test_rows(
        modelling.train_boosted_trees(spark, data_dir), data
    )
    assert (test_pdf.predicted == (test_pdf.probability > 0.5)).all()
    assert pairwise_auc(test_pdf.outcome, test_pdf.probability) > price_auc - 0.15


@pytest.mark.parametrize(
    ("name", "fit"),
    [
        ("boosted_trees", partial(fit_boosted_trees, settings=FEW_TREES_SETTINGS)),
        ("logistic", fit_logistic),
    ],
)
def test_reloaded_model_gives_identical_predictions(spark, data, tmp_path, name, fit):
    model = fit(data.train)
    reloaded = training.save_and_reload(Workspace(spark, tmp_path), name, model)
    before_df, after_df = (
        with_probability(data.rows, classifier) for classifier in (model, reloaded)
    )
    assert collect_by_key(after_df, "snapshot_id") == collect_by_key(
        before_df, "snapshot_id"
    )


def test_trees_do_not_depend_on_input_partitioning(data):
    baseline_model = fit_boosted_trees(data.train, FEW_TREES_SETTINGS)
    repartitioned_model = fit_boosted_trees(
        data.train.repartition(5), FEW_TREES_SETTINGS
    )
    assert baseline_model.ranked_importance() == repartitioned_model.ranked_importance()


def test_trees_do_not_depend_on_shuffle_partition_count(spark):
    noise_exprs = {
        name: f"double(pmod(xxhash64(id, '{name}'), 1000))" for name in "abc"
    }
    df = project(
        spark.range(9000),
        snapshot_id="id",
        **noise_exprs,
        outcome="int(a + id % 700 > 800)",
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    importances = []
    for n_partitions in (1, original_partitions):
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
        importances.append(
            fit_boosted_trees(
                df, FEW_TREES_SETTINGS, list(noise_exprs)
            ).ranked_importance()
        )
    assert importances[0] == importances[1]


def test_importance_by_split_count_and_by_cover(spark):
    df = project(spark.range(400), snapshot_id="id", a="id % 2", b="int(id % 8 > 1)")
    single_tree_settings = BoostingSettings(n_trees=1, subsample=1, feature_fraction=1)
    model = fit_boosted_trees(
        with_columns(df, outcome="int(a * b)"), single_tree_settings, ["a", "b"]
    )
    # The root splits 400 rows on a, then one of its 200-row children splits on b.
    assert model.ranked_importance("splits") == [("a", 0.5), ("b", 0.5)]
    assert model.ranked_importance("cover") == [("a", 400 / 600), ("b", 200 / 600)]


def test_tuned_penalty_minimises_cross_validated_brier_score(data):
    train_pdf = data.train.toPandas()

    def compute_cv_brier(c):
        fold_scores = []
        for fold in range(5):
            probabilities = reference_logistic_probabilities(
                train_pdf[train_pdf.fold != fold], train_pdf, c, scaled_by=train_pdf
            )
            fold_scores.append(
                ((probabilities - train_pdf.outcome) ** 2)[
                    train_pdf.fold == fold
                ].mean()
            )
        return np.mean(fold_scores)

    assert fit_tuned_logistic(data.train).c == min(C_GRID, key=compute_cv_brier)


def test_fold_model_has_no_leakage_from_held_out_fold(data):
    train_pdf, (_, fold_models) = data.train.toPandas(), fit_logistic_by_fold(
        data.train, c=0.5
    )
    actual_pdf = with_probability(data.train, fold_models[2]).toPandas()
    expected = reference_logistic_probabilities(
        train_pdf[train_pdf.fold != 2], actual_pdf, c=0.5
    )
    assert actual_pdf.probability.to_numpy() == pytest.approx(expected, abs=1e-6)


def test_both_models_approach_price_baseline_auc_on_large_test_set(spark, data_root):
    large_data = training.TrainingData.load(
        Tables(spark, f"{data_root}/sf0.1"), split=True
    )
    for model in (fit_boosted_trees(large_data.train), fit_logistic(large_data.train)):
        test_pdf = with_probability(
            large_data.rows.where("split = 'test'"), model
        ).toPandas()
        baseline_auc = pairwise_auc(
            test_pdf.outcome, test_pdf.current_price.fillna(0.5)
        )
        assert (
            len(test_pdf) >= 1000
            and pairwise_auc(test_pdf.outcome, test_pdf.probability)
            > baseline_auc - 0.05
        )


def test_full_search_samples_hyperparameters_within_ranges():
    sampled_settings = sample_settings(BUDGETS["full"])
    assert len(set(sampled_settings)) == 30
    assert sampled_settings == sample_settings(BUDGETS["full"])
    ranges = {
        "n_trees": (100, 1000),
        "max_depth": (3, 10),
        "learning_rate": (0.01, 0.3),
        "subsample": (0.6, 1),
        "feature_fraction": (0.5, 1),
        "positive_weight": (0.5, 3),
    }
    for name, (low, high) in ranges.items():
        assert all(
            low <= getattr(settings, name) <= high for settings in sampled_settings
        )


def test_tuning_saves_best_trial(spark, data_dir, tmp_path):
    trials = collect_dicts(
        modelling.tune_boosted_trees(spark, data_dir, tmp_path, budget="small")
    )
    (best,) = [trial for trial in trials if trial["is_best"]]
    assert best["cv_brier"] == min(trial["cv_brier"] for trial in trials) < 0.25
    for trial in trials:
        assert trial["cv_brier"] == pytest.approx(sum(trial["fold_briers"]) / 5)
    saved_settings = training.load_tuned_settings(Workspace(spark, tmp_path))
    assert saved_settings.learning_rate == best["learning_rate"]


def test_feature_importance_ranks_price_highly_and_is_stored(spark, data_dir, tmp_path):
    importances = collect_by_key(
        modelling.boosted_feature_importance(spark, data_dir, tmp_path), "feature_name"
    )
    assert importances["current_price"]["importance_rank"] <= 5
    assert sum(row["importance"] for row in importances.values()) == pytest.approx(1)
    stored = collect_by_key(
        Workspace(spark, tmp_path).store("model_metadata").read(), "feature_name"
    )
    assert stored.keys() == importances.keys()
    runs = {
        (row["model_name"], row["model_version"], row["trained_at"])
        for row in stored.values()
    }
    assert len(runs) == 1


def test_calibration_does_not_degrade_held_out_metrics(
    spark, data_dir, data, price_auc
):
    test_pdf = check_and_get_test_rows(
        modelling.calibrate_classifier(spark, data_dir), data
    )
    raw_brier = ((test_pdf.raw_probability - test_pdf.outcome) ** 2).mean()
    for column in ("isotonic_probability", "sigmoid_probability"):
        assert ((test_pdf[column] - test_pdf.outcome) ** 2).mean() <= raw_brier + 0.03
        assert pairwise_auc(test_pdf.outcome, test_pdf[column]) >= price_auc - 0.1


def test_boosted_trees_can_be_calibrated(data):
    _, fold_models = fit_by_fold(
        data.train, partial(fit_boosted_trees, settings=FEW_TREES_SETTINGS)
    )
    calibrated_pdf = (
        calibrate(data.train, fold_models).with_probabilities(data.rows).toPandas()
    )
    for column in ("isotonic_probability", "sigmoid_probability"):
        assert calibrated_pdf[column].mean() == pytest.approx(
            calibrated_pdf.outcome.mean(), abs=0.03
        )


def test_training_metrics_can_be_recomputed_from_saved_artifacts(
    spark, data_dir, price_auc, tmp_path
):
    metrics = collect_by_key(
        modelling.train_and_evaluate(spark, data_dir, tmp_path, "small"), "model_name"
    )
    workspace = Workspace(spark, tmp_path)
    test_pdf = workspace.read_report("test_predictions").toPandas()
    results = workspace.read_document("training_results")
    assert metrics.keys() == {"boosted_trees", "logistic"}
    for name, row in metrics.items():
        assert row["n_test"] == len(test_pdf)
        assert row["n_rows"] == sum(results["class_balance"].values())
        assert row["brier_score"] == pytest.approx(
            ((test_pdf[name] - test_pdf.outcome) ** 2).mean()
        )
        assert row["roc_auc"] == pytest.approx(
            pairwise_auc(test_pdf.outcome, test_pdf[name])
        )
        assert row["roc_auc"] > price_auc - 0.15
        assert row["delong_p"] == results["tests"]["delong"]["p_value"]
        assert training.load_model(workspace, name)
    assert len(results["top_features"]) == 10


def test_scoring_open_markets_is_idempotent(spark, data_dir, tmp_path):
    first_run_df = modelling.score_open_markets(spark, data_dir, tmp_path)
    second_run_df = modelling.score_open_markets(spark, data_dir, tmp_path, refit=False)
    assert_same_rows(collect_dicts(second_run_df), collect_dicts(first_run_df))
    stored_df = Workspace(spark, tmp_path).store("predictions").read()
    assert (
        stored_df.count()
        == Tables(spark, data_dir)["predictions"].count() + first_run_df.count()
    )
    late_predictions = [
        {"prediction_id": -1, "model_name": "late", "prediction_date": day()}
    ]
    later_dir = write_tables(spark, tmp_path / "later", predictions=late_predictions)
    modelling.score_open_markets(spark, later_dir, tmp_path, refit=False)
    assert Tables(spark, tmp_path)["predictions"].count() == stored_df.count() + 1

    latest_snapshots = run_duckdb(
        data_dir,
        f"""WITH {STORED_FEATURES} SELECT market_id, snapshot_date, current_price
        FROM stored_features JOIN markets USING (market_id) WHERE resolved IS NOT TRUE
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY market_id)""",
    )
    predictions = collect_by_key(
        first_run_df, "market_id", "prediction_date", "model_name"
    )
    assert len(predictions) == 2 * len(latest_snapshots)
    for name in training.MODEL_TYPES:
        pairs = [
            (
                price,
                predictions[market_id, snapshot_date, name]["predicted_probability"],
            )
            for market_id, snapshot_date, price in map(dict.values, latest_snapshots)
            if price is not None
        ]
        assert np.corrcoef(np.array(pairs).T)[0, 1] >= 0.4


def test_gradient_is_zero_at_fitted_platt_parameters(spark, any_dir):
    actual = collect_by_key(modelling.platt_scaling(spark, any_dir), "model_name")
    cases = {
        name: (y, p)
        for name, (y, p) in load_scored_cases(any_dir).items()
        if y.std() * np.ptp(p)
    }
    assert actual.keys() == cases.keys()
    for name, (y, p) in cases.items():
        targets = np.where(
            y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2)
        )
        fitted = sigmoid(actual[name]["slope"] * p + actual[name]["intercept"])
        gradient = [np.mean((fitted - targets) * p), np.mean(fitted - targets)]
        assert gradient == pytest.approx([0, 0], abs=1e-10)
        assert actual[name]["brier_after"] == pytest.approx(np.mean((fitted - y) ** 2))


def test_platt_handles_nearly_identical_separable_scores(spark):
    cases = [("m", 0, 0.5)] * 8 + [("m", 1, 0.5 + 2**-20)] * 8
    row = collect_single_row(
        fit_sigmoids(create_local_df(spark, cases, "g string, y int, p double"), ["g"])
    )
    assert row["slope"] == pytest.approx(2 * np.log(9) * 2**20, rel=1e-9)


def test_isotonic_calibration_matches_max_min_formula(spark, any_dir):
    expected = []
    for name, (y, p) in load_scored_cases(any_dir).items():
        scores, inverse, counts = np.unique(p, return_inverse=True, return_counts=True)
        cum_counts, cum_positives = (
            np.append(0, np.cumsum(totals))
            for totals in (counts, np.bincount(inverse, y))
        )
        fitted = np.zeros(len(scores))
        for start in range(len(scores)):
            means = (cum_positives[start + 1 :] - cum_positives[start]) / (
                cum_counts[start + 1 :] - cum_counts[start]
            )
            fitted[start:] = np.maximum(
                fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        expected += [
            {"model_name": name, "predicted_probability": score, "n_samples": count}
            | {"calibrated_probability": value}
            for score, count, value in zip(scores, counts.tolist(), fitted, strict=True)
        ]
    assert_same_rows(
        collect_dicts(modelling.isotonic_calibration(spark, any_dir)), expected
    )
