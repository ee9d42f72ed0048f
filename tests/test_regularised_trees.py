"""Test second-order boosted trees against a brute-force reference, and their hyperparameter search."""

import math
from dataclasses import replace
from statistics import median

import numpy as np
import pytest

from oddsmith.jobs import tree_training
from oddsmith.jobs.training import BOOSTED, TrainingData, load_model
from oddsmith.models.boosting import SearchBudget
from oddsmith.models.dataset import with_probability
from oddsmith.models.parzen import ParzenSearch, ParamRange
from oddsmith.models.regularised import histograms, search, training
from oddsmith.models.regularised.binning import Binning
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.training import (
    TreeFitSpec,
    fit_regularised_trees,
    fit_trees_together,
)
from oddsmith.operators import summing
from oddsmith.operators.frames import with_columns, create_local_df
from oddsmith.plans import modelling
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from tests.support import collect_by_key, collect_dicts, settings

FEATURES = ("smooth", "steps", "holed", "rare", "constant", "absent")
REGULARISED_SETTINGS = TreeSettings(
    n_trees=4,
    learning_rate=0.4,
    reg_alpha=0.5,
    reg_lambda=2,
    min_child_weight=3,
    positive_weight=1.5,
)


@pytest.fixture(scope="module")
def sample():
    """Generate feature values and outcomes where missingness is predictive of the outcome."""
    rng, n = np.random.default_rng(0), 600
    continuous = rng.normal(size=n)
    discrete = rng.integers(0, 4, n)
    with_missing = rng.random(n)
    outcomes = (
        rng.logistic(size=n) < 2 * continuous * (discrete - 1) + 3 * with_missing - 1.5
    ).astype(int)
    with_missing[rng.random(n) < 0.4 - 0.35 * outcomes] = np.nan
    columns = [
        continuous,
        discrete,
        with_missing,
        rng.random(n) < 0.01,
        np.ones(n),
        np.full(n, np.nan),
    ]
    return np.column_stack(columns), outcomes


@pytest.fixture(scope="module")
def rows(spark, sample):
    values, outcomes = sample
    records = [
        (n, n % 3, int(outcomes[n]), *values[n].tolist()) for n in range(len(values))
    ]
    feature_ddl = "".join(f", {name} double" for name in FEATURES)
    return create_local_df(
        spark, records, f"snapshot_id bigint, fold int, outcome int{feature_ddl}"
    )


@pytest.fixture(scope="module")
def binning(rows):
    return Binning.fit(rows, FEATURES)


def verify_trees_by_brute_force(nodes, values, outcomes, features, thresholds, params):
    """Check every node against an exhaustive split search and return the final margins."""

    def soft_threshold(gradient):
        return math.copysign(max(abs(gradient) - params.reg_alpha, 0), gradient)

    def score(mask):
        return soft_threshold(gradients[mask].sum()) ** 2 / (
            hessians[mask].sum() + params.reg_lambda
        )

    def goes_left(feature, threshold, missing_left):
        return np.where(
            np.isnan(values[:, feature]), missing_left, values[:, feature] < threshold
        )

    def gain(mask, left):
        if (
            min(hessians[mask & left].sum(), hessians[mask & ~left].sum())
            < params.min_child_weight
        ):
            return -math.inf
        return score(mask & left) + score(mask & ~left) - score(mask)

    candidate_splits = [
        goes_left(feature, threshold, missing_left)
        for feature, feature_thresholds in enumerate(thresholds)
        for threshold in feature_thresholds[np.isfinite(feature_thresholds)]
        for missing_left in (False, True)
    ]
    margins = np.zeros(len(values))
    weights = np.where(outcomes, params.positive_weight, 1)
    for tree in range(1, params.n_trees + 1):
        p = 1 / (1 + np.exp(-margins))
        gradients, hessians = weights * (p - outcomes), weights * p * (1 - p)
        queue = [(1, np.ones(len(values), bool))]
        for node_id, mask in queue:
            node = nodes.pop((tree, node_id))
            expected_sums = [mask.sum(), gradients[mask].sum(), hessians[mask].sum()]
            actual_sums = [node["n_rows"], node["gradient"], node["cover"]]
            assert actual_sums == pytest.approx(expected_sums, abs=1e-8)
            split = [
                node[name]
                for name in ("feature_name", "threshold", "missing_left", "gain")
            ]
            best_gain = (
                max(gain(mask, left) for left in candidate_splits)
                if node_id < 2**params.max_depth
                else 0
            )
            if best_gain > params.gamma:
                left = goes_left(features.index(split[0]), *split[1:3])
                assert [node["gain"], gain(mask, left)] == pytest.approx(
                    [best_gain, best_gain]
                )
                assert node["leaf_value"] is None
                queue += [(2 * node_id, mask & left), (2 * node_id + 1, mask & ~left)]
            else:
                value = (
                    -params.learning_rate
                    * soft_threshold(expected_sums[1])
                    / (expected_sums[2] + params.reg_lambda)
                )
                assert node["leaf_value"] == pytest.approx(value, abs=1e-10)
                assert set(split) == {None}
                margins[mask] += value
    assert not nodes
    return margins


def test_under_two_percent_of_rows_fall_between_adjacent_thresholds(sample, binning):
    for column, thresholds in zip(sample[0].T, binning.thresholds, strict=True):
        interior_values = column[~np.isnan(column) & ~np.isin(column, thresholds)]
        assert np.bincount(np.searchsorted(thresholds, interior_values)).max(
            initial=0
        ) < 0.02 * len(column)
    assert binning.thresholds[FEATURES.index("rare"), :3].tolist() == [0, 1, math.inf]


def test_trees_match_brute_force_regardless_of_parallelism(
    spark, sample, rows, binning, monkeypatch, tmp_path
):
    model = fit_regularised_trees(rows, REGULARISED_SETTINGS, FEATURES)
    model.save(str(tmp_path))
    loaded = RegularisedTrees.load(str(tmp_path))
    assert (loaded.settings, loaded.features) == (REGULARISED_SETTINGS, FEATURES)
    nodes = collect_by_key(loaded.node_table(spark), "tree", "node")
    assert {(n["feature_name"], n["missing_left"]) for n in nodes.values()} >= {
        ("holed", True)
    }
    margins = verify_trees_by_brute_force(
        nodes, *sample, FEATURES, binning.thresholds, REGULARISED_SETTINGS
    )
    scored = collect_dicts(
        with_probability(with_probability(rows, model), loaded, "reloaded")
    )
    assert all(row["probability"] == row["reloaded"] for row in scored)
    assert [row["probability"] for row in scored] == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert {name for name, _ in loaded.ranked_importance()} == {
        "smooth",
        "steps",
        "holed",
    }

    monkeypatch.setattr(histograms, "training_tasks", lambda _: 5)
    monkeypatch.setattr(summing, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(training, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(training, "MAX_HISTOGRAM_BYTES", 30_000)
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with settings(spark, {"spark.sql.shuffle.partitions": "11", **arrow_conf}):
        retrained = fit_regularised_trees(
            rows.repartition(7), REGULARISED_SETTINGS, FEATURES
        )
    assert (retrained.nodes == model.nodes).all()


def test_fits_sharing_scans_use_independent_folds_and_sampling(
    spark, sample, rows, binning
):
    (values, outcomes), deep_params = sample, replace(
        REGULARISED_SETTINGS, n_trees=2, max_depth=5, gamma=0.2
    )
    sampling_params = TreeSettings(
        n_trees=6, max_depth=1, subsample=0.6, feature_fraction=0.34, gamma=0
    )
    specs = [
        TreeFitSpec(deep_params, held_out=1),
        TreeFitSpec(sampling_params),
        TreeFitSpec(replace(sampling_params, gamma=1e6)),
    ]
    holdout_fit, sampled_fit, root_only_fit = fit_trees_together(
        rows, specs, FEATURES, binning=binning
    )

    train_mask = np.arange(len(values)) % 3 != 1
    nodes = collect_by_key(holdout_fit.model.node_table(spark), "tree", "node")
    verify_trees_by_brute_force(
        nodes,
        values[train_mask],
        outcomes[train_mask],
        FEATURES,
        binning.thresholds,
        deep_params,
    )
    holdout_df = with_probability(rows.filter("fold = 1"), holdout_fit.model)
    brier = holdout_df.selectExpr("avg(pow(probability - outcome, 2))").first()[0]
    assert holdout_fit.held_out_brier == pytest.approx(brier) and math.isnan(
        sampled_fit.held_out_brier
    )

    roots = sampled_fit.model.nodes[sampled_fit.model.nodes["node"] == 1]
    assert len(set(roots["n_rows"])) > 2 and all(abs(roots["n_rows"] - 360) < 50)
    assert len(set(roots["feature"])) > 1
    assert root_only_fit.model.nodes["node"].tolist() == [1] * 6


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"subsample": 0}, {"gamma": -1}, {"max_depth": 31}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TreeSettings(**wrong)


def test_training_query_uses_all_labelled_snapshots_and_returns_saved_nodes(
    spark, small_dir, tmp_path
):
    nodes_df = modelling.train_regularised_trees(
        spark, small_dir, tmp_path, TreeSettings(n_trees=2)
    )
    saved_model = RegularisedTrees.load(f"{tmp_path}/models/regularised_trees")
    assert collect_dicts(nodes_df) == collect_dicts(saved_model.node_table(spark))
    n_rows = modelling.load_training_dataset(spark, small_dir).count()
    assert [row["n_rows"] for row in collect_dicts(nodes_df.filter("node = 1"))] == [
        n_rows
    ] * 2


def test_parzen_search_beats_latin_hypercube_on_known_objective():
    space = search.build_search_space(search.BUDGETS["full"])
    parzen_losses = []
    hypercube_losses = []
    for seed in range(30):
        rng = np.random.default_rng(seed)
        sampler = ParzenSearch(space, seed + 100)
        losses = []
        optimum = rng.uniform(0.1, 0.9, len(space))
        for size in search.plan_round_sizes(30):
            for point in sampler.propose(size):
                assert all(
                    space[name].low <= point[name] <= space[name].high for name in space
                )
                positions = [space[name].position(point[name]) for name in space]
                losses.append(np.square(positions - optimum).sum())
                sampler.record(point, losses[-1])
        parzen_losses.append(min(losses))
        hypercube = (
            rng.random((30, len(space))).argsort(axis=0) + rng.random((30, len(space)))
        ) / 30
        hypercube_losses.append(np.square(hypercube - optimum).sum(axis=1).min())
    assert median(parzen_losses) < 0.7 * median(hypercube_losses)
    assert (
        sum(loss < baseline for loss, baseline in zip(parzen_losses, hypercube_losses))
        >= 24
    )


def test_proposals_are_unique_and_cover_integer_range():
    sampler = ParzenSearch({"n": ParamRange(1, 4, whole=True)}, seed=1)
    first_round = sampler.propose(2)
    sampler.record(first_round[0], 1.0)
    sampler.record(first_round[1], math.nan)
    assert sorted(point["n"] for point in first_round + sampler.propose(2)) == [
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(ValueError, match="too few points"):
        sampler.propose(3)


@pytest.mark.parametrize("n_trials", [3, 4, 8, 30, 100])
def test_search_has_at_least_three_rounds(n_trials):
    sizes = search.plan_round_sizes(n_trials)
    assert sum(sizes) == n_trials and len(sizes) >= 3


def test_interrupted_search_resumes_and_excludes_test_split(
    spark, small_dir, tmp_path, monkeypatch
):
    data = TrainingData.load(Tables(spark, small_dir), split=True)
    budget = SearchBudget(4, 1, 2)
    workspace = Workspace(spark, tmp_path)
    fits_per_call = []

    def fail_on_second_call(rows, fits, *args, **options):
        fits_per_call.append(len(fits))
        assert {row.split for row in rows.select("split").collect()} == {"train"}
        if len(fits_per_call) == 2:
            raise OSError("stopped")
        return fit_trees_together(rows, fits, *args, **options)

    monkeypatch.setattr(search, "fit_trees_together", fail_on_second_call)
    with pytest.raises(OSError, match="stopped"):
        tree_training.search_and_train(data, workspace, budget)
    flipped_data = replace(
        data, rows=with_columns(data.rows, outcome="outcome ^ int(split = 'test')")
    )
    trials = collect_dicts(
        tree_training.search_and_train(flipped_data, workspace, budget)
    )
    assert fits_per_call == [10, 5, 5, 5]
    assert [(t["trial"], t["search_round"]) for t in trials] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert all(
        t["cv_brier"] == pytest.approx(np.mean(t["fold_briers"])) for t in trials
    )
    (best,) = (trial for trial in trials if trial["is_best"])
    assert best["cv_brier"] == min(trial["cv_brier"] for trial in trials)
    saved_model = RegularisedTrees.load(workspace.model_path(tree_training.REGULARISED))
    best_params = {name: best[name] for name in search.build_search_space(budget)}
    assert len(best_params) == 10 and saved_model.settings == TreeSettings(
        **best_params
    )

    assert collect_dicts(modelling.score_open_markets(spark, small_dir, tmp_path))
    assert load_model(workspace, BOOSTED).settings == saved_model.settings
