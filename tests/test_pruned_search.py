"""Test warm-start training and successive halving against models trained from scratch."""

from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from oddsmith.jobs.training import load_tuned_settings
from oddsmith.models.boosting import SearchBudget
from oddsmith.models.regularised import search
from oddsmith.models.regularised.binning import Binning
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.nodes import Forest, split_into_trees
from oddsmith.models.regularised.training import TreeFitSpec, fit_trees_together
from oddsmith.operators.frames import with_columns, create_local_df
from oddsmith.plans import modelling
from oddsmith.sources.workspace import Workspace
from tests.support import collect_dicts

SUBSAMPLING_SETTINGS = TreeSettings(
    n_trees=4, max_depth=2, subsample=0.7, feature_fraction=0.7, gamma=0
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(300, 3))
    outcomes = rng.logistic(size=300) < values @ [2, 1, 1]
    records = [
        (n, n % 2, int(outcomes[n]), *row) for n, row in enumerate(values.tolist())
    ]
    schema = "snapshot_id bigint, fold int, outcome int, a double, b double, c double"
    return create_local_df(spark, records, schema)


@pytest.fixture(scope="module")
def train(rows):
    return partial(
        fit_trees_together, rows, features="abc", binning=Binning.fit(rows, "abc")
    )


@pytest.fixture(scope="module")
def half(train):
    return train([TreeFitSpec(replace(SUBSAMPLING_SETTINGS, n_trees=2), held_out=1)])[0]


def test_warm_start_matches_training_from_scratch(train, half):
    from_scratch, resumed, with_patience, already_complete = train(
        [
            TreeFitSpec(SUBSAMPLING_SETTINGS, 1),
            TreeFitSpec(SUBSAMPLING_SETTINGS, 1, start=half.model),
            TreeFitSpec(SUBSAMPLING_SETTINGS, 1, patience=5, start=half.model),
            TreeFitSpec(half.model.settings, 1, patience=5, start=half.model),
        ]
    )
    for actual, expected in (
        (resumed, from_scratch),
        (with_patience, from_scratch),
        (already_complete, half),
    ):
        assert actual.model.nodes.tolist() == expected.model.nodes.tolist()
        assert actual.held_out_brier == pytest.approx(expected.held_out_brier)


def test_warm_start_on_new_data_preserves_existing_thresholds(rows, half):
    shifted_df = with_columns(rows, a="a * 9", b="b + 0.013D")
    spec = TreeFitSpec(
        replace(SUBSAMPLING_SETTINGS, n_trees=3, subsample=1), start=half.model
    )
    *existing_trees, new_tree = split_into_trees(
        fit_trees_together(shifted_df, [spec], "abc")[0].model.nodes
    )
    assert np.concatenate(existing_trees).tolist() == half.model.nodes.tolist()
    data = np.array(shifted_df.select("outcome", *"abc").collect())
    probabilities = 1 / (1 + np.exp(-Forest(half.model.nodes).margins(data[:, 1:])))
    assert new_tree["gradient"][0] == pytest.approx((probabilities - data[:, 0]).sum())


def test_rejects_incompatible_warm_start_model(train, half):
    invalid_specs = {
        "other features": TreeFitSpec(
            SUBSAMPLING_SETTINGS, start=replace(half.model, features=("c", "b", "a"))
        ),
        "includes the 2 trees": TreeFitSpec(
            replace(SUBSAMPLING_SETTINGS, n_trees=1), start=half.model
        ),
        "directions": TreeFitSpec(
            replace(SUBSAMPLING_SETTINGS, rising=["a"]), start=half.model
        ),
    }
    for message, spec in invalid_specs.items():
        with pytest.raises(ValueError, match=message):
            train([spec])


def test_successive_halving_promotes_top_third_and_reuses_trees(train):
    rates = (0.02, 3.0, 0.3, 1.0, 0.1, 0.6, 2.0)
    configs = [
        replace(SUBSAMPLING_SETTINGS, n_trees=9, max_depth=1, learning_rate=rate)
        for rate in rates
    ]
    runs = list(product(configs, (1, 3, 9), (0, 1)))
    results = train(
        [
            TreeFitSpec(replace(config, n_trees=n_trees), fold)
            for config, n_trees, fold in runs
        ]
    )
    briers = {run: result.held_out_brier for run, result in zip(runs, results)}
    expected, active = {}, configs
    for n_trees, rungs_missed, n_promoted in ((1, 2, 3), (3, 1, 1), (9, 0, 0)):
        expected |= {
            config: ([briers[config, n_trees, fold] for fold in (0, 1)], rungs_missed)
            for config in active
        }
        active = sorted(active, key=lambda config: fmean(expected[config][0]))[
            :n_promoted
        ]

    requested_specs = []

    def train_spy(fits):
        requested_specs.extend(fits)
        return train(fits)

    assert (
        search.run_successive_halving(configs, train_spy, n_folds=2, rungs=3)
        == expected
    )
    n_reused = sum(
        spec.start.settings.n_trees for spec in requested_specs if spec.start
    )
    assert sum(spec.settings.n_trees for spec in requested_specs) - n_reused == 2 * (
        7 * 1 + 3 * 2 + 1 * 6
    )


def test_pruned_search_groups_folds_by_market_and_resumes(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(search.BUDGETS, "small", SearchBudget(4, 2, 2))
    training_dfs = []

    def fit_spy(rows, fits, **options):
        training_dfs.append(rows)
        return fit_trees_together(rows, fits, **options)

    monkeypatch.setattr(search, "fit_trees_together", fit_spy)
    run_search = partial(
        modelling.pruned_tree_search, spark, small_dir, tmp_path, "small", rungs=2
    )
    trials = collect_dicts(run_search())
    assert sorted((t["rungs_missed"], t["trees_grown"]) for t in trials) == [
        (0, 2)
    ] * 3 + [(1, 1)]
    (best,) = (trial for trial in trials if trial["is_best"])
    assert best["cv_brier"] == min(
        t["cv_brier"] for t in trials if not t["rungs_missed"]
    )
    assert (
        load_tuned_settings(Workspace(spark, tmp_path)).learning_rate
        == best["learning_rate"]
    )
    assignments = (
        training_dfs[0].select("market_id", "split", "fold").distinct().collect()
    )
    assert len(assignments) == len(
        {row.market_id for row in assignments if row.split == "train"}
    )
    assert collect_dicts(run_search()) == trials and len(training_dfs) == 6


def test_pruned_search_returns_no_trials_without_labels(spark, empty_dir):
    assert modelling.pruned_tree_search(spark, empty_dir).isEmpty()
