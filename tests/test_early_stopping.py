"""Tests for early stopping against reference losses computed from a full model's first N trees."""

import math

import numpy as np
import pytest

from oddsmith.jobs.tree_training import REGULARISED
from oddsmith.models.regularised import histograms, training
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.nodes import Forest
from oddsmith.models.regularised.stopping import LearningCurve, Losses
from oddsmith.models.regularised.training import TreeFitSpec, fit_trees_together
from oddsmith.operators.frames import create_local_df
from oddsmith.plans import modelling
from oddsmith.sources.workspace import Workspace
from tests.support import collect_dicts

OVERFITTING_SETTINGS = TreeSettings(
    n_trees=8, max_depth=2, learning_rate=1, reg_alpha=0, gamma=0
)


def take_first_trees(nodes, n_trees):
    return nodes[np.cumsum(nodes["node"] == 1) <= n_trees]


def reference_losses(nodes, values, outcomes, is_held_out):
    p = 1 / (1 + np.exp(-Forest(nodes).margins(values)))
    per_row_losses = (-np.log(np.where(outcomes, p, 1 - p)), (p - outcomes) ** 2)
    return [
        losses[mask].mean()
        for losses in per_row_losses
        for mask in (~is_held_out, is_held_out)
    ]


@pytest.mark.parametrize(
    "held_out, best_tree, length",
    [
        ([5, 4, 6, 3, 7], 4, 5),
        ([5, 4, 4, 4, 1], 2, 4),
        ([1, 2, 3, 0], 1, 3),
        ([math.nan] * 4, 4, 4),
    ],
    ids=["a setback", "ties", "a gain too late", "nothing held out"],
)
def test_learning_curve_stops_when_patience_is_exhausted(held_out, best_tree, length):
    curve = LearningCurve(patience=2)
    curve.extend(Losses(0, loss, 0, 0) for loss in held_out)
    assert (curve.best_tree, len(curve.losses)) == (best_tree, length)
    assert curve.has_stalled == (length < len(held_out))


def test_early_stopped_model_is_best_prefix_of_full_model(spark, monkeypatch):
    monkeypatch.setattr(training, "TREES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(histograms, "training_tasks", lambda _: 3)
    rng = np.random.default_rng(0)
    values = rng.normal(size=(240, 3))
    is_held_out = np.arange(240) % 2 == 1
    outcomes = (rng.logistic(size=240) < values[:, 0] + values[:, 1]).astype(int)
    records = [
        (n, n % 2, int(outcomes[n]), *row) for n, row in enumerate(values.tolist())
    ]
    schema = "snapshot_id bigint, fold int, outcome int, a double, b double, c double"
    fit_specs = [
        TreeFitSpec(OVERFITTING_SETTINGS, 1, patience) for patience in (None, 2, 99)
    ]
    full, stopped, high_patience, no_holdout = fit_trees_together(
        create_local_df(spark, records, schema),
        [*fit_specs, TreeFitSpec(OVERFITTING_SETTINGS, patience=1)],
        "abc",
    )

    prefixes = [
        take_first_trees(full.model.nodes, n)
        for n in range(1, OVERFITTING_SETTINGS.n_trees + 1)
    ]
    expected = np.array(
        [reference_losses(nodes, values, outcomes, is_held_out) for nodes in prefixes]
    )
    np.testing.assert_allclose(high_patience.curve.losses, expected, atol=1e-10)
    assert high_patience.curve.best_tree == expected[:, 1].argmin() + 1

    n_rounds = len(stopped.curve.losses)
    best_index = expected[:n_rounds, 1].argmin()
    assert n_rounds == best_index + 3 < OVERFITTING_SETTINGS.n_trees
    assert stopped.curve.losses == high_patience.curve.losses[:n_rounds]
    assert stopped.model.nodes.tolist() == prefixes[best_index].tolist()
    assert stopped.model.settings.n_trees == best_index + 1
    assert stopped.held_out_brier == pytest.approx(expected[best_index, 3])
    assert full.curve is None and no_holdout.model.settings == OVERFITTING_SETTINGS


def test_query_saves_model_truncated_to_best_iteration(
    spark, small_dir, empty_dir, tmp_path
):
    result_df = modelling.early_stopped_trees(
        spark, small_dir, str(tmp_path), OVERFITTING_SETTINGS, patience=2
    )
    curve = collect_dicts(result_df)
    best_row = min(curve, key=lambda row: row["held_out_log_loss"])
    assert [row for row in curve if row["is_best"]] == [best_row]
    assert len(curve) == min(best_row["tree"] + 2, OVERFITTING_SETTINGS.n_trees)
    saved_model = RegularisedTrees.load(
        Workspace(spark, str(tmp_path)).model_path(REGULARISED)
    )
    assert (
        saved_model.settings.n_trees
        == np.count_nonzero(saved_model.nodes["node"] == 1)
        == best_row["tree"]
    )

    empty_result_df = modelling.early_stopped_trees(spark, empty_dir)
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])
