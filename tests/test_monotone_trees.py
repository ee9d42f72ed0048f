"""Test monotone-constrained trees and response curves against brute-force references."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from oddsmith.evaluation.response import compute_response_curves
from oddsmith.jobs.tree_training import MONOTONE_PRICE_SETTINGS
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.nodes import Forest
from oddsmith.models.regularised.training import TreeFitSpec, fit_trees_together
from oddsmith.operators.frames import create_local_df
from oddsmith.plans import modelling
from tests.support import collect_by_key, collect_dicts

FEATURES = ("up", "down", "free", "constant")
DIRECTIONS = (1, -1, 0, 0)
MONOTONE_SETTINGS = TreeSettings(
    n_trees=3,
    max_depth=4,
    learning_rate=0.5,
    reg_alpha=0.2,
    gamma=0.05,
    rising=["up"],
    falling=["down"],
)
N_LEVELS = 12


@pytest.fixture(scope="module")
def sample():
    """Generate data whose outcome trends with two features but is not monotonic in either."""
    rng, n = np.random.default_rng(0), 700
    up, down, free = rng.integers(0, N_LEVELS, (3, n)).astype(float)
    signal = 0.3 * (up - down) + 1.5 * np.sin(up) + np.cos(down) * (free - 5) / 3
    up[rng.random(n) < 0.1] = np.nan
    return (
        np.column_stack([up, down, free, np.ones(n)]),
        (rng.logistic(size=n) < signal) * 1,
    )


@pytest.fixture(scope="module")
def rows(spark, sample):
    records = [
        (n, 0, int(sample[1][n]), *row) for n, row in enumerate(sample[0].tolist())
    ]
    feature_ddl = "".join(f", {name} double" for name in FEATURES)
    return create_local_df(
        spark, records, f"snapshot_id bigint, fold int, outcome int{feature_ddl}"
    )


@pytest.fixture(scope="module")
def models(rows):
    specs = [
        TreeFitSpec(MONOTONE_SETTINGS),
        TreeFitSpec(replace(MONOTONE_SETTINGS, rising=(), falling=())),
    ]
    return [result.model for result in fit_trees_together(rows, specs, FEATURES)]


def reference_tree_updates(
    values, gradients, hessians, depth, low=-math.inf, high=math.inf
):
    """Return each row's leaf weight from an exhaustive split search under monotone constraints."""

    def compute_weight_and_loss(mask):
        g = gradients[mask].sum()
        h = hessians[mask].sum() + MONOTONE_SETTINGS.reg_lambda
        weight = min(
            max(
                -math.copysign(max(abs(g) - MONOTONE_SETTINGS.reg_alpha, 0), g) / h, low
            ),
            high,
        )
        return (
            weight,
            g * weight + h * weight**2 / 2 + MONOTONE_SETTINGS.reg_alpha * abs(weight),
        )

    weight, loss = compute_weight_and_loss(slice(None))
    updates, splits = np.full(len(values), weight), []
    for feature, threshold, missing_left in product(
        range(3), range(N_LEVELS), (False, True)
    ):
        left_mask = np.where(
            np.isnan(values[:, feature]), missing_left, values[:, feature] < threshold
        )
        (left_weight, left_loss), (right_weight, right_loss) = compute_weight_and_loss(
            left_mask
        ), compute_weight_and_loss(~left_mask)
        gain = 2 * (loss - left_loss - right_loss)
        direction = DIRECTIONS[feature]
        meets_min_child_weight = (
            min(hessians[left_mask].sum(), hessians[~left_mask].sum())
            >= MONOTONE_SETTINGS.min_child_weight
        )
        if (
            depth
            and meets_min_child_weight
            and gain > MONOTONE_SETTINGS.gamma
            and direction * (right_weight - left_weight) >= 0
        ):
            splits.append(
                (gain, left_mask, direction, (left_weight + right_weight) / 2)
            )
    if splits:
        _, left_mask, direction, midpoint = max(splits, key=lambda split: split[0])
        child_bounds = (
            [(low, midpoint), (midpoint, high)][::direction]
            if direction
            else [(low, high)] * 2
        )
        for child_mask, bounds in zip((left_mask, ~left_mask), child_bounds):
            updates[child_mask] = reference_tree_updates(
                values[child_mask],
                gradients[child_mask],
                hessians[child_mask],
                depth - 1,
                *bounds,
            )
    return updates


def predict_margins_with_feature_value(model, values, feature, value):
    modified_values = values.copy()
    modified_values[:, feature] = value
    return Forest(model.nodes).margins(modified_values)


def test_trees_match_exhaustive_split_search(sample, models):
    (values, outcomes), margins = sample, np.zeros(len(sample[1]))
    for _ in range(MONOTONE_SETTINGS.n_trees):
        p = 1 / (1 + np.exp(-margins))
        updates = reference_tree_updates(
            values, p - outcomes, p * (1 - p), MONOTONE_SETTINGS.max_depth
        )
        margins += MONOTONE_SETTINGS.learning_rate * updates
    np.testing.assert_allclose(
        Forest(models[0].nodes).margins(values), margins, atol=1e-9
    )


@pytest.mark.parametrize("feature", [0, 1])
def test_only_unconstrained_trees_violate_monotonicity(sample, models, feature):
    constrained_diffs, unconstrained_diffs = (
        DIRECTIONS[feature]
        * np.diff(
            [
                predict_margins_with_feature_value(model, sample[0], feature, level)
                for level in range(N_LEVELS)
            ],
            axis=0,
        )
        for model in models
    )
    assert (
        unconstrained_diffs.min() < 0 <= constrained_diffs.min()
        and constrained_diffs.max() > 0
    )


def test_rejects_conflicting_constraints_and_unknown_features():
    with pytest.raises(ValueError, match="both rising and falling"):
        replace(MONOTONE_SETTINGS, falling=["up"])
    with pytest.raises(ValueError, match="no such features: down"):
        MONOTONE_SETTINGS.directions(["up"])


def test_response_curves_match_brute_force_partial_dependence(sample, rows, models):
    values, model = sample[0], models[1]
    curves = collect_by_key(
        compute_response_curves(rows.repartition(3), model), "feature_name", "step"
    )
    for feature, name in enumerate(FEATURES[:3]):
        thresholds = sorted(
            set(model.nodes["threshold"][model.nodes["feature"] == feature])
        )
        column = values[:, feature]
        previous_margins = None
        intervals = zip(
            [math.nan, -math.inf, *thresholds], [math.nan, *thresholds, math.inf]
        )
        for step, (low, high) in enumerate(intervals):
            margins = predict_margins_with_feature_value(
                model, values, feature, np.nextafter(high, low)
            )
            margin_diffs = margins - (previous_margins if step > 1 else margins)
            in_interval = (
                (low <= column) & (column < high) if step else np.isnan(column)
            )
            assert curves.pop((name, step)) == {
                "feature_name": name,
                "step": step,
                "lower_bound": low if math.isfinite(low) else None,
                "upper_bound": high if math.isfinite(high) else None,
                "mean_probability": pytest.approx(np.mean(1 / (1 + np.exp(-margins)))),
                "n_rows": in_interval.sum(),
                "n_rising": (margin_diffs > 0).sum(),
                "n_falling": (margin_diffs < 0).sum(),
            }
            previous_margins = margins
    assert not curves
    assert compute_response_curves(rows.limit(0), model).isEmpty()
    assert compute_response_curves(rows, model, ["constant"]).isEmpty()


def test_saved_trees_satisfy_constraints_on_all_snapshots(spark, small_dir, tmp_path):
    settings = replace(MONOTONE_PRICE_SETTINGS, n_trees=3)
    report = collect_by_key(
        modelling.train_monotone_trees(spark, small_dir, tmp_path, settings), "model"
    )
    assert report["monotone"]["n_reversals"] == 0
    assert all(
        row["n_held_out"] and 0 < row["held_out_brier"] < 1 for row in report.values()
    )

    model_dir = f"{tmp_path}/models/regularised_trees"
    assert RegularisedTrees.load(model_dir).settings == settings
    curves = collect_dicts(
        modelling.feature_response_curves(spark, small_dir, model_dir)
    )
    constrained_steps = [
        step for step in curves if step["feature_name"] in settings.rising
    ]
    assert any(step["n_rising"] for step in constrained_steps) and not any(
        step["n_falling"] for step in constrained_steps
    )


def test_reports_are_empty_without_labels(spark, empty_dir):
    assert modelling.train_monotone_trees(spark, empty_dir).isEmpty()
    assert modelling.feature_response_curves(spark, empty_dir).isEmpty()
