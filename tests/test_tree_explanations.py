"""Test TreeSHAP against exact Shapley values computed by summing over all feature subsets."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.types import StructType

from oddsmith.evaluation.attribution import (
    ATTRIBUTION_SCHEMA,
    EXPLANATION_SCHEMA,
    compute_feature_attribution,
    explain_predictions,
)
from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.features.snapshots import get_open_market_features
from oddsmith.models.dataset import with_probability
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.nodes import LEAF, NODE, Forest, sigmoid
from oddsmith.models.regularised.shapley import TreeShapExplainer, base_log_odds
from oddsmith.operators.frames import create_local_df
from oddsmith.plans import modelling
from oddsmith.sources.tables import Tables
from tests.support import collect_by_key, collect_dicts

FEATURES = ("a", "b", "c", "d", "unused")


def generate_random_tree(rng, depth, n_features):
    """Return nodes keyed by ID in level order. Paths vary in depth and may repeat a split feature."""
    tree, queue = {}, [(1, 10**6)]
    for node_id, n_rows in queue:
        node = tree[node_id] = np.zeros((), NODE)
        node["node"], node["n_rows"], node["leaf_value"] = node_id, n_rows, rng.normal()
        node["feature"] = LEAF
        if node_id < 2**depth and n_rows > 1 and (node_id < 4 or rng.random() < 0.8):
            node["feature"], node["threshold"] = (
                rng.integers(n_features),
                rng.integers(1, 4) / 4,
            )
            node["missing_left"], n_left = rng.random() < 0.5, rng.integers(1, n_rows)
            queue += [(2 * node_id, n_left), (2 * node_id + 1, n_rows - n_left)]
    return tree


def flat(trees):
    return np.array([node for tree in trees for node in tree.values()], NODE)


def generate_random_values(rng, n_rows, n_features):
    return rng.choice([0, 0.25, 0.5, 0.75, np.nan], (n_rows, n_features))


def expected_value(tree, row, known_features, node_id=1):
    node = tree[node_id]
    if node["feature"] == LEAF:
        return float(node["leaf_value"])
    if int(node["feature"]) in known_features:
        value = row[node["feature"]]
        go_left = (
            node["missing_left"] if math.isnan(value) else value < node["threshold"]
        )
        return expected_value(tree, row, known_features, 2 * node_id + (not go_left))
    return sum(
        tree[child]["n_rows"]
        / node["n_rows"]
        * expected_value(tree, row, known_features, child)
        for child in (2 * node_id, 2 * node_id + 1)
    )


def reference_shap_values(trees, row):
    n = len(row)
    subsets = (
        frozenset(combo)
        for size in range(n + 1)
        for combo in combinations(range(n), size)
    )
    subset_values = {
        subset: sum(expected_value(tree, row, subset) for tree in trees)
        for subset in subsets
    }
    return [
        sum(
            (subset_values[subset | {feature}] - subset_values[subset])
            / (n * math.comb(n - 1, len(subset)))
            for subset in subset_values
            if feature not in subset
        )
        for feature in range(n)
    ]


def parse_column_types(schema):
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]


@pytest.fixture(scope="module")
def case(spark):
    rng = np.random.default_rng(1)
    trees = [generate_random_tree(rng, 3, 4) for _ in range(3)]
    values = generate_random_values(rng, 12, 5)
    records = [
        (n, n % 2 or None, "clash", *row) for n, row in enumerate(values.tolist())
    ]
    feature_ddl = "".join(f", {name} double" for name in FEATURES)
    df = create_local_df(
        spark, records, f"id int, side int, contributions string{feature_ddl}"
    )
    model = RegularisedTrees(flat(trees), TreeSettings(), FEATURES)
    return (
        df,
        model,
        values,
        np.array([reference_shap_values(trees, row) for row in values]),
    )


@pytest.mark.parametrize("depth", [0, 1, 2, 4, 7])
def test_contributions_match_exact_shapley_values(depth):
    rng = np.random.default_rng(depth)
    trees = [
        generate_random_tree(rng, tree_depth, 5) for tree_depth in (depth, 0, depth)
    ]
    values = generate_random_values(rng, 6, 5)
    nodes = flat(trees)
    expected = [reference_shap_values(trees, row) for row in values]
    np.testing.assert_allclose(
        TreeShapExplainer(nodes).contributions(values), expected, atol=1e-12
    )
    assert base_log_odds(nodes) == pytest.approx(
        sum(expected_value(t, None, ()) for t in trees)
    )
    assert TreeShapExplainer(nodes).contributions(values[:0]).shape == (0, 5)


def test_deep_tree_contributions_sum_to_log_odds():
    rng = np.random.default_rng(2)
    nodes = flat([generate_random_tree(rng, 12, 53) for _ in range(2)])
    values = generate_random_values(rng, 200, 53)
    totals = base_log_odds(nodes) + TreeShapExplainer(nodes).contributions(values).sum(
        axis=1
    )
    np.testing.assert_allclose(totals, Forest(nodes).margins(values), atol=1e-11)


def test_explain_predictions_ranks_contributions_without_shuffle(case):
    df, model, values, expected = case
    explained_df = explain_predictions(df, model, ["id"])
    assert explained_df.dtypes == parse_column_types(f"id int, {EXPLANATION_SCHEMA}")
    plan = explained_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1

    actual = collect_by_key(explained_df, "id", "contribution_rank")
    assert len(actual) == expected.size
    for n, probability in enumerate(sigmoid(Forest(model.nodes).margins(values))):
        for rank, feature_idx in enumerate(
            np.argsort(-abs(expected[n]), kind="stable"), start=1
        ):
            row = actual[n, rank]
            value = None if np.isnan(values[n, feature_idx]) else values[n, feature_idx]
            assert (row["feature_name"], row["feature_value"]) == (
                FEATURES[feature_idx],
                value,
            )
            assert row["contribution"] == pytest.approx(expected[n, feature_idx])
            assert row["probability"] == pytest.approx(probability)


def test_attribution_averages_contributions_per_group(case):
    df, model, _, expected = case
    report_df = compute_feature_attribution(df.repartition(3), model, ["side"])
    assert report_df.dtypes == parse_column_types(f"side int, {ATTRIBUTION_SCHEMA}")
    actual = collect_by_key(report_df, "side", "attribution_rank")
    for side, group_shap in ((None, expected[::2]), (1, expected[1::2])):
        mean_abs = abs(group_shap).mean(axis=0)
        for rank, feature_idx in enumerate(
            np.argsort(-mean_abs, kind="stable"), start=1
        ):
            row = actual[side, rank]
            assert (row["feature_name"], row["n_rows"]) == (
                FEATURES[feature_idx],
                len(group_shap),
            )
            metrics = [
                row["mean_contribution"],
                row["mean_abs_contribution"],
                row["share"],
            ]
            assert metrics == pytest.approx(
                [
                    group_shap[:, feature_idx].mean(),
                    mean_abs[feature_idx],
                    mean_abs[feature_idx] / mean_abs.sum(),
                ]
            )


def test_single_leaf_tree_has_zero_attribution(case):
    leaf = flat([generate_random_tree(np.random.default_rng(0), 0, 1)])
    actual = collect_dicts(
        compute_feature_attribution(
            case[0], RegularisedTrees(leaf, TreeSettings(), FEATURES), []
        )
    )
    assert [(row["mean_abs_contribution"], row["share"]) for row in actual] == [
        (0, None)
    ] * 5


def test_explanation_queries_use_saved_model(spark, awkward_dir, empty_dir, tmp_path):
    rng = np.random.default_rng(3)
    tables = Tables(spark, awkward_dir)
    nodes = flat([generate_random_tree(rng, 4, len(FEATURE_NAMES)) for _ in range(5)])
    model = RegularisedTrees(nodes, TreeSettings(), tuple(FEATURE_NAMES))
    model.save(str(tmp_path))

    explained_df = modelling.explain_forecasts(spark, awkward_dir, str(tmp_path))
    features_df = get_open_market_features(tables["feature_store"], tables["markets"])
    forecasts = dict(
        with_probability(features_df, model)["market_id", "probability"].collect()
    )
    actual = explained_df["market_id", "probability"].collect()
    assert len(actual) == len(forecasts) * len(FEATURE_NAMES) > 0
    assert dict(actual) == pytest.approx(forecasts)

    monthly_df = modelling.monthly_feature_attribution(
        spark, awkward_dir, str(tmp_path)
    )
    n_values = tables["feature_store"].count() * len(FEATURE_NAMES)
    assert sum(row["n_rows"] for row in collect_dicts(monthly_df)) == n_values

    untrained_df = modelling.explain_forecasts(spark, empty_dir)
    assert (untrained_df.dtypes, untrained_df.collect()) == (explained_df.dtypes, [])
