"""Exact Shapley values for boosted trees: each feature's contribution to each row's log-odds.

When a feature is excluded, a row follows both branches of its splits, weighted by the fraction of
training rows in each (Lundberg et al., 2020). A leaf's weight is then a product with one factor per
feature on its path: that fraction if the feature is excluded, otherwise 1 or 0 depending on whether
the row satisfies its split conditions. The Shapley values of such a product are integrals along the
diagonal (Owen, 1972). The integrands are polynomials, so Gauss-Legendre quadrature evaluates them
exactly with a few points, without enumerating feature subsets.

Rows are not shuffled. Only the trees are sent to the executors, and their size is bounded by the
hyperparameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.models.regularised.binning import feature_array_sql
from oddsmith.models.regularised.growth import MAX_DEPTH
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.nodes import LEAF, left_child_indices
from oddsmith.operators.summing import to_list_array, to_matrix
from oddsmith.runtime import share


def with_contributions(df: DataFrame, model: RegularisedTrees) -> DataFrame:
    """Add ``base_log_odds`` and ``contributions``, an array of Shapley values in feature order.

    The base value is the mean over the training rows; adding all contributions gives the row's
    log-odds. Missing values contribute like any other value. Supports streaming DataFrames.
    """
    explainer = share(df.sparkSession, TreeShapExplainer(model.nodes))
    n_features = len(model.features)

    @F.arrow_udf("array<double>")
    def shapley_values(values: pa.Array) -> pa.Array:
        return to_list_array(
            explainer.value.contributions(to_matrix(values, n_features))
        )

    return df.withColumns(
        {
            "base_log_odds": F.lit(base_log_odds(model.nodes)),
            "contributions": shapley_values(F.expr(feature_array_sql(model.features))),
        }
    )


def base_log_odds(nodes: np.ndarray) -> float:
    """Return the expected log-odds when all features are excluded."""
    is_root = nodes["node"] == 1
    fractions = (
        nodes["n_rows"]
        / np.maximum(nodes["n_rows"][is_root], 1)[np.cumsum(is_root) - 1]
    )
    return float((fractions * nodes["leaf_value"])[nodes["feature"] == LEAF].sum())


class _PathCondition(NamedTuple):
    """One feature's combined split conditions along a path.

    ``share`` is the fraction of training rows that pass; ``passed`` masks the input rows that do.
    """

    share: float = 1.0
    passed: np.ndarray | bool = True


class TreeShapExplainer:
    """Computes a tree ensemble's Shapley values for a feature matrix, with NaN for missing values."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._left_child = left_child_indices(nodes)
        # Quadrature points on [0, 1] and their weights, indexed by the number of features on a path.
        rules = (
            np.polynomial.legendre.leggauss(n // 2 + 1) for n in range(MAX_DEPTH + 1)
        )
        self._rules = [((points + 1) / 2, weights / 2) for points, weights in rules]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return the Shapley value for each row and feature."""
        columns = values.T.copy()
        totals = np.zeros(values.shape[::-1])
        for leaf_value, path in self._paths(columns):
            totals[list(path)] += leaf_value * self._credit(
                *map(np.array, zip(*path.values()))
            )
        return totals.T

    def _paths(
        self, columns: np.ndarray
    ) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
        """Yield each leaf's value and path conditions by feature, skipping single-leaf trees."""
        nodes = self._nodes
        roots = np.flatnonzero((nodes["node"] == 1) & (nodes["feature"] != LEAF))
        stack = [(root, {}) for root in roots]
        while stack:
            idx, path = stack.pop()
            node = nodes[idx]
            feature = int(nodes["feature"][idx])
            if feature == LEAF:
                yield node["leaf_value"], path
                continue
            column = columns[feature]
            condition = path.get(feature, _PathCondition())
            left = np.where(
                np.isnan(column), node["missing_left"], column < node["threshold"]
            )
            for child, mask in enumerate((left, ~left), start=self._left_child[idx]):
                fraction = condition.share * nodes["n_rows"][child] / node["n_rows"]
                stack.append(
                    (
                        child,
                        path
                        | {feature: _PathCondition(fraction, condition.passed & mask)},
                    )
                )

    def _credit(self, fractions: np.ndarray, passed: np.ndarray) -> np.ndarray:
        """Attribute one leaf's weight to the features on its path, for each row.

        Each distinct pass/fail pattern is computed only once.
        """
        (points, weights), bits = self._rules[len(fractions)], 1 << np.arange(
            len(fractions)
        )
        patterns, row_to_pattern = np.unique(bits @ passed, return_inverse=True)
        deltas = (patterns & bits[:, None] > 0) - fractions[:, None]
        factors = fractions[:, None, None] + deltas[:, :, None] * points
        return (deltas * (factors.prod(axis=0) / factors @ weights))[:, row_to_pattern]
