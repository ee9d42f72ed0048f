"""Response curves (partial dependence) for boosted trees: vary one feature, hold the others fixed.

Tree output is constant between consecutive split thresholds, so each curve is a step function and
is computed exactly, without a grid. Every row is scored at every step. Each tree is evaluated only
once per step of its own thresholds, and only for the features it splits on. All features share one
scan, and each task returns four sums per step, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.models.regularised.binning import feature_array_sql
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.nodes import Forest, sigmoid, split_into_trees
from oddsmith.operators.frames import create_local_df, project
from oddsmith.operators.summing import to_matrix, sum_arrays
from oddsmith.runtime import share

RESPONSE_SCHEMA = (
    "feature_name string, step int, lower_bound double, upper_bound double,"
    " mean_probability double, n_rows bigint, n_rising bigint, n_falling bigint"
)
_SUMS_PER_STEP = 4


def compute_response_curves(
    df: DataFrame, model: RegularisedTrees, features: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per step for each of the ``features`` (default: all) the trees split on.

    Step 0 represents missing values. The other steps cover [``lower_bound``, ``upper_bound``), with
    null for an unbounded side. ``mean_probability`` is the mean forecast with the feature set to
    that step in every row, and ``n_rows`` counts the rows actually in the step. From step 2 on,
    ``n_rising`` and ``n_falling`` count the rows whose forecast is higher or lower than at the
    previous step. Empty input yields an empty result.
    """
    trees = split_into_trees(model.nodes)
    n_features = len(model.features)
    feature_splits = {
        index: _FeatureSplits(trees, index)
        for index in map(
            model.features.index, model.features if features is None else features
        )
        if index in model.nodes["feature"]
    }
    broadcast_model = share(df.sparkSession, (Forest(model.nodes), feature_splits))

    def compute_batch_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        (forest, splits_by_feature), values = broadcast_model.value, to_matrix(
            batch["values"], n_features
        )
        margins = forest.margins(values)
        return (
            (index, splits.sums(values, margins))
            for index, splits in splits_by_feature.items()
        )

    n_values = sum(
        _SUMS_PER_STEP * len(_get_representative_values(splits.cuts))
        for splits in feature_splits.values()
    )
    totals = sum_arrays(
        project(df, values=feature_array_sql(model.features)),
        compute_batch_sums,
        n_values,
    )
    records = []
    for index, sums in sorted(totals.items()):
        probability_sums, *counts = sums.reshape(_SUMS_PER_STEP, -1)
        edges = [None, None, *feature_splits[index].cuts.tolist(), None]
        means = (probability_sums / counts[0].sum()).tolist()
        steps = zip(
            edges[:-1],
            edges[1:],
            means,
            *np.array(counts, np.int64).tolist(),
            strict=True,
        )
        records += [
            (model.features[index], step_index, *step)
            for step_index, step in enumerate(steps)
        ]
    return create_local_df(df.sparkSession, records, RESPONSE_SCHEMA)


def _get_representative_values(thresholds: np.ndarray) -> np.ndarray:
    """Return one representative feature value per step."""
    return np.append([np.nan, -np.inf], thresholds)


def _steps(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(
        np.isnan(values), 0, 1 + np.searchsorted(thresholds, values, "right")
    )


class _FeatureSplits:
    """The split thresholds (``cuts``) of one feature and the trees that split on it."""

    def __init__(self, trees: Sequence[np.ndarray], feature: int):
        tree_thresholds = (
            (tree, np.unique(tree["threshold"][tree["feature"] == feature]))
            for tree in trees
        )
        self._trees = [
            (Forest(tree), thresholds)
            for tree, thresholds in tree_thresholds
            if len(thresholds)
        ]
        self._feature, self.cuts = feature, np.unique(
            np.hstack([thresholds for _, thresholds in self._trees])
        )

    def sums(self, values: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the probability sum, row count, rising count and falling count for each step."""
        step_values = _get_representative_values(self.cuts)
        modified_values = values.copy()
        step_margins = np.tile(margins, (len(step_values), 1))
        for tree, thresholds in self._trees:
            leaf_values = []
            for value in _get_representative_values(thresholds):
                modified_values[:, self._feature] = value
                leaf_values.append(tree.margins(modified_values))
            step_margins += (leaf_values - tree.margins(values))[
                _steps(thresholds, step_values)
            ]
        margin_deltas = np.diff(step_margins[1:], axis=0, prepend=step_margins[[1, 1]])
        return np.array(
            [
                sigmoid(step_margins).sum(axis=1),
                np.bincount(
                    _steps(self.cuts, values[:, self._feature]),
                    minlength=len(step_values),
                ),
                (margin_deltas > 0).sum(axis=1),
                (margin_deltas < 0).sum(axis=1),
            ]
        )
