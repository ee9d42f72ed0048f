"""Quantile binning: candidate split thresholds and the mapping of feature values to bin indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.numbers import finite_or_null
from oddsmith.models.regularised.nodes import LEAF, Forest
from oddsmith.operators.frames import summarise
from oddsmith.operators.ordered import with_running_totals
from oddsmith.runtime import CheckpointedTable

# Bin 0 holds missing values. Bin b holds values in [thresholds[b - 1], thresholds[b]).
N_BINS = 64
_N_QUANTILES = N_BINS - 2


def feature_array_sql(features: Sequence[str]) -> str:
    """Return SQL for an array of the features as doubles, with non-finite values set to null."""
    return (
        f"array({', '.join(finite_or_null(f'double(`{name}`)') for name in features)})"
    )


@dataclass(frozen=True)
class Binning:
    """One row of ascending ``thresholds`` per feature, padded to ``N_BINS`` with infinity."""

    thresholds: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Binning:
        """Compute each feature's minimum and exact quantiles using distributed ranking.

        Under 1.7% of a feature's values lie strictly between adjacent thresholds, and none lie
        outside their range. An approximate quantile sketch would be cheaper, but its results
        depend on how the data is partitioned.
        """
        values_df = df.selectExpr(
            f"posexplode({feature_array_sql(features)}) AS (feature, value)"
        )
        counts_df = summarise(
            values_df.filter("value IS NOT NULL"), ["feature", "value"], n="count(*)"
        )
        quantile_index = f"({{}}) * {_N_QUANTILES} DIV n_total".format
        is_threshold = f"n_before = 0 OR {quantile_index('n_before + n')} > {quantile_index('n_before')}"
        with CheckpointedTable(counts_df) as checkpoint:
            thresholds_df = with_running_totals(
                checkpoint.rows, ["feature"], ["value"], ["n"]
            ).filter(is_threshold)
            threshold_rows = summarise(
                thresholds_df, ["feature"], own="sort_array(collect_list(value))"
            ).collect()
        thresholds = np.full((len(features), N_BINS), np.inf)
        for feature, edges in threshold_rows:
            thresholds[feature, : len(edges)] = edges
        return cls(thresholds)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Map values to bin indices. Only valid for the data the thresholds were fitted on."""
        by_feature = zip(self.thresholds, values.T, strict=True)
        bin_indices = [
            np.searchsorted(edges, column, "right") for edges, column in by_feature
        ]
        return np.where(np.isnan(values), 0, np.column_stack(bin_indices)).astype(
            np.int8
        )


class BinnedForest(Forest):
    """A forest that splits on a binning's thresholds and is traversed using bin indices.

    Traversal is fastest when the bin matrix is in column-major order.
    """

    def __init__(self, nodes: np.ndarray, binning: Binning):
        super().__init__(nodes)
        is_split = self._feature != LEAF
        split_bins = (binning.thresholds[self._feature] < self._threshold[:, None]).sum(
            axis=1
        )
        # Leaves loop back to themselves as the left child, so all rows take the same number of steps.
        self._column = np.where(is_split, self._feature, 0).astype(np.intp)
        self._next = np.where(is_split, self._left_child, np.arange(len(nodes)))
        self._last_left = np.where(is_split, split_bins, N_BINS).astype(np.int8)
        self._missing_right = is_split & ~self._missing_left
        self._depth = int(nodes["node"].max(initial=1)).bit_length() - 1

    def leaves(self, values: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """Return the leaf node index for each tree and each row of binned values."""
        node_idx = np.repeat(self._roots[trees, None], len(values), axis=1)
        flat_bins = values.ravel("F")
        row_idx = np.arange(len(values))
        column_offsets = self._column * len(values)
        for _ in range(self._depth):
            bins = flat_bins[column_offsets[node_idx] + row_idx]
            goes_right = (bins > self._last_left[node_idx]) | (
                (bins == 0) & self._missing_right[node_idx]
            )
            node_idx = self._next[node_idx] + goes_right
        return node_idx
