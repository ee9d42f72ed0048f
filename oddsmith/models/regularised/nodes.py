"""Flat array representation of trees, with vectorized traversal.

A tree stores its nodes in level order; the root is node 1 and the children of ``n`` are ``2n`` and
``2n + 1``. A forest is the concatenation of its trees.
"""

from __future__ import annotations

import numpy as np

LEAF = -1
NODE = np.dtype(
    [
        ("node", np.int32),
        ("n_rows", np.int64),
        ("gradient", np.float64),
        ("cover", np.float64),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("gain", np.float64),
        ("leaf_value", np.float64),
    ]
)

# Number of (row, tree) pairs to traverse per batch.
_TRAVERSAL_BATCH_SIZE = 2**17


def left_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return the index of each split node's left child. The right child is at the next index."""
    # A node's children are preceded by two nodes per earlier split, plus every root so far.
    return 2 * (np.cumsum(nodes["feature"] != LEAF) - 1) + np.cumsum(nodes["node"] == 1)


def split_into_trees(nodes: np.ndarray) -> list[np.ndarray]:
    """Split a forest into one node array per tree."""
    return np.split(nodes, np.flatnonzero(nodes["node"] == 1))[1:]


class Forest:
    """A tree ensemble that scores a feature matrix, with NaN for missing values."""

    def __init__(self, nodes: np.ndarray):
        self._roots = np.flatnonzero(nodes["node"] == 1)
        self._left_child = left_child_indices(nodes)
        self._feature, self._threshold, self._missing_left, self._leaf_value = (
            nodes[name].copy()
            for name in ("feature", "threshold", "missing_left", "leaf_value")
        )

    def leaves(self, values: np.ndarray, tree_slice: slice = slice(None)) -> np.ndarray:
        """Return the index of the leaf reached for each tree and row."""
        idx = np.repeat(self._roots[tree_slice, None], len(values), axis=1)
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        while (is_split := (feature := self._feature[idx]) != LEAF).any():
            value = flat_values[row_offsets + feature]
            left = np.where(
                np.isnan(value), self._missing_left[idx], value < self._threshold[idx]
            )
            idx = np.where(is_split, self._left_child[idx] + ~left, idx)
        return idx

    def margins(
        self, values: np.ndarray, base_margins: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return ``base_margins`` plus each row's leaf values, accumulated in tree order."""
        total = np.zeros(len(values)) + base_margins
        trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // max(1, len(values)))
        for offset in range(0, len(self._roots), trees_per_batch):
            for leaves in self.leaves(values, slice(offset, offset + trees_per_batch)):
                total += self._leaf_value[leaves]
        return total

    def staged_margins(
        self, values: np.ndarray, base_margins: np.ndarray
    ) -> np.ndarray:
        """Return each row's cumulative margin after each tree."""
        return np.cumsum(
            np.vstack([base_margins, self._leaf_value[self.leaves(values)]]), axis=0
        )[1:]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))
