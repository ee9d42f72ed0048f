"""Tree growth from aggregated histograms, with no access to row-level data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from oddsmith.models.regularised.binning import Binning
from oddsmith.models.regularised.nodes import LEAF, NODE

# Statistics stored per feature and bin, in this order.
HISTOGRAM_STATS = ("gradient", "cover", "n_rows")
# Node IDs in deeper trees would overflow a 32-bit integer.
MAX_DEPTH = 30
# Lower and upper leaf weight bounds for a node with no monotonic constraint.
UNBOUNDED_LIMITS = np.array([-np.inf, np.inf])


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the boosted trees.

    Each tree samples a fraction ``subsample`` of the rows and ``feature_fraction`` of the features.
    ``reg_alpha`` and ``reg_lambda`` are the L1 and L2 penalties on leaf weights. A split needs a
    gain above ``gamma`` and a cover (Hessian sum) of at least ``min_child_weight`` in each child.
    Rows with outcome 1 are weighted by ``positive_weight``.

    ``rising`` and ``falling`` are monotonic constraints: with all other features fixed, predictions
    are non-decreasing in ``rising`` features and non-increasing in ``falling`` features. Missing
    values are unconstrained.
    """

    n_trees: int = 50
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    feature_fraction: float = 1.0
    reg_alpha: float = 1.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1
    gamma: float = 1.0
    positive_weight: float = 1.0
    rising: tuple[str, ...] = ()
    falling: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Settings deserialised from JSON contain lists, so convert them to tuples.
        for name in ("rising", "falling"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        fractions = (self.subsample, self.feature_fraction)
        penalties = (self.reg_alpha, self.reg_lambda, self.min_child_weight, self.gamma)
        checks = {
            "n_trees must be at least 1": self.n_trees >= 1,
            f"max_depth must be 1 to {MAX_DEPTH}": 1 <= self.max_depth <= MAX_DEPTH,
            "shares must be above 0 and at most 1": all(
                0 < fraction <= 1 for fraction in fractions
            ),
            "penalties must not be negative": all(
                penalty >= 0 for penalty in penalties
            ),
            "rate and weight must be positive": self.learning_rate > 0
            and self.positive_weight > 0,
            "no feature can be both rising and falling": not {*self.rising}
            & {*self.falling},
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    def directions(self, features: Sequence[str]) -> np.ndarray:
        """Return each feature's monotonic constraint: 1 (increasing), -1 (decreasing) or 0."""
        if unknown := {*self.rising, *self.falling} - {*features}:
            raise ValueError(
                f"There are no such features: {', '.join(sorted(unknown))}"
            )
        return np.array(
            [(name in self.rising) - (name in self.falling) for name in features]
        )

    def step(
        self,
        gradient: np.ndarray,
        cover: np.ndarray,
        limits: np.ndarray = UNBOUNDED_LIMITS,
    ) -> np.ndarray:
        """Return the leaf weight in ``limits`` that minimises the regularised second-order loss."""
        soft_thresholded = gradient - np.clip(gradient, -self.reg_alpha, self.reg_alpha)
        damped_cover = cover + self.reg_lambda
        unclipped_weight = 0.0 - soft_thresholded / np.where(
            damped_cover > 0, damped_cover, np.inf
        )
        return np.clip(unclipped_weight, limits[..., 0], limits[..., 1])

    def score(
        self,
        gradient: np.ndarray,
        cover: np.ndarray,
        limits: np.ndarray = UNBOUNDED_LIMITS,
    ) -> np.ndarray:
        """Return twice the loss reduction achieved by the optimal leaf weight."""
        weight = self.step(gradient, cover, limits)
        quadratic_term = np.square(weight) * (cover + self.reg_lambda)
        if np.isinf(limits).all():
            return quadratic_term
        return (
            -2 * (gradient * weight + self.reg_alpha * np.abs(weight)) - quadratic_term
        )


class SplitRules(NamedTuple):
    """Hyperparameters and constraints used to select splits for a batch of nodes.

    ``directions`` holds the monotonic constraints of the sampled features, and ``limits`` holds one
    row of leaf weight bounds per node.
    """

    settings: TreeSettings
    directions: np.ndarray
    limits: np.ndarray

    def best_split(self, node: int, histogram: np.ndarray) -> np.ndarray:
        """Return the best split as [gain, feature, cut, missing_left, *left sums, *node totals]."""
        settings = self.settings
        limits = self.limits[node]
        missing = histogram[:, :, :1]
        total = histogram[:, 0].sum(axis=-1)
        # Only thresholds that start a non-empty bin are candidates. Cut c sends bins up to c left.
        feature, cut = np.nonzero(histogram[2, :, 1:])
        left_with_missing = np.cumsum(histogram, axis=-1)[:, feature, cut]
        left = np.hstack(
            [left_with_missing - missing[:, feature, 0], left_with_missing]
        )
        right = total[:, None] - left
        is_valid = (np.minimum(left[1], right[1]) >= settings.min_child_weight) & (
            left[2] > 0
        )
        if self.directions.any():
            weight_diff = settings.step(*right[:2], limits) - settings.step(
                *left[:2], limits
            )
            is_valid &= np.tile(self.directions[feature], 2) * weight_diff >= 0
        if not is_valid.any():
            return np.array([-np.inf, 0, 0, False, *total, *total])

        scores = settings.score(*left[:2], limits) + settings.score(*right[:2], limits)
        best = np.where(is_valid, scores, -np.inf).argmax()
        missing_left, split_idx = divmod(best, len(cut))
        if not missing[2, feature[split_idx], 0]:
            # No missing values were seen in training, so default to the child with the larger cover.
            missing_left = left[1, best] > right[1, best]
        gain = scores[best] - settings.score(*total[:2], limits)
        return np.array(
            [
                gain,
                feature[split_idx],
                cut[split_idx],
                missing_left,
                *left[:, best],
                *total,
            ]
        )


class TreeGrower:
    """Training state of one model: its completed ``trees`` and the ``tree`` currently being grown.

    ``waiting`` is the queue of node indices that still need a best split over the current tree's
    sampled ``features``. A split on a monotonically constrained feature divides the node's leaf
    weight bounds between its two subtrees, so later splits cannot violate the constraint.
    """

    def __init__(
        self,
        settings: TreeSettings,
        feature_names: Sequence[str],
        binning: Binning,
        seed: int,
    ):
        self.settings = settings
        self._thresholds = binning.thresholds
        self._directions = settings.directions(feature_names)
        self._dice = np.random.default_rng(seed)
        self.trees: list[np.ndarray] = []
        self._start_tree()

    @property
    def is_done(self) -> bool:
        """Whether all trees have been grown."""
        return len(self.trees) == self.settings.n_trees

    def add_tree(self, tree: np.ndarray) -> None:
        """Append a completed tree and sample the rows and features for the next one."""
        self.trees.append(tree)
        self._start_tree()

    def rules(self, nodes: np.ndarray) -> SplitRules:
        """Return the split rules for the given nodes of the current tree."""
        return SplitRules(
            self.settings, self._directions[self.features], self._limits[nodes]
        )

    def advance(self, splits: np.ndarray) -> None:
        """Dequeue one node per ``best_split`` result and either split it or keep it as a leaf."""
        evaluated, self.waiting = np.split(self.waiting, [len(splits)])
        gain, (feature, cut, missing_left) = splits[:, 0], splits[:, 1:4].astype(int).T
        left, totals = np.hsplit(splits[:, 4:], 2)
        if evaluated[0] == 0:
            self.tree = self._leaves([1], totals, UNBOUNDED_LIMITS)

        should_split = gain > self.settings.gamma
        parents = evaluated[should_split]
        feature = self.features[feature[should_split]]
        self.tree["feature"][parents] = feature
        self.tree["threshold"][parents] = self._thresholds[feature, cut[should_split]]
        self.tree["missing_left"][parents] = missing_left[should_split]
        self.tree["gain"][parents] = gain[should_split]

        child_ids = 2 * self.tree["node"][parents, None] + [0, 1]
        sums = np.stack([left, totals - left], axis=1)[should_split]
        limits = self._limits_of_children(parents, sums)
        children = self._leaves(
            child_ids.ravel(), sums.reshape(-1, len(HISTOGRAM_STATS)), limits
        )
        is_splittable = (children["node"] < 2**self.settings.max_depth) & (
            children["cover"] >= 2 * self.settings.min_child_weight
        )
        self.waiting = np.append(
            self.waiting, len(self.tree) + np.flatnonzero(is_splittable)
        )
        self.tree, self._limits = np.append(self.tree, children), np.vstack(
            [self._limits, limits]
        )
        if not len(self.waiting):
            self.add_tree(self.tree)

    def _start_tree(self) -> None:
        n_features = len(self._thresholds)
        n_sampled = max(1, int(self.settings.feature_fraction * n_features))
        self.features = np.sort(self._dice.permutation(n_features)[:n_sampled])
        self.row_salt = self._dice.integers(2**64, dtype=np.uint64) | np.uint64(1)
        self.tree = self._leaves(
            [1], np.zeros((1, len(HISTOGRAM_STATS))), UNBOUNDED_LIMITS
        )
        self.waiting, self._limits = np.array([0]), UNBOUNDED_LIMITS[None]

    def _leaves(
        self, node_ids: Sequence[int], sums: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        nodes = np.zeros(len(node_ids), NODE)
        nodes["node"], nodes["feature"] = node_ids, LEAF
        for name, column in zip(HISTOGRAM_STATS, sums.T, strict=True):
            nodes[name] = column
        weight = self.settings.step(nodes["gradient"], nodes["cover"], limits)
        nodes["leaf_value"] = self.settings.learning_rate * weight
        return nodes

    def _limits_of_children(self, parents: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the children's leaf weight bounds, inherited from their parent.

        For a constrained feature, the bounds are split at the midpoint of the two child weights.
        """
        limits = np.repeat(self._limits[parents, None], 2, axis=1)
        midpoint = self.settings.step(sums[..., 0], sums[..., 1], limits).mean(axis=1)
        for direction, lower_child in ((1, 0), (-1, 1)):
            mask = self._directions[self.tree["feature"][parents]] == direction
            limits[mask, lower_child, 1] = limits[mask, 1 - lower_child, 0] = midpoint[
                mask
            ]
        return limits.reshape(-1, 2)
