"""Train multiple models on the same data, growing one tree level per shared scan.

All the fits of a cross-validated search therefore need no more scans than the longest one alone.
The driver collects only each node's best split, plus a few sums per tree for early stopping.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.models.dataset import SEED
from oddsmith.models.logistic_fits import NO_FOLD
from oddsmith.models.regularised.binning import N_BINS, Binning
from oddsmith.models.regularised.growth import HISTOGRAM_STATS, TreeGrower, TreeSettings
from oddsmith.models.regularised.histograms import BinnedRows, SplitRequest, binned_rows
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.nodes import NODE, Forest, split_into_trees
from oddsmith.models.regularised.stopping import LearningCurve
from oddsmith.operators.frames import with_columns

# Memory budget for all histograms in one scan. A level that exceeds it takes several scans.
MAX_HISTOGRAM_BYTES = 64 * 2**20
# Scans replay up to this many trees per model before the margins are checkpointed again.
TREES_PER_CHECKPOINT = 12


class TreeFitSpec(NamedTuple):
    """The hyperparameters and held-out fold of a model to train.

    ``patience`` enables early stopping: training ends once that many consecutive trees fail to
    lower the held-out log loss, and the model is truncated to its best iteration.

    ``start`` warm-starts from an existing model, whose trees count towards ``n_trees``. With the
    same data, settings and seed, the result is identical to an uninterrupted training run.
    """

    settings: TreeSettings
    held_out: int = NO_FOLD
    patience: int | None = None
    start: RegularisedTrees | None = None


class FittedTrees(NamedTuple):
    """A trained model and its held-out Brier score, which is NaN if no fold was held out.

    ``curve`` is set only when early stopping is enabled.
    """

    model: RegularisedTrees
    held_out_brier: float
    curve: LearningCurve | None


def fit_regularised_trees(
    rows: DataFrame,
    settings: TreeSettings | None = None,
    features: Sequence[str] = FEATURE_NAMES,
    seed: int = SEED,
    key: str = "snapshot_id",
) -> RegularisedTrees:
    """Fit trees to the 0/1 ``outcome`` of all ``rows``. Subsampling uses a hash of ``key``."""
    fits = [TreeFitSpec(settings or TreeSettings())]
    return fit_trees_together(with_columns(rows, fold="0"), fits, features, seed, key)[
        0
    ].model


def fit_trees_together(
    rows: DataFrame,
    fits: Sequence[TreeFitSpec],
    features: Sequence[str] = FEATURE_NAMES,
    seed: int = SEED,
    key: str = "snapshot_id",
    binning: Binning | None = None,
) -> list[FittedTrees]:
    """Train one model per spec, with the same results as training each separately.

    ``rows`` must have a ``fold`` column. All models share one ``binning``, fitted on all rows by
    default. Binning does not use the outcomes.
    """
    binning = binning or Binning.fit(rows, features)
    models = [_TrainingState(fit, features, binning, seed) for fit in fits]
    initial_forests = [Forest(model.hand_over()) for model in models]
    nodes_per_scan = MAX_HISTOGRAM_BYTES // (
        8 * len(HISTOGRAM_STATS) * len(features) * N_BINS
    )
    with binned_rows(rows, features, binning, initial_forests, key) as binned:
        while active := {
            idx: model for idx, model in enumerate(models) if not model.is_done
        }:
            if max(model.n_recent for model in active.values()) >= TREES_PER_CHECKPOINT:
                _update_learning_curves(binned, models)
                binned.add_trees([model.hand_over() for model in models])
                continue
            nodes_per_model = max(1, nodes_per_scan // len(active))
            requests = {
                idx: model.question(nodes_per_model) for idx, model in active.items()
            }
            for idx, splits in binned.best_splits(requests).items():
                models[idx].grower.advance(splits)
        _update_learning_curves(binned, models)
        recent_trees = [model.recent_trees() for model in models]
        briers = binned.brier_scores(recent_trees, [fit.held_out for fit in fits])
    return [model.result(features, brier) for model, brier in zip(models, briers)]


def _update_learning_curves(
    binned: BinnedRows, models: Sequence[_TrainingState]
) -> None:
    """Evaluate the recent trees of all models with early stopping enabled, in one scan."""
    eval_specs = {
        idx: (model.recent_trees(), model.fit.held_out)
        for idx, model in enumerate(models)
        if model.curve and model.n_recent
    }
    if eval_specs:
        for idx, losses in binned.staged_losses(eval_specs).items():
            models[idx].curve.extend(losses)


def _get_warm_start_trees(
    fit: TreeFitSpec, features: Sequence[str]
) -> list[np.ndarray]:
    if fit.start is None:
        return []
    previous = fit.start.settings
    current = fit.settings
    if fit.start.features != tuple(features):
        raise ValueError("The trees to start from were trained on other features.")
    if previous.n_trees > current.n_trees:
        raise ValueError(
            f"n_trees includes the {previous.n_trees} trees to start from."
        )
    if {*current.rising} - {*previous.rising} or {*current.falling} - {
        *previous.falling
    }:
        raise ValueError("The trees to start from were not held to these directions.")
    return split_into_trees(fit.start.nodes)


class _TrainingState:
    """Tracks a model in training and how many of its trees the checkpointed margins include."""

    def __init__(
        self, fit: TreeFitSpec, features: Sequence[str], binning: Binning, seed: int
    ):
        self.grower = TreeGrower(fit.settings, features, binning, seed)
        self.fit = fit
        for tree in _get_warm_start_trees(fit, features):
            self.grower.add_tree(tree)
        self._n_given = len(self.grower.trees)
        self._n_stored = 0
        self.curve = None if fit.patience is None else LearningCurve(fit.patience)

    @property
    def is_done(self) -> bool:
        return self.grower.is_done or bool(self.curve and self.curve.has_stalled)

    @property
    def n_recent(self) -> int:
        return len(self.grower.trees) - self._n_stored

    def recent_trees(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, NODE), *self.grower.trees[self._n_stored :]])

    def hand_over(self) -> np.ndarray:
        recent_trees, self._n_stored = self.recent_trees(), len(self.grower.trees)
        return recent_trees

    def question(self, max_nodes: int) -> SplitRequest:
        grower, settings = self.grower, self.fit.settings
        nodes = grower.waiting[:max_nodes]
        return SplitRequest(
            recent_trees=self.recent_trees(),
            tree=grower.tree,
            nodes=nodes,
            features=grower.features,
            held_out=self.fit.held_out,
            row_salt=grower.row_salt,
            subsample=settings.subsample,
            positive_weight=settings.positive_weight,
            rules=grower.rules(nodes),
        )

    def result(self, features: Sequence[str], full_model_brier: float) -> FittedTrees:
        trees, brier = self.grower.trees, full_model_brier
        if self.curve and self.curve.losses:
            trees = trees[: self._n_given + self.curve.best_tree]
            brier = self.curve.best.held_out_brier
        settings = replace(self.fit.settings, n_trees=len(trees))
        model = RegularisedTrees(np.concatenate(trees), settings, tuple(features))
        return FittedTrees(model, brier, self.curve)
