"""Early stopping: track a model's losses after each tree and find the best iteration."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Losses(NamedTuple):
    """Unweighted mean losses on the training rows and the held-out rows."""

    train_log_loss: float
    held_out_log_loss: float
    train_brier: float
    held_out_brier: float


class LearningCurve:
    """Records ``losses`` after each tree until ``patience`` consecutive trees show no improvement.

    ``best_tree`` is the 1-based index of the first tree with the lowest held-out log loss. Without
    held-out rows that loss is NaN, and every tree counts as an improvement.
    """

    def __init__(self, patience: int):
        if patience < 1:
            raise ValueError("patience must be at least 1")
        self._patience, self.best_tree = patience, 0
        self.losses: list[Losses] = []

    @property
    def best(self) -> Losses:
        """The losses after the best tree."""
        return self.losses[self.best_tree - 1]

    @property
    def has_stalled(self) -> bool:
        """Whether the held-out log loss has not improved for ``patience`` trees."""
        return len(self.losses) - self.best_tree >= self._patience

    def extend(self, staged_losses: Iterable[Losses]) -> None:
        """Append per-tree losses, ignoring any after early stopping triggers, even mid-batch."""
        for losses in staged_losses:
            if self.has_stalled:
                return
            self.losses.append(losses)
            if not (
                self.best_tree
                and losses.held_out_log_loss >= self.best.held_out_log_loss
            ):
                self.best_tree = len(self.losses)
