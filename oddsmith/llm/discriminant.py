"""Two-class regularised quadratic discriminant analysis (Friedman, 1989), fitted from moments.

The *moment matrix* of a set of rows is the sum of the outer products of (1, x) with itself. It
holds the row count, column sums and cross-product sums, and is additive across tasks and folds.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Floor on a feature's standard deviation, so that a constant feature cannot dominate the score.
MIN_DEVIATION = 0.01


class Shrinkage(NamedTuple):
    """Shrinkage of a class covariance toward the pooled covariance, then toward its diagonal."""

    pooling: float
    diagonal: float


def moments(rows: np.ndarray) -> np.ndarray:
    """Compute the moment matrix of ``rows``."""
    augmented = np.insert(rows, 0, 1, axis=1)
    return augmented.T @ augmented


@dataclass(frozen=True, eq=False)
class _Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> _Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((rows - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2

    def gradient(self, rows: np.ndarray) -> np.ndarray:
        return (self.mean - rows) @ self.whitening.T @ self.whitening


class QuadraticDiscriminant:
    """A QDA classifier fitted from the moments of classes 0 and 1. Each needs at least one row."""

    def __init__(self, by_class: np.ndarray, shrinkage: Shrinkage):
        if not (0 <= shrinkage.pooling <= 1 and 0 < shrinkage.diagonal <= 1):
            raise ValueError(
                "Shrinkage lies between 0 and 1, and that to the diagonal above 0."
            )
        self.by_class = by_class
        self.shrinkage = shrinkage
        counts = by_class[:, 0, 0]
        mean_moments = by_class / counts[:, None, None]
        priors = counts / counts.sum()
        means = mean_moments[:, 0, 1:]
        covariances = mean_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(priors, covariances, axes=1)
        blended = (1 - shrinkage.pooling) * covariances + shrinkage.pooling * pooled
        target = np.diag(np.maximum(pooled.diagonal(), MIN_DEVIATION**2))
        shrunk = (1 - shrinkage.diagonal) * blended + shrinkage.diagonal * target
        self._classes = list(map(_Gaussian.of, means, shrunk, priors))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return self._classes[1].log_density(rows) - self._classes[0].log_density(rows)

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature's Shapley value for the log-odds, with the class 1 mean as baseline.

        For a quadratic function, this is the feature's difference from the baseline times the
        gradient at the midpoint between the row and the baseline.
        """
        negative, positive = self._classes
        midpoint = (rows + positive.mean) / 2
        return (rows - positive.mean) * (
            positive.gradient(midpoint) - negative.gradient(midpoint)
        )
