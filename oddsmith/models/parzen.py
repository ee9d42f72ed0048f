"""A tree-structured Parzen estimator (Bergstra et al., 2011) that proposes trials in batches.

Completed trials are split by loss into good and bad sets, each with a kernel density estimate.
Candidates are sampled from the good density, and the one with the lowest bad-to-good density ratio
is proposed. Both densities are multivariate, so they capture interactions between hyperparameters,
such as many trees with a low learning rate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

GOOD_QUANTILE = 0.15
N_CANDIDATES = 64
# Base kernel bandwidth on the unit interval, before scaling by Scott's rule.
_BANDWIDTH = 0.18
_MAX_ATTEMPTS = 100

Point = dict[str, float]


@dataclass(frozen=True)
class ParamRange:
    """Inclusive hyperparameter range, optionally integer (``whole``) or log-scaled (``log``)."""

    low: float
    high: float
    log: bool = False
    whole: bool = False

    def value(self, position: float) -> float:
        """Convert a normalised position in [0, 1] to a parameter value."""
        start, end = self._ends()
        scaled = start + float(position) * (end - start)
        value = math.exp(scaled) if self.log else scaled
        return min(max(round(value) if self.whole else value, self.low), self.high)

    def position(self, value: float) -> float:
        """Normalise a parameter value to [0, 1]; the inverse of ``value``."""
        start, end = self._ends()
        return ((math.log(value) if self.log else value) - start) / (end - start or 1)

    def _ends(self) -> tuple[float, float]:
        # Pad integer ranges by 0.5 so the endpoints get the same interval width as other values.
        start = self.low - self.whole / 2
        end = self.high + self.whole / 2
        return (math.log(start), math.log(end)) if self.log else (start, end)


class _KernelDensity:
    """Weighted mixture of Gaussian kernels truncated to the unit cube, plus a uniform prior."""

    def __init__(self, centres: np.ndarray, weights: np.ndarray):
        n_kernels, n_dims = centres.shape
        self._centres = centres
        self._width = _BANDWIDTH * max(n_kernels, 1) ** (-1 / (n_dims + 4))
        self._shares = np.append(weights, 1) / (weights.sum() + 1)

    def draw(self, rng: np.random.Generator, size: int) -> np.ndarray:
        points = rng.random((size, self._centres.shape[1]))
        components = rng.choice(len(self._shares), size, p=self._shares)
        is_gaussian = components < len(self._centres)
        centres = self._centres[components[is_gaussian]]
        samples = rng.normal(centres, self._width)
        while (out_of_bounds := (samples < 0) | (samples > 1)).any():
            samples[out_of_bounds] = rng.normal(centres[out_of_bounds], self._width)
        points[is_gaussian] = samples
        return points

    def at(self, points: np.ndarray) -> np.ndarray:
        erf = np.vectorize(math.erf, otypes=[float])
        scale = self._width * math.sqrt(2)
        mass_in_bounds = (
            erf(self._centres / scale) + erf((1 - self._centres) / scale)
        ) / 2
        gaussians = np.exp(-np.square((points[:, None] - self._centres) / scale))
        kernels = (gaussians / (mass_in_bounds * scale * math.sqrt(math.pi))).prod(
            axis=2
        )
        return kernels @ self._shares[:-1] + self._shares[-1]


class ParzenSearch:
    """Hyperparameter search over ``space``. Samples uniformly until a trial is recorded."""

    def __init__(self, space: Mapping[str, ParamRange], seed: int):
        self._space = dict(space)
        self._dice = np.random.default_rng(seed)
        self._history: list[tuple[Point, float]] = []

    def record(self, point: Point, loss: float) -> None:
        """Record a trial's loss. Lower is better, and NaN is treated as infinity."""
        self._history.append((point, math.inf if math.isnan(loss) else loss))

    def propose(self, count: int) -> list[Point]:
        """Propose ``count`` distinct points that have not been recorded yet.

        Points already in the batch are treated as bad trials, which diversifies the batch.
        """
        ranked = [
            point for point, _ in sorted(self._history, key=lambda trial: trial[1])
        ]
        n_good = math.ceil(GOOD_QUANTILE * len(ranked))
        batch = []
        good_kde = _KernelDensity(
            self._positions(ranked[:n_good]), np.arange(n_good, 0, -1.0)
        )
        for _ in range(count):
            bad_positions = self._positions(
                [*ranked[n_good:], *batch] if ranked else []
            )
            bad_kde = _KernelDensity(bad_positions, np.ones(len(bad_positions)))
            batch.append(
                self._most_promising(good_kde, bad_kde, taken=[*ranked, *batch])
            )
        return batch

    def _most_promising(
        self, good_kde: _KernelDensity, bad_kde: _KernelDensity, taken: Sequence[Point]
    ) -> Point:
        for _ in range(_MAX_ATTEMPTS):
            candidates = good_kde.draw(self._dice, N_CANDIDATES)
            order = np.argsort(
                bad_kde.at(candidates) / good_kde.at(candidates), kind="stable"
            )
            for positions in candidates[order]:
                pairs = zip(self._space.items(), positions, strict=True)
                point = {
                    name: param_range.value(position)
                    for (name, param_range), position in pairs
                }
                if point not in taken:
                    return point
        raise ValueError("The space has too few points for so many different trials.")

    def _positions(self, points: Sequence[Point]) -> np.ndarray:
        rows = [
            [
                param_range.position(point[name])
                for name, param_range in self._space.items()
            ]
            for point in points
        ]
        return np.reshape(rows, (len(points), len(self._space)))
