"""A hidden Markov model vectorised over many texts: forward-backward and Viterbi decoding.

The lowest symbol IDs are *anchors*: symbol ``k`` is emitted only by state ``k``. The states before
and after an anchor are conditionally independent, so each text splits into short segments between
anchors. All segments of all texts are processed together, one time step per array operation.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class ExpectedCounts(NamedTuple):
    """Expected counts of initial states, transitions and emissions."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    log_likelihood: np.ndarray


def normalise(values: np.ndarray, axis: int = -1) -> np.ndarray:
    """Scale the values to sum to 1 along ``axis``."""
    return values / values.sum(axis=axis, keepdims=True)


def _steps(is_boundary: np.ndarray) -> list[np.ndarray]:
    """Group the non-boundary positions by their distance from the preceding segment boundary."""
    positions = np.arange(len(is_boundary))
    distance = positions - np.maximum.accumulate(np.where(is_boundary, positions, 0))
    return np.split(np.argsort(distance), np.cumsum(np.bincount(distance)))[1:-1]


def _propagate_beliefs(
    beliefs: np.ndarray, is_boundary: np.ndarray, transition_fn: Callable
) -> np.ndarray:
    """Multiply each non-boundary belief by ``transition_fn`` of the previous one and normalise."""
    beliefs = normalise(beliefs)
    for positions in _steps(is_boundary):
        beliefs[positions] = normalise(
            beliefs[positions] * transition_fn(beliefs[positions - 1])
        )
    return beliefs


class HiddenMarkovModel(NamedTuple):
    """Initial, transition (state, next state) and emission (symbol, state) probabilities.

    Texts are passed as one concatenated ``symbols`` array, with ``is_first`` marking their starts.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def expected_counts(
        self, symbols: np.ndarray, is_first: np.ndarray
    ) -> ExpectedCounts:
        """Compute the expected counts with the forward-backward algorithm."""
        emission_probs = self.emission[symbols]
        is_anchor = symbols < len(self.start)
        initial_beliefs = emission_probs * np.where(is_first[:, None], self.start, 1)
        forward = _propagate_beliefs(
            initial_beliefs, is_anchor | is_first, lambda alpha: alpha @ self.transition
        )
        backward = self._backward(
            symbols, is_first, lambda beta: beta @ self.transition.T
        )

        prev_forward = np.roll(forward, 1, axis=0)
        predicted = np.where(
            is_first[:, None], self.start, prev_forward @ self.transition
        )
        scaled_backward = backward / (predicted * backward).sum(axis=1, keepdims=True)
        posteriors = predicted * scaled_backward
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emission))
            for posterior in posteriors.T
        ]
        return ExpectedCounts(
            start=posteriors[is_first].sum(axis=0),
            transition=self.transition
            * (prev_forward[~is_first].T @ scaled_backward[~is_first]),
            emission=np.column_stack(emission_counts),
            log_likelihood=np.log((predicted * emission_probs).sum(axis=1)).sum(
                keepdims=True
            ),
        )

    def likeliest_states(self, symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Decode the states with the Viterbi algorithm. Ties go to the lowest state index."""
        backward_scores = self._backward(
            symbols,
            is_first,
            lambda next_scores: (next_scores[:, None] * self.transition).max(axis=2),
        )
        states = (backward_scores * self.start).argmax(axis=1)
        for positions in _steps((symbols < len(self.start)) | is_first):
            transition_probs = self.transition[states[positions - 1]]
            states[positions] = (transition_probs * backward_scores[positions]).argmax(
                axis=1
            )
        return states

    def _backward(
        self, symbols: np.ndarray, is_first: np.ndarray, transition_fn: Callable
    ) -> np.ndarray:
        is_boundary = (symbols < len(self.start)) | np.roll(is_first, -1)
        return _propagate_beliefs(
            self.emission[symbols[::-1]], is_boundary[::-1], transition_fn
        )[::-1]
