"""Batched Newton's method for many small convex problems evaluated in one distributed pass."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_PASSES = 100
# Relative loss increase to tolerate, since floating-point sums depend on summation order.
_LOSS_TOLERANCE = 1e-11

Objective = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]
"""Maps problem IDs and their parameter vectors to losses, gradients and Hessians."""


def minimise_batch(
    objective: Objective, initial_params: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the optimal parameters for each problem, one per row of ``initial_params``.

    A step that increases the loss is halved. A problem has converged, and is no longer evaluated,
    once the predicted improvement from its next step is at most ``tolerance`` times its loss.
    """
    params = initial_params.copy()
    steps = np.zeros_like(initial_params)
    losses = np.full(len(initial_params), np.inf)
    is_active = np.ones(len(initial_params), dtype=bool)
    for _ in range(MAX_PASSES):
        active_ids = np.flatnonzero(is_active)
        if not len(active_ids):
            return params + steps
        loss, gradient, hessian = objective(
            active_ids, params[active_ids] + steps[active_ids]
        )
        improved = loss <= losses[active_ids] * (1 + _LOSS_TOLERANCE)
        steps[active_ids[~improved]] /= 2

        accepted_ids = active_ids[improved]
        gradient = gradient[improved]
        params[accepted_ids] += steps[accepted_ids]
        losses[accepted_ids] = loss[improved]
        steps[accepted_ids] = -np.linalg.solve(hessian[improved], gradient[..., None])[
            ..., 0
        ]
        is_active[accepted_ids] = (
            -(gradient * steps[accepted_ids]).sum(axis=1)
            > tolerance * losses[accepted_ids]
        )
    raise ArithmeticError(f"No convergence within {MAX_PASSES} passes.")
