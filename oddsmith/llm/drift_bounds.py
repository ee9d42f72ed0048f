"""Nearest-centroid reassignment for k-means, using lower bounds to prune distance computations.

Each vector stores lower bounds on its distances to the other centroids. The triangle inequality
would reduce a bound by the centroid's full drift, but the distance only shrinks that much for
points directly along the direction of movement. Following Ryšavý and Hamerly (2016), the decrease
is instead bounded over a cluster's enclosing sphere, in the plane through the sphere's centre and
the old and new positions of the moved centroid.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Maximum lower bounds per vector. Centroids whose indices are equal modulo this share a bound.
MAX_BOUNDS = 16
# Concentric spheres per cluster. The inner ones give tighter bounds for vectors near the centre.
N_SHELLS = 8
# Relative slack applied to every bound, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-6
# Below this squared norm, dot products are exact in float64.
_MAX_EXACT_DOUBLE = 2**52
_DISTANCE_BATCH_SIZE = 2**20


class ClusterAssignment(NamedTuple):
    """Each vector's cluster, squared distance to its centroid, and lower bounds for the others."""

    cluster: np.ndarray
    distance: np.ndarray
    bounds: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Bound how much closer a centroid moving from ``old`` to ``new`` gets to each sphere's points.

    ``radii`` has one row per centre. The points whose distance decreases by a fraction s of the
    drift form one branch of a hyperbola with foci ``old`` and ``new``. Relative to their midpoint,
    that branch lies within an angle arccos(s) of the direction of movement, and at least
    s * drift / 2 along it. The sphere's tangent and its farthest point in that direction therefore
    each give an upper bound on s.
    """
    displacement = (new - old).astype(float)
    drift = np.linalg.norm(displacement)
    if not drift:
        return np.zeros(radii.shape)
    offsets = centres - (old + new) / 2
    parallel = (offsets @ displacement / drift)[:, None]
    perpendicular = np.linalg.norm(
        offsets - parallel * displacement / drift, axis=1, keepdims=True
    )
    centre_distance = np.hypot(parallel, perpendicular)
    half_angle = np.arctan2(
        radii, np.sqrt(np.maximum(centre_distance**2 - radii**2, 0))
    )
    tangent_bound = np.cos(
        np.maximum(np.arctan2(perpendicular, parallel) - half_angle, 0)
    )
    drift_fraction = np.minimum(
        np.where(radii < centre_distance, tangent_bound, 1),
        2 * (parallel + radii) / drift,
    )
    return drift * (np.clip(drift_fraction, 0, 1) + _BOUND_TOLERANCE)


def assign_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> ClusterAssignment:
    """Assign each vector to its nearest centroid by exact search. Ties go to the lowest index."""
    n_bounds = min(len(centroids), MAX_BOUNDS)
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(centroids))
    vector_sq_norms = squared_norms(vectors)
    centroid_sq_norms = squared_norms(centroids)
    dtype = (
        float
        if max(vector_sq_norms.max(initial=0), centroid_sq_norms.max())
        < _MAX_EXACT_DOUBLE
        else np.int64
    )
    assignment = ClusterAssignment(
        np.zeros(len(vectors), np.int32),
        np.zeros(len(vectors), np.int64),
        np.zeros((len(vectors), n_bounds), np.float32),
    )
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ):
        dot_products = (
            vectors[batch].astype(dtype) @ centroids.T.astype(dtype)
        ).astype(np.int64)
        sq_distances = (
            vector_sq_norms[batch, None] - 2 * dot_products + centroid_sq_norms
        )
        assignment.cluster[batch], assignment.distance[batch] = sq_distances.argmin(
            axis=1
        ), sq_distances.min(axis=1)
        lower_bounds = np.sqrt(sq_distances) * (1 - _BOUND_TOLERANCE)
        np.put_along_axis(lower_bounds, assignment.cluster[batch, None], np.inf, axis=1)
        for group in range(n_bounds):
            assignment.bounds[batch, group] = lower_bounds[:, group::n_bounds].min(
                axis=1
            )
    return assignment


class CentroidUpdate:
    """A centroid update from ``old`` to ``new``. ``farthest`` is each cluster's squared radius."""

    def __init__(self, old: np.ndarray, new: np.ndarray, farthest: np.ndarray):
        self._centroids = new
        n_bounds = min(len(new), MAX_BOUNDS)
        # Space the shells evenly in squared radius, since most vectors lie near the boundary.
        self._shell_width = farthest // N_SHELLS + 1
        radii = np.sqrt(np.outer(self._shell_width, np.arange(1.0, N_SHELLS + 1))) * (
            1 + _BOUND_TOLERANCE
        )
        self._losses = np.zeros((len(new), N_SHELLS, n_bounds))
        for centroid_idx, positions in enumerate(zip(old, new, strict=True)):
            decrease = max_distance_decrease(old, radii, *positions)
            decrease[centroid_idx] = 0
            group_decrease = self._losses[:, :, centroid_idx % n_bounds]
            np.maximum(group_decrease, decrease, out=group_decrease)

    def follow(
        self, vectors: np.ndarray, previous: ClusterAssignment
    ) -> tuple[ClusterAssignment, np.ndarray]:
        """Return the updated assignment and a mask of the vectors that needed an exact search."""
        shells = previous.distance // self._shell_width[previous.cluster]
        bounds = (
            previous.bounds * (1 - _BOUND_TOLERANCE)
            - self._losses[previous.cluster, shells]
        )
        sq_distances = squared_norms(vectors - self._centroids[previous.cluster])
        updated = ClusterAssignment(
            previous.cluster.copy(), sq_distances, bounds.astype(np.float32)
        )
        needs_search = updated.bounds.min(axis=1) <= np.sqrt(sq_distances)
        for column, exact in zip(
            updated,
            assign_nearest_centroids(vectors[needs_search], self._centroids),
            strict=True,
        ):
            column[needs_search] = exact
        return updated, needs_search
