"""Tests for k-means with drift bounds, checked against a brute-force reference implementation."""

import hashlib
import math

import numpy as np
import pytest

from oddsmith.llm.clustering import cluster_embeddings
from oddsmith.llm.drift_bounds import (
    CentroidUpdate,
    max_distance_decrease,
    assign_nearest_centroids,
)
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import with_conflicting_columns


def reference_k_means(rows, n_clusters, rounds, scale=64):
    """Run Lloyd's algorithm and return each row's (id, cluster, squared distance) and the centroids."""
    ids = [row[0] for row in rows]
    vectors = np.floor(np.array([row[1] for row in rows]) * scale)
    vectors = vectors.astype(np.int64)
    hashes = [
        "z" if vec_id is None else hashlib.sha256(f"1:{vec_id}".encode()).hexdigest()
        for vec_id in ids
    ]
    centroids = vectors[np.argsort(hashes)[:n_clusters]]
    for iteration in range(rounds + 1):
        sq_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        nearest = sq_distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    return (
        list(zip(ids, nearest.tolist(), sq_distances.min(axis=1).tolist())),
        centroids.tolist(),
    )


def assert_matches_reference_k_means(spark, rows, n_clusters, rounds, invalid_rows=()):
    df = create_local_df(
        spark, [*rows, *invalid_rows], "vec_id bigint, embedding array<double>"
    )
    input_df = with_conflicting_columns(df.repartition(3)).selectExpr(
        "*", "7 AS cluster", "8 AS vector"
    )
    result = cluster_embeddings(input_df, n_clusters, len(rows[0][1]), rounds)
    assignments, centroids = reference_k_means(rows, n_clusters, rounds)
    assert sorted(map(tuple, result.assignments.collect()), key=str) == sorted(
        assignments, key=str
    )
    clusters = result.clusters.collect()
    assert [cluster.centroid for cluster in clusters] == centroids
    for cluster_id, _, size, inertia in clusters:
        distances = [
            distance for _, cluster, distance in assignments if cluster == cluster_id
        ]
        assert (size, inertia) == (len(distances), sum(distances))
    assert result.inertia == sum(distance for *_, distance in assignments)
    return result


@pytest.mark.parametrize("dimensions", [1, 2, 3, 20])
def test_max_distance_decrease_bounds_all_points_on_sphere(dimensions):
    rng = np.random.default_rng(dimensions)
    bound_ratios = []
    for _ in range(300):
        centre, old = rng.normal(0, 10, (2, dimensions))
        new = old + rng.normal(0, rng.choice([1, 20]), dimensions)
        radius = rng.uniform(0, 15)
        directions = rng.normal(size=(400, 3)) @ [
            new - old,
            centre - old,
            rng.normal(size=dimensions),
        ]
        points = centre + radius * directions / np.linalg.norm(
            directions, axis=1, keepdims=True
        )
        decrease = np.linalg.norm(points - old, axis=1) - np.linalg.norm(
            points - new, axis=1
        )
        bound = max_distance_decrease(
            centre[None], np.array([[radius]]), old, new
        ).item()
        assert decrease.max() <= bound
        bound_ratios.append(bound / np.linalg.norm(new - old))
    assert max(bound_ratios) < 1.00001 and np.mean(bound_ratios) < 0.7


@pytest.mark.parametrize("spread, n_clusters", [(3, 5), (1000, 40), (2**28, 7)])
def test_incremental_assignment_matches_full_scan_with_ties_and_large_values(
    spread, n_clusters
):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (3000, 3))
    centroids = vectors[:n_clusters]
    assignments, n_skipped = assign_nearest_centroids(vectors, centroids), 0
    for _ in range(8):
        new_centroids = centroids + rng.integers(-1, 2, centroids.shape) * (
            spread // 50 + 1
        )
        max_distances = [
            assignments.distance[assignments.cluster == k].max(initial=0)
            for k in range(n_clusters)
        ]
        assignments, scanned = CentroidUpdate(
            centroids, new_centroids, np.array(max_distances)
        ).follow(vectors, assignments)
        centroids = new_centroids
        n_skipped = n_skipped + np.count_nonzero(~scanned)
        sq_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        assert (assignments.cluster == sq_distances.argmin(axis=1)).all()
        assert (assignments.distance == sq_distances.min(axis=1)).all()
    assert n_skipped


def test_centroid_moving_away_triggers_no_rescan():
    vectors = np.array([[-10, 0], [10, 0], [0, 10]])
    old_centroids = np.array([[0, 0], [30, 0]])
    update = CentroidUpdate(
        old_centroids, np.array([[0, 0], [500, 0]]), np.array([100, 0])
    )
    assert not update.follow(vectors, assign_nearest_centroids(vectors, old_centroids))[
        1
    ].any()


def test_clusters_are_exact_when_most_vectors_are_skipped(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(0, 5, (6, 8))[rng.integers(6, size=1500)] + rng.normal(
        0, 0.3, (1500, 8)
    )
    result = assert_matches_reference_k_means(
        spark, list(enumerate(points.tolist())), 5, 4
    )
    assert result.scanned[0] == 1500 and result.scanned[-1] < 750


def test_handles_duplicates_null_ids_and_invalid_embeddings(spark):
    rows = (
        [(i, [1.0, -0.01]) for i in range(6)]
        + [(7, [0.0, 3.0])] * 2
        + [(None, [-2.0, 1e6])]
    )
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [None, None],
        [math.nan, 1.0],
    ]
    invalid_rows = list(
        enumerate([*invalid_vectors, [math.inf, 0.0], [0.0, -math.inf]], start=100)
    )
    assert_matches_reference_k_means(spark, rows, 4, 2, invalid_rows)
    assert (
        assert_matches_reference_k_means(spark, rows[5:7], 4, 0).clusters.count() == 2
    )


def test_empty_input_returns_no_clusters_and_overflow_raises(spark):
    df = create_local_df(
        spark, [(1, [1e30, 0.0])], "vec_id bigint, embedding array<double>"
    )
    result = cluster_embeddings(df.limit(0), 4, 2, 3)
    assert (result.assignments.count(), result.clusters.count(), result.inertia) == (
        0,
        0,
        0,
    )
    with pytest.raises(OverflowError, match="smaller scale"):
        cluster_embeddings(df, 4, 2, 3)


def test_warm_starts_from_initial_centroids(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(200, 3)).tolist()))
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    (assignments, centroids), (next_assignments, _) = (
        reference_k_means(rows, 4, rounds) for rounds in (2, 3)
    )
    resumed = cluster_embeddings(df, 4, 3, rounds=1, start=centroids)
    assert sorted(map(tuple, resumed.assignments.collect())) == next_assignments
    for count in (2, 0):
        subset_result = cluster_embeddings(
            df.filter(f"vec_id < {count}"), 4, 3, rounds=0, start=centroids
        )
        assert (
            sorted(map(tuple, subset_result.assignments.collect()))
            == assignments[:count]
        )
        assert [
            cluster.centroid for cluster in subset_result.clusters.collect()
        ] == centroids
    with pytest.raises(ValueError, match="4 centroids"):
        cluster_embeddings(df, 4, 3, rounds=0, start=centroids[:3])


def test_stops_early_on_convergence(spark):
    rows = [(i, [10.0 * (i % 2) + i / 100, 0.0]) for i in range(40)]
    assert len(assert_matches_reference_k_means(spark, rows, 2, rounds=200).scanned) < 6
