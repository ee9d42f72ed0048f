"""K-means over embeddings in exact integer arithmetic, so results are independent of partitioning.

Vectors are never shuffled and are stored with their cluster and bounds (see ``drift_bounds``).
Each iteration checkpoints them once to shared storage. Only vectors that changed cluster are
summed, and only per-cluster aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.batches import numbers
from oddsmith.llm.drift_bounds import (
    CentroidUpdate,
    ClusterAssignment,
    assign_nearest_centroids,
    squared_norms,
)
from oddsmith.operators.frames import create_local_df, project, summarise
from oddsmith.operators.summing import to_list_array, to_matrix
from oddsmith.runtime import CheckpointedTable, materialize, run_concurrently, share

# Limit on n_clusters * dimensions, which bounds the size of everything collected or broadcast.
MAX_CENTROID_VALUES = 2**22

# If both squared norms are below this, the squared distance between two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**61 * (1 - 1e-9)
_NO_CLUSTER = -1
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_STATE_SCHEMA = f"{_ASSIGNMENT_SCHEMA}, bounds array<float>, vector array<int>, previous int, scanned boolean"
_CLUSTER_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"


class ClusteringResult(NamedTuple):
    """The result of ``cluster_embeddings``.

    ``assignments`` holds each ``vec_id`` with its ``cluster`` and squared ``distance``.
    ``clusters`` holds each cluster's ``centroid``, ``size`` and ``inertia`` (the sum of those
    distances). ``scanned`` is the number of vectors compared with all centroids in each
    assignment pass.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int
    scanned: list[int]


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int,
    dimensions: int,
    rounds: int,
    scale: float = 64,
    seed: int = 1,
    start: Sequence[Sequence[int]] | None = None,
) -> ClusteringResult:
    """Cluster (``vec_id``, ``embedding``) rows, quantising each component to floor(scale * x).

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. Each iteration assigns every vector to its nearest centroid, then updates the centroid
    of each non-empty cluster to the floored mean of its vectors. A final assignment pass follows.
    Iteration stops early once no centroid changes.

    Pass the centroids of an earlier result at the same scale as ``start`` to warm-start from them.
    With ``rounds=0``, this assigns new vectors to the existing clusters.

    Edge cases: embeddings that are null, have the wrong length, or contain a null or non-finite
    component are dropped. All other rows count, including duplicates; rows with a null id are
    chosen last as initial centroids. Ties go to the lower cluster id. With fewer vectors than
    clusters there is one cluster per vector, and empty input yields no clusters. Other columns are
    ignored. If a vector's norm is so large that a squared distance could overflow 64 bits, an
    error asks for a smaller ``scale``.
    """
    if (
        not 1 <= n_clusters * dimensions <= MAX_CENTROID_VALUES
        or rounds < 0
        or dimensions < 1
    ):
        raise ValueError(
            f"Clusters times dimensions must be 1 to {MAX_CENTROID_VALUES}."
        )
    spark = embeddings.sparkSession
    valid_df = _filter_valid_embeddings(embeddings, dimensions)
    if start is None:
        centroids = _quantise(
            _sample_initial_centroids(valid_df, n_clusters, seed).reshape(
                -1, dimensions
            ),
            scale,
        )
    elif np.shape(start) == (n_clusters, dimensions):
        centroids = _quantise(np.array(start, float), scale=1)
    else:
        raise ValueError(
            f"start must be {n_clusters} centroids of {dimensions} components."
        )
    if not len(centroids):
        empty_dfs = (
            create_local_df(spark, [], schema)
            for schema in (_ASSIGNMENT_SCHEMA, _CLUSTER_SCHEMA)
        )
        return ClusteringResult(*empty_dfs, inertia=0, scanned=[])

    sums, scan_counts = np.zeros_like(centroids), []
    with CheckpointedTable(
        _assign_initial_clusters(valid_df, centroids, scale)
    ) as state:
        for iteration in range(1, rounds + 1):
            stats, deltas = run_concurrently(
                spark,
                lambda: _collect_cluster_stats(state.rows, len(sums)),
                lambda: _compute_sum_deltas(state.rows, sums.shape),
            )
            sums += deltas
            sizes, old_centroids = stats["size"][:, None], centroids
            centroids = np.where(sizes > 0, sums // np.maximum(sizes, 1), old_centroids)
            if (centroids == old_centroids).all():
                break
            scan_counts.append(int(stats["scanned"].sum()))
            reassigned_df = _reassign_clusters(
                state.rows,
                CentroidUpdate(old_centroids, centroids, stats["farthest"]),
                dimensions,
            )
            state.replace(
                reassigned_df
                if iteration < rounds
                else reassigned_df.drop("bounds", "vector")
            )
        stats, assignments = run_concurrently(
            spark,
            lambda: _collect_cluster_stats(state.rows, len(sums)),
            lambda: materialize(state.rows.select("vec_id", "cluster", "distance")),
        )
    columns = (
        column.tolist() for column in (centroids, stats["size"], stats["inertia"])
    )
    clusters = create_local_df(spark, zip(range(len(sums)), *columns), _CLUSTER_SCHEMA)
    inertia = sum(stats["inertia"].tolist())
    return ClusteringResult(
        assignments, clusters, inertia, [*scan_counts, int(stats["scanned"].sum())]
    )


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    cast_expr = "CAST(embedding AS array<double>)"
    df = project(embeddings, vec_id="bigint(vec_id)", embedding=cast_expr)
    # NaN sorts above infinity, so array_max rejects it. array_contains returns null when the
    # value is absent and the array has a null element, which rejects null components.
    return df.filter(
        f"""array_size(embedding) = {int(dimensions)} AND array_max(embedding) < double('inf')
        AND NOT array_contains(embedding, double('-inf'))"""
    )


def _sample_initial_centroids(
    valid_df: DataFrame, n_clusters: int, seed: int
) -> np.ndarray:
    hash_order = F.expr(f"sha2(concat('{int(seed)}:', vec_id), 256)").asc_nulls_last()
    rows = valid_df.orderBy(hash_order, "embedding").limit(n_clusters).collect()
    return np.array([row.embedding for row in rows])


def _quantise(embeddings: np.ndarray, scale: float) -> np.ndarray:
    vectors = np.floor(embeddings * scale)
    if not (squared_norms(vectors) < _MAX_SQUARED_NORM).all():
        raise OverflowError(
            "An embedding is too long for exact distances; use a smaller scale."
        )
    return vectors.astype(np.int64)


def _state(
    ids: pa.Array,
    vectors: np.ndarray,
    assignment: ClusterAssignment,
    previous: np.ndarray,
    scanned: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "vec_id": ids,
            "cluster": assignment.cluster,
            "distance": assignment.distance,
            "bounds": to_list_array(assignment.bounds),
            "vector": to_list_array(vectors.astype(np.int32)),
            "previous": previous,
            "scanned": scanned,
        }
    )


def _map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return df.mapInArrow(lambda batches: map(func, filter(len, batches)), schema)


def _assign_initial_clusters(
    valid_df: DataFrame, centroids: np.ndarray, scale: float
) -> DataFrame:
    centroids_bc = share(valid_df.sparkSession, centroids)

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _quantise(
            to_matrix(batch["embedding"], centroids_bc.value.shape[1]), scale
        )
        previous = np.full(len(batch), _NO_CLUSTER, np.int32)
        scanned = np.ones(len(batch), bool)
        return _state(
            batch["vec_id"],
            vectors,
            assign_nearest_centroids(vectors, centroids_bc.value),
            previous,
            scanned,
        )

    return _map_batches(valid_df, assign_batch, _STATE_SCHEMA)


def _reassign_clusters(
    state_df: DataFrame, update: CentroidUpdate, dimensions: int
) -> DataFrame:
    update_bc = share(state_df.sparkSession, update)

    def reassign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(batch["vector"], dimensions).astype(np.int64)
        bounds = to_matrix(batch["bounds"], len(batch["bounds"][0]))
        old_assignment = ClusterAssignment(
            *numbers(batch, "cluster", "distance"), bounds
        )
        new_assignment, scanned = update_bc.value.follow(vectors, old_assignment)
        return _state(
            batch["vec_id"], vectors, new_assignment, old_assignment.cluster, scanned
        )

    return _map_batches(state_df, reassign_batch, _STATE_SCHEMA)


def _collect_cluster_stats(
    state_df: DataFrame, n_clusters: int
) -> dict[str, np.ndarray]:
    """Collect the per-cluster statistics that do not require reading the vector column."""
    aggregations = {
        "size": "count(*)",
        "inertia": "sum(distance)",
        "farthest": "max(distance)",
        "scanned": "count_if(scanned)",
    }
    stats = np.zeros((n_clusters, len(aggregations)), np.int64)
    for cluster, *values in summarise(state_df, ["cluster"], **aggregations).collect():
        stats[cluster] = values
    return dict(zip(aggregations, stats.T, strict=True))


def _compute_sum_deltas(state_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return the net change in each cluster's vector sum from the last assignment pass."""

    def compute_batch_deltas(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(batch["vector"], shape[1]).astype(np.int64)
        current, previous = numbers(batch, "cluster", "previous")
        deltas = np.zeros(shape, np.int64)
        np.add.at(deltas, current, vectors)
        np.subtract.at(
            deltas, previous[previous != _NO_CLUSTER], vectors[previous != _NO_CLUSTER]
        )
        flat_indices = np.flatnonzero(deltas)
        return pa.record_batch(
            {"cell": flat_indices, "change": deltas.ravel()[flat_indices]}
        )

    changed_df = state_df.filter("cluster != previous").select(
        "cluster", "previous", "vector"
    )
    partial_deltas_df = _map_batches(
        changed_df, compute_batch_deltas, "cell bigint, change bigint"
    )
    totals = summarise(partial_deltas_df, ["cell"], change="sum(change)").toArrow()
    deltas = np.zeros(shape, np.int64)
    np.put(deltas, *numbers(totals, "cell", "change"))
    return deltas
