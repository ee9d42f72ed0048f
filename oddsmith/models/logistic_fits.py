"""Batched fitting of many logistic regressions with shared scans of the same data.

Twenty penalties across five folds require a hundred fits, and with these highly collinear features
a quasi-Newton solver needs hundreds of scans for each. Here each scan advances all fits by one full
Newton step: tasks aggregate each fit's loss, gradient and Hessian over their partition, and only
those partial sums leave the executors. The fits converge to the exact optima in about ten scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.models.layout import repartition_for_training, training_tasks
from oddsmith.models.newton import minimise_batch
from oddsmith.models.scaling import FeatureScaling
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.runtime import cached

NO_FOLD = -1
# Partial sums up to this size are collected directly; larger ones are first reduced by a shuffle.
MAX_COLLECTED_BYTES = 32 * 2**20

_SUMS_SCHEMA = "fit int, sums binary"


class FitSpec(NamedTuple):
    """Specification of one fit: the inverse regularisation strength ``c`` and the held-out fold.

    With ``past_only``, folds are time periods and all later folds are also excluded from training.
    """

    c: float
    held_out: int = NO_FOLD
    past_only: bool = False

    def sees(self, folds: np.ndarray) -> np.ndarray:
        """Return a mask that is true where the fold is in the training set."""
        return folds < self.held_out if self.past_only else folds != self.held_out

    @property
    def seen_rows(self) -> str:
        """SQL predicate that selects the training rows, equivalent to ``sees``."""
        return f"fold {'<' if self.past_only else '!='} {self.held_out}"


class Solution(NamedTuple):
    """Fitted parameters and the Brier score on the held-out rows, if any."""

    coefficients: list[float]
    intercept: float
    held_out_brier: float | None


def _compute_fit_sums(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the held-out squared error, loss, gradient and Hessian as one flat array.

    Held-out rows are those with weight 0.
    """
    margin = x @ params
    softplus = np.logaddexp(0, margin)
    prob = np.exp(margin - softplus)
    weighted_x = x * np.sqrt(weights * prob * (1 - prob))[:, None]
    scalars = [np.square(prob - y) @ (weights == 0), weights @ (softplus - y * margin)]
    gradient = (weights * (prob - y)) @ x
    hessian = weighted_x.T @ weighted_x
    return np.concatenate([scalars, gradient, hessian.ravel()])


def _serialize_sums(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    binary = pa.array([values.tobytes() for values in sums.values()], pa.binary())
    return pa.record_batch({"fit": pa.array(list(sums), pa.int32()), "sums": binary})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["fit"]] = sums.get(row["fit"], 0) + np.frombuffer(row["sums"])
    return sums


def _scan(
    matrix_df: DataFrame, states: dict[int, tuple], reduce_by_shuffle: bool
) -> np.ndarray:
    """Aggregate the sums for every fit in one pass over the data.

    ``states`` maps each fit ID to (spec, scaling, class weights, parameters).
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            values = (
                batch["x"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            y = batch["outcome"].to_numpy()
            folds = batch["fold"].to_numpy()
            x = np.column_stack([values, np.ones(len(batch))])
            applied_scaling = None
            for fit_id, (spec, scaling, class_weights, params) in states.items():
                if scaling is not applied_scaling:
                    x[:, :-1], applied_scaling = (
                        scaling.apply_to_matrix(values),
                        scaling,
                    )
                weights = class_weights[y] * spec.sees(folds)
                sums[fit_id] = sums.get(fit_id, 0) + _compute_fit_sums(
                    x, y, weights, params
                )
        yield _serialize_sums(sums)

    partial_sums_df = matrix_df.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
    if reduce_by_shuffle:
        partial_sums_df = partial_sums_df.repartition("fit").mapInArrow(
            lambda batches: iter([_serialize_sums(_merge_partial_sums(batches))]),
            _SUMS_SCHEMA,
        )
    totals = _merge_partial_sums(partial_sums_df.toArrow().to_batches())
    return np.array([totals[fit_id] for fit_id in states])


def solve_logistic_fits(
    rows: DataFrame,
    values: Sequence[str],
    specs: Sequence[FitSpec],
    scalings: Sequence[FeatureScaling] | None = None,
) -> list[Solution]:
    """Regress ``outcome`` on the feature expressions ``values`` once per spec.

    Each fit minimises ``0.5 * ||w||^2`` plus ``c`` times the log loss of its training rows, which
    are weighted so that both classes contribute equally. Each fit can use its own feature scaling.
    """
    if all(spec.held_out == NO_FOLD for spec in specs):
        rows = with_columns(rows, fold="0")
    counts_df = summarise(
        rows, ["fold"], no="count_if(outcome = 0)", yes="count_if(outcome = 1)"
    )
    folds, fold_counts = np.hsplit(
        np.array(counts_df.collect(), int).reshape(-1, 3), [1]
    )
    class_counts = fold_counts.sum(axis=0)
    train_counts = np.array(
        [(fold_counts * spec.sees(folds)).sum(axis=0) for spec in specs]
    )
    held_out_counts = class_counts - train_counts
    if not train_counts.all():
        raise ValueError("Training needs rows of both outcomes.")
    class_weights = train_counts.sum(axis=1, keepdims=True) / (2 * train_counts)

    # The last parameter is the intercept, which is not regularised.
    n_params = len(values) + 1
    n_rows = int(class_counts.sum())
    penalties = np.outer(
        [1 / spec.c for spec in specs], np.arange(n_params) < n_params - 1
    )
    bytes_per_fit = 8 * (2 + n_params + n_params**2) * training_tasks(n_rows)
    squared_errors = np.zeros(len(specs))

    partitioned_df = repartition_for_training(rows, n_rows)
    with cached(
        project(partitioned_df, "outcome", "fold", x=f"array({', '.join(values)})")
    ) as matrix_df:

        def evaluate_objective(
            fit_ids: np.ndarray, params: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            states = {
                fit_id: (
                    specs[fit_id],
                    scalings and scalings[fit_id],
                    class_weights[fit_id],
                    fit_params,
                )
                for fit_id, fit_params in zip(fit_ids.tolist(), params, strict=True)
            }
            sums = _scan(
                matrix_df, states, len(fit_ids) * bytes_per_fit > MAX_COLLECTED_BYTES
            )
            error, loss, gradient, hessian = np.hsplit(sums, [1, 2, 2 + n_params])
            squared_errors[fit_ids] = error[:, 0]
            return (
                loss[:, 0] + (penalties[fit_ids] * params * params).sum(axis=1) / 2,
                gradient + penalties[fit_ids] * params,
                hessian.reshape(-1, n_params, n_params)
                + penalties[fit_ids][:, None] * np.eye(n_params),
            )

        optima = minimise_batch(
            evaluate_objective, np.zeros(penalties.shape), tolerance=1e-10
        )

    return [
        Solution(optimum[:-1], optimum[-1], float(error / count) if count else None)
        for optimum, error, count in zip(
            optima.tolist(), squared_errors, held_out_counts.sum(axis=1), strict=True
        )
    ]
