"""Isotonic regression of the outcome ``y`` on a score ``p``, fitted for all groups in one job.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each score
range is pooled in its own task and only the remaining steps are pooled again per group. Step means
are distinct fractions, so n rows produce at most about n^(2/3) steps, and typically n^(1/3).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from oddsmith.operators.frames import with_columns, project, summarise, union_all
from oddsmith.operators.ordered import CHUNK_COL, GroupRangePartitioner

_POOL_AGGREGATES = {"high": "last", "n_samples": "sum", "positives": "sum"}
# Even in the worst case, a group needs over ten billion rows to reach this limit.
MAX_STEPS = 5_000_000


def _assign_pool_ids(steps: pd.DataFrame) -> np.ndarray:
    """Assign a pool ID to each step, given in score order, so pool means strictly increase."""
    pools = np.column_stack(
        [steps.n_samples, steps.positives, np.ones(len(steps), np.int64)]
    )
    # Vectorised pre-pass: merge runs of decreasing means while that removes at least 10% of pools.
    while len(pools) > 1:
        means = pools[:, 1] / pools[:, 0]
        merge_mask = (means[1:] < means[:-1]) | (means[1:] == 0) | (means[:-1] == 1)
        if 10 * merge_mask.sum() < len(pools):
            break
        pools = np.add.reduceat(pools, np.flatnonzero(np.append(True, ~merge_mask)))
    stack = []
    for n_rows, positives, n_steps in pools.tolist():
        while stack and stack[-1][1] * n_rows >= positives * stack[-1][0]:
            prev = stack.pop()
            n_rows, positives, n_steps = (
                n_rows + prev[0],
                positives + prev[1],
                n_steps + prev[2],
            )
        stack.append((n_rows, positives, n_steps))
    return np.repeat(np.arange(len(stack)), [n_steps for *_, n_steps in stack])


def _pool_range(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("low", ignore_index=True)
    return steps.groupby(_assign_pool_ids(steps)).agg(
        dict.fromkeys(steps.columns, "first") | _POOL_AGGREGATES
    )


def _pool_group(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("low", ignore_index=True)
    pools = steps.groupby(_assign_pool_ids(steps))
    return steps.assign(
        value=pools.positives.transform("sum") / pools.n_samples.transform("sum")
    )


def _aggregate_by_score(
    forecasts: DataFrame, partitioner: GroupRangePartitioner
) -> DataFrame:
    scores_df = summarise(
        forecasts, [*partitioner.keys, "p"], n_samples="count(*)", positives="sum(y)"
    )
    return partitioner.split(scores_df)


def _steps(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    initial_df = project(
        scores_df, *by, CHUNK_COL, "n_samples", "positives", low="p", high="p"
    )
    schema = initial_df.schema.toNullable().toDDL()
    pooled_df = initial_df.groupBy(*by, CHUNK_COL).applyInPandas(_pool_range, schema)
    # Windows can spill to disk, so check the step count before loading a whole group into memory.
    counted_df = with_columns(
        pooled_df, _steps=f"count(*) OVER (PARTITION BY {', '.join(by)})"
    )
    error_expr = (
        f"raise_error('A group has over {MAX_STEPS} isotonic steps; round its scores.')"
    )
    validated_df = counted_df.where(
        f"IF(_steps <= {MAX_STEPS}, true, {error_expr})"
    ).drop("_steps")
    return validated_df.groupBy(*by).applyInPandas(
        _pool_group, f"{schema}, value double"
    )


def fit_isotonic_steps(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a step function per group; each row maps scores ``low`` to ``high`` onto ``value``."""
    steps = _steps(
        _aggregate_by_score(forecasts, GroupRangePartitioner(forecasts, by, ["p"])), by
    )
    return summarise(steps, [*by, "value"], low="min(low)", high="max(high)")


def fit_isotonic_map(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the calibrated probability for each distinct predicted probability in each group."""
    partitioner = GroupRangePartitioner(forecasts, by, ["p"])
    scores_df = _aggregate_by_score(forecasts, partitioner)
    step_starts_df = project(_steps(scores_df, by), *by, CHUNK_COL, "value", p="low")
    # Fitted values are non-decreasing, so a running max forward-fills each step's value.
    return project(
        union_all([scores_df, step_starts_df]),
        *by,
        predicted_probability="p",
        n_samples="n_samples",
        calibrated_probability=f"max(value) {partitioner.over('RANGE UNBOUNDED PRECEDING')}",
    ).where("n_samples IS NOT NULL")
