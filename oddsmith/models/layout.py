"""How rows are laid out for the iterative trainers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Trainers start many short jobs, so tasks below this size cost more than they gain.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 250_000


def training_tasks(n_rows: int) -> int:
    """How many tasks share the rows. No setting has a say, so every cluster fits the same model."""
    # Tasks grow in number and in size alike, until they reach their greatest size.
    balanced = math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK))
    return max(1, balanced, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def repartition_for_training(
    rows: DataFrame, n_rows: int, key: str = "snapshot_id"
) -> DataFrame:
    """Lay rows out evenly and in a fixed order, so that sums and subsamples are repeatable."""
    return rows.repartition(training_tasks(n_rows), key).sortWithinPartitions(key)
