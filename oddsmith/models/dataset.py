"""Training data preparation: stratified splits, cross-validation folds and class balance."""

from __future__ import annotations

from collections import Counter
from typing import Protocol

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import double, sigmoid
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordered import with_random_row_numbers
from oddsmith.runtime import materialize

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5
# Minimum rows per class; with fewer, some folds would be missing that class.
MIN_CLASS_ROWS = 10


class Classifier(Protocol):
    """Interface for a fitted binary classifier."""

    def with_log_odds(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a non-null column ``name`` with the log-odds of outcome 1."""

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""


def with_probability(
    df: DataFrame, model: Classifier, name: str = "probability"
) -> DataFrame:
    """Add a column with the predicted probability of outcome 1."""
    return with_columns(model.with_log_odds(df, name), **{name: sigmoid(name)})


def assign_split_and_folds(
    df: DataFrame,
    key: str = "snapshot_id",
    test_fraction: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``class_rows``, ``split`` and ``fold`` columns, stratified by outcome.

    Proportions are exact to within one row per class. Rows are ranked by a seeded hash of their
    key, so the assignment does not depend on row order or partitioning.
    """
    ranked_df = with_columns(
        with_random_row_numbers(df, ["outcome"], key, seed),
        _place=f"position - 1 - bigint(rint(group_rows * {double(test_fraction)}))",
    )
    return project(
        ranked_df,
        *df.columns,
        class_rows="group_rows",
        split="IF(_place < 0, 'test', 'train')",
        fold=f"IF(_place < 0, NULL, int(_place % {n_folds}))",
    )


def split_by_market(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``class_markets``, ``split`` and ``fold`` columns, assigned at the market level.

    All snapshots of a market share its outcome, so holding out whole markets prevents label
    leakage. Proportions are exact to within one market per class.
    """
    outcomes_df = df.select("market_id", "outcome").distinct()
    markets_df = assign_split_and_folds(outcomes_df, "market_id", seed=seed)
    splits_df = markets_df.selectExpr(
        "market_id", "class_rows AS class_markets", "split", "fold"
    )
    joined_df = join_lookup(df, materialize(splits_df), ["market_id"])
    return joined_df.select(*df.columns, "class_markets", "split", "fold")


def class_counts(df: DataFrame) -> Counter:
    """Return the row count for each outcome."""
    return Counter(dict(summarise(df, ["outcome"], n="count(*)").collect()))


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, market count and fraction of all rows for each outcome."""
    counts_df = summarise(
        df, ["outcome"], n_rows="count(*)", n_markets="count(DISTINCT market_id)"
    )
    totals_df = summarise(
        counts_df, [], total="sum(n_rows)", outcomes="collect_list(struct(*))"
    )
    exploded_df = totals_df.selectExpr("inline(outcomes)", "total")
    return with_columns(exploded_df, share="n_rows / total").drop("total")
