"""Data-quality reports. Duplicates are pre-aggregated before the shuffle to avoid data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import finite_or_null, nan_to_null
from oddsmith.operators.frames import with_columns, project, summarise, union_all

PRICE_DEDUP_KEY = ("market_id", "token_id", "ts", "price")


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_columns(
        df, **{name: nan_to_null(name) for name in _get_float_columns(df)}
    )


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since JSON and most databases support neither."""
    return with_columns(
        df, **{name: finite_or_null(name) for name in _get_float_columns(df)}
    )


def with_validation_result(report: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``is_valid`` and ``errors``; ``rules`` maps a failure condition to its message."""
    error_exprs = ", ".join(
        f"IF({condition}, {message}, NULL)" for condition, message in rules.items()
    )
    return with_columns(
        report,
        is_valid=f"NOT ({' OR '.join(rules)})",
        errors=f"array_compact(array({error_exprs}))",
    )


def _profile_rows(
    df: DataFrame, group_cols: Sequence[str], **conditions: str
) -> DataFrame:
    """Count total rows, rows matching each condition, and exact duplicates per group."""
    row_counts = summarise(replace_nan_with_null(df), df.columns, copies="count(*)")
    return summarise(
        row_counts,
        group_cols,
        total_rows="sum(copies)",
        **{
            name: f"sum(IF({condition}, copies, 0))"
            for name, condition in conditions.items()
        },
        duplicates="sum(copies - 1)",
    )


def validate_prices(
    prices: DataFrame, group_cols: Sequence[str] = ("market_id",)
) -> DataFrame:
    """Validate raw prices. Only prices outside [0, 1] and null timestamps make a group invalid."""
    report = _profile_rows(
        prices.select(*PRICE_DEDUP_KEY),
        group_cols,
        null_timestamps="ts IS NULL",
        null_prices="price IS NULL",
        out_of_range="price NOT BETWEEN 0 AND 1",
    )
    return with_validation_result(
        report,
        {
            "out_of_range > 0": "concat(out_of_range, ' price(s) are not between 0 and 1')",
            "null_timestamps > 0": "concat(null_timestamps, ' point(s) have no time')",
        },
    )


def validate_sentiment(
    scores: DataFrame, group_cols: Sequence[str] = ("source",)
) -> DataFrame:
    """Validate sentiment scores. Only scores outside [-1, 1] make a group invalid."""
    report = _profile_rows(
        scores,
        group_cols,
        null_scores="vader_compound IS NULL",
        out_of_range="vader_compound NOT BETWEEN -1 AND 1",
    )
    return with_validation_result(
        report,
        {
            "out_of_range > 0": "concat(out_of_range, ' score(s) are not between -1 and 1')"
        },
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null or NaN values in every column, scanning each table once."""

    def count_nulls(table_name: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        totals = summarise(
            replace_nan_with_null(df),
            [],
            total_rows="count(*)",
            missing=f"map({map_entries})",
        )
        exploded = totals.selectExpr(
            "total_rows", "explode(missing) AS (column_name, null_count)"
        )
        return exploded.selectExpr(
            f"'{table_name}' AS table_name", "column_name", "total_rows", "null_count"
        )

    return union_all(count_nulls(name, df) for name, df in tables.items())


def duplicate_rows(
    df: DataFrame, key_cols: Sequence[str] = PRICE_DEDUP_KEY
) -> DataFrame:
    """Return each duplicated key with its row count and its first and last fetch times."""
    return summarise(
        replace_nan_with_null(df),
        key_cols,
        copies="count(*)",
        first_fetched_at="min(fetched_at)",
        last_fetched_at="max(fetched_at)",
    ).filter("copies > 1")


def orphan_market_ids(tables: Mapping[str, DataFrame], markets: DataFrame) -> DataFrame:
    """Return each table's market IDs that are missing from ``markets``, with their row counts."""
    references = union_all(
        project(df, "market_id", table_name=f"'{name}'") for name, df in tables.items()
    )
    reference_counts = summarise(
        references.filter("market_id IS NOT NULL"),
        ["table_name", "market_id"],
        n_rows="count(*)",
    )
    orphans = reference_counts.join(
        markets.select("market_id"), "market_id", "left_anti"
    )
    return orphans.select("table_name", "market_id", "n_rows")
