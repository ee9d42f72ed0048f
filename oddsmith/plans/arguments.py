"""Helpers for handling arguments shared by several queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame


def parse_date(value: date | str) -> date:
    """Parse a yyyy-MM-dd string into a date. Dates are returned unchanged."""
    return value if isinstance(value, date) else date.fromisoformat(value)


def parse_run_dates(run_date: date | str | None) -> list[date] | None:
    """Return the run date as a single-element list, or None to process all dates."""
    return None if run_date is None else [parse_date(run_date)]


def filter_by_value(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter to rows where ``column`` equals ``value``, or return all rows if ``value`` is None."""
    return df if value is None else df.filter(df[column] == value)
