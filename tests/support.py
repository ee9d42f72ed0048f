"""Helpers for building small test inputs and comparing results."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.operators.frames import create_local_df
from oddsmith.plans.directory import get_all_queries
from oddsmith.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
START = datetime(2024, 1, 1, tzinfo=UTC)


def at(days=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return START + timedelta(days=days, **timedelta_kwargs)


def day(days=0):
    return at(days).date()


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def collect_dicts(df):
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect the rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_dicts(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_single_row(df):
    (row,) = collect_dicts(df)
    return row


def table(spark, name, rows):
    """Create a DataFrame from dicts using an input table's schema; missing columns are null."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def write_tables(spark, folder, **rows_by_table):
    """Write every input table to ``folder``; tables are empty unless rows are provided."""
    for name in TABLE_SCHEMAS:
        append_table_file(spark, folder, name, rows_by_table.get(name, []))
    return str(folder)


def append_table_file(spark, folder, name, rows):
    """Append the rows to a table as a new Parquet file."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.iterdir()))
    pq.write_table(table(spark, name, rows).toArrow(), path / f"{file_index}.parquet")


def read_table(folder, name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb(folder, statement):
    """Run a DuckDB query over the tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def get_sql_statements():
    """Return the reference DuckDB SQL by query name, skipping queries that have none."""
    statements = {}
    for name, query in get_all_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


def pairwise_auc(outcomes, probabilities):
    """Compute the ROC AUC by comparing every positive with every negative."""
    y = np.asarray(outcomes)
    p = np.asarray(probabilities)
    return (np.sign(p[y == 1, None] - p[None, y == 0]).mean() + 1) / 2


def reference_logistic_probabilities(
    train_pdf, test_pdf, c=1.0, features=FEATURE_NAMES, scaled_by=None
):
    """Fit a class-balanced, L2-regularised logistic model on ``train_pdf``; score ``test_pdf``."""
    scaling_pdf = (train_pdf if scaled_by is None else scaled_by)[
        list(features)
    ].astype(float)
    medians = scaling_pdf.median().fillna(0)
    imputed_pdf = scaling_pdf.fillna(medians)
    std = imputed_pdf.std(ddof=0).where(imputed_pdf.nunique() > 1, np.inf)

    def build_design_matrix(pdf):
        scaled = (
            pdf[list(features)].astype(float).fillna(medians) - imputed_pdf.mean()
        ) / std
        return np.column_stack([scaled, np.ones(len(pdf))])

    def predict_proba(x):
        return (1 + np.tanh(x @ coefficients / 2)) / 2

    x = build_design_matrix(train_pdf)
    y = train_pdf.outcome.to_numpy()
    weights = c * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * len(features) + [0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(15):
        p = predict_proba(x)
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + penalty @ coefficients
        )
    return predict_proba(build_design_matrix(test_pdf))


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=2e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(expected[0])
    float_columns = {
        name for row in actual for name in columns if isinstance(row[name], float)
    }

    def sort_key(row):
        exact_values = [str(row[name]) for name in columns if name not in float_columns]
        float_values = [row[name] for name in columns if name in float_columns]
        rounded_values = [
            "" if value is None else f"{value + 1e-7:.5f}" for value in float_values
        ]
        return exact_values, rounded_values, str(float_values)

    actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
