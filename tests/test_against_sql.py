"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from oddsmith.plans.directory import get_all_queries
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb,
    get_sql_statements,
)

SQL_STATEMENTS = get_sql_statements()
SIZE_DEPENDENT_QUERIES = [
    "brier_by_model_and_category",
    "ingest_order_books",
    "load_store_tables",
    "load_training_dataset",
    "market_price_accuracy",
    "market_prediction_history",
    "merge_interest_batches",
    "point_in_time_features",
    "settle_predictions",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, any_dir, name):
    expected = run_duckdb(any_dir, SQL_STATEMENTS[name])
    assert expected
    assert_same_rows(collect_dicts(get_all_queries()[name](spark, any_dir)), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, name):
    actual = collect_dicts(get_all_queries()[name](spark, awkward_dir))
    assert_same_rows(actual, run_duckdb(awkward_dir, SQL_STATEMENTS[name]))
