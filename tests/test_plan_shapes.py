"""Check physical query plans for scalability regressions."""

import re

import pytest

from oddsmith.features.assembly import filter_history_by_markets
from oddsmith.plans import evaluation, features, store, text
from oddsmith.plans.directory import get_all_queries
from oddsmith.sources.tables import Tables

READ_ONLY_QUERIES = [
    name
    for name, query in get_all_queries().items()
    if query.__module__ in (evaluation.__name__, features.__name__, text.__name__)
]
UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|Exchange SinglePartition|BatchEvalPython"
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_single_partition_or_row_wise_python_udf(spark, small_dir, name):
    assert not re.findall(
        UNSCALABLE_OPERATORS_PATTERN,
        get_executed_plan(get_all_queries()[name](spark, small_dir)),
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(features.price_range_and_crossover(spark, small_dir))
    assert "row_number(), 1, Partial" in plan
    assert "row_number(), 60, Partial" in plan


@pytest.mark.parametrize(
    "query", [features.compute_all_features, features.point_in_time_features]
)
def test_features_scan_prices_once_without_python_udfs(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[market_id#\d+,ts#\d+,price#", plan)) == 1
    assert "Python" not in plan


def test_post_keywords_shuffles_texts_once_and_never_shuffles_tokens(spark, small_dir):
    assert (
        get_executed_plan(text.post_keywords(spark, small_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(
        store.latest_feature_snapshots(spark, small_dir, market_id="42")
    )
    assert "EqualTo(market_id,42)" in plan
    assert "created_at" not in plan


def test_market_and_date_range_filters_are_pushed_down(spark, small_dir):
    date_range = {"first_day": "2024-03-01", "last_day": "2024-03-31"}
    candles_df = features.price_candles(
        spark, small_dir, market_id="77001", **date_range
    )
    scan = candles_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    pushed_filters = scan.metadata().apply("PushedFilters")
    for expected_filter in (
        "EqualTo(market_id,77001)",
        "GreaterThanOrEqual(ts",
        "LessThanOrEqual(ts",
    ):
        assert expected_filter in pushed_filters
    march_filter = "market_id = '77001' AND candle_start >= '2024-03-01 00:00:00Z'"
    march_filter += " AND candle_start < '2024-04-01 00:00:00Z'"
    assert (
        0
        < candles_df.count()
        == features.price_candles(spark, small_dir).filter(march_filter).count()
    )


def test_sentiment_scoring_uses_one_scan_and_no_shuffle(spark, small_dir):
    plan = get_executed_plan(text.lexicon_sentiment(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_point_in_time_features_scan_sentiment_once_with_bounded_shuffles(
    spark, small_dir
):
    plan = get_executed_plan(features.point_in_time_features(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*vader_compound", plan)) == 1
    assert plan.count("Exchange hashpartitioning") <= 25


@pytest.mark.usefixtures("as_if_large")
def test_history_can_be_filtered_by_large_market_list(spark, small_dir):
    tables = Tables(spark, small_dir)
    market_prices_df = tables["price_history"].filter("market_id = '77001'")
    assert (
        filter_history_by_markets(tables, market_prices_df)["price_history"].count()
        == market_prices_df.count()
    )
