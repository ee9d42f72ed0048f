"""Test the indexed store in Spark's catalog and ad-hoc SQL that uses the library's functions."""

import re

import pytest
from pyspark.errors import AnalysisException, ParseException

from oddsmith.features.activity import aggregate_daily_activity
from oddsmith.features.prices import price_features
from oddsmith.plans import evaluation, store
from oddsmith.sources.indexed import INDEXED_TABLES, BucketLayout, IndexedStore
from oddsmith.sources.tables import Tables
from oddsmith.sql.surface import SqlQueryRunner
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    day,
    collect_single_row,
    collect_dicts,
    settings,
    write_tables,
)


def points(market_ids, days):
    return [
        {"market_id": m, "token_id": m, "ts": at(d), "price": 0.5}
        for m in market_ids
        for d in days
    ]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    market_ids = [f"it's {n}" for n in range(16)]
    days = range(0, 84, 3)
    input_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("given"),
        markets=[{"market_id": market_id, "question": "q"} for market_id in market_ids],
        price_history=points(market_ids, days),
        sentiment_scores=points(market_ids, days),
    )
    indexed_store = IndexedStore(
        spark, str(tmp_path_factory.mktemp("an index")), "arranged"
    )
    indexed_store.load(Tables(spark, input_dir))
    return indexed_store


def count_rows_and_files_read(spark, df):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return len(rows), scan.metrics().apply("numFiles").value()


def test_market_and_day_filters_prune_files(spark, indexed):
    market_filter = {"market_id": "it's 3"}
    day_filter = {"day": day(30)}
    filters = [{}, market_filter, day_filter, market_filter | day_filter]
    row_counts, file_counts = zip(
        *(
            count_rows_and_files_read(spark, indexed.read("price_history", **kwargs))
            for kwargs in filters
        )
    )
    assert row_counts == (16 * 28, 28, 16, 1)
    assert (
        max(file_counts[1:3]) <= file_counts[0] / 3
        and file_counts[3] <= indexed.arrangement.buckets
    )
    assert not aggregate_daily_activity(indexed, "unknown").collect()


def test_bucketed_join_and_aggregation_by_market_and_day_avoid_shuffle(
    spark, indexed, as_if_large
):
    joined_df = spark.sql("""SELECT market_id, day, count(*) FROM arranged.price_history
        JOIN arranged.sentiment_scores USING (market_id, day) GROUP BY 1, 2""")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(joined_df.collect()) == 16 * 28


def test_single_market_is_distributed_across_buckets(indexed):
    file_names = (
        indexed.read("price_history", "it's 3")
        .selectExpr("input_file_name()")
        .collect()
    )
    assert {re.search(r"_(\d{5})\.c000", name)[1] for (name,) in file_names} == {
        "00000",
        "00001",
    }


def test_loads_are_incremental_and_persist_across_catalogs(spark, tmp_path):
    dirty_rows = [
        *points("a", [0, 0, 100]),
        {"market_id": None, "ts": None, "price": float("nan")},
    ]
    input_dir = write_tables(
        spark, tmp_path / "in", price_history=dirty_rows, markets=[{"market_id": "a"}]
    )
    source_tables = Tables(spark, input_dir)
    store_dir = str(tmp_path / "out")
    original_store = IndexedStore(
        spark, store_dir, arrangement=BucketLayout(period_days=7)
    )
    assert original_store.load(source_tables)["price_history"] == 3
    assert not any(IndexedStore(spark, store_dir).load(source_tables).values())
    append_table_file(spark, input_dir, "price_history", points("a", [100]))
    assert sum(original_store.load(source_tables).values()) == 1

    reopened_store = IndexedStore(spark, store_dir, "another_catalog")
    assert reopened_store.arrangement.period_days == 7
    for name in INDEXED_TABLES:
        for indexed_store in (original_store, reopened_store):
            stored_df = spark.table(indexed_store.table_name(name)).select(
                source_tables[name].columns
            )
            assert_same_rows(
                collect_dicts(stored_df), collect_dicts(source_tables[name])
            )
    original_store.load(Tables(spark, write_tables(spark, tmp_path / "empty")))
    assert original_store.read("price_history").isEmpty()


@pytest.fixture(scope="module")
def surface(spark, awkward_dir):
    return SqlQueryRunner(
        spark, {name: Tables(spark, awkward_dir)[name] for name in INDEXED_TABLES}
    )


@pytest.mark.parametrize("last_day", [day(20), day(400)])
def test_sql_price_features_match_dataframe_api(spark, awkward_dir, surface, last_day):
    actual_df = surface.query("SELECT * FROM price_features(:day)", {"day": last_day})
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|Python|ExistingRDD", plan
    )
    assert "row_number(), 60, Partial" in plan
    expected_df = price_features(
        Tables(spark, awkward_dir).during("price_history", None, last_day)
    )
    assert_same_rows(collect_dicts(actual_df), collect_dicts(expected_df))


def test_sql_bins_and_brier_scores_match_reports(spark, awkward_dir, surface):
    binned_df = surface.query(
        """SELECT model_name, bin, bin_center(bin) AS bin_center, n_samples, actual_frequency
        FROM bin_records(DATE '9999-12-31')"""
    )
    diagram_df = evaluation.reliability_diagram(spark, awkward_dir).filter(
        "n_samples > 0"
    )
    assert_same_rows(
        collect_dicts(binned_df), collect_dicts(diagram_df.select(binned_df.columns))
    )
    skill_scores_df = surface.query(
        """WITH errors AS (
            SELECT *, brier(predicted_probability, actual_outcome) AS e FROM predictions),
        means AS (SELECT model_name, avg(e) AS brier_score, avg(actual_outcome) AS rate
                  FROM errors WHERE e IS NOT NULL GROUP BY 1)
        SELECT model_name, brier_score, brier_skill(brier_score, rate) AS skill_score FROM means;"""
    )
    summary_df = evaluation.brier_summary(spark, awkward_dir)
    assert_same_rows(
        collect_dicts(skill_scores_df),
        collect_dicts(summary_df.select(skill_scores_df.columns)),
    )
    edge_cases_sql = "SELECT probability_bin(p), probability_bin(p, 4) FROM VALUES 0.3D, 1D, 7D AS t (p)"
    assert list(map(tuple, surface.query(edge_cases_sql).collect())) == [
        (2, 1),
        (9, 3),
        (None, None),
    ]


def test_caller_views_and_functions_are_unchanged(spark, awkward_dir):
    spark.range(1).createTempView("markets")
    try:
        tables_before = spark.catalog.listTables()
        result_df = store.sql_market_screen(spark, awkward_dir, model="x' OR '1' = '1")
        assert (
            result_df.isEmpty()
            and result_df.sparkSession is spark is type(spark).active()
        )
        assert spark.catalog.listTables() == tables_before
        assert collect_single_row(spark.table("markets")) == {"id": 0}
        with pytest.raises(AnalysisException):
            spark.sql("SELECT brier(0.5, 1)")
    finally:
        spark.catalog.dropTempView("markets")


def test_query_preserves_sort_order_and_is_read_only(surface):
    ids = surface.query("SELECT market_id FROM markets ORDER BY 1 DESC").collect()
    assert len(ids) > 2 and ids == sorted(ids, reverse=True)
    with pytest.raises(ParseException):
        surface.query("DROP TABLE arranged.markets")


def test_bucket_count_scales_with_largest_history_table(spark):
    assert BucketLayout.sized_for(spark.range(10)) == BucketLayout()
    assert (
        BucketLayout.sized_for(spark.range(10), spark.range(50_000_000)).buckets == 20
    )
