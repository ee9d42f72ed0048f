"""Test that a small merge into a large table shuffles only the affected rows."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from oddsmith.features import price_tails
from oddsmith.features.assembly import HISTORY_TABLES, filter_history_by_markets
from oddsmith.features.snapshots import build_training_dataset
from oddsmith.jobs.updating import settle_predictions
from oddsmith.operators import key_filter
from oddsmith.operators.frames import create_local_df
from oddsmith.operators.key_filter import KeyBloomFilter
from oddsmith.sources import stored_table
from oddsmith.sources.stored_table import replace_keys
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from tests.support import at, day, collect_dicts, table, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")

MERGE_KEYS = ["ts", "token_id"]


def make_price_row(token_id, days=0, price=0.5):
    return {"market_id": "m", "token_id": token_id, "ts": at(days), "price": price}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.fixture
def shuffled(monkeypatch):
    """Record the row count of each write to a store table, or 0 if its plan has no shuffle."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if "/store/" in path:
            counts.append(writer._df.count() if count_shuffles(writer._df) else 0)
        return original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts


@pytest.fixture
def prices(spark, tmp_path):
    price_rows = [make_price_row(str(n), days) for n in range(100) for days in (0, 40)]
    edge_cases = [
        make_price_row("7"),
        make_price_row(None),
        make_price_row("7") | {"ts": None},
    ]
    seed_df = table(spark, "price_history", price_rows + edge_cases)
    return Workspace(spark, tmp_path).seeded_store("price_history", seed_df)


@pytest.mark.parametrize(
    "max_blocks, most_possible", [(key_filter.MAX_BLOCKS, 1100), (2, 10_001)]
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, max_blocks, most_possible
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = spark.range(10_001).selectExpr("nullif(id, 10000) AS id")
    bloom_filter = KeyBloomFilter(df.filter("nvl(id, 0) % 10 = 0"), ["id"])
    candidate_ids, excluded_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.possible, bloom_filter.impossible)
    )
    assert {None, *range(0, 10_000, 10)} <= {*candidate_ids} and len(
        candidate_ids
    ) <= most_possible
    assert (
        len(candidate_ids + excluded_ids)
        == len({*candidate_ids, *excluded_ids})
        == 10_001
    )


def test_bloom_filter_keeps_all_rows_on_key_type_mismatch(spark):
    bloom_filter = KeyBloomFilter(spark.range(3), ["id"])
    df = create_local_df(spark, [(1,), (5,)], "id int")
    assert (bloom_filter.possible(df).count(), bloom_filter.impossible(df).count()) == (
        2,
        0,
    )


def test_upsert_shuffles_only_rows_with_source_keys(
    spark, monkeypatch, prices, shuffled
):
    monkeypatch.setattr(stored_table, "sorting_waves", lambda _: 2)
    source_rows = [
        make_price_row("7", price=0.1),
        make_price_row(None, price=0.2),
        make_price_row("new", 40, 0.3),
    ]
    prices.upsert(table(spark, "price_history", source_rows), MERGE_KEYS)
    assert sorted(
        prices.read_actions().groupBy("price", "action").count().collect()
    ) == [
        (0.1, "updated", 2),
        (0.2, "updated", 1),
        (0.3, "inserted", 1),
        (0.5, "kept", 200),
    ]
    assert sum(shuffled) == 4


def test_merge_removes_replaced_rows_and_copies_the_rest_without_shuffle(
    spark, prices, shuffled
):
    source_df = table(spark, "price_history", [make_price_row("7", 80, 0.1)])
    keys = ["token_id"]
    prices.merge(source_df, keys, partial(replace_keys, keys=keys), keeps_others=True)
    assert [
        row["ts"] for row in collect_dicts(prices.read().filter("token_id = '7'"))
    ] == [at(80)]
    assert (prices.read().count(), sum(shuffled)) == (200, 1)


def test_partition_is_compacted_after_max_copying_merges(
    spark, monkeypatch, prices, shuffled
):
    monkeypatch.setattr(stored_table, "MAX_COPYING_MERGES", 2)
    for token_id in "abcd":
        prices.upsert(
            table(spark, "price_history", [make_price_row(token_id)]), MERGE_KEYS
        )
    assert [count for count in shuffled if count] == [1, 1, 105, 1]
    assert prices.read().count() == 207


@pytest.mark.parametrize("days_apart, n_shuffled", [(1, 0), (28, 40)])
def test_seeding_shuffles_only_files_that_span_many_partitions(
    spark, tmp_path, shuffled, days_apart, n_shuffled
):
    trades = [{"trade_id": str(n), "ts": at(n * days_apart)} for n in range(40)]
    seed_df = Tables(spark, write_tables(spark, tmp_path / "in", trades=trades))[
        "trades"
    ]
    stored_df = Workspace(spark, tmp_path).seeded_store("trades", seed_df).read()
    assert sorted(stored_df.collect()) == sorted(seed_df.collect()) and shuffled == [
        n_shuffled
    ]


def test_settlement_shuffles_only_predictions_for_resolved_markets(
    spark, tmp_path, shuffled
):
    base_prediction = {"predicted_probability": 0.5, "prediction_date": day()}
    predictions = [
        base_prediction | {"prediction_id": n, "market_id": str(n % 50)}
        for n in range(100)
    ]
    predictions_df = table(spark, "predictions", predictions)
    workspace = Workspace(spark, tmp_path)
    settle_predictions(predictions_df, table(spark, "markets", []), workspace)
    shuffled.clear()
    resolved_markets = [
        {"market_id": "7", "resolved": True, "resolution_outcome": "Yes"}
    ]
    settled_table = settle_predictions(
        predictions_df.limit(0), table(spark, "markets", resolved_markets), workspace
    )
    counts_df = (
        settled_table.read_actions()
        .groupBy("action", "actual_outcome", "brier_score")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("kept", None, None, 98),
        ("updated", 1, 0.25, 2),
    ]
    assert sum(shuffled) == 2


def test_history_is_filtered_without_shuffle(spark):
    df = spark.range(1000).selectExpr("string(id) AS market_id")
    history = filter_history_by_markets(
        dict.fromkeys(HISTORY_TABLES, df), df.filter("market_id LIKE '7_'")
    )
    assert count_shuffles(history["trades"]) == 0
    assert {row.market_id for row in history["trades"].collect()} == set(
        map(str, range(70, 80))
    )


def test_snapshots_are_parsed_before_label_join_shuffle(spark):
    base_snapshot = {"snapshot_date": day(), "features": '{"current_price": 0.25}'}
    snapshots = [
        base_snapshot | {"snapshot_id": n, "market_id": str(n)} for n in range(3)
    ]
    resolved_markets = [
        {"market_id": "1", "resolved": True, "resolution_outcome": "No"}
    ]
    markets_df = table(spark, "markets", resolved_markets)
    training_df = build_training_dataset(
        table(spark, "feature_store", snapshots), markets_df
    )
    assert (
        "features#"
        not in get_executed_plan(training_df).split("Exchange hashpartitioning", 1)[0]
    )
    assert training_df.select("snapshot_id", "outcome", "current_price").collect() == [
        (1, 0, 0.25)
    ]


def test_series_too_short_to_chunk_are_shuffled_once(spark):
    prices_df = table(
        spark, "price_history", [make_price_row("t", days) for days in range(3)]
    )
    cutoffs_df = create_local_df(spark, [("m", day(1))], "market_id string, day date")
    tails_df = price_tails.compute_running_tails(
        price_tails.chunk_price_series(prices_df, cutoffs_df)
    )
    assert count_shuffles(tails_df) == 1
    assert [
        row.recent_prices for row in tails_df.filter("day IS NOT NULL").collect()
    ] == [[0.5, 0.5]]
