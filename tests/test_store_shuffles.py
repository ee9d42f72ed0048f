"""Test that writes to the store minimise the number and size of shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from oddsmith.plans import store
from oddsmith.sources.workspace import Workspace
from tests.support import at, collect_by_key, day, table, write_tables


@pytest.fixture
def writes(monkeypatch):
    """Record the output path and physical plan of every Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        recorded_writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        return original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_writes


def count_shuffles_per_write(writes, path_fragment):
    return [
        len(re.findall(r"\bExchange ", plan))
        for path, plan in writes
        if path_fragment in path
    ]


def make_price_row(days, price, fetched=0):
    ids = {"market_id": "m", "token_id": "t"}
    return ids | {"ts": at(days), "price": price, "fetched_at": at(fetched)}


@pytest.fixture
def folder(spark, tmp_path):
    base_snapshot = {"market_id": "m", "snapshot_date": day(), "features": "{}"}
    return write_tables(
        spark,
        tmp_path / "in",
        markets=[{"market_id": "m", "question": "q"}],
        price_history=[
            make_price_row(0, 0.2),
            make_price_row(0, 0.2),
            make_price_row(0, 0.1, fetched=1),
            make_price_row(40, 0.3),
        ],
        feature_store=[
            base_snapshot | {"snapshot_id": snapshot_id} for snapshot_id in (1, 2)
        ],
    )


def test_backfill_does_not_shuffle_generated_json(spark, folder, tmp_path, writes):
    for _ in range(2):
        rows_by_date = collect_by_key(
            store.backfill_feature_store(spark, folder, tmp_path), "snapshot_date"
        )
        actual = {
            date: (row["action"], row["current_price"])
            for date, row in rows_by_date.items()
        }
        assert actual == {day(): ("updated", 0.1), day(40): ("inserted", 0.3)}
    plan = [plan for path, plan in writes if "store/feature_store" in path][-1]
    assert not re.search(
        "to_json|StructsToJson|features#", plan.split("InMemoryTableScan")[1]
    )
    assert "Exchange" not in plan.split("Window", 1)[0]


@pytest.mark.usefixtures("as_if_large")
def test_upsert_matches_null_keys_and_updates_all_existing_duplicates(spark, tmp_path):
    null_ts_row = {"token_id": "t", "price": 0.4}
    seed_df = table(
        spark,
        "price_history",
        [
            make_price_row(0, 0.1),
            make_price_row(0, 0.2),
            make_price_row(1, 0.3),
            null_ts_row,
        ],
    )
    prices = Workspace(spark, tmp_path).seeded_store("price_history", seed_df)
    source_rows = [
        make_price_row(0, 0.5),
        null_ts_row | {"price": 0.6},
        make_price_row(2, 0.7),
        make_price_row(2, 0.8),
    ]
    prices.upsert(table(spark, "price_history", source_rows), ["ts", "token_id"])
    assert sorted(prices.read_actions().select("price", "action").collect()) == [
        (0.3, "kept"),
        *((price, "updated") for price in (0.5, 0.5, 0.6)),
        *((price, "inserted") for price in (0.7, 0.8)),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_repeated_upserts_shuffle_once_each(spark, tmp_path, writes):
    prices = Workspace(spark, tmp_path).store("price_history")
    for price in (0.1, 0.2):
        prices.upsert(
            table(spark, "price_history", [make_price_row(0, price)]),
            ["ts", "token_id"],
        )
    assert count_shuffles_per_write(writes, "store/price_history") == [1, 1]
    assert [row.price for row in prices.read().collect()] == [0.2]


def test_load_writes_prices_with_one_shuffle(spark, folder, tmp_path, writes):
    report = collect_by_key(
        store.load_store_tables(spark, folder, tmp_path), "table_name"
    )["price_history"]
    assert (report["superseded_rows"], report["stored_rows"]) == (2, 2)
    rejected_df = Workspace(spark, tmp_path).read_report("rejected_price_history")
    assert rejected_df.select("price", "reason", "copies").collect() == [
        (0.2, "superseded", 2)
    ]
    assert count_shuffles_per_write(writes, "store/price_history") == [1]


@pytest.mark.usefixtures("as_if_large")
def test_input_prices_are_deduplicated_and_written_with_one_shuffle(
    spark, folder, writes
):
    merged_df = store.upsert_price_history(spark, folder)
    assert sorted(merged_df.select("price", "action").collect()) == [
        (0.1, "kept"),
        (0.3, "kept"),
    ]
    assert count_shuffles_per_write(writes, "store/price_history")[0] == 1
