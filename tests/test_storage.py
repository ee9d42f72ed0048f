"""Test the data lake, stored tables, versioned outputs, SQL reads and the database."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from oddsmith.operators.frames import with_columns, keep_latest, create_local_df
from oddsmith.runtime import CheckpointedTable, materialize, get_shared_dir
from oddsmith.sources.batch_log import SEGMENTS_PER_TIER, BatchLog
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import (
    DAY_BUCKETS_SETTING,
    PARTITION_DAYS_SETTING,
    Workspace,
)
from tests.support import (
    at,
    collect_by_key,
    day,
    collect_single_row,
    collect_dicts,
    settings,
    table,
)

SCHEMA = "id int, due date, note string, author string"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path)


@pytest.fixture
def notes(spark, workspace):
    notes_table = workspace.table("notes", SCHEMA, dated_by="due")
    rows = [(1, day(), "old", "a"), (2, day(), "old", None), (3, day(200), "far", "c")]
    notes_table.replace(create_local_df(spark, rows, SCHEMA))
    return notes_table


def collect_values_by_id(df):
    return {
        key: tuple(row.values())[2:] for key, row in collect_by_key(df, "id").items()
    }


def test_upsert_overwrites_with_null_but_preserves_omitted_columns(spark, notes):
    source_rows = [(1, day(), None), (4, day(), "new")]
    notes.upsert(
        create_local_df(spark, source_rows, "id int, due date, note string"),
        ["id", "due"],
    )
    assert collect_values_by_id(notes.read_actions()) == {
        1: (None, "a", "updated"),
        2: ("old", None, "kept"),
        3: ("far", "c", "kept"),
        4: ("new", None, "inserted"),
    }


def test_insert_only_columns_preserve_existing_nulls(spark, notes):
    source_df = create_local_df(
        spark, [(2, day(), "x", "late"), (4, day(), "x", "new")], SCHEMA
    )
    notes.upsert(source_df, ["id", "due"], insert_only=["author"])
    assert collect_values_by_id(notes.read().filter("note = 'x'")) == {
        2: ("x", None),
        4: ("x", "new"),
    }


def test_upsert_rewrites_only_affected_partitions(spark, notes):
    dirs_before = set(notes.live_folders())
    notes.upsert(create_local_df(spark, [], SCHEMA), ["id", "due"])
    assert set(notes.live_folders()) == dirs_before
    notes.upsert(create_local_df(spark, [(1, day(), "x", "a")], SCHEMA), ["id", "due"])
    assert len(dirs_before & set(notes.live_folders())) == 1


def test_upsert_moves_row_to_new_partition_when_date_changes(spark, notes):
    notes.upsert(create_local_df(spark, [(3, day(100), "moved", "c")], SCHEMA), ["id"])
    assert collect_values_by_id(notes.read_actions())[3] == ("moved", "c", "updated")
    assert len(notes.live_folders()) == 2


def test_late_price_rewrites_only_its_day_and_bucket(spark, workspace):
    price_rows = [
        {"token_id": str(n), "ts": at(d), "price": 0.5}
        for n in range(30)
        for d in (0, 1)
    ]
    with settings(spark, {DAY_BUCKETS_SETTING: "4", PARTITION_DAYS_SETTING: "1"}):
        prices = workspace.seeded_store(
            "price_history", table(spark, "price_history", price_rows)
        )
    dirs_before = set(prices.live_folders())
    late_df = table(
        spark, "price_history", [{"token_id": "7", "ts": at(hours=3), "price": 0.1}]
    )
    prices.upsert(late_df, ["ts", "token_id"])
    assert (len(dirs_before), len(dirs_before - set(prices.live_folders()))) == (8, 1)
    assert prices.read().count() == 61


def test_live_folders_contain_only_current_rows_after_each_upsert(spark, workspace):
    def make_prices_df(days, price):
        rows = [{"token_id": "7", "ts": at(d), "price": price} for d in days]
        return table(spark, "price_history", rows)

    prices = workspace.seeded_store("price_history", make_prices_df(range(100), 0.5))
    for days, price in ((range(60, 110), 0.6), ([70], 0.7)):
        prices.upsert(make_prices_df(days, price), ["ts", "token_id"])
        assert spark.read.parquet(*prices.live_folders()).count() == 110
    action_counts = prices.read_actions().groupBy("price", "action").count().collect()
    assert sorted(action_counts) == [
        (0.5, "kept", 60),
        (0.6, "kept", 49),
        (0.7, "updated", 1),
    ]


@pytest.mark.parametrize("width, days_per_partition", [("4", 28), ("8000", 1)])
def test_single_day_read_prunes_other_partitions(
    spark, workspace, width, days_per_partition
):
    price_rows = [
        {"token_id": "7", "ts": at(d, hours=23)} for d in (*range(60), -19724, -19723)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": width}):
        workspace.store("price_history").create()
    workspace.seeded_store("price_history", table(spark, "price_history", price_rows))
    for day_offset in (30, -19724):
        df = Tables(spark, workspace.root).during(
            "price_history", day(day_offset), day(day_offset)
        )
        assert collect_single_row(df)["ts"] == at(day_offset, hours=23)
        assert spark.read.parquet(*df.inputFiles()).count() <= days_per_partition


def test_batch_log_appends_idempotently_and_compacts_old_segments(spark, tmp_path):
    def get_latest_records(df):
        return keep_latest(df, ["id"], ["due"])

    log = BatchLog(spark, str(tmp_path), SCHEMA, get_latest_records)
    segment_counts = []
    for batch_id in [0, 0, *range(1, SEGMENTS_PER_TIER + 1), 3]:
        rows = [
            (0, day(batch_id), "hot", str(len(segment_counts))),
            (batch_id + 1, day(), "own", "a"),
        ]
        log.append(create_local_df(spark, rows, SCHEMA), batch_id, last=batch_id)
        segment_counts.append(len(log.live_folders()))
    assert segment_counts == [1, *range(1, SEGMENTS_PER_TIER), 1, 2, 2]
    assert spark.read.parquet(log.live_folders()[-1]).count() == 2
    assert len(collect_values_by_id(log.read())) == 10 and collect_values_by_id(
        log.read()
    )[0] == ("hot", "9")
    assert log.facts() == {"last": SEGMENTS_PER_TIER}


def test_checkpointed_table_retains_only_current_version(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with CheckpointedTable(spark.range(3)) as checkpointed:
        first_dir = get_data_dir(checkpointed.rows)
        checkpointed.replace(checkpointed.rows.selectExpr("id + 1 AS id"))
        assert sorted(row.id for row in checkpointed.rows.collect()) == [1, 2, 3]
        assert (
            second_dir := get_data_dir(checkpointed.rows)
        ).exists() and not first_dir.exists()
    assert not second_dir.exists()


def test_reseeding_inserts_only_new_rows_even_without_a_key(spark, workspace):
    mention = {"market_id": "m", "source": "news", "ts": at()}
    initial_rows = [mention, mention | {"text_id": "a"}, mention | {"text_id": "a"}]
    extended_rows = [*initial_rows, mention, mention | {"text_id": "b"}]
    for seed_rows in (initial_rows, extended_rows, extended_rows):
        scores_table = workspace.seeded_store(
            "sentiment_scores", table(spark, "sentiment_scores", seed_rows)
        )
        assert scores_table.read().count() == len(seed_rows)


def test_current_returns_latest_committed_version(workspace):
    output = workspace.output("often")
    for version in range(1, 20):
        output.commit(output.current(), folder="f")
        assert output.current()["version"] == version


def test_reopened_table_keeps_original_partitioning(spark, workspace, notes):
    spark.conf.set(PARTITION_DAYS_SETTING, "1")
    reopened = workspace.table("notes", SCHEMA, dated_by="due")
    spark.conf.unset(PARTITION_DAYS_SETTING)
    reopened.upsert(
        create_local_df(spark, [(1, day(), "x", "a")], SCHEMA), ["id", "due"]
    )
    assert notes.read().count() == 3


def test_failed_write_leaves_table_unchanged(notes):
    before = collect_values_by_id(notes.read())
    with pytest.raises(SparkRuntimeException, match="stopped"):
        notes.replace(
            with_columns(notes.read(), note="IF(id = 3, raise_error('stopped'), 'new')")
        )
    assert collect_values_by_id(notes.read()) == before


def test_incomplete_output_is_not_published(workspace):
    workspace.save_document("d", {"n": 1})
    with pytest.raises(ValueError, match="JSON"):
        workspace.save_document("d", {"n": float("nan")})
    assert workspace.read_document("d") == {"n": 1}


def test_conflicting_commit_fails(workspace):
    output = workspace.output("contested")
    output.commit(None, folder="first")
    with pytest.raises(FileExistsError):
        output.commit(None, folder="second")
    assert output.current_folder().endswith("first")


def test_create_store_preserves_rows_and_sql_parameters_prevent_injection(
    spark, workspace
):
    workspace.seeded_store("markets", table(spark, "markets", [{"market_id": "m"}]))
    assert len(workspace.create_store()) == 7
    statement = "SELECT count(*) AS n FROM markets WHERE market_id = :id"
    assert collect_single_row(workspace.sql(statement, {"id": "m"})) == {"n": 1}
    assert collect_single_row(workspace.sql(statement, {"id": "x' OR '1' = '1"})) == {
        "n": 0
    }


def test_lake_write_overwrites_only_affected_day_partitions(spark, workspace):
    lake = workspace.lake
    df = create_local_df(
        spark, [(1, day(), "a", None), (2, day(40), "b", None)], SCHEMA
    )
    assert not collect_dicts(lake.read("notes", df.schema))
    assert not collect_dicts(lake.list_files("source=notes"))

    lake.write("notes", df, "due")
    january_file = collect_single_row(lake.list_files("source=notes/year=2024/month=1"))
    lake.write("notes", with_columns(df.filter("id = 2"), note="'c'"), "due")
    assert collect_values_by_id(lake.read("notes", df.schema)) == {
        1: ("a", None),
        2: ("c", None),
    }
    assert collect_values_by_id(lake.read("notes", df.schema, [day(40)])) == {
        2: ("c", None)
    }
    files = collect_by_key(lake.list_files(), "source", "year", "month", "day")
    assert files.keys() == {("notes", 2024, 1, 1), ("notes", 2024, 2, 10)}
    assert files["notes", 2024, 1, 1] == january_file


def test_materialize_writes_to_shared_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert Path(get_shared_dir(spark)).name in file
