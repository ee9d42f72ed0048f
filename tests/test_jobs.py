"""End-to-end tests for job outputs, reruns and failure handling."""

import json
from collections import Counter
from pathlib import Path

import pytest
from oddsmith.features.snapshots import parse_features
from oddsmith.jobs import daily
from oddsmith.jobs.landing import RAW_TABLES, RawIngestor
from oddsmith.plans import ingestion, ingestion_sql, quality, store
from oddsmith.plans.directory import get_all_queries
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    collect_by_key,
    day,
    read_table,
    collect_dicts,
    run_duckdb,
    write_tables,
)

LISTED_MARKETS_SQL = f"SELECT run_date, market_id FROM ({ingestion_sql.INGEST_MARKETS})"


def expected_daily_counts(input_dir):
    queries_by_stage = {
        "markets": LISTED_MARKETS_SQL,
        "prices": f"FROM ({ingestion_sql.INGEST_PRICE_HISTORY}) NATURAL JOIN ({LISTED_MARKETS_SQL})",
        "sentiment": "FROM (SELECT fetched_at::DATE AS run_date, market_id FROM posts)"
        f" NATURAL JOIN ({LISTED_MARKETS_SQL})",
        "trends": ingestion_sql.INGEST_SEARCH_INTEREST,
        "features": f"{LISTED_MARKETS_SQL} WHERE market_id IS NOT NULL",
    }
    return Counter(
        (row["run_date"], stage)
        for stage, query in queries_by_stage.items()
        for row in run_duckdb(input_dir, query)
    )


def test_daily_run_fails_after_two_retries_and_resumes_on_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    workspace = Workspace(spark, tmp_path)
    attempts = []

    def raise_unavailable(_):
        attempts.append(1)
        raise OSError("unavailable")

    with monkeypatch.context() as patch:
        patch.setattr(RawIngestor, "trends", raise_unavailable)
        with pytest.raises(OSError, match="unavailable"):
            daily.run_daily(tables, workspace, [day(20)], retry_delay_seconds=0)
    assert len(attempts) == 3
    assert workspace.store("feature_store").is_empty()

    counts = expected_daily_counts(awkward_dir)
    for _ in range(2):
        report = collect_dicts(daily.run_daily(tables, workspace, [day(20)]))
        assert [row["rows_written"] for row in report] == [
            counts[day(20), s] for s in daily.STAGES
        ]
    assert (
        workspace.store("feature_store").read().count() == counts[day(20), "features"]
    )


def test_malformed_responses_are_quarantined_with_reason(spark, tmp_path):
    # The malformed response bodies are synthetic.
    bodies = [
        None,
        '{"history": [',
        '{"error": "busy"}',
        '{"history": [{"t": 9}, {"t": 3}]}',
    ]
    responses = [
        {
            "response_id": response_id,
            "endpoint": "prices",
            "fetched_at": at(),
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    input_dir = write_tables(spark, tmp_path / "in", api_responses=responses)
    points = collect_dicts(
        ingestion.ingest_price_history(spark, input_dir, tmp_path / "out")
    )
    assert [point["ts"].timestamp() for point in points] == [3, 9]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/lake/source=unreadable_prices")
    reasons = {
        key: row["reason"]
        for key, row in collect_by_key(quarantined_df, "response_id").items()
    }
    assert reasons == {0: "empty body", 1: "not complete JSON", 2: "unexpected shape"}


def test_validation_saves_one_message_per_failed_rule(spark, awkward_dir, tmp_path):
    quality.validate_prices(spark, awkward_dir, tmp_path)
    for row in collect_dicts(Workspace(spark, tmp_path).read_report("price_quality")):
        assert len(row["errors"]) == (row["out_of_range"] > 0) + (
            row["null_timestamps"] > 0
        )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_markets",
        "ingest_price_history",
        "ingest_sentiment",
        "ingest_search_interest",
        "load_store_tables",
        "upsert_markets",
        "upsert_price_history",
        "save_feature_snapshots",
        "settle_predictions",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    def run_job():
        return collect_dicts(
            get_all_queries()[name](spark, awkward_dir, tmp_path).drop(
                "action", "changed"
            )
        )

    assert_same_rows(run_job(), run_job())


def test_snapshot_upsert_preserves_id_and_creation_time(spark, awkward_dir, tmp_path):
    report_df = store.save_feature_snapshots(spark, awkward_dir, tmp_path)
    assert report_df.filter("action = 'updated'").count() > 0
    before_df = Tables(spark, awkward_dir)["feature_store"].drop("features")
    after_df = Workspace(spark, tmp_path).store("feature_store").read().drop("features")
    assert before_df.exceptAll(after_df).isEmpty()


def test_settlement_rerun_picks_up_newly_resolved_markets(spark, tmp_path):
    forecast = {"model_name": "m", "predicted_probability": 0.75}
    predictions = [
        forecast | {"prediction_id": 1, "market_id": "a", "prediction_date": day()},
        forecast | {"prediction_id": 2, "market_id": "b", "prediction_date": day(200)},
    ]
    input_dir = write_tables(spark, tmp_path / "in", predictions=predictions)
    store.settle_predictions(spark, input_dir, tmp_path / "out")
    resolved_market = {"market_id": "b", "resolved": True, "resolution_outcome": "Yes"}
    append_table_file(spark, input_dir, "markets", [resolved_market])
    actual = collect_by_key(
        store.settle_predictions(spark, input_dir, tmp_path / "out"), "prediction_id"
    )
    scores = {key: (row["changed"], row["brier_score"]) for key, row in actual.items()}
    assert scores == {1: (False, None), 2: (True, 0.0625)}


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("upsert_markets", "markets"),
        ("upsert_price_history", "price_history"),
        ("save_feature_snapshots", "feature_store"),
        ("settle_predictions", "predictions"),
    ],
)
def test_rerun_stores_rows_appended_since_previous_run(spark, tmp_path, name, source):
    input_dir = write_tables(spark, tmp_path / "in")
    for run_number in (1, 2):
        row = dict.fromkeys(["market_id", "token_id"], str(run_number))
        row |= {"snapshot_id": run_number, "snapshot_date": day(), "features": "{}"}
        row |= {
            "prediction_id": run_number,
            "prediction_date": day(),
            "ts": at(),
            "price": 0.5,
        }
        append_table_file(spark, input_dir, source, [row])
        stored_df = get_all_queries()[name](spark, input_dir, tmp_path / "out")
        assert len(collect_by_key(stored_df, "market_id")) == run_number


MARKET_LISTING_JSON = (
    '{"id": "m", "question": "q", "outcomes": "[]", "active": true, "tag": 1, "tag": 2}'
)


@pytest.mark.parametrize(
    ("name", "endpoint", "source", "body", "corrected"),
    [
        (
            "ingest_price_history",
            "prices",
            "prices",
            '{"history": [{"t": 1}]}',
            '{"history": []}',
        ),
        (
            "ingest_price_history",
            "prices",
            "unreadable_prices",
            "<html>",
            '{"history": []}',
        ),
        (
            "ingest_markets",
            "open_markets",
            "markets",
            f"[{MARKET_LISTING_JSON}]",
            f"[{MARKET_LISTING_JSON}, {MARKET_LISTING_JSON}]",
        ),
    ],
)
def test_rerun_clears_date_partition_that_no_longer_has_rows(
    spark, tmp_path, name, endpoint, source, body, corrected
):
    def run_job(input_subdir, bodies_by_day):
        responses = [
            {
                "response_id": days,
                "endpoint": endpoint,
                "fetched_at": at(days),
                "body": text,
            }
            for days, text in bodies_by_day.items()
        ]
        input_dir = write_tables(
            spark, tmp_path / input_subdir, api_responses=responses
        )
        result = collect_dicts(
            get_all_queries()[name](spark, input_dir, tmp_path / "out")
        )
        lake_rows = spark.read.parquet(f"{tmp_path}/out/lake/source={source}").collect()
        return result, sorted(row.run_date for row in lake_rows)

    assert run_job("first", {0: body, 1: body})[1] == [day(0), day(1)]
    assert run_job("second", {1: corrected}) == ([], [day(0)])


def test_prediction_history_preserves_existing_temp_views(spark, awkward_dir):
    spark.range(3).createOrReplaceTempView("markets")
    try:
        store.market_prediction_history(spark, awkward_dir)
        assert spark.table("markets").count() == 3
    finally:
        spark.catalog.dropTempView("markets")


def test_lake_archive_preserves_all_raw_rows(spark, awkward_dir, tmp_path):
    report_df = ingestion.lake_partition_inventory(spark, awkward_dir, tmp_path)
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS source, year(fetched_at) AS year, month(fetched_at) AS month,
        day(fetched_at) AS day, count(*) AS n_rows, count(DISTINCT market_id) AS n_markets
        FROM {name} GROUP BY ALL"""
        for name in RAW_TABLES
    )
    non_empty_partitions_df = report_df.filter("n_files > 0 AND n_bytes > 0").drop(
        "n_files", "n_bytes"
    )
    assert_same_rows(
        collect_dicts(non_empty_partitions_df), run_duckdb(awkward_dir, expected_sql)
    )
    for name in RAW_TABLES:
        source_df = Tables(spark, awkward_dir)[name]
        assert source_df.exceptAll(
            Workspace(spark, tmp_path).lake.read(name, source_df.schema)
        ).isEmpty()
