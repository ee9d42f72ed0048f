"""Tests for jobs whose stages read the stored output of earlier stages. API responses are fake."""

import json
from pathlib import Path

import pytest

from oddsmith.jobs import cycle as cycle_job
from oddsmith.jobs.cycle import ForecastCycle
from oddsmith.jobs.landing import RawIngestor
from oddsmith.plans import features_sql, store
from oddsmith.sources.arrivals import IncrementalReader
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    day,
    collect_dicts,
    run_duckdb,
    write_tables,
)


def make_api_response_rows(*responses):
    """Build ``api_responses`` rows from (day offset, endpoint, market ID, body) tuples."""
    return [
        {
            "response_id": response_id,
            "fetched_at": at(days, hours=9),
            "endpoint": endpoint,
        }
        | {"market_id": market_id, "token_id": market_id, "body": json.dumps(body)}
        for response_id, (days, endpoint, market_id, body) in enumerate(responses)
    ]


def history(**prices):
    """Build a price history response from keyword arguments such as ``day3=0.5``."""
    return {
        "history": [
            {"t": at(int(name[3:])).timestamp(), "p": p} for name, p in prices.items()
        ]
    }


@pytest.fixture
def merging_cycle(spark, tmp_path, monkeypatch):
    """Return a cycle over two days of prices, plus lists recording snapshot and parsed days."""
    responses = make_api_response_rows(
        (5, "prices", "m", history(day1=0.1)), (7, "prices", "m", history(day1=0.2))
    )
    folder = write_tables(spark, tmp_path / "in", api_responses=responses)
    snapshot_dates = []
    parsed_days = []
    original_prices = RawIngestor.prices

    def spy_prices(ingestor):
        parsed_days.append(
            sorted(
                row["fetched_at"].day - 1 for row in collect_dicts(ingestor.fetched())
            )
        )
        return original_prices(ingestor)

    monkeypatch.setattr(
        ForecastCycle, "_snapshot", lambda _, run_date: snapshot_dates.append(run_date)
    )
    monkeypatch.setattr(ForecastCycle, "_train", lambda *_: False)
    monkeypatch.setattr(RawIngestor, "prices", spy_prices)
    cycle = ForecastCycle(Tables(spark, folder), Workspace(spark, tmp_path / "out"))
    return cycle, snapshot_dates, parsed_days


def test_run_parses_and_copies_input_incrementally(spark, merging_cycle, monkeypatch):
    cycle, _, parsed_days = merging_cycle
    append_table_file(
        spark, cycle.given.folder, "trades", [{"trade_id": "old", "ts": at()}]
    )
    cycle.run(day(5))
    original_seeded_store = Workspace.seeded_store
    seeded_trade_ids = []

    def spy_seeded_store(workspace, name, source_df):
        seeded_trade_ids.extend(row["trade_id"] for row in collect_dicts(source_df))
        return original_seeded_store(workspace, name, source_df)

    monkeypatch.setattr(Workspace, "seeded_store", spy_seeded_store)
    cycle.run(day(8))
    late_responses = make_api_response_rows(
        (6, "prices", "m", history(day1=0.9, day2=0.3))
    )
    append_table_file(spark, cycle.given.folder, "api_responses", late_responses)
    append_table_file(
        spark, cycle.given.folder, "trades", [{"trade_id": "new", "ts": at()}]
    )
    cycle.run(day(9))
    assert parsed_days == [[5], [7], [6, 7]] and seeded_trade_ids == ["new"]
    assert sorted(
        row["price"] for row in collect_dicts(cycle.stored["price_history"])
    ) == [0.2, 0.3]
    assert cycle.stored["trades"].count() == 2


def test_failed_runs_do_not_block_other_dates_and_resume_later(
    merging_cycle, monkeypatch
):
    cycle, snapshot_dates, _ = merging_cycle

    def raise_os_error(*_):
        raise OSError("stopped")

    failure_points = {
        day(370): (IncrementalReader, "__getitem__"),
        day(5): (cycle_job, "brier_summary"),
    }
    for run_date, patch_target in failure_points.items():
        with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
            patcher.setattr(*patch_target, raise_os_error)
            cycle.run(run_date)
    cycle.run(day(8))
    cycle.run(day(5))
    assert snapshot_dates == [day(5), day(5), day(8)]
    with pytest.raises(ValueError, match="holds fetches of 2024-01-08"):
        cycle.run(day(6))


def test_batched_backfill_upserts_features_for_each_day_with_prices(
    spark, awkward_dir, tmp_path
):
    start_date = day(3)
    split_date = day(15)
    end_date = day(40)
    snapshot_keys_sql = f"""(SELECT market_id, ts::DATE AS snapshot_date FROM price_history
        SEMI JOIN markets USING (market_id)
        WHERE price BETWEEN 0 AND 1 AND ts::DATE BETWEEN '{start_date}' AND '{end_date}')"""
    expected = run_duckdb(
        awkward_dir,
        f"""SELECT *, CASE WHEN EXISTS (FROM feature_store known
                WHERE (known.market_id, known.snapshot_date) = (own.market_id, own.snapshot_date))
            THEN 'updated' ELSE 'inserted' END AS action
        FROM ({features_sql.POINT_IN_TIME_FEATURES.replace("feature_store", snapshot_keys_sql)}) own""",
    )
    assert {row["action"] for row in expected} == {"updated", "inserted"}

    def backfill(*args):
        return collect_dicts(
            store.backfill_feature_store(spark, awkward_dir, tmp_path, *args)
        )

    assert_same_rows(
        backfill(day(16), end_date) + backfill(start_date, split_date), expected
    )
    market_id = expected[0]["market_id"]
    market_rows = [row for row in expected if row["market_id"] == market_id]
    assert_same_rows(backfill(start_date, end_date, market_id), market_rows)
    inserted_count = sum(row["action"] == "inserted" for row in expected)
    initial_count = Tables(spark, awkward_dir)["feature_store"].count()
    assert (
        Tables(spark, tmp_path)["feature_store"].count()
        == initial_count + inserted_count
    )
