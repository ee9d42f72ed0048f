"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from oddsmith.plans import streams
from oddsmith.plans.directory import get_all_queries
from oddsmith.sources.batch_log import BatchLog
from oddsmith.sources.stored_table import PartitionedTable
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.streaming.latest import score_posts, track_momentum
from oddsmith.streaming.runner import StreamRunner
from tests.awkward import LEXICON, generate_edge_case_tables
from tests.support import (
    NAN,
    append_table_file,
    assert_same_rows,
    at,
    collect_single_row,
    collect_dicts,
    write_tables,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_price_upsert": "price_history",
    "stream_price_momentum": "price_history",
    "stream_trade_vwap": "trades",
    "stream_daily_sentiment": "sentiment_scores",
    "stream_post_scoring": "posts",
    "stream_brier_tracker": "predictions",
}


@pytest.mark.parametrize(("name", "source"), SOURCE_TABLE_BY_QUERY.items())
def test_incremental_runs_match_single_run_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name, source
):
    query = get_all_queries()[name]
    rows = generate_edge_case_tables()[source]
    input_dir = write_tables(spark, tmp_path / "in", lexicon=LEXICON)
    output_dir = tmp_path / "out"
    append_table_file(spark, input_dir, source, rows[0::3])
    query(spark, input_dir, output_dir)

    patch_target = (
        (BatchLog, "append")
        if name == "stream_post_scoring"
        else (PartitionedTable, "merge")
    )
    original_write = getattr(*patch_target)

    def crash_after_writing(*args):
        original_write(*args)
        raise RuntimeError("crash")

    append_table_file(spark, input_dir, source, rows[1::3])
    with monkeypatch.context() as patcher:
        patcher.setattr(*patch_target, crash_after_writing)
        with pytest.raises(StreamingQueryException, match="crash"):
            query(spark, input_dir, output_dir)

    append_table_file(spark, input_dir, source, rows[2::3])
    assert_same_rows(
        collect_dicts(query(spark, input_dir, output_dir)),
        collect_dicts(query(spark, awkward_dir)),
    )


def test_backlog_is_split_into_separately_committed_micro_batches(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "in")
    for day_offset in (100, 0, 300):
        price_row = {
            "market_id": "m",
            "ts": at(day_offset),
            "price": 0.5,
            "fetched_at": at(400),
        }
        append_table_file(spark, input_dir, "price_history", [price_row])
    workspace = Workspace(spark, tmp_path / "out")
    momentum_table = track_momentum(
        StreamRunner(Tables(spark, input_dir), workspace, max_bytes_per_batch=1)
    )
    assert collect_single_row(momentum_table.read())["last_ts"] == at(300)
    assert workspace.output("live/price_momentum").current()["version"] == 4


def test_invalid_prices_are_quarantined_and_never_overwrite_valid_ones(spark, tmp_path):
    valid_row = {
        "market_id": "m",
        "token_id": "t",
        "ts": at(),
        "price": 0.5,
        "fetched_at": at(1),
    }
    invalid_overrides = [{"price": NAN}, {"price": 50.0}, {"ts": None}]
    rows = [
        valid_row,
        *(
            valid_row | {"fetched_at": at(2)} | override
            for override in invalid_overrides
        ),
    ]
    input_dir = write_tables(spark, tmp_path / "in", price_history=rows)
    assert (
        collect_single_row(
            streams.stream_price_upsert(spark, input_dir, tmp_path / "out")
        )
        == valid_row
    )
    rejected_rows = collect_dicts(
        Workspace(spark, tmp_path / "out").read_report("rejected_prices/0")
    )
    assert {row["reason"] for row in rejected_rows} == {
        "no price",
        "price out of range",
        "no time",
    }


@pytest.mark.parametrize("name", ["stream_price_upsert", "stream_price_momentum"])
def test_micro_batch_scans_only_affected_partitions(spark, tmp_path, monkeypatch, name):
    def make_price_row(index):
        ids = dict.fromkeys(["market_id", "token_id"], str(index))
        return ids | {"ts": at(30 * index), "price": 0.5, "fetched_at": at(400)}

    input_dir = write_tables(
        spark,
        tmp_path / "in",
        **{SOURCE_TABLE_BY_QUERY[name]: list(map(make_price_row, range(12)))}
    )
    get_all_queries()[name](spark, input_dir, tmp_path / "out")
    append_table_file(
        spark, input_dir, SOURCE_TABLE_BY_QUERY[name], [make_price_row(3)]
    )
    original_scan = PartitionedTable._scan
    partition_counts = []

    def scan_spy(self, partitions, schema):
        partition_counts.append(len(partitions))
        return original_scan(self, partitions, schema)

    monkeypatch.setattr(PartitionedTable, "_scan", scan_spy)
    assert get_all_queries()[name](spark, input_dir, tmp_path / "out").count() == 12
    n_batch_partitions, n_result_partitions = partition_counts
    assert n_batch_partitions == 1 < n_result_partitions


def test_post_scoring_writes_only_current_micro_batch(spark, tmp_path):
    base_post = {"market_id": "m", "created_utc": 1.0, "fetched_at": at()}
    posts = [
        base_post | {"hit_id": n, "post_id": str(n % 40), "score": n} for n in range(43)
    ]
    input_dir = write_tables(spark, tmp_path / "in", posts=posts[:40])
    runner = StreamRunner(Tables(spark, input_dir), Workspace(spark, tmp_path / "out"))
    dirs_before = score_posts(runner).live_folders()
    append_table_file(spark, input_dir, "posts", posts[40:])
    scores = score_posts(runner)
    *existing_dirs, new_dir = scores.live_folders()
    assert existing_dirs == dirs_before and spark.read.parquet(new_dir).count() == 3
    assert sorted(row["score"] for row in collect_dicts(scores.read())) == list(
        range(3, 43)
    )
