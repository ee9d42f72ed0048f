"""Test event-time windows across micro-batches with late trades, duplicates and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from oddsmith.plans.streams_sql import STREAM_TRADE_WINDOWS
from oddsmith.sources.batch_log import BatchLog
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.streaming.runner import StreamRunner
from oddsmith.streaming.windows import TradeWindowStream
from tests.support import (
    NAN,
    append_table_file,
    assert_same_rows,
    at,
    collect_by_key,
    collect_dicts,
    run_duckdb,
    settings,
    write_tables,
)


def make_trade_row(trade_id, days, **overrides):
    defaults = {"market_id": "m", "token_id": "t", "price": 0.25, "size": 2.0}
    return defaults | {"trade_id": trade_id, "ts": at(days)} | overrides


def week(week_index):
    return [
        make_trade_row(f"{week_index}/{n}", 7 * week_index + n / 4, size=1.0 + n)
        for n in range(28)
    ]


@pytest.fixture
def stream(spark, tmp_path):
    """Yield the input directory and a stream that reads one file from it per micro-batch."""
    input_dir = write_tables(spark, tmp_path / "in", trades=week(0))
    runner = StreamRunner(
        Tables(spark, input_dir), Workspace(spark, tmp_path / "out"), None, 1
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield input_dir, TradeWindowStream(runner)


def test_late_and_duplicate_trades_are_counted_exactly_once_after_crash(
    spark, stream, monkeypatch
):
    input_dir, window_stream = stream
    append_table_file(
        spark,
        input_dir,
        "trades",
        [*week(1), week(0)[-1], make_trade_row("void", 99, price=NAN)],
    )
    window_stream.run()
    published_before = collect_by_key(
        window_stream.published.read(), "market_id", "window_start"
    )

    late_trades = [
        make_trade_row("late", 1),
        make_trade_row("alone", 2, market_id="other"),
        make_trade_row("ancient", -30_000),
    ]
    append_table_file(
        spark,
        input_dir,
        "trades",
        [*week(2), *late_trades, week(0)[3], make_trade_row("just in time", 11.76)],
    )
    original_append = BatchLog.append

    def fail_on_late_log_append(log, df, batch, **metadata):
        if log is window_stream.late:
            raise RuntimeError("crash")
        original_append(log, df, batch, **metadata)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patched.setattr(BatchLog, "append", fail_on_late_log_append)
        window_stream.run()
    append_table_file(spark, input_dir, "trades", [late_trades[0], week(1)[-1]])
    window_stream.run()

    published_after = collect_by_key(
        window_stream.published.read(), "market_id", "window_start"
    )
    assert published_before.items() < published_after.items()
    assert collect_by_key(window_stream.late.read(), "trade_id").keys() >= {
        "late",
        "alone",
        "ancient",
    }
    corrected_rows = collect_dicts(window_stream.corrected())
    assert sum(row["late_trades"] for row in corrected_rows) == 4 * len(late_trades)
    on_time_rows = [row | {"late_trades": 0} for row in corrected_rows]
    assert_same_rows(on_time_rows, run_duckdb(input_dir, STREAM_TRADE_WINDOWS))
    assert max(row["window_end"] for row in corrected_rows) == week(2)[-1][
        "ts"
    ].replace(day=19)


def test_state_size_stays_bounded(spark, stream):
    input_dir, window_stream = stream
    for week_index in range(1, 5):
        append_table_file(spark, input_dir, "trades", week(week_index))
    state_sizes = [
        sum(state.numRowsTotal for state in progress.stateOperators)
        for progress in window_stream.run()
    ]
    assert (
        len(state_sizes) == 6
        and len(set(state_sizes[1:5])) == 1
        and state_sizes[5] < state_sizes[0]
    )
    assert (
        window_stream.counted.read().count() == 5 * 28
        and window_stream.late.read().isEmpty()
    )
