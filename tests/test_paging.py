"""Test grouping paginated API responses into fetch runs. All responses are synthetic."""

import json
from datetime import timedelta

from oddsmith.plans import quality
from oddsmith.sources.workspace import Workspace
from tests.support import at, collect_by_key, write_tables

PAGE_INTERVAL = timedelta(minutes=5)


def trades(n_items, **cursor_fields):
    return json.dumps({"data": [{}] * n_items, **cursor_fields})


def test_run_status_is_determined_by_last_responses(spark, tmp_path):
    page_with_cursor = trades(2, next_cursor="abc")
    microsecond = timedelta(microseconds=1)
    pages_by_token = {
        "finished": [
            (0 * PAGE_INTERVAL, page_with_cursor),
            (PAGE_INTERVAL, "<html>"),
            (2 * PAGE_INTERVAL, trades(1, next_cursor="")),
        ],
        "parted": [
            (0 * PAGE_INTERVAL, page_with_cursor),
            (PAGE_INTERVAL + microsecond, trades(1, next_cursor=None)),
        ],
        "cut off": [
            (0 * PAGE_INTERVAL, trades(3)),
            (PAGE_INTERVAL / 2, page_with_cursor[:-4]),
        ],
        "tied": [
            (PAGE_INTERVAL, None),
            (PAGE_INTERVAL, page_with_cursor),
            (PAGE_INTERVAL, trades(0, next_cursor="abc")),
        ],
        "wrong shapes": [
            (PAGE_INTERVAL, body)
            for body in ("[]", '{"data": {}}', '{"data": "[]"}', page_with_cursor + "x")
        ],
    }
    responses = [
        ("trades", token, *page)
        for token, pages in pages_by_token.items()
        for page in pages
    ]
    responses += [
        ("open_markets", None, n * PAGE_INTERVAL / 7, json.dumps([None] * 100))
        for n in range(30)
    ]
    responses += [
        ("closed_markets", None, PAGE_INTERVAL, json.dumps([1] * 99)),
        ("prices", None, PAGE_INTERVAL, "{}"),
    ]
    rows = [
        {"response_id": n, "endpoint": endpoint, "token_id": token}
        | {"fetched_at": at() + time_offset, "body": body}
        for n, (endpoint, token, time_offset, body) in enumerate(responses)
    ]
    input_dir = write_tables(spark, tmp_path / "in", api_responses=rows)
    key_cols = ("token_id", "status")
    runs = collect_by_key(
        quality.fetch_completeness(spark, input_dir, tmp_path / "out"), *key_cols
    )
    count_cols = ("n_pages", "n_items", "n_unreadable")
    assert {
        run_key: (row["run_end"] - row["run_start"], *map(row.get, count_cols))
        for run_key, row in runs.items()
    } == {
        ("finished", "complete"): (2 * PAGE_INTERVAL, 2, 3, 1),
        ("parted", "open"): (0 * PAGE_INTERVAL, 1, 2, 0),
        ("parted", "complete"): (0 * PAGE_INTERVAL, 1, 1, 0),
        ("cut off", "unreadable"): (PAGE_INTERVAL / 2, 1, 3, 1),
        ("tied", "complete"): (0 * PAGE_INTERVAL, 2, 2, 1),
        ("wrong shapes", "unreadable"): (0 * PAGE_INTERVAL, 0, 0, 4),
        (None, "open"): (29 * PAGE_INTERVAL / 7, 30, 3000, 0),
        (None, "complete"): (0 * PAGE_INTERVAL, 1, 99, 0),
    }
    incomplete_runs = collect_by_key(
        Workspace(spark, tmp_path / "out").read_report("incomplete_fetches"), *key_cols
    )
    assert incomplete_runs == {
        run_key: row for run_key, row in runs.items() if run_key[1] != "complete"
    }
