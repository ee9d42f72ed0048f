"""Test parsing of raw API responses into typed rows. All response bodies are synthetic."""

import json

from oddsmith.ingestion import listings, market_data, searches
from oddsmith.ingestion.responses import read_response_files
from tests.support import (
    at,
    collect_by_key,
    day,
    collect_single_row,
    collect_dicts,
    table,
)


def create_api_responses_df(spark, endpoint, *bodies):
    rows = [
        {
            "response_id": response_id,
            "endpoint": endpoint,
            "fetched_at": at(),
            "body": json.dumps(body),
        }
        for response_id, body in enumerate(bodies)
    ]
    return table(spark, "api_responses", rows)


def test_null_valued_keys_count_as_present_and_null_ids_as_duplicates(spark):
    page = [{"id": None, "question": "?", "outcomes": None}, {}]
    row = collect_single_row(
        listings.validate_listings(
            create_api_responses_df(spark, "open_markets", page, {"error": 1})
        )
    )
    assert (row["unreadable_responses"], row["total_rows"], row["duplicates"]) == (
        1,
        2,
        1,
    )
    assert (row["missing_columns"], row["is_valid"]) == (["active"], False)
    assert row["errors"] == ["no object has active", "1 object(s) repeat a market id"]


def test_day_without_listings_reports_all_required_keys_missing(spark):
    row = collect_single_row(
        listings.validate_listings(create_api_responses_df(spark, "open_markets", []))
    )
    assert row["missing_columns"] == list(listings.REQUIRED_KEYS)


def test_amounts_round_half_up_to_cents_from_raw_strings(spark):
    page = [{"id": "m", "question": "?", "liquidity": 1.005, "volume": "2.675"}]
    listings_df = listings.read_all_listings(
        create_api_responses_df(spark, "closed_markets", page)
    )
    row = collect_single_row(listings.build_market_updates(listings_df))
    assert (str(row["liquidity"]), str(row["volume"]), row["resolved"]) == (
        "1.01",
        "2.68",
        False,
    )


def test_duplicate_keyword_keeps_first_batch_even_with_missing_dates(spark):
    first_batch = [{"date": "2024-01-01", "a.b": 10}]
    second_batch = [{"date": "2024-01-02", "a.b": 99, "é": 5, "isPartial": True}]
    points_df = searches.interest_points(
        create_api_responses_df(spark, "interest", first_batch, second_batch)
    )
    pivoted_df = searches.pivot_interest_by_keyword(
        searches.merge_batches(points_df), ["a.b", "é"]
    )
    actual = {
        date: (row["a.b"], row["é"])
        for date, row in collect_by_key(pivoted_df, "interest_date").items()
    }
    assert actual == {day(0): (10, None), day(1): (None, 5)}


def test_reads_one_response_per_file(spark, tmp_path):
    partition_dir = tmp_path / "endpoint=prices/market_id=m/token_id=t"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text(
        '{"history": [{"t": 1704067200, "p": "0.65"}]}'
    )
    (partition_dir / "2.json").write_text('{"history": []}')
    responses_df = read_response_files(spark, str(tmp_path))
    assert responses_df.dtypes == table(spark, "api_responses", []).dtypes
    points_df = market_data.parse_price_points(responses_df).select(
        "market_id", "token_id", "ts", "price"
    )
    assert collect_dicts(points_df) == [
        {"market_id": "m", "token_id": "t", "ts": at(), "price": 0.65}
    ]
