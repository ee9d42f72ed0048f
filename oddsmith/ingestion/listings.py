"""Market listings: parsing, daily validation and ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.functions.documents import parse_json_as
from oddsmith.functions.numbers import parse_number
from oddsmith.functions.times import parse_timestamp
from oddsmith.ingestion.quality import with_validation_result
from oddsmith.ingestion.responses import INGESTION_ORDER, read_items, read_payloads
from oddsmith.operators.frames import with_columns, keep_latest, project, summarise

REQUIRED_KEYS = ("id", "question", "outcomes", "active")
OUTCOME = "CASE resolution_outcome WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"


def _parse_boolean(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def listed_objects(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's listing records.

    Amounts remain strings so that callers can cast them to double or decimal.
    """
    price_strings = parse_json_as("item.outcome_prices", "array<string>")
    return project(
        read_items(responses, endpoint).filter("item IS NOT NULL"),
        "run_date",
        *INGESTION_ORDER,
        market_id="string(item.id)",
        question="string(item.question)",
        slug="item.slug",
        category="item.category",
        end_date=parse_timestamp("item.end_date"),
        active=_parse_boolean("string(item.active)"),
        closed=_parse_boolean("item.closed"),
        resolved="item.resolved <=> 'true'",
        resolution_outcome="item.resolution_outcome",
        liquidity="item.liquidity",
        volume="item.volume",
        outcomes=parse_json_as("string(item.outcomes)", "array<string>"),
        outcome_prices=f"transform({price_strings}, text -> {parse_number('text')})",
    )


def open_markets(responses: DataFrame) -> DataFrame:
    """Return one typed row per open-market listing record, without validation or deduplication."""
    return project(
        listed_objects(responses, "open_markets"),
        *(
            "run_date",
            "market_id",
            "question",
            "slug",
            "category",
            "end_date",
            "active",
            "closed",
        ),
        liquidity=parse_number("liquidity"),
        volume=parse_number("volume"),
        outcomes="outcomes",
        outcome_prices="outcome_prices",
    )


def get_resolved_markets(responses: DataFrame) -> DataFrame:
    """Return the latest resolved record per market in the closed listings, with its 0/1 outcome."""
    resolved = project(
        listed_objects(responses, "closed_markets").filter(
            "market_id IS NOT NULL AND resolved"
        ),
        *("market_id", "question", "category", "end_date", "resolution_outcome"),
        f"{OUTCOME} AS outcome",
        *INGESTION_ORDER,
    )
    return keep_latest(resolved, ["market_id"], INGESTION_ORDER).drop(
        "response_id", "position"
    )


def read_all_listings(responses: DataFrame) -> DataFrame:
    """Return the union of the open and closed listing records."""
    open_listings = listed_objects(responses, "open_markets")
    return open_listings.unionByName(listed_objects(responses, "closed_markets"))


def build_market_updates(listings: DataFrame) -> DataFrame:
    """Return the latest complete listing record for each market, in the markets table schema."""
    valid_listings = project(
        listings.filter("market_id IS NOT NULL AND question IS NOT NULL"),
        *("market_id", "question", "slug", "category", "end_date", "resolved"),
        "resolution_outcome",
        *INGESTION_ORDER,
        liquidity="try_cast(liquidity AS decimal(18,2))",
        volume="try_cast(volume AS decimal(18,2))",
    )
    latest = keep_latest(valid_listings, ["market_id"], INGESTION_ORDER)
    return with_columns(latest, created_at="fetched_at").drop(*INGESTION_ORDER)


def find_incomplete_listings(listings: DataFrame) -> DataFrame:
    """Return the listing records that cannot be stored because they lack an id or a question."""
    return project(
        listings.filter("market_id IS NULL OR question IS NULL"),
        *("run_date", "response_id", "position", "market_id", "question"),
        reason="IF(market_id IS NULL, 'no id', 'no question')",
    )


def validate_listings(responses: DataFrame) -> DataFrame:
    """Build a data quality report for the open listings, with one row per run date.

    A day is invalid if it has duplicate ids or a required key is missing from every record.
    """
    records = read_payloads(responses, "open_markets").selectExpr(
        "run_date", "payload IS NULL AS unreadable", "explode_outer(payload) AS item"
    )
    counts_by_id = summarise(
        with_columns(records, id="string(item.id)"),
        ["run_date", "id"],
        unreadable="count_if(unreadable)",
        objects="count(item)",
        null_questions="count(item) - count(string(item.question))",
        **{f"has_{key}": f"count(item.{key})" for key in REQUIRED_KEYS},
    )
    missing_keys = ", ".join(
        f"IF(sum(has_{key}) = 0, '{key}', NULL)" for key in REQUIRED_KEYS
    )
    report = summarise(
        counts_by_id,
        ["run_date"],
        unreadable_responses="sum(unreadable)",
        total_rows="sum(objects)",
        null_ids="sum(IF(id IS NULL, objects, 0))",
        null_questions="sum(null_questions)",
        duplicates="sum(greatest(objects - 1, 0))",
        missing_columns=f"array_compact(array({missing_keys}))",
    )
    return with_validation_result(
        report,
        {
            "size(missing_columns) > 0": "'no object has ' || array_join(missing_columns, ', ')",
            "duplicates > 0": "concat(duplicates, ' object(s) repeat a market id')",
        },
    )


def get_market_outcomes(markets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the stored markets that resolved to exactly Yes or No, with ``outcome`` 1 or 0."""
    resolved = markets.filter("resolved AND resolution_outcome IN ('Yes', 'No')")
    return project(resolved, "market_id", *extra_cols, outcome=OUTCOME)
