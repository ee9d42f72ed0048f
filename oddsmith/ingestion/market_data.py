"""Parse price points, trades and order books into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import parse_number
from oddsmith.functions.times import from_unix_seconds, parse_timestamp
from oddsmith.ingestion.responses import read_items
from oddsmith.operators.frames import with_columns, project

_LINEAGE_COLUMNS = (
    "response_id",
    "run_date",
    "market_id",
    "token_id",
    "fetched_at",
    "position",
)


def parse_price_points(responses: DataFrame) -> DataFrame:
    """Parse raw price histories into one row per point, without filtering or deduplication.

    ``fetched_at`` and ``position`` give the ingestion order of the points.
    """
    points = with_columns(
        read_items(responses, "prices"), seconds=parse_number("item.t")
    )
    return project(
        points,
        *_LINEAGE_COLUMNS,
        ts=from_unix_seconds("seconds"),
        price=parse_number("item.p"),
    )


def trades(responses: DataFrame) -> DataFrame:
    """Parse raw trade pages into one row per trade. Match times may be Unix seconds or ISO 8601."""
    ts_from_unix = from_unix_seconds("try_cast(item.match_time AS bigint)")
    ts_from_iso = parse_timestamp("item.match_time")
    return project(
        read_items(responses, "trades"),
        *_LINEAGE_COLUMNS,
        trade_id="item.id",
        ts=f"IF(item.match_time RLIKE '^[0-9]+$', {ts_from_unix}, {ts_from_iso})",
        price=parse_number("item.price"),
        size=parse_number("item.size"),
        side="item.side",
    )


def normalise_order_books(books: DataFrame) -> DataFrame:
    """Parse book levels as numbers, preserving order, and add level counts, best prices and spread."""
    parsed_level = f"struct({parse_number('level.price')} AS price, {parse_number('level.size')} AS size)"
    parsed_sides = {
        side: f"transform(nvl({side}, array()), level -> {parsed_level})"
        for side in ("bids", "asks")
    }
    with_best_prices = with_columns(
        with_columns(books, **parsed_sides),
        bid_levels="size(bids)",
        ask_levels="size(asks)",
        best_bid="array_max(bids.price)",
        best_ask="array_min(asks.price)",
    )
    return with_columns(with_best_prices, spread="best_ask - best_bid")
