"""Validate, deduplicate and resample raw prices into one time series per market."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.functions.times import floor_to_minutes, utc_day
from oddsmith.operators.frames import with_columns, keep_latest, summarise

CANDLE_MINUTES = (1, 5, 15, 60, 1440)

# Deduplication order for a timestamp: keep the latest fetch, breaking ties by highest price.
REVISION_ORDER = ("fetched_at", "price")
IS_VALID_PRICE = "ts IS NOT NULL AND price BETWEEN 0 AND 1"


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a market ID, a timestamp and a price in [0, 1], including all revisions."""
    valid_prices = prices.filter(f"market_id IS NOT NULL AND {IS_VALID_PRICE}")
    return valid_prices.select("market_id", "ts", "price", "fetched_at")


def price_series(prices: DataFrame) -> DataFrame:
    """Return valid prices, deduplicated to one row per market and timestamp."""
    return keep_latest(filter_valid_prices(prices), ["ts", "market_id"], REVISION_ORDER)


def compute_daily_close(
    valid_prices: DataFrame, day_expr: str = utc_day("ts")
) -> DataFrame:
    """Return the latest revision of the last of the ``valid_prices`` per market and day."""
    return keep_latest(
        with_columns(valid_prices, day=day_expr),
        ["day", "market_id"],
        ["ts", *REVISION_ORDER],
    )


def build_price_candles(prices: DataFrame, minutes: int = 60) -> DataFrame:
    """Build OHLC candles per market and interval. Empty intervals are omitted."""
    if minutes not in CANDLE_MINUTES:
        raise ValueError(f"minutes must be one of {CANDLE_MINUTES}, not {minutes!r}")
    return summarise(
        with_columns(
            price_series(prices), candle_start=floor_to_minutes("ts", minutes)
        ),
        ["market_id", "candle_start"],
        open_price="min_by(price, ts)",
        high_price="max(price)",
        low_price="min(price)",
        close_price="max_by(price, ts)",
        n_points="count(*)",
    )
