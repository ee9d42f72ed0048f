"""Daily activity per market, aggregated from the indexed store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from oddsmith.features.price_series import IS_VALID_PRICE, REVISION_ORDER
from oddsmith.functions.numbers import snap_to_zero, in_range_or_null
from oddsmith.operators.frames import summarise, union_all
from oddsmith.sources.indexed import IndexedStore

_KEYS = ["market_id", "day"]
_LAST_POINT = (
    f"max(IF({IS_VALID_PRICE}, struct(ts, {', '.join(REVISION_ORDER)}), NULL))"
)
_AGGS_BY_TABLE = {
    "price_history": {"n_prices": "count(*)", "price": f"{_LAST_POINT}.price"},
    "sentiment_scores": {
        "n_mentions": "count(*)",
        "vader_mean": snap_to_zero(f"avg({in_range_or_null('vader_compound', -1, 1)})"),
    },
    "feature_store": {"n_snapshots": "count(*)"},
    "predictions": {"n_forecasts": "count(*)"},
}
_COUNT_COLUMNS = ("n_prices", "n_mentions", "n_snapshots", "n_forecasts")


def aggregate_daily_activity(
    store: IndexedStore, market_id: str | None = None, day: date | None = None
) -> DataFrame:
    """Return row counts, closing price and mean sentiment per stored market and day with data.

    Each table is aggregated within its buckets, so only the daily aggregates are shuffled.
    """
    daily_aggs = union_all(
        summarise(
            store.read(name, market_id, day).filter("day IS NOT NULL"), _KEYS, **aggs
        )
        for name, aggs in _AGGS_BY_TABLE.items()
    )
    count_aggs = {name: f"nvl(sum({name}), 0)" for name in _COUNT_COLUMNS}
    merged = summarise(
        daily_aggs,
        _KEYS,
        **count_aggs,
        price="max(price)",
        vader_mean="max(vader_mean)",
    )
    joined = merged.join(store.read("markets", market_id), "market_id")
    return joined.select(*_KEYS, "category", *_COUNT_COLUMNS, "price", "vader_mean")


def find_market_with_most_prices(store: IndexedStore) -> str | None:
    """Return the market ID with the most price rows (lowest on ties), or None if there is none."""
    price_counts = summarise(store.read("price_history"), ["market_id"], n="count(*)")
    market_counts = (
        store.read("markets")
        .select("market_id")
        .join(price_counts, "market_id", "left")
    )
    top_row = market_counts.orderBy(market_counts["n"].desc(), "market_id").first()
    return top_row and top_row.market_id
