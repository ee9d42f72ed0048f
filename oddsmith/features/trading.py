"""Features from trades and order books."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import array_sum, snap_to_zero, is_finite
from oddsmith.functions.times import utc_day
from oddsmith.ingestion.market_data import normalise_order_books
from oddsmith.operators.frames import with_columns, keep_latest, project, summarise
from oddsmith.operators.history import aggregate_as_of, history_keys, summarise_history

DEPTH_LEVELS = 5
MIN_ZSCORE_DAYS = 8
# Daily volumes count as equal if they differ only by floating-point rounding error.
_VOLUME_TOLERANCE = 1e-12


def daily_trading(trades: DataFrame) -> DataFrame:
    """Aggregate trade count, volume and turnover per market and UTC day, in batch or streaming.

    Trades without a timestamp or a finite price and size are dropped. Trades are immutable, so
    ``distinct`` is enough to deduplicate them.
    """
    valid_trades = trades.filter(
        f"ts IS NOT NULL AND {is_finite('price')} AND {is_finite('size')}"
    )
    return summarise(
        project(
            valid_trades, "trade_id", "market_id", "price", "size", day=utc_day("ts")
        ).distinct(),
        ["market_id", "day"],
        trade_count="count(*)",
        volume="sum(size)",
        turnover="sum(price * size)",
    )


def trade_features(trades: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Compute trade count, volume, VWAP and the z-score of the last trading day's volume.

    Days without trades count as volume 0. They enter the variance in closed form, as a second
    sample of zeros, which avoids generating a date spine.
    """
    history = summarise_history(
        with_columns(daily_trading(trades), trading_day="day"),
        cutoffs,
        trade_count_24h="sum(trade_count)",
        volume_total="sum(volume)",
        turnover_total="sum(turnover)",
        first_day="min(trading_day)",
        last_day="max(trading_day)",
        last_day_volume="max_by(volume, trading_day)",
        active_days="count(volume)",
        active_variance="var_pop(volume)",
    )
    active_history = with_columns(
        history.filter("active_days > 0"), n_days="datediff(last_day, first_day) + 1"
    )
    zero_volume_term = (
        "pow(volume_total / active_days, 2) * (n_days - active_days) / n_days"
    )
    sum_of_squares = f"active_days * (active_variance + {zero_volume_term})"
    moments = with_columns(
        active_history,
        daily_mean="volume_total / n_days",
        daily_deviation=f"sqrt(try_divide({sum_of_squares}, n_days - 1))",
    )
    return project(
        moments,
        *history_keys(cutoffs),
        *("trade_count_24h", "volume_total", "n_days", "last_day_volume"),
        volume_mean="volume_total / trade_count_24h",
        vwap="try_divide(turnover_total, volume_total)",
        volume_zscore=f"""CASE
            WHEN n_days < {MIN_ZSCORE_DAYS} THEN NULL
            WHEN daily_deviation <= {_VOLUME_TOLERANCE} * abs(daily_mean) THEN 0D
            ELSE {snap_to_zero("(last_day_volume - daily_mean) / daily_deviation")} END""",
    )


def book_features(books: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Compute the spread, depth and imbalance of the latest order book.

    Books are deduplicated first, so only the retained ones are parsed.
    """
    keys = history_keys(cutoffs)
    latest = keep_latest(
        with_columns(books, day=utc_day("fetched_at")), keys, ["fetched_at", "book_id"]
    )
    depths = {
        f"{side}_depth": array_sum(
            f"array_compact(slice({side}s, 1, {DEPTH_LEVELS}).size)"
        )
        for side in ("bid", "ask")
    }
    imbalance = snap_to_zero("(bid_depth - ask_depth) / (bid_depth + ask_depth)")
    features = with_columns(
        project(normalise_order_books(latest), *keys, "book_id", "spread", **depths),
        bid_ask_imbalance=f"IF(bid_depth + ask_depth > 0, {imbalance}, 0D)",
    )
    if cutoffs is None:
        return features
    daily = project(features, *keys, book=f"struct(* EXCEPT ({', '.join(keys)}))")
    books_as_of = aggregate_as_of(
        daily, cutoffs, ["market_id"], {"latest": "last(book, true)"}
    )
    return books_as_of.filter("latest IS NOT NULL").select(*keys, "latest.*")
