"""Price features: momentum, volatility, position in the range and moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.features.price_series import price_series
from oddsmith.features.price_tails import (
    chunk_price_series,
    compute_final_tails,
    collect_recent_prices,
    compute_latest_tails,
    compute_running_tails,
)
from oddsmith.functions.numbers import (
    FLOAT_TOLERANCE,
    array_sum,
    snap_to_zero,
    finite_or_null,
)
from oddsmith.operators.frames import with_columns, project, summarise, union_all
from oddsmith.operators.history import history_keys
from oddsmith.operators.ordered import CHUNK_COL, IS_SPLIT_COL, CUMULATIVE_FRAME, over

WINDOW_SIZES = (7, 14, 30)
RANGE_WINDOW_SIZES = (30, 60)
MOVING_AVERAGE_WINDOW_SIZES = (7, 30)

# The feature expressions use these statistics, which include the current row: price, n_points,
# back_N (the Nth most recent price), low_N, high_N, mean_N, and deviation_N (standard deviation of
# returns; NaN if undefined).
MOMENTUM = {f"price_momentum_{size}d": f"price - back_{size}" for size in WINDOW_SIZES}
VOLATILITY = {
    f"volatility_{size}d": snap_to_zero(finite_or_null(f"deviation_{size}"))
    for size in WINDOW_SIZES
}
RANGE_AND_CROSSOVER = {
    **{
        f"price_percentile_{size}d": f"""CASE
            WHEN n_points < {size} THEN NULL
            WHEN high_{size} = low_{size} THEN 0.5D
            ELSE {snap_to_zero(f"(price - low_{size}) / (high_{size} - low_{size})")} END"""
        for size in RANGE_WINDOW_SIZES
    },
    "ma_7_30_crossover": f"IF(n_points >= 30, {snap_to_zero('mean_7 - mean_30')}, NULL)",
    "price_above_ma30": f"IF(n_points >= 30, int(price - mean_30 > {FLOAT_TOLERANCE}), NULL)",
}
EXTREMITY = {
    "price_distance_from_50": "abs(price - 0.5D)",
    "is_extreme_price": "int(price < 0.1D OR price > 0.9D)",
}

# Expressions that derive those statistics from the recent_prices and recent_returns arrays.
PRICE_STATISTICS = {
    "price": "get(recent_prices, 0)",
    "n_points": "size(recent_prices)",
    **{f"back_{size}": f"get(recent_prices, {size - 1})" for size in WINDOW_SIZES},
    **{
        f"low_{size}": f"array_min(slice(recent_prices, 1, {size}))"
        for size in RANGE_WINDOW_SIZES
    },
    **{
        f"high_{size}": f"array_max(slice(recent_prices, 1, {size}))"
        for size in RANGE_WINDOW_SIZES
    },
    **{
        f"mean_{n}": f"{array_sum(f'slice(recent_prices, 1, {n})')} / {n}"
        for n in MOVING_AVERAGE_WINDOW_SIZES
    },
}
RETURN_MEANS = {
    f"mean_return_{n}": f"{array_sum(f'slice(recent_returns, 1, {n})')} / {n}"
    for n in WINDOW_SIZES
}
RETURN_STDDEVS = {
    f"deviation_{n}": f"""IF(size(recent_returns) < {n}, double('NaN'), sqrt(aggregate(
        slice(recent_returns, 1, {n}), 0D,
        (total, r) -> total + (r - mean_return_{n}) * (r - mean_return_{n})) / {n - 1}))"""
    for n in WINDOW_SIZES
}


def with_price_statistics(tails: DataFrame) -> DataFrame:
    """Add the price statistics used by the feature expressions, derived from ``recent_prices``."""
    return with_columns(tails, **PRICE_STATISTICS)


def _with_return_statistics(tails: DataFrame) -> DataFrame:
    return with_columns(with_columns(tails, **RETURN_MEANS), **RETURN_STDDEVS)


def price_momentum(prices: DataFrame) -> DataFrame:
    """Compute each market's price count, latest price, momentum and extreme-price features."""
    series = price_series(prices)
    price_counts = summarise(series, ["market_id"], n_prices="count(price)")
    return project(
        with_price_statistics(collect_recent_prices(series, max(WINDOW_SIZES))).join(
            price_counts, "market_id"
        ),
        "market_id",
        "n_prices",
        current_price="price",
        **MOMENTUM,
        **EXTREMITY,
    )


def compute_price_range_and_crossover(prices: DataFrame) -> DataFrame:
    """Compare each market's latest price with its recent range and moving averages."""
    tails = collect_recent_prices(price_series(prices), max(RANGE_WINDOW_SIZES))
    return project(with_price_statistics(tails), "market_id", **RANGE_AND_CROSSOVER)


def compute_price_volatility(prices: DataFrame) -> DataFrame:
    """Compute each market's number of returns and the volatility of the last 7, 14 and 30."""
    tails = compute_final_tails(chunk_price_series(prices))
    return project(
        _with_return_statistics(tails), "market_id", "n_returns", **VOLATILITY
    )


def price_features(prices: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Compute the 13 price features."""
    if cutoffs is None:
        tails = compute_latest_tails(prices)
    else:
        tails = compute_running_tails(chunk_price_series(prices, cutoffs))
        tails = tails.filter("day IS NOT NULL AND size(recent_prices) > 0")
    return project(
        _with_return_statistics(with_price_statistics(tails)),
        *history_keys(cutoffs),
        current_price="price",
        **MOMENTUM,
        **VOLATILITY,
        **RANGE_AND_CROSSOVER,
        **EXTREMITY,
    )


def _build_lookback_rows(chunked: DataFrame) -> DataFrame:
    """Return the preceding prices and return stddevs for each chunk after a market's first."""
    tails = with_columns(
        _with_return_statistics(compute_running_tails(chunked.filter(IS_SPLIT_COL))),
        **{CHUNK_COL: f"lag({CHUNK_COL}) {over(['market_id'], ['age'])}"},
    )
    return tails.filter(f"{CHUNK_COL} IS NOT NULL").selectExpr(
        "market_id",
        CHUNK_COL,
        f"struct({', '.join(f'deviation_{size}' for size in WINDOW_SIZES)}) AS standing",
        "posexplode(reverse(recent_prices)) AS (place, price)",
    )


def compute_rolling_price_features(prices: DataFrame) -> DataFrame:
    """Compute momentum, volatility, range and crossover features as of every price timestamp."""

    def window(frame: str = "") -> str:
        return over(["market_id", CHUNK_COL], ["ts NULLS FIRST", "place"], frame)

    def trailing_window(size: int) -> str:
        return window(f"ROWS {size - 1} PRECEDING")

    rolling_exprs = {
        "n_points": f"row_number() {window()}",
        "low_30": f"min(price) {trailing_window(30)}",
        "high_30": f"max(price) {trailing_window(30)}",
        **{
            f"mean_{size}": f"sum(price) {trailing_window(size)} / {size}"
            for size in MOVING_AVERAGE_WINDOW_SIZES
        },
    }
    stddev_overrides = {}
    carry_forward_exprs = {
        "low_60": f"least(low_30, lag(low_30, 30) {window()})",
        "high_60": f"greatest(high_30, lag(high_30, 30) {window()})",
    }
    for size in WINDOW_SIZES:
        stddev_col = f"deviation_{size}"
        rolling_exprs[f"back_{size}"] = f"lag(price, {size - 1}) {window()}"
        rolling_exprs[stddev_col] = f"stddev_samp(step) {trailing_window(size)}"
        # A run of zero prices adds no returns, so forward-fill the last standard deviation.
        stddev_overrides[stddev_col] = f"""CASE
            WHEN ts IS NULL THEN standing.{stddev_col}
            WHEN price = 0 AND previous = 0 THEN NULL
            ELSE {stddev_col} END"""
        carry_forward_exprs[stddev_col] = (
            f"last({stddev_col}, true) {window(CUMULATIVE_FRAME)}"
        )

    chunked = chunk_price_series(prices)
    padded = union_all([chunked, _build_lookback_rows(chunked)])
    with_previous = with_columns(padded, previous=f"lag(price) {window()}")
    # NaN invalidates any window that includes the first row or a row whose previous price is 0.
    # If such a window ends on a return, it is either incomplete or contains an infinite return.
    returns_df = with_columns(
        with_previous, step="IF(previous > 0, price / previous - 1, double('NaN'))"
    )
    stats_df = with_columns(
        with_columns(with_columns(returns_df, **rolling_exprs), **stddev_overrides),
        **carry_forward_exprs,
    ).filter("ts IS NOT NULL")
    feature_exprs = MOMENTUM | VOLATILITY | RANGE_AND_CROSSOVER
    return project(stats_df, "market_id", "ts", "price", **feature_exprs)
