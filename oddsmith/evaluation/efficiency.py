"""Market efficiency tests. In an efficient market, daily signals do not predict later prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import MIN_SAMPLES
from oddsmith.features.price_series import compute_daily_close, filter_valid_prices
from oddsmith.features.sentiment import daily_sentiment
from oddsmith.features.trends import deduplicate_interest
from oddsmith.functions.numbers import FLOAT_TOLERANCE, snap_to_zero, double
from oddsmith.operators.frames import with_columns, project, summarise, union_all
from oddsmith.operators.ordered import UNBOUNDED_FRAME, over

SIGNALS = ("price", "sentiment", "interest")


def aggregate_daily_signals(
    prices: DataFrame, scores: DataFrame, interest: DataFrame
) -> DataFrame:
    """Return the closing price, mean sentiment and primary keyword interest per market and day.

    Each table is first aggregated to daily grain, so downstream row counts per market are bounded
    by the number of days.
    """
    keys = ["market_id", "day"]
    unioned = union_all(
        [
            compute_daily_close(filter_valid_prices(prices)).select(*keys, "price"),
            project(daily_sentiment(scores), *keys, sentiment="vader_mean"),
            project(
                deduplicate_interest(interest), *keys, searched="struct(keyword, value)"
            ),
        ]
    )
    merged = summarise(
        unioned,
        keys,
        price="max(price)",
        sentiment="max(sentiment)",
        searched="min(searched)",
    )
    primary_keyword = (
        f"min(searched.keyword) {over(['market_id'], ['day'], UNBOUNDED_FRAME)}"
    )
    signals = with_columns(
        merged,
        interest=f"IF(searched.keyword = {primary_keyword}, searched.value, NULL)",
    )
    return signals.select(*keys, *SIGNALS)


def compute_efficiency_signals(
    daily: DataFrame, markets: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Correlate daily signal changes with later price moves, by category, signal and horizon.

    Horizons are in days. Each pair requires the signal on a given day and the previous day, and
    the price on that day and exactly one horizon later. Missing values are not forward-filled.
    Groups with fewer than ``MIN_SAMPLES`` pairs are dropped.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError("horizons must be one or more positive numbers of days")
    horizons = sorted(set(horizons))

    def value_at_offset(column: str, offset: str) -> str:
        frame = f"RANGE BETWEEN {offset} AND {offset}"
        return f"max({column}) {over(['market_id'], ['day'], frame)}"

    changes = [
        f"'{name}', {name} - {value_at_offset(name, '1 PRECEDING')}" for name in SIGNALS
    ]
    moves = [
        f"{days}, {value_at_offset('price', f'{days} FOLLOWING')} - price"
        for days in horizons
    ]
    deltas = project(
        daily,
        "market_id",
        changes=f"map({', '.join(changes)})",
        moves=f"map({', '.join(moves)})",
    )
    pairs = (
        deltas.join(markets.select("market_id", "category"), "market_id")
        .selectExpr("*", "explode(changes) AS (signal, x)")
        .selectExpr("*", "explode(moves) AS (horizon_days, y)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    group_keys = ["category", "signal", "horizon_days"]
    moments = summarise(
        pairs,
        group_keys,
        n_pairs="count(*)",
        n_markets="count(DISTINCT market_id)",
        spread_x="stddev_pop(x)",
        spread_y="stddev_pop(y)",
        covariance="covar_pop(x, y)",
    )
    null_if_constant = (
        f"IF(least(spread_x, spread_y) >= {double(FLOAT_TOLERANCE)}, {{}}, NULL)".format
    )
    return project(
        moments.filter(f"n_pairs >= {MIN_SAMPLES}"),
        *(*group_keys, "n_pairs", "n_markets"),
        correlation=null_if_constant(
            snap_to_zero("try_divide(covariance, spread_x * spread_y)")
        ),
        slope=null_if_constant(
            snap_to_zero("try_divide(covariance, spread_x * spread_x)")
        ),
    )
