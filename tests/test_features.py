"""Test feature computations on synthetic time series with known expected values."""

import json
import statistics

import pytest

from oddsmith.features import assembly, prices, sentiment, snapshots, trading, trends
from oddsmith.features.catalog import CATALOG, FEATURE_NAMES
from oddsmith.features.price_series import build_price_candles
from oddsmith.operators.frames import create_local_df, project
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    day,
    collect_single_row,
    collect_dicts,
    table,
)


def create_price_history_df(spark, **series):
    points = [
        {
            "market_id": market_id,
            "ts": at(hours=step),
            "price": price,
            "fetched_at": at(99),
        }
        for market_id, values in series.items()
        for step, price in enumerate(values)
    ]
    return table(spark, "price_history", points)


def create_search_interest_df(spark, **series):
    points = [
        {
            "market_id": "m",
            "keyword": keyword,
            "interest_date": day(step),
            "interest_value": value,
        }
        for keyword, values in series.items()
        for step, value in enumerate(values)
    ]
    return table(spark, "search_interest", points)


def test_catalog_has_53_distinct_features():
    assert [len(family) for family in CATALOG.values()] == [22, 14, 9, 8]
    assert len(set(FEATURE_NAMES)) == 53


def test_price_features_require_full_row_based_windows(spark):
    rising_prices = [step / 100 for step in range(1, 31)]
    history_df = create_price_history_df(
        spark,
        six=rising_prices[:6],
        seven=rising_prices[:7],
        thirty=rising_prices,
        flat=[0.1] * 30,
    )
    actual = collect_by_key(prices.price_features(history_df), "market_id")
    assert actual["six"]["price_momentum_7d"] is None
    assert actual["seven"]["price_momentum_7d"] == pytest.approx(0.06)
    assert actual["seven"]["volatility_7d"] is None
    columns = ("price_percentile_30d", "price_percentile_60d", "price_above_ma30")
    assert [actual["thirty"][name] for name in columns] == [1, None, 1]
    assert [actual["flat"][name] for name in columns] == [0.5, None, 0]
    assert (actual["flat"]["volatility_14d"], actual["flat"]["is_extreme_price"]) == (
        0,
        0,
    )


def test_volatility_lookback_skips_long_run_of_zero_prices(spark):
    alternating_prices = [0.5, 0.25] * 4
    history_df = create_price_history_df(
        spark,
        sunk=alternating_prices + [0.0] * 500,
        revived=[*alternating_prices, 0.0, 0.5] + [0.0] * 500,
    )
    expected = statistics.stdev([1, -0.5] * 3 + [-1])
    actual = collect_by_key(prices.compute_price_volatility(history_df), "market_id")
    assert (actual["sunk"]["n_returns"], actual["revived"]["n_returns"]) == (8, 10)
    assert actual["sunk"]["volatility_7d"] == pytest.approx(expected)
    assert actual["revived"]["volatility_7d"] is None
    rolling = collect_by_key(
        prices.compute_rolling_price_features(history_df), "market_id", "ts"
    )
    assert rolling["sunk", at(hours=507)]["volatility_7d"] == pytest.approx(expected)
    assert rolling["revived", at(hours=507)]["volatility_7d"] is None


def test_daily_candles_are_aligned_to_utc(spark):
    history_df = create_price_history_df(spark, m=[0.5, 0.9, 0.1, *[0.3] * 21, 0.7])
    first_candle = collect_by_key(
        build_price_candles(history_df, 1440), "candle_start"
    )[at()]
    assert list(first_candle.values())[2:] == [0.5, 0.9, 0.1, 0.3, 24]
    with pytest.raises(ValueError, match="minutes"):
        build_price_candles(history_df, 7)


def test_days_without_trades_count_as_zero_volume(spark):
    trade_days = {"gap": [0, 7], "week": [0, 6], "even": range(8)}
    trades = [
        {
            "trade_id": f"{market_id}{n}",
            "market_id": market_id,
            "ts": at(n),
            "price": 0.5,
            "size": 0.1,
        }
        for market_id, offsets in trade_days.items()
        for n in offsets
    ]
    actual = collect_by_key(
        trading.trade_features(table(spark, "trades", trades)), "market_id"
    )
    volumes = [0.1, 0, 0, 0, 0, 0, 0, 0.1]
    expected = (0.1 - statistics.mean(volumes)) / statistics.stdev(volumes)
    assert [
        actual[market_id]["volume_zscore"] for market_id in trade_days
    ] == pytest.approx([expected, None, 0])


def test_depth_uses_first_five_levels_and_spread_uses_all_levels(spark):
    bids = [{"price": "0.1", "size": "2"}] * 5 + [{"price": "0.55", "size": "900"}]
    book = {
        "book_id": 1,
        "market_id": "m",
        "bids": bids,
        "asks": [{"price": "0.58", "size": ""}],
    }
    row = collect_single_row(trading.book_features(table(spark, "order_books", [book])))
    assert list(row.values())[2:] == pytest.approx([0.03, 10, 0, 1])


def test_sentiment_drift_handles_midpoint_within_duplicate_rows(spark):
    scores_by_market = {"ten": [0.5] * 10, "eleven": [-0.5] + [0.25] * 9 + [1.0]}
    scores = [
        {"market_id": market_id, "source": "news", "ts": at(), "vader_compound": value}
        for market_id, series in scores_by_market.items()
        for value in series
    ]
    actual = collect_by_key(
        sentiment.compute_sentiment_drift(table(spark, "sentiment_scores", scores)),
        "market_id",
    )
    series = scores_by_market["eleven"]
    assert actual["ten"]["sentiment_momentum"] is None
    assert actual["eleven"]["sentiment_momentum"] == pytest.approx(2.25 / 6 - 0.5 / 5)
    slope = statistics.linear_regression(range(11), series).slope
    assert actual["eleven"]["sentiment_slope"] == pytest.approx(slope)


def test_trend_breakout_flag_and_keyword_selection(spark):
    interest_df = create_search_interest_df(
        spark, apple=[10] * 29 + [90], Zebra=[0] * 30
    )
    fallback = collect_single_row(
        trends.trend_features(interest_df, preferred_keyword="absent")
    )
    assert (fallback["keyword"], fallback["trend_breakout_flag"]) == ("Zebra", 0)
    assert (fallback["trend_peak_ratio"], fallback["trend_relative_volume"]) == (0, 1)
    preferred = collect_single_row(
        trends.trend_features(interest_df, preferred_keyword="apple")
    )
    assert (preferred["keyword"], preferred["trend_breakout_flag"]) == ("apple", 1)


def test_point_in_time_features_match_truncated_history(spark):
    rows_by_table = generate_edge_case_tables(seed=11)
    cutoff = day(20)
    time_columns = {
        "price_history": "ts",
        "trades": "ts",
        "sentiment_scores": "ts",
        "order_books": "fetched_at",
        "search_interest": "interest_date",
    }
    full_tables = {
        name: table(spark, name, rows_by_table[name]) for name in time_columns
    }
    truncated_tables = {
        name: table(
            spark,
            name,
            [r for r in rows_by_table[name] if str(r[column])[:10] <= str(cutoff)],
        )
        for name, column in time_columns.items()
    }
    markets_df = table(spark, "markets", rows_by_table["markets"])
    snapshot_keys_df = project(
        markets_df, "market_id", snapshot_date=f"DATE '{cutoff}'"
    )
    assert_same_rows(
        collect_dicts(
            assembly.build_features_as_of(snapshot_keys_df, full_tables).drop(
                "snapshot_date"
            )
        ),
        collect_dicts(assembly.build_features(markets_df, truncated_tables)),
    )


def test_snapshots_are_strict_json_and_round_trip_exactly(spark):
    values = dict.fromkeys(FEATURE_NAMES, 0.1 + 0.2) | {"vwap": None, "spread": 1e-300}
    schema = "market_id string, snapshot_date date, " + ", ".join(
        f"{n} double" for n in values
    )
    row_with_nan = values | {
        "market_id": "m",
        "snapshot_date": day(),
        "vwap": float("nan"),
    }
    snapshots_df = snapshots.to_snapshots(
        create_local_df(spark, [row_with_nan], schema)
    )
    assert (
        json.loads(
            collect_single_row(snapshots_df)["features"], parse_constant=pytest.fail
        )
        == values
    )
    assert collect_single_row(snapshots.parse_features(snapshots_df)) == values
