"""Evaluation of market prices as forecasts, on their own and as a baseline for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.evaluation.bias import with_half_open_bins
from oddsmith.evaluation.forecasts import ACCURACY_AGGS, SKILL_SCORE, improvement_pct
from oddsmith.features.price_series import (
    REVISION_ORDER,
    compute_daily_close,
    filter_valid_prices,
)
from oddsmith.functions.numbers import snap_to_zero
from oddsmith.functions.times import MICROS_PER_DAY, micros_between, utc_day
from oddsmith.ingestion.listings import get_market_outcomes
from oddsmith.operators.frames import with_columns, keep_latest, project, summarise
from oddsmith.operators.history import aggregate_as_of
from oddsmith.operators.joins import join_lookup

LEAD_DAYS = (1, 7, 30, 90, 365)


def _label_price_points(prices: DataFrame, markets: DataFrame) -> DataFrame:
    outcomes = get_market_outcomes(markets, "end_date").filter("end_date IS NOT NULL")
    return with_columns(
        join_lookup(filter_valid_prices(prices), outcomes, ["market_id"]), y="outcome"
    )


def compute_price_accuracy(
    prices: DataFrame, markets: DataFrame, lead_days: Sequence[int] = LEAD_DAYS
) -> DataFrame:
    """Score the latest price as of each lead time before a market's end against its outcome."""
    leads = sorted(set(map(int, lead_days)), reverse=True)
    micros_to_end = micros_between("ts", "end_date")
    cases = " ".join(
        f"WHEN {micros_to_end} >= {lead * MICROS_PER_DAY} THEN {lead}" for lead in leads
    )
    bucketed = with_columns(
        _label_price_points(prices, markets), band=f"CASE {cases} END"
    )
    # Keep the latest price per market and band. Shorter leads with no later price fall back to it.
    eligible = bucketed.filter("band IS NOT NULL")
    closes = keep_latest(eligible, ["market_id", "band"], ["ts", *REVISION_ORDER])
    candidates = with_columns(
        closes, lead_days=f"explode(array({', '.join(map(str, leads))}))"
    )
    forecasts = summarise(
        candidates.filter("lead_days <= band"),
        ["market_id", "lead_days", "y"],
        p="max_by(price, ts)",
    )
    return project(
        summarise(forecasts, ["lead_days"], **ACCURACY_AGGS),
        *(
            "lead_days",
            "n_samples AS n_markets",
            "brier_score",
            "mean_prediction AS mean_price",
        ),
        "base_rate",
        skill_score=SKILL_SCORE,
    )


def compute_price_longshot_bias(
    prices: DataFrame, markets: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the favourite-longshot bias of daily closing prices before each market's end."""
    closes = compute_daily_close(
        _label_price_points(prices, markets).filter("ts < end_date")
    )
    bins = summarise(
        with_half_open_bins(with_columns(closes, p="price"), n_bins),
        ["bin"],
        n_samples="count(*)",
        n_markets="count(DISTINCT market_id)",
        mean_price="avg(p)",
        actual_freq="avg(y)",
    )
    return with_columns(bins, bias=snap_to_zero("mean_price - actual_freq"))


def compare_models_to_market(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each model with the market price as of 00:00 UTC on the prediction date."""
    next_midnight = utc_day(f"timestamp_micros(unix_micros(ts) + {MICROS_PER_DAY - 1})")
    opening_prices = compute_daily_close(
        filter_valid_prices(prices), next_midnight
    ).select("market_id", "day", "price")
    daily_errors = summarise(
        with_columns(forecasts.filter("market_id IS NOT NULL"), day="prediction_date"),
        ["market_id", "day", "model_name", "y"],
        n="count(*)",
        squared_error="sum((p - y) * (p - y))",
    )
    with_quotes = aggregate_as_of(
        opening_prices, daily_errors, ["market_id"], {"quote": "last(price, true)"}
    )
    totals = summarise(
        with_quotes.filter("quote IS NOT NULL"),
        ["model_name"],
        n_samples="sum(n)",
        model_brier="sum(squared_error) / sum(n)",
        market_brier="sum(n * (quote - y) * (quote - y)) / sum(n)",
    )
    return with_columns(
        totals, improvement_pct=improvement_pct("model_brier", "market_brier")
    )
