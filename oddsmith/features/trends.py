"""Features from search interest. Each series has one value per date, which bounds its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.features.catalog import TREND_FEATURES
from oddsmith.functions.numbers import array_sum, snap_to_zero
from oddsmith.operators.frames import (
    with_columns,
    keep_latest,
    project,
    summarise,
    top_per_group,
)
from oddsmith.operators.history import aggregate_as_of

SHORT, LONG = 7, 30

_SERIES_KEYS = ["market_id", "keyword"]
_SERIES_AGGS = {
    "n_points": "count(value)",
    "trend_mean": "avg(value)",
    "trend_max": "max(value)",
}


def _select_valid_interest(interest: DataFrame) -> DataFrame:
    valid_df = interest.filter("market_id IS NOT NULL AND interest_value IS NOT NULL")
    return project(
        valid_df,
        *_SERIES_KEYS,
        "fetched_at",
        day="interest_date",
        value="double(interest_value)",
    )


def deduplicate_interest(interest: DataFrame) -> DataFrame:
    """Keep the latest fetched value per market, keyword and date, breaking ties by highest value.

    Repartitions by series so that downstream windows over a series avoid a second shuffle.
    """
    partitioned = _select_valid_interest(interest).repartition(*_SERIES_KEYS)
    return keep_latest(
        partitioned, [*_SERIES_KEYS, "day"], ["fetched_at", "value"]
    ).drop("fetched_at")


def _slope(span: int, skipped: int = 0) -> str:
    """Return the least-squares slope of the ``span`` values before the ``skipped`` newest ones."""
    values = f"slice(recent_value, {skipped + 1}, {span})"
    numerator = array_sum(
        f"transform({values}, (value, age) -> value * ({(span - 1) / 2}D - age))"
    )
    denominator = span * (span * span - 1) / 12
    return f"IF(n_points >= {span + skipped}, {numerator} / {denominator}D, NULL)"


def _with_trend_features(series: DataFrame) -> DataFrame:
    stats = with_columns(
        series,
        trend_current="get(recent_value, 0)",
        trend_slope_7d=_slope(SHORT),
        trend_slope_30d=_slope(LONG),
        earlier_slope=_slope(SHORT, skipped=SHORT),
        sum_short=array_sum(f"slice(recent_value, 1, {SHORT})"),
        sum_long=array_sum("recent_value"),
        squares_long=array_sum("transform(recent_value, value -> value * value)"),
    )
    # Test current > mean + 2 * stddev without division or sqrt, so whole numbers compare exactly.
    scaled_diff = f"({LONG} * trend_current - sum_long)"
    scaled_variance = f"({LONG} * squares_long - sum_long * sum_long)"
    is_breakout = f"{scaled_diff} > 0 AND {LONG - 1} * {scaled_diff} * {scaled_diff} > {4 * LONG} * {scaled_variance}"
    return with_columns(
        stats,
        trend_acceleration=snap_to_zero("trend_slope_7d - earlier_slope"),
        trend_peak_ratio="IF(trend_max > 0, trend_current / trend_max, 0D)",
        trend_breakout_flag=f"int(n_points >= {LONG} AND {is_breakout})",
        trend_relative_volume=f"""CASE
            WHEN n_points < {LONG} THEN NULL
            WHEN sum_long > 0 THEN (sum_short / {SHORT}) / (sum_long / {LONG})
            ELSE 1D END""",
    )


def _summarise_series(interest: DataFrame) -> DataFrame:
    ranked = with_columns(
        deduplicate_interest(interest),
        age="row_number() OVER (PARTITION BY market_id, keyword ORDER BY day DESC)",
    )
    recent_values = (
        f"sort_array(collect_list(IF(age <= {LONG}, struct(age, value), NULL))).value"
    )
    return summarise(ranked, _SERIES_KEYS, recent_value=recent_values, **_SERIES_AGGS)


def keyword_features(interest: DataFrame) -> DataFrame:
    """Compute the series length and the nine trend features per market and keyword."""
    return _with_trend_features(_summarise_series(interest)).select(
        *_SERIES_KEYS, "n_points", *TREND_FEATURES
    )


def trend_features(
    interest: DataFrame,
    cutoffs: DataFrame | None = None,
    preferred_keyword: str | None = None,
) -> DataFrame:
    """Compute the nine trend features for each market's primary ``keyword``.

    The primary keyword is ``preferred_keyword`` if the market has values for it, and otherwise the
    first keyword with values in code point order.
    """
    priority = F.struct(~F.equal_null("keyword", F.lit(preferred_keyword)), "keyword")
    if cutoffs is None:
        prioritised = _summarise_series(interest).withColumn("priority", priority)
        primary = top_per_group(prioritised, ["market_id"], "priority", 1, "rank")
        return _with_trend_features(primary).select(*_SERIES_KEYS, *TREND_FEATURES)

    first_seen = summarise(
        _select_valid_interest(interest), _SERIES_KEYS, day="min(day)"
    )
    daily_priority = summarise(
        first_seen.withColumn("priority", priority),
        ["market_id", "day"],
        priority="min(priority)",
    )
    priority_as_of = aggregate_as_of(
        daily_priority, cutoffs, ["market_id"], {"best": "min(priority)"}
    )
    keyword_cutoffs = priority_as_of.filter("best IS NOT NULL").select(
        "market_id", "day", "best.keyword"
    )
    series = deduplicate_interest(interest)
    primary = aggregate_as_of(
        series, keyword_cutoffs, _SERIES_KEYS, _SERIES_AGGS, recent=("value", LONG)
    )
    return _with_trend_features(primary).select(
        "market_id", "day", "keyword", *TREND_FEATURES
    )
