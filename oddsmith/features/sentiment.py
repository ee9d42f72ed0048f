"""Sentiment features from scored mentions: level, dispersion, activity and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.features.catalog import SENTIMENT_FEATURES
from oddsmith.features.price_series import compute_daily_close, filter_valid_prices
from oddsmith.functions.numbers import snap_to_zero, in_range_or_null
from oddsmith.functions.times import utc_day
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.history import history_keys, summarise_history
from oddsmith.operators.ordered import PRECEDING_FRAME, over, with_running_totals
from oddsmith.runtime import materialize

NAMED_SOURCES = ("reddit", "twitter")
# Scores within this distance of 0 count as neither positive nor negative.
NEUTRAL_THRESHOLD = 0.05
MIN_DRIFT_MENTIONS = 11

_DRIFT_TOLERANCE = 1e-12
_POSITIONS_PER_BUCKET = 1024
# 2^14 registers keep the standard error of the distinct count under 1%.
_HLL_PRECISION_BITS = 14

_POLARITY_COUNTS = {
    "positive_count": f"count_if(v > {NEUTRAL_THRESHOLD}D)",
    "negative_count": f"count_if(v < -{NEUTRAL_THRESHOLD}D)",
}


def mentions(scores: DataFrame) -> DataFrame:
    """Select the scores that have a market id, setting out-of-range ``v`` and ``bert`` to null."""
    return project(
        scores.filter("market_id IS NOT NULL"),
        *("market_id", "ts", "text_id", "source"),
        day=utc_day("ts"),
        v=in_range_or_null("vader_compound", -1, 1),
        bert=in_range_or_null("bert_score", 0, 1),
        weight="greatest(score, 1)",
    )


def _sum_as_of_cutoffs(daily: DataFrame, cutoffs: DataFrame) -> DataFrame:
    sums = {
        name: f"sum({name})"
        for name in daily.columns
        if name not in ("market_id", "day")
    }
    return summarise_history(daily, cutoffs, **sums).filter("mention_count > 0")


def _aggregate_level_sums(scores: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    source_aggs = {}
    for source in NAMED_SOURCES:
        source_aggs[f"mention_count_{source}"] = f"count_if(source = '{source}')"
        source_aggs[f"n_{source}"] = f"count(IF(source = '{source}', v, NULL))"
        source_aggs[f"sum_{source}"] = f"sum(IF(source = '{source}', v, NULL))"
    sums = summarise(
        mentions(scores),
        history_keys(cutoffs),
        mention_count="count(*)",
        instants="count(DISTINCT ts)",
        n_v="count(v)",
        sum_v="sum(v)",
        squares="var_pop(v) * count(v)",
        sum_weighted="sum(v * weight)",
        weights="sum(IF(v IS NULL, NULL, weight))",
        n_bert="count(bert)",
        sum_bert="sum(bert)",
        **_POLARITY_COUNTS,
        **source_aggs,
    )
    if cutoffs is None:
        return sums
    # Chan's parallel variance algorithm: each day adds its own sum of squared deviations plus a
    # correction for the difference between its mean and the mean of the preceding days.
    window = over(["market_id"], ["day"], PRECEDING_FRAME)
    prior = with_columns(
        sums, n_prior=f"sum(n_v) {window}", sum_prior=f"sum(sum_v) {window}"
    )
    correction = (
        "pow(sum_v / n_v - sum_prior / n_prior, 2) * n_v * n_prior / (n_v + n_prior)"
    )
    additive = with_columns(
        prior, squares=f"squares + IF(n_v > 0 AND n_prior > 0, {correction}, 0D)"
    )
    return _sum_as_of_cutoffs(additive.select(sums.columns), cutoffs)


def compute_level_and_activity_features(
    scores: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Compute the 12 sentiment features that do not depend on the order of mentions."""
    stddev = f"IF(n_v > 1, {snap_to_zero('sqrt(squares / (n_v - 1))')}, NULL)"
    return project(
        _aggregate_level_sums(scores, cutoffs),
        *history_keys(cutoffs),
        "mention_count",
        *(f"mention_count_{source}" for source in NAMED_SOURCES),
        mention_velocity="mention_count / instants",
        sentiment_mean_vader=snap_to_zero("try_divide(sum_v, n_v)"),
        sentiment_std_vader=stddev,
        sentiment_dispersion=stddev,
        sentiment_weighted_vader=snap_to_zero("try_divide(sum_weighted, weights)"),
        positive_ratio="nvl(try_divide(positive_count, positive_count + negative_count), 0.5D)",
        **{
            f"sentiment_mean_{suffix}": snap_to_zero(
                f"try_divide(sum_{suffix}, n_{suffix})"
            )
            for suffix in ("bert", *NAMED_SOURCES)
        },
    )


def _index_mentions(scores: DataFrame) -> DataFrame:
    """Index mentions in time order, collapsing duplicates into a row spanning ``copies`` positions."""
    mentions_df = mentions(scores)
    order_by = ["ts", "text_id", "v"]
    deduplicated = summarise(mentions_df, ["market_id", *order_by], copies="count(*)")
    weighted = with_columns(
        deduplicated, valued="IF(v IS NULL, 0, copies)", mass="nvl(v, 0D) * copies"
    )
    return with_running_totals(
        weighted,
        ["market_id"],
        order_by,
        ["copies", "valued", "mass"],
        guide=mentions_df,
    )


_MEAN_POSITION = "(copies_before + (copies - 1) / 2)"
_DRIFT_AGGS = {
    "mention_count": "sum(copies)",
    "n_v": "sum(valued)",
    "sum_v": "sum(mass)",
    "sum_x": f"sum(valued * {_MEAN_POSITION})",
    "sum_xx": f"sum(valued * (pow({_MEAN_POSITION}, 2) + (pow(copies, 2) - 1) / 12))",
    "sum_xv": f"sum(mass * {_MEAN_POSITION})",
}
# The running totals on the row containing position ``middle`` give the first half's count and sum.
_CONTAINS_MIDPOINT = "middle >= copies_before AND middle < copies_before + copies"
_FIRST_HALF_TOTALS = {
    "n_early": "valued_before + IF(v IS NULL, 0, middle - copies_before)",
    "sum_early": "mass_before + nvl(v, 0D) * (middle - copies_before)",
}


def _aggregate_drift_sums(scores: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    indexed = _index_mentions(scores)
    if cutoffs is None:
        first_half_aggs = {
            name: f"max({expr}) FILTER (WHERE {_CONTAINS_MIDPOINT})"
            for name, expr in _FIRST_HALF_TOTALS.items()
        }
        return summarise(
            with_columns(indexed, middle="copies_total DIV 2"),
            ["market_id"],
            **_DRIFT_AGGS,
            **first_half_aggs,
        )

    # Each cutoff has its own midpoint. Look it up by joining on position buckets to avoid key skew.
    indexed = materialize(
        indexed.drop("text_id", "copies_total", "valued_total", "mass_total")
    )
    daily = summarise(
        with_columns(indexed, day=utc_day("ts")), ["market_id", "day"], **_DRIFT_AGGS
    )
    totals = with_columns(
        _sum_as_of_cutoffs(daily, cutoffs), middle="mention_count DIV 2"
    )
    bucket_size = _POSITIONS_PER_BUCKET
    buckets = f"sequence(copies_before DIV {bucket_size}, (copies_before + copies - 1) DIV {bucket_size})"
    bucketed = with_columns(indexed, bucket=f"explode({buckets})")
    join_keys = ["market_id", "bucket"]
    joined = (
        with_columns(totals, bucket=f"middle DIV {bucket_size}")
        .repartition(*join_keys)
        .join(bucketed, join_keys)
    )
    return with_columns(joined.filter(_CONTAINS_MIDPOINT), **_FIRST_HALF_TOTALS)


def compute_sentiment_drift(
    scores: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Compute each market's sentiment momentum and least-squares slope.

    Momentum is the mean score of the second half of the mentions minus that of the first half.
    """
    momentum = (
        "try_divide(sum_v - sum_early, n_v - n_early) - try_divide(sum_early, n_early)"
    )
    slope = "try_divide(n_v * sum_xv - sum_x * sum_v, n_v * sum_xx - sum_x * sum_x)"
    has_min_mentions = f"mention_count >= {MIN_DRIFT_MENTIONS}"
    return project(
        _aggregate_drift_sums(scores, cutoffs),
        *history_keys(cutoffs),
        "mention_count",
        sentiment_momentum=f"IF({has_min_mentions}, {snap_to_zero(momentum, _DRIFT_TOLERANCE)}, NULL)",
        sentiment_slope=f"IF({has_min_mentions} AND n_v > 1, {snap_to_zero(slope, _DRIFT_TOLERANCE)}, NULL)",
    )


def sentiment_features(
    scores: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Compute all 14 sentiment features."""
    keys = history_keys(cutoffs)
    drift = compute_sentiment_drift(scores, cutoffs).drop("mention_count")
    return (
        compute_level_and_activity_features(scores, cutoffs)
        .join(drift, keys)
        .select(*keys, *SENTIMENT_FEATURES)
    )


def approximate_velocity(scores: DataFrame) -> DataFrame:
    """Estimate mention velocity with a HyperLogLog sketch, so only one row per market is shuffled."""
    estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(unix_micros(ts), {_HLL_PRECISION_BITS}))"
    )
    counts = summarise(
        mentions(scores),
        ["market_id"],
        mention_count="count(*)",
        distinct_times=f"greatest(1, least(count(*), {estimate}))",
    )
    return with_columns(counts, mention_velocity="mention_count / distinct_times")


def daily_sentiment(scores: DataFrame) -> DataFrame:
    """Aggregate mention counts and mean scores per market and UTC day, in batch or streaming."""
    return summarise(
        mentions(scores),
        ["market_id", "day"],
        mention_count="count(*)",
        **_POLARITY_COUNTS,
        vader_mean=snap_to_zero("avg(v)"),
        bert_mean=snap_to_zero("avg(bert)"),
    )


def daily_sentiment_vs_price(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join daily sentiment with closing prices, adding columns rescaled to 0-100."""
    daily_closes = compute_daily_close(filter_valid_prices(prices))
    return project(
        daily_sentiment(scores).join(daily_closes, ["market_id", "day"], "full"),
        *("market_id", "day", "nvl(mention_count, 0) AS mention_count"),
        *("vader_mean", "bert_mean", "price"),
        vader_pct=snap_to_zero("(vader_mean + 1) * 50"),
        bert_pct="bert_mean * 100",
        price_pct="price * 100",
    )
