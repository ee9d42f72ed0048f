"""Per-market feature queries, for individual feature groups and the full feature set.

Queries that accept ``market_id``, ``first_day`` and ``last_day`` filter their input to that market
and to that inclusive range of UTC dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmith.features import assembly, price_series, prices, sentiment, trading, trends
from oddsmith.plans.arguments import parse_date, filter_by_value
from oddsmith.sources.tables import Tables

_TREND_SLOPES = ("trend_slope_7d", "trend_slope_30d", "trend_acceleration")


def _history(
    spark: SparkSession, data_dir: str, market_id: str | None, *days: date | None
) -> assembly.HistorySource:
    date_bounds = (day and parse_date(day) for day in days)
    return assembly.HistorySlice(Tables(spark, data_dir), market_id, *date_bounds)


def price_candles(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 60,
    market_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Resample each market's prices to OHLC candles of 1, 5, 15, 60 or 1440 minutes."""
    history = _history(spark, data_dir, market_id, first_day, last_day)
    return price_series.build_price_candles(history["price_history"], minutes)


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest price, 7/14/30-period momentum and extreme-price indicators."""
    return prices.price_momentum(Tables(spark, data_dir)["price_history"])


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each market's last 7, 14 and 30 returns."""
    return prices.compute_price_volatility(Tables(spark, data_dir)["price_history"])


def price_range_and_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's price position in its recent range and moving-average crossovers."""
    return prices.compute_price_range_and_crossover(
        Tables(spark, data_dir)["price_history"]
    )


def rolling_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling price features at each timestamp of each market, for backtesting."""
    return prices.compute_rolling_price_features(
        Tables(spark, data_dir)["price_history"]
    )


def trade_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's trade count, volume and volume-weighted average price (VWAP)."""
    features_df = trading.trade_features(Tables(spark, data_dir)["trades"])
    return features_df.select(
        "market_id", "trade_count_24h", "volume_total", "volume_mean", "vwap"
    )


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each market's latest daily volume against its full trading history."""
    features_df = trading.trade_features(Tables(spark, data_dir)["trades"])
    return features_df.select("market_id", "n_days", "last_day_volume", "volume_zscore")


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread, five-level depth and imbalance of each market's latest order book."""
    return trading.book_features(Tables(spark, data_dir)["order_books"])


def market_features(
    spark: SparkSession,
    data_dir: str,
    market_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute all 22 price, volume and order book features for each market with price history."""
    return assembly.market_features(
        _history(spark, data_dir, market_id, first_day, last_day)
    )


def sentiment_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's sentiment mean, dispersion, upvote-weighted mean and positive ratio."""
    return sentiment.compute_level_and_activity_features(
        Tables(spark, data_dir)["sentiment_scores"]
    ).select(
        *(
            "market_id",
            "sentiment_mean_vader",
            "sentiment_std_vader",
            "sentiment_dispersion",
        ),
        *("sentiment_mean_bert", "sentiment_weighted_vader", "positive_ratio"),
    )


def sentiment_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's sentiment momentum and regression slope over time-ordered mentions."""
    return sentiment.compute_sentiment_drift(
        Tables(spark, data_dir)["sentiment_scores"]
    )


def mention_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's mention counts, mention velocity and mean sentiment by source."""
    return sentiment.compute_level_and_activity_features(
        Tables(spark, data_dir)["sentiment_scores"]
    ).select(
        *("market_id", "mention_count", "mention_velocity"),
        *("mention_count_reddit", "mention_count_twitter"),
        *("sentiment_mean_reddit", "sentiment_mean_twitter"),
    )


def approx_mention_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mention velocity using an approximate distinct count of mention timestamps."""
    return sentiment.approximate_velocity(Tables(spark, data_dir)["sentiment_scores"])


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 14 sentiment features for each market with mentions."""
    return sentiment.sentiment_features(Tables(spark, data_dir)["sentiment_scores"])


def daily_sentiment_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market's daily sentiment and mention count with its closing price."""
    tables = Tables(spark, data_dir)
    return sentiment.daily_sentiment_vs_price(
        tables["sentiment_scores"], tables["price_history"]
    )


def trend_levels_and_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest level, peak ratio, relative volume and breakout flag per market keyword."""
    return trends.keyword_features(Tables(spark, data_dir)["search_interest"]).drop(
        *_TREND_SLOPES
    )


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short- and long-term search interest slopes and acceleration per market keyword."""
    features_df = trends.keyword_features(Tables(spark, data_dir)["search_interest"])
    return features_df.select("market_id", "keyword", *_TREND_SLOPES)


def trend_features(
    spark: SparkSession, data_dir: str, preferred_keyword: str | None = None
) -> DataFrame:
    """Compute all nine search interest features for each market from its primary keyword."""
    interest_df = Tables(spark, data_dir)["search_interest"]
    return trends.trend_features(interest_df, preferred_keyword=preferred_keyword)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight interactions of price, sentiment and search features for each stored market."""
    tables = Tables(spark, data_dir)
    return assembly.interaction_features(tables["markets"], tables)


def compute_all_features(
    spark: SparkSession,
    data_dir: str,
    market_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute all 53 features for each stored market."""
    markets_df = filter_by_value(
        Tables(spark, data_dir)["markets"], "market_id", market_id
    )
    return assembly.build_features(
        markets_df, _history(spark, data_dir, market_id, first_day, last_day)
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, market_id: str | None = None
) -> DataFrame:
    """Compute all 53 features as of each stored snapshot date, excluding rows dated after it."""
    snapshots_df = filter_by_value(
        Tables(spark, data_dir)["feature_store"], "market_id", market_id
    )
    return assembly.build_features_as_of(
        snapshots_df, _history(spark, data_dir, market_id)
    )
