"""The feature catalog: each feature's name, family and description, in column order.

Window suffixes such as ``7d`` count observations, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.frames import create_local_df

CATALOG = {
    "market": {
        "current_price": "The last price of the series",
        "price_momentum_7d": "Last price minus the 7th price from the end",
        "price_momentum_14d": "Last price minus the 14th price from the end",
        "price_momentum_30d": "Last price minus the 30th price from the end",
        "volatility_7d": "Sample standard deviation of the last 7 returns",
        "volatility_14d": "Sample standard deviation of the last 14 returns",
        "volatility_30d": "Sample standard deviation of the last 30 returns",
        "price_percentile_30d": "Where the price lies between the low and high of 30 points",
        "price_percentile_60d": "Where the price lies between the low and high of 60 points",
        "ma_7_30_crossover": "Mean of the last 7 prices minus mean of the last 30",
        "price_above_ma30": "1 if the price exceeds the mean of the last 30 prices",
        "trade_count_24h": "How many trades there were, over the whole history",
        "volume_total": "Shares traded over the whole history",
        "volume_mean": "Shares per trade",
        "vwap": "Mean trade price, weighted by shares",
        "volume_zscore": "Standard score of the last trading day's volume among all days",
        "spread": "Lowest ask minus highest bid in the latest book",
        "bid_depth": "Shares on the first five listed bid levels",
        "ask_depth": "Shares on the first five listed ask levels",
        "bid_ask_imbalance": "Bid depth minus ask depth, as a share of both",
        "price_distance_from_50": "How far the price is from even odds",
        "is_extreme_price": "1 if the price is under 0.1 or over 0.9",
    },
    "sentiment": {
        "sentiment_mean_vader": "Mean word-list score of all mentions",
        "sentiment_std_vader": "Sample standard deviation of the word-list scores",
        "sentiment_mean_bert": "Mean text-model score of all mentions",
        "sentiment_weighted_vader": "Mean word-list score, weighted by upvotes",
        "sentiment_momentum": "Mean score of the later half of mentions minus the earlier half",
        "sentiment_slope": "Least-squares change of the score from one mention to the next",
        "mention_count": "How many texts mention the market",
        "mention_velocity": "Mentions per distinct instant",
        "sentiment_dispersion": "How much mentions disagree; equals sentiment_std_vader",
        "positive_ratio": "Positive mentions as a share of those that take a side",
        "sentiment_mean_reddit": "Mean word-list score of mentions from the source 'reddit'",
        "sentiment_mean_twitter": "Mean word-list score of mentions from the source 'twitter'",
        "mention_count_reddit": "How many mentions come from the source 'reddit'",
        "mention_count_twitter": "How many mentions come from the source 'twitter'",
    },
    "trend": {
        "trend_current": "The last search-interest value of the primary keyword",
        "trend_mean": "Mean of the whole search-interest series",
        "trend_max": "Highest value of the whole search-interest series",
        "trend_slope_7d": "Least-squares slope of the last 7 values",
        "trend_slope_30d": "Least-squares slope of the last 30 values",
        "trend_acceleration": "Slope of the last 7 values minus slope of the 7 before",
        "trend_peak_ratio": "The last value as a share of the highest",
        "trend_breakout_flag": "1 if the last value tops the mean of 30 by two deviations",
        "trend_relative_volume": "Mean of the last 7 values over mean of the last 30",
    },
    "interaction": {
        "sentiment_x_volume": "Mean sentiment, amplified by unusual trading volume",
        "trend_x_momentum": "Positive when searches and price move the same way",
        "sentiment_price_divergence": "Sentiment momentum minus short price momentum",
        "divergence_flag": "1 if the price moved over 0.05 against the shift in sentiment",
        "smart_money_indicator": "Log volume, discounted by disagreement among mentions",
        "attention_adjusted_price": "The price, scaled from half to full by search interest",
        "consensus_strength": "One-sidedness of mentions, discounted by volatility",
        "contrarian_signal": "1 if over 80% of opinions are positive yet the price is under 0.6",
    },
}

MARKET_FEATURES = tuple(CATALOG["market"])
SENTIMENT_FEATURES = tuple(CATALOG["sentiment"])
TREND_FEATURES = tuple(CATALOG["trend"])
INTERACTION_FEATURES = tuple(CATALOG["interaction"])
FEATURE_NAMES = (
    MARKET_FEATURES + SENTIMENT_FEATURES + TREND_FEATURES + INTERACTION_FEATURES
)

_COUNT_FEATURES = (
    "trade_count_24h",
    "mention_count",
    "mention_count_reddit",
    "mention_count_twitter",
)
_FLAG_FEATURES = (
    "price_above_ma30",
    "is_extreme_price",
    "trend_breakout_flag",
    "divergence_flag",
    "contrarian_signal",
)
FEATURE_TYPES = (
    dict.fromkeys(FEATURE_NAMES, "double")
    | dict.fromkeys(_COUNT_FEATURES, "bigint")
    | dict.fromkeys(_FLAG_FEATURES, "int")
)


def build_feature_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog as a 53-row DataFrame; ``feature`` is the index in ``FEATURE_NAMES``."""
    entries = [
        (FEATURE_NAMES.index(name), name, family, description)
        for family, features in CATALOG.items()
        for name, description in features.items()
    ]
    schema = "feature int, feature_name string, family string, description string"
    return create_local_df(spark, entries, schema)
