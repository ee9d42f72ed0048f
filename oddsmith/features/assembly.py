"""Join the feature families and derive the interaction features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.features.catalog import (
    FEATURE_NAMES,
    INTERACTION_FEATURES,
    MARKET_FEATURES,
)
from oddsmith.features.prices import price_features
from oddsmith.features.sentiment import sentiment_features
from oddsmith.features.trading import book_features, trade_features
from oddsmith.features.trends import trend_features
from oddsmith.operators.frames import with_columns, project
from oddsmith.operators.history import history_keys
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.key_filter import KeyBloomFilter
from oddsmith.operators.sizes import fits_broadcast
from oddsmith.runtime import materialize, run_concurrently
from oddsmith.schemas import EVENT_TIME_COLUMNS
from oddsmith.sources.tables import Tables, filter_by_date_range

# Source tables for feature computation.
HISTORY_TABLES = (
    "price_history",
    "trades",
    "order_books",
    "sentiment_scores",
    "search_interest",
)

# least() and greatest() skip nulls, so their inputs need explicit null checks.
INTERACTIONS = {
    "sentiment_x_volume": "sentiment_mean_vader * volume_zscore",
    "trend_x_momentum": "trend_slope_7d * price_momentum_7d",
    "sentiment_price_divergence": "sentiment_momentum - price_momentum_7d",
    "divergence_flag": "IF(sign(sentiment_momentum) * price_momentum_7d < -0.05D, 1, 0)",
    "smart_money_indicator": (
        "IF(volume_total > 0 AND sentiment_dispersion IS NOT NULL,"
        " log1p(volume_total) * (1 - least(sentiment_dispersion, 1D)), NULL)"
    ),
    "attention_adjusted_price": "current_price * (1 + trend_current / 100) / 2",
    "consensus_strength": (
        "IF(volatility_7d IS NOT NULL,"
        " 2 * abs(nvl(positive_ratio, 0.5D) - 0.5D) * greatest(0D, 1 - volatility_7d), NULL)"
    ),
    "contrarian_signal": "IF(positive_ratio > 0.8D AND nvl(current_price, 0.5D) < 0.6D, 1, 0)",
}


class HistorySource(Protocol):
    """Provides the ``HISTORY_TABLES`` by name, e.g. a ``Tables`` or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def filter_history_by_markets(
    history: HistorySource, markets: DataFrame
) -> HistorySource:
    """Filter the history to ``markets`` to avoid shuffling or windowing other markets' rows.

    Falls back to a Bloom filter if the market IDs are too large to broadcast. Its false positives
    never reach the output, because features are joined back to the requested markets.
    """
    market_ids = materialize(markets.select("market_id").distinct())
    if fits_broadcast(market_ids):
        return {
            name: join_lookup(history[name], market_ids, ["market_id"])
            for name in HISTORY_TABLES
        }
    bloom_filter = KeyBloomFilter(market_ids, ["market_id"])
    return {name: bloom_filter.possible(history[name]) for name in HISTORY_TABLES}


@dataclass(frozen=True)
class HistorySlice:
    """History optionally filtered by market and date range, with predicate pushdown."""

    history: HistorySource
    market_id: str | None = None
    first_day: date | None = None
    last_day: date | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if isinstance(self.history, Tables):
            df = self.history.during(name, self.first_day, self.last_day)
        else:
            df = filter_by_date_range(
                self.history[name],
                EVENT_TIME_COLUMNS[name],
                self.first_day,
                self.last_day,
            )
        return (
            df
            if self.market_id is None
            else df.filter(F.col("market_id") == self.market_id)
        )


def _build_market_features(
    history: HistorySource, cutoffs: DataFrame | None, with_books: bool
) -> DataFrame:
    join_keys = history_keys(cutoffs)
    features_df = price_features(history["price_history"], cutoffs)
    features_df = features_df.join(
        trade_features(history["trades"], cutoffs), join_keys, "left"
    )
    if with_books:
        features_df = features_df.join(
            book_features(history["order_books"], cutoffs), join_keys, "left"
        )
    return features_df.fillna(0, ["trade_count_24h", "volume_total", "volume_mean"])


def market_features(history: HistorySource) -> DataFrame:
    """Compute the 22 price, trade and order book features for each market with a valid price."""
    return _build_market_features(history, None, with_books=True).select(
        "market_id", *MARKET_FEATURES
    )


def _join_feature_families(
    spine: DataFrame,
    history: HistorySource,
    cutoffs: DataFrame | None,
    with_books: bool = True,
) -> DataFrame:
    """Left-join each feature family to ``spine`` and add the interaction features.

    Each family is aggregated to one row per key before the join, so the joins are not skewed.
    """
    families = run_concurrently(
        spine.sparkSession,
        lambda: _build_market_features(history, cutoffs, with_books),
        lambda: sentiment_features(history["sentiment_scores"], cutoffs),
        lambda: trend_features(history["search_interest"], cutoffs),
    )
    for family in families:
        spine = spine.join(family, history_keys(cutoffs), "left")
    return with_columns(spine, **INTERACTIONS)


def interaction_features(markets: DataFrame, history: HistorySource) -> DataFrame:
    """Compute the eight interaction features for each row of ``markets``."""
    features_df = _join_feature_families(
        markets.select("market_id"), history, None, with_books=False
    )
    return features_df.select("market_id", *INTERACTION_FEATURES)


def build_features(markets: DataFrame, history: HistorySource) -> DataFrame:
    """Compute all 53 features for each row of ``markets``. Families with no input are null."""
    features_df = _join_feature_families(markets.select("market_id"), history, None)
    return features_df.select("market_id", *FEATURE_NAMES)


def build_features_as_of(snapshots: DataFrame, history: HistorySource) -> DataFrame:
    """Compute all 53 features per (market_id, snapshot_date), using only rows up to that date.

    The cost per input row is independent of the number of snapshot dates for its market. Rows after
    the latest snapshot date are not read.
    """
    cutoffs = materialize(
        project(snapshots, "market_id", day="snapshot_date").dropna().distinct()
    )
    last_day = cutoffs.selectExpr("max(day)").first()[0]
    features_df = _join_feature_families(
        cutoffs, HistorySlice(history, last_day=last_day), cutoffs
    )
    return features_df.selectExpr("market_id", "day AS snapshot_date", *FEATURE_NAMES)
