"""DuckDB batch queries that define the expected output of the streaming jobs."""

from oddsmith.plans.features_sql import WITH_PRICE_FEATURES
from oddsmith.plans.shared_sql import (
    BRIER,
    MENTIONS,
    SCORED_PREDICTIONS,
    BRIER_SKILL,
    TOKEN_PRICES,
    USABLE_TRADES,
)

STREAM_PRICE_UPSERT = f"WITH {TOKEN_PRICES} SELECT * FROM token_prices"

STREAM_TRADE_VWAP = f"""
WITH {USABLE_TRADES}
SELECT market_id, day, count(*) AS trade_count, sum(size) AS volume,
       sum(price * size) / nullif(sum(size), 0) AS vwap
FROM usable_trades GROUP BY 1, 2
"""

STREAM_DAILY_SENTIMENT = f"""
WITH {MENTIONS}
SELECT market_id, day, count(*) AS mention_count, count(*) FILTER (v > 0.05) AS positive_count,
       count(*) FILTER (v < -0.05) AS negative_count, avg(v) AS vader_mean, avg(bert) AS bert_mean
FROM mentions GROUP BY 1, 2
"""

STREAM_PRICE_MOMENTUM = f"""{WITH_PRICE_FEATURES}
SELECT market_id, last_ts, current_price, price_momentum_7d, price_momentum_14d, price_momentum_30d
FROM price_features
"""

STREAM_BRIER_TRACKER = f"""
WITH {SCORED_PREDICTIONS}
SELECT model_name, model_version, count(*) AS n_samples, {BRIER} AS brier_score,
       avg(y) AS base_rate, avg(p) - avg(y) AS mean_bias, {BRIER_SKILL} AS skill_score
FROM scored GROUP BY 1, 2
"""

# Assumes all trades arrive in a single micro-batch, so none are late.
STREAM_TRADE_WINDOWS = """
WITH usable AS (
    SELECT DISTINCT ON (trade_id) market_id, ts, price, size FROM trades
    WHERE ts IS NOT NULL AND isfinite(price) AND isfinite(size)
),
placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(6 * unnest(range(4))) AS window_start
    FROM usable
)
SELECT market_id, window_start, window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS trade_count, sum(size) AS volume,
       sum(price * size) / nullif(sum(size), 0) AS vwap, 0::BIGINT AS late_trades
FROM placed WHERE window_start + INTERVAL 72 HOURS <= (SELECT max(ts) FROM usable) GROUP BY 1, 2
"""
