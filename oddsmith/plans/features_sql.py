"""DuckDB SQL for the feature queries.

Each row of the ``cases`` CTE holds a market and an inclusive cutoff date, ``upto``. Features are
computed by brute force, joining each row to the market's full history up to that date.
"""

from oddsmith.features import catalog
from oddsmith.plans.ingestion_sql import BOOK_QUOTES
from oddsmith.plans.shared_sql import (
    MENTIONS,
    PRICE_SERIES,
    USABLE_TRADES,
    utc_date_sql,
    parse_double_sql,
    snap_to_zero_sql,
)


def _full_history_cte(table_name: str) -> str:
    return f"cases AS (SELECT DISTINCT market_id, DATE '9999-12-31' AS upto FROM {table_name})"


def _volatility_sql(span: int) -> str:
    return f"""CASE WHEN len(r) >= {span} AND isfinite(list_max(r[1:{span}]))
        THEN list_stddev_samp([x FOR x IN r[1:{span}] IF isfinite(x)]) END AS volatility_{span}d"""


def _percentile_sql(span: int) -> str:
    low = f"list_min(p[1:{span}])"
    high = f"list_max(p[1:{span}])"
    return f"""CASE WHEN len(p) < {span} THEN NULL WHEN {low} = {high} THEN 0.5
        ELSE (p[1] - {low}) / ({high} - {low}) END AS price_percentile_{span}d"""


# Expects list columns p (prices) and r (returns), both sorted newest first.
_PRICE_COLUMNS = f"""
    p[1] - p[7] AS price_momentum_7d, p[1] - p[14] AS price_momentum_14d,
    p[1] - p[30] AS price_momentum_30d,
    {_volatility_sql(7)}, {_volatility_sql(14)}, {_volatility_sql(30)}, {_percentile_sql(30)}, {_percentile_sql(60)},
    CASE WHEN len(p) >= 30 THEN list_avg(p[1:7]) - list_avg(p[1:30]) END AS ma_7_30_crossover,
    CASE WHEN len(p) >= 30 THEN (p[1] - list_avg(p[1:30]) > 1e-9)::INT END AS price_above_ma30"""

_PRICE_CHANGES = f"""{PRICE_SERIES},
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY market_id ORDER BY ts) AS before,
           CASE WHEN before > 0 THEN price / before - 1
                WHEN before = 0 AND price > 0 THEN 'inf'::DOUBLE END AS step
    FROM series
)"""

PRICES = f"""{_PRICE_CHANGES},
price_lists AS (
    SELECT market_id, upto, list(price ORDER BY ts DESC) AS p, max(ts) AS last_ts,
           coalesce(list(step ORDER BY ts DESC) FILTER (step IS NOT NULL), []) AS r
    FROM cases JOIN steps USING (market_id) WHERE {utc_date_sql("ts")} <= upto GROUP BY 1, 2
),
price_features AS (
    SELECT market_id, upto, last_ts, len(p) AS n_prices, len(r) AS n_returns, p[1] AS current_price,
           {_PRICE_COLUMNS}, abs(p[1] - 0.5) AS price_distance_from_50,
           (p[1] < 0.1 OR p[1] > 0.9)::INT AS is_extreme_price
    FROM price_lists
)"""

_TRADES = f"""{USABLE_TRADES},
case_trades AS (SELECT * FROM cases JOIN usable_trades USING (market_id) WHERE day <= upto),
calendar AS (
    SELECT market_id, upto, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM case_trades GROUP BY 1, 2
),
volumes AS (
    SELECT market_id, upto, day, count(size) AS n, coalesce(sum(size), 0) AS volume,
           sum(price * size) AS turnover
    FROM calendar LEFT JOIN case_trades USING (market_id, upto, day) GROUP BY 1, 2, 3
),
trade_features AS (
    SELECT market_id, upto, sum(n)::BIGINT AS trade_count_24h, sum(volume) AS volume_total,
           sum(volume) / sum(n) AS volume_mean, sum(turnover) / nullif(sum(volume), 0) AS vwap,
           count(*)::INT AS n_days, arg_max(volume, day) AS last_day_volume,
           CASE WHEN n_days <= 7 THEN NULL WHEN min(volume) = max(volume) THEN 0
                ELSE (last_day_volume - avg(volume)) / stddev_samp(volume) END AS volume_zscore
    FROM volumes GROUP BY 1, 2
)"""

_BOOKS = f"""latest_books AS (
    SELECT * FROM cases JOIN order_books USING (market_id) WHERE {utc_date_sql("fetched_at")} <= upto
    QUALIFY row_number() OVER (
        PARTITION BY market_id, upto ORDER BY fetched_at DESC, book_id DESC) = 1
),
book_features AS (
    SELECT market_id, upto, book_id, {BOOK_QUOTES},
           coalesce(list_sum([{parse_double_sql("l.size")} FOR l IN bids[1:5]]), 0) AS bid_depth,
           coalesce(list_sum([{parse_double_sql("l.size")} FOR l IN asks[1:5]]), 0) AS ask_depth,
           CASE WHEN bid_depth + ask_depth > 0
                THEN (bid_depth - ask_depth) / (bid_depth + ask_depth)
                ELSE 0 END AS bid_ask_imbalance
    FROM latest_books
)"""

_MARKET = f"""{PRICES}, {_TRADES}, {_BOOKS},
market_features AS (
    SELECT * REPLACE (coalesce(trade_count_24h, 0) AS trade_count_24h,
                      coalesce(volume_total, 0) AS volume_total,
                      coalesce(volume_mean, 0) AS volume_mean)
    FROM price_features LEFT JOIN trade_features USING (market_id, upto)
    LEFT JOIN book_features USING (market_id, upto)
)"""

_SENTIMENT_MOMENTUM_EXPR = "avg(v) FILTER (x >= n // 2) - avg(v) FILTER (x < n // 2)"
_SENTIMENT = f"""{MENTIONS},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY market_id, upto) AS n,
           row_number() OVER (PARTITION BY market_id, upto
                              ORDER BY ts, text_id NULLS FIRST, v NULLS FIRST) - 1 AS x
    FROM cases JOIN mentions USING (market_id) WHERE day <= upto
),
sentiment_features AS (
    SELECT market_id, upto, avg(v) AS sentiment_mean_vader, stddev_samp(v) AS sentiment_std_vader,
           stddev_samp(v) AS sentiment_dispersion, avg(bert) AS sentiment_mean_bert,
           sum(v * weight) / sum(weight) FILTER (v IS NOT NULL) AS sentiment_weighted_vader,
           coalesce(count(*) FILTER (v > 0.05) / nullif(count(*) FILTER (abs(v) > 0.05), 0), 0.5)
               AS positive_ratio,
           CASE WHEN count(*) > 10 THEN {snap_to_zero_sql(_SENTIMENT_MOMENTUM_EXPR, "1e-12")} END AS sentiment_momentum,
           CASE WHEN count(*) > 10 AND count(v) > 1 THEN regr_slope(v, x) END AS sentiment_slope,
           count(*) AS mention_count, count(*) / count(DISTINCT ts) AS mention_velocity,
           count(*) FILTER (source = 'reddit') AS mention_count_reddit,
           count(*) FILTER (source = 'twitter') AS mention_count_twitter,
           avg(v) FILTER (source = 'reddit') AS sentiment_mean_reddit,
           avg(v) FILTER (source = 'twitter') AS sentiment_mean_twitter
    FROM numbered GROUP BY 1, 2
)"""

_TRENDS = """interest AS (
    SELECT market_id, keyword, interest_date, interest_value::DOUBLE AS v FROM search_interest
    WHERE interest_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, keyword, interest_date
                               ORDER BY fetched_at DESC, interest_value DESC) = 1
),
aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, upto, keyword ORDER BY interest_date DESC) AS age
    FROM cases JOIN interest USING (market_id) WHERE interest_date <= upto
),
keyword_features AS (
    SELECT market_id, upto, keyword, count(*) AS n_points, arg_min(v, age) AS trend_current,
           avg(v) AS trend_mean, max(v) AS trend_max,
           CASE WHEN trend_max > 0 THEN trend_current / trend_max ELSE 0 END AS trend_peak_ratio,
           avg(v) FILTER (age <= 30) AS mean_30,
           (n_points >= 30 AND trend_current > mean_30 + 2 * stddev_samp(v) FILTER (age <= 30))::INT
               AS trend_breakout_flag,
           CASE WHEN n_points < 30 THEN NULL
                WHEN mean_30 > 0 THEN avg(v) FILTER (age <= 7) / mean_30
                ELSE 1 END AS trend_relative_volume,
           CASE WHEN n_points >= 7 THEN regr_slope(v, -age) FILTER (age <= 7) END AS trend_slope_7d,
           CASE WHEN n_points >= 30 THEN regr_slope(v, -age) FILTER (age <= 30) END
               AS trend_slope_30d,
           CASE WHEN n_points >= 14
                THEN trend_slope_7d - regr_slope(v, -age) FILTER (age BETWEEN 8 AND 14) END
               AS trend_acceleration
    FROM aged GROUP BY 1, 2, 3
),
trend_features AS (
    SELECT * FROM keyword_features
    QUALIFY row_number() OVER (PARTITION BY market_id, upto ORDER BY keyword) = 1
)"""

_ALL_FEATURES = f"""{_MARKET}, {_SENTIMENT}, {_TRENDS},
everything AS (
    SELECT *, sentiment_mean_vader * volume_zscore AS sentiment_x_volume,
           trend_slope_7d * price_momentum_7d AS trend_x_momentum,
           sentiment_momentum - price_momentum_7d AS sentiment_price_divergence,
           CASE WHEN sentiment_momentum > 0 AND price_momentum_7d < -0.05 THEN 1
                WHEN sentiment_momentum < 0 AND price_momentum_7d > 0.05 THEN 1
                ELSE 0 END AS divergence_flag,
           CASE WHEN volume_total > 0 THEN ln(1 + volume_total) END
               * CASE WHEN sentiment_dispersion > 1 THEN 0 ELSE 1 - sentiment_dispersion END
               AS smart_money_indicator,
           current_price * (1 + trend_current / 100) / 2 AS attention_adjusted_price,
           2 * abs(coalesce(positive_ratio, 0.5) - 0.5)
               * CASE WHEN volatility_7d > 1 THEN 0 ELSE 1 - volatility_7d END
               AS consensus_strength,
           (coalesce(positive_ratio, 0.5) > 0.8 AND coalesce(current_price, 0.5) < 0.6)::INT
               AS contrarian_signal
    FROM cases LEFT JOIN market_features USING (market_id, upto)
    LEFT JOIN sentiment_features USING (market_id, upto)
    LEFT JOIN trend_features USING (market_id, upto)
)"""

WITH_PRICE_FEATURES = f"WITH {_full_history_cte('price_history')}, {PRICES}"
_WITH_TRADES = f"WITH {_full_history_cte('trades')}, {_TRADES}"
_WITH_SENTIMENT = f"WITH {_full_history_cte('sentiment_scores')}, {_SENTIMENT}"
_WITH_TRENDS = f"WITH {_full_history_cte('search_interest')}, {_TRENDS}"
_WITH_ALL_FEATURES = f"WITH {_full_history_cte('markets')}, {_ALL_FEATURES}"

PRICE_CANDLES = f"""
WITH {PRICE_SERIES}
SELECT market_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS candle_start,
       first(price ORDER BY ts) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts) AS close_price, count(*) AS n_points
FROM series GROUP BY 1, 2
"""

PRICE_MOMENTUM = f"""{WITH_PRICE_FEATURES}
SELECT market_id, n_prices, current_price, price_momentum_7d, price_momentum_14d,
       price_momentum_30d, price_distance_from_50, is_extreme_price
FROM price_features
"""

PRICE_VOLATILITY = f"""{WITH_PRICE_FEATURES}
SELECT market_id, n_returns, volatility_7d, volatility_14d, volatility_30d FROM price_features
"""

PRICE_RANGE_AND_CROSSOVER = f"""{WITH_PRICE_FEATURES}
SELECT market_id, price_percentile_30d, price_percentile_60d, ma_7_30_crossover, price_above_ma30
FROM price_features
"""

ROLLING_PRICE_FEATURES = f"""
WITH {_PRICE_CHANGES},
points AS (
    SELECT market_id, ts, price,
           list_reverse(list(price) OVER (PARTITION BY market_id ORDER BY ts ROWS 59 PRECEDING))
               AS p
    FROM steps
),
moves AS (
    SELECT market_id, ts,
           list_reverse(list(step) OVER (PARTITION BY market_id ORDER BY ts ROWS 29 PRECEDING)) AS r
    FROM steps WHERE step IS NOT NULL
)
SELECT market_id, ts, price, {_PRICE_COLUMNS} FROM points ASOF LEFT JOIN moves USING (market_id, ts)
"""

TRADE_VOLUME_STATS = f"""{_WITH_TRADES}
SELECT market_id, trade_count_24h, volume_total, volume_mean, vwap FROM trade_features
"""

VOLUME_ZSCORE = f"""{_WITH_TRADES}
SELECT market_id, n_days, last_day_volume, volume_zscore FROM trade_features
"""

ORDER_BOOK_DEPTH = f"""
WITH {_full_history_cte("order_books")}, {_BOOKS}
SELECT market_id, book_id, spread, bid_depth, ask_depth, bid_ask_imbalance FROM book_features
"""

MARKET_FEATURES = f"""
WITH {_full_history_cte("price_history")}, {_MARKET}
SELECT market_id, {", ".join(catalog.MARKET_FEATURES)} FROM market_features
"""

SENTIMENT_LEVELS = f"""{_WITH_SENTIMENT}
SELECT market_id, sentiment_mean_vader, sentiment_std_vader, sentiment_dispersion,
       sentiment_mean_bert, sentiment_weighted_vader, positive_ratio
FROM sentiment_features
"""

SENTIMENT_MOMENTUM = f"""{_WITH_SENTIMENT}
SELECT market_id, mention_count, sentiment_momentum, sentiment_slope FROM sentiment_features
"""

MENTION_ACTIVITY = f"""{_WITH_SENTIMENT}
SELECT market_id, mention_count, mention_velocity, mention_count_reddit, mention_count_twitter,
       sentiment_mean_reddit, sentiment_mean_twitter
FROM sentiment_features
"""

SENTIMENT_FEATURES = f"""{_WITH_SENTIMENT}
SELECT market_id, {", ".join(catalog.SENTIMENT_FEATURES)} FROM sentiment_features
"""

DAILY_SENTIMENT_VS_PRICE = f"""
WITH {PRICE_SERIES}, {MENTIONS},
moods AS (
    SELECT market_id, day, count(*) AS n, avg(v) AS vader_mean, avg(bert) AS bert_mean
    FROM mentions GROUP BY 1, 2
),
closes AS (
    SELECT market_id, {utc_date_sql("ts")} AS day, arg_max(price, ts) AS price FROM series GROUP BY 1, 2
)
SELECT market_id, day, coalesce(n, 0) AS mention_count, vader_mean, bert_mean, price,
       (vader_mean + 1) * 50 AS vader_pct, bert_mean * 100 AS bert_pct, price * 100 AS price_pct
FROM moods FULL JOIN closes USING (market_id, day)
"""

TREND_LEVELS_AND_BREAKOUTS = f"""{_WITH_TRENDS}
SELECT market_id, keyword, n_points, trend_current, trend_mean, trend_max, trend_peak_ratio,
       trend_breakout_flag, trend_relative_volume
FROM keyword_features
"""

TREND_SLOPES = f"""{_WITH_TRENDS}
SELECT market_id, keyword, trend_slope_7d, trend_slope_30d, trend_acceleration FROM keyword_features
"""

TREND_FEATURES = f"""{_WITH_TRENDS}
SELECT market_id, keyword, {", ".join(catalog.TREND_FEATURES)} FROM trend_features
"""

INTERACTION_FEATURES = f"""{_WITH_ALL_FEATURES}
SELECT market_id, {", ".join(catalog.INTERACTION_FEATURES)} FROM everything
"""

COMPUTE_ALL_FEATURES = f"""{_WITH_ALL_FEATURES}
SELECT market_id, {", ".join(catalog.FEATURE_NAMES)} FROM everything
"""

POINT_IN_TIME_FEATURES = f"""
WITH cases AS (SELECT DISTINCT market_id, snapshot_date AS upto FROM feature_store), {_ALL_FEATURES}
SELECT market_id, upto AS snapshot_date, {", ".join(catalog.FEATURE_NAMES)} FROM everything
"""
