"""DuckDB SQL for the evaluation reports.

Significance tests are omitted because SQL lacks the distribution functions needed for p-values.
"""

from oddsmith.plans.features_sql import DAILY_SENTIMENT_VS_PRICE
from oddsmith.plans.shared_sql import (
    BRIER,
    LABELLED_MARKETS,
    SCORED_PREDICTIONS,
    PRICE_SERIES,
    BRIER_SKILL,
    utc_date_sql,
    snap_to_zero_sql,
)

_BIN = "len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= p])::INT"
_RIGHT_CLOSED_BIN = "len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < p])::INT"

BRIER_SUMMARY = f"""
WITH {SCORED_PREDICTIONS},
binned AS (SELECT *, {_BIN} AS bin FROM scored),
means AS (
    SELECT *, avg(p) OVER bins AS bin_p, avg(y) OVER bins AS bin_y,
           avg(y) OVER (PARTITION BY model_name) AS all_y
    FROM binned WINDOW bins AS (PARTITION BY model_name, bin)
)
SELECT model_name, count(*) AS n_samples, avg(y) AS base_rate, {BRIER} AS brier_score,
       base_rate * (1 - base_rate) AS uncertainty, {BRIER_SKILL} AS skill_score,
       avg(pow(bin_p - bin_y, 2)) AS reliability, avg(pow(bin_y - all_y, 2)) AS resolution,
       reliability - resolution + uncertainty AS decomposition_check
FROM means GROUP BY model_name
"""

BRIER_BY_HORIZON = f"""
WITH {SCORED_PREDICTIONS},
dated AS (
    SELECT p, y, trunc((epoch_us(end_date) - epoch_us(prediction_date)) / 86400e6) AS days
    FROM scored JOIN markets USING (market_id)
),
horizons (horizon, min_days, max_days) AS (VALUES
    ('0-7 days', 0, 7), ('7-30 days', 7, 30), ('30-90 days', 30, 90), ('90-365 days', 90, 365),
    ('365+ days', 365, 1e9))
SELECT horizon, min_days, count(*) AS n_samples, {BRIER} AS brier_score,
       avg(p) AS mean_prediction, avg(y) AS base_rate
FROM dated JOIN horizons ON days >= min_days AND days < max_days
GROUP BY 1, 2 HAVING count(*) >= 10
"""

BRIER_BY_MODEL_AND_CATEGORY = f"""
WITH {SCORED_PREDICTIONS}
SELECT ['model_category', 'model', 'category', 'all'][grouping(model_name, category) + 1] AS level,
       model_name, category, count(*) AS n_samples, {BRIER} AS brier_score, avg(y) AS base_rate,
       {BRIER_SKILL} AS skill_score
FROM scored LEFT JOIN markets USING (market_id)
GROUP BY CUBE (model_name, category) HAVING count(*) > 0
"""

CALIBRATION_CURVE = f"""
WITH {SCORED_PREDICTIONS},
bins AS (
    SELECT model_name, {_RIGHT_CLOSED_BIN} AS bin, count(*) AS n_samples,
           avg(p) AS mean_predicted, avg(y) AS fraction_positive
    FROM scored GROUP BY 1, 2
),
errors AS (
    SELECT model_name,
           sum(n_samples * abs(mean_predicted - fraction_positive)) / sum(n_samples) AS ece,
           max(abs(mean_predicted - fraction_positive)) AS mce
    FROM bins GROUP BY 1
)
SELECT * FROM bins JOIN errors USING (model_name)
"""

QUANTILE_CALIBRATION_CURVE = f"""
WITH {SCORED_PREDICTIONS},
sorted AS (SELECT model_name, list(p ORDER BY p) AS ps FROM scored GROUP BY 1),
cuts AS (
    SELECT model_name, [ps[k * (len(ps) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts FROM sorted
)
SELECT model_name, len([cut FOR cut IN cuts IF cut < p])::INT AS bin, count(*) AS n_samples,
       min(p) AS min_predicted, max(p) AS max_predicted, avg(p) AS mean_predicted,
       avg(y) AS fraction_positive
FROM scored JOIN cuts USING (model_name) GROUP BY 1, 2
"""

RELIABILITY_DIAGRAM = f"""
WITH {SCORED_PREDICTIONS},
grid AS (
    SELECT model_name, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT model_name FROM scored)
)
SELECT model_name, bin, (bin + 0.5::DOUBLE) / 10 AS bin_center, count(p) AS n_samples,
       avg(p) AS predicted_mean, avg(y) AS actual_frequency,
       abs(avg(p) - avg(y)) AS calibration_error
FROM grid LEFT JOIN (SELECT *, {_BIN} AS bin FROM scored) USING (model_name, bin) GROUP BY 1, 2
"""

FAVORITE_LONGSHOT_BIAS = f"""
WITH {SCORED_PREDICTIONS}
SELECT bin, bin / 10 AS bin_lower, (bin + 1) / 10 AS bin_upper, (2 * bin + 1) / 20 AS bin_center,
       count(*) AS n_samples, avg(p) AS predicted_prob, avg(y) AS actual_freq,
       {snap_to_zero_sql("avg(p) - avg(y)")} AS bias,
       CASE WHEN bias > 0 THEN 'overconfident' ELSE 'underconfident' END AS bias_direction
FROM (SELECT *, {_BIN} AS bin FROM scored WHERE p < 1) GROUP BY bin
"""

CATEGORY_BIAS = f"""
WITH {SCORED_PREDICTIONS}
SELECT category, count(*) AS n_samples, {BRIER} AS brier_score, avg(p) AS mean_prediction,
       avg(y) AS base_rate, avg(p) - avg(y) AS mean_bias,
       CASE WHEN brier_score < 0.1 THEN 1 WHEN brier_score < 0.15 THEN 2
            WHEN brier_score < 0.2 THEN 3 WHEN brier_score < 0.25 THEN 4 ELSE 5 END AS brier_band,
       CASE WHEN abs(mean_bias) < 0.02 THEN 1 WHEN abs(mean_bias) < 0.05 THEN 2 ELSE 3 END
           AS bias_band,
       greatest(5, 100 * (1 - brier_score / 0.3)) AS efficiency_pct
FROM scored JOIN markets USING (market_id) WHERE category IS NOT NULL
GROUP BY category HAVING count(*) >= 10
"""

TEMPORAL_BIAS = f"""
WITH {SCORED_PREDICTIONS},
periods AS (
    SELECT *, 'M' AS freq, strftime(prediction_date, '%Y-%m') AS period FROM scored
    UNION ALL
    SELECT *, 'W', date_trunc('week', prediction_date)::DATE || '/'
                   || (date_trunc('week', prediction_date)::DATE + 6)
    FROM scored
)
SELECT model_name, freq, period, count(*) AS n_samples, {BRIER} AS brier_score,
       avg(p) - avg(y) AS mean_bias
FROM periods GROUP BY 1, 2, 3
"""

CLASSIFICATION_METRICS = f"""
WITH {SCORED_PREDICTIONS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY p)
              + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS midrank
    FROM scored
)
SELECT model_name, count(*) AS n_samples, sum(y)::BIGINT AS n_positive,
       avg(((p > 0.5) = (y = 1))::INT) AS accuracy, {BRIER} AS brier_score,
       avg(-ln(least(greatest(if(y = 1, p, 1 - p), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
       (sum(midrank * y) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_samples - n_positive), 0) AS roc_auc
FROM ranked GROUP BY model_name
"""

PAIRED_FORECASTS = f"""
WITH {SCORED_PREDICTIONS},
latest AS (
    SELECT * FROM scored QUALIFY prediction_id = max(prediction_id) OVER (
        PARTITION BY market_id, prediction_date, model_name)
)
SELECT market_id, prediction_date, a.model_name AS model_a, b.model_name AS model_b,
       actual_outcome, a.p AS p_a, b.p AS p_b
FROM latest a JOIN latest b USING (market_id, prediction_date, actual_outcome)
WHERE a.model_name < b.model_name
"""

MARKET_PRICE_ACCURACY = f"""
WITH {PRICE_SERIES}, {LABELLED_MARKETS},
forecasts AS (
    SELECT market_id, lead_days, y, arg_max(price, ts) AS p
    FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS lead_days FROM labelled)
    JOIN series USING (market_id)
    WHERE epoch_us(ts) <= epoch_us(end_date) - lead_days * 86400000000 GROUP BY 1, 2, 3
)
SELECT lead_days, count(*) AS n_markets, {BRIER} AS brier_score, avg(p) AS mean_price,
       avg(y) AS base_rate, {BRIER_SKILL} AS skill_score
FROM forecasts GROUP BY lead_days
"""

MARKET_PRICE_LONGSHOT_BIAS = f"""
WITH {PRICE_SERIES}, {LABELLED_MARKETS},
closes AS (
    SELECT market_id, {utc_date_sql("ts")}, y, arg_max(price, ts) AS p
    FROM series JOIN labelled USING (market_id) WHERE ts < end_date GROUP BY 1, 2, 3
)
SELECT {_BIN} AS bin, count(*) AS n_samples, count(DISTINCT market_id) AS n_markets,
       avg(p) AS mean_price, avg(y) AS actual_freq, avg(p) - avg(y) AS bias
FROM closes WHERE p < 1 GROUP BY 1
"""

MODEL_VS_MARKET_PRICE = f"""
WITH {SCORED_PREDICTIONS}, {PRICE_SERIES}
SELECT model_name, count(*) AS n_samples, {BRIER} AS model_brier,
       avg(pow(price - y, 2)) AS market_brier,
       100 * (market_brier - model_brier) / nullif(market_brier, 0) AS improvement_pct
FROM scored f ASOF JOIN series s
    ON f.market_id = s.market_id AND epoch_us(f.prediction_date) >= epoch_us(s.ts)
GROUP BY model_name
"""

MARKET_EFFICIENCY_SIGNALS = f"""
WITH daily AS ({DAILY_SENTIMENT_VS_PRICE}),
searches AS (
    SELECT market_id, interest_date AS day, interest_value FROM search_interest
    WHERE interest_value IS NOT NULL
    QUALIFY keyword = min(keyword) OVER (PARTITION BY market_id) AND 1 = row_number() OVER (
        PARTITION BY market_id, keyword, day ORDER BY fetched_at DESC, interest_value DESC)
),
signals AS (
    SELECT market_id, day, 'price' AS signal, price AS value FROM daily
    UNION ALL SELECT market_id, day, 'sentiment', vader_mean FROM daily
    UNION ALL SELECT market_id, day, 'interest', interest_value FROM searches
),
pairs AS (
    SELECT own.market_id, own.signal, horizon_days, own.value - earlier.value AS x,
           later.price - today.price AS y
    FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM signals) own
    JOIN signals earlier ON (earlier.market_id, earlier.signal) = (own.market_id, own.signal)
        AND earlier.day = own.day - 1
    JOIN daily today ON today.market_id = own.market_id AND today.day = own.day
    JOIN daily later ON later.market_id = own.market_id AND later.day = own.day + horizon_days
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT category, signal, horizon_days, count(*) AS n_pairs, count(DISTINCT market_id) AS n_markets,
       CASE WHEN least(stddev_pop(x), stddev_pop(y)) >= 1e-9 THEN corr(y, x) END AS correlation,
       CASE WHEN least(stddev_pop(x), stddev_pop(y)) >= 1e-9 THEN regr_slope(y, x) END AS slope
FROM pairs JOIN markets USING (market_id) GROUP BY 1, 2, 3 HAVING n_pairs >= 10
"""
