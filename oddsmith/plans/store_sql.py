"""DuckDB SQL for the store's loads, upserts and read queries."""

from oddsmith.features.catalog import CATALOG, FEATURE_NAMES
from oddsmith.plans import features_sql
from oddsmith.plans.ingestion_sql import RAW_PRICE_POINTS
from oddsmith.plans.shared_sql import (
    IS_SCORED,
    LABELLED_MARKETS,
    TOKEN_PRICES,
    utc_date_sql,
    elements,
    nan_to_null_sql,
)

_FEATURE_COLUMNS = ", ".join(
    f"CASE WHEN json_type(doc, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    f" THEN (doc ->> '{name}')::DOUBLE END AS {name}"
    for name in FEATURE_NAMES
)
STORED_FEATURES = f"""stored_features AS (
    SELECT snapshot_id, market_id, snapshot_date, {_FEATURE_COLUMNS}
    FROM (SELECT *, CASE WHEN json_valid(features) THEN features END AS doc FROM feature_store)
)"""

_CATALOG_ROWS = ", ".join(
    f"('{name}', '{family}', $${description}$$)"
    for family, features in CATALOG.items()
    for name, description in features.items()
)
_CATALOG = f"catalog (feature_name, family, description) AS (VALUES {_CATALOG_ROWS})"

_ROW_BRIER = (
    f"CASE WHEN {IS_SCORED} THEN pow(predicted_probability - actual_outcome, 2) END"
)
_DISPLAY_PREDICTIONS = f"""shown AS (
    SELECT p.* REPLACE ({nan_to_null_sql("predicted_probability")} AS predicted_probability),
           {_ROW_BRIER} AS brier_score, question, category, resolution_outcome
    FROM predictions p JOIN markets USING (market_id)
)"""


def _load_counts_sql(table: str, incomplete: str = "false", key: str = "") -> str:
    is_orphan = (
        "market_id IS NOT NULL AND market_id NOT IN (SELECT market_id FROM markets)"
    )
    has_valid_key = "verdict = 'ok' AND market_id IS NOT NULL"
    duplicate_count = f"count(*) FILTER ({has_valid_key}) - count(DISTINCT ({key})) FILTER ({has_valid_key})"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS input_rows,
           count(*) FILTER (verdict = 'null') AS null_rejects,
           count(*) FILTER (verdict = 'orphan') AS orphan_rejects,
           {duplicate_count if key else "0::BIGINT"} AS superseded_rows,
           count(*) FILTER (verdict = 'ok') - superseded_rows AS stored_rows
    FROM (SELECT *, CASE WHEN {incomplete} THEN 'null'
                         WHEN {"false" if table == "model_metadata" else is_orphan} THEN 'orphan'
                         ELSE 'ok' END AS verdict
          FROM {table})"""


LOAD_STORE_TABLES = " UNION ALL ".join(
    [
        _load_counts_sql(
            "price_history", "ts IS NULL OR isnan(price) IS NOT FALSE", "token_id, ts"
        ),
        _load_counts_sql("search_interest", key="market_id, keyword, interest_date"),
        *map(_load_counts_sql, ("markets", "sentiment_scores", "feature_store")),
        *map(_load_counts_sql, ("predictions", "model_metadata")),
    ]
)

UPSERT_MARKETS = f"""
WITH source AS (
    SELECT e ->> 'id' AS market_id, e ->> 'question' AS question, e ->> 'slug' AS slug,
           e ->> 'category' AS category, TRY_CAST(e ->> 'end_date' AS TIMESTAMPTZ) AS end_date,
           coalesce((e ->> 'resolved') = 'true', false) AS resolved,
           e ->> 'resolution_outcome' AS resolution_outcome,
           TRY_CAST(e ->> 'liquidity' AS DECIMAL(18, 2)) AS liquidity,
           TRY_CAST(e ->> 'volume' AS DECIMAL(18, 2)) AS volume, fetched_at
    FROM {elements("'open_markets', 'closed_markets'")}
    WHERE (e ->> 'id') IS NOT NULL AND (e ->> 'question') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY e ->> 'id' ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT s.* EXCLUDE (fetched_at),
       CASE WHEN m.market_id IS NULL THEN s.fetched_at ELSE m.created_at END AS created_at,
       CASE WHEN m.market_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM source s LEFT JOIN markets m ON s.market_id = m.market_id
UNION ALL
SELECT *, 'kept' FROM markets ANTI JOIN source USING (market_id)
"""

UPSERT_PRICE_HISTORY = f"""
WITH {TOKEN_PRICES}, {RAW_PRICE_POINTS},
source AS (
    SELECT token_id, ts, market_id, price FROM landed_points
    WHERE token_id IS NOT NULL AND ts IS NOT NULL AND price BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY token_id, ts ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT s.*, CASE WHEN t.ts IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM source s LEFT JOIN token_prices t ON s.token_id = t.token_id AND s.ts = t.ts
UNION ALL
SELECT token_id, ts, market_id, price, 'kept'
FROM token_prices ANTI JOIN source USING (token_id, ts)
"""

_SNAPSHOT_SUMMARY = (
    f"({' + '.join(f'({name} IS NOT NULL)::INT' for name in FEATURE_NAMES)}) AS n_features,"
    " current_price, sentiment_mean_vader, trend_current"
)
SAVE_FEATURE_SNAPSHOTS = f"""
WITH {STORED_FEATURES}, fresh AS ({features_sql.COMPUTE_ALL_FEATURES})
SELECT market_id, DATE '2024-12-31' AS snapshot_date,
       CASE WHEN market_id IN (SELECT market_id FROM feature_store f
                               WHERE f.snapshot_date = DATE '2024-12-31')
            THEN 'updated' ELSE 'inserted' END AS action,
       {_SNAPSHOT_SUMMARY}
FROM fresh
UNION ALL
SELECT market_id, snapshot_date, 'kept', {_SNAPSHOT_SUMMARY} FROM stored_features
WHERE snapshot_date != DATE '2024-12-31' OR market_id NOT IN (SELECT market_id FROM markets)
"""

SETTLE_PREDICTIONS = f"""
WITH {LABELLED_MARKETS},
settled AS (
    SELECT p.* REPLACE (coalesce(y, actual_outcome) AS actual_outcome),
           coalesce(y, p.actual_outcome) IS DISTINCT FROM p.actual_outcome AS changed
    FROM predictions p LEFT JOIN labelled USING (market_id)
)
SELECT prediction_id, market_id, model_name, actual_outcome, changed, {_ROW_BRIER} AS brier_score
FROM settled
"""

LATEST_PREDICTIONS = f"""
WITH {_DISPLAY_PREDICTIONS}
SELECT prediction_id,
       (row_number() OVER (ORDER BY predicted_probability DESC NULLS LAST, prediction_id))::INT
           AS position,
       market_id, question, category, model_name, predicted_probability, prediction_date,
       brier_score, substr(question, 1, 40) || '...' AS label,
       CASE WHEN predicted_probability > 0.7 THEN 'high'
            WHEN predicted_probability > 0.4 THEN 'medium' ELSE 'low' END AS band
FROM shown WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
QUALIFY position <= 50
"""

MARKET_PREDICTION_HISTORY = f"""
WITH {_DISPLAY_PREDICTIONS}
SELECT prediction_id, row_number() OVER (ORDER BY prediction_date, prediction_id) AS position,
       market_id, model_name, model_version, prediction_date, predicted_probability,
       actual_outcome, brier_score, question, category, resolution_outcome
FROM shown
WHERE market_id = (SELECT market_id FROM shown GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

COMPARE_MODELS = f"""
WITH {_DISPLAY_PREDICTIONS}
SELECT prediction_id, market_id, question, model_name, predicted_probability, actual_outcome,
       brier_score
FROM shown WHERE actual_outcome IS NOT NULL ORDER BY market_id, model_name, prediction_id
"""

LATEST_FEATURE_SNAPSHOTS = """
SELECT market_id, snapshot_id, snapshot_date, features FROM feature_store
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY market_id)
"""

STORED_FEATURE_IMPORTANCE = f"""
WITH {_CATALOG},
latest AS (
    SELECT model_name, feature_name, trained_at, max(importance_score) AS importance_score
    FROM model_metadata
    WHERE trained_at IS NOT NULL AND feature_name IS NOT NULL AND isfinite(importance_score)
    GROUP BY 1, 2, 3
    QUALIFY trained_at = max(trained_at) OVER (PARTITION BY model_name)
)
SELECT model_name,
       (row_number() OVER (
           PARTITION BY model_name ORDER BY importance_score DESC, feature_name))::INT
           AS importance_rank,
       feature_name, importance_score, family, trained_at
FROM latest LEFT JOIN catalog USING (feature_name) QUALIFY importance_rank <= 20
"""

FEATURE_CATALOG_COVERAGE = f"""
WITH {_CATALOG}, {STORED_FEATURES},
numbers AS (
    UNPIVOT stored_features ON {", ".join(FEATURE_NAMES)} INTO NAME feature_name VALUE number
)
SELECT feature_name, family, description, count(number) AS n_present,
       (SELECT count(*) FROM feature_store) - count(number) AS n_missing,
       min(number) AS min_value, avg(number) AS mean_value, max(number) AS max_value
FROM catalog LEFT JOIN numbers USING (feature_name) GROUP BY 1, 2, 3
"""

INDEXED_STORE_READS = f"""
WITH events AS (
    SELECT market_id, {utc_date_sql("ts")} AS day, 'price' AS kind FROM price_history
    UNION ALL SELECT market_id, {utc_date_sql("ts")}, 'mention' FROM sentiment_scores
    UNION ALL SELECT market_id, snapshot_date, 'snapshot' FROM feature_store
    UNION ALL SELECT market_id, prediction_date, 'forecast' FROM predictions
),
counted AS (
    SELECT market_id, day, count(*) FILTER (kind = 'price') AS n_prices,
           count(*) FILTER (kind = 'mention') AS n_mentions,
           count(*) FILTER (kind = 'snapshot') AS n_snapshots,
           count(*) FILTER (kind = 'forecast') AS n_forecasts
    FROM events WHERE day IS NOT NULL GROUP BY 1, 2
),
activity AS (
    SELECT counted.*, category, price, vader_mean FROM counted JOIN markets USING (market_id)
    LEFT JOIN ({features_sql.DAILY_SENTIMENT_VS_PRICE}) USING (market_id, day)
)
SELECT 'all' AS scope, * FROM activity
UNION ALL SELECT 'day', * FROM activity WHERE day = DATE '2024-12-30'
UNION ALL SELECT 'market', * FROM activity WHERE market_id = (
    SELECT market_id FROM markets LEFT JOIN price_history USING (market_id)
    GROUP BY 1 ORDER BY count(token_id) DESC, market_id LIMIT 1)
"""

SQL_MARKET_SCREEN = f"""
WITH cases AS (SELECT market_id, DATE '2024-12-31' AS upto FROM markets), {features_sql.PRICES},
valid AS (
    SELECT *, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= predicted_probability])::INT AS bin
    FROM predictions WHERE predicted_probability BETWEEN 0 AND 1
        AND NOT isnan(predicted_probability) AND prediction_date <= DATE '2024-12-31'
),
records AS (
    SELECT model_name, bin, count(*) AS n,
           avg(pow(predicted_probability - actual_outcome, 2)) AS bin_brier
    FROM valid WHERE actual_outcome IN (0, 1) GROUP BY 1, 2
)
SELECT market_id, model_name, question, prediction_id, prediction_date, predicted_probability, bin,
       coalesce(n, 0) AS bin_samples, bin_brier, current_price, price_momentum_7d, volatility_7d,
       predicted_probability - current_price AS edge
FROM valid JOIN markets USING (market_id) LEFT JOIN price_features USING (market_id)
LEFT JOIN records USING (model_name, bin)
QUALIFY 1 = row_number() OVER (
    PARTITION BY market_id, model_name ORDER BY prediction_date DESC, prediction_id DESC)
"""
