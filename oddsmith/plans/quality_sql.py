"""DuckDB SQL queries for the data quality reports."""

from oddsmith.plans.ingestion_sql import LISTING_CHECKS
from oddsmith.plans.shared_sql import utc_date_sql, nan_to_null_sql

# Maps each table in the null count report to its DOUBLE columns.
_DOUBLE_COLUMNS = {
    "markets": (),
    "price_history": ("price",),
    "trades": ("price", "size"),
    "sentiment_scores": ("vader_compound", "bert_score"),
    "search_interest": (),
    "predictions": ("predicted_probability",),
}


def _replace_nan_with_null(table: str) -> str:
    replacements = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in _DOUBLE_COLUMNS[table]
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table})" if replacements else table
    )


VALIDATE_MARKET_LISTINGS = f"WITH {LISTING_CHECKS} SELECT * FROM verdicts"

VALIDATE_PRICES = f"""
SELECT market_id, count(*) AS total_rows, count(*) - count(ts) AS null_timestamps,
       count(*) - count(price) AS null_prices,
       count(*) FILTER (price < 0 OR price > 1) AS out_of_range,
       count(*) - count(DISTINCT (token_id, ts, price)) AS duplicates,
       out_of_range = 0 AND null_timestamps = 0 AS is_valid
FROM {_replace_nan_with_null("price_history")} GROUP BY market_id
"""

VALIDATE_SENTIMENT = f"""
SELECT source, count(*) AS total_rows, count(*) - count(vader_compound) AS null_scores,
       count(*) FILTER (abs(vader_compound) > 1) AS out_of_range,
       count(*) - count(DISTINCT (market_id, text_id, ts, vader_compound, bert_score, score))
           AS duplicates,
       out_of_range = 0 AS is_valid
FROM {_replace_nan_with_null("sentiment_scores")} GROUP BY source
"""

UNREADABLE_RESPONSES = f"""
SELECT endpoint, response_id, market_id, token_id, fetched_at, {utc_date_sql("fetched_at")} AS run_date,
       CASE WHEN coalesce(trim(body), '') = '' THEN 'empty body'
            WHEN doc IS NULL THEN 'not complete JSON' ELSE 'unexpected shape' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
WHERE CASE endpoint WHEN 'prices' THEN json_type(doc, '$.history') = 'ARRAY'
                    WHEN 'trades' THEN json_type(doc, '$.data') = 'ARRAY'
                    WHEN 'related' THEN json_type(doc) = 'OBJECT'
                    ELSE json_type(doc) = 'ARRAY' END IS NOT TRUE
"""

NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, total_rows, total_rows - filled AS null_count
    FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {_replace_nan_with_null(table)})
          ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)"""
    for table in _DOUBLE_COLUMNS
)

DUPLICATE_ROWS = f"""
SELECT market_id, token_id, ts, price, count(*) AS copies, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM {_replace_nan_with_null("price_history")} GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_MARKET_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, market_id, count(*) AS n_rows FROM {table}
    WHERE market_id IS NOT NULL AND market_id NOT IN (SELECT market_id FROM markets)
    GROUP BY market_id"""
    for table in (*list(_DOUBLE_COLUMNS)[1:], "order_books", "posts", "feature_store")
)

FETCH_COMPLETENESS = """
WITH pages AS (
    SELECT endpoint, token_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc,
           CASE WHEN endpoint = 'trades' THEN doc -> 'data' ELSE doc::JSON END AS listed,
           CASE WHEN json_type(listed) = 'ARRAY' THEN json_array_length(listed) END AS items,
           CASE WHEN endpoint != 'trades' THEN items < 100
                WHEN items >= 0 THEN items = 0 OR coalesce(doc ->> 'next_cursor', '') = ''
                END AS is_final,
           fetched_at - lag(fetched_at) OVER (PARTITION BY endpoint, token_id ORDER BY fetched_at)
               > INTERVAL 5 MINUTES AS starts_run
    FROM api_responses WHERE endpoint IN ('trades', 'open_markets', 'closed_markets')
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run)
        OVER (PARTITION BY endpoint, token_id ORDER BY fetched_at) AS run
    FROM pages
),
marked AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY endpoint, token_id, run) AS is_last
    FROM numbered
)
SELECT endpoint, token_id, min(fetched_at) AS run_start, max(fetched_at) AS run_end,
       count(items) AS n_pages, coalesce(sum(items), 0)::BIGINT AS n_items,
       count(*) - count(items) AS n_unreadable,
       CASE WHEN bool_or(is_last AND is_final) THEN 'complete'
            WHEN bool_or(is_last AND items >= 0) THEN 'open' ELSE 'unreadable' END AS status
FROM marked GROUP BY endpoint, token_id, run
"""
