"""DuckDB SQL equivalents of the ingestion queries."""

from oddsmith.plans.shared_sql import utc_date_sql, elements, parse_double_sql

_OPEN_OBJECTS = f"""objects AS (
    SELECT * FROM {elements("'open_markets'")} WHERE json_type(e) = 'OBJECT'
)"""

LISTING_CHECKS = f"""{_OPEN_OBJECTS},
days AS (
    SELECT {utc_date_sql("fetched_at")} AS run_date,
           count(*) FILTER (json_type(CASE WHEN json_valid(body) THEN body END)
                            IS DISTINCT FROM 'ARRAY') AS unreadable_responses
    FROM api_responses WHERE endpoint = 'open_markets' GROUP BY 1
),
checks AS (
    SELECT run_date, unreadable_responses, count(e) AS total_rows,
           count(e) - count(e ->> 'id') AS null_ids,
           count(e) - count(e ->> 'question') AS null_questions,
           count(e) - count(DISTINCT [e ->> 'id']) FILTER (e IS NOT NULL) AS duplicates,
           coalesce(flatten(list(json_keys(e))), []) AS seen
    FROM days LEFT JOIN objects USING (run_date) GROUP BY 1, 2
),
verdicts AS (
    SELECT * EXCLUDE (seen),
           [k FOR k IN ['id', 'question', 'outcomes', 'active'] IF NOT list_contains(seen, k)]
               AS missing_columns,
           duplicates = 0 AND len(missing_columns) = 0 AS is_valid
    FROM checks
)"""


def _nested_array_sql(key: str) -> str:
    json_expr = f"(CASE WHEN json_valid(e ->> '{key}') THEN e ->> '{key}' END)"
    return f"CASE WHEN json_type({json_expr}) = 'ARRAY' THEN {json_expr} ->> '$[*]' END"


INGEST_MARKETS = f"""
WITH {LISTING_CHECKS}
SELECT run_date, e ->> 'id' AS market_id, e ->> 'question' AS question, e ->> 'slug' AS slug,
       e ->> 'category' AS category, TRY_CAST(e ->> 'end_date' AS TIMESTAMPTZ) AS end_date,
       TRY_CAST(e ->> 'active' AS BOOLEAN) AS active, TRY_CAST(e ->> 'closed' AS BOOLEAN) AS closed,
       {parse_double_sql("e ->> 'liquidity'")} AS liquidity, {parse_double_sql("e ->> 'volume'")} AS volume,
       {_nested_array_sql("outcomes")} AS outcomes,
       [{parse_double_sql("x")} FOR x IN ({_nested_array_sql("outcome_prices")})] AS outcome_prices
FROM objects JOIN verdicts USING (run_date) WHERE is_valid
"""

INGEST_RESOLVED_MARKETS = f"""
SELECT e ->> 'id' AS market_id, e ->> 'question' AS question, e ->> 'category' AS category,
       TRY_CAST(e ->> 'end_date' AS TIMESTAMPTZ) AS end_date,
       e ->> 'resolution_outcome' AS resolution_outcome,
       CASE resolution_outcome WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS outcome, fetched_at
FROM {elements("'closed_markets'")}
WHERE (e ->> 'id') IS NOT NULL AND (e ->> 'resolved') = 'true'
QUALIFY row_number() OVER (
    PARTITION BY e ->> 'id' ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
"""

RAW_PRICE_POINTS = f"""landed_points AS (
    SELECT response_id, run_date, market_id, token_id, fetched_at, position,
           to_timestamp({parse_double_sql("e ->> 't'")}) AS ts, {parse_double_sql("e ->> 'p'")} AS price
    FROM {elements("'prices'", "$.history")}
)"""

INGEST_PRICE_HISTORY = f"""
WITH {RAW_PRICE_POINTS} SELECT * EXCLUDE (fetched_at, position) FROM landed_points
"""

INGEST_TRADES = f"""
SELECT response_id, market_id, token_id, e ->> 'id' AS trade_id,
       CASE WHEN regexp_full_match(e ->> 'match_time', '[0-9]+')
            THEN to_timestamp(TRY_CAST(e ->> 'match_time' AS BIGINT))
            ELSE TRY_CAST(e ->> 'match_time' AS TIMESTAMPTZ) END AS ts,
       {parse_double_sql("e ->> 'price'")} AS price, {parse_double_sql("e ->> 'size'")} AS size,
       e ->> 'side' AS side
FROM {elements("'trades'", "$.data")}
"""

BOOK_QUOTES = f"""
    list_max([{parse_double_sql("l.price")} FOR l IN bids]) AS best_bid,
    list_min([{parse_double_sql("l.price")} FOR l IN asks]) AS best_ask,
    best_ask - best_bid AS spread"""

INGEST_ORDER_BOOKS = f"""
SELECT DISTINCT book_id, market_id, token_id, fetched_at,
       coalesce(len(bids), 0)::INT AS bid_levels, coalesce(len(asks), 0)::INT AS ask_levels,
       {BOOK_QUOTES}
FROM order_books
"""

_INTEREST = f"""interest AS (
    SELECT response_id, fetched_at, run_date, market_id, cell.key AS keyword, interest_date,
           CASE WHEN json_type(cell.value) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(cell.value AS INT) END AS interest_value
    FROM (SELECT *, try_strptime(e ->> 'date', '%Y-%m-%d')::DATE AS interest_date,
                 unnest(map_entries(TRY_CAST(e AS MAP(VARCHAR, JSON)))) AS cell
          FROM {elements("'interest'")})
    WHERE interest_date IS NOT NULL AND cell.key NOT IN ('date', 'isPartial')
)"""

INGEST_SEARCH_INTEREST = f"WITH {_INTEREST} SELECT * EXCLUDE (fetched_at) FROM interest"

MERGE_INTEREST_BATCHES = f"""
WITH {_INTEREST},
owners AS (
    SELECT market_id, run_date, keyword,
           first(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM interest GROUP BY 1, 2, 3
),
dates AS (SELECT DISTINCT market_id, run_date, interest_date FROM interest)
SELECT o.market_id, o.run_date, o.keyword, d.interest_date, o.response_id,
       max(i.interest_value) AS interest_value
FROM owners o
JOIN dates d ON o.market_id IS NOT DISTINCT FROM d.market_id AND o.run_date = d.run_date
LEFT JOIN interest i
    ON i.response_id = o.response_id AND i.keyword = o.keyword AND i.interest_date = d.interest_date
GROUP BY ALL
"""

INGEST_RELATED_QUERIES = " UNION ALL ".join(f"""
    SELECT response_id, '{kind}' AS kind, position::INT AS position, market_id,
           doc ->> 'keyword' AS keyword, e ->> 'query' AS related_query,
           TRY_CAST(e ->> 'value' AS BIGINT) AS value
    FROM {elements("'related'", f"$.{kind}")}""" for kind in ("top", "rising"))
