"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def utc_date_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_double_sql(text: str) -> str:
    """Return SQL that casts text to a double, yielding null if it is invalid or non-finite."""
    return f"CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def nan_to_null_sql(value: str) -> str:
    """Return SQL that replaces NaN with null.

    Uses ``isnan`` rather than a comparison because file statistics exclude NaN.
    """
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def snap_to_zero_sql(value: str, tolerance: str = "1e-9") -> str:
    """Return SQL that replaces values within ``tolerance`` of zero with 0."""
    return f"CASE WHEN abs({value}) <= {tolerance} THEN 0 ELSE {value} END"


def elements(endpoints: str, path: str = "$") -> str:
    """Return a subquery that explodes the JSON array at ``path`` into one row per element ``e``.

    Only responses from ``endpoints`` with a valid JSON body produce rows.
    """
    return f"""(
        SELECT response_id, market_id, token_id, fetched_at, {utc_date_sql("fetched_at")} AS run_date,
               doc, unnest(items) AS e, generate_subscripts(items, 1) AS position
        FROM (SELECT *, json_extract(doc, '{path}[*]') AS items
              FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
                    FROM api_responses WHERE endpoint IN ({endpoints}))))"""


PRICE_SERIES = """series AS (
    SELECT market_id, ts, price FROM price_history
    WHERE ts IS NOT NULL AND price >= 0 AND price <= 1 AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY market_id, ts ORDER BY fetched_at DESC, price DESC) = 1
)"""

TOKEN_PRICES = """token_prices AS (
    SELECT token_id, ts, market_id, price, fetched_at FROM price_history
    WHERE ts IS NOT NULL AND price >= 0 AND price <= 1 AND NOT isnan(price)
    QUALIFY row_number() OVER (
        PARTITION BY token_id, ts ORDER BY fetched_at DESC, price DESC, market_id DESC) = 1
)"""

USABLE_TRADES = f"""usable_trades AS (
    SELECT DISTINCT ON (trade_id) market_id, {utc_date_sql("ts")} AS day, price, size FROM trades
    WHERE ts IS NOT NULL AND isfinite(price) AND isfinite(size)
)"""

MENTIONS = f"""mentions AS (
    SELECT market_id, source, text_id, ts, {utc_date_sql("ts")} AS day,
           CASE WHEN abs(vader_compound) <= 1 THEN {nan_to_null_sql("vader_compound")} END AS v,
           CASE WHEN bert_score BETWEEN 0 AND 1 THEN {nan_to_null_sql("bert_score")} END AS bert,
           CASE WHEN score >= 1 THEN score ELSE 1 END AS weight
    FROM sentiment_scores WHERE market_id IS NOT NULL
)"""

IS_SCORED = (
    "actual_outcome IN (0, 1) AND predicted_probability BETWEEN 0 AND 1"
    " AND NOT isnan(predicted_probability)"
)
SCORED_PREDICTIONS = f"""scored AS (
    SELECT *, predicted_probability AS p, actual_outcome AS y FROM predictions WHERE {IS_SCORED}
)"""

LABELLED_MARKETS = """labelled AS (
    SELECT market_id, end_date, (resolution_outcome = 'Yes')::INT AS y FROM markets
    WHERE resolved AND resolution_outcome IN ('Yes', 'No')
)"""

BRIER = "avg((p - y) * (p - y))"
BRIER_SKILL = (
    f"CASE WHEN min(y) = max(y) THEN 0 ELSE 1 - {BRIER} / (avg(y) * (1 - avg(y))) END"
)
