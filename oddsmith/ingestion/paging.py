"""Reconstruct paginated fetches from raw responses and check whether each reached its last page."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.documents import allow_duplicate_json_keys, parse_json_as
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.sizes import repartition_for_parsing

PAGED_ENDPOINTS = ("trades", "open_markets", "closed_markets")
# A listing ends with the first page that is not full.
LISTING_PAGE_SIZE = 100
# Ordered by progress; when responses share a timestamp, the highest status takes precedence.
STATUSES = ("unreadable", "open", "complete")

_GROUP_KEYS = ["endpoint", "token_id"]
_PAGE_AGGS = {
    "n_pages": "count(items)",
    "n_items": "nvl(sum(items), 0)",
    "n_unreadable": "count_if(items IS NULL)",
}


def classify_pages(responses: DataFrame) -> DataFrame:
    """Return each paginated response's ``items`` count (null if unreadable) and ``progress``.

    ``progress`` is an index into ``STATUSES``. A trades page is final if it is empty or has no
    next cursor.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    paginated = responses.filter(F.col("endpoint").isin(*PAGED_ENDPOINTS))
    repartitioned = repartition_for_parsing(paginated, "response_id")
    parsed = with_columns(repartitioned, page=parse_json_as("body", "variant"))
    count_items = "array_size(try_variant_get(page, '{}', 'array<variant>'))".format
    pages = with_columns(
        parsed,
        items=f"IF(endpoint = 'trades', {count_items('$.data')}, {count_items('$')})",
        cursor="nvl(try_variant_get(page, '$.next_cursor', 'string'), '')",
    )
    is_final = f"IF(endpoint = 'trades', items = 0 OR cursor = '', items < {LISTING_PAGE_SIZE})"
    progress = f"IF(items IS NULL, 0, 1 + int({is_final}))"
    return project(pages, *_GROUP_KEYS, "fetched_at", "items", progress=progress)


def fetch_runs(
    responses: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionise responses at most ``max_gap`` apart into one row per endpoint, token and run.

    Responses are pre-aggregated into time buckets of length ``max_gap``, so a bucket never spans
    two runs. The session window then receives at most two rows per group and bucket, regardless
    of the number of pages.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError("max_gap must be positive")
    bucket_start = (
        f"unix_micros(fetched_at) - pmod(unix_micros(fetched_at), {gap_micros})"
    )
    buckets = summarise(
        with_columns(classify_pages(responses), slot=bucket_start),
        [*_GROUP_KEYS, "slot"],
        **_PAGE_AGGS,
        first_at="min(fetched_at)",
        last="max(struct(fetched_at, progress))",
    )
    boundaries = buckets.selectExpr(
        "*", "posexplode(array(first_at, last.fetched_at)) AS (is_end, at)"
    )
    runs = summarise(
        boundaries,
        [*_GROUP_KEYS, F.session_window("at", f"{gap_micros} microseconds")],
        run_start="min(first_at)",
        last="max(last)",
        **{name: f"sum({name} * is_end)" for name in _PAGE_AGGS},
    )
    status = f"elt(last.progress + 1, {', '.join(map(repr, STATUSES))})"
    time_range_cols = ("run_start", "last.fetched_at AS run_end")
    return project(runs, *_GROUP_KEYS, *time_range_cols, *_PAGE_AGGS, status=status)
