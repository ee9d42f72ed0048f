"""Raw HTTP responses and the schema of each endpoint's JSON body.

Leaf fields are read as strings and cast later, because sources quote numbers inconsistently and
one malformed value must not invalidate the rest of its object.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.documents import allow_duplicate_json_keys, parse_json_as
from oddsmith.functions.numbers import surrogate_key
from oddsmith.functions.times import utc_day
from oddsmith.operators.frames import with_columns, explode_numbered, project
from oddsmith.operators.sizes import repartition_for_parsing


class PayloadSpec(NamedTuple):
    """The JSON path and schema of the payload within a response body."""

    path: str
    declared_type: str


# Variant fields distinguish an explicit null from a missing key.
_LISTING_PAYLOAD = PayloadSpec(
    "",
    "array<struct<id: variant, question: variant, outcomes: variant, active: variant,"
    " slug: string, category: string, end_date: string, closed: string, resolved: string,"
    " resolution_outcome: string, liquidity: string, volume: string, outcome_prices: string>>",
)
_RELATED_QUERIES_SCHEMA = "array<struct<query: string, value: string>>"

PAYLOAD_SPECS = {
    "open_markets": _LISTING_PAYLOAD,
    "closed_markets": _LISTING_PAYLOAD,
    "prices": PayloadSpec(".history", "array<struct<t: string, p: string>>"),
    "trades": PayloadSpec(
        ".data",
        "array<struct<id: string, match_time: string, price: string, size: string, side: string>>",
    ),
    "interest": PayloadSpec("", "array<map<string, variant>>"),
    "related": PayloadSpec(
        "",
        f"struct<keyword: string, top: {_RELATED_QUERIES_SCHEMA}, rising: {_RELATED_QUERIES_SCHEMA}>",
    ),
}

# Sorting by these columns orders items from earliest to latest ingested.
INGESTION_ORDER = ("fetched_at", "response_id", "position")
RESPONSE_COLUMNS = ("response_id", "market_id", "token_id", "fetched_at", "run_date")


def read_response_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read responses saved one per file into the schema of the ``api_responses`` table.

    Files are partitioned by ``endpoint=<name>/``, then by ``market_id=<id>/`` and ``token_id=<id>/``
    if the request included them. A file's modification time is used as its fetch time.
    """
    partition_exprs = {
        name: f"nullif(regexp_extract(path, '/{name}=([^/]+)/', 1), '')"
        for name in ("endpoint", "market_id", "token_id")
    }
    return project(
        spark.read.load(base_dir, "binaryFile", recursiveFileLookup=True),
        response_id=surrogate_key("path"),
        **partition_exprs,
        fetched_at="modificationTime",
        body="string(content)",
    )


def read_payloads(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's responses, adding ``run_date`` and ``payload`` (null if malformed).

    Input that already has a ``payload`` column is returned unchanged.
    """
    if "payload" in responses.columns:
        return responses
    allow_duplicate_json_keys(responses.sparkSession)
    json_path, schema = PAYLOAD_SPECS[endpoint]
    return with_columns(
        repartition_for_parsing(
            responses.filter(f"endpoint = '{endpoint}'"), "response_id"
        ),
        run_date=utc_day("fetched_at"),
        payload=parse_json_as("body", schema, json_path),
    )


def read_items(responses: DataFrame, endpoint: str) -> DataFrame:
    """Explode each parsed array payload into one row per ``item``, with a 1-based ``position``."""
    return explode_numbered(
        read_payloads(responses, endpoint), "payload", *RESPONSE_COLUMNS
    )


def unreadable_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's responses whose body could not be parsed, with the failure reason."""
    reason_expr = f"""CASE
        WHEN nvl(trim(body), '') = '' THEN 'empty body'
        WHEN {parse_json_as("body", "variant")} IS NULL THEN 'not complete JSON'
        ELSE 'unexpected shape' END"""
    # A plain filter would be pushed down to the scan, before the repartition that parallelises parsing.
    explode_expr = f"explode(IF(payload IS NULL, array({reason_expr}), array()))"
    payloads = read_payloads(responses, endpoint)
    return project(payloads, "endpoint", *RESPONSE_COLUMNS, reason=explode_expr)
