"""Search interest over time and related searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.times import parse_date
from oddsmith.ingestion.responses import read_items, read_payloads
from oddsmith.operators.frames import (
    with_columns,
    explode_numbered,
    project,
    summarise,
    top_per_group,
)
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import materialize


def interest_points(responses: DataFrame) -> DataFrame:
    """Unpivot raw batches, which have one key per keyword, into one row per keyword and date."""
    items = with_columns(
        read_items(responses, "interest"),
        interest_date=parse_date("string(item['date'])"),
    )
    exploded = items.filter("interest_date IS NOT NULL").selectExpr(
        "*", "explode(item) AS (keyword, value)"
    )
    return project(
        exploded.filter("keyword NOT IN ('date', 'isPartial')"),
        *(
            "response_id",
            "fetched_at",
            "run_date",
            "market_id",
            "keyword",
            "interest_date",
        ),
        interest_value="IF(schema_of_variant(value) = 'BIGINT', try_cast(value AS int), NULL)",
    )


def merge_batches(points: DataFrame) -> DataFrame:
    """Align the batches of each market and run date on the union of their dates.

    Batches are scaled differently, so a keyword takes values only from the first batch containing
    it, and is null on dates missing from that batch. The collected arrays hold one entry per date.
    """
    # A struct join key makes the join null-safe, since general keywords have a null market_id.
    keyed = with_columns(points, frame="struct(market_id, run_date)")
    batch_key = ["frame", "keyword", "fetched_at", "response_id"]
    deduplicated = summarise(
        keyed, [*batch_key, "interest_date"], interest_value="max(interest_value)"
    )
    series = materialize(
        summarise(
            deduplicated,
            batch_key,
            own="collect_list(struct(interest_date, interest_value))",
        )
    )
    dates = project(series, "frame", day="explode(own.interest_date)")
    date_spines = summarise(dates, ["frame"], days="collect_set(day)")
    first_batches = top_per_group(
        series, ["frame", "keyword"], "fetched_at, response_id", 1, "rank"
    )
    gap_fill_expr = (
        "transform(array_except(days, own.interest_date),"
        " day -> struct(day AS interest_date, int(NULL) AS interest_value))"
    )
    aligned = join_lookup(first_batches, date_spines, ["frame"]).selectExpr(
        "frame.*",
        "keyword",
        "response_id",
        "fetched_at",
        f"inline(concat(own, {gap_fill_expr}))",
    )
    return aligned.select(
        *("market_id", "run_date", "keyword", "interest_date"),
        *("response_id", "interest_value", "fetched_at"),
    )


def pivot_interest_by_keyword(merged: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Pivot merged batches to wide format, with one column for each of the given keywords."""
    grouped = merged.groupBy("market_id", "run_date", "interest_date")
    return grouped.pivot("keyword", list(keywords)).agg(F.max("interest_value"))


def parse_related_queries(responses: DataFrame) -> DataFrame:
    """Return one row per top or rising query related to a keyword."""
    query_lists = read_payloads(responses, "related").selectExpr(
        "response_id",
        "market_id",
        "payload.keyword",
        "stack(2, 'top', payload.top, 'rising', payload.rising) AS (kind, entries)",
    )
    return project(
        explode_numbered(
            query_lists, "entries", "response_id", "kind", "market_id", "keyword"
        ),
        *("response_id", "kind", "position", "market_id", "keyword"),
        related_query="item.query",
        value="try_cast(item.value AS bigint)",
    )
