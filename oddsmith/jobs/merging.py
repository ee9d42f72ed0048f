"""Merge landed data through the data lake into the history tables used to build features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from oddsmith.features.assembly import build_features
from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.ingestion.forum import to_mentions, keep_latest_fetch
from oddsmith.ingestion.responses import INGESTION_ORDER
from oddsmith.ingestion.searches import merge_batches
from oddsmith.jobs import updating
from oddsmith.jobs.landing import RawIngestor
from oddsmith.operators.frames import keep_latest, project, summarise, union_all
from oddsmith.runtime import map_concurrently, run_concurrently
from oddsmith.sources.stored_table import replace_keys
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import LAYOUTS, Workspace


def merge_landed(ingestor: RawIngestor) -> dict[str, DataFrame]:
    """Merge the data from ``ingestor`` into the store and return the deduplicated rows by source.

    Each source is written to the lake and merged from there. A landed row replaces stored rows with
    the same key, so the merge is idempotent, and each table is updated atomically. Rows with a
    missing key go to the reports ``incomplete_markets``, ``_prices``, ``_trades`` and ``_posts``.
    """
    merger = _StoreMerger(ingestor)
    merge_tasks = {
        "prices": merger.prices,
        "trades": merger.trades,
        "mentions": merger.mentions,
        "interest": merger.interest,
    }
    results = run_concurrently(
        ingestor.tables.spark, *merge_tasks.values(), merger.markets, merger.books
    )
    return dict(zip(merge_tasks, results))


def merge_and_build_features(tables: Tables, workspace: Workspace) -> DataFrame:
    """Merge all landed data and return each market's landed row counts and 53 features."""
    merged = merge_landed(RawIngestor(tables, workspace))
    landed = union_all(
        project(merged[source], "market_id", kind=f"'{source}'") for source in merged
    )
    count_exprs = {
        f"landed_{source}": f"count_if(kind = '{source}')" for source in merged
    }
    stored_tables = Tables(tables.spark, workspace.root)
    features = build_features(stored_tables["markets"], stored_tables)
    with_counts = features.join(
        summarise(landed, ["market_id"], **count_exprs), "market_id", "left"
    )
    return with_counts.fillna(0, list(count_exprs)).select(
        "market_id", *count_exprs, *FEATURE_NAMES
    )


@dataclass(frozen=True)
class _StoreMerger:
    landing: RawIngestor

    def markets(self) -> None:
        tables = self.landing.tables
        endpoints = ["open_markets", "closed_markets"]
        listings = union_all(
            map_concurrently(tables.spark, self.landing.listed_objects, endpoints)
        )
        updating.upsert_markets(tables, self.landing.workspace, listings)

    def books(self) -> None:
        self.landing.workspace.seeded_store(
            "order_books", self.landing.tables["order_books"]
        )

    def prices(self) -> DataFrame:
        points = self._complete("prices", self.landing.prices(), "token_id", "ts")
        updating.upsert_prices(self.landing.tables, self.landing.workspace, points)
        return updating.deduplicate_prices(points)

    def trades(self) -> DataFrame:
        id_columns = ("trade_id", "market_id", "token_id")
        trades = self._complete("trades", self.landing.trades(), *id_columns)
        return self._replace(
            "trades", keep_latest(trades, ["trade_id"], INGESTION_ORDER)
        )

    def mentions(self) -> DataFrame:
        posts = self.landing.sentiment().drop("selftext", "comments")
        mentions = to_mentions(self._complete("posts", posts, "created_at"))
        return self._replace(
            "sentiment_scores", keep_latest_fetch(mentions, ["text_id", "market_id"])
        )

    def interest(self) -> DataFrame:
        values = merge_batches(self.landing.trends()).filter(
            "interest_value IS NOT NULL"
        )
        latest = keep_latest(values, LAYOUTS["search_interest"].key, ["run_date"])
        return self._replace("search_interest", latest)

    def _complete(
        self, source: str, df: DataFrame, *required_columns: str
    ) -> DataFrame:
        has_null = " OR ".join(f"{column} IS NULL" for column in required_columns)
        self.landing.workspace.save_report(f"incomplete_{source}", df.filter(has_null))
        return df.filter(f"NOT ({has_null})")

    def _replace(self, table_name: str, updates: DataFrame) -> DataFrame:
        input_df = self.landing.tables[table_name]
        key = LAYOUTS[table_name].key
        store = self.landing.workspace.seeded_store(table_name, input_df)
        merge_fn = partial(replace_keys, keys=key)
        store.merge(updates.select(input_df.columns), key, merge_fn, keeps_others=True)
        return updates
