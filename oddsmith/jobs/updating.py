"""Jobs that update store tables. Each first seeds its table with any missing input rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import settle
from oddsmith.features.assembly import build_features
from oddsmith.features.price_series import IS_VALID_PRICE, REVISION_ORDER
from oddsmith.features.snapshots import save_snapshots
from oddsmith.ingestion.listings import (
    read_all_listings,
    find_incomplete_listings,
    build_market_updates,
)
from oddsmith.ingestion.market_data import parse_price_points
from oddsmith.ingestion.responses import INGESTION_ORDER
from oddsmith.operators.frames import with_columns, keep_latest
from oddsmith.runtime import run_concurrently
from oddsmith.sources.stored_table import PartitionedTable
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import LAYOUTS, Workspace

PRICE_KEY = LAYOUTS["price_history"].key
PRICE_REVISION_ORDER = (*REVISION_ORDER, "market_id")
IS_STORABLE_PRICE = f"token_id IS NOT NULL AND {IS_VALID_PRICE}"


def upsert_markets(
    tables: Tables, workspace: Workspace, listings: DataFrame | None = None
) -> PartitionedTable:
    """Upsert market listings (by default, all landed ones) and report incomplete listings."""
    listings = (
        read_all_listings(tables["api_responses"]) if listings is None else listings
    )
    store, _ = run_concurrently(
        tables.spark,
        lambda: workspace.seeded_store("markets", tables["markets"]),
        lambda: workspace.save_report(
            "incomplete_markets", find_incomplete_listings(listings)
        ),
    )
    store.upsert(
        build_market_updates(listings), ["market_id"], insert_only=["created_at"]
    )
    return store


def deduplicate_prices(points: DataFrame) -> DataFrame:
    """Return the most recently ingested valid price point for each token and timestamp."""
    return keep_latest(points.filter(IS_STORABLE_PRICE), PRICE_KEY, INGESTION_ORDER)


def upsert_prices(
    tables: Tables, workspace: Workspace, points: DataFrame | None = None
) -> PartitionedTable:
    """Upsert price points (by default, all landed ones), rewriting only the affected partitions."""
    points = parse_price_points(tables["api_responses"]) if points is None else points
    input_prices = tables["price_history"].filter(IS_STORABLE_PRICE)
    partitioned, key = workspace.store("price_history").gather(input_prices, PRICE_KEY)
    history = keep_latest(partitioned, key, PRICE_REVISION_ORDER)
    store = workspace.seeded_store("price_history", history)
    store.upsert(deduplicate_prices(points).select(input_prices.columns), PRICE_KEY)
    return store


def snapshot_features(
    tables: Tables, store: PartitionedTable, snapshot_date: date
) -> None:
    """Compute every market's features from the full history and save them under ``snapshot_date``."""
    features = build_features(tables["markets"], tables)
    save_snapshots(
        store,
        with_columns(features, snapshot_date=f"DATE '{snapshot_date.isoformat()}'"),
    )


def settle_predictions(
    input_predictions: DataFrame, markets: DataFrame, workspace: Workspace
) -> PartitionedTable:
    """Store outcomes and Brier scores, marking a prediction as updated if its outcome changed."""

    def apply_settlement(predictions: DataFrame) -> DataFrame:
        return with_columns(
            settle(predictions, markets), action="IF(changed, 'updated', 'kept')"
        )

    store = workspace.store("predictions")
    if store.is_empty():
        store.replace(apply_settlement(input_predictions))
        return store
    stored = workspace.seeded_store("predictions", input_predictions).read()
    rescored = settle(with_columns(stored, stored_score="brier_score"), markets)
    stale = rescored.filter("changed OR NOT brier_score <=> stored_score")
    stale_keys = stale.select("prediction_date", "market_id").distinct()
    store.merge(
        stale_keys,
        stale_keys.columns,
        lambda df, _: apply_settlement(df),
        keeps_others=True,
    )
    return store
