"""Backfill the feature store with daily snapshots for a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from oddsmith.features.assembly import (
    HistorySlice,
    build_features_as_of,
    filter_history_by_markets,
)
from oddsmith.features.catalog import FEATURE_TYPES
from oddsmith.features.price_series import filter_valid_prices
from oddsmith.features.snapshots import SNAPSHOT_KEY, parse_features, save_snapshots
from oddsmith.functions.times import utc_day
from oddsmith.operators.frames import keep_latest, project
from oddsmith.runtime import joining_in_place, materialize, run_concurrently
from oddsmith.sources.tables import Tables, filter_by_date_range
from oddsmith.sources.workspace import Workspace


def backfill_snapshots(
    tables: Tables,
    workspace: Workspace,
    start_date: date,
    end_date: date,
    market_id: str | None,
) -> DataFrame:
    """Upsert a snapshot for each stored market and day with a price, and return the saved rows.

    A snapshot holds end-of-day features computed from all prior history, so the range can be split
    across runs in any way. ``action`` indicates whether the key existed in the input feature store.
    """
    key_cols = list(SNAPSHOT_KEY)
    prices = filter_valid_prices(
        HistorySlice(tables, market_id, start_date, end_date)["price_history"]
    )
    market_days = project(prices, "market_id", snapshot_date=utc_day("ts")).distinct()
    existing_keys = project(
        tables["feature_store"], *key_cols, action="'updated'"
    ).distinct()
    market_days = market_days.join(tables["markets"], "market_id", "left_semi").join(
        existing_keys, key_cols, "left"
    )
    target_keys = materialize(market_days.fillna({"action": "inserted"}))

    store, features = run_concurrently(
        tables.spark,
        lambda: workspace.seeded_store("feature_store", tables["feature_store"]),
        lambda: build_features_as_of(
            target_keys,
            filter_history_by_markets(HistorySlice(tables, market_id), target_keys),
        ),
    )
    # Feature groups are computed per market, and each has at most one row per market and day.
    with joining_in_place(tables.spark):
        save_snapshots(store, features)

    # The store was seeded with every input key, so only updated snapshots can match an input key.
    saved = filter_by_date_range(
        store.read_actions(), "snapshot_date", start_date, end_date
    )
    inserted = parse_features(saved.filter("action = 'inserted'"), *key_cols, "action")
    updated = parse_features(
        saved.filter("action = 'updated'"), *key_cols, "snapshot_id"
    )
    latest_updated = (
        keep_latest(updated, key_cols, ["snapshot_id"])
        .drop("snapshot_id")
        .join(target_keys, key_cols)
    )
    cast_exprs = {name: f"{dtype}({name})" for name, dtype in FEATURE_TYPES.items()}
    return project(
        inserted.unionByName(latest_updated), *key_cols, "action", **cast_exprs
    )
