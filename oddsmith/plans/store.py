"""Load, update and query the store tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from oddsmith.evaluation import browsing
from oddsmith.features import activity, snapshots
from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.jobs import updating
from oddsmith.jobs.backfilling import backfill_snapshots
from oddsmith.jobs.loading import load_store
from oddsmith.jobs.syncing import sync_database
from oddsmith.operators.frames import create_local_df, union_all
from oddsmith.plans.arguments import parse_date, filter_by_value
from oddsmith.schemas import TABLE_SCHEMAS
from oddsmith.sources.database import Database, embedded_database
from oddsmith.sources.indexed import HISTORY_TABLES, BucketLayout, IndexedStore
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.sql.screens import MARKET_SCREEN
from oddsmith.sql.surface import SqlQueryRunner

# Use a fixed date rather than today so that runs with default arguments are reproducible.
DEFAULT_SNAPSHOT_DATE = date(2024, 12, 31)


def load_store_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the seven store tables, enforcing constraints and reconciling row counts."""
    return load_store(Tables(spark, data_dir), Workspace(spark, output_dir))


def upsert_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ingested market listings into the stored markets table."""
    store = updating.upsert_markets(
        Tables(spark, data_dir), Workspace(spark, output_dir)
    )
    return store.read_actions()


def upsert_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly ingested prices into the stored price table, keyed on token and timestamp."""
    store = updating.upsert_prices(
        Tables(spark, data_dir), Workspace(spark, output_dir)
    )
    return store.read_actions().select("token_id", "ts", "market_id", "price", "action")


def save_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = DEFAULT_SNAPSHOT_DATE,
) -> DataFrame:
    """Upsert a dated JSON feature snapshot per market into the feature store and read it back."""
    tables = Tables(spark, data_dir)
    store = Workspace(spark, output_dir).seeded_store(
        "feature_store", tables["feature_store"]
    )
    updating.snapshot_features(tables, store, parse_date(snapshot_date))
    passthrough_cols = (*snapshots.SNAPSHOT_KEY, "action")
    non_null_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in FEATURE_NAMES
    )
    return snapshots.parse_features(store.read_actions(), *passthrough_cols).selectExpr(
        *passthrough_cols,
        f"{non_null_count_expr} AS n_features",
        "current_price",
        "sentiment_mean_vader",
        "trend_current",
    )


def backfill_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = DEFAULT_SNAPSHOT_DATE.replace(month=1, day=1),
    last_day: date = DEFAULT_SNAPSHOT_DATE,
    market_id: str | None = None,
) -> DataFrame:
    """Backfill a snapshot for each market and day in the range with a price, and read them back."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return backfill_snapshots(
        tables, workspace, parse_date(first_day), parse_date(last_day), market_id
    )


def settle_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored forecasts with the outcomes of resolved markets and their Brier scores."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    store = updating.settle_predictions(
        tables["predictions"], tables["markets"], workspace
    )
    return store.read_actions().selectExpr(
        *("prediction_id", "market_id", "model_name", "actual_outcome"),
        *("action = 'updated' AS changed", "brier_score"),
    )


def database_sync(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert the serving tables into a JDBC database and settle the forecasts there.

    If ``url`` is omitted, use a temporary embedded database, which only works in local mode.
    """
    tables = Tables(spark, data_dir)
    if url:
        return sync_database(tables, Database(spark, url, properties or {}))
    with embedded_database(spark) as database:
        return sync_database(tables, database)


def indexed_store_reads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    market_id: str | None = None,
    day: date = DEFAULT_SNAPSHOT_DATE.replace(day=30),
    database: str | None = None,
) -> DataFrame:
    """Save the history tables to the catalog and aggregate daily activity from them.

    The result covers three scopes: all data, one day and one market. ``market_id`` defaults to the
    market with the most prices. The tables can be queried with SQL in ``database``.
    """
    tables = Tables(spark, data_dir)
    store_dir = f"{Workspace(spark, output_dir).root}/indexed"
    bucket_layout = BucketLayout.sized_for(*(tables[name] for name in HISTORY_TABLES))
    store = IndexedStore(spark, store_dir, database, bucket_layout)
    store.load(tables)
    filters_by_scope = {"all": {}, "day": {"day": parse_date(day)}}
    market_id = (
        activity.find_market_with_most_prices(store) if market_id is None else market_id
    )
    if market_id is not None:
        filters_by_scope["market"] = {"market_id": market_id}
    return union_all(
        activity.aggregate_daily_activity(store, **filters).selectExpr(
            f"'{scope}' AS scope", "*"
        )
        for scope, filters in filters_by_scope.items()
    )


def sql_market_screen(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_SNAPSHOT_DATE,
    model: str | None = None,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query; by default, list the latest forecasts with prices and model performance.

    A custom ``statement`` can reference any table by name, call the ``oddsmith.sql`` functions and
    use ``:day``, ``:model`` and any additional named ``parameters``.
    """
    tables = Tables(spark, data_dir)
    table_dfs = {
        name: tables[name] if name in tables else create_local_df(spark, [], schema)
        for name, schema in TABLE_SCHEMAS.items()
    }
    query_params = {"day": parse_date(day), "model": model, **(parameters or {})}
    return SqlQueryRunner(spark, table_dfs).query(
        statement or MARKET_SCREEN, query_params
    )


def latest_predictions(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest prediction date's highest forecasts, with question and display band."""
    tables = Tables(spark, data_dir)
    return browsing.latest_predictions(tables["predictions"], tables["markets"], limit)


def market_prediction_history(
    spark: SparkSession, data_dir: str, market_id: str | None = None
) -> DataFrame:
    """Return a market's full forecast history, defaulting to the market with the most forecasts."""
    tables = Tables(spark, data_dir)
    predictions = tables["predictions"]
    markets = tables["markets"]
    if market_id is None:
        market_id = browsing.find_most_forecast_market(predictions, markets)
    return browsing.get_prediction_history(predictions, markets, market_id)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all resolved forecasts with question and Brier score, ordered by market and model."""
    tables = Tables(spark, data_dir)
    return browsing.get_resolved_forecasts(tables["predictions"], tables["markets"])


def latest_feature_snapshots(
    spark: SparkSession, data_dir: str, market_id: str | None = None
) -> DataFrame:
    """Return the latest feature snapshot for each market, optionally filtered by ``market_id``."""
    snapshots_df = Tables(spark, data_dir)["feature_store"]
    return snapshots.get_latest_snapshots(
        filter_by_value(snapshots_df, "market_id", market_id)
    )


def stored_feature_importance(
    spark: SparkSession, data_dir: str, model: str | None = None, top_n: int = 20
) -> DataFrame:
    """Return the top features from each model's latest training run, with their feature family."""
    metadata = Tables(spark, data_dir)["model_metadata"]
    return browsing.get_latest_feature_importance(
        filter_by_value(metadata, "model_name", model), top_n
    )


def feature_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage and value range of all 53 catalog features in the feature store."""
    return snapshots.compute_feature_coverage(Tables(spark, data_dir)["feature_store"])


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of all stored features, for imputation in a very large store."""
    return snapshots.approximate_medians(Tables(spark, data_dir)["feature_store"])
