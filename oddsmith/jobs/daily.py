"""Daily pipeline: validated markets, then prices, sentiment and trends, then feature snapshots."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame

from oddsmith.features.assembly import build_features_as_of, filter_history_by_markets
from oddsmith.features.snapshots import SNAPSHOT_KEY, save_snapshots
from oddsmith.jobs.landing import RawIngestor
from oddsmith.operators.frames import create_local_df, summarise
from oddsmith.runtime import run_concurrently
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

log = logging.getLogger(__name__)
Result = TypeVar("Result")

STAGES = ("markets", "prices", "sentiment", "trends", "features")
MAX_RETRIES = 2

_REPORT_SCHEMA = "run_date date, stage string, status string, rows_written bigint"


def run_with_retries(
    stage_name: str, action: Callable[[], Result], delay_seconds: float
) -> Result:
    """Run a stage, retrying up to ``MAX_RETRIES`` times. Raise the last error if all attempts fail."""
    for _ in range(MAX_RETRIES):
        try:
            return action()
        except Exception:
            log.exception(
                "Stage %s failed; trying again in %s s", stage_name, delay_seconds
            )
            time.sleep(delay_seconds)
    return action()


def _run_feature_stage(
    tables: Tables, workspace: Workspace, listed_markets: DataFrame
) -> DataFrame:
    target_keys = listed_markets.withColumnRenamed("run_date", "snapshot_date")
    store = workspace.store("feature_store")
    save_snapshots(
        store,
        build_features_as_of(
            target_keys, filter_history_by_markets(tables, listed_markets)
        ),
    )
    saved = store.read().join(target_keys, list(SNAPSHOT_KEY), "left_semi")
    return saved.withColumnRenamed("snapshot_date", "run_date")


def run_daily(
    tables: Tables,
    workspace: Workspace,
    run_dates: Collection[date] | None = None,
    retry_delay_seconds: float = 30,
) -> DataFrame:
    """Process ``run_dates``, or every day with a listing, and report status per day and stage.

    A day with an invalid listing writes nothing and does not block the others. Each stage handles
    all days in one pass over the inputs, so a backfill costs little more than a single day. Every
    stage overwrites its own output, so an interrupted run can simply be restarted.
    """
    rows_written: dict[str, dict[date, int]] = {}

    def run_stage(name: str, action: Callable[[], DataFrame]) -> DataFrame:
        def write_and_count() -> DataFrame:
            df = action()
            rows_written[name] = dict(
                summarise(df, ["run_date"], n="count(*)").collect()
            )
            return df

        return run_with_retries(name, write_and_count, retry_delay_seconds)

    ingestor = RawIngestor(tables, workspace, run_dates)
    errors = run_with_retries(
        "validation", ingestor.check_listings, retry_delay_seconds
    )
    valid_days = [day for day in errors if not errors[day]]
    valid_days_ingestor = ingestor.on(valid_days)
    markets = run_stage(
        "markets", lambda: ingestor.on(errors).markets(skip=errors.keys() - valid_days)
    )
    if valid_days:
        listed_markets = markets.select("run_date", "market_id").dropna()
        run_concurrently(
            tables.spark,
            lambda: run_stage(
                "prices", lambda: valid_days_ingestor.prices(listed_markets)
            ),
            lambda: run_stage(
                "sentiment", lambda: valid_days_ingestor.sentiment(listed_markets)
            ),
            lambda: run_stage("trends", valid_days_ingestor.trends),
        )
        run_stage(
            "features", lambda: _run_feature_stage(tables, workspace, listed_markets)
        )

    def get_stage_result(day: date, name: str) -> tuple[str, int]:
        if errors[day]:
            return "failed" if name == "markets" else "skipped", 0
        return "done", rows_written[name].get(day, 0)

    report = [
        (day, name, *get_stage_result(day, name))
        for day in sorted(errors)
        for name in STAGES
    ]
    return create_local_df(tables.spark, report, _REPORT_SCHEMA)
