"""Load the seven store tables, enforcing not-null, foreign-key and unique constraints."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from oddsmith.features.snapshots import SNAPSHOT_KEY
from oddsmith.jobs.updating import PRICE_KEY, PRICE_REVISION_ORDER
from oddsmith.operators.frames import (
    get_superseded_rows,
    with_columns,
    keep_latest,
    create_local_df,
    project,
    summarise,
)
from oddsmith.operators.joins import join_lookup, join_null_safe
from oddsmith.runtime import map_concurrently, run_concurrently
from oddsmith.sources.stored_table import PartitionedTable, replace_keys
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

NULL_VALUE = "missing value"
UNKNOWN_MARKET = "unknown market"
SUPERSEDED = "superseded"

_REPORT_SCHEMA = (
    "table_name string, input_rows bigint, null_rejects bigint, orphan_rejects bigint,"
    " superseded_rows bigint, stored_rows bigint"
)


class TableConstraints(NamedTuple):
    """Constraints on a table's rows. Conditions are SQL expressions."""

    key: tuple[str, ...] = ()
    # Ordering columns for deduplication. If empty, all input rows for a key replace the stored ones.
    newest_by: tuple[str, ...] = ()
    # Matches rows exempt from the unique key; all of them are kept, including duplicates.
    keyless: str = "false"
    incomplete: str = "false"
    needs_market: bool = True


CONSTRAINTS = {
    "markets": TableConstraints(("market_id",), needs_market=False),
    "price_history": TableConstraints(
        PRICE_KEY,
        PRICE_REVISION_ORDER,
        incomplete="ts IS NULL OR price IS NULL OR isnan(price)",
    ),
    "sentiment_scores": TableConstraints(keyless="true"),
    "search_interest": TableConstraints(
        ("interest_date", "market_id", "keyword"),
        newest_by=("fetched_at", "interest_value"),
        keyless="market_id IS NULL",
    ),
    "feature_store": TableConstraints(SNAPSHOT_KEY),
    "predictions": TableConstraints(("prediction_id",)),
    "model_metadata": TableConstraints(("metadata_id",), needs_market=False),
}


def _with_reject_reason(
    df: DataFrame, markets: DataFrame, rules: TableConstraints
) -> DataFrame:
    joined = df
    when_clauses = f"WHEN {rules.incomplete} THEN '{NULL_VALUE}'"
    if rules.needs_market:
        known_markets = project(markets, "market_id", _known="true")
        joined = join_lookup(df, known_markets, ["market_id"], "left")
        when_clauses += (
            f" WHEN market_id IS NOT NULL AND _known IS NULL THEN '{UNKNOWN_MARKET}'"
        )
    return project(joined, *df.columns, reason=f"CASE {when_clauses} END")


def _merge_with_stored(
    stored: DataFrame,
    accepted: DataFrame,
    rules: TableConstraints,
    store: PartitionedTable,
) -> DataFrame:
    if rules.key and not rules.newest_by:
        return replace_keys(stored, accepted, rules.key)
    # Multiset union: each keyless row occurs max(stored count, input count) times.
    stored_keyless = stored.filter(rules.keyless)
    new_keyless = accepted.filter(rules.keyless)
    merged_keyless = new_keyless.unionByName(stored_keyless.exceptAll(new_keyless))
    if rules.key:
        keyed = stored.unionByName(accepted).filter(f"NOT ({rules.keyless})")
        latest = keep_latest(*store.gather(keyed, rules.key), rules.newest_by)
        if rules.keyless == "false":
            return latest
        keyless, _ = store.gather(merged_keyless, rules.key)
        return keyless.unionByName(latest)
    return merged_keyless


def _count_loaded_rows(
    stored: DataFrame, accepted: DataFrame, rules: TableConstraints
) -> int:
    """Count the stored rows that match ``accepted``, excluding rows written by other jobs."""
    stored = stored.select(accepted.columns)
    matched = stored.filter(rules.keyless).intersectAll(accepted.filter(rules.keyless))
    if rules.key:
        keyed = stored.filter(f"NOT ({rules.keyless})")
        matched = matched.union(
            join_null_safe(keyed, accepted.select(*rules.key), rules.key, "semi")
        )
    return matched.count()


def _summarise_rejects(
    validated: DataFrame, rules: TableConstraints, store: PartitionedTable
) -> DataFrame:
    """Return each distinct rejected row with its reject reason and its count in ``copies``."""
    rejected = validated.filter("reason IS NOT NULL")
    if rules.newest_by:
        keyed = validated.filter(f"reason IS NULL AND NOT ({rules.keyless})").drop(
            "reason"
        )
        superseded = get_superseded_rows(
            *store.gather(keyed, rules.key), rules.newest_by
        )
        rejected = rejected.unionByName(
            project(superseded, *keyed.columns, reason=f"'{SUPERSEDED}'")
        )
    return summarise(rejected, validated.columns, copies="count(*)")


def load_store(tables: Tables, workspace: Workspace) -> DataFrame:
    """Load every store table, write rejects to ``rejected_<table>`` and return the row counts."""
    workspace.create_store()

    def load_table(name: str) -> tuple:
        rules = CONSTRAINTS[name]
        input_df = tables[name]
        store = workspace.store(name)
        validated = _with_reject_reason(
            input_df, workspace.store("markets").read(), rules
        )

        def write_accepted() -> int:
            accepted = validated.filter("reason IS NULL").drop("reason")
            was_empty = store.is_empty()
            merge_fn = partial(_merge_with_stored, rules=rules, store=store)
            store.merge(accepted, rules.key or input_df.columns, merge_fn)
            return (
                store.read().count()
                if was_empty
                else _count_loaded_rows(store.read(), accepted, rules)
            )

        def write_rejected() -> list[int]:
            rejected = workspace.save_report(
                f"rejected_{name}", _summarise_rejects(validated, rules, store)
            )
            counts = dict(summarise(rejected, ["reason"], n="sum(copies)").collect())
            return [
                counts.get(reason, 0)
                for reason in (NULL_VALUE, UNKNOWN_MARKET, SUPERSEDED)
            ]

        n_input, reject_counts, n_stored = run_concurrently(
            tables.spark, input_df.count, write_rejected, write_accepted
        )
        return name, n_input, *reject_counts, n_stored

    # Load markets first, because the other tables' foreign keys are validated against it.
    report = [
        load_table("markets"),
        *map_concurrently(tables.spark, load_table, list(CONSTRAINTS)[1:]),
    ]
    return create_local_df(tables.spark, report, _REPORT_SCHEMA)
