"""Write, read and profile feature snapshots, stored as dated JSON objects in the feature store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.features.catalog import FEATURE_NAMES, build_feature_catalog
from oddsmith.functions.documents import parse_json_numbers
from oddsmith.functions.numbers import snap_to_zero, surrogate_key, finite_or_null
from oddsmith.ingestion.listings import get_market_outcomes
from oddsmith.operators.frames import with_columns, keep_latest, project, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.key_filter import KeyBloomFilter
from oddsmith.operators.sizes import fits_broadcast, repartition_for_parsing
from oddsmith.sources.stored_table import PartitionedTable

SNAPSHOT_KEY = ("market_id", "snapshot_date")
# The relative rank error of the approximate median is at most 1/accuracy.
_MEDIAN_ACCURACY = 2000


def _features_to_json(prefix: str = "") -> str:
    fields = ", ".join(
        f"{finite_or_null(prefix + name)} AS {name}" for name in FEATURE_NAMES
    )
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def to_snapshots(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert feature rows to the feature store schema. Non-finite values become JSON null."""
    return project(
        features,
        *SNAPSHOT_KEY,
        *extra_cols,
        snapshot_id=surrogate_key(*SNAPSHOT_KEY),
        features=_features_to_json(),
        created_at="current_timestamp()",
    )


def save_snapshots(store: PartitionedTable, features: DataFrame) -> None:
    """Upsert snapshots on market and date; an updated snapshot keeps its id and creation time.

    JSON serialisation is deferred until the write because the numeric columns are much smaller.
    """
    store.upsert(
        to_snapshots(features, *FEATURE_NAMES).drop("features"),
        SNAPSHOT_KEY,
        insert_only=["snapshot_id", "created_at"],
        computed={"features": _features_to_json("new.")},
    )


def parse_features(snapshots: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the 53 features as doubles, null where the JSON has no finite number."""
    snapshots = repartition_for_parsing(snapshots, "snapshot_id")
    parsed = project(
        snapshots, *keep_cols, numbers=parse_json_numbers("features", FEATURE_NAMES)
    )
    return project(
        parsed,
        *keep_cols,
        **{name: finite_or_null(f"numbers.{name}") for name in FEATURE_NAMES},
    )


def feature_values(
    df: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Unpivot feature columns into ``feature`` (the index in ``feature_names``) and ``value``."""
    return df.selectExpr(
        f"posexplode(array({', '.join(feature_names)})) AS (feature, value)"
    )


def label_snapshots(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the ``outcome`` label to snapshots, keeping only markets that resolved to Yes or No."""
    return join_lookup(snapshots, get_market_outcomes(markets), ["market_id"])


def build_training_dataset(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Build one training row per labelled snapshot, with its features as columns.

    If the outcomes are too large to broadcast, the JSON is parsed before the join to reduce the
    shuffle size.
    """
    outcomes = get_market_outcomes(markets)
    id_cols = ["snapshot_id", *SNAPSHOT_KEY]
    if fits_broadcast(outcomes):
        return parse_features(label_snapshots(snapshots, markets), *id_cols, "outcome")
    parsed = parse_features(
        KeyBloomFilter(outcomes, ["market_id"]).possible(snapshots), *id_cols
    )
    return label_snapshots(parsed, markets).select(*id_cols, "outcome", *FEATURE_NAMES)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each market."""
    latest = keep_latest(snapshots, ["market_id"], ["snapshot_date", "snapshot_id"])
    return latest.select("market_id", "snapshot_id", "snapshot_date", "features")


def get_open_market_features(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the features of each unresolved market's latest snapshot, for forecasting."""
    unresolved = markets.filter("resolved IS NOT TRUE")
    latest = get_latest_snapshots(snapshots).join(unresolved, "market_id", "left_semi")
    return parse_features(latest, *SNAPSHOT_KEY)


def _aggregate_by_feature(snapshots: DataFrame, **aggregates: str) -> DataFrame:
    stats = summarise(
        feature_values(parse_features(snapshots)), ["feature"], **aggregates
    )
    return (
        build_feature_catalog(snapshots.sparkSession)
        .join(stats, "feature", "left")
        .drop("feature")
    )


def compute_feature_coverage(snapshots: DataFrame) -> DataFrame:
    """Return the feature catalog with each feature's non-null and null counts, min, mean and max."""
    coverage = _aggregate_by_feature(
        snapshots,
        n_present="count(value)",
        n_missing="count_if(value IS NULL)",
        min_value=snap_to_zero("min(value)"),
        mean_value=snap_to_zero("avg(value)"),
        max_value=snap_to_zero("max(value)"),
    )
    return with_columns(
        coverage, n_present="nvl(n_present, 0)", n_missing="nvl(n_missing, 0)"
    )


def approximate_medians(snapshots: DataFrame) -> DataFrame:
    """Estimate each feature's median with a mergeable quantile sketch, in one pass with no sort."""
    medians = _aggregate_by_feature(
        snapshots,
        n_present="count(value)",
        median_value=f"percentile_approx(value, 0.5, {_MEDIAN_ACCURACY})",
    )
    return medians.selectExpr(
        "feature_name", "nvl(n_present, 0) AS n_present", "median_value"
    )
