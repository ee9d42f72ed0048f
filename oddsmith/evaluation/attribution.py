"""Per-row and per-group feature attribution for boosted tree predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numbers import snap_to_zero, sigmoid
from oddsmith.models.regularised.binning import feature_array_sql
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.shapley import with_contributions
from oddsmith.operators.frames import with_columns, explode_numbered, project, summarise

EXPLANATION_SCHEMA = (
    "feature_name string, feature_value double, contribution double, contribution_rank int,"
    " base_log_odds double, probability double"
)
ATTRIBUTION_SCHEMA = (
    "feature_name string, n_rows bigint, mean_contribution double, mean_abs_contribution double,"
    " share double, attribution_rank int"
)


def explain_predictions(
    df: DataFrame, model: RegularisedTrees, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with ``keep_cols`` and the log-odds contribution.

    Rank 1 is the largest absolute contribution, with ties broken by the model's feature order.
    Features are ranked within each row, so no shuffle is needed.
    """
    entry_sql = "struct(-abs(part) AS weakness, at AS feature, part, feature_values[at] AS value)"
    explained = project(
        with_columns(
            with_contributions(df, model),
            feature_values=feature_array_sql(model.features),
        ),
        *keep_cols,
        "base_log_odds",
        log_odds="aggregate(contributions, base_log_odds, (total, part) -> total + part)",
        ranked=f"sort_array(transform(contributions, (part, at) -> {entry_sql}))",
    )
    exploded = explode_numbered(
        explained, "ranked", *keep_cols, "base_log_odds", "log_odds"
    )
    return project(
        exploded.withColumn(
            "feature_name", _lookup_feature_name(model, "item.feature")
        ),
        *keep_cols,
        "feature_name",
        feature_value="item.value",
        contribution="item.part",
        contribution_rank="position",
        base_log_odds="base_log_odds",
        probability=sigmoid("log_odds"),
    )


def compute_feature_attribution(
    df: DataFrame, model: RegularisedTrees, by: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean log-odds contribution and attribution share per group.

    Unlike training gain, attribution is measured on the given rows, so it reveals shifts in which
    features the model relies on. The share is null if all contributions are zero. Each task
    shuffles one partial aggregate per group and feature, regardless of group size.
    """
    contributions = with_contributions(df, model).selectExpr(
        *by, "posexplode_outer(contributions) AS (feature, part)"
    )
    means = summarise(
        contributions,
        [*by, "feature"],
        n_rows="count(*)",
        mean_contribution=snap_to_zero("avg(part)"),
        mean_abs_contribution=snap_to_zero("avg(abs(part))"),
    )
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return project(
        means.withColumn("feature_name", _lookup_feature_name(model, "feature")),
        *(*by, "feature_name", "n_rows", "mean_contribution", "mean_abs_contribution"),
        share=f"try_divide(mean_abs_contribution, sum(mean_abs_contribution) OVER ({partition}))",
        attribution_rank=f"row_number() OVER ({partition} ORDER BY -mean_abs_contribution, feature)",
    )


def _lookup_feature_name(model: RegularisedTrees, index_col: str) -> Column:
    return F.lit(list(model.features))[F.col(index_col)]
