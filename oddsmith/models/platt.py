"""Platt scaling: fit a sigmoid from a score ``p`` to the outcome ``y`` for all groups at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.numbers import sigmoid
from oddsmith.models.newton import minimise_batch
from oddsmith.operators.frames import with_columns, create_local_df, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import cached

# Log loss of q = sigmoid(z), z = a * x + b, against target t, with its gradient and Hessian in a, b.
_NEWTON_SUMS = {
    "loss": "sum(greatest(z, 0) + log1p(exp(-abs(z))) - t * z)",
    "by_a": "sum((q - t) * x)",
    "by_b": "sum(q - t)",
    "by_aa": "sum(q * (1 - q) * x * x)",
    "by_ab": "sum(q * (1 - q) * x)",
    "by_bb": "sum(q * (1 - q))",
}


def fit_sigmoids(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit ``slope`` and ``intercept`` for each group with both outcomes and non-constant scores.

    Groups are models or folds, so there are few enough to collect. Each Newton iteration is a
    single aggregation that returns six sums per group. Targets are smoothed as in Platt (1999).
    """
    spark = forecasts.sparkSession
    with cached(forecasts.select(*by, "p", "y")) as df:
        stats_df = summarise(
            df,
            by,
            center="avg(p)",
            width="max(p) - min(p)",
            yes_target="(sum(y) + 1) / (sum(y) + 2)",
            no_target="1 / (sum(1 - y) + 2)",
            base_rate="avg(y)",
        ).filter("width > 0 AND base_rate > 0 AND base_rate < 1")
        groups = stats_df.collect()
        schema = f"{stats_df.schema.toNullable().toDDL()}, fit int, a double, b double"

        def evaluate_objective(
            fit_ids: np.ndarray, params: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            active_fits = zip(fit_ids.tolist(), params.tolist(), strict=True)
            state_df = create_local_df(
                spark,
                [(*groups[fit_id], fit_id, *coefs) for fit_id, coefs in active_fits],
                schema,
            )
            # Centre and scale the scores to keep the Hessian well conditioned.
            scaled_df = with_columns(
                join_lookup(df, state_df, by),
                x="(p - center) / width",
                t="IF(y = 1, yes_target, no_target)",
            )
            scored_df = with_columns(scaled_df, z="a * x + b", q=sigmoid("a * x + b"))
            sums = np.array(
                sorted(summarise(scored_df, ["fit"], **_NEWTON_SUMS).collect())
            )
            return sums[:, 1], sums[:, 2:4], sums[:, [4, 5, 5, 6]].reshape(-1, 2, 2)

        optima = minimise_batch(
            evaluate_objective, np.zeros((len(groups), 2)), tolerance=1e-12
        )

    fits = [
        (*group[: len(by)], a / group.width, b - a * group.center / group.width)
        for group, (a, b) in zip(groups, optima.tolist(), strict=True)
    ]
    key_schema = forecasts.select(*by).schema.toNullable().toDDL()
    return create_local_df(spark, fits, f"{key_schema}, slope double, intercept double")


def platt_scaling(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's sigmoid parameters and its Brier score before and after calibration."""
    return summarise(
        join_lookup(forecasts, fit_sigmoids(forecasts, by), by),
        by,
        n_samples="count(*)",
        slope="max(slope)",
        intercept="max(intercept)",
        brier_before="avg((p - y) * (p - y))",
        brier_after=f"avg(pow({sigmoid('slope * p + intercept')} - y, 2))",
    )
