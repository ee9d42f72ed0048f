"""Cross-validated probability calibration for any classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numbers import double, sigmoid
from oddsmith.models.dataset import N_FOLDS, Classifier
from oddsmith.models.isotonic import fit_isotonic_steps
from oddsmith.models.platt import fit_sigmoids
from oddsmith.operators.frames import project, union_all
from oddsmith.runtime import map_concurrently, materialize, run_concurrently

# The isotonic calibrators are sent to executors with the model; this many steps take 32 MB.
MAX_BROADCAST_STEPS = 1_000_000


@dataclass(frozen=True)
class CalibratedFold:
    """A model with sigmoid and isotonic calibrators fitted to its log-odds on the held-out fold."""

    model: Classifier
    slope: float
    intercept: float
    knots: list[tuple[float, float]]


@dataclass(frozen=True)
class CalibratedClassifier:
    """An ensemble that averages the calibrated probabilities of the per-fold models."""

    folds: list[CalibratedFold]

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the ``isotonic_probability`` and ``sigmoid_probability`` columns."""
        curves, sigmoid_exprs = {}, []
        for index, fold in enumerate(self.folds):
            score_col = f"_log_odds_{index}"
            rows = fold.model.with_log_odds(rows, score_col)
            curves[score_col] = np.array(fold.knots).T
            sigmoid_exprs.append(
                sigmoid(
                    f"{double(fold.slope)} * {score_col} + {double(fold.intercept)}"
                )
            )

        def interpolate(log_odds: pd.DataFrame) -> pd.Series:
            probabilities = [
                np.interp(log_odds[score_col], *curve)
                for score_col, curve in curves.items()
            ]
            return pd.Series(np.mean(probabilities, axis=0))

        probability_cols = {
            "isotonic_probability": F.pandas_udf(interpolate, "double")(
                F.struct(*curves)
            ),
            "sigmoid_probability": F.expr(
                f"({' + '.join(sigmoid_exprs)}) / {len(sigmoid_exprs)}"
            ),
        }
        return rows.withColumns(probability_cols).drop(*curves)


def fit_by_fold(
    rows: DataFrame, fit: Callable[[DataFrame], Classifier], n_folds: int = N_FOLDS
) -> tuple[Classifier, list[Classifier]]:
    """Use ``fit`` to train one model on all rows and one per fold with that fold held out."""
    training_sets = [rows, *(rows.where(f"fold != {fold}") for fold in range(n_folds))]
    full_model, *fold_models = map_concurrently(rows.sparkSession, fit, training_sets)
    return full_model, fold_models


def calibrate(rows: DataFrame, models: Sequence[Classifier]) -> CalibratedClassifier:
    """Fit an isotonic and a sigmoid calibrator for each model on its held-out fold."""
    spark = rows.sparkSession
    folds = range(len(models))
    scored_folds = [
        models[fold].with_log_odds(rows.where(f"fold = {fold}"), "p") for fold in folds
    ]
    held_out = materialize(
        union_all(project(df, "fold", "p", y="outcome") for df in scored_folds)
    )
    steps, sigmoid_rows = run_concurrently(
        spark,
        lambda: fit_isotonic_steps(held_out, ["fold"]).take(MAX_BROADCAST_STEPS + 1),
        lambda: fit_sigmoids(held_out, ["fold"]).collect(),
    )
    if len(steps) > MAX_BROADCAST_STEPS:
        raise ValueError(f"The isotonic maps have over {MAX_BROADCAST_STEPS} steps.")
    sigmoid_params = {row.fold: (row.slope, row.intercept) for row in sigmoid_rows}

    def build_calibrated_fold(fold: int) -> CalibratedFold:
        fold_steps = [step for step in steps if step.fold == fold]
        knots = sorted(
            {
                (score, step.value)
                for step in fold_steps
                for score in (step.low, step.high)
            }
        )
        # A fold with constant scores has no fitted sigmoid, so its log-odds are left unchanged.
        return CalibratedFold(
            models[fold], *sigmoid_params.get(fold, (1.0, 0.0)), knots
        )

    return CalibratedClassifier([build_calibrated_fold(fold) for fold in folds])
