"""Class-balanced logistic regression with an L2 penalty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.functions.numbers import double
from oddsmith.models.dataset import N_FOLDS
from oddsmith.models.logistic_fits import (
    NO_FOLD,
    FitSpec,
    Solution,
    solve_logistic_fits,
)
from oddsmith.models.scaling import FeatureScaling, fit_scaling, fit_scalings
from oddsmith.sources.versions import VersionedOutput, read_document, write_json

# Twenty log-spaced values from 1e-4 to 1e4.
C_GRID = tuple(10 ** (-4 + 8 * step / 19) for step in range(20))


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardised features, scored with a native column expression."""

    scaling: FeatureScaling
    coefficients: dict[str, float]
    intercept: float
    c: float

    def with_log_odds(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column ``name`` with the log-odds of outcome 1."""
        terms = [
            f"{double(self.coefficients[feature])} * {scaled_expr}"
            for feature, scaled_expr in self.scaling.standardised().items()
        ]
        return rows.withColumn(
            name, F.expr(" + ".join([double(self.intercept), *terms]))
        )

    def ranked_coefficients(self) -> list[tuple[str, float]]:
        """Return (feature, coefficient) pairs sorted by descending absolute value."""
        return sorted(
            self.coefficients.items(), key=lambda item: (-abs(item[1]), item[0])
        )

    def save(self, path: str) -> None:
        """Save the model with its scaling and feature names."""
        spark = SparkSession.active()
        with VersionedOutput(spark, path).publish() as folder:
            document = vars(self) | {"scaling": self.scaling.to_document()}
            write_json(spark, folder, "model.json", document)

    @classmethod
    def load(cls, path: str) -> LogisticModel:
        """Load the latest model version saved at ``path``."""
        spark = SparkSession.active()
        document = read_document(
            spark, VersionedOutput(spark, path).current_folder(), "model.json"
        )
        return cls(
            **document | {"scaling": FeatureScaling.from_document(document["scaling"])}
        )


def _build_model(
    scaling: FeatureScaling, c: float, solution: Solution
) -> LogisticModel:
    coefficients = dict(zip(scaling.scales, solution.coefficients, strict=True))
    return LogisticModel(scaling, coefficients, solution.intercept, c)


def fit_logistic_models(
    rows: DataFrame,
    specs: Sequence[FitSpec],
    scalings: Sequence[FeatureScaling] | None = None,
) -> list[LogisticModel]:
    """Fit one model per spec using shared scans.

    By default, each model's scaling is fitted on its own training rows.
    """
    scalings = scalings or fit_scalings(rows, [spec.seen_rows for spec in specs])
    solutions = solve_logistic_fits(rows, FEATURE_NAMES, specs, scalings)
    return list(map(_build_model, scalings, (spec.c for spec in specs), solutions))


def fit_logistic(rows: DataFrame, c: float = 1.0) -> LogisticModel:
    """Fit a model that minimises ``0.5 * ||w||^2`` plus ``c`` times the class-balanced log loss."""
    return fit_logistic_models(rows, [FitSpec(c)], [fit_scaling(rows)])[0]


def fit_logistic_by_fold(
    rows: DataFrame, c: float, n_folds: int = N_FOLDS
) -> tuple[LogisticModel, list[LogisticModel]]:
    """Return a model fitted on all rows, plus one model per fold with that fold held out."""
    full_model, *fold_models = fit_logistic_models(
        rows, [FitSpec(c, fold) for fold in (NO_FOLD, *range(n_folds))]
    )
    return full_model, fold_models


def fit_tuned_logistic(
    rows: DataFrame, grid: Sequence[float] = C_GRID, n_folds: int = N_FOLDS
) -> LogisticModel:
    """Grid-search ``c`` by mean cross-validated Brier score and return the best model."""
    scaling, folds = fit_scaling(rows), range(n_folds)
    specs = [FitSpec(c, fold) for c in grid for fold in (NO_FOLD, *folds)]
    solutions = dict(
        zip(
            specs,
            solve_logistic_fits(rows, FEATURE_NAMES, specs, [scaling] * len(specs)),
        )
    )
    best_c = min(
        grid,
        key=lambda c: fmean(
            solutions[FitSpec(c, fold)].held_out_brier for fold in folds
        ),
    )
    return _build_model(scaling, best_c, solutions[FitSpec(best_c)])
