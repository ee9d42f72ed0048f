"""Spark ML ``Pipeline`` stages that turn raw snapshot JSON into a predicted probability.

Every fitted stage stores all of its state in params and transforms each row independently, so the
resulting ``PipelineModel`` can be saved as one unit and can score both batch and streaming data.
Both classifiers share scans across all fits of a hyperparameter grid.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasProbabilityCol,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.functions.documents import parse_json_numbers
from oddsmith.functions.numbers import array_sum, double, finite_or_null, sigmoid
from oddsmith.models.dataset import N_FOLDS
from oddsmith.models.logistic import C_GRID
from oddsmith.models.logistic_fits import FitSpec, solve_logistic_fits
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import tree_margins
from oddsmith.models.regularised.nodes import NODE
from oddsmith.models.regularised.training import TreeFitSpec, fit_trees_together
from oddsmith.models.scaling import fit_scaling
from oddsmith.operators.frames import with_columns, project
from oddsmith.runtime import MAX_CONCURRENT_ACTIONS, CheckpointedTable


def _make_param(name: str, doc: str, converter=TypeConverters.toListFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(DefaultParamsReadable, DefaultParamsWritable):
    """Base stage configured by keyword params. Its output overwrites a column of the same name."""

    DEFAULTS: dict[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)

    def _column(self, param: str) -> str:
        return f"`{self.getOrDefault(param)}`"

    def _constants(self, param: str) -> str:
        """Encode an array param as one literal, which plans much faster than an array of them."""
        values_csv = ",".join(map(repr, self.getOrDefault(param)))
        return f"CAST(split('{values_csv}', ',') AS array<double>)"

    def _elements(self, df: DataFrame) -> list[str]:
        """Return a SQL expression per input array element. All arrays must have the same length."""
        first_row = df.selectExpr(f"size({self._column('inputCol')})").first()
        if first_row is None:
            raise ValueError("Training needs at least one row.")
        return [f"{self._column('inputCol')}[{i}]" for i in range(first_row[0])]


class SnapshotReader(_BaseStage, Transformer, HasInputCol, HasOutputCol):
    """Parses the named features from JSON into an array; missing or non-numeric values are null."""

    featureNames = _make_param(
        "featureNames", "the keys to read", TypeConverters.toListString
    )
    DEFAULTS = {
        "inputCol": "features",
        "outputCol": "values",
        "featureNames": list(FEATURE_NAMES),
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getOrDefault(self.featureNames)
        output_col = self.getOutputCol()
        parsed_df = with_columns(
            dataset, **{output_col: parse_json_numbers(self._column("inputCol"), names)}
        )
        values_sql = ", ".join(
            finite_or_null(f"`{output_col}`.{name}") for name in names
        )
        return with_columns(parsed_df, **{output_col: f"array({values_sql})"})


class MedianScalerModel(_BaseStage, Model, HasInputCol, HasOutputCol):
    """Imputes missing values with the median, then standardises. Constant features become 0."""

    medians = _make_param("medians", "what fills each element")
    means = _make_param("means", "each element's mean after filling")
    deviations = _make_param(
        "deviations", "each element's population deviation after filling"
    )
    DEFAULTS = {"inputCol": "values", "outputCol": "scaled"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        steps = {
            "medians": "nvl(x, k)",
            "means": "x - k",
            "deviations": "IF(k > 0, x / k, 0D)",
        }
        values_expr = self._column("inputCol")
        for param, step in steps.items():
            values_expr = (
                f"zip_with({values_expr}, {self._constants(param)}, (x, k) -> {step})"
            )
        return with_columns(dataset, **{self.getOutputCol(): values_expr})


class MedianScaler(_BaseStage, Estimator, HasInputCol, HasOutputCol):
    """Computes the exact median, mean and standard deviation of each feature in an array column."""

    DEFAULTS = MedianScalerModel.DEFAULTS

    def _fit(self, dataset: DataFrame) -> MedianScalerModel:
        feature_exprs = {
            f"x{i}": element for i, element in enumerate(self._elements(dataset))
        }
        scales = fit_scaling(
            project(dataset, **feature_exprs), list(feature_exprs)
        ).scales
        medians, means, deviations = zip(*scales.values(), strict=True)
        model = MedianScalerModel(medians=medians, means=means, deviations=deviations)
        return self._copyValues(model)


class _GridEstimator(_BaseStage, Estimator):
    """Base classifier that shares scans across fits that differ only in the ``TUNED`` param."""

    idCol = _make_param(
        "idCol", "a unique column that fixes the rows' order", TypeConverters.toString
    )
    TUNED: str

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, Model]]:
        if any(param.name != self.TUNED for params in paramMaps for param in params):
            return super().fitMultiple(dataset, paramMaps)
        grid = [self.copy(params).getOrDefault(self.TUNED) for params in paramMaps]
        return enumerate(self._fit_grid(dataset, grid))

    def _fit(self, dataset: DataFrame) -> Model:
        return self._fit_grid(dataset, [self.getOrDefault(self.TUNED)])[0]

    @abstractmethod
    def _fit_grid(self, dataset: DataFrame, grid: Sequence) -> list[Model]:
        """Fit one model for each value of the tuned param."""

    def _training_rows(self, dataset: DataFrame) -> DataFrame:
        id_expr = self._column("idCol")
        label_expr = f"int({self._column('labelCol')})"
        return project(
            dataset, self._column("inputCol"), snapshot_id=id_expr, outcome=label_expr
        )


class _LogisticParams(HasInputCol, HasLabelCol, HasProbabilityCol):
    c = _make_param(
        "c", "the weight of the loss against the penalty", TypeConverters.toFloat
    )


class BalancedLogisticModel(_BaseStage, Model, _LogisticParams):
    """Fitted logistic regression that adds the predicted probability of outcome 1."""

    coefficients = _make_param("coefficients", "the weight of each element")
    intercept = _make_param(
        "intercept", "the log-odds of an average row", TypeConverters.toFloat
    )
    DEFAULTS = {"inputCol": "scaled", "labelCol": "outcome", "c": 1.0}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        zip_args = f"{self._column('inputCol')}, {self._constants('coefficients')}"
        dot_product = array_sum(f"zip_with({zip_args}, (x, weight) -> x * weight)")
        margin = (
            f"{double(self.getOrDefault(self.intercept))} + nanvl({dot_product}, 0D)"
        )
        return with_columns(dataset, **{self.getProbabilityCol(): sigmoid(margin)})


class BalancedLogistic(_GridEstimator, _LogisticParams):
    """L2-regularised logistic regression with balanced class weights."""

    DEFAULTS = BalancedLogisticModel.DEFAULTS | {"idCol": "snapshot_id"}
    TUNED = "c"

    def _fit_grid(
        self, dataset: DataFrame, grid: Sequence[float]
    ) -> list[BalancedLogisticModel]:
        train_df = self._training_rows(dataset)
        solutions = solve_logistic_fits(
            train_df, self._elements(train_df), list(map(FitSpec, grid))
        )
        return [
            self._copyValues(BalancedLogisticModel())._set(
                c=c, coefficients=solution.coefficients, intercept=solution.intercept
            )
            for c, solution in zip(grid, solutions, strict=True)
        ]


class _TreeParams(HasInputCol, HasLabelCol, HasProbabilityCol):
    settings = _make_param(
        "settings", "the fields of TreeSettings that are to differ", dict
    )


class RegularisedTreesModel(_BaseStage, Model, _TreeParams):
    """Fitted tree ensemble that adds the predicted probability of outcome 1."""

    nodes = _make_param("nodes", "the fields of every node", list)
    DEFAULTS = {"inputCol": "values", "labelCol": "outcome", "settings": {}}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = np.array(list(map(tuple, self.getOrDefault(self.nodes))), NODE)
        margin = tree_margins(
            dataset.sparkSession, nodes, dataset[self._column("inputCol")]
        )
        return dataset.withColumn(self.getProbabilityCol(), 1 / (1 + F.exp(-margin)))


class RegularisedTreesClassifier(_GridEstimator, _TreeParams):
    """Second-order boosted trees. Splits learn a direction for nulls, so no scaler is needed."""

    DEFAULTS = RegularisedTreesModel.DEFAULTS | {"idCol": "snapshot_id"}
    TUNED = "settings"

    def _fit_grid(
        self, dataset: DataFrame, grid: Sequence[dict]
    ) -> list[RegularisedTreesModel]:
        feature_exprs = {
            f"x{i}": element for i, element in enumerate(self._elements(dataset))
        }
        train_df = with_columns(self._training_rows(dataset), **feature_exprs, fold="0")
        specs = [TreeFitSpec(TreeSettings(**settings)) for settings in grid]
        return [
            self._copyValues(RegularisedTreesModel())._set(
                settings=settings, nodes=result.model.nodes.tolist()
            )
            for settings, result in zip(
                grid, fit_trees_together(train_df, specs, list(feature_exprs))
            )
        ]


class BrierEvaluator(_BaseStage, Evaluator, HasLabelCol, HasProbabilityCol):
    """Computes the Brier score of a probability column; lower is better."""

    DEFAULTS = {"labelCol": "outcome"}

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        error = f"{self._column('probabilityCol')} - {self._column('labelCol')}"
        return dataset.selectExpr(
            f"nvl(avg(pow({error}, 2)), double('NaN'))"
        ).collect()[0][0]


def fit_snapshot_pipeline(
    snapshots: DataFrame, grid: Sequence[float] = C_GRID, n_folds: int = N_FOLDS
) -> PipelineModel:
    """Fit the reader, scaler and classifier on raw snapshots with ``outcome`` and ``fold`` columns.

    Cross-validation selects the ``c`` in ``grid`` with the lowest mean Brier score across folds.
    """
    reader = SnapshotReader()
    classifier = BalancedLogistic()
    cross_validator = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder().addGrid(classifier.c, grid).build(),
        evaluator=BrierEvaluator(),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=MAX_CONCURRENT_ACTIONS,
    )
    passthrough_cols = ("snapshot_id", "outcome", "fold")
    # Checkpoint each stage's output because the next stage scans it many times.
    with CheckpointedTable(
        reader.transform(snapshots).select(*passthrough_cols, "values")
    ) as table:
        scaler = MedianScaler().fit(table.rows)
        table.replace(
            scaler.transform(table.rows)
            .select(*passthrough_cols, "scaled")
            .hint("rebalance")
        )
        best_model = cross_validator.fit(table.rows).bestModel
    return Pipeline(stages=[reader, scaler, best_model]).fit(snapshots)
