"""Gradient-boosted trees with logistic loss, and hyperparameter search."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.functions.numbers import double
from oddsmith.models.dataset import N_FOLDS, SEED
from oddsmith.models.layout import repartition_for_training
from oddsmith.operators.frames import with_columns, summarise
from oddsmith.runtime import cached, map_concurrently, new_scratch_path, get_shared_dir
from oddsmith.sources.files import HadoopDirectory
from oddsmith.sources.versions import VersionedOutput, read_document, write_json

# Impute nulls with a value below all real values, so trees can split on missingness.
_MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The minimum leaf size is ``leaf_factor * sqrt(rows)``."""

    n_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 0.8
    feature_fraction: float = 0.8
    positive_weight: float = 1.0
    leaf_factor: float = 1.0
    min_gain: float = 0.0


@dataclass(frozen=True)
class SearchBudget:
    """The number of search trials and the range of tree counts to sample from."""

    n_trials: int
    min_trees: int
    max_trees: int


BUDGETS = {"full": SearchBudget(30, 100, 1000), "small": SearchBudget(2, 5, 10)}
# Importance types other than gain: a feature's split count and its average rows per split.
_SPLIT_AGGREGATES = {"splits": "count(*)", "cover": "avg(rawCount)"}
IMPORTANCE_TYPES = ("gain", *_SPLIT_AGGREGATES)


def get_search_budget(name: str = "full", n_trials: int | None = None) -> SearchBudget:
    """Return the named budget, optionally overriding its number of trials."""
    if name not in BUDGETS or (n_trials is not None and n_trials < 1):
        raise ValueError(
            f"budget must be one of {', '.join(BUDGETS)}, with at least one trial"
        )
    return replace(BUDGETS[name], n_trials=n_trials or BUDGETS[name].n_trials)


@dataclass(frozen=True)
class Trial:
    """An evaluated set of hyperparameters and its Brier score on each fold."""

    number: int
    settings: BoostingSettings
    fold_briers: list[float]

    @property
    def cv_brier(self) -> float:
        """The mean Brier score across folds."""
        return fmean(self.fold_briers)


def _vector(features: Sequence[str]) -> Column:
    imputed_sql = ", ".join(
        f"coalesce(double({name}), {double(_MISSING_SENTINEL)})" for name in features
    )
    return array_to_vector(F.expr(f"array({imputed_sql})"))


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its hyperparameters and feature names."""

    trees: GBTClassificationModel
    settings: BoostingSettings
    features: tuple[str, ...]

    def with_log_odds(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the column ``name`` with the log-odds of outcome 1 (twice Spark's margin)."""
        scored = self.trees.transform(
            rows.withColumn("_vector", _vector(self.features))
        )
        margin = vector_to_array(scored["_margins"])[1]
        return scored.select(*rows.columns, (2 * margin).alias(name))

    def ranked_importance(
        self, importance_type: str = "gain"
    ) -> list[tuple[str, float]]:
        """Return the features used in splits with their normalised importance, highest first."""
        if importance_type not in IMPORTANCE_TYPES:
            raise ValueError(
                f"importance_type must be one of {', '.join(IMPORTANCE_TYPES)}"
            )
        if importance_type == "gain":
            importances = dict(
                enumerate(self.trees.featureImportances.toArray().tolist())
            )
        else:
            importances = self._measure_splits(_SPLIT_AGGREGATES[importance_type])
        total = math.fsum(importances.values())
        normalised = [
            (self.features[index], value / total)
            for index, value in importances.items()
            if value > 0
        ]
        return sorted(normalised, key=lambda item: (-item[1], item[0]))

    def _measure_splits(self, agg_expr: str) -> dict[int, float]:
        """Aggregate split nodes by feature. Spark only exposes tree nodes in a saved model."""
        spark = SparkSession.active()
        folder = new_scratch_path(spark, "trees")
        self.trees.save(folder)
        HadoopDirectory(spark, folder).remove_at_exit()
        nodes = (
            spark.read.parquet(f"{folder}/data")
            .select("nodeData.*")
            .filter("leftChild >= 0")
        )
        return dict(summarise(nodes, ["split.featureIndex"], amount=agg_expr).collect())

    def save(self, path: str) -> None:
        """Save the trees with their hyperparameters and feature names."""
        spark = SparkSession.active()
        with VersionedOutput(spark, path).publish() as folder:
            self.trees.save(f"{folder}/trees")
            metadata = {"settings": asdict(self.settings), "features": self.features}
            write_json(spark, folder, "model.json", metadata)

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        """Load the latest model version saved at ``path``."""
        spark = SparkSession.active()
        folder = VersionedOutput(spark, path).current_folder()
        metadata = read_document(spark, folder, "model.json")
        trees = GBTClassificationModel.load(f"{folder}/trees")
        return cls(
            trees, BoostingSettings(**metadata["settings"]), tuple(metadata["features"])
        )


def _build_training_matrix(
    rows: DataFrame, n_rows: int, features: Sequence[str], *extra_cols: str
) -> DataFrame:
    vector = _vector(features).alias("_vector")
    return repartition_for_training(rows, n_rows).select("outcome", *extra_cols, vector)


def _fit_gbt(
    matrix: DataFrame, n_rows: int, settings: BoostingSettings, seed: int
) -> GBTClassificationModel:
    # Boosting checkpoints residuals every few trees, but only if the shared directory is set.
    get_shared_dir(matrix.sparkSession)
    booster = GBTClassifier(
        featuresCol="_vector",
        labelCol="outcome",
        weightCol="_weight",
        predictionCol="_class",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        minInstancesPerNode=max(1, int(settings.leaf_factor * math.sqrt(n_rows))),
        minInfoGain=settings.min_gain,
        seed=seed,
    )
    weighted = with_columns(
        matrix, _weight=f"IF(outcome = 1, {double(settings.positive_weight)}, 1D)"
    )
    return (
        booster.setRawPredictionCol("_margins")
        .setProbabilityCol("_chances")
        .fit(weighted)
    )


def fit_boosted_trees(
    rows: DataFrame,
    settings: BoostingSettings | None = None,
    features: Sequence[str] = FEATURE_NAMES,
    seed: int = SEED,
) -> BoostedModel:
    """Fit gradient-boosted trees on ``rows``, using ``outcome`` as the label."""
    settings = settings or BoostingSettings()
    n_rows = rows.count()
    with cached(_build_training_matrix(rows, n_rows, features)) as matrix:
        return BoostedModel(
            _fit_gbt(matrix, n_rows, settings, seed), settings, tuple(features)
        )


def sample_settings(budget: SearchBudget, seed: int = SEED) -> list[BoostingSettings]:
    """Sample hyperparameters from a seeded Latin hypercube, one stratum of each range per trial."""
    rng = random.Random(seed)
    n_trials = budget.n_trials

    def uniform(low: float, high: float) -> list[float]:
        strata = rng.sample(range(n_trials), n_trials)
        return [
            low + (high - low) * (index + rng.random()) / n_trials for index in strata
        ]

    def log_uniform(low: float, high: float) -> list[float]:
        return [math.exp(value) for value in uniform(math.log(low), math.log(high))]

    def int_uniform(low: int, high: int) -> list[int]:
        return [int(value) for value in uniform(low, high + 1)]

    samples = {
        "n_trees": int_uniform(budget.min_trees, budget.max_trees),
        "max_depth": int_uniform(3, 10),
        "learning_rate": log_uniform(0.01, 0.3),
        "subsample": uniform(0.6, 1.0),
        "feature_fraction": uniform(0.5, 1.0),
        "positive_weight": log_uniform(0.5, 3.0),
        "leaf_factor": uniform(1.0, 4.0),
        "min_gain": log_uniform(1e-6, 1e-2),
    }
    return [
        BoostingSettings(**{name: values[trial] for name, values in samples.items()})
        for trial in range(n_trials)
    ]


def tune_boosted_trees(
    rows: DataFrame,
    budget: SearchBudget,
    features: Sequence[str] = FEATURE_NAMES,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> list[Trial]:
    """Cross-validate each sampled set of hyperparameters, running the fits concurrently."""
    candidates = sample_settings(budget, seed)
    n_rows = rows.count()
    with cached(_build_training_matrix(rows, n_rows, features, "fold")) as matrix:

        def evaluate_fold(task: tuple[BoostingSettings, int]) -> float:
            settings, fold = task
            trees = _fit_gbt(matrix.filter(f"fold != {fold}"), n_rows, settings, seed)
            scored = trees.transform(matrix.filter(f"fold = {fold}"))
            predictions = scored.withColumn(
                "_chances", vector_to_array(scored["_chances"])
            )
            return (
                summarise(predictions, [], brier="avg(pow(_chances[1] - outcome, 2))")
                .first()
                .brier
            )

        tasks = product(candidates, range(n_folds))
        brier_scores = map_concurrently(rows.sparkSession, evaluate_fold, tasks)
    return [
        Trial(
            index + 1, settings, brier_scores[index * n_folds : (index + 1) * n_folds]
        )
        for index, settings in enumerate(candidates)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest cross-validated Brier score, the earliest on ties."""
    return min(trials, key=lambda trial: trial.cv_brier)
