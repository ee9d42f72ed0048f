"""Document quality scoring with regularised quadratic discriminant analysis of text statistics.

Training uses every labelled row. The first scan aggregates moments by fold and class, which is
enough to fit all candidate models. The second scan evaluates each candidate on its held-out fold.
Both scans collect a fixed number of sums to the driver, and the text is never shuffled.

Real features have heavier tails than a Gaussian, so raw log-odds can reach the thousands. They are
calibrated as ``slope * asinh(log-odds)``, which preserves their order and sign.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.batches import numbers, slice_texts_by_bytes
from oddsmith.llm.corpus import select_texts
from oddsmith.llm.discriminant import QuadraticDiscriminant, Shrinkage, moments
from oddsmith.llm.quality_features import FEATURE_NAMES, compute_document_statistics
from oddsmith.llm.scratch import ScratchDir
from oddsmith.operators.frames import project, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.summing import to_list_array, to_matrix, sum_arrays
from oddsmith.sources.versions import VersionedOutput, read_document, write_json

N_FOLDS = 5
SHRINKAGE_GRID = tuple(
    map(Shrinkage._make, product((0.0, 0.1, 0.4, 0.8), (0.01, 0.1, 0.4)))
)
SLOPE_GRID = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)

_N_FEATURES = len(FEATURE_NAMES)
_MOMENTS_SHAPE = (N_FOLDS, 2, _N_FEATURES + 1, _N_FEATURES + 1)


def extract_quality_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text ``statistics`` per row, treating null text as empty."""

    @F.arrow_udf("array<double>")
    def text_statistics(text: pa.Array) -> pa.Array:
        chunks = [
            compute_document_statistics(text[row_slice])
            for row_slice in slice_texts_by_bytes(text)
        ]
        return to_list_array(np.vstack([np.zeros((0, _N_FEATURES)), *chunks]))

    return select_texts(docs_df).select(
        "doc_id", text_statistics("text").alias("statistics")
    )


@dataclass(frozen=True)
class QualityModel:
    """A discriminant and its calibration slope, or just ``base_rate`` if none could be fitted."""

    base_rate: float
    discriminant: QuadraticDiscriminant | None = None
    slope: float = 1.0

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the document is of good quality.

        ``features_df`` is the output of ``extract_quality_features``.

        Edge cases: every row is scored, including duplicates and rows with a null id. The score
        depends only on the text, which may be empty or of any length, so identical texts get the
        same score. Other columns are ignored. Empty input returns no rows.
        """
        if self.discriminant is None:
            return features_df.select("doc_id", F.lit(self.base_rate).alias("score"))

        @F.arrow_udf("double")
        def quality_score(features: pa.Array) -> pa.Array:
            log_odds = self.discriminant.log_odds(to_matrix(features, _N_FEATURES))
            return pa.array(1 / (1 + np.exp(-self.slope * np.arcsinh(log_odds))))

        return features_df.select("doc_id", quality_score("statistics").alias("score"))

    def explain(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``reasons``, the per-feature contributions in ascending order.

        ``features_df`` is the output of ``extract_quality_features``. Each reason holds a
        ``statistic`` and its ``contribution``. The contributions sum to the difference between the
        text's uncalibrated log-odds and those of an average good text. No shuffle is needed.

        Edge cases are handled as in ``score``. Ties are ordered by feature name. A model without a
        discriminant returns an empty array.
        """
        if self.discriminant is None:
            reason_type = "struct<contribution: double, statistic: string>"
            return project(
                features_df, "doc_id", reasons=f"CAST(array() AS array<{reason_type}>)"
            )

        @F.arrow_udf("array<double>")
        def quality_contributions(features: pa.Array) -> pa.Array:
            return to_list_array(
                self.discriminant.contributions(to_matrix(features, _N_FEATURES))
            )

        named_contributions = F.arrays_zip(
            quality_contributions("statistics").alias("contribution"),
            F.lit(list(FEATURE_NAMES)).alias("statistic"),
        )
        return features_df.select(
            "doc_id", F.sort_array(named_contributions).alias("reasons")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for scoring unlabelled corpora. It contains aggregates, never raw text."""
        payload = {
            "statistics": FEATURE_NAMES,
            "base_rate": self.base_rate,
            "slope": self.slope,
        }
        if discriminant := self.discriminant:
            payload |= {
                "moments": discriminant.by_class.tolist(),
                "shrinkage": discriminant.shrinkage,
            }
        with VersionedOutput(spark, path).publish() as output_dir:
            write_json(spark, output_dir, "model.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the latest model saved at ``path``. Covariances are factorised once, on load."""
        payload = read_document(
            spark, VersionedOutput(spark, path).current_folder(), "model.json"
        )
        if payload["statistics"] != list(FEATURE_NAMES):
            raise ValueError(f"The model at {path} was trained on other statistics.")
        if "moments" not in payload:
            return cls(payload["base_rate"])
        discriminant = QuadraticDiscriminant(
            np.array(payload["moments"]), Shrinkage(*payload["shrinkage"])
        )
        return cls(payload["base_rate"], discriminant, payload["slope"])


def train_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    shrinkages: Sequence[Shrinkage] = SHRINKAGE_GRID,
) -> QualityModel:
    """Train a model on ``extract_quality_features`` output and labels (``doc_id``, ``quality``).

    The shrinkage and calibration slope are chosen to minimise cross-validated log loss. Duplicate
    texts are assigned to the same fold to prevent leakage.

    Edge cases: labels other than 0 and 1, and labels with no matching document, are ignored. A
    document with multiple labels is positive only if all of them are 1. If either class is missing,
    the model predicts the fraction of positive rows, or 0.5 if there are no labels at all.
    """
    numeric_labels_df = project(
        labels_df, "doc_id", quality="try_cast(quality AS double)"
    )
    valid_labels_df = numeric_labels_df.filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    with ScratchDir(features_df.sparkSession) as scratch:
        doc_labels_df = scratch.table(
            summarise(valid_labels_df, ["doc_id"], label="min(int(quality))")
        )
        labelled_df = join_lookup(
            features_df.select("doc_id", "statistics"), doc_labels_df, ["doc_id"]
        )
        fold_expr = f"int(pmod(xxhash64(statistics), {N_FOLDS}))"
        train_df = scratch.table(
            project(labelled_df, "statistics", "label", fold=fold_expr)
        )
        fold_moments = _compute_moments_by_fold(train_df)
        n_negative, n_positive = fold_moments[:, :, 0, 0].sum(axis=0).tolist()
        base_rate = (
            n_positive / (n_negative + n_positive) if n_negative + n_positive else 0.5
        )
        if not (n_negative and n_positive):
            return QualityModel(base_rate)
        losses = _cross_validate_losses(train_df, fold_moments, shrinkages)
    # If no fold could be evaluated, fall back to the first shrinkage and a slope of 1.
    shrinkage_idx, slope_idx = np.unravel_index(losses.argmin(), losses.shape)
    discriminant = QuadraticDiscriminant(
        fold_moments.sum(axis=0), shrinkages[shrinkage_idx]
    )
    return QualityModel(
        base_rate, discriminant, SLOPE_GRID[slope_idx] if losses.any() else 1.0
    )


def _compute_moments_by_fold(train_df: DataFrame) -> np.ndarray:
    def compute_batch_moments(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        features, (folds, labels) = to_matrix(batch[0], _N_FEATURES), numbers(
            batch, "fold", "label"
        )
        group_ids = 2 * folds + labels
        yield 0, np.array(
            [
                moments(features[group_ids == group_id])
                for group_id in range(2 * N_FOLDS)
            ]
        )

    zeros = np.zeros(_MOMENTS_SHAPE)
    return (
        sum_arrays(train_df, compute_batch_moments, zeros.size)
        .get(0, zeros)
        .reshape(_MOMENTS_SHAPE)
    )


def _cross_validate_losses(
    train_df: DataFrame, fold_moments: np.ndarray, shrinkages: Sequence[Shrinkage]
) -> np.ndarray:
    """Sum log loss by shrinkage and slope, skipping folds whose training split lacks a class."""
    models_by_fold = {
        fold: [
            QuadraticDiscriminant(train_moments, shrinkage) for shrinkage in shrinkages
        ]
        for fold in range(N_FOLDS)
        if (train_moments := np.delete(fold_moments, fold, axis=0).sum(axis=0))[
            :, 0, 0
        ].all()
    }

    def compute_batch_losses(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        features, (folds, labels) = to_matrix(batch[0], _N_FEATURES), numbers(
            batch, "fold", "label"
        )
        for fold, models in models_by_fold.items():
            held_out, signs = features[folds == fold], 2 * labels[folds == fold] - 1
            margins = signs * np.arcsinh([model.log_odds(held_out) for model in models])
            yield 0, np.column_stack(
                [np.logaddexp(0, -s * margins).sum(axis=1) for s in SLOPE_GRID]
            )

    zeros = np.zeros((len(shrinkages), len(SLOPE_GRID)))
    return (
        sum_arrays(train_df, compute_batch_losses, zeros.size)
        .get(0, zeros)
        .reshape(zeros.shape)
    )
