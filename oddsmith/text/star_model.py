"""A five-star sentiment model: multinomial logistic regression on hashed unigrams and bigrams.

It is distilled from another model's ratings and can then replace that model. Feature hashing keeps
its size independent of the vocabulary. Ratings are ordinal, so a word's linear effect across the
stars is penalised lightly and all other effects heavily. The regularisation strength is tuned on a
validation set; the candidates share each pass over the data, and only gradients are collected from
the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from oddsmith.models.layout import repartition_for_training
from oddsmith.models.quasi_newton import minimise_together
from oddsmith.operators.frames import project
from oddsmith.operators.summing import sum_arrays
from oddsmith.runtime import CheckpointedTable, share
from oddsmith.sources.versions import VersionedOutput, read_document, write_json
from oddsmith.text.stars import STARS, TextModel

N_BUCKETS = 2**16
# Candidate L2 penalties. The log loss is summed, so their effect shrinks as the row count grows.
PENALTIES = (0.1, 0.4, 1.6, 6.4)
# Penalty multiplier for the non-linear contrasts across the stars.
NON_ORDINAL_PENALTY_FACTOR = 30
# Weight of a bigram relative to a unigram. Bigrams are far more numerous and prone to overfitting.
BIGRAM_WEIGHT = 0.3
VALIDATION_FOLDS = 4

# Keeps the probability above zero for a rating that is absent from the training data.
_INTERCEPT_PENALTY = 1.0
_TOLERANCE = 1e-6
# An odd number with well-mixed bits, the increment of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Orthonormal contrasts across the stars, one per row: linear, quadratic, cubic and quartic.
_POLYNOMIAL_CONTRASTS = np.linalg.qr(np.vander(STARS, increasing=True))[0].T[1:]


class SparseRows(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by row and bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the dot product of each text's features with each row of ``weights``."""
        dot_products = [
            np.bincount(self.rows, self.values * w[self.buckets], n_rows)
            for w in weights
        ]
        return np.column_stack(dot_products)


def hash_ngrams(cleaned: pa.Array, n_buckets: int) -> SparseRows:
    """Hash each text's lower-case unigrams and bigrams into L2-normalised square-root counts."""
    tokens = pc.split_pattern_regex(pc.ascii_lower(cleaned), "[^a-z0-9']+")
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocab_hashes = [zlib.crc32(word.encode()) for word in words.dictionary.tolist()]
    unigram_hashes = np.array(vocab_hashes, np.uint64)[words.indices.to_numpy()]
    is_bigram = rows[1:] == rows[:-1]
    hashes = np.append(
        unigram_hashes,
        (unigram_hashes[:-1] * _HASH_MULTIPLIER + unigram_hashes[1:])[is_bigram],
    )
    buckets = (((hashes * _HASH_MULTIPLIER) >> 32) % np.uint64(n_buckets)).astype(
        np.int64
    )

    flat_indices, inverse = np.unique(
        np.append(rows, rows[1:][is_bigram]) * n_buckets + buckets, False, True
    )
    weights = np.where(
        np.arange(len(hashes)) < len(unigram_hashes), 1, BIGRAM_WEIGHT**2
    )
    counts, (rows, buckets) = np.bincount(inverse, weights), np.divmod(
        flat_indices, n_buckets
    )
    return SparseRows(rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows]))


@dataclass(frozen=True, eq=False)
class StarRatingModel:
    """A linear model with (star, bucket) ``weights`` and per-star intercepts; calls return logits."""

    weights: np.ndarray
    intercepts: np.ndarray
    penalty: float

    def __call__(self, texts: list[str]) -> np.ndarray:
        features = hash_ngrams(pa.array(texts, pa.string()), self.weights.shape[1])
        return features.times(self.weights, len(texts)) + self.intercepts

    def loader(self) -> Callable[[], TextModel]:
        """Broadcast the model once and return a ``load_model`` callable for ``with_model_scores``."""
        model_broadcast = share(SparkSession.active(), self)
        return lambda: model_broadcast.value

    def save(self, path: str) -> None:
        """Save the weights as a table with one column per star, and the other parameters as JSON."""
        spark = SparkSession.active()
        n_buckets = self.weights.shape[1]
        columns = {
            f"star_{star}": w for star, w in zip(STARS, self.weights, strict=True)
        }
        weights_df = spark.createDataFrame(
            pa.table({"bucket": np.arange(n_buckets), **columns})
        )
        with VersionedOutput(spark, path).publish() as folder:
            weights_df.write.parquet(f"{folder}/weights")
            metadata = {"intercepts": self.intercepts.tolist(), "penalty": self.penalty}
            write_json(spark, folder, "model.json", metadata)

    @classmethod
    def load(cls, path: str) -> StarRatingModel:
        """Load the most recently saved model from ``path``."""
        spark = SparkSession.active()
        folder = VersionedOutput(spark, path).current_folder()
        metadata = read_document(spark, folder, "model.json")
        table = spark.read.parquet(f"{folder}/weights").toArrow().sort_by("bucket")
        weights = np.array([table[f"star_{star}"].to_numpy() for star in STARS])
        return cls(weights, np.array(metadata["intercepts"]), metadata["penalty"])


def train_star_model(
    ratings: DataFrame,
    n_buckets: int = N_BUCKETS,
    penalties: Sequence[float] = PENALTIES,
) -> StarRatingModel:
    """Tune the penalty, then refit on all rows. Expects cleaned ``text``, ``stars`` and ``group``.

    The validation split is by group, so related rows, such as versions of a post, stay together.
    """
    examples = project(
        ratings,
        *("text", "int(stars)"),
        is_aside=f"pmod(xxhash64(group), {VALIDATION_FOLDS}) = 0",
        place="xxhash64(group, text, stars, spark_partition_id())",
    )
    partitioned = repartition_for_training(examples, ratings.count(), "place")
    with CheckpointedTable(_with_features(partitioned, n_buckets), cache=True) as table:
        objective = _RegressionObjective(table, n_buckets)
        candidates = objective.fit(penalties, "NOT is_aside")
        validation_losses = objective.losses(dict(enumerate(candidates)), "is_aside")
        best_penalty = max(
            (-validation_losses[i][0], penalty) for i, penalty in enumerate(penalties)
        )[1]
        coefs = _POLYNOMIAL_CONTRASTS.T @ objective.fit([best_penalty], "true")[
            0
        ].reshape(len(_POLYNOMIAL_CONTRASTS), -1)
    return StarRatingModel(coefs[:, :-1].copy(), coefs[:, -1], best_penalty)


def _with_features(examples: DataFrame, n_buckets: int) -> DataFrame:
    """Convert texts to hashed n-gram features, plus a constant bucket for the intercepts."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows, buckets, values = hash_ngrams(batch["text"], n_buckets)
            row_starts = np.searchsorted(rows, np.arange(len(batch) + 1))
            offsets = (row_starts + np.arange(len(row_starts))).astype(np.int32)
            buckets = np.insert(buckets, row_starts[1:], n_buckets)
            yield pa.record_batch(
                {
                    "stars": batch["stars"],
                    "is_aside": batch["is_aside"],
                    "buckets": pa.ListArray.from_arrays(offsets, buckets),
                    "values": pa.ListArray.from_arrays(
                        offsets, np.insert(values, row_starts[1:], 1)
                    ),
                }
            )

    schema = "stars int, is_aside boolean, buckets array<bigint>, values array<double>"
    return examples.mapInArrow(featurise, schema)


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    flattened = (batch[name].flatten().to_numpy() for name in ("buckets", "values"))
    return SparseRows(pc.list_parent_indices(batch["buckets"]).to_numpy(), *flattened)


class _RegressionObjective:
    """Distributed log loss over featurised rows. Weights are flattened by contrast, then bucket."""

    def __init__(self, table: CheckpointedTable, n_buckets: int):
        self._table, self._width = table, n_buckets + 1

    def fit(self, penalties: Sequence[float], condition: str) -> list[np.ndarray]:
        """Return the optimal weights for each penalty, fitted on the rows matching ``condition``."""
        contrast_factors = np.where(
            np.arange(len(_POLYNOMIAL_CONTRASTS)) == 0, 1.0, NON_ORDINAL_PENALTY_FACTOR
        )[:, None]
        is_ngram = np.arange(self._width) < self._width - 1
        l2_penalties = [
            np.where(is_ngram, p * contrast_factors, _INTERCEPT_PENALTY).ravel()
            for p in penalties
        ]
        hessian_diag = np.tile(
            self._squares(condition) / len(STARS), len(_POLYNOMIAL_CONTRASTS)
        )

        def evaluate_objective(
            weights: Mapping[int, np.ndarray],
        ) -> dict[int, tuple[float, np.ndarray]]:
            return {
                i: (
                    loss + l2_penalties[i] @ weights[i] ** 2 / 2,
                    gradient + l2_penalties[i] * weights[i],
                )
                for i, (loss, gradient) in self.losses(weights, condition).items()
            }

        return minimise_together(
            evaluate_objective, [hessian_diag + l2 for l2 in l2_penalties], _TOLERANCE
        )

    def losses(
        self, weights: Mapping[int, np.ndarray], condition: str
    ) -> dict[int, tuple[float, np.ndarray]]:
        """Return the summed log loss and its gradient for each weight vector."""
        n_features = self._width
        weights_broadcast = share(self._table.rows.sparkSession, dict(weights))

        def compute_loss_and_gradient(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            features = _to_sparse_rows(batch)
            one_hot = batch["stars"].to_numpy()[:, None] == STARS
            for i, w in weights_broadcast.value.items():
                logits = (
                    features.times(w.reshape(-1, n_features), len(batch))
                    @ _POLYNOMIAL_CONTRASTS
                )
                log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
                residuals = (_POLYNOMIAL_CONTRASTS @ (np.exp(log_probs) - one_hot).T)[
                    :, features.rows
                ]
                gradients = [
                    np.bincount(features.buckets, r * features.values, n_features)
                    for r in residuals
                ]
                yield i, np.concatenate([[-log_probs[one_hot].sum()], *gradients])

        zeros = np.zeros(1 + len(_POLYNOMIAL_CONTRASTS) * n_features)
        sums = self._sum(
            compute_loss_and_gradient, len(weights) * len(zeros), condition
        )
        weights_broadcast.destroy()
        return {i: (sums.get(i, zeros)[0], sums.get(i, zeros)[1:]) for i in weights}

    def _squares(self, condition: str) -> np.ndarray:
        n_features = self._width

        def sum_squares(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            features = _to_sparse_rows(batch)
            yield 0, np.bincount(features.buckets, features.values**2, n_features)

        return self._sum(sum_squares, n_features, condition).get(
            0, np.zeros(n_features)
        )

    def _sum(
        self, batch_fn: Callable, n_values: int, condition: str
    ) -> dict[int, np.ndarray]:
        return sum_arrays(
            self._table.rows.filter(condition), batch_fn, n_values, self._table.tasks
        )
