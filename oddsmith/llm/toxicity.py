"""Toxicity scoring with calibrated gradient-boosted trees over dense features.

Training first learns a language-agnostic lexicon of the words and stems associated with documents
labelled toxic. To avoid target leakage, each training row is featurized with an out-of-fold
lexicon. Some folds are held out from tree training and used both to select the minimum leaf size
and to fit an isotonic regression that calibrates the raw scores into probabilities.
Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.arrays import find_runs, starts_run
from oddsmith.llm.batches import (
    build_list_array,
    numbers,
    split_batches,
    slice_texts_by_bytes,
)
from oddsmith.llm.corpus import select_texts
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.toxicity_features import (
    FEATURE_NAMES,
    SEED_WORDS,
    STEM_LENGTHS,
    STRENGTH_TIERS,
    Lexicon,
    Tokens,
    extract_text_features,
)
from oddsmith.llm.words import shingle_hashes, word_hashes
from oddsmith.operators.frames import (
    with_columns,
    keep_latest,
    create_local_df,
    project,
    summarise,
)
from oddsmith.operators.sizes import repartition_for_parsing
from oddsmith.runtime import cached, map_concurrently, share

MAX_TRAINING_ROWS = 30_000
# Larger lexicons raise an error. Candidate terms are broadcast in chunks of about this size.
MAX_TERMS = 500_000
FOLDS, CALIBRATION_FOLDS = 10, 3
# Smoothing prior: a term's strength is its toxic document rate after adding this many clean ones.
_PRIOR_DOCUMENTS = 4
# Candidate minimum leaf sizes are the row count raised to these exponents.
_LEAF_EXPONENTS = (1 / 3, 1 / 2)
_TOKENIZED_BYTES = 2 * 2**20
_TRAINING_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees and calibrator, or only ``base_rate`` if training data was insufficient.

    Edge cases: a null text is scored as an empty string. Each row is scored independently, using
    only its full text. Empty input returns no rows.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of being toxic, for each row."""
        return self._scored(project(select_texts(docs), row="struct(*)")).select(
            "row.doc_id", "score"
        )

    def remove(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        scored = self._scored(
            project(repartition_for_parsing(docs, "doc_id"), row="struct(*)")
        )
        return scored.filter(F.col("score") < threshold).select("row.*")

    def _scored(self, rows: DataFrame) -> DataFrame:
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.base_rate))
        features = _build_features_column(
            rows.sparkSession, [self.lexicon], "row.text", F.lit(0)
        )
        raw_scores = _with_raw_score(
            rows.withColumn("features", array_to_vector(features)), self.trees
        )
        return self.calibration.transform(raw_scores)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
    depth: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Train a model on a seeded sample of at most ``max_training_rows`` rows from ``labels``
    (``doc_id``, ``toxic``). Near-duplicates in the sample are counted once.

    Edge cases: labels other than 0 and 1, and labels with no matching document, are ignored. A
    document with several labels is toxic if any of them is 1. Unless both classes are available
    for training, every text is scored with the toxic base rate, or 0 if there are no labels.
    """
    spark = docs.sparkSession
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = summarise(valid_labels, ["doc_id"], label="max(int(toxic))")
    sampled_labels = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_training_rows
    )
    with ScratchDir(spark) as scratch:
        # The limit above bounds the size of the broadcast.
        labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        sample = scratch.table(_deduplicate_and_assign_folds(labelled, seed))
        counts = (
            sample.groupBy("label", F.col("fold") >= CALIBRATION_FOLDS)
            .count()
            .collect()
        )
        n_rows = sum(count for *_, count in counts)
        base_rate = sum(label * count for label, _, count in counts) / max(n_rows, 1)
        if sum(is_train for _, is_train, _ in counts) < 2:
            return ToxicityModel(base_rate)

        lexicon, fold_lexicons = _learn_lexicons(sample, scratch)
        features = _build_features_column(spark, fold_lexicons, "text", F.col("fold"))
        featurized = scratch.table(sample.withColumn("features", features).drop("text"))
        # Partitioning and row order depend only on the data, so every cluster fits the same trees.
        n_partitions = n_rows // _TRAINING_ROWS_PER_TASK + 1
        featurized = (
            featurized.repartitionById(
                n_partitions, F.expr(f"int(pmod(signature, {n_partitions}))")
            )
            .sortWithinPartitions("signature", "label")
            .withColumn("features", array_to_vector("features"))
        )
        held_out = featurized.filter(f"fold < {CALIBRATION_FOLDS}")

        def fit_and_evaluate(exponent: float) -> tuple[float, GBTClassificationModel]:
            booster = GBTClassifier(
                maxIter=trees, maxDepth=depth, maxBins=128, seed=seed
            )
            booster.setMinInstancesPerNode(int(n_rows**exponent))
            model = booster.fit(featurized.filter(f"fold >= {CALIBRATION_FOLDS}"))
            brier_sql = "nvl(avg(pow(raw_score - label, 2)), 0)"
            return (
                _with_raw_score(held_out, model).selectExpr(brier_sql).first()[0],
                model,
            )

        with cached(featurized):
            _, best_model = min(
                map_concurrently(spark, fit_and_evaluate, _LEAF_EXPONENTS),
                key=lambda x: x[0],
            )
        return ToxicityModel(
            base_rate,
            lexicon,
            best_model,
            _fit_calibrator(_with_raw_score(held_out, best_model)),
        )


def _deduplicate_and_assign_folds(labelled: DataFrame, seed: int) -> DataFrame:
    """Deduplicate on label and MinHash, which near-duplicates usually share, and assign folds."""

    @F.arrow_udf("bigint")
    def min_shingle_hash(text: pa.Array) -> pa.Array:
        chunks = (
            shingle_hashes(word_hashes(text[row_slice]), 5)
            for row_slice in slice_texts_by_bytes(text)
        )
        min_hashes = [
            hashes.min(initial=2**64 - 1)
            for chunk in chunks
            for hashes in chunk.per_text()
        ]
        return pa.array(np.array(min_hashes, np.uint64).view(np.int64))

    with_signature = labelled.withColumn("signature", min_shingle_hash("text"))
    return with_columns(
        keep_latest(with_signature, ["signature", "label"], ["doc_id", "text"]),
        text="make_valid_utf8(text)",
        fold=f"pmod(xxhash64({int(seed)}, signature), {FOLDS})",
    ).sortWithinPartitions("fold", "label")


def _extract_document_terms(batch: pa.RecordBatch, vocabulary: pa.Array | None = None):
    """Return the vocabulary and the row index and term id of each distinct document-term pair."""
    tokens = Tokens(batch["text"])
    terms = tokens.terms()
    vocabulary = pc.unique(terms).drop_null() if vocabulary is None else vocabulary
    term_ids = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, -1)
    )
    pairs = np.sort((tokens.rows << 32 | term_ids[:, tokens.spelling]).ravel())
    pairs = pairs[starts_run(pairs) & (pairs >= 0)]
    return vocabulary, pairs >> 32, pairs & (2**32 - 1)


def _count_all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_TOKENIZED_BYTES):
        terms, _, term_ids = _extract_document_terms(batch)
        yield pa.record_batch(
            {"term": terms, "count": np.bincount(term_ids, minlength=len(terms))}
        )


def _count_by_fold(
    batches: Iterator[pa.RecordBatch], terms: Broadcast[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Count documents per cell of the flattened (term, fold, label) contingency table."""
    for batch in split_batches(batches, limit=_TOKENIZED_BYTES):
        _, rows, term_ids = _extract_document_terms(batch, terms.value)
        folds, labels = numbers(batch, "fold", "label")
        cells = np.sort((term_ids * FOLDS + folds[rows]) * 2 + labels[rows])
        starts, counts = find_runs(cells)
        yield pa.record_batch({"cell": cells[starts], "count": counts})


def _select_lexicon_terms(
    sample: DataFrame, candidates: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the candidates that qualify for any lexicon, and document counts by fold and label."""
    count_cells = partial(_count_by_fold, terms=share(sample.sparkSession, candidates))
    cells = with_columns(
        sample.mapInArrow(count_cells, "cell long, count long"),
        term=f"cell DIV {2 * FOLDS}",
    )
    count_exprs = {
        f"n{k}": f"sum(IF(cell % {2 * FOLDS} = {k}, count, 0))"
        for k in range(2 * FOLDS)
    }
    totals = summarise(
        cells, ["term"], **count_exprs, toxic="sum(cell % 2 * count)", n="sum(count)"
    )
    strength_sql = f"(toxic - {{1}}) / (n - {{0}} - {{1}} + {_PRIOR_DOCUMENTS})".format
    strengths = [
        strength_sql(0, 0),
        *(strength_sql(*fold_cols) for fold_cols in batched(count_exprs, 2)),
    ]
    selected = totals.filter(
        f"greatest({', '.join(strengths)}) >= {STRENGTH_TIERS[0]}D"
    )
    collected = selected.selectExpr(
        "term", *(f"int({name})" for name in count_exprs)
    ).toArrow()
    doc_counts = np.column_stack(numbers(collected, *count_exprs)).reshape(-1, FOLDS, 2)
    return candidates.take(collected["term"].to_numpy()), doc_counts


def _learn_lexicons(
    sample: DataFrame, scratch: ScratchDir
) -> tuple[Lexicon, list[Lexicon]]:
    """Learn a lexicon from all rows, plus an out-of-fold lexicon for each fold."""
    toxic_terms = sample.filter("label = 1").mapInArrow(
        _count_all_terms, "term string, count long"
    )
    # A term that appears in only one toxic document cannot reach the minimum strength.
    recurring = scratch.table(
        summarise(toxic_terms, ["term"], count="sum(count)").filter("count > 1")
    )
    n_chunks, terms = recurring.count() // MAX_TERMS + 1, pa.array([], pa.string())
    doc_counts = np.zeros((0, FOLDS, 2), np.int32)
    for chunk in range(n_chunks):
        candidates = recurring.filter(
            f"pmod(xxhash64(term), {n_chunks}) = {chunk}"
        ).select("term")
        selected, counts = _select_lexicon_terms(
            sample, candidates.toArrow()["term"].combine_chunks()
        )
        terms, doc_counts = pa.concat_arrays([terms, selected]), np.concatenate(
            [doc_counts, counts]
        )
        if len(terms) > MAX_TERMS:
            raise ValueError(
                f"Over {MAX_TERMS} terms mark toxic texts; lower max_training_rows."
            )

    def build_lexicon(label_counts: np.ndarray) -> Lexicon:
        strengths = label_counts[:, 1] / (label_counts.sum(axis=1) + _PRIOR_DOCUMENTS)
        is_strong = strengths >= STRENGTH_TIERS[0]
        return Lexicon(
            pa.concat_arrays([pa.array(SEED_WORDS), terms.filter(is_strong)]),
            np.append(np.ones(len(SEED_WORDS)), strengths[is_strong]),
        )

    totals = doc_counts.sum(axis=1)
    return build_lexicon(totals), [
        build_lexicon(totals - doc_counts[:, fold]) for fold in range(FOLDS)
    ]


def _build_features_column(
    spark: SparkSession, lexicons: list[Lexicon], text: str, choice: Column
) -> Column:
    """Build a feature array from the column ``text``, using the lexicon at index ``choice``."""
    broadcast_lexicons = share(spark, lexicons)

    @F.arrow_udf("array<double>")
    def toxicity_features(text: pa.Array, choice: pa.Array) -> pa.Array:
        features = np.zeros((len(text), len(FEATURE_NAMES)))
        lexicon_ids = choice.to_numpy()
        for start, count in zip(*find_runs(lexicon_ids)):
            run = slice(start, start + count)
            lexicon = broadcast_lexicons.value[lexicon_ids[start]]
            for row_slice in slice_texts_by_bytes(text[run], _TOKENIZED_BYTES):
                features[run][row_slice] = extract_text_features(
                    text[run][row_slice], lexicon
                )
        return build_list_array(
            features.ravel(), np.full(len(text), len(FEATURE_NAMES))
        )

    return toxicity_features(
        F.expr(f"make_valid_utf8(coalesce(string({text}), ''))"), choice
    )


def _with_raw_score(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("raw_score")
    return trees.transform(rows).select(*rows.columns, raw_score)


def _fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic calibrator; two endpoints keep it increasing with few rows or one class."""
    endpoints = create_local_df(
        scored.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    points = scored.select("raw_score", "label").union(endpoints)
    return IsotonicRegression(featuresCol="raw_score", predictionCol="score").fit(
        points
    )
