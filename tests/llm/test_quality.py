"""Tests for the quality classifier against reference formulas, using synthetic texts and labels."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm.discriminant import (
    MIN_DEVIATION,
    QuadraticDiscriminant,
    Shrinkage,
    moments,
)
from oddsmith.llm.quality import (
    QualityModel,
    extract_quality_features,
    train_quality_model,
)
from oddsmith.llm.quality_features import FEATURE_NAMES, compute_document_statistics
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_dirty_documents_df,
    generate_random_words,
    generate_texts_with_duplicates,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def plain_statistics(text):
    raw = text.encode()
    words = raw.split()
    lines = list(filter(None, raw.split(b"\n")))
    lengths = [len(word) for word in words]

    def char_ratio(chars):
        return sum(byte in chars.encode() for byte in raw) / max(len(raw), 1)

    def repetition_ratios(items):
        repeats = [count - 1 for count in Counter(items).values()] or [0]
        return sum(repeats) / max(len(items), 1), max(repeats) / max(len(items), 1)

    char_classes = [
        " \t\n\r\x0b\x0c",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "0123456789",
        ".?!",
        ",;:",
    ]
    words_per_line = len(words) / max(len(lines), 1)
    sizes = [len(words), np.mean(lengths or 0), np.std(lengths or 0), words_per_line]
    ratios = [
        *map(char_ratio, [*char_classes, "\"#$%&'()*+-/<=>@[\\]^_`{|}~"]),
        sum(length <= 3 for length in lengths) / max(len(words), 1),
        sum(length >= 20 for length in lengths) / max(len(words), 1),
        *repetition_ratios(words),
        *repetition_ratios(list(zip(words, words[1:], words[2:]))),
        repetition_ratios(lines)[0],
    ]
    return [*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))]


def reference_log_odds(classes, shrinkage, samples):
    total = sum(map(len, classes))
    pooled_cov = sum(np.cov(rows.T, bias=True) * len(rows) / total for rows in classes)
    log_densities = []
    for rows in classes:
        cov = (1 - shrinkage.pooling) * np.cov(
            rows.T, bias=True
        ) + shrinkage.pooling * pooled_cov
        cov = (1 - shrinkage.diagonal) * cov
        cov += shrinkage.diagonal * np.diag(
            np.maximum(np.diag(pooled_cov), MIN_DEVIATION**2)
        )
        centered = samples - rows.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(cov), centered
        )
        log_densities.append(
            np.log(len(rows) / total) - (np.linalg.slogdet(cov)[1] + mahalanobis_sq) / 2
        )
    return log_densities[1] - log_densities[0]


def generate_labelled_texts(count):
    rng = random.Random(4)
    corruptions = [
        lambda words: [word.upper() + "!!" for word in words],
        lambda words: [word + "###" for word in words],
        lambda words: words[:3] * 20,
    ]
    texts, labels = {}, {}
    for doc_id in range(count):
        words, labels[doc_id] = generate_random_words(rng, rng.randrange(20, 120)), int(
            rng.random() < 0.7
        )
        texts[doc_id] = (
            " ".join(words if labels[doc_id] else rng.choice(corruptions)(words)) + "."
        )
    return texts, labels


def test_document_statistics_match_reference():
    texts = [text or "" for text in generate_texts_with_duplicates(1).values()] + [
        "A, b!\n\nA, b!\n#1"
    ]
    actual = compute_document_statistics(pa.array(texts))
    assert actual.shape == (len(texts), len(FEATURE_NAMES))
    np.testing.assert_allclose(actual, list(map(plain_statistics, texts)), atol=1e-9)
    assert not compute_document_statistics(pa.array([""])).any()


@pytest.mark.parametrize(
    "shrinkage", [Shrinkage(0, 0.01), Shrinkage(0.4, 0.1), Shrinkage(1, 1)]
)
def test_log_odds_match_reference_with_singular_covariances(shrinkage):
    rng = np.random.default_rng(5)
    classes = [
        rng.normal(mean, 1, (n_rows, 6)) * range(6)
        for mean, n_rows in ((1, 3), (0, 90))
    ]
    model = QuadraticDiscriminant(np.array(list(map(moments, classes))), shrinkage)
    samples = rng.normal(size=(20, 6))
    assert model.log_odds(samples) == pytest.approx(
        reference_log_odds(classes, shrinkage, samples)
    )


def test_distributed_fit_matches_reference_and_classifies_held_out_texts(
    spark, as_if_large
):
    texts, labels = generate_labelled_texts(400)
    features_df = extract_quality_features(documents(spark, texts))
    train_ids = range(300)
    labels_df = create_local_df(
        spark, [(n, labels[n]) for n in train_ids], LABELS_SCHEMA
    )
    model = train_quality_model(features_df, labels_df)
    scores = collect_by_doc_id(model.score(features_df), "score")

    features = np.array(list(map(plain_statistics, texts.values())))
    classes = [
        features[[n for n in train_ids if labels[n] == label]] for label in (0, 1)
    ]
    logits = model.slope * np.arcsinh(
        reference_log_odds(classes, model.discriminant.shrinkage, features)
    )
    np.testing.assert_allclose(
        [scores[n][0] for n in texts], 1 / (1 + np.exp(-logits)), atol=1e-8
    )
    assert all((scores[n][0] >= 0.7) == labels[n] for n in range(300, 400))


def test_handles_dirty_rows(spark):
    texts, labels = generate_labelled_texts(60)
    texts |= {-1: None, -2: "", -3: "very long " * 200_000}
    dirty_labels = [(None, 1), (0, None), (1, 7), (999, 0), (2, labels[2])]
    features_df = extract_quality_features(
        create_dirty_documents_df(spark, texts).selectExpr("*", "0 AS statistics")
    )
    labels_df = create_local_df(spark, [*labels.items(), *dirty_labels], LABELS_SCHEMA)
    model = train_quality_model(features_df, labels_df)
    scores = model.score(features_df).collect()
    assert len(scores) == len(texts) + 5 and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[-1] == pytest.approx(dict(scores)[-2])
    assert not model.score(features_df.limit(0)).collect()


@pytest.mark.parametrize(
    "labels, expected",
    [([], [0.5, 0.5]), ([(1, 1), (1, 0)], [0, 0]), ([(1, 1), (2, 0)], [1, 0])],
)
def test_trains_with_few_or_no_labels(spark, labels, expected):
    features_df = extract_quality_features(
        documents(spark, {1: "Some plain words.", 2: "$$$ $$$ $$$ $$$"})
    )
    model = train_quality_model(
        features_df, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    actual = [score for _, score in sorted(model.score(features_df).collect())]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    (texts, labels), path = generate_labelled_texts(60), str(tmp_path)
    features_df = extract_quality_features(documents(spark, texts))
    fitted_model = train_quality_model(
        features_df, create_local_df(spark, labels.items(), LABELS_SCHEMA)
    )
    for model in (fitted_model, QualityModel(0.25)):
        model.save(spark, path)
        reloaded_scores_df = QualityModel.load(spark, path).score(features_df)
        assert collect_by_doc_id(reloaded_scores_df, "score") == collect_by_doc_id(
            model.score(features_df), "score"
        )


def test_ignores_non_binary_labels(spark):
    features_df = extract_quality_features(
        documents(spark, dict.fromkeys(range(4), "Some plain words."))
    )
    labels = enumerate([1.0, 0.7, math.nan, 1e30])
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality double")
    assert train_quality_model(features_df, labels_df) == QualityModel(1.0)


def test_contributions_match_brute_force_shapley_values():
    rng = np.random.default_rng(6)
    classes = [
        rng.normal(mean, 1, (50, 4)) @ rng.normal(size=(4, 4)) for mean in (1, 0)
    ]
    model = QuadraticDiscriminant(
        np.array(list(map(moments, classes))), Shrinkage(0.1, 0.1)
    )
    samples = rng.normal(size=(5, 4))
    marginal_sums = np.zeros((5, 4))
    for order in permutations(range(4)):
        inputs = np.tile(classes[1].mean(axis=0), (5, 1))
        for column in order:
            prev_log_odds, inputs[:, column] = (
                model.log_odds(inputs),
                samples[:, column],
            )
            marginal_sums[:, column] += model.log_odds(inputs) - prev_log_odds
    np.testing.assert_allclose(
        model.contributions(samples), marginal_sums / math.factorial(4)
    )


def test_top_reason_identifies_corrupted_feature(spark):
    texts, labels = generate_labelled_texts(200)
    labels_df = create_local_df(spark, labels.items(), LABELS_SCHEMA)
    dirty_df = create_dirty_documents_df(spark, texts | {-1: None, -2: ""}).selectExpr(
        "*", "0 AS reasons"
    )
    model = train_quality_model(
        features_df := extract_quality_features(dirty_df), labels_df
    )
    explanations = model.explain(features_df).collect()
    reasons = dict(explanations)
    assert len(explanations) == dirty_df.count() and len(reasons[-1]) == len(
        FEATURE_NAMES
    )
    features_by_marker = {
        "#": {"symbol_share"},
        "!!": {"capital_share", "sentence_mark_share"},
    }
    for marker, expected_features in features_by_marker.items():
        top_features = {reasons[n][0].statistic for n in texts if marker in texts[n]}
        assert top_features and top_features <= expected_features
    assert not any(
        row.reasons for row in QualityModel(0.5).explain(features_df).collect()
    )
    assert not model.explain(features_df.limit(0)).collect()
