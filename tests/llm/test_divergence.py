"""Tests for the source divergence audit, checked against a dense reference on synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from oddsmith.llm.divergence import (
    audit_sources,
    audit_source_counts,
    compute_source_counts,
)
from oddsmith.llm.quadtree import (
    EMPTY_TREE,
    TILE_SIDE,
    STRIP_WIDTH,
    QuadTree,
    join_leaves,
    compute_overlaps,
)
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import with_conflicting_columns

TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def reference_audit(rows, min_documents, smoothing, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM_PATTERN.findall((text or "").encode().lower().decode())
        counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    pairs, distinctive_terms = [], []
    for lang, sources in counts.items():
        vocabulary = sorted(
            term for term, n in doc_freq[lang].items() if n >= min_documents
        )

        def to_distribution(term_counts):
            total = sum(term_counts[term] + smoothing for term in vocabulary)
            return np.array(
                [1 + 10**9 * (term_counts[t] + smoothing) // total for t in vocabulary],
                int,
            )

        baseline = to_distribution(sum(sources.values(), Counter()))
        distributions = {
            source: to_distribution(term_counts)
            for source, term_counts in sources.items()
        }
        for source, p in distributions.items():
            neg_distances = sorted(
                (-abs(p - distributions[other]).sum(), other)
                for other in distributions
                if other != source
            )
            diffs = zip(baseline - p, vocabulary)
            overrepresented = sorted(
                (diff, term) for diff, term in diffs if diff < 0 < sources[source][term]
            )
            for report, ranked in (
                (pairs, neg_distances),
                (distinctive_terms, overrepresented[:top_terms]),
            ):
                report += [
                    (lang, source, name, -v, i + 1)
                    for i, (v, name) in enumerate(ranked)
                ]
    return sorted(pairs), sorted(distinctive_terms)


def run_audit(spark, rows, *settings):
    docs_df = create_local_df(
        spark, rows, "text string, lang string, source string"
    ).repartition(3)
    reports = audit_sources(with_conflicting_columns(docs_df), *settings)
    return tuple(sorted(map(tuple, report.collect())) for report in reports)


def generate_random_strip(rng, density):
    floors = np.sort(rng.integers(1, 50, TILE_SIDE))
    is_filled = (
        rng.random((TILE_SIDE, STRIP_WIDTH)) < density * rng.random(STRIP_WIDTH) ** 4
    )
    dense = floors[:, None] + is_filled * rng.integers(0, 60, is_filled.shape)
    return QuadTree.of(*np.nonzero(is_filled), dense[is_filled]), floors, dense


@pytest.mark.parametrize("density", [0.001, 0.1, 1.0])
def test_overlaps_match_dense_reference(density):
    rng = np.random.default_rng(1)
    upper, floors, dense = generate_random_strip(rng, density)
    other_strips = [
        generate_random_strip(rng, 0.2),
        (EMPTY_TREE, floors, np.repeat(floors[:, None], STRIP_WIDTH, axis=1)),
        (upper, floors, dense),
    ]
    for lower, other_floors, other_dense in other_strips:
        expected = (
            np.minimum(dense[:, None], other_dense).sum(axis=2)
            - STRIP_WIDTH * floors[:, None]
        )
        valid_mask = floors[:, None] <= other_floors
        valid_mask = np.triu(valid_mask, 1) if lower is upper else valid_mask
        assert (compute_overlaps(upper, lower, floors, other_floors) == expected)[
            valid_mask
        ].all()


def test_join_leaves_only_pairs_cells_in_same_column():
    upper = QuadTree.of(
        np.array([0, 5, 31]), np.array([7, 7, 4000]), np.array([10, 20, 30])
    )
    lower = QuadTree.of(np.array([9, 9]), np.array([7, 4001]), np.array([40, 50]))
    joined_pairs = [
        pair
        for upper_idx, lower_idx in join_leaves(upper, lower)
        for pair in zip(
            upper.values[upper_idx].tolist(), lower.values[lower_idx].tolist()
        )
    ]
    assert sorted(joined_pairs) == [(10, 40), (20, 40)]
    assert len(upper.bits) < 48


def test_matches_reference_across_multiple_bands_and_strips(spark, as_if_large):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeFé漢", k=7)) for _ in range(STRIP_WIDTH + 2000)]
    rows = [(" ".join(words), "en", "hot")] * 2 + [
        (
            " ".join(rng.choices(words[: rng.choice([40, len(words)])], k=90)),
            lang,
            f"s{source}",
        )
        for lang, n_sources in (("en", 2 * TILE_SIDE + 3), ("de", 3))
        for source in [*range(n_sources)] * 2
    ]
    assert run_audit(spark, rows, 2, 5, 7) == reference_audit(rows, 2, 5, 7)


def test_handles_edge_case_rows(spark):
    rows = [
        *[("Tie tie2TIE_éÉ b a \x00x 𝒳 ｚ", None, None), ("a b 𝒳 ｚ", "", "copy")] * 2,
        ("a b 𝒳 ｚ " * 2, "", "twin"),
        ("long " * 300_000 + "b", "", "long"),
        (None, None, "silent"),
        ("", "", "also silent"),
        ("once", "rare", "a"),
        ("12 34", "rare", "b"),
        ("alone alone", "single", "a"),
    ]
    actual = run_audit(spark, rows, 2, 5, 50)
    assert actual == reference_audit(rows, 2, 5, 50)
    assert ("rare", "a", "b", 0, 1) in actual[0]


def test_empty_input_returns_empty_reports(spark):
    assert run_audit(spark, []) == ([], [])


def test_audit_of_stored_batch_counts_matches_full_audit(spark, tmp_path):
    # "split" only reaches the minimum document frequency across batches; one source has no terms.
    batches = [
        [("split a a b", "en", "web"), ("a b", "en", "books"), (None, "en", "silent")],
        [("split b", "en", "web"), ("a once", "en", None), ("a b", "en", "books")],
        [],
    ]
    for batch in batches:
        docs_df = create_local_df(
            spark, batch, "text string, lang string, source string"
        )
        compute_source_counts(docs_df).write.mode("append").parquet(str(tmp_path))
    reports = audit_source_counts(spark.read.parquet(str(tmp_path)), 2, 5, 50)
    actual = tuple(sorted(map(tuple, report.collect())) for report in reports)
    assert actual == reference_audit(sum(batches, []), 2, 5, 50)
