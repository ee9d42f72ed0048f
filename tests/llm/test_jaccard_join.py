"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from oddsmith.llm.components import find_connected_components
from oddsmith.llm.jaccard_join import jaccard_join
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.set_relations import SetFamily, JaccardThreshold, probe_posting_lists
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    create_dirty_documents_df,
    generate_random_words,
    generate_texts_with_duplicates,
)


def reference_jaccard_join(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    roots, link_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingles[left_id] | shingles[right_id]
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], link_counts[doc_id])
        for doc_id in texts
    }


def run_jaccard_join(docs_df, *settings, **options):
    result_df = jaccard_join(docs_df, *settings, **options, count_links=True)
    return collect_by_doc_id(result_df, "n_shingles", "component_id", "n_links")


def drop_link_counts(expected):
    return {doc_id: values[:2] for doc_id, values in expected.items()}


def generate_near_duplicates(seed):
    """Generate a near-duplicate cluster, a chain of successive edits, and short texts."""
    rng = random.Random(seed)
    base_words, chain_words = generate_random_words(rng, 150), generate_random_words(
        rng, 120
    )
    texts = [apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(90)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(70)]
    texts += [
        generate_random_words(rng, rng.randrange(1, 14), vocabulary=2)
        for _ in range(60)
    ]
    ids = rng.sample(range(10**6, 10**7), len(texts))
    return generate_texts_with_duplicates(seed) | dict(zip(ids, map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, threshold, options",
    [
        (3, 0.9, {}),
        (5, 0.8, {"family_size": 6, "tile_size": 4}),
        (1, 0.5, {"family_size": 20}),
    ],
    ids=["default sizes", "split families and lists", "low threshold"],
)
def test_components_and_link_counts_with_dirty_rows(spark, width, threshold, options):
    texts = generate_near_duplicates(seed=width)
    actual = run_jaccard_join(
        create_dirty_documents_df(spark, texts), width, threshold, **options
    )
    assert actual == reference_jaccard_join(texts, width, threshold)


def test_skipping_connected_pairs_preserves_components(spark):
    texts = generate_near_duplicates(seed=8)
    result_df = jaccard_join(
        create_dirty_documents_df(spark, texts), 5, 0.8, family_size=6, tile_size=4
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == drop_link_counts(reference_jaccard_join(texts, 5, 0.8))


def test_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_links = SetFamily.links
    totals = [0]

    def counting_links(left, right, jaccard):
        comparisons.add(len(left.set_ids) * len(right.set_ids))
        return original_links(left, right, jaccard)

    monkeypatch.setattr(SetFamily, "links", counting_links)
    base_text = " ".join(generate_random_words(random.Random(2), 150))
    for size in (400, 800):
        docs_df = documents(spark, {n: f"{base_text} end{n}" for n in range(size)})
        assert set(
            collect_by_doc_id(
                jaccard_join(docs_df, family_size=8), "component_id"
            ).values()
        ) == {(0,)}
        totals.append(comparisons.value)
    small_run_count, large_run_count = np.diff(totals)
    assert 0 < large_run_count < 2.4 * small_run_count < 400**2 / 2


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"u{n}" for n in range(12)]
    long_doc = generate_random_words(random.Random(1), 100_000)
    texts = {
        1: words,
        2: words[:11],
        3: ["other", *words[:11], "end"],
        4: long_doc,
        5: long_doc[:95_000],
        6: long_doc[:50_000] + long_doc[:49_999:-1],
    }
    actual = run_jaccard_join(
        documents(spark, {n: " ".join(doc_words) for n, doc_words in texts.items()}),
        3,
        0.9,
    )
    assert [actual[doc_id][1] for doc_id in texts] == [1, 1, 3, 4, 4, 6]


def test_empty_input_and_blank_texts(spark):
    assert run_jaccard_join(documents(spark, {})) == {}
    assert run_jaccard_join(documents(spark, {1: None, 2: " "})) == {
        1: (0, 1, 0),
        2: (0, 2, 0),
    }


def test_block_skipping_returns_exactly_the_pairs_within_size_bounds():
    rng = np.random.default_rng(0)
    list_ids, sizes, max_sizes = rng.integers(0, 4, 300), *rng.integers(
        20, 40, (2, 300)
    )
    actual = [
        sorted(pair)
        for pairs in probe_posting_lists(list_ids, sizes, max_sizes)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(range(300), 2)
        if list_ids[a] == list_ids[b]
        and sizes[a] <= max_sizes[b]
        and sizes[b] <= max_sizes[a]
    ]


def test_pivot_derived_links_match_direct_comparison():
    rng = np.random.default_rng(1)
    sets = [rng.choice(30, rng.integers(15, 28), replace=False) for _ in range(24)]
    left = SetFamily.of(np.arange(12), np.ones(12), sets[:12])
    right = SetFamily.of(np.arange(12, 24), np.ones(12), sets[12:])
    expected = np.array(
        [
            [a is not b and 5 * len({*a} & {*b}) >= 3 * len({*a, *b}) for b in sets]
            for a in sets[:12]
        ]
    )
    actual = [
        left.links(family, JaccardThreshold(Fraction(3, 5))) for family in (left, right)
    ]
    assert expected.any() and (np.hstack(actual) == expected).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    with ScratchDir(spark) as scratch:
        edges_df = create_local_df(spark, edges, "one long, other long")
        roots = dict(find_connected_components(edges_df, scratch).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
