"""Tests for benchmark decontamination, checked against a brute-force sliding-window comparison."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from oddsmith.llm.decontamination import Decontaminator
from oddsmith.llm.simhash import HammingIndex, compute_simhashes
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import read_table


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def reference_max_similarities(texts, items, width, threshold):
    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(width))))

    doc_freq = Counter(shingle for words in items for shingle in count_shingles(words))

    def sum_idf(shingles):
        return sum(
            round(16 * math.log2(1 + len(items) / (doc_freq[s] or 1)))
            for s in shingles.elements()
        )

    max_similarities = {}
    for doc_id, words in texts.items():
        for item_id, item in enumerate(items):
            item_shingles = count_shingles(item)
            if item_shingles & count_shingles(words):
                starts = range(max(len(words) - len(item), 0) + 1)
                windows = (
                    count_shingles(words[start : start + len(item)]) for start in starts
                )
                max_similarities[doc_id, item_id] = max(
                    sum_idf(item_shingles & w) / sum_idf(item_shingles | w)
                    for w in windows
                )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= threshold
    }


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"shard_bytes": 2500},
        {"shingle_words": 5, "threshold": 0.8, "radius": 17, "blocks": 6},
    ],
)
def test_matches_brute_force_reference(spark, settings):
    rng = random.Random(5)
    template = generate_random_words(rng, 12)
    items = [
        template * (i % 2) + generate_random_words(rng, rng.randrange(15, 90))
        for i in range(20)
    ]
    texts = {
        i: generate_random_words(rng, i % 17)
        + apply_random_edits(rng, items[i % 20], i % 3)
        + generate_random_words(rng, i % 5)
        for i in range(120)
    }
    texts |= {200 + i: template + generate_random_words(rng, 60) for i in range(10)}
    decontaminator = Decontaminator(
        benchmark(spark, list(enumerate(map(" ".join, items)))), **settings
    )
    rows = decontaminator.find(
        documents(spark, {i: " ".join(words) for i, words in texts.items()})
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in rows
        for match in row.matches
    }
    expected = reference_max_similarities(
        texts, items, decontaminator.shingle_words, decontaminator.threshold
    )
    assert actual == pytest.approx(expected)
    assert min(actual.values()) < 0.85 and all(doc_id < 200 for doc_id, _ in actual)


def test_recall_is_at_least_90_percent_after_single_word_edit(spark, small_dir):
    rng = random.Random(6)
    items = read_table(small_dir, "benchmark")
    edits = {"replace": (1, ["odd"]), "insert": (0, ["odd"]), "delete": (1, [])}
    contaminated = []
    for edit_type, (n_deleted, inserted) in edits.items():
        for item in items:
            words = item["text"].split()
            pos = rng.randrange(len(words))
            words[pos : pos + n_deleted] = inserted
            contaminated.append(
                (
                    edit_type,
                    item["item_id"],
                    " ".join(
                        generate_random_words(rng, 9)
                        + words
                        + generate_random_words(rng, 9)
                    ),
                )
            )
    docs_df = documents(spark, enumerate(text for *_, text in contaminated))
    hit_counts = Counter(
        contaminated[row.doc_id][0]
        for row in Decontaminator(benchmark(spark, items)).find(docs_df).collect()
        if [match.item_id for match in row.matches] == [contaminated[row.doc_id][1]]
    )
    assert all(hit_counts[edit_type] >= 0.9 * len(items) for edit_type in edits)


def test_reports_first_window_on_tie(spark):
    decontaminator = Decontaminator(benchmark(spark, [(1, "a b c d e f")]))
    actual = collect_by_doc_id(
        decontaminator.find(documents(spark, {1: "x a b c d e f y a b c d e f"})),
        "matches",
    )
    assert actual == {1: ([(1.0, 1, 1, 6)],)}


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 60], ids=["one shard", "several shards"]
)
def test_handles_nulls_duplicates_case_punctuation_and_long_texts(spark, shard_bytes):
    question = "Welche Straße führt über den großen Fluss nach Süden?"
    items = [
        (1, question),
        (1, question),
        (2, "name three primes"),
        (3, None),
        (4, "?!"),
        (5, ""),
    ]
    long_text = " ".join(generate_random_words(random.Random(0), 150_000))
    rows = [
        (1, f"Intro: «{question.upper()}»"),
        (2, f"{long_text} {question}"),
        (3, "Please, name\nthree primes."),
        (4, "name three rivers"),
        (5, None),
        (6, ""),
        (None, question),
        (7, "twice"),
        (7, "twice"),
    ]
    decontaminator = Decontaminator(
        with_conflicting_columns(benchmark(spark, items)), shard_bytes=shard_bytes
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = decontaminator.find(docs_df).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.matches for row in actual if row.matches} == {
        1: [(1.0, 1, 1, 9)],
        2: [(1.0, 1, 150_000, 9)],
        3: [(1.0, 2, 1, 3)],
        None: [(1.0, 1, 0, 9)],
    }
    clean_df = decontaminator.remove(docs_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5, 6, 7, 7]


def test_handles_empty_benchmark_or_documents(spark):
    empty_decontaminator = Decontaminator(benchmark(spark, []))
    assert collect_by_doc_id(
        empty_decontaminator.find(documents(spark, {1: "a b"})), "matches"
    ) == {1: ([],)}
    assert (
        Decontaminator(benchmark(spark, [(1, "a b")]))
        .find(documents(spark, {}))
        .collect()
        == []
    )


@pytest.mark.parametrize("radius, blocks", [(3, 4), (17, 6), (20, 7)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    bit_flips = (rng.sample(range(64), radius + i % 3 - 1) for i in range(600))
    queries = [
        fingerprints[i % 150] ^ sum(1 << bit for bit in bits)
        for i, bits in enumerate(bit_flips)
    ]
    index = HammingIndex(
        np.array(fingerprints, np.uint64), np.arange(150) % 4, radius, blocks
    )
    assert list(index.near(np.array(queries, np.uint64), np.arange(600) % 4)) == [
        (query_idx, entry_idx)
        for query_idx in range(600)
        for entry_idx in range(query_idx % 4, 150, 4)
        if (queries[query_idx] ^ fingerprints[entry_idx]).bit_count() <= radius
    ]


def test_simhash_is_weighted_bitwise_majority():
    shingles = np.array([0b0111, 0b0011, 0b1001, 0b1100], np.uint64)
    weights = np.array([1, 1, 1, 5])
    fingerprints = compute_simhashes(
        shingles, weights, np.array([0, 1]), np.array([3, 4])
    )
    assert fingerprints.tolist() == [0b0011, 0b1100]
