"""Tests for exact deduplication and its hash index."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from oddsmith.llm import exact_dedup
from oddsmith.llm.exact_dedup import BucketDirectory, HashIndex, find_exact_duplicates
from oddsmith.runtime import get_shared_dir
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_dirty_documents_df,
    generate_texts_with_duplicates,
)

OUTPUT_COLUMNS = "keep_id", "group_size", "kept", "text_sha256"


def reference_exact_dedup(texts, normalise=bytes.lower):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[normalise((text or "").encode())].append(doc_id)
    return {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_groups_duplicates_with_dirty_rows_and_long_texts(spark):
    long_text = "word " * 400_000
    texts = generate_texts_with_duplicates(1) | {
        -99: long_text + "a",
        -98: long_text + "b",
        -97: long_text.upper() + "A",
    }
    texts |= {-96: "École", -95: "école", -94: "ÉCOLE"}
    actual = collect_by_doc_id(
        find_exact_duplicates(create_dirty_documents_df(spark, texts)), *OUTPUT_COLUMNS
    )
    assert actual == reference_exact_dedup(texts)
    assert [actual[doc_id][0] for doc_id in range(-99, -93)] == [
        -97,
        -98,
        -97,
        -94,
        -95,
        -94,
    ]


def test_empty_input_returns_no_rows_and_cleans_up_scratch_dir(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
    assert not [
        name for name in os.listdir(get_shared_dir(spark)) if name.startswith("scratch")
    ]


@pytest.mark.parametrize("key_bits", [64, 5], ids=["whole keys", "colliding keys"])
def test_incremental_adds_split_buckets_and_match_full_dedup(spark, tmp_path, key_bits):
    texts = generate_texts_with_duplicates(2) | {
        10**7 + n: "a third of the rows" for n in range(40)
    }
    rows, depths = list(texts.items()), []
    for batch in (rows[:6], rows[6::2], rows[7::2]):
        index = HashIndex(
            spark, str(tmp_path), False, bucket_bytes=4000, key_bits=key_bits
        )
        index.add(documents(spark, batch))
        depths.append(index.directory.depth)
    assert depths[0] == 0 and depths[-1] >= 3
    assert collect_by_doc_id(
        HashIndex(spark, str(tmp_path)).groups(), *OUTPUT_COLUMNS
    ) == reference_exact_dedup(texts, bytes)


def test_adding_one_duplicate_rewrites_one_bucket(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=500)
    index.add(documents(spark, {n: f"text number {n}" for n in range(200)}))
    buckets_before = dict(index.buckets)
    index.add(documents(spark, {777: "TEXT NUMBER 5"}))
    assert (
        len(buckets_before) > 4
        and len(index.buckets.items() - buckets_before.items()) == 1
    )
    assert collect_by_doc_id(index.groups(), "keep_id", "group_size")[5] == (777, 2)


def test_files_shared_by_multiple_buckets_are_rewritten_in_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "AMPLE_OWNERS", 3)
    texts = {n: f"text number {n % 250}" for n in range(252)}
    for batch_ids in (range(250), range(250, 252)):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=200)
        index.add(documents(spark, {n: texts[n] for n in batch_ids}))
    assert len(index.buckets) > 2 * len(set(index.buckets.values()))
    assert collect_by_doc_id(index.groups(), *OUTPUT_COLUMNS) == reference_exact_dedup(
        texts
    )


def test_directory_splits_only_overflowing_buckets():
    directory = BucketDirectory([1])
    directory.split_overfull(np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=10)
    assert directory.slots.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
