"""Tests for byte- and word-level substring deduplication against a sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from oddsmith.llm import recurring_keys as exchange
from oddsmith.llm import substring_dedup, suffix_dedup
from oddsmith.llm.arrays import mix64
from oddsmith.llm.disk_queue import SpillManager
from oddsmith.llm.recurring_keys import Occurrences, find_recurring_keys
from oddsmith.llm.substring_dedup import remove_repeated_words
from oddsmith.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    create_dirty_documents_df,
    generate_random_words,
    generate_texts_with_duplicates,
    find_true_spans,
)


def reference_remove_repeated_bytes(texts, length):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        result[doc_id] = len(data), find_true_spans(removed), kept_bytes
    return result


def reference_remove_repeated_words(texts, window):
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    ngrams_by_doc = {
        doc_id: [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    result = {}
    for doc_id, words in words_by_doc.items():
        removed = [False] * len(words)
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                removed[start : start + window] = [True] * window
        kept_bytes = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        result[doc_id] = len(words), find_true_spans(removed), kept_bytes.decode()
    return result


@pytest.mark.parametrize(
    "length, options",
    [
        (100, {}),
        (9, {"shard_bytes": 2000}),
        (100, {"max_per_anchor": 2}),
        (60, {"memory_bytes": 2**17}),
    ],
    ids=[
        "default",
        "short strings in many shards",
        "crowded anchors",
        "queues on disk",
    ],
)
def test_removes_repeated_bytes_with_dirty_rows(spark, length, options):
    texts = generate_texts_with_duplicates(seed=length + len(options))
    result_df = remove_repeated_bytes(
        create_dirty_documents_df(spark, texts), length, **options
    )
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == reference_remove_repeated_bytes(texts, length)


@pytest.mark.parametrize(
    "window, options",
    [(35, {}), (4, {}), (1, {}), (35, {"max_per_anchor": 2})],
    ids=["default", "even window", "single words", "crowded anchors"],
)
def test_removes_repeated_words_with_dirty_rows(spark, window, options):
    texts = generate_texts_with_duplicates(seed=window + len(options))
    result_df = remove_repeated_words(
        create_dirty_documents_df(spark, texts), window, **options
    )
    assert collect_by_doc_id(
        result_df, "n_words", "spans", "kept"
    ) == reference_remove_repeated_words(texts, window)


def test_detects_full_window_at_any_offset_and_ignores_shorter_passages(spark):
    rng, texts = random.Random(0), {}
    for shift in range(40):
        passage = generate_random_words(rng, 34 + shift % 2)
        texts[2 * shift] = " ".join(generate_random_words(rng, shift // 2) + passage)
        texts[2 * shift + 1] = " ".join(
            generate_random_words(rng, 7) + passage + generate_random_words(rng, 3)
        )
    actual = collect_by_doc_id(remove_repeated_words(documents(spark, texts)), "spans")
    assert [actual[2 * shift + 1][0] for shift in range(40)] == [[], [(7, 42)]] * 20


def test_detects_repeats_at_end_of_long_text(spark):
    words = generate_random_words(random.Random(3), 120_000)
    texts = {1: " ".join(words + words[:40]), 2: " ".join(words[-50:])}
    docs_df = documents(spark, texts)
    actual = collect_by_doc_id(
        remove_repeated_words(docs_df), "n_words", "spans", "kept"
    )
    assert actual == reference_remove_repeated_words(texts, 35)
    actual = collect_by_doc_id(
        remove_repeated_bytes(docs_df), "n_bytes", "spans", "kept"
    )
    assert actual == reference_remove_repeated_bytes(texts, 100)


@pytest.mark.parametrize("max_per_anchor", [1000, 1])
def test_finds_no_repeats_without_suffix_sort_or_match_extension(
    spark, monkeypatch, max_per_anchor
):
    def mark_all_unmatched(blocks, hits):
        space_counts = np.array([body.count(b" ") for body in hits["body"].to_pylist()])
        window_starts = np.arange(-blocks.margin, 1) + hits["lead"].to_numpy()[:, None]
        return (window_starts >= 0) & (
            window_starts + blocks.window <= space_counts[:, None] + 1
        )

    docs_df = documents(
        spark,
        dict.fromkeys([1, 2], " ".join(generate_random_words(random.Random(4), 300))),
    )
    monkeypatch.setattr(suffix_dedup, "_later_occurrences", lambda *_: [])
    monkeypatch.setattr(substring_dedup._BlockTasks, "_unmatched", mark_all_unmatched)
    for remove in (remove_repeated_bytes, remove_repeated_words):
        assert collect_by_doc_id(
            remove(docs_df, max_per_anchor=max_per_anchor), "spans"
        ) == {1: ([],), 2: ([],)}


def test_shard_larger_than_memory_spills_to_disk(spark, monkeypatch, tmp_path):
    original_flush = SpillManager._flush
    rng = random.Random(5)

    def flush_spy(spill):
        (tmp_path / "spilled").touch()
        original_flush(spill)

    base_words = generate_random_words(rng, 2500)
    texts = {n: " ".join(apply_random_edits(rng, base_words, 3)) for n in range(6)}
    monkeypatch.setattr(SpillManager, "_flush", flush_spy)
    result_df = remove_repeated_bytes(documents(spark, texts), memory_bytes=2**16)
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == reference_remove_repeated_bytes(texts, 100)
    assert sum(map(len, texts.values())) > 2**16 and (tmp_path / "spilled").exists()


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_and_blank_texts(spark, remove):
    assert remove(documents(spark, {})).collect() == []
    assert collect_by_doc_id(remove(documents(spark, {1: None, 2: ""})), "spans") == {
        1: ([],),
        2: ([],),
    }


@pytest.mark.parametrize("fan_out", [2048, 3, 2])
def test_skewed_key_is_spread_across_partitions(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(exchange, "_LANES_PER_TASK", 1)

    def extract_occurrences(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            values = np.where(ids % 3 == 0, 0, np.where(ids < 300, ids // 3 + 1, ids))
            yield Occurrences(mix64(values.astype(np.uint64)), ids, ids, ids % 3 == 1)

    result_df = find_recurring_keys(
        spark.range(30_000, numPartitions=2), extract_occurrences, 8 * 2**21
    )
    rows = result_df.selectExpr("doc_id", "spark_partition_id() AS lane").collect()
    assert sorted(row.doc_id for row in rows) == [
        n for n in range(30_000) if n < 300 or n % 3 == 0
    ]
    assert max(Counter(row.lane for row in rows).values()) < len(rows) / 6
