"""Tests for the external suffix sorter and its queues, using a naive suffix sort as reference."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm.disk_queue import (
    BucketQueue,
    UniqueKeyQueue,
    SpillManager,
    RecordBuffer,
)
from oddsmith.llm.induced_sorting import sort_suffixes


def assert_sorts_correctly(strings, depth, spill, strings_per_page=2):
    terminated = [string + b"\0" for string in strings]
    starts = range(0, len(terminated), strings_per_page)
    pages = [b"".join(terminated[start : start + strings_per_page]) for start in starts]
    text = b"".join(terminated)
    suffixes = [
        (text[pos : text.index(0, pos)], pos) for pos in range(len(text)) if text[pos]
    ]
    suffixes.sort(reverse=True)
    prev_suffixes = [b"", *(suffix for suffix, _ in suffixes)]
    expected = [
        (pos, min(len(os.path.commonprefix([suffix, prev_suffix])), depth))
        for (suffix, pos), prev_suffix in zip(suffixes, prev_suffixes)
    ]
    chunks = sort_suffixes(pages, depth, spill)
    assert [pair for chunk in chunks for pair in zip(*chunk)] == expected


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=90).map(bytes), max_size=6
    ),
    st.integers(1, 3),
    st.sampled_from([4, 100]),
    st.sampled_from([2**15, 2**24]),
)
def test_suffix_order_and_lcp_match_reference(
    tmp_path_factory, strings, copies, depth, memory
):
    assert_sorts_correctly(
        strings * copies,
        depth,
        SpillManager(str(tmp_path_factory.getbasetemp()), memory),
    )


def fibonacci_word(length):
    previous, current = b"a", b"ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "string",
    [
        b"a" * 300,
        b"ab" * 200,
        fibonacci_word(900),
        bytes(range(1, 256)) * 2,
        b"zyx" * 50 + b"z" * 99,
    ],
    ids=["run", "pairs", "fibonacci", "all bytes", "falling"],
)
@pytest.mark.parametrize("memory", [2**15, 2**24])
def test_periodic_strings(tmp_path, string, memory):
    assert_sorts_correctly(
        [string, string[::-1], string], 100, SpillManager(str(tmp_path), memory)
    )


def test_shard_larger_than_memory_spills_to_disk_and_cleans_up(tmp_path):
    rng = random.Random(1)
    fragments = [bytes(rng.choices(b"abcde", k=60)) for _ in range(30)]
    strings = [b"".join(rng.choices(fragments, k=3)) for _ in range(100)]
    spill = SpillManager(str(tmp_path), memory_bytes=4096)
    assert_sorts_correctly(strings, 100, spill)
    assert sum(map(len, strings)) > 4 * 4096
    assert spill.files_written > 100
    assert not os.listdir(tmp_path)


def test_peak_memory_does_not_scale_with_shard_size(tmp_path):
    def measure_peak_memory(n_pages):
        rng = np.random.default_rng(0)
        pages = (
            rng.integers(1, 5, 3000, np.uint8).tobytes() + b"\0" for _ in range(n_pages)
        )
        tracemalloc.start()
        for _ in sort_suffixes(pages, 100, SpillManager(str(tmp_path), 2**22)):
            pass
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(200) < 1.5 * measure_peak_memory(50)


def test_record_buffer_pops_from_either_end(tmp_path):
    buffer = RecordBuffer(SpillManager(str(tmp_path), 40), np.int64)
    for start in range(0, 20, 4):
        buffer.append(np.arange(start, start + 4))
    assert buffer.pop(6).tolist() == [0, 1, 2, 3, 4, 5]
    assert buffer.pop(5, from_end=True).tolist() == [19, 18, 17, 16, 15]
    assert buffer.pop(99).tolist() == list(range(6, 15))


def test_bucket_queue_preserves_insertion_order_for_equal_keys(tmp_path):
    dtype = np.dtype([("key", np.int64), ("turn", np.int64)])
    records = np.array([(i * 7 % 10, i) for i in range(300)], dtype)
    queue = BucketQueue(SpillManager(str(tmp_path), 256), dtype, np.array([3, 7]))
    for batch in np.array_split(records, 7):
        queue.push(batch)
    assert np.concatenate(list(queue.drain())).tolist() == sorted(records.tolist())


@pytest.mark.parametrize("limit", [0, 16, 2047, 2048])
def test_unique_key_queue_drains_sorted_keys_in_bounded_chunks(tmp_path, limit):
    dtype = np.dtype([("key", np.int64)])
    spill = SpillManager(str(tmp_path), 4096)
    queue = UniqueKeyQueue(spill, dtype, limit)
    for batch in np.array_split(np.random.default_rng(0).permutation(limit + 1), 3):
        queue.push(batch.view(dtype))
    chunks = list(queue.drain())
    assert np.concatenate(chunks)["key"].tolist() == list(range(limit + 1))
    assert max(map(len, chunks)) <= spill.chunk_rows
