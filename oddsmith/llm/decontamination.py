"""Detect benchmark contamination in training documents.

Texts are case-folded and tokenised into alphanumeric words. For every item length, a window of
that many words slides over each document. The window's SimHash is looked up among the items of the
same length, and each candidate within the Hamming radius is verified with the exact weighted
Jaccard similarity of their word shingles. Shingles are IDF-weighted across items, so a shared
question template contributes little.

A window can only reach the threshold if at least that fraction of its weight comes from shingles
present in the benchmark. A prefix sum checks this, so most windows are pruned before
fingerprinting. The items are broadcast to avoid shuffling the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from oddsmith.llm.arrays import KeySet, lengths_to_offsets
from oddsmith.llm.batches import iter_strings, split_batches, slice_texts_by_bytes
from oddsmith.llm.corpus import select_texts
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.simhash import HammingIndex, compute_simhashes
from oddsmith.llm.words import Hashes, window_hashes, word_hashes
from oddsmith.operators.frames import project, summarise
from oddsmith.operators.sizes import repartition_for_parsing
from oddsmith.runtime import share

MAX_SHARED_SHINGLES = 2**22

_MATCHES_SCHEMA = (
    "array<struct<similarity: double, item_id: bigint, first_word: int, n_words: int>>"
)
_NON_ASCII_SYMBOL_RE = re.compile(r"[^\x00-\x7f\w]")
_SYMBOLS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)
# Weights are fixed-point integers so that sums are exact; this many units equal one bit of IDF.
_WEIGHT_UNITS = 16


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against ``benchmark``, which has an integer ``item_id`` and a ``text``.

    A verbatim passage has the same fingerprint as its item and is always found. For items of 15 to
    60 words with one word replaced, inserted or deleted, recall is about 95% with the defaults,
    and about one in three with five-word shingles and a threshold of 0.8.

    A benchmark larger than ``shard_bytes`` is broadcast in shards of that size, with one pass over
    the documents per shard. Weights are computed over the whole benchmark, so sharding does not
    affect results. A benchmark is rejected if more than ``MAX_SHARED_SHINGLES`` shingles occur in
    multiple items.

    Edge cases: a document or item whose text is null or has no words matches nothing. An item
    shorter than a shingle must appear verbatim. A document shorter than an item is treated as a
    single window. Every row is evaluated independently and in full, regardless of its id. Either
    table may be empty.
    """

    benchmark: DataFrame
    shingle_words: int = 3
    threshold: float = 0.65
    radius: int = 20
    blocks: int = 7
    shard_bytes: int = 16 * 2**20

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``matches`` for each row, with matches in descending similarity.

        A match describes an item's best window, the earliest on ties: ``similarity``, ``item_id``,
        ``first_word`` (zero-based) and ``n_words``. Other columns of ``docs`` are ignored.
        """
        matched_df = self._with_matches(project(select_texts(docs), row="struct(*)"))
        return project(matched_df, "row.doc_id", matches="sort_array(matches, false)")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Drop rows that match a benchmark item, preserving all columns."""
        df = project(repartition_for_parsing(docs, "doc_id"), row="struct(*)")
        return self._with_matches(df).where("size(matches) = 0").select("row.*")

    def _with_matches(self, df: DataFrame) -> DataFrame:
        items = project(self.benchmark, item_id="bigint(item_id)", text="string(text)")
        items = items.where("text != ''").distinct()
        n_items, total_bytes = items.selectExpr(
            "count(*)", "nvl(sum(octet_length(text)), 0)"
        ).first()
        n_shards = total_bytes // self.shard_bytes + 1
        idf_weights = _IdfWeights(
            n_items, *_count_shared_shingles(items, self.shingle_words)
        )

        def match_shard(shard: int) -> Column:
            shard_items = items.where(
                f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
            )
            return self._matcher(shard_items.toArrow(), idf_weights)(
                F.expr("coalesce(string(row.text), '')")
            )

        df = df.withColumn("matches", match_shard(0))
        if n_shards == 1:
            return df
        with ScratchDir(df.sparkSession) as scratch:
            for shard in range(1, n_shards):
                checkpointed_df = scratch.table(df)
                df = checkpointed_df.withColumn(
                    "matches", F.concat("matches", match_shard(shard))
                )
            return scratch.result(df)

    def _matcher(self, items: pa.Table, rarity: _IdfWeights):
        """Build an Arrow UDF that returns a text's matches among ``items``."""
        ids = np.array(items["item_id"].to_pylist(), object)
        indexes = [
            _ItemIndex(ids[mask], shingles, width, rarity, self)
            for mask, shingles, width in _shingles_by_width(
                items["text"], self.shingle_words
            )
        ]
        indexes_bc = share(self.benchmark.sparkSession, indexes)
        matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

        @F.arrow_udf(_MATCHES_SCHEMA)
        def benchmark_matches(text: pa.Array) -> pa.Array:
            matches_by_row = [[] for _ in range(len(text))]
            for chunk in slice_texts_by_bytes(text):
                document_words = _normalized_word_hashes(text[chunk])
                for index in indexes_bc.value:
                    for row, match in index.search(document_words):
                        matches_by_row[chunk.start + row].append(match)
            return pa.array(matches_by_row, matches_type)

        return benchmark_matches


def _normalized_word_hashes(texts: pa.Array) -> Hashes:
    casefolded = (text.casefold() for text in iter_strings(texts))
    cleaned = (
        text if text.isascii() else _NON_ASCII_SYMBOL_RE.sub(" ", text)
        for text in casefolded
    )
    normalized = [text.encode().translate(_SYMBOLS_TO_SPACES) for text in cleaned]
    return word_hashes(pa.array(normalized, pa.large_binary()))


def _shingles_by_width(
    items: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, Hashes, int]]:
    """Yield (item mask, shingles, width) per shingle width. A short item is a single shingle."""
    words = _normalized_word_hashes(items)
    widths = np.minimum(words.counts, shingle_words)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        selected_words = Hashes(
            words.values[np.repeat(mask, words.counts)], words.counts[mask]
        )
        yield mask, window_hashes(selected_words, width), width


def _count_shared_shingles(
    items: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur in multiple items, and their document frequencies."""

    def emit_distinct_item_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for _, shingles, _ in _shingles_by_width(batch["text"], shingle_words):
                hashes = np.concatenate(shingles.as_sets())
                yield pa.record_batch({"shingle": hashes.view(np.int64)})

    shingles_df = items.mapInArrow(emit_distinct_item_shingles, "shingle bigint")
    shared_df = summarise(shingles_df, ["shingle"], n="count(*)").where("n > 1")
    shared_table = shared_df.limit(MAX_SHARED_SHINGLES + 1).toArrow()
    if len(shared_table) > MAX_SHARED_SHINGLES:
        raise ValueError(
            "The benchmark's items share too many shingles; take it in parts."
        )
    return (
        shared_table["shingle"].to_numpy().view(np.uint64),
        shared_table["n"].to_numpy(),
    )


class _IdfWeights:
    """IDF weights of shingles. Unseen shingles are given a document frequency of one."""

    def __init__(
        self, n_items: int, shared_shingles: np.ndarray, doc_freqs: np.ndarray
    ):
        self._shared = KeySet(shared_shingles)
        counts = np.append(doc_freqs[np.argsort(shared_shingles)], 1)
        self._weights = np.rint(_WEIGHT_UNITS * np.log2(1 + n_items / counts)).astype(
            np.int32
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        weights = np.full(len(shingles), self._weights[-1])
        positions, key_indices = self._shared.find(shingles)
        weights[positions] = self._weights[key_indices]
        return weights


class _ItemIndex:
    """Shingles, weights and fingerprints of the items whose shingles have ``width`` words."""

    def __init__(
        self,
        ids: np.ndarray,
        shingles: Hashes,
        width: int,
        rarity: _IdfWeights,
        settings: Decontaminator,
    ):
        self._ids, self._width = ids, width
        self._rarity = rarity
        self._threshold = settings.threshold
        self._known = KeySet(shingles.values)
        self._offsets = lengths_to_offsets(shingles.counts)
        self._numbers = self._known.find(shingles.values)[1].astype(np.int32)
        self._weights = rarity.of(self._known.keys)

        weights = self._weights[self._numbers]
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        self._totals = np.add.reduceat(weights, starts, dtype=np.int64)
        fingerprints = compute_simhashes(shingles.values, weights, starts, ends)
        self._prints = HammingIndex(
            fingerprints, shingles.counts, settings.radius, settings.blocks
        )
        self._lightest_by_size = {
            size: int(self._totals[shingles.counts == size].min())
            for size in np.unique(shingles.counts).tolist()
        }

    def search(self, words: Hashes) -> Iterator[tuple[int, tuple]]:
        """Yield (row index, match) for every match in a batch of texts."""
        shingles = window_hashes(words, self._width)
        offsets = lengths_to_offsets(shingles.counts)
        shingle_ids = np.full(len(shingles.values), -1)
        positions, key_indices = self._known.find(shingles.values)
        shingle_ids[positions] = key_indices
        weights = self._rarity.of(shingles.values)
        for row in self._hopeful_texts(
            weights * ((shingle_ids >= 0) - self._threshold), offsets
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            for match in self._matches(
                shingles.values[row_slice], shingle_ids[row_slice], weights[row_slice]
            ):
                yield row, match

    def _hopeful_texts(self, margins: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Return the row indices of candidate texts: those with a non-negative margin over a span.

        The span must be the whole text or at least as long as the smallest window. A shingle's
        margin is its weight if it is in the benchmark (else zero), minus threshold * weight.
        """
        min_size = min(self._lightest_by_size)
        prefix_sums = np.append(0, np.cumsum(margins))
        # Allow one weight unit of tolerance for rounding error.
        ends = np.flatnonzero(
            prefix_sums[min_size:] + 1 >= np.minimum.accumulate(prefix_sums[:-min_size])
        )
        whole_text_qualifies = (np.diff(offsets) > 0) & (
            np.diff(prefix_sums[offsets]) + 1 >= 0
        )
        rows = np.searchsorted(offsets, ends + min_size) - 1
        return np.union1d(rows, np.flatnonzero(whole_text_qualifies)).tolist()

    def _matches(
        self, shingles: np.ndarray, shingle_ids: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Yield one text's best match per item. ``shingle_ids`` is -1 for unknown shingles."""
        cum_total = lengths_to_offsets(weights)
        cum_known = lengths_to_offsets(weights * (shingle_ids >= 0))
        best_by_item: dict[int, tuple] = {}
        for starts, sizes in self._windows(cum_total, cum_known):
            ends = np.minimum(starts + sizes, len(shingles))
            fingerprints = compute_simhashes(shingles, weights, starts, ends)
            for window, item in self._prints.near(fingerprints, sizes):
                start = int(starts[window])
                end = int(ends[window])
                intersection = self._common_weight(shingle_ids[start:end], item)
                similarity = intersection / (
                    cum_total[end]
                    - cum_total[start]
                    + self._totals[item]
                    - intersection
                )
                if (
                    similarity >= self._threshold
                    and similarity > best_by_item.get(item, (0,))[0]
                ):
                    best_by_item[item] = (
                        similarity,
                        self._ids[item],
                        start,
                        end - start + self._width - 1,
                    )
        yield from best_by_item.values()

    def _windows(
        self, cum_total: np.ndarray, cum_known: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (starts, sizes) of item-sized windows with enough known-shingle weight."""
        windows: list[tuple[int, int]] = []
        for size, min_item_weight in self._lightest_by_size.items():
            if cum_known[-1] / min_item_weight < self._threshold:
                continue
            span = min(size, len(cum_total) - 1)
            min_union = np.maximum(
                cum_total[span:] - cum_total[:-span], min_item_weight
            )
            is_candidate = (
                cum_known[span:] - cum_known[:-span]
            ) / min_union >= self._threshold
            windows += [
                (start, size) for start in np.flatnonzero(is_candidate).tolist()
            ]
            if len(windows) > len(cum_total):
                yield np.array(windows).T
                windows = []
        if windows:
            yield np.array(windows).T

    def _common_weight(self, shingle_ids: np.ndarray, item: int) -> int:
        item_shingle_ids = self._numbers[self._offsets[item] : self._offsets[item + 1]]
        intersection = Counter(shingle_ids.tolist()) & Counter(
            item_shingle_ids.tolist()
        )
        return int(self._weights[list(intersection.elements())].sum())
