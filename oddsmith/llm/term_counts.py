"""Term and document frequencies per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    starts_run,
)
from oddsmith.llm.batches import split_batches
from oddsmith.llm.words import byte_view, find_spans
from oddsmith.operators.frames import summarise

# Bytes of text to pre-aggregate in the Python worker before emitting partial counts.
_COUNT_BATCH_BYTES = 4 * 2**20
_SCHEMA = "lang string, source string, term string, count bigint, documents bigint"


def count_terms(docs: DataFrame) -> DataFrame:
    """Return the ``count`` and number of ``documents`` per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
    ``docs`` must not contain a null ``lang``, ``source`` or ``text``.
    """
    partial_counts = docs.select("lang", "source", "text").mapInArrow(
        _count_partition_terms, _SCHEMA
    )
    keys = ["term", "lang", "source"]
    return summarise(
        partial_counts, keys, count="sum(count)", documents="sum(documents)"
    )


def _extract_terms(text: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms in order, dictionary-encoded, and the number of terms per text."""
    data, offsets = byte_view(pc.ascii_lower(text))
    in_term = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    starts, lengths = find_spans(in_term, offsets)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data[in_term]),
    ]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return terms.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sort_keys = [("lang", "ascending"), ("source", "ascending")]
    for batch in split_batches(
        (b.sort_by(sort_keys) for b in batches), limit=_COUNT_BATCH_BYTES
    ):
        key_codes = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        group_ids = np.cumsum(starts_run(*key_codes))
        terms, counts = _extract_terms(batch["text"])
        occurrences = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32
            | lengths_to_row_indices(counts)
        )
        if len(occurrences):
            term_ids = occurrences >> 32
            row_indices = occurrences & (2**32 - 1)
            starts, lengths = find_runs(term_ids, group_ids[row_indices])
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(row_indices[starts]),
                    "source": batch["source"].take(row_indices[starts]),
                    "term": terms.dictionary.take(term_ids[starts]).cast(pa.string()),
                    "count": lengths,
                    "documents": np.add.reduceat(
                        starts_run(occurrences), starts, dtype=np.int64
                    ),
                }
            )
