"""Language-agnostic surface features of text, transformed to be approximately Gaussian."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from oddsmith.llm.arrays import LOW_32_MASK, lengths_to_row_indices, find_runs
from oddsmith.llm.words import Hashes, byte_view, span_hashes, find_spans, window_hashes

_BYTE_CLASSES = {
    "space": string.whitespace,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "sentence_mark": ".?!",
    "clause_mark": ",;:",
    "symbol": "".join(sorted(set(string.punctuation) - set(".?!,;:"))),
}
# All other bytes, such as lowercase letters and non-ASCII bytes, share a default class.
_BYTE_CLASS_LOOKUP = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members.encode())] = _number

SHORT_WORD, LONG_WORD = 3, 20
FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "log_word_length_spread",
    "log_words_per_line",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "repeated_line_share",
)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per full text. An empty text gives all zeros.

    To stabilise variance, sizes are transformed with log(1 + x) and ratios with arcsin(sqrt(x)).
    """
    data, offsets = byte_view(texts)
    byte_classes = _BYTE_CLASS_LOOKUP[data]
    n_bytes = np.diff(offsets)
    n_texts = len(texts)
    words, lengths = _hash_tokens(data, offsets, byte_classes != 0)
    lines, _ = _hash_tokens(data, offsets, data != ord("\n"))
    doc_indices = lengths_to_row_indices(words.counts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, n_texts) / np.maximum(words.counts, 1)

    def average_over_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
            n_bytes, 1
        )

    mean_length = average_over_words(lengths)
    std_length = np.sqrt(
        average_over_words(np.square(lengths - mean_length[doc_indices]))
    )
    sizes = [
        words.counts,
        mean_length,
        std_length,
        words.counts / np.maximum(lines.counts, 1),
    ]
    ratios = [
        *(
            average_over_bytes(byte_classes == class_id)
            for class_id in range(len(_BYTE_CLASSES))
        ),
        average_over_words(lengths <= SHORT_WORD),
        average_over_words(lengths >= LONG_WORD),
        *_repetition_ratios(words),
        *_repetition_ratios(window_hashes(words, 3)),
        _repetition_ratios(lines)[0],
    ]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T


def _hash_tokens(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> tuple[Hashes, np.ndarray]:
    starts, lengths = find_spans(token_mask, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Hashes(span_hashes(data, starts, lengths), counts), lengths


def _repetition_ratios(tokens: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of tokens repeating any earlier token, and its most frequent one."""
    keys = np.sort(
        lengths_to_row_indices(tokens.counts).view(np.uint64) << 32
        | tokens.values & LOW_32_MASK
    )
    starts, run_lengths = find_runs(keys)
    doc_indices = (keys[starts] >> 32).view(np.int64)
    max_repeats = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_repeats, doc_indices, run_lengths - 1)
    total = np.maximum(tokens.counts, 1)
    return (
        np.bincount(doc_indices, run_lengths - 1, len(total)) / total,
        max_repeats / total,
    )
