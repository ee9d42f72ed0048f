"""Count byte-pair encoding (BPE) tokens without materializing them.

Each text is normalised and pre-tokenized into pieces according to the tokenizer file. The bytes of
a piece form a linked list, and a heap orders adjacent pairs by merge rank. The lowest-ranked pair
is merged until none remain, so the token count is the byte count minus the number of merges. No
token ids are emitted, each worker caches the counts of recent pieces, and no shuffle is needed.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.batches import iter_strings
from oddsmith.llm.corpus import select_texts
from oddsmith.llm.pretokenizing import BYTE_SYMBOLS, Pretokenizer
from oddsmith.runtime import share

MAX_TOKENIZER_BYTES = 64 * 2**20
_MAX_CACHED_PIECES = 1_300_000
_MAX_CACHED_PIECE_LENGTH = 32


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library, and
    only needs to exist on the driver. Counts match the library's without added special tokens,
    truncation or padding; a special token that appears in a text counts as one token.

    Edge cases: a null or empty text has zero bytes and tokens. Each row is counted independently
    and in full, regardless of its id; other columns are ignored. Empty input returns no rows.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is over {MAX_TOKENIZER_BYTES} bytes, too large to broadcast."
        )
    counter = share(docs.sparkSession, TokenCounter(json.loads(path.read_bytes())))

    @F.arrow_udf("bigint")
    def token_count_udf(text: pa.Array) -> pa.Array:
        return pa.array(map(counter.value.count, iter_strings(text)), pa.int64())

    n_bytes = F.octet_length("text").cast("bigint")
    return select_texts(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), token_count_udf("text").alias("n_tokens")
    )


class TokenCounter:
    """Counts the tokens in individual texts for a given tokenizer definition."""

    def __init__(self, definition: dict):
        self._pretokenizer = Pretokenizer(definition)
        self._counts = _TokenCountCache(definition["model"])

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        segments = self._pretokenizer.between_special_tokens(text)
        get_count = self._counts.__getitem__
        pretokenize = self._pretokenizer.pieces
        return (
            len(segments)
            - 1
            + sum(sum(map(get_count, pretokenize(segment))) for segment in segments)
        )


class _TokenCountCache(dict):
    """Token counts keyed by piece, computed by applying BPE merges on a cache miss."""

    def __init__(self, model: dict):
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("Only plain byte-pair models can be counted.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = [vocab[symbol] for symbol in BYTE_SYMBOLS]
        self._final = [vocab[symbol + suffix] for symbol in BYTE_SYMBOLS]
        # A pair's merge rank is _ranks[left][right]; symbol -1 is a sentinel that never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged = [-1]
        for rank, merge in enumerate(model["merges"], 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])

    def __missing__(self, piece: str) -> int:
        piece_bytes = piece.encode()
        count = len(piece_bytes) - self._merges(piece_bytes)
        if len(piece_bytes) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def _merges(self, piece_bytes: bytes) -> int:
        """Apply all merges, lowest rank first and leftmost on ties, and return the merge count."""
        ranks = self._ranks
        merged_ids = self._merged
        inner_ids = self._inner
        size = len(piece_bytes)
        symbols = [inner_ids[byte] for byte in piece_bytes]
        symbols[-1:] = self._final[piece_bytes[-1]], -1
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        # Heap entries pack the rank in the high bits and the left symbol's position in the low 32.
        heap = [
            rank << 32 | pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1]))
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> 32, entry & 0xFFFFFFFF
            right = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right]) != rank:
                continue
            n_merges += 1
            symbols[pos] = symbol = merged_ids[rank]
            symbols[right] = -1
            next_pos[pos] = after = next_pos[right]
            prev_pos[after], before = pos, prev_pos[pos]
            if rank := ranks[symbol].get(symbols[after]):
                heappush(heap, rank << 32 | pos)
            if rank := ranks[symbols[before]].get(symbol):
                heappush(heap, rank << 32 | before)
        return n_merges
