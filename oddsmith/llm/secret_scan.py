"""Detect credentials in text, including those hidden by nested encodings.

Each text seeds a worklist of layers. A layer is scanned for secrets and then passed to the
decoders (percent and Unicode escapes, UTF-16, base64, compression), whose outputs are added to the
worklist. The scan ends when no decoder yields a new layer. Every character of a layer maps back to
its span in the original text, so findings can be redacted there. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from oddsmith.llm.batches import iter_strings
from oddsmith.llm.corpus import select_texts
from oddsmith.llm.decoding import (
    DecodingBombError,
    DecodedLayer,
    base64_layers,
    decompress_layers,
    unescaped_layers,
    utf16_layers,
)

# Scanning this many characters takes minutes.
MAX_DECODED_CHARACTERS = 2**30
BOMB_KIND = "bomb"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)


class Detector(NamedTuple):
    """A rule for one kind of secret: leftmost regex matches whose ``group`` meets ``min_length``.

    An encoded secret is only detected if the match lies within five words on a single line.
    """

    kind: str
    pattern: re.Pattern[str]
    group: int = 0
    min_length: int = 0


DETECTORS = (
    Detector(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        group=2,
        min_length=12,
    ),
    Detector("access", re.compile("AKIA[A-Z0-9]{14,}")),
    Detector("hex", re.compile("[0-9a-f]{16,}")),
)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    bomb_characters: int = MAX_DECODED_CHARACTERS,
    report_bombs: bool = False,
) -> DataFrame:
    """Scan every decoded layer of each text and return ``doc_id`` and ``findings`` per row.

    A finding has a ``kind``, a span of the text in code points (``end`` exclusive), and its
    ``encodings``, outermost first (empty for plaintext). A secret inside base64 or a compressed
    stream gets the span of the enclosing payload. Findings are sorted by start, detector and end.

    No layer is ever skipped. A text whose layers total more than ``bomb_characters``, or that
    decompresses to 128 MB without a split point, is a decoding bomb and raises
    ``DecodingBombError``. With ``report_bombs``, it instead gets a single finding of kind 'bomb'
    that spans the whole text.

    Edge cases: null or empty text has no findings. Every row is scanned independently and in full,
    regardless of its id. Other columns are ignored. Empty input returns no rows.
    """
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_document(doc_id: int | None, text: str) -> list[tuple]:
        try:
            return find_secrets(text, detectors, bomb_characters)
        except DecodingBombError as error:
            if report_bombs:
                return [(BOMB_KIND, 0, len(text), ())]
            raise DecodingBombError(f"Document {doc_id} is a bomb: {error}.") from None

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan_batch(doc_id: pa.Array, text: pa.Array) -> pa.Array:
        return pa.array(
            list(map(scan_document, doc_id.to_pylist(), iter_strings(text))),
            findings_type,
        )

    return select_texts(docs).select(
        "doc_id", scan_batch("doc_id", "text").alias("findings")
    )


def find_secrets(
    text: str,
    detectors: Sequence[Detector] = DETECTORS,
    bomb_characters: int = MAX_DECODED_CHARACTERS,
) -> list[tuple]:
    """Return the findings for one text, each with its shortest chain of encodings."""
    findings: dict[tuple[int, int, int], tuple[str, ...]] = {}
    for layer in _iter_decoded_layers(text, bomb_characters):
        for detector_index, detector in enumerate(detectors):
            for match in detector.pattern.finditer(layer.text):
                if len(match[detector.group]) >= detector.min_length:
                    start, end = layer.origin(*match.span())
                    shortest_chain = findings.get(
                        (start, detector_index, end), layer.encodings
                    )
                    findings[start, detector_index, end] = min(
                        shortest_chain, layer.encodings, key=len
                    )
    return [
        (detectors[detector_index].kind, start, end, encodings)
        for (start, detector_index, end), encodings in sorted(findings.items())
    ]


def _iter_decoded_layers(text: str, max_characters: int) -> Iterator[DecodedLayer]:
    """Lazily yield the text and all of its decoded layers, depth first.

    A layer with the same content and origin as an earlier one is a cycle or a redundant path, so
    it is skipped unless its chain of encodings is shorter.
    """
    stack = [(DecodedLayer.of(text), iter(()))]
    min_depths = {}
    decoded_size = -len(text)

    def push_next_layer(layers: Iterator[DecodedLayer]) -> None:
        for layer in layers:
            if layer.text and len(layer.encodings) < min_depths.get(
                key := layer.identity(), math.inf
            ):
                min_depths[key] = len(layer.encodings)
                stack.append((layer, layers))
                return

    while stack:
        layer, siblings = stack.pop()
        if (
            decoded_size := decoded_size + len(layer.text) + len(layer.encodings)
        ) > max_characters:
            raise DecodingBombError(f"its layers hold over {max_characters} characters")
        yield layer
        push_next_layer(siblings)
        decoder_outputs = (
            decoder(layer)
            for decoder in (base64_layers, utf16_layers, unescaped_layers)
        )
        push_next_layer(
            chain(decompress_layers(layer, max_characters), *decoder_outputs)
        )
