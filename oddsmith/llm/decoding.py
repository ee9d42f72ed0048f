"""Decoders that remove one layer of encoding from a text and track each character's source span."""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np

# Percent escapes, backslash escapes, HTML references, invisible characters and full-width forms.
_ESCAPE_RE = re.compile(
    r"%[0-7][0-9A-Fa-f]|%[89A-Fa-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){0,3}|%u[0-9A-Fa-f]{4}"
    r"|\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|[\"'/\\])"
    r"|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|apos|colon|equals|quot);"
    r"|[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
# A plus sign next to a percent escape suggests form encoding, where it represents a space.
_FORM_ENCODING_RE = re.compile(r"\+%[0-9A-Fa-f]{2}|%[0-9A-Fa-f]{2}\+")
# Words of context included on each side when a segment of a line is decoded and scanned.
CONTEXT_WORDS = 4
_REST_OF_WORD_RE = re.compile(r"[^ \n]*+")
_CONTEXT_RE = re.compile(
    rf"{_REST_OF_WORD_RE.pattern}(?: ++[^ \n]++){{0,{CONTEXT_WORDS}}}"
)
# 22 characters encode 16 bytes, the minimum secret length. Long runs may wrap across lines.
_BASE64_RE = re.compile(
    r"[\w+/-]{22,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
# ASCII encoded as UTF-16 in either byte order: at least 16 characters separated by null bytes.
_UTF16_RE = re.compile(r"[\t-~](?:\x00[\t-~]){15,}")
# Magic bytes of the supported compression formats.
_COMPRESSION_MAGIC_RE = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ)"
)
_DECOMPRESS_STEP_BYTES = 64
# Decompressed content is yielded in chunks of about this size, if it has a safe split boundary.
CHUNK_BYTES = 2**20
# Matched on reversed bytes: two null bytes, a newline that cannot be inside base64, or several
# whole words.
_SAFE_BOUNDARY_RE = re.compile(
    rb"\x00\x00|\n(?!\r?[\w+/-]{60})|(?<! ) ++(?:[^ \n]++ ++){%d}" % CONTEXT_WORDS
)
_BOUNDARY_SEARCH_BYTES = 2**14
# Maximum decompressed content to buffer in memory when there is no safe boundary.
MAX_UNSPLITTABLE_BYTES = 2**27


class DecodingBombError(ValueError):
    """Raised when a text decodes to far more data than can be scanned."""


class DecodedLayer(NamedTuple):
    """Decoded text with each character's source span. Invalid UTF-8 bytes become surrogates."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]

    @classmethod
    def of(cls, text: str) -> DecodedLayer:
        """Create the root layer for the original text."""
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:], ())

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer to its span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def identity(self) -> tuple[bytes, int, int]:
        """Return a deduplication key made of the content hash and the source span."""
        digest = hashlib.sha256(self.text.encode(errors="surrogatepass")).digest()
        return digest, *self.origin(0, len(self.text))

    def part(self, char_slice: slice) -> DecodedLayer:
        """Return a slice of this layer, preserving source spans."""
        return DecodedLayer(
            self.text[char_slice],
            self.starts[char_slice],
            self.ends[char_slice],
            self.encodings,
        )

    def unpacked(
        self, content: bytes, start: int, end: int, encoding: str
    ) -> DecodedLayer:
        """Create a child layer from a span's decoded content; each character maps to the full span."""
        text = content.decode(errors="surrogateescape")
        starts, ends = (
            np.broadcast_to(np.int32(offset), len(text))
            for offset in self.origin(start, end)
        )
        return DecodedLayer(text, starts, ends, (*self.encodings, encoding))


def _unescape(escape: str) -> str:
    if escape[1:2] in ("u", "U"):
        character = chr(int(escape[2:].strip("{}"), 16))
        return "\ufffd" if unicodedata.category(character) == "Cs" else character
    if escape.startswith(("%", "\\x")):
        return unquote(escape.replace("\\x", "%"), errors="surrogateescape")
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] == "\\":
        return escape[1]
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _classify_escape(escape: str) -> str:
    return "url" if escape[0] == "%" else "unicode"


def _find_escaped_segments(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Find words containing escapes, with same-line context. Overlapping segments are merged."""
    text, spans = layer.text, []
    escape = _ESCAPE_RE.search(text)
    reversed_text = text[::-1] if escape else ""
    while escape:
        start = (
            len(text)
            - _CONTEXT_RE.match(reversed_text, len(text) - escape.start()).end()
        )
        if spans and start <= spans[-1].stop:
            start = spans.pop().start
        spans.append(slice(start, _CONTEXT_RE.match(text, escape.end()).end()))
        escape = _ESCAPE_RE.search(
            text, _REST_OF_WORD_RE.match(text, escape.end()).end()
        )
    return map(layer.part, spans)


def unescaped_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield each segment that contains escapes, with one level of escaping decoded.

    A segment that looks form-encoded is yielded a second time with ``+`` decoded as a space.
    """
    for segment in _find_escaped_segments(layer):
        yield _unescape_layer(segment)
        if "+" in segment.text and _FORM_ENCODING_RE.search(segment.text):
            yield _unescape_layer(segment._replace(text=segment.text.replace("+", " ")))


def _unescape_layer(segment: DecodedLayer) -> DecodedLayer:
    """Decode one level of escapes and update the source spans.

    A decoded value is never longer than its escape, so it reuses the escape's leading positions.
    """
    starts = segment.starts.copy()
    ends = segment.ends.copy()
    keep_mask = np.ones(len(starts), bool)
    escape_types = set()

    def decode(escape: re.Match[str]) -> str:
        decoded, (start, end) = _unescape(escape[0]), escape.span()
        starts[start:end], ends[start:end] = starts[start], ends[end - 1]
        keep_mask[start + len(decoded) : end] = False
        escape_types.add(_classify_escape(escape[0]))
        return decoded

    text = _ESCAPE_RE.sub(decode, segment.text)
    return DecodedLayer(
        text,
        starts[keep_mask],
        ends[keep_mask],
        (*segment.encodings, "+".join(sorted(escape_types))),
    )


def base64_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each run of standard or URL-safe base64.

    All four alignments are tried because a match may start with unrelated text.
    """
    for match in _BASE64_RE.finditer(layer.text):
        encoded = "".join(match[0].split()).rstrip("=")
        for offset in range(4):
            aligned = encoded[offset:]
            trimmed = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            yield layer.unpacked(
                base64.urlsafe_b64decode(trimmed + "=="), *match.span(), "base64"
            )


def utf16_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each run of UTF-16, which Windows tools use for encoded commands."""
    if "\0" not in layer.text:
        return
    for match in _UTF16_RE.finditer(layer.text):
        yield layer.part(slice(*match.span(), 2))._replace(
            encodings=(*layer.encodings, "utf16")
        )


def decompress_layers(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress each stream in a decoded layer, up to the point where it is corrupt or truncated.

    A first pass finds the end of the stream and raises if its output exceeds ``max_bytes``.
    """
    if not layer.encodings:
        return
    content = layer.text.encode(errors="surrogateescape")
    byte_ends = None
    for header in _COMPRESSION_MAGIC_RE.finditer(content):
        stream, codec, size = memoryview(content)[header.start() :], header.lastgroup, 0
        for output, consumed in _decompress_stream(stream, codec):
            if (size := size + len(output)) > max_bytes:
                raise DecodingBombError(
                    f"a {codec} stream holds over {max_bytes} bytes"
                )
        if size:
            byte_ends = (
                _utf8_end_offsets(layer.text) if byte_ends is None else byte_ends
            )
            first, last = np.searchsorted(
                byte_ends, header.start() + np.array([1, consumed])
            )
            for chunk in _iter_overlapping_chunks(
                output for output, _ in _decompress_stream(stream, codec)
            ):
                yield layer.unpacked(chunk, first, last + 1, codec)


def _utf8_end_offsets(text: str) -> np.ndarray:
    """Return each character's UTF-8 end offset, counting a surrogate escape as one byte."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.ones(len(code_points), np.uint8)
    for threshold in (0x80, 0x800, 0x10000):
        lengths += (code_points >= threshold) & (code_points >> 8 != 0xDC)
    return np.cumsum(lengths, dtype=np.int32)


def _decompress_stream(stream: memoryview, codec: str) -> Iterator[tuple[bytes, int]]:
    """Decompress incrementally, yielding each output block and the input bytes consumed so far."""
    if codec in ("gzip", "zlib"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    else:
        decompressor = (
            bz2.BZ2Decompressor() if codec == "bzip2" else lzma.LZMADecompressor()
        )
    offset = 0
    # One zlib step produces far less than CHUNK_BYTES, so zlib never has output left pending.
    while not decompressor.eof and (
        offset < len(stream) or not getattr(decompressor, "needs_input", True)
    ):
        block = stream[
            offset : offset
            + _DECOMPRESS_STEP_BYTES * getattr(decompressor, "needs_input", True)
        ]
        offset += len(block)
        try:
            output = decompressor.decompress(block, CHUNK_BYTES)
        except (zlib.error, lzma.LZMAError, OSError):
            return
        yield output, offset - len(decompressor.unused_data)


def _iter_overlapping_chunks(outputs: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the content in overlapping chunks that never end inside a secret or an encoded run."""
    buffer = bytearray()
    split_threshold = CHUNK_BYTES
    has_nested_stream = False
    for output in outputs:
        has_nested_stream = has_nested_stream or bool(
            _COMPRESSION_MAGIC_RE.search(buffer[-4:] + output)
        )
        buffer += output
        if len(buffer) >= split_threshold and not has_nested_stream:
            reversed_tail = buffer[-_BOUNDARY_SEARCH_BYTES:][::-1]
            if (
                boundary := _SAFE_BOUNDARY_RE.search(reversed_tail)
            ) and boundary.end() < len(reversed_tail) // 2:
                yield bytes(buffer[: len(buffer) - boundary.start()])
                del buffer[: len(buffer) - boundary.end()]
            split_threshold = len(buffer) + CHUNK_BYTES
        if len(buffer) > MAX_UNSPLITTABLE_BYTES:
            raise DecodingBombError(
                f"over {MAX_UNSPLITTABLE_BYTES} inflated bytes belong together"
            )
    yield bytes(buffer)
