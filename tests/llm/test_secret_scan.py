"""Tests for the secret scanner. All credentials are fake and grant no access."""

import base64
import bz2
import gzip
import lzma
import random
import re
import tracemalloc
import zlib
from urllib.parse import quote_plus

import pytest
from pyspark.errors import PythonException

from oddsmith.llm.decoding import (
    CHUNK_BYTES,
    DecodedLayer,
    decompress_layers,
    unescaped_layers,
)
from oddsmith.llm.secret_scan import DETECTORS, find_secrets, scan_secrets
from tests.llm.corpora import collect_by_doc_id, documents, with_conflicting_columns

# Not a real credential.
FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTEST007"


def b64(content):
    return base64.b64encode(
        content if isinstance(content, bytes) else content.encode()
    ).decode()


def percent_encode(content):
    return "".join(f"%{byte:02X}" for byte in content)


def percent(text):
    return percent_encode(text.encode())


def run_secret_scan(spark, texts):
    findings = collect_by_doc_id(
        scan_secrets(documents(spark, enumerate(texts))), "findings"
    )
    return [findings[doc_id][0] for doc_id in range(len(texts))]


def test_plaintext_secrets_respect_min_length_and_use_code_point_offsets(spark):
    cases = {
        f"😀é {FAKE_ACCESS_KEY}.": [("access", 3, 23, [])],
        f"{FAKE_ACCESS_KEY[:17]} {FAKE_ACCESS_KEY[:18]}": [("access", 18, 36, [])],
        'API_Key\' : "0123456789abcdef"': [("assign", 0, 28, []), ("hex", 12, 28, [])],
        "token=elevenchars password=twelve.chars": [("assign", 18, 39, [])],
        "token=secret :madeupvalue123": [],
        "token\t=madeupvalue123 \u017fecret=madeupvalue123 0123456789abcde": [],
    }
    assert run_secret_scan(spark, cases) == list(cases.values())


def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(spark):
    cases = {
        percent(FAKE_ACCESS_KEY): ["url"],
        percent(percent(FAKE_ACCESS_KEY)): ["url", "url"],
        "".join(f"\\u{ord(char):04x}" for char in FAKE_ACCESS_KEY): ["unicode"],
        "".join(f"&#{ord(char)};" for char in FAKE_ACCESS_KEY): ["unicode"],
        "".join(chr(ord(char) + 0xFEE0) for char in FAKE_ACCESS_KEY): ["unicode"],
        FAKE_ACCESS_KEY[:6] + chr(0x200B) + FAKE_ACCESS_KEY[6:]: ["unicode"],
        "&" + "amp;" * 300 + "#65;" + FAKE_ACCESS_KEY[1:]: ["unicode"] * 301,
        b64(FAKE_ACCESS_KEY): ["base64"],
        "files/" + b64(f" {FAKE_ACCESS_KEY}"): ["base64"],
        base64.encodebytes(f"{'. ' * 25}{FAKE_ACCESS_KEY}".encode())
        .decode()
        .strip(): ["base64"],
        b64(zlib.compress(FAKE_ACCESS_KEY.encode())): ["base64", "zlib"],
        b64(bz2.compress(lzma.compress(FAKE_ACCESS_KEY.encode() + b" " * 99))): [
            "base64",
            "bzip2",
            "xz",
        ],
        percent(b64(gzip.compress(b64(percent(FAKE_ACCESS_KEY)).encode()))): [
            "url",
            "base64",
            "gzip",
            "base64",
            "url",
        ],
    }
    findings = run_secret_scan(spark, [f"é\nsee {text} there" for text in cases])
    assert findings == [
        [("access", 6, 6 + len(text), path)] for text, path in cases.items()
    ]


def test_decodes_wide_characters_and_escaped_bytes(spark):
    compressed = gzip.compress(f"{FAKE_ACCESS_KEY}{' ' * 99}".encode(), mtime=0)
    cases = {
        "".join(f"%u{ord(char):04X}" for char in FAKE_ACCESS_KEY): ["url"],
        b64(FAKE_ACCESS_KEY.encode("utf-16-le")): ["base64", "utf16"],
        b64(FAKE_ACCESS_KEY.encode("utf-16-be")): ["base64", "utf16"],
        "".join(f"\\x{byte:02x}" for byte in compressed): ["unicode", "gzip"],
        f"\\ud800 {percent_encode(compressed)}": ["unicode+url", "gzip"],
    }
    findings = run_secret_scan(spark, cases)
    assert findings == [
        [("access", text.rfind(" ") + 1, len(text), path)]
        for text, path in cases.items()
    ]


def test_plus_sign_is_decoded_as_both_space_and_literal(spark):
    form_encoded = quote_plus('password" : "made+up/value123')
    literal_plus = "token%3D+madeup+value"
    assert run_secret_scan(
        spark,
        [
            form_encoded,
            quote_plus(form_encoded),
            literal_plus,
            "token+=+madeupvalue123",
        ],
    ) == [
        [("assign", 0, len(form_encoded), ["url"])],
        [("assign", 0, len(quote_plus(form_encoded)), ["url", "url"])],
        [("assign", 0, len(literal_plus), ["url"])],
        [],
    ]


def test_findings_are_deduplicated_by_span(spark):
    assert run_secret_scan(
        spark, [f"{FAKE_ACCESS_KEY} %20 {b64(FAKE_ACCESS_KEY)} {b64(FAKE_ACCESS_KEY)}"]
    ) == [
        [
            ("access", 0, 20, []),
            ("access", 25, 53, ["base64"]),
            ("access", 54, 82, ["base64"]),
        ]
    ]


def reference_secret_spans(text, source_spans):
    """Find secrets by recursive decoding; ``source_spans`` has each character's original span."""
    findings = {
        (
            detector.kind,
            source_spans[match.start()][0],
            source_spans[match.end() - 1][1],
        )
        for detector in DETECTORS
        for match in detector.pattern.finditer(text)
        if len(match[detector.group]) >= detector.min_length
    }
    tokens = list(re.finditer(r"%[0-7][0-9A-F]|\\u00[0-7][0-9a-f]|.", text, re.DOTALL))
    if len(tokens) < len(text):
        chars = (
            chr(int(token[0][-2:], 16)) if len(token[0]) > 1 else token[0]
            for token in tokens
        )
        spans = [
            (source_spans[token.start()][0], source_spans[token.end() - 1][1])
            for token in tokens
        ]
        findings |= reference_secret_spans("".join(chars), spans)
    for run in re.finditer("([A-Za-z0-9+/]{22,})={0,2}", text):
        for digits in (run[1][offset:] for offset in range(4)):
            content = base64.b64decode(
                digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
            )
            if 0 <= (header_offset := content.find(b"\x78\x9c")) < 6:
                content += b"\n" + zlib.decompressobj().decompress(
                    content[header_offset:]
                )
            span = source_spans[run.start()][0], source_spans[run.end() - 1][1]
            findings |= reference_secret_spans(
                content.decode("latin-1"), [span] * len(content)
            )
    return findings


@pytest.mark.parametrize("seed", range(40))
def test_spans_match_naive_recursive_decoder(seed):
    rng = random.Random(seed)
    encoders = [
        b64,
        percent,
        lambda text: b64(zlib.compress(text.encode())),
        lambda text: "".join(f"\\u{ord(c):04x}" if c in ": %" else c for c in text),
    ]

    def generate_nested_text(depth):
        plaintexts = [
            FAKE_ACCESS_KEY,
            "token : made.up.value.1",
            "0123456789abcdef",
            *"a few plain words".split(),
        ]
        return " ".join(
            (
                rng.choice(encoders)(generate_nested_text(depth - 1))
                if depth > 4 * rng.random()
                else word
            )
            for word in rng.choices(plaintexts, k=5)
        )

    text = generate_nested_text(3)
    expected = reference_secret_spans(text, [(i, i + 1) for i in range(len(text))])
    assert {finding[:3] for finding in find_secrets(text)} == expected


def test_handles_truncated_and_malformed_streams():
    # Deliberately corrupted input.
    truncated = b64(gzip.compress(f"{FAKE_ACCESS_KEY} {'z' * 500}".encode())[:-9])
    malformed = f"{b64(bytes([0x1F, 0x8B, 8]) + b'not a stream at all')} %ff%80 \\ud800 &#9999999;"
    assert (len(find_secrets(truncated)), find_secrets(malformed)) == (1, [])


@pytest.mark.parametrize("filler", [b"\n", b"\0", b"some words "])
def test_finds_keys_at_end_of_and_after_large_stream(filler):
    large = b64(
        gzip.compress(filler * (17 * 2**20 // len(filler)) + FAKE_ACCESS_KEY.encode())
    )
    small = b64(gzip.compress(f"{FAKE_ACCESS_KEY}{' ' * 99}".encode()))
    spans = [finding[1:3] for finding in find_secrets(f"{large} {small}")]
    assert spans == [(0, len(large)), (len(large) + 1, len(large) + 1 + len(small))]


@pytest.mark.parametrize("compress", [zlib.compress, bz2.compress, lzma.compress])
def test_chunk_boundaries_do_not_split_secrets_or_encoded_payloads(compress):
    wrapped_base64 = base64.encodebytes(random.Random(0).randbytes(3000))
    inner_stream = gzip.compress(wrapped_base64 + b" a b c d e ", compresslevel=0)
    for payload in (b"token  =  made.up.value.1", wrapped_base64, inner_stream):
        content = b"z " * (CHUNK_BYTES // 2 - 6) + payload + b" z" * CHUNK_BYTES
        compressed_layer = DecodedLayer.of("?").unpacked(
            compress(content), 0, 1, "base64"
        )
        layers = decompress_layers(compressed_layer, max_bytes=2**30)
        chunks = [layer.text.encode(errors="surrogateescape") for layer in layers]
        assert any(payload in chunk for chunk in chunks)
        assert payload.startswith(b"\x1f") or max(map(len, chunks)) < 2.1 * CHUNK_BYTES


def test_stream_in_long_line_is_reported_with_exact_span():
    encoded = percent_encode(gzip.compress(f"{FAKE_ACCESS_KEY}{' ' * 99}".encode()))
    for padding in ("word " * 2000, "é漢😀," * 2500):
        findings = find_secrets(padding + encoded + padding)
        assert findings == [("access", 10_000, 10_000 + len(encoded), ("url", "gzip"))]


def test_deeply_nested_escapes_are_decoded_locally_and_scanned_at_every_level():
    # Only an intermediate level matches: decoding the final %20 consumes two of the 16 hex digits.
    intermediate_secret = f"%{'25' * 300}25%{'25' * 300}32" + "0123456789abcde"
    text = f"%{'25' * 92}2B%2B {'word ' * 20_000}{intermediate_secret}"
    assert find_secrets(text, bomb_characters=10**7)[-1][::2] == ("hex", len(text))


def test_decoding_bomb_raises_or_is_reported(spark):
    # Deliberately malicious input: the first three would total gigabytes across decoding levels.
    bombs = [
        "&" + "amp;" * 50_000 + "#65;" + FAKE_ACCESS_KEY[1:],
        "&" + "#37;5Cx26" * 20_000 + "#65;" + FAKE_ACCESS_KEY[1:],
        FAKE_ACCESS_KEY[:17] + "%3" * 50_000 + FAKE_ACCESS_KEY[17:],
        b64(bz2.compress(bytes(10**7))),
    ]
    docs = documents(
        spark,
        enumerate([*bombs, percent(percent(FAKE_ACCESS_KEY)) + " word" * 400_000]),
    )
    findings = collect_by_doc_id(
        scan_secrets(docs, bomb_characters=10**6, report_bombs=True), "findings"
    )
    assert findings.pop(len(bombs)) == (
        [("access", 0, 9 * len(FAKE_ACCESS_KEY), ["url", "url"])],
    )
    assert findings == {
        n: ([("bomb", 0, len(text), [])],) for n, text in enumerate(bombs)
    }
    with pytest.raises(PythonException, match="Document 3 is a bomb"):
        scan_secrets(docs.filter("doc_id = 3"), bomb_characters=10**6).collect()


def test_unescaping_long_line_uses_bounded_memory_per_character():
    text = "word " * 400_000 + percent(FAKE_ACCESS_KEY)
    tracemalloc.start()
    (layer,) = unescaped_layers(DecodedLayer.of(text))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert layer.origin(layer.text.index(FAKE_ACCESS_KEY), len(layer.text)) == (
        2_000_000,
        len(text),
    )
    assert peak_bytes < 25 * len(text)


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, FAKE_ACCESS_KEY),
        (3, FAKE_ACCESS_KEY),
        (3, FAKE_ACCESS_KEY),
        (4, "word " * 400_000 + FAKE_ACCESS_KEY),
    ]
    results = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    starts = sorted(
        (row.doc_id or 0, [finding.start for finding in row.findings])
        for row in results
    )
    assert starts == [(0, [0]), (1, []), (2, []), (3, [0]), (3, [0]), (4, [2_000_000])]
    assert scan_secrets(documents(spark, {})).collect() == []
