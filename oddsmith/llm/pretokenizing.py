"""Text normalisation and pre-tokenization: splitting text into the pre-tokens BPE operates on."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = [
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]
_SYMBOL_BYTES = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# Default split pattern of the ByteLevel pre-tokenizer, used when no custom pattern is configured.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _steps(section: dict | None, sequence_key: str) -> list[dict]:
    if section is None:
        return []
    return section[sequence_key] if section["type"] == "Sequence" else [section]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


class Pretokenizer:
    """Applies a tokenizer config using Python string functions, which are much faster here.

    Python and the ``tokenizers`` library support different Unicode versions. Each new character is
    therefore checked against both implementations, and any text containing a character on which
    they disagree falls back to the library.
    """

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ):
            raise ValueError("Only added tokens that match literally are supported.")
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._normalizers = list(
            map(_build_normalizer, _steps(config["normalizer"], "normalizers"))
        )
        pattern = _get_split_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        self._split = regex.compile(pattern)

        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))
        self._agreed: set[str] = set()
        self._disputed: set[str] = set()

    def between_special_tokens(self, text: str) -> list[str]:
        """Split ``text`` on special tokens and return the segments around them."""
        return self._special.split(text)

    def pieces(self, text: str) -> list[str]:
        """Normalise ``text`` and split it into pre-tokens. It must not contain special tokens."""
        unverified_chars = set(text) - self._agreed
        for char in unverified_chars - self._disputed:
            # Test the character next to letters, digits, punctuation and accents, and in NFD form.
            test_text = char.join(["A", " 1", "1.", ".a", "\u0323a\u0345", "a "])
            test_text += unicodedata.normalize("NFD", char)
            is_consistent = self._own_pieces(test_text) == self._library_pieces(
                test_text
            )
            (self._agreed if is_consistent else self._disputed).add(char)
        return (
            self._library_pieces(text)
            if unverified_chars & self._disputed
            else self._own_pieces(text)
        )

    def _own_pieces(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._split.findall(text, concurrent=False)

    def _library_pieces(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            pretoken.translate(_SYMBOL_BYTES).encode("latin-1").decode()
            for pretoken, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]
