"""Dense text features for the toxicity model."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsmith.llm.arrays import spans_to_mask, lengths_to_offsets
from oddsmith.llm.words import byte_view

# Common English insults and profanity, included in the lexicon regardless of the training labels.
SEED_WORDS = """
    asshole bastard bitch bullshit cretin disgusting dumb dumbass fuck fucking idiot idiotic idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit slut stupid trash whore
    worthless
""".split()
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre
    tú te ti tus usted ustedes vosotros
""".split()
# Map leetspeak digits and symbols to letters, and remove separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"^\pL*[013457@$!*]+\pL+([013457@$!*]+\pL+)*$",
        r"^(\pL[.*_-]){2,}\pL$",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_STRIP_CHARS = ".,;:!?\"'()[]{}<>*_-«»“”‘’¿¡…"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

STEM_LENGTHS = (4, 5, 6, 7)
STRENGTH_TIERS = (0.3, 0.45, 0.6)
PROXIMITY_WINDOW = 3
FEATURE_NAMES = (
    "log_words",
    "strongest_term",
    "weighted_density",
    *(
        f"{measure}_over_{tier}"
        for tier in STRENGTH_TIERS
        for measure in ("density", "variety")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitalised_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_term_rate",
)


class Lexicon(NamedTuple):
    """Words and stems (written ``stem*``), each with a toxicity strength between 0 and 1."""

    terms: pa.Array
    strengths: np.ndarray


class Tokens:
    """Tokenized texts, dictionary-encoded so that each distinct token is normalised only once."""

    def __init__(self, text: pa.Array):
        token_lists = pc.utf8_split_whitespace(text)
        is_word = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_word).dictionary_encode()
        self.rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.spelling = encoded.indices.to_numpy().astype(np.int64)
        self.written = pc.utf8_trim(encoded.dictionary, _STRIP_CHARS)

        lower = pc.utf8_lower(self.written)
        self.is_obfuscated = pc.match_substring_regex(lower, _OBFUSCATION_PATTERN)
        obfuscated = lower.filter(self.is_obfuscated).to_pylist()
        normalised = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
            for word in obfuscated
        ]
        self.plain = pc.replace_with_mask(
            lower, self.is_obfuscated, pa.array(normalised, lower.type)
        )

    def terms(self) -> pa.Array:
        """Return the normalised dictionary, then its stems of each length (null if too short)."""
        lengths = pc.utf8_length(self.plain)
        terms = [self.plain]
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.plain, length, 2**31 - 1, "*")
            terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
        return pa.concat_arrays(terms)

    def per_word(self, flags: pa.Array) -> np.ndarray:
        """Expand one flag per distinct token into one flag per word occurrence."""
        return flags.to_numpy(zero_copy_only=False)[self.spelling]


def extract_text_features(text: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text, all zeros for a text with no words."""
    tokens = Tokens(text)
    word_counts = np.bincount(tokens.rows, minlength=len(text))

    def word_rate(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        return np.bincount(
            tokens.rows[nonzero], values[nonzero], len(text)
        ) / np.maximum(word_counts, 1)

    term_ids = pc.index_in(tokens.terms(), lexicon.terms).fill_null(-1).to_numpy()
    term_strengths = np.append(lexicon.strengths, 0)[term_ids].reshape(
        len(STEM_LENGTHS) + 1, -1
    )
    strength = term_strengths.max(axis=0)[tokens.spelling]
    max_strength = np.zeros(len(text))
    np.maximum.at(max_strength, tokens.rows, strength)
    features = [np.log1p(word_counts), max_strength, word_rate(strength**2)]
    for tier in STRENGTH_TIERS:
        is_match = strength >= tier
        match_rows = (
            np.unique(tokens.rows[is_match] << 32 | tokens.spelling[is_match]) >> 32
        )
        features += [
            word_rate(is_match),
            np.bincount(match_rows, minlength=len(text)) / np.sqrt(word_counts + 1),
        ]

    is_second_person = tokens.per_word(
        pc.is_in(tokens.plain, pa.array(SECOND_PERSON_WORDS))
    )
    positions = np.flatnonzero(is_second_person)
    word_offsets = lengths_to_offsets(word_counts)
    near_second_person = spans_to_mask(
        len(is_second_person),
        np.maximum(positions - PROXIMITY_WINDOW, word_offsets[tokens.rows[positions]]),
        np.minimum(
            positions + PROXIMITY_WINDOW + 1, word_offsets[tokens.rows[positions] + 1]
        ),
    )
    is_multichar = pc.greater(pc.utf8_length(tokens.written), 1)
    is_obfuscated = tokens.per_word(tokens.is_obfuscated)
    data, offsets = byte_view(text)

    def byte_rate(flags: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
        return counts / np.maximum(np.diff(offsets), 1)

    return np.column_stack(
        [
            *features,
            word_rate(is_second_person),
            word_rate(strength * near_second_person),
            word_rate(tokens.per_word(pc.utf8_is_title(tokens.written))),
            word_rate(
                tokens.per_word(pc.and_(pc.utf8_is_upper(tokens.written), is_multichar))
            ),
            byte_rate(_IS_PUNCTUATION[data]),
            byte_rate(data == ord("!")),
            word_rate(is_obfuscated),
            word_rate(strength * is_obfuscated),
        ]
    )
