"""Part-of-speech tagging with a hidden Markov model (HMM) initialised from a lexicon.

The hidden states are the word classes. A word in the lexicon is observed as its class. Any other
word is observed as its suffix, with a class prior estimated from the lexicon words that share that
suffix. Expectation-maximisation (EM) over all texts then learns the transition probabilities and
refines the prior; executors return only expected counts. The model size is bounded by the lexicon
size, which is validated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.frames import project, summarise
from oddsmith.operators.summing import sum_arrays
from oddsmith.runtime import CheckpointedTable, share
from oddsmith.sources.versions import VersionedOutput, read_document, write_json
from oddsmith.text.cleaning import MAX_BROADCAST_WORDS, endings
from oddsmith.text.markov import ExpectedCounts, HiddenMarkovModel, normalise

MAX_SUFFIX_LENGTH = 4
MIN_WORDS_PER_SUFFIX = 5
# Pseudo-count for smoothing a suffix's class distribution towards that of the next shorter suffix.
BACKOFF_WORDS = 20
# Weight of the lexicon prior in a suffix's class distribution, relative to 1 for the whole corpus.
LIST_WEIGHT = 1.0
MAX_ITERATIONS = 20
# Convergence threshold for the change in log likelihood per token.
TOLERANCE = 1e-4

_TOKENS_PER_BATCH = 2**18


@dataclass(frozen=True, eq=False)
class WordEncoder:
    """Encodes a word as an HMM symbol: its lexicon class if any, else its longest known suffix."""

    classes: list[str]
    words: pa.Array
    word_classes: np.ndarray
    endings: pa.Array

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol ID of each token. Suffix IDs start after the class IDs."""
        encoded = tokens.dictionary_encode()
        distinct_tokens = encoded.dictionary
        # Default to the empty suffix at index 0, which matches every word.
        suffix_idx = pa.repeat(pa.scalar(0, pa.int32()), len(distinct_tokens))
        for length in range(1, MAX_SUFFIX_LENGTH + 1):
            longer_idx = pc.index_in(
                pc.utf8_slice_codeunits(distinct_tokens, -length), self.endings
            )
            suffix_idx = pc.coalesce(longer_idx, suffix_idx)
        word_idx = pc.index_in(distinct_tokens, self.words).fill_null(-1).to_numpy()
        suffix_symbols = len(self.classes) + suffix_idx.to_numpy()
        symbol_ids = np.where(
            word_idx >= 0, self.word_classes[word_idx], suffix_symbols
        )
        return symbol_ids[encoded.indices.to_numpy()].astype(np.int32)


def _iter_token_batches(texts: pa.ListArray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield flattened tokens in batches of whole texts, with a mask of each text's first token."""
    lengths = pc.list_value_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    tokens = texts.flatten()
    is_first = np.zeros(len(tokens), bool)
    is_first[starts] = True
    batch_starts = starts[
        np.unique(starts // _TOKENS_PER_BATCH, return_index=True)[1]
    ].tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(tokens)]):
        yield tokens[start:end], is_first[start:end]


def _to_list_array(texts: pa.ListArray, values: pa.Array | np.ndarray) -> pa.ListArray:
    end_offsets = pc.list_value_length(texts).fill_null(0).to_numpy().cumsum()
    return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), values)


@dataclass(frozen=True, eq=False)
class Tagger:
    """A fitted HMM tagger, with the corpus log likelihood recorded before each EM update."""

    spelling: WordEncoder
    model: HiddenMarkovModel
    log_likelihoods: tuple[float, ...] = ()

    def classes_of(self, words: Column | str) -> Column:
        """Map an array column of lower-case words to an array of their predicted classes."""
        broadcast = share(SparkSession.active(), (self.spelling, self.model))

        @F.arrow_udf("array<string>")
        def word_classes(texts: pa.Array) -> pa.Array:
            encoder, model = broadcast.value
            paths = [
                model.likeliest_states(encoder.symbols(tokens), is_first)
                for tokens, is_first in _iter_token_batches(texts)
            ]
            states = np.concatenate([np.zeros(0, int), *paths])
            return _to_list_array(texts, pa.array(encoder.classes).take(states))

        return word_classes(words)

    def save(self, path: str) -> None:
        """Save the lexicon, suffixes and model parameters as a single JSON document."""
        spark = SparkSession.active()
        encoder = self.spelling
        document = {
            "classes": encoder.classes,
            "words": dict(zip(encoder.words.tolist(), encoder.word_classes.tolist())),
            "endings": encoder.endings.tolist(),
            "model": [param.tolist() for param in self.model],
            "log_likelihoods": self.log_likelihoods,
        }
        with VersionedOutput(spark, path).publish() as version_dir:
            write_json(spark, version_dir, "model.json", document)

    @classmethod
    def load(cls, path: str) -> Tagger:
        """Load the latest version of the tagger saved at ``path``."""
        spark = SparkSession.active()
        saved = read_document(
            spark, VersionedOutput(spark, path).current_folder(), "model.json"
        )
        words = pa.array(list(saved["words"]))
        class_ids = np.array(list(saved["words"].values()))
        encoder = WordEncoder(
            saved["classes"], words, class_ids, pa.array(saved["endings"])
        )
        model = HiddenMarkovModel(*map(np.array, saved["model"]))
        return cls(encoder, model, tuple(saved["log_likelihoods"]))


def train_tagger(
    texts_df: DataFrame, lexicon_df: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> Tagger:
    """Train a tagger on the ``words`` array column of ``texts_df``, initialised from a lexicon.

    ``lexicon_df`` has one row per word with its class, and must have 1 to ``max_words`` rows.
    """
    encoder, suffix_priors = _init_from_lexicon(lexicon_df, max_words)
    broadcast = share(texts_df.sparkSession, encoder)
    n_classes = len(encoder.classes)

    @F.arrow_udf("array<int>")
    def encode_words(texts: pa.Array) -> pa.Array:
        return _to_list_array(texts, broadcast.value.symbols(texts.flatten()))

    # With uniform transitions, the first E-step reproduces the lexicon priors.
    uniform = np.full((n_classes, n_classes), 1 / n_classes)
    tagger = Tagger(
        encoder,
        HiddenMarkovModel(
            uniform[0], uniform, np.vstack([np.eye(n_classes), suffix_priors])
        ),
    )
    with CheckpointedTable(
        texts_df.select(encode_words("words").alias("symbols")), cache=True
    ) as encoded:
        for iteration in range(MAX_ITERATIONS):
            counts, history = (
                _compute_expected_counts(encoded, tagger.model),
                tagger.log_likelihoods,
            )
            history += (counts.log_likelihood.item(),) if iteration else ()
            tagger = replace(
                tagger,
                model=_maximisation_step(counts, suffix_priors),
                log_likelihoods=history,
            )
            delta = abs(history[-1] - history[-2]) if len(history) > 1 else np.inf
            if delta <= TOLERANCE * counts.emission.sum():
                break
    return tagger


def _init_from_lexicon(
    lexicon_df: DataFrame, max_words: int
) -> tuple[WordEncoder, np.ndarray]:
    """Build the word encoder and estimate each suffix's class prior from the lexicon."""
    entries = (
        lexicon_df.select("word", "word_class")
        .limit(max_words + 1)
        .toArrow()
        .combine_chunks()
    )
    if not 1 <= len(entries) <= max_words:
        raise ValueError(f"The tagger needs between 1 and {max_words} known words.")
    classes = sorted(pc.unique(entries["word_class"]).tolist())

    suffixes_df = project(
        lexicon_df, "word_class", ending=endings("word", MAX_SUFFIX_LENGTH)
    )
    class_counts_df = summarise(suffixes_df, ["ending", "word_class"], n="count(*)")
    suffix_counts_df = summarise(
        class_counts_df,
        ["ending"],
        n="sum(n)",
        by_class="map_from_entries(collect_list((word_class, n)))",
    )
    frequent_suffixes = suffix_counts_df.filter(
        f"n >= {MIN_WORDS_PER_SUFFIX} OR ending = ''"
    ).collect()
    priors: dict[str, np.ndarray] = {}
    for suffix, _, by_class in sorted(
        frequent_suffixes, key=lambda row: (len(row.ending), row.ending)
    ):
        word_counts = np.array([by_class.get(name, 0) for name in classes])
        priors[suffix] = normalise(
            word_counts + (BACKOFF_WORDS * priors[suffix[1:]] if suffix else 0)
        )

    class_ids = pc.index_in(entries["word_class"], pa.array(classes)).to_numpy()
    encoder = WordEncoder(
        classes, entries["word"].chunk(0), class_ids, pa.array(list(priors))
    )
    return encoder, np.array(list(priors.values()))


def _compute_expected_counts(
    encoded: CheckpointedTable, model: HiddenMarkovModel
) -> ExpectedCounts:
    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for symbols, is_first in _iter_token_batches(batch["symbols"]):
            yield from enumerate(model.expected_counts(symbols.to_numpy(), is_first))

    shapes = [*(param.shape for param in model), (1,)]
    sums = sum_arrays(
        encoded.rows, count_batch, sum(param.size for param in model), encoded.tasks
    )
    return ExpectedCounts(
        *(sums.get(i, np.zeros(shape)).reshape(shape) for i, shape in enumerate(shapes))
    )


def _maximisation_step(
    counts: ExpectedCounts, suffix_priors: np.ndarray
) -> HiddenMarkovModel:
    """Re-estimate the model with add-one smoothing, so that no path gets zero probability."""
    n_classes = len(counts.start)
    suffix_totals = counts.emission[n_classes:].sum(axis=1, keepdims=True)
    emission_counts = np.vstack(
        [
            counts.emission[:n_classes] + np.eye(n_classes),
            (counts.emission[n_classes:] + LIST_WEIGHT * suffix_totals * suffix_priors)
            / (1 + LIST_WEIGHT)
            + suffix_priors,
        ]
    )
    return HiddenMarkovModel(
        normalise(counts.start + 1),
        normalise(counts.transition + 1),
        normalise(emission_counts, axis=0),
    )
