"""Lemmatisation of out-of-vocabulary words using suffix rules learned from a lexicon.

Each word-lemma pair yields a rule: strip some trailing characters, then append others. The rules
are stored in a suffix trie, represented as a table with one row per node. Each node takes the most
frequent rule among the words with its suffix, and is pruned if its parent has the same rule. A word
uses the rule of its longest matching suffix. Training and inference use joins and aggregations, so
neither the lexicon nor the vocabulary has to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.frames import with_columns, project, summarise, top_per_group
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import run_concurrently
from oddsmith.sources.versions import VersionedOutput
from oddsmith.text.cleaning import endings

MAX_SUFFIX_LENGTH = 10
# Rules supported by fewer words are treated as irregular forms and discarded.
MIN_SUPPORT = 2

_SCHEMAS = {
    "known": "word string, lemma string",
    "rules": "ending string, cut int, added string, support bigint",
}


@dataclass(frozen=True)
class Lemmatiser:
    """A lookup table of ``known`` words and lemmas, with suffix ``rules`` for all other words."""

    known: DataFrame
    rules: DataFrame

    @classmethod
    def learn(cls, known: DataFrame) -> Lemmatiser:
        """Learn rules from one row per ``word`` with its ``lemma``. Ties go to the smaller edit."""
        is_common_prefix = "n -> left(word, n) = left(lemma, n)"
        prefix_length = (
            f"array_max(filter(sequence(0, length(word)), {is_common_prefix}))"
        )
        edits = with_columns(
            known,
            cut=f"length(word) - {prefix_length}",
            added=f"substr(lemma, {prefix_length} + 1)",
        )
        rule_columns = ["cut", "added"]
        order_by = "support DESC, cut, length(added), added"
        suffixes = with_columns(edits, ending=endings("word", MAX_SUFFIX_LENGTH))
        rule_counts = summarise(suffixes, ["ending", *rule_columns], support="count(*)")
        best_rules = top_per_group(rule_counts, ["ending"], order_by, 1, "place")
        # A rule that strips more characters than the suffix has belongs to a deeper node.
        nodes = best_rules.filter(f"cut <= length(ending) AND support >= {MIN_SUPPORT}")
        children = with_columns(
            nodes, parent="IF(ending = '', NULL, substr(ending, 2))"
        )
        parents = project(nodes, *rule_columns, parent="ending")
        pruned_trie = children.join(parents, ["parent", *rule_columns], "left_anti")
        return cls(
            known.select("word", "lemma"),
            pruned_trie.select("ending", *rule_columns, "support"),
        )

    def base_forms(self, vocabulary: DataFrame) -> DataFrame:
        """Return the ``lemma`` of each distinct ``word``, skipping rules that strip it entirely."""
        suffixes = project(
            vocabulary, "word", ending=endings("word", MAX_SUFFIX_LENGTH)
        )
        matching_rules = join_lookup(suffixes, self.rules, ["ending"]).filter(
            "cut < length(word)"
        )
        lemma_expr = "left(word, length(word) - cut) || added"
        predictions = summarise(
            matching_rules, ["word"], guess=f"max_by({lemma_expr}, length(ending))"
        )
        joined = (
            vocabulary[["word"]]
            .join(predictions, "word", "left")
            .join(self.known, "word", "left")
        )
        return project(joined, "word", lemma="coalesce(lemma, guess, word)")

    def with_lemmas(self, tokens: DataFrame) -> DataFrame:
        """Add a ``lemma`` column to rows with a lower-case ``word``, which need not be unique."""
        vocabulary = tokens.select("word").distinct()
        return join_lookup(tokens, self.base_forms(vocabulary), ["word"], "left")

    def save(self, path: str) -> None:
        """Save the known words and the rules as Parquet tables."""
        spark = self.known.sparkSession
        with VersionedOutput(spark, path).publish() as folder:
            run_concurrently(
                spark,
                lambda: self.known.write.parquet(f"{folder}/known"),
                lambda: self.rules.write.parquet(f"{folder}/rules"),
            )

    @classmethod
    def load(cls, path: str) -> Lemmatiser:
        """Load the most recently saved lemmatiser from ``path``."""
        spark = SparkSession.active()
        folder = VersionedOutput(spark, path).current_folder()
        return cls(
            *(
                spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}")
                for name in _SCHEMAS
            )
        )
