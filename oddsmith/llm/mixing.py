"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A document's size is its word count. The mixture has a word budget that is split across sources by
weight. No source is repeated more than ``max_epochs`` times: a source that would exceed the cap is
clamped, and its excess is redistributed to the others by weight until none exceeds it.

A source with a target of 2.4 epochs contributes every document twice, plus a third copy of the
first documents in a seeded hash order, up to 0.4 of its size. It therefore misses its target by at
most half a document. The cutoff is a single hash value per source, so no text is shuffled.

Edge cases: null text has size 0, and a very long text is included whole or not at all. A null
source is treated like any other, and a source with no positive weight or no words contributes
nothing. Rows are not deduplicated. Rows with equal sampling hashes (``draw``), such as those with a
duplicate or null ``doc_id``, get the same number of copies. Empty input returns an empty mixture.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.corpus import WORD_PATTERN
from oddsmith.llm.scratch import ScratchDir
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import materialize

# Adds a ``weight`` column to a DataFrame with one row per source (``source``, ``source_size``).
WeightFunction = Callable[[DataFrame], DataFrame]

# Each source's cutoff is found by radix selection on the hash: first byte, first two bytes, then
# the full value. As a result, only about 1/65,536 of a source is ever sorted.
_IGNORED_BITS = (56, 48, 0)


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0."""
    weight_col: Column = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight_col = weight_col.when(F.col("source").eqNullSafe(source), float(value))
    return lambda sources: sources.withColumn("weight", weight_col.otherwise(0.0))


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    weight_literals = ", ".join(f"{float(weight)}D" for weight in cycle)
    index_expr = f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(cycle)}"
    return lambda sources: with_columns(
        sources, weight=f"array({weight_literals})[{index_expr}]"
    )


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: weight function, budget as a fraction of all words, epoch cap and seed."""

    weighing: WeightFunction
    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return the allocation for each input row.

        Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
        """
        doc_sizes = materialize(self._sized(docs, doc_id="doc_id"))
        columns = "doc_id", "source", "size", "source_size", "target", "copies"
        return _with_copy_counts(doc_sizes, self._plan(doc_sizes)).select(*columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per copy, numbered from 1 in a new or overwritten ``epoch`` column."""
        with ScratchDir(docs.sparkSession) as scratch:
            plan = self._plan(scratch.table(self._sized(docs)))
        selected = _with_copy_counts(self._sized(docs, row="struct(*)"), plan).filter(
            "copies > 0"
        )
        repeated = project(selected, "row", epoch="explode(sequence(1, copies))")
        row_with_epoch = F.col("row").withField("epoch", F.col("epoch"))
        return repeated.select(row_with_epoch.alias("row")).select("row.*")

    def _sized(self, docs: DataFrame, **extra_cols: str) -> DataFrame:
        return project(
            docs,
            **extra_cols,
            source="string(source)",
            source_key="coalesce(concat('=', source), '')",
            size=f"bigint(coalesce(regexp_count(text, r'{WORD_PATTERN}'), 0))",
            draw=f"xxhash64({int(self.seed)}L, doc_id)",
        )

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's size, target, full epoch count and partial-epoch hash cutoff."""
        with ScratchDir(doc_sizes.sparkSession) as scratch:
            source_sizes = summarise(
                doc_sizes, ["source_key", "source"], source_size="sum(size)"
            )
            sources = scratch.table(
                project(
                    self.weighing(source_sizes),
                    "source_key",
                    "source_size",
                    weight="greatest(nanvl(double(weight), 0D), 0D)",
                    cap=f"source_size * {float(self.max_epochs)}D",
                )
            )
            words_per_weight = _solve_words_per_weight(sources, self.budget_share)
            targets = with_columns(
                sources, target=f"least(cap, weight * {words_per_weight}D)"
            )
            targets = with_columns(
                targets, epochs="int(coalesce(try_divide(target, source_size), 0))"
            )
            cutoffs = _compute_partial_epoch_cutoffs(doc_sizes, targets, scratch)
            return scratch.result(targets.join(cutoffs, "source_key", "left"))


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Return the number of words allocated per unit of weight to unclamped sources."""
    words_per_weight, prev_clamped_count = 0.0, -1
    while True:
        is_clamped = f"cap < weight * {words_per_weight}D"
        stats = summarise(
            sources,
            [],
            clamped=f"count_if({is_clamped})",
            budget=f"sum(source_size) * {float(budget_share)}D - sum(IF({is_clamped}, cap, 0))",
            weight=f"sum(IF({is_clamped}, 0, weight))",
        ).first()
        if stats.clamped == prev_clamped_count or not stats.weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, stats.budget / stats.weight)
        prev_clamped_count = stats.clamped


def _compute_partial_epoch_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each source's hash cutoff, keeping documents at least half within its partial epoch."""
    remaining_words = project(
        targets, "source_key", stretch="0L", wanted="target - epochs * source_size"
    )
    parent_bucket_expr = "0L"
    for bits in _IGNORED_BITS:
        bucket_expr = f"shiftright(draw, {bits})"
        bucketed = project(
            doc_sizes,
            "source_key",
            "size",
            stretch=parent_bucket_expr,
            part=bucket_expr,
        )
        candidates = join_lookup(
            bucketed, scratch.table(remaining_words), ["source_key", "stretch"]
        )
        bucket_totals = with_columns(
            summarise(candidates, ["source_key", "wanted", "part"], words="sum(size)"),
            wanted="wanted - sum(words) OVER (PARTITION BY source_key ORDER BY part) + words",
        )
        cutoff_buckets = bucket_totals.filter("wanted > 0 AND wanted <= words")
        remaining_words = project(
            cutoff_buckets, "source_key", "wanted", stretch="part"
        )
        parent_bucket_expr = bucket_expr
    cutoff_expr = "IF(2 * wanted >= words, part, try_subtract(part, 1))"
    return project(cutoff_buckets, "source_key", cutoff=cutoff_expr)


def _with_copy_counts(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    joined = join_lookup(doc_sizes, plan, ["source_key"])
    return with_columns(joined, copies="epochs + IF(draw <= cutoff, 1, 0)")
