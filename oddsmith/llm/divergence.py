"""Pairwise L1 distances between the sources of each language, and their most distinctive terms.

Each source assigns every term of its language a smoothed probability (``share``), stored as an
integer scaled by 10^9. The distance between two sources is the L1 distance between these
distributions. The source-by-term matrix is sparse, and all zero counts of a source have the same
baseline probability (``floor``), so the dense matrix is never materialized. It is stored as
k^2-trees, one per non-empty strip of 32 sources (a ``band``) by 8,192 terms (a ``slab``). Sources
and terms are sorted by descending frequency, which clusters the zeros into large quadrants.

Since |p - q| = p + q - 2 min(p, q), a distance can be derived from the two total masses and their
overlap. Wherever the larger source has a zero count, the minimum is its floor, so the contribution
of empty quadrants and missing strips follows from their width. For the remaining cells, the trees
of two bands are traversed together for all their source pairs at once, with one task per strip.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import find_runs
from oddsmith.llm.batches import numbers, align_batches_to_groups
from oddsmith.llm.quadtree import (
    EMPTY_TREE,
    TILE_SIDE,
    STRIP_WIDTH,
    QuadTree,
    compute_overlaps,
)
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.term_counts import count_terms
from oddsmith.operators.frames import with_columns, project, summarise, top_per_group
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordered import with_row_numbers
from oddsmith.operators.sizes import repartition_for_parsing
from oddsmith.runtime import run_concurrently, get_shuffle_partitions

SCALE = 10**9

_GROUP_KEYS = ["lang", "source"]
_STRIP_SCHEMA = (
    "lang string, band bigint, slab bigint, bits binary, shares array<bigint>"
)
_PARTIAL_DISTANCE_SCHEMA = "lang string, source string, other string, part bigint"


class SourceAudit(NamedTuple):
    """Two reports keyed by ``lang`` and ``source``, each with a 1-based descending ``rank``.

    ``pairs`` holds the ``distance`` to every ``other`` source of the same language. ``terms`` holds
    the terms that are overrepresented in the source relative to its language, with the probability
    difference in ``excess``. Ties are broken by name.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> SourceAudit:
    """Compare the sources in ``docs`` (``text``, ``lang``, ``source``) using exact integer math.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its rows.
    Given N total occurrences of those terms, a term's scaled probability is
    1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)).

    Edge cases: a null text, language or source is treated as an empty string. Every row counts as
    a document, including duplicates, and is never truncated. A source with no terms still gets
    distances, which are 0 if the language's vocabulary is empty. Other columns are ignored. Empty
    input produces empty reports.
    """
    return _build_audit(
        *_get_counts_and_groups(docs), min_documents, smoothing, top_terms
    )


def compute_source_counts(docs: DataFrame) -> DataFrame:
    """Compute the term counts an audit needs, which can be persisted to avoid rescanning ``docs``.

    The result has ``count`` and ``documents`` for every ``lang``, ``source`` and ``term``, with no
    frequency cutoff, plus one row with a null term per source. Edge cases are handled as in
    ``audit_sources``.
    """
    counts, groups = _get_counts_and_groups(docs)
    return counts.unionByName(groups.distinct(), allowMissingColumns=True)


def audit_source_counts(
    source_counts: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> SourceAudit:
    """Audit a corpus from the union of ``compute_source_counts`` outputs for its parts.

    The result is identical to auditing all the parts together, so a growing corpus can be audited
    incrementally, even with different settings, by scanning only the new documents.
    """
    term_rows = source_counts.filter("term IS NOT NULL")
    counts = summarise(
        term_rows,
        ["term", *_GROUP_KEYS],
        count="sum(count)",
        documents="sum(documents)",
    )
    groups = source_counts.filter("term IS NULL").select(_GROUP_KEYS)
    return _build_audit(counts, groups, min_documents, smoothing, top_terms)


def _get_counts_and_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    sanitize_sql = "make_valid_utf8(coalesce(string({}), ''))".format
    cleaned = project(
        docs, **{name: sanitize_sql(name) for name in (*_GROUP_KEYS, "text")}
    )
    return count_terms(repartition_for_parsing(cleaned, "text")), cleaned.select(
        _GROUP_KEYS
    )


def _build_audit(
    counts: DataFrame,
    groups: DataFrame,
    min_documents: int,
    smoothing: int,
    top_terms: int,
) -> SourceAudit:
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    spark = counts.sparkSession
    with ScratchDir(spark) as scratch:
        matrix = _SparseTermMatrix(
            scratch, scratch.table(counts), groups, int(min_documents), int(smoothing)
        )
        pairs, terms = run_concurrently(
            spark,
            lambda: scratch.result(
                _compute_pairwise_distances(
                    matrix.sources, scratch.table(matrix.strips())
                )
            ),
            lambda: scratch.result(matrix.telling_terms(top_terms)),
        )
    return SourceAudit(pairs, terms)


class _SparseTermMatrix:
    """Sparse source-by-term probability matrix.

    ``cells`` holds the non-zero entries with their row and column indices. ``sources`` holds each
    source's row index, floor and total mass.
    """

    def __init__(
        self,
        scratch: ScratchDir,
        counts: DataFrame,
        groups: DataFrame,
        min_documents: int,
        smoothing: int,
    ):
        def probability_sql(count: str, total: str) -> str:
            numerator = f"CAST({count} + {smoothing} AS decimal(20)) * {SCALE}"
            return f"nvl(1 + {numerator} DIV nullif({total} + {smoothing} * n_terms, 0), 0)"

        term_totals = summarise(
            counts, ["term", "lang"], uses="sum(count)", documents="sum(documents)"
        )
        frequent_terms = scratch.table(
            with_columns(
                term_totals.filter(f"documents >= {min_documents}"), rarity="-uses"
            )
        )
        ranked_terms = with_row_numbers(frequent_terms, ["lang"], ["rarity", "term"])
        vocab = scratch.table(
            project(ranked_terms, "lang", "term", "uses", column="position - 1")
        )
        vocab_counts = scratch.table(
            join_lookup(counts.drop("documents"), vocab, ["term", "lang"])
        )

        all_source_counts = vocab_counts.select(*_GROUP_KEYS, "count").union(
            with_columns(groups, count="0L")
        )
        lang_totals = summarise(
            vocab, ["lang"], n_terms="count(*)", lang_uses="sum(uses)"
        )
        source_sizes = scratch.table(
            summarise(
                all_source_counts,
                _GROUP_KEYS,
                size="sum(count)",
                smallness="-sum(count)",
            )
            .join(lang_totals, "lang", "left")
            .fillna(0, ["n_terms"])
        )
        indexed_sources = with_columns(
            with_row_numbers(source_sizes, ["lang"], ["smallness", "source"]),
            row="position - 1",
        )
        indexed_sources = scratch.table(
            with_columns(indexed_sources, floor=probability_sql("0", "size"))
        )
        self.cells = with_columns(
            join_lookup(vocab_counts, indexed_sources, _GROUP_KEYS),
            share=probability_sql("count", "size"),
            lang_share=probability_sql("uses", "lang_uses"),
        )
        mass_above_floor = summarise(
            self.cells, _GROUP_KEYS, above_floor="sum(share - floor)"
        )
        sources_with_mass = with_columns(
            indexed_sources.join(mass_above_floor, _GROUP_KEYS, "left"),
            mass="n_terms * floor + nvl(above_floor, 0)",
        )
        self.sources = scratch.table(sources_with_mass)

    def telling_terms(self, top_terms: int) -> DataFrame:
        overrepresented = self.cells.filter("share > lang_share")
        scored_terms = project(
            overrepresented, *_GROUP_KEYS, "term", excess="share - lang_share"
        )
        return top_per_group(
            scored_terms, _GROUP_KEYS, "excess DESC, term", top_terms, "rank"
        )

    def strips(self) -> DataFrame:
        keys = ["lang", "band", "slab"]
        strip_cells = project(
            self.cells,
            *(
                "lang",
                f"row DIV {TILE_SIDE} AS band",
                f"column DIV {STRIP_WIDTH} AS slab",
            ),
            *(
                f"int(row % {TILE_SIDE}) AS row",
                f"int(column % {STRIP_WIDTH}) AS column",
                "share",
            ),
        )
        partitioned = strip_cells.repartition(*keys).sortWithinPartitions(*keys)
        return partitioned.mapInArrow(_build_trees, _STRIP_SCHEMA)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["lang", "band", "slab"]
    for batch in align_batches_to_groups(batches, *keys):
        cells = numbers(batch, "row", "column", "share")
        for start, length in zip(*find_runs(*numbers(batch, *keys))):
            tree = QuadTree.of(*(column[start : start + length] for column in cells))
            strip = (
                batch.select(keys).slice(start, 1).append_column("bits", [tree.bits])
            )
            yield strip.append_column("shares", pa.array([tree.values]))


def _compute_pairwise_distances(sources: DataFrame, strips: DataFrame) -> DataFrame:
    """Compute and rank the distances between all sources of each language.

    The output covers all pairs, so each band is joined with itself and every band of smaller sources.
    """
    bands = summarise(
        with_columns(sources, band=f"row DIV {TILE_SIDE}"),
        ["lang", "band"],
        members="sort_array(collect_list(struct(row, source, floor, mass)))",
        n_terms="max(n_terms)",
        last_band=f"max(group_rows - 1) DIV {TILE_SIDE}",
    )
    band_pairs = with_columns(
        bands, lower_band="explode(sequence(band, last_band))"
    ).join(
        project(bands, "lang", lower_band="band", lower_members="members"),
        ["lang", "lower_band"],
    )
    slabs_sql = f"explode(sequence(0L, greatest(n_terms - 1, 0) DIV {STRIP_WIDTH}))"
    upper_strips = project(strips, "lang", "band", "slab", upper="struct(bits, shares)")
    lower_strips = project(
        upper_strips, "lang", "slab", lower_band="band", lower="upper"
    )
    tasks = (
        with_columns(band_pairs, slab=slabs_sql)
        .join(upper_strips.hint("merge"), ["lang", "band", "slab"], "left")
        .filter("upper IS NOT NULL OR slab = 0")
        .join(lower_strips.hint("merge"), ["lang", "lower_band", "slab"], "left")
        .repartition(
            get_shuffle_partitions(sources.sparkSession),
            "lang",
            "band",
            "lower_band",
            "slab",
        )
    )
    partial_distances = tasks.mapInArrow(
        _compute_partial_distances, _PARTIAL_DISTANCE_SCHEMA
    )
    distances = summarise(
        partial_distances, [*_GROUP_KEYS, "other"], distance="sum(part)"
    )
    symmetric_distances = distances.selectExpr(
        "lang", "stack(2, source, other, other, source) AS (source, other)", "distance"
    )
    window_spec = "PARTITION BY lang, source ORDER BY distance DESC, other"
    return with_columns(symmetric_distances, rank=f"row_number() OVER ({window_spec})")


def _deserialize_tree(strip: pa.StructScalar) -> QuadTree:
    if not strip.is_valid:
        return EMPTY_TREE
    return QuadTree(strip["bits"].as_py(), strip["shares"].values.to_numpy())


def _compute_partial_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each strip's contribution to the distances. Slab 0 also adds the mass and floor terms."""
    for task in (task for batch in batches for task in batch.to_struct_array()):
        upper_sources, lower_sources = (
            task["members"].values,
            task["lower_members"].values,
        )
        (upper_rows, upper_floors, upper_masses), (
            lower_rows,
            lower_floors,
            lower_masses,
        ) = (
            [members.field(name).to_numpy() for name in ("row", "floor", "mass")]
            for members in (upper_sources, lower_sources)
        )
        upper_tree = _deserialize_tree(task["upper"])
        lower_tree = (
            upper_tree
            if task["band"] == task["lower_band"]
            else _deserialize_tree(task["lower"])
        )
        partial_distances = -2 * compute_overlaps(
            upper_tree, lower_tree, upper_floors, lower_floors
        )
        if task["slab"].as_py() == 0:
            partial_distances += (
                upper_masses - 2 * task["n_terms"].as_py() * upper_floors
            )[:, None] + lower_masses
        upper_idx, lower_idx = np.nonzero(upper_rows[:, None] < lower_rows)
        yield pa.record_batch(
            {
                "lang": pa.repeat(task["lang"], len(upper_idx)),
                "source": upper_sources.field("source").take(upper_idx),
                "other": lower_sources.field("source").take(lower_idx),
                "part": partial_distances[upper_idx, lower_idx],
            }
        )
