"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Index each set's rarest shingles (prefix filtering); a set that shares none has no match.
3. Cluster highly similar sets into families of bounded size, and re-key the index by family.
4. Probe the posting lists with block skipping, tiling long lists, to get candidate family pairs.
5. Derive all links for each candidate pair, and within each family, from the pivots' overlap.
6. Unless links are counted, first compare each family with two of its candidates. This connects
   large near-duplicate clusters, so the remaining pairs only compare members not yet connected.

See :mod:`oddsmith.llm.set_relations` for block skipping. Links are counted and merged into
components inside the task that finds them and are never materialized as rows, so a thousand
near-duplicates produce a thousand rows instead of half a million. Shingles are compared by 53-bit
hash and whole sets by 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
)
from oddsmith.llm.batches import (
    MAX_BATCH_BYTES,
    to_numpy_arrays,
    build_list_array,
    numbers,
    split_batches,
    align_batches_to_groups,
)
from oddsmith.llm.components import find_connected_components
from oddsmith.llm.corpus import select_texts_with_unique_ids
from oddsmith.llm.recurring_keys import Occurrences, find_recurring_keys
from oddsmith.llm.scratch import ScratchDir
from oddsmith.llm.set_relations import (
    SetFamily,
    JaccardThreshold,
    hamming_distance,
    stack_bitmaps,
    choose_pivots,
    iter_connected_components,
    parity_bitmap,
    probe_posting_lists,
    split_unconnected_parts,
)
from oddsmith.llm.shingle_order import ShingleOrder
from oddsmith.llm.words import byte_view
from oddsmith.operators.frames import with_columns, project, summarise, top_per_group
from oddsmith.runtime import share

FAMILY_SIZE = 1024
TILE_SIZE = 512
# A set counts as one member towards its family's size for every this many shingles, rounded up.
_SHINGLES_PER_MEMBER = 1024
_INITIAL_PARTNERS = 2
_FOUND_LINKS_SCHEMA = "found array<struct<set_id: long, links: long, root: long>>"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    family_size: int = FAMILY_SIZE,
    tile_size: int = TILE_SIZE,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set is its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two
    documents are linked if their similarity is at least ``threshold``. ``n_links`` counts a
    document's links, including exact duplicates, and ``component_id`` is the minimum id in its
    connected component. ``family_size`` and ``tile_size`` bound the work per step within a task and
    do not affect the result. Counting links takes time quadratic in the size of a cluster of
    distinct near-duplicates.

    Edge cases: null or wordless text has an empty set and no links, and very long text is not
    truncated. Rows that share a ``doc_id`` are deduplicated to the maximum text, and rows with a
    null id are dropped. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive."
        )
    docs = select_texts_with_unique_ids(docs)
    jaccard = JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    with ScratchDir(docs.sparkSession) as scratch:
        shingle_order = share(
            docs.sparkSession, ShingleOrder.learn(docs, shingle_words, scratch)
        )
        tasks = _JoinTasks(shingle_order, jaccard)
        signatures = scratch.table(
            docs.mapInArrow(
                tasks.sign,
                "doc_id long, size long, digest binary, prefix binary, bitmap binary",
            )
        )
        sets = scratch.table(
            summarise(
                signatures.filter("size > 0"),
                ["digest"],
                set_id="min(doc_id)",
                copies="count(*)",
                **{name: f"first({name})" for name in ("size", "prefix", "bitmap")},
            )
        )
        index = scratch.table(_build_prefix_index(sets, tasks))
        members = scratch.table(
            _assign_families(index, sets, tasks, family_size, scratch)
        )
        pairs = scratch.table(
            _find_candidate_family_pairs(index, members, tasks, tile_size, scratch)
        )
        families = scratch.table(_encode_families(docs, members, pairs, tasks, scratch))
        find_links = _find_all_links if count_links else _find_spanning_links
        result = _join_links_to_documents(
            signatures, sets, find_links(families, pairs, tasks, scratch), scratch
        )
        return scratch.result(result if count_links else result.drop("n_links"))


def _build_prefix_index(sets: DataFrame, tasks: _JoinTasks) -> DataFrame:
    """Build the inverted index (``key``, ``set_id``, ``size``, ``reach``) without singleton keys."""
    total_shingles = sets.selectExpr("coalesce(sum(size), 0)").first()[0]
    prefixes = sets.select("set_id", "size", "prefix")
    postings = find_recurring_keys(
        prefixes, tasks.prefixes, tasks.jaccard.prefix_length(total_shingles)
    )
    return project(
        postings,
        "key",
        set_id="doc_id",
        size="shiftright(place, 32)",
        reach=f"place % {2**32}",
    )


def _assign_families(
    index: DataFrame,
    sets: DataFrame,
    tasks: _JoinTasks,
    family_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Assign a ``family`` to each indexed set, blocking on the key of its longest posting list."""
    list_lengths = scratch.table(summarise(index, ["key"], length="count(*)"))
    longest_key_expr = f"max_by(key, shiftleft(least(length, {2**31 - 1}), 32) + reach)"
    blocking_keys = scratch.table(
        summarise(
            index.join(list_lengths, "key"),
            ["set_id"],
            key=longest_key_expr,
            size="first(size)",
        )
    )
    load_expr = f"sum(ceil(size / {_SHINGLES_PER_MEMBER}))"
    salt_counts = scratch.table(
        summarise(
            blocking_keys, ["key"], salts=f"ceil({load_expr} / {int(family_size)})"
        )
    )
    salted_keys = project(
        blocking_keys.join(salt_counts, "key"),
        "set_id",
        meeting="xxhash64(key, pmod(xxhash64(set_id), salts))",
    )
    salted_sets = salted_keys.join(
        sets.select("set_id", "copies", "size", "bitmap"), "set_id"
    )
    return _repartition_and_sort(salted_sets, "meeting", "set_id").mapInArrow(
        tasks.form_families,
        "set_id long, copies long, size long, bitmap binary, family long, distance long",
    )


def _find_candidate_family_pairs(
    index: DataFrame,
    members: DataFrame,
    tasks: _JoinTasks,
    tile_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return pairs of distinct families that may have similar members; ``one`` has lower weight."""
    set_postings = index.join(members.select("set_id", "family"), "set_id")
    family_postings = scratch.table(
        summarise(set_postings, ["key", "family"], size="min(size)", reach="max(reach)")
    )
    list_lengths = scratch.table(
        summarise(family_postings, ["key"], length="count(*)").filter("length > 1")
    )
    family_stats = summarise(
        members,
        ["family"],
        radius="max(distance)",
        largest="max(size)",
        weight="max(size) + sum(distance)",
    )
    pivots = members.filter("set_id = family").select("family", "bitmap")
    family_summaries = scratch.table(family_stats.join(pivots, "family"))

    # Split long posting lists into chunks and compare each pair of chunks in its own tile.
    num_chunks_expr = f"ceil(length / {int(tile_size)})"
    replicated = with_columns(
        family_postings.join(list_lengths, "key").join(family_summaries, "family"),
        own=f"pmod(xxhash64(family), {num_chunks_expr})",
        met=f"explode(sequence(0, {num_chunks_expr} - 1))",
    )
    tiles = project(
        replicated,
        *(
            "family",
            "size",
            "reach",
            "radius",
            "largest",
            "weight",
            "bitmap",
            "own",
            "met",
        ),
        tile="xxhash64(key, least(own, met), greatest(own, met))",
    )
    return (
        _repartition_and_sort(tiles, "tile")
        .mapInArrow(tasks.probe, "one long, other long")
        .distinct()
    )


def _encode_families(
    docs: DataFrame,
    members: DataFrame,
    pairs: DataFrame,
    tasks: _JoinTasks,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each family's internal links (``found``) and, if it is paired, its ``fields``."""
    multi_member_families = project(
        members.filter("set_id != family"), "family", paired="false"
    )
    paired_families = project(pairs, family="explode(array(one, other))", paired="true")
    required_families = summarise(
        multi_member_families.union(paired_families), ["family"], paired="max(paired)"
    )
    required_members = project(
        members.join(required_families, "family"),
        "family",
        "copies",
        "paired",
        doc_id="set_id",
    )
    return _repartition_and_sort(
        docs.join(scratch.table(required_members), "doc_id"), "family", "doc_id"
    ).mapInArrow(
        tasks.encode, f"family long, fields array<array<long>>, {_FOUND_LINKS_SCHEMA}"
    )


def _find_cross_family_links(
    families: DataFrame, pairs: DataFrame, tasks: _JoinTasks
) -> DataFrame:
    """Find links between paired families, given their members' component labels in ``roots``."""
    packed = project(
        families.filter("fields IS NOT NULL"), "family", own="fields || array(roots)"
    )
    # Join the higher-weight family last so that it is shuffled once instead of once per pair.
    joined_pairs = pairs.join(project(packed, one="family", ours="own"), "one").join(
        project(packed, other="family", theirs="own"), "other"
    )
    links = joined_pairs.select("ours", "theirs").mapInArrow(
        tasks.compare, _FOUND_LINKS_SCHEMA
    )
    return links.selectExpr("inline(found)")


def _find_all_links(
    families: DataFrame, pairs: DataFrame, tasks: _JoinTasks, scratch: ScratchDir
) -> DataFrame:
    """Return the link count and a connected ``root`` for each set and each family it links to."""
    cross_links = _find_cross_family_links(
        with_columns(families, roots="fields[0]"), pairs, tasks
    )
    return scratch.table(cross_links.union(families.selectExpr("inline(found)")))


def _find_spanning_links(
    families: DataFrame, pairs: DataFrame, tasks: _JoinTasks, scratch: ScratchDir
) -> DataFrame:
    """Find enough links to produce the same connected components as the full set of links."""
    endpoints = with_columns(pairs, family="explode(array(one, other))")
    sampled_pairs = top_per_group(
        endpoints, ["family"], "xxhash64(family, one, other)", _INITIAL_PARTNERS, "turn"
    )
    links = _find_all_links(
        families, sampled_pairs.select(pairs.columns).distinct(), tasks, scratch
    )
    remaining_pairs = scratch.table(
        pairs.join(sampled_pairs, pairs.columns, "left_anti")
    )
    if remaining_pairs.isEmpty():
        return links

    roots = find_connected_components(
        project(links, one="set_id", other="root"), scratch
    )
    members = project(families, "family", node="explode(fields[0])").join(
        roots, "node", "left"
    )
    labels = scratch.table(
        summarise(
            with_columns(members, root="coalesce(root, node)"),
            ["family"],
            roots="sort_array(collect_list(struct(node, root))).root",
            only_root="IF(min(root) = max(root), min(root), NULL)",
        )
    )
    for side in pairs.columns:
        remaining_pairs = remaining_pairs.join(
            project(labels, **{side: "family", f"{side}_root": "only_root"}), side
        )
    unconnected_pairs = remaining_pairs.filter(
        "(one_root = other_root) IS NOT TRUE"
    ).select(pairs.columns)
    known_links = project(
        roots, set_id="explode(array(node, root))", links="1L", root="root"
    )
    return scratch.table(
        known_links.union(
            _find_cross_family_links(
                families.join(labels, "family"), unconnected_pairs, tasks
            )
        )
    )


def _join_links_to_documents(
    signatures: DataFrame, sets: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    roots = find_connected_components(
        project(links, one="set_id", other="root"), scratch
    )
    link_counts = summarise(links, ["set_id"], links="sum(links)")
    per_set = project(
        sets.join(link_counts, "set_id", "left").join(
            roots.toDF("set_id", "root"), "set_id", "left"
        ),
        "digest",
        root="coalesce(root, set_id)",
        links="coalesce(links, 0) + copies - 1",
    )
    return project(
        signatures.join(scratch.table(per_set.filter("links > 0")), "digest", "left"),
        "doc_id",
        n_shingles="size",
        component_id="coalesce(root, doc_id)",
        n_links="coalesce(links, 0)",
    )


def _repartition_and_sort(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *sort_cols)


@dataclass(frozen=True)
class _JoinTasks:
    """Executor-side steps of the join, each consuming an iterator of Arrow batches."""

    order: Broadcast[ShingleOrder]
    jaccard: JaccardThreshold

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each set's signature. The full set is recomputed later if it has a candidate."""
        for batch in split_batches(batches):
            sets = self.order.value.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": list(map(len, sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, sets)),
                    "prefix": [
                        shingles[: self.jaccard.prefix_length(len(shingles))].tobytes()
                        for shingles in sets
                    ],
                    "bitmap": list(map(parity_bitmap, sets)),
                }
            )

    def prefixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Emit one posting per prefix shingle, with set size and reach packed into its position."""
        for batch in split_batches(batches, "prefix"):
            data, offsets = byte_view(batch["prefix"])
            counts = np.diff(offsets) // 8
            set_ids, sizes = (
                np.repeat(column, counts) for column in numbers(batch, "set_id", "size")
            )
            positions = sizes << 32 | self.jaccard.reach(
                sizes, concat_ranges(0, counts)
            )
            yield Occurrences(
                mix64(data.view(np.uint64)),
                set_ids,
                positions,
                np.ones(len(sizes), bool),
            )

    def form_families(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Cluster the sets of each salted key around pivots. The family id is the pivot's id."""
        for batch in align_batches_to_groups(batches, "meeting"):
            salted_keys, set_ids, sizes = numbers(batch, "meeting", "set_id", "size")
            bitmaps = stack_bitmaps(byte_view(batch["bitmap"])[0])
            families = np.empty_like(set_ids)
            distances = np.empty_like(sizes)
            for start, count in zip(*find_runs(salted_keys)):
                rows = slice(start, start + count)
                pivots, distances[rows] = choose_pivots(
                    bitmaps[rows], sizes[rows], self.jaccard
                )
                families[rows] = set_ids[rows][pivots]
            passthrough_cols = {
                name: batch[name] for name in ("set_id", "copies", "size", "bitmap")
            }
            yield pa.record_batch(
                {**passthrough_cols, "family": families, "distance": distances}
            )

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the family pairs in each tile that pass the positional and bitmap filters."""
        for batch in align_batches_to_groups(batches, "tile"):
            tiles, families, sizes, reaches = numbers(
                batch, "tile", "family", "size", "reach"
            )
            radii, max_sizes, chunk_ids, partner_chunk_ids = numbers(
                batch, "radius", "largest", "own", "met"
            )
            bitmaps = stack_bitmaps(byte_view(batch["bitmap"])[0])
            weight_ranks = np.argsort(np.lexsort(numbers(batch, "family", "weight")))
            for left, right in probe_posting_lists(
                lengths_to_row_indices(find_runs(tiles)[1]), sizes, reaches
            ):
                left, right = (
                    rows[partner_chunk_ids[left] == chunk_ids[right]]
                    for rows in (left, right)
                )
                min_distances = (
                    hamming_distance(bitmaps[left], bitmaps[right])
                    - radii[left]
                    - radii[right]
                )
                is_candidate = self.jaccard.allows(
                    min_distances, max_sizes[left] + max_sizes[right]
                )
                left, right = left[is_candidate], right[is_candidate]
                in_order = weight_ranks[left] < weight_ranks[right]
                pairs = families[np.where(in_order, [left, right], [right, left])]
                candidates = pa.table({"one": pairs[0], "other": pairs[1]})
                yield from candidates.group_by(["one", "other"], False).aggregate(
                    []
                ).to_batches()

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each family's internal links and, if it is paired, its pivot and member deltas."""
        for batch in align_batches_to_groups(batches, "family"):
            family_ids, set_ids, copies, is_paired = numbers(
                batch, "family", "doc_id", "copies", "paired"
            )
            bounds = lengths_to_offsets(find_runs(family_ids)[1])
            for family_slice in slice_by_weight(
                np.diff(byte_view(batch["text"])[1][bounds]), MAX_BATCH_BYTES
            ):
                starts, ends = bounds[:-1][family_slice], bounds[1:][family_slice]
                sets = iter(self.order.value.sets(batch["text"][starts[0] : ends[-1]]))
                families = [
                    SetFamily.of(
                        set_ids[rows], copies[rows], [next(sets) for _ in rows]
                    )
                    for rows in map(np.arange, starts, ends)
                ]
                fields = [
                    list(family) if is_paired[start] else None
                    for start, family in zip(starts, families)
                ]
                yield pa.record_batch(
                    {
                        "family": family_ids[starts],
                        "fields": pa.array(fields, pa.list_(pa.list_(pa.int64()))),
                        "found": self._found(zip(families, families)),
                    }
                )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the links between each pair of families, skipping those in their main component."""

        def split_pair(*sides: pa.ListScalar) -> list[tuple[SetFamily, SetFamily]]:
            (*left_fields, left_roots), (*right_fields, right_roots) = (
                to_numpy_arrays(side.values) for side in sides
            )
            return split_unconnected_parts(
                SetFamily(*left_fields),
                left_roots,
                SetFamily(*right_fields),
                right_roots,
            )

        for batch in batches:
            pairs = chain.from_iterable(map(split_pair, *batch.columns))
            yield pa.record_batch({"found": self._found(pairs)})

    def _found(self, pairs: Iterable[tuple[SetFamily, SetFamily]]) -> pa.ListArray:
        """Return each pair's linked members with their link count and minimum connected id."""
        chunks, lengths = [np.empty((3, 0), np.int64)], []
        for left, right in pairs:
            links = left.links(right, self.jaccard)
            lengths.append(0)
            for rows, columns in iter_connected_components(links):
                root = min(left.set_ids[rows].min(), right.set_ids[columns].min())
                sides = [(left.set_ids[rows], links[rows] @ right.copies)]
                if right is not left:
                    sides.append(
                        (right.set_ids[columns], left.copies @ links[:, columns])
                    )
                for set_ids, counts in sides:
                    chunks.append(
                        np.stack([set_ids, counts, np.full(len(set_ids), root)])
                    )
                    lengths[-1] += len(set_ids)
        flat = pa.StructArray.from_arrays(
            np.hstack(chunks), ["set_id", "links", "root"]
        )
        return build_list_array(flat, np.array(lengths, np.int64))
