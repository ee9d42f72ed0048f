"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by a 64-bit hash, and a directory maps key prefixes to buckets. A bucket that
would overflow is split on its next bit, and the directory doubles when that exceeds its depth
(Fagin et al., 1979). Each writer task (``owner``) handles a range of buckets and writes them as one
Parquet file. Hash collisions are resolved by chaining and byte comparison, so correctness never
depends on the hash.

The index can be persisted and updated incrementally, rewriting only the files that receive new
texts. Each input batch is deduplicated before the shuffle, so a writer receives a text at most once
per batch regardless of skew, and never receives the ids of all its duplicates.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.arrays import find_runs, starts_run
from oddsmith.llm.batches import (
    iter_bytes,
    numbers,
    split_batches,
    align_batches_to_groups,
)
from oddsmith.llm.corpus import select_texts_with_unique_ids
from oddsmith.llm.scratch import ScratchDir, releasing_shuffles
from oddsmith.operators.frames import with_columns, summarise, union_all
from oddsmith.sources.files import HadoopDirectory

BUCKET_BYTES = 32 * 2**20
# The directory is broadcast, so cap it at about four million slots; beyond that, buckets just grow.
MAX_DEPTH = 22
# Beyond AMPLE_OWNERS writer tasks, each handles multiple buckets, up to MAX_BUCKETS_PER_OWNER.
AMPLE_OWNERS, MAX_BUCKETS_PER_OWNER = 4096, 64
_FOLDED_BYTES = 16 * 2**20

# An entry represents all copies of a text in one input batch; ``entry_id`` is their largest doc id.
# ``link`` is the text's position in its key's collision chain. Only the first entry at each
# position stores the text.
_ENTRIES = (
    "key bigint, entry_id bigint, copies bigint, n_bytes int, link int, text binary, "
    "text_sha256 string, keep_id bigint, group_size bigint"
)
_MEMBERS = "doc_id bigint, entry_id bigint"


def find_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return :meth:`HashIndex.groups` for ``docs``, using a temporary index.

    Edge cases: a null text is treated as an empty string, and long texts are compared in full.
    Rows that share a ``doc_id`` count as one document with the maximum of their texts, and rows
    with a null id are dropped. Other columns are ignored. Empty input produces no rows.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        index = HashIndex(docs.sparkSession, scratch.folder, ignore_case)
        index.add(docs)
        return scratch.result(index.groups())


class BucketDirectory:
    """Maps key prefixes to buckets. A bucket's id is its prefix with a leading 1 bit prepended."""

    def __init__(self, slots: list[int]):
        self.slots = np.array(slots, np.int64)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def split_overfull(self, prefix_loads: np.ndarray, capacity: int) -> None:
        """Split buckets until each fits in ``capacity`` or covers one prefix of ``prefix_loads``."""
        while True:
            starts, widths = find_runs(self.slots)
            prefixes_per_slot = len(prefix_loads) // len(self.slots)
            overfull = (
                np.add.reduceat(prefix_loads, starts * prefixes_per_slot) > capacity
            ) & (widths * prefixes_per_slot > 1)
            if not overfull.any():
                return
            if (widths[overfull] == 1).any():
                self.slots, starts, widths = (
                    np.repeat(self.slots, 2),
                    2 * starts,
                    2 * widths,
                )
            is_upper_half = np.arange(len(self.slots)) >= np.repeat(
                starts + widths // 2, widths
            )
            child_buckets = 2 * self.slots + is_upper_half
            self.slots = np.where(
                np.repeat(overfull, widths), child_buckets, self.slots
            )


def _key_prefix_sql(bits: int) -> str:
    return f"shiftrightunsigned(key, {64 - bits})" if bits else "0L"


class HashIndex:
    """An index of a corpus's distinct texts, stored in ``folder``. Supports one writer at a time.

    Texts are compared byte for byte, after lower-casing A-Z if ``ignore_case`` is set. Both
    ``ignore_case`` and ``key_bits`` are fixed by the first call to ``add``. Each call writes only
    new files and commits by writing a small manifest last, so a failure partway through leaves the
    index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ignore_case: bool = True,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._notes = HadoopDirectory(spark, f"{folder}/directory")
        key_config = {"ignore_case": ignore_case, "key_bits": key_bits}
        manifest = {"keys": key_config, "slots": [1], "files": {}, "additions": []}
        if manifest_names := [
            name for name in self._notes.names() if name.endswith(".json")
        ]:
            manifest = json.loads(self._notes.read_text(manifest_names[-1]))
        self._keys = manifest["keys"]
        self._additions = manifest["additions"]
        self.directory = BucketDirectory(manifest["slots"])
        # Maps each non-empty bucket to the folder containing its Parquet file.
        self.buckets = {
            bucket: file
            for file, bucket_ids in manifest["files"].items()
            for bucket in bucket_ids
        }

    def add(self, docs: DataFrame) -> None:
        """Add documents to the index. Their ids must not already be indexed."""
        commit_id = uuid.uuid4().hex
        schema = f"{_MEMBERS}, key bigint, copies bigint, n_bytes int, text binary"
        deduplicate = partial(_deduplicate_batches, **self._keys)
        with ScratchDir(self._spark) as scratch, releasing_shuffles(self._spark):
            hashed_docs = scratch.table(
                select_texts_with_unique_ids(docs).mapInArrow(deduplicate, schema)
            )
            hashed_docs.select("doc_id", "entry_id").write.parquet(
                f"{self._folder}/{commit_id}/members"
            )
            new_entries = hashed_docs.filter("doc_id = entry_id").drop("doc_id")
            directory, buckets_to_write, stale_buckets = self._make_room(new_entries)
            buckets_per_owner = min(
                len(buckets_to_write) // AMPLE_OWNERS + 1, MAX_BUCKETS_PER_OWNER
            )
            bucket_ranges = list(batched(buckets_to_write, buckets_per_owner))
            if buckets_to_write:
                entries = union_all([self._entries(stale_buckets), new_entries])
                self._write(
                    entries,
                    directory,
                    bucket_ranges,
                    f"{self._folder}/{commit_id}/buckets",
                )

        bucket_files = {
            bucket: self.buckets[bucket]
            for bucket in self.buckets.keys() - stale_buckets
        }
        for owner, bucket_ids in enumerate(bucket_ranges):
            bucket_files |= dict.fromkeys(
                bucket_ids, f"{commit_id}/buckets/owner={owner}"
            )
        buckets_by_file = groupby(
            sorted(bucket_files, key=bucket_files.get), bucket_files.get
        )
        commit_ids = [*self._additions, commit_id]
        manifest = {
            "keys": self._keys,
            "slots": directory.slots.tolist(),
            "files": {file: list(bucket_ids) for file, bucket_ids in buckets_by_file},
            "additions": commit_ids,
        }
        self._notes.create_text(f"{len(commit_ids):08}.json", json.dumps(manifest))
        self.directory, self.buckets, self._additions = (
            directory,
            bucket_files,
            commit_ids,
        )

    def groups(self) -> DataFrame:
        """Return one row per document, describing its duplicate group.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
        Within each group, the document with the largest id is kept.
        """
        paths = [f"{self._folder}/{commit_id}/members" for commit_id in self._additions]
        members = self._spark.read.schema(_MEMBERS).parquet(*paths)
        joined = members.join(self._entries(set(self.buckets)), "entry_id")
        return joined.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )

    def _entries(self, buckets: set[int]) -> DataFrame:
        paths = sorted({f"{self._folder}/{self.buckets[bucket]}" for bucket in buckets})
        return self._spark.read.schema(_ENTRIES).parquet(*paths)

    def _make_room(
        self, arrivals: DataFrame
    ) -> tuple[BucketDirectory, list[int], set[int]]:
        """Plan the bucket splits needed to fit the new entries in ``arrivals``.

        Return the updated directory, the buckets to write, and the stale buckets they replace.
        """
        existing_entries = self._entries(set(self.buckets))
        all_entries = union_all(
            [
                with_columns(existing_entries, new="false"),
                with_columns(arrivals, new="true"),
            ]
        )
        total_bytes = all_entries.selectExpr("coalesce(sum(n_bytes + 1L), 0)").first()[
            0
        ]
        required_bits = (total_bytes // self._bucket_bytes).bit_length() + 2
        prefix_bits = max(self.directory.depth, min(required_bits, MAX_DEPTH))

        key_stats = summarise(
            all_entries, ["key"], load="max(n_bytes + 1L)", new="max(new)"
        )
        prefix_stats = summarise(
            with_columns(key_stats, prefix=_key_prefix_sql(prefix_bits)),
            ["prefix"],
            load="sum(load)",
            new="max(new)",
        )
        prefixes, loads, is_new = numbers(
            prefix_stats.toArrow(), "prefix", "load", "new"
        )
        directory = BucketDirectory(self.directory.slots)
        directory.split_overfull(
            np.bincount(prefixes, loads, 2**prefix_bits), self._bucket_bytes
        )

        old_buckets = self.directory.slots[
            prefixes >> (prefix_bits - self.directory.depth)
        ]
        new_buckets = directory.slots[prefixes >> (prefix_bits - directory.depth)]
        changed_buckets = np.unique(
            old_buckets[is_new | (old_buckets != new_buckets)]
        ).tolist()
        stale_files = set(map(self.buckets.get, changed_buckets))
        stale_buckets = {
            bucket for bucket, file in self.buckets.items() if file in stale_files
        }
        needs_rewrite = np.isin(old_buckets, [*changed_buckets, *stale_buckets])
        ordered_buckets = new_buckets[needs_rewrite][
            np.argsort(prefixes[needs_rewrite])
        ]
        return (
            directory,
            ordered_buckets[starts_run(ordered_buckets)].tolist(),
            stale_buckets,
        )

    def _write(
        self,
        entries: DataFrame,
        directory: BucketDirectory,
        bucket_ranges: list,
        output_path: str,
    ) -> None:
        """Partition the entries by bucket range and write each range to a new Parquet file."""
        owner_by_bucket = {
            bucket: owner
            for owner, bucket_ids in enumerate(bucket_ranges)
            for bucket in bucket_ids
        }
        slot_owners = pa.array(
            map(owner_by_bucket.get, directory.slots.tolist()), pa.int32()
        )
        routing_table = pa.table(
            {"slot": np.arange(len(slot_owners)), "owner": slot_owners}
        )
        routed = with_columns(entries, slot=_key_prefix_sql(directory.depth)).join(
            F.broadcast(self._spark.createDataFrame(routing_table)), "slot"
        )
        partitioned = routed.repartitionById(
            len(bucket_ranges), "owner"
        ).sortWithinPartitions(
            "key", F.asc_nulls_last("link"), F.isnull("text"), "entry_id"
        )
        columns = "key", "entry_id", "copies", "n_bytes", "link", "text", "owner"
        resolved = partitioned.select(*columns).mapInArrow(
            _resolve_entries, f"owner int, {_ENTRIES}"
        )
        resolved.write.partitionBy("owner").parquet(output_path, compression="zstd")


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], ignore_case: bool, key_bits: int
) -> Iterator[pa.RecordBatch]:
    """Assign each row a hash key and ``entry_id``, keeping the text only where ``doc_id = entry_id``."""
    for batch in split_batches(batches, limit=_FOLDED_BYTES):
        text = (pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]).cast(
            pa.binary()
        )
        encoded = text.dictionary_encode()
        doc_ids = batch["doc_id"].to_numpy()
        group_ids = encoded.indices.to_numpy()
        keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, iter_bytes(encoded.dictionary)), np.uint64
        )
        keys = keys >> (64 - key_bits) << (64 - key_bits)
        entry_ids = _max_per_group(doc_ids, group_ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "entry_id": entry_ids,
                "key": keys.view(np.int64)[group_ids],
                "copies": np.bincount(group_ids)[group_ids],
                "n_bytes": pc.binary_length(text),
                "text": pc.if_else(doc_ids == entry_ids, text, None),
            }
        )


def _max_per_group(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    group_max = np.full(group.max() + 1, np.iinfo(np.int64).min)
    np.maximum.at(group_max, group, values)
    return group_max[group]


def _assign_chain_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find each entry's position (``link``) in its key's collision chain by comparing text bytes."""
    current_key, chain, chain_digests = None, [], []
    for batch in filter(len, batches):
        positions, is_first, entry_digests = [], [], []
        for key, stored_position, text_scalar in zip(
            batch["key"].tolist(), batch["link"].tolist(), batch["text"]
        ):
            if key != current_key:
                current_key, chain, chain_digests = key, [], []
            text = text_scalar.as_py()
            is_first.append(text is not None and text not in chain)
            if is_first[-1]:
                chain.append(text)
                chain_digests.append(hashlib.sha256(text).hexdigest())
            positions.append(stored_position if text is None else chain.index(text))
            entry_digests.append(chain_digests[positions[-1]])
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("owner", "key", "entry_id", "copies", "n_bytes")
                },
                "link": pa.array(positions, pa.int32()),
                "text": pc.if_else(pa.array(is_first), batch["text"], None),
                "text_sha256": entry_digests,
            }
        )


def _resolve_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve hash collisions in a key range and compute ``keep_id`` and ``group_size`` per text."""
    for batch in align_batches_to_groups(_assign_chain_positions(batches), "key"):
        keys, positions, entry_ids, copies = numbers(
            batch, "key", "link", "entry_id", "copies"
        )
        group_ids = np.repeat(*find_runs(keys)) + positions
        group_sizes = np.bincount(group_ids, copies).astype(np.int64)[group_ids]
        batch = batch.append_column(
            "keep_id", pa.array(_max_per_group(entry_ids, group_ids))
        )
        yield batch.append_column("group_size", pa.array(group_sizes))
