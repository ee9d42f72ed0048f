"""A log-structured streaming sink whose write cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmith.operators.frames import create_local_df
from oddsmith.operators.sizes import repartition_for_write
from oddsmith.sources.versions import VersionedOutput, unique_dir_name

# Once a tier has this many segments, they are compacted into one segment of the next tier.
SEGMENTS_PER_TIER = 8

ReduceFn = Callable[[DataFrame], DataFrame]


class BatchLog:
    """A log of Parquet segments, one per batch. Appends are idempotent: replays are skipped.

    With ``reduce_fn`` (e.g. keep the latest row per key), reads apply it across all segments and
    old segments are compacted with it. Each row is then rewritten once per tier, and a read opens
    a logarithmic number of directories. Without it, segments are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce_fn: ReduceFn | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._reduce = reduce_fn
        self._versions = VersionedOutput(spark, path)

    def append(self, rows: DataFrame, batch: int, **facts: Any) -> None:
        """Atomically append a batch and replace the stored metadata with ``facts``."""
        state = self._state()
        if batch <= state["batch"]:
            return
        segments = [*state["segments"], self._write(rows, tier=0)]
        while (
            self._reduce
            and len(tier_segments := _get_last_tier_segments(segments))
            == SEGMENTS_PER_TIER
        ):
            segments[-len(tier_segments) :] = [
                self._write(self._scan(tier_segments), tier_segments[0]["tier"] + 1)
            ]
        self._versions.commit(state, batch=batch, segments=segments, facts=facts)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later batches."""
        return self._reduced(self._scan(self._state()["segments"]))

    def facts(self) -> dict[str, Any]:
        """Return the metadata committed with the latest batch."""
        return self._state()["facts"]

    def live_folders(self) -> list[str]:
        """Return the active segment directories. A retention job may expire all others."""
        return self._folders(self._state()["segments"])

    def _state(self) -> dict[str, Any]:
        return self._versions.current() or {
            "version": 0,
            "batch": -1,
            "segments": [],
            "facts": {},
        }

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return self._reduce(rows) if self._reduce else rows

    def _folders(self, segments: list[dict]) -> list[str]:
        return [f"{self._path}/{segment['folder']}" for segment in segments]

    def _scan(self, segments: list[dict]) -> DataFrame:
        if not segments:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*self._folders(segments))

    def _write(self, rows: DataFrame, tier: int) -> dict:
        segment_dir = unique_dir_name()
        columns = StructType.fromDDL(self._schema).names
        reduced_df = self._reduced(rows.select(columns))
        repartition_for_write(reduced_df, []).write.parquet(
            f"{self._path}/{segment_dir}"
        )
        return {"folder": segment_dir, "tier": tier}


def _get_last_tier_segments(segments: list[dict]) -> list[dict]:
    return [segment for segment in segments if segment["tier"] == segments[-1]["tier"]]
