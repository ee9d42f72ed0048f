"""Run streaming queries that write to tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, unless the session configures another.

    State grows with the data, so it is kept off-heap. A query copies the config when it starts, so
    the session's original settings can be restored afterwards.
    """
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRunner:
    """Reads input tables as streams and checkpoints each query in the workspace.

    Without a trigger ``interval`` such as "1 minute", a query processes the available files and
    stops. In both modes it resumes from its checkpoint. An interrupted batch is replayed, so batch
    handlers must be idempotent.
    """

    tables: Tables
    workspace: Workspace
    interval: str | None = None
    # Split a backlog into bounded batches, so an interruption loses at most one batch of work.
    max_bytes_per_batch: int = 64 * 2**30

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return self.tables.stream(table, self.max_bytes_per_batch)

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        output_mode: str = "update",
    ) -> list[StreamingQueryProgress]:
        """Run a streaming query until it terminates, calling ``batch_handler`` on each micro-batch.

        Batches contain new or changed rows in 'update' mode and finalised rows in 'append' mode.
        Returns the query's most recent progress reports.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(self.tables.spark):
            query = (
                stream_df.writeStream.outputMode(output_mode)
                .option(
                    "checkpointLocation", f"{self.workspace.root}/checkpoints/{name}"
                )
                .trigger(**trigger)
                .foreachBatch(batch_handler)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query.recentProgress
