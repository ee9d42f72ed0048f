"""Session setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.files import HadoopDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10

_STATIC_CONF = {
    "spark.ui.enabled": "false",
    # A single feature job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Price points compress so well that window functions take seconds on a 1 MB partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session. Master and resources come from spark-submit unless specified.

    Results do not depend on these settings; the library works with any session.
    """
    builder = SparkSession.builder.appName("oddsmith").config(
        map=_STATIC_CONF | settings
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also controls how finely skewed keys are split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="oddsmith-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read it back, so it survives executor loss.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    HadoopDirectory(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


class CheckpointedTable:
    """Context manager that checkpoints an iterative job's DataFrame between iterations.

    Each version is written to the shared directory to truncate its lineage, then the previous one
    is deleted. With ``cache`` it is also persisted, and lost partitions are re-read from the files.
    It is written with the Parquet ``options`` and coalesced to at most ``max_tasks`` partitions.
    """

    def __init__(
        self,
        rows: DataFrame,
        cache: bool = False,
        max_tasks: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = rows.sparkSession
        self._cache = cache
        self._max_tasks = max_tasks
        self._options = options or {}
        self._folder: str | None = None
        self.replace(rows)

    def __enter__(self) -> CheckpointedTable:
        return self

    def __exit__(self, *error: object) -> None:
        self._release()

    def replace(self, rows: DataFrame) -> None:
        """Checkpoint ``rows`` as the next version. It may be derived from the current version."""
        path = new_scratch_path(self._spark, "working")
        rows.write.options(**self._options).parquet(path)
        self._release()
        self._folder = path
        self.rows = self._spark.read.schema(rows.schema).parquet(path)
        if self._max_tasks:
            self.rows = self.rows.coalesce(self._max_tasks)
        if self._cache:
            self.rows.persist()
        self.tasks = self.rows.rdd.getNumPartitions()

    def _release(self) -> None:
        if self._folder:
            self.rows.unpersist()
            HadoopDirectory(self._spark, self._folder).remove()


class _CloudPickleWrapper:
    """Serializes a value with its class definitions, which standard pickle only references."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast an object of bounded size, even to executors without this package installed."""
    return spark.sparkContext.broadcast(_CloudPickleWrapper(value))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Within the block, avoid reshuffling data already partitioned by a subset of the join keys.

    This affects only query plans, never results. Use it only when that subset is not skewed.
    """
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
