"""Temporary tables on shared storage that survive executor loss and are deleted after the job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from oddsmith.runtime import materialize, new_scratch_path
from oddsmith.sources.files import HadoopDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each write in the block completes, instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchDir:
    """A temporary directory under ``spark.checkpoint.dir``, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *error: object) -> None:
        HadoopDirectory(self._spark, self.folder).remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet. The result is valid only inside the ``with`` block."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with releasing_shuffles(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table that remains available until the application ends."""
        with releasing_shuffles(self._spark):
            return materialize(df)
