"""Input tables, stored as one Parquet file or directory per table named ``<table>.parquet``.

A job output directory also works as input, so any query can read the tables that jobs stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.times import in_date_range
from oddsmith.schemas import EVENT_TIME_COLUMNS, TABLE_SCHEMAS
from oddsmith.sources.files import HadoopDirectory
from oddsmith.sources.stored_table import PartitionSpec, PartitionedTable


def filter_by_date_range(
    df: DataFrame, column: str, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter a date or timestamp column to a range of UTC days, allowing predicate pushdown."""
    if dict(df.dtypes)[column] != "date":
        return df.filter(in_date_range(column, first_day, last_day))
    df = df.filter(f"{column} >= DATE '{first_day}'" if first_day else "true")
    return df.filter(f"{column} <= DATE '{last_day}'" if last_day else "true")


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` with their declared schemas: ``tables["markets"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        if stored_table := self._stored(name):
            return stored_table.read()
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __contains__(self, name: str) -> bool:
        directory = HadoopDirectory(self.spark, str(self.folder))
        return directory.exists(f"{name}.parquet") or directory.exists(f"store/{name}")

    def during(
        self, name: str, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Read a table's rows in a range of UTC days, with partition pruning for stored tables."""
        stored_table = self._stored(name)
        df = stored_table.read(first_day, last_day) if stored_table else self[name]
        return filter_by_date_range(df, EVENT_TIME_COLUMNS[name], first_day, last_day)

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's data files or directories."""
        stored_table = self._stored(name)
        return (
            stored_table.live_folders()
            if stored_table
            else [f"{self.folder}/{name}.parquet"]
        )

    def stream(self, name: str, max_bytes_per_batch: int) -> DataFrame:
        """Read the table as a file stream that also picks up files added later."""
        # Process files regardless of modification time; the default maxFileAge is one week.
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            maxFileAge="36500d", maxBytesPerTrigger=max_bytes_per_batch
        )
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _stored(self, name: str) -> PartitionedTable | None:
        directory = HadoopDirectory(self.spark, str(self.folder))
        path = f"{self.folder}/store/{name}"
        if directory.exists(f"{name}.parquet") or not directory.exists(f"store/{name}"):
            return None
        return PartitionedTable(self.spark, path, TABLE_SCHEMAS[name], PartitionSpec())
