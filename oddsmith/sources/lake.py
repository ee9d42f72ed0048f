"""Parquet data lake partitioned by ``source=/year=/month=/day=``."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmith.operators.frames import with_columns, create_local_df, project
from oddsmith.operators.sizes import repartition_for_write
from oddsmith.sources.files import HadoopDirectory

DATE_PARTITION_COLUMNS = ("year", "month", "day")
_DATE_SCHEMA = "year int, month int, day int"


def date_in_predicate(date_expr: str, days: Collection[date]) -> str:
    """Return a SQL predicate that is true when ``date_expr`` is one of ``days``."""
    literals = ", ".join(f"DATE '{value.isoformat()}'" for value in sorted(days))
    return f"{date_expr} IN ({literals})" if days else "false"


@dataclass(frozen=True)
class DataLake:
    """Date-partitioned archives of multiple sources under one ``root`` directory."""

    spark: SparkSession
    root: str

    def write(
        self,
        source: str,
        df: DataFrame,
        date_expr: str,
        sort_by: Sequence[str] = (),
        days: Collection[date] = (),
    ) -> None:
        """Write ``df`` partitioned by the SQL date expression ``date_expr``.

        Only the partitions present in ``df`` or listed in ``days`` are overwritten; a listed day
        with no new rows is emptied. Large partitions are split into evenly sized files, each sorted
        by ``sort_by``.
        """
        subdirs = (f"year={day.year}/month={day.month}/day={day.day}" for day in days)
        partition_paths = [f"{self._folder(source)}/{subdir}" for subdir in subdirs]
        files_before = {
            path: HadoopDirectory(self.spark, path).names() for path in partition_paths
        }
        dated_df = with_columns(
            df, **{name: f"{name}({date_expr})" for name in DATE_PARTITION_COLUMNS}
        )
        (
            repartition_for_write(dated_df, DATE_PARTITION_COLUMNS)
            .sortWithinPartitions(*DATE_PARTITION_COLUMNS, *sort_by)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(*DATE_PARTITION_COLUMNS)
            .parquet(self._folder(source), mode="overwrite")
        )
        for path, filenames in files_before.items():
            if filenames and filenames == HadoopDirectory(self.spark, path).names():
                df.limit(0).write.parquet(path, mode="overwrite")

    def holds(self, source: str) -> bool:
        """Return whether the source has ever been written."""
        return HadoopDirectory(self.spark, self._folder(source)).exists()

    def read_dated(self, source: str, schema: StructType) -> DataFrame:
        """Read a source, including its year, month and day partition columns."""
        read_schema = f"{schema.toNullable().toDDL()}, {_DATE_SCHEMA}"
        if not self.holds(source):
            return create_local_df(self.spark, [], read_schema)
        return self.spark.read.schema(read_schema).parquet(self._folder(source))

    def read(
        self, source: str, schema: StructType, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a source without its partition columns, pruning to ``days`` if given."""
        df = self.read_dated(source, schema)
        if days is not None:
            df = df.filter(date_in_predicate("make_date(year, month, day)", days))
        return df.drop(*DATE_PARTITION_COLUMNS)

    def list_files(self, prefix: str = "") -> DataFrame:
        """List all data files under a path prefix such as ``source=trades/year=2024``."""
        base_path = f"{self.root}/{prefix}"
        if HadoopDirectory(self.spark, base_path).exists():
            files_df = self.spark.read.load(
                base_path,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter="*.parquet",
            )
        else:
            files_df = create_local_df(
                self.spark, [], "path string, length bigint, modificationTime timestamp"
            )
        path_pattern = r"r'/source=([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/[^/]+$'"
        partition_exprs = {
            name: f"try_cast(regexp_extract(path, {path_pattern}, {group}) AS int)"
            for group, name in enumerate(DATE_PARTITION_COLUMNS, start=2)
        }
        return project(
            files_df,
            "path",
            source=f"regexp_extract(path, {path_pattern}, 1)",
            **partition_exprs,
            n_bytes="length",
            modified_at="modificationTime",
        )

    def _folder(self, source: str) -> str:
        return f"{self.root}/source={source}"
