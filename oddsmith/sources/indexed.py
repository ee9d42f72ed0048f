"""Spark catalog tables, partitioned and bucketed for reads and joins by market and time.

History tables are partitioned by ``period`` (a range of days) and ``shard`` (a hash of the market
ID), so reads of one day or one market benefit from partition pruning. Files are sorted by market
and time to enable data skipping. They are bucketed by market and ``day``, so joins and aggregations
on both keys avoid a shuffle, and a skewed market with a third of all rows still spans every bucket.

No metastore is required. Manifests in the store directory record each partition's location, so any
session can register the tables again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.times import utc_day
from oddsmith.operators.frames import with_columns, fingerprint, summarise
from oddsmith.operators.sizes import repartition_for_write, input_bytes
from oddsmith.runtime import map_concurrently
from oddsmith.schemas import EVENT_TIME_COLUMNS, TABLE_SCHEMAS
from oddsmith.sources.files import HadoopDirectory
from oddsmith.sources.tables import Tables
from oddsmith.sources.versions import VersionedOutput, unique_dir_name

HISTORY_TABLES = ("price_history", "sentiment_scores", "feature_store", "predictions")
INDEXED_TABLES = ("markets", *HISTORY_TABLES)

# A single task reads a bucket across all periods and shards, and may have to sort it.
ROWS_PER_BUCKET = 2_500_000
_BYTES_PER_SHARD = 64 * 2**30
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Sentinel period for rows with a null date and for all rows of the markets table.
_NULL_DATE_PARTITION = -(2**31)


@dataclass(frozen=True)
class BucketLayout:
    """Partitioning and bucketing settings, fixed when the tables are first created."""

    period_days: int = 28
    shards: int = 4
    buckets: int = 2

    @classmethod
    def sized_for(cls, *history_dfs: DataFrame) -> BucketLayout:
        """Derive the bucket count from the largest row count and shards from the largest byte size.

        Buckets are sized by rows because a price point is about 20x larger in memory than on disk.
        """
        num_buckets = math.ceil(max(df.count() for df in history_dfs) / ROWS_PER_BUCKET)
        num_shards = max(
            cls.shards, math.ceil(max(map(input_bytes, history_dfs)) / _BYTES_PER_SHARD)
        )
        return cls(
            shards=num_shards, buckets=max(cls.buckets, min(num_buckets, _MAX_BUCKETS))
        )

    def period(self, day: str) -> str:
        """Return a SQL expression for a date's ``period`` partition value."""
        return f"nvl(int(floor(unix_date({day}) / {self.period_days})), {_NULL_DATE_PARTITION})"

    def shard(self, market_id: str) -> str:
        """Return a SQL expression for a market's ``shard`` partition value."""
        return f"int(pmod(xxhash64({market_id}), {self.shards}))"


class IndexedStore:
    """Manages ``<database>.markets``, ``<database>.price_history``, etc., stored in ``folder``.

    Opening the store registers any tables missing from the catalog and preserves existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        arrangement: BucketLayout | None = None,
    ):
        self._spark = spark
        self._folder = HadoopDirectory(spark, folder).qualified()
        digest = hashlib.sha256(self._folder.encode()).hexdigest()
        self.database = database or f"store_{digest[:12]}"
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a plain name for a database.")
        manifest = VersionedOutput(spark, self._folder)
        if manifest.current() is None:
            manifest.commit(None, arrangement=asdict(arrangement or BucketLayout()))
        self.arrangement = BucketLayout(**manifest.current()["arrangement"])

        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_literal(self._folder)}"
        )
        for name in INDEXED_TABLES:
            if not spark.catalog.tableExists(self.table_name(name)):
                self._declare(
                    self.table_name(name), name, f"{self._folder}/{name}/table"
                )
                self._attach(name)

    def table_name(self, name: str) -> str:
        """Return the database-qualified table name for use in SQL and ``spark.table``."""
        return f"{self.database}.{name}"

    def read(
        self, name: str, market_id: str | None = None, day: date | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by market and day. ``markets`` ignores ``day``."""
        df = self._spark.table(self.table_name(name))
        if market_id is not None:
            shard_expr = self.arrangement.shard(
                f"string(X'{market_id.encode().hex()}')"
            )
            df = df.filter(f"shard = {shard_expr}").filter(
                F.col("market_id") == market_id
            )
        if day is not None and name in HISTORY_TABLES:
            date_literal = f"DATE '{day.isoformat()}'"
            df = df.filter(
                f"period = {self.arrangement.period(date_literal)} AND day = {date_literal}"
            )
        return df

    def load(self, tables: Tables) -> dict[str, int]:
        """Overwrite each table with its source rows and return the partition write count per table.

        Only changed partitions are written, to a new directory, and they are committed atomically
        per table. The load is idempotent: reloading the same rows writes nothing.
        """
        write_counts = map_concurrently(
            self._spark, lambda name: self._load(name, tables[name]), INDEXED_TABLES
        )
        return dict(zip(INDEXED_TABLES, write_counts, strict=True))

    def _load(self, name: str, source_df: DataFrame) -> int:
        manifest = VersionedOutput(self._spark, f"{self._folder}/{name}")
        state = manifest.current()
        partitioned_df = self._placed(name, source_df)
        stored_partitions = state["partitions"] if state else {}
        path_col = F.expr("concat('period=', period, '/shard=', shard)")
        checksums_df = summarise(
            partitioned_df, ["period", "shard"], content=fingerprint(*source_df.columns)
        )
        checksums = dict(checksums_df.select(path_col, "content").collect())
        output_dir = unique_dir_name()
        changed_partitions = {
            path: {"content": checksum, "folder": output_dir}
            for path, checksum in checksums.items()
            if stored_partitions.get(path, {}).get("content") != checksum
        }
        if changed_partitions:
            self._write(
                name,
                partitioned_df.filter(path_col.isin(*changed_partitions)),
                output_dir,
            )
        partitions = {
            path: changed_partitions.get(path) or stored_partitions[path]
            for path in sorted(checksums)
        }
        if partitions != stored_partitions:
            manifest.commit(state, partitions=partitions)
        self._attach(name)
        return len(changed_partitions)

    def _placed(self, name: str, df: DataFrame) -> DataFrame:
        shard_expr = self.arrangement.shard("market_id")
        if name not in HISTORY_TABLES:
            return with_columns(df, period=str(_NULL_DATE_PARTITION), shard=shard_expr)
        dated_df = with_columns(
            df,
            day=(
                utc_day("ts")
                if EVENT_TIME_COLUMNS[name] == "ts"
                else EVENT_TIME_COLUMNS[name]
            ),
        )
        return with_columns(
            dated_df, period=self.arrangement.period("day"), shard=shard_expr
        )

    def _declare(self, table: str, name: str, location: str) -> None:
        columns, bucket_clause = TABLE_SCHEMAS[name], ""
        if name in HISTORY_TABLES:
            columns += ", day date"
            bucket_clause = f"""CLUSTERED BY (market_id, day)
                SORTED BY (market_id, day, {EVENT_TIME_COLUMNS[name]})
                INTO {self.arrangement.buckets} BUCKETS"""
        self._spark.sql(
            f"""CREATE TABLE {table} ({columns}, period int, shard int) USING parquet
            PARTITIONED BY (period, shard) {bucket_clause} LOCATION {_quote_literal(location)}"""
        )

    def _write(self, name: str, partitioned_df: DataFrame, folder: str) -> None:
        """Write through an external staging table, since Spark writes buckets only via tables.

        Dropping an external table leaves its files in place.
        """
        staging_table = self.table_name(folder.replace("-", "_"))
        repartition_cols = ["period", "shard"]
        self._declare(staging_table, name, f"{self._folder}/{name}/{folder}")
        if name in HISTORY_TABLES:
            bucket_expr = f"pmod(hash(market_id, day), {self.arrangement.buckets})"
            partitioned_df = with_columns(partitioned_df, bucket=bucket_expr)
            repartition_cols.append("bucket")
        try:
            clustered_df = repartition_for_write(partitioned_df, repartition_cols).drop(
                "bucket"
            )
            clustered_df.sortWithinPartitions(
                "period", "shard", "market_id"
            ).write.insertInto(staging_table)
        finally:
            self._spark.sql(f"DROP TABLE {staging_table}")

    def _attach(self, name: str) -> None:
        """Sync the catalog's partition locations with the current manifest."""
        table = self.table_name(name)
        sql = self._spark.sql
        state = VersionedOutput(self._spark, f"{self._folder}/{name}").current()
        partitions: Mapping[str, dict] = state["partitions"] if state else {}
        if drop_clauses := [
            _partition_clause(path)
            for (path,) in sql(f"SHOW PARTITIONS {table}").collect()
        ]:
            sql(f"ALTER TABLE {table} DROP {', '.join(drop_clauses)}")
        add_clauses = [
            f"{_partition_clause(path)} LOCATION {_quote_literal(f'{self._folder}/{name}/{entry["folder"]}/{path}')}"
            for path, entry in partitions.items()
        ]
        if add_clauses:
            sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
        self._spark.catalog.refreshTable(table)


def _partition_clause(partition_path: str) -> str:
    return f"PARTITION ({partition_path.replace('/', ', ')})"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
