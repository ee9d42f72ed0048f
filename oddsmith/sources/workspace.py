"""Storage for job outputs: the data lake, store tables, models and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from oddsmith.functions.times import utc_day
from oddsmith.operators.frames import union_all
from oddsmith.operators.joins import join_null_safe
from oddsmith.runtime import new_scratch_path, get_shuffle_partitions
from oddsmith.schemas import TABLE_SCHEMAS
from oddsmith.sources.lake import DataLake
from oddsmith.sources.stored_table import GATHERED, PartitionSpec, PartitionedTable
from oddsmith.sources.versions import VersionedOutput, read_document, write_json
from oddsmith.sql.surface import SqlQueryRunner

# Session settings for newly created tables: days per partition, and token buckets per date range
# of prices. If unset, the shuffle partition count serves as a proxy for table size: every 256
# shuffle partitions add one more split of the date range and one more bucket.
PARTITION_DAYS_SETTING = "spark.oddsmith.partitionDays"
DAY_BUCKETS_SETTING = "spark.oddsmith.dayBuckets"
MAX_PARTITION_DAYS = 28
_SHUFFLE_PARTITIONS_PER_SPLIT = 256


class StoreLayout(NamedTuple):
    """The primary key and partitioning columns of a store table."""

    key: tuple[str, ...]
    dated_by: str | None = None
    bucketed_by: tuple[str, ...] = ()
    # SQL predicate for rows that have no usable key and are compared on all columns instead.
    keyless: str | None = None


# The seven core application tables.
STORE_TABLES = {
    "markets": StoreLayout(("market_id",)),
    "price_history": StoreLayout(("ts", "token_id"), "ts", ("token_id",)),
    "sentiment_scores": StoreLayout(
        ("text_id", "market_id", "source"), "ts", keyless="text_id IS NULL"
    ),
    "search_interest": StoreLayout(
        ("interest_date", "market_id", "keyword"), "interest_date"
    ),
    "feature_store": StoreLayout(("market_id", "snapshot_date"), "snapshot_date"),
    "predictions": StoreLayout(("prediction_id",), "prediction_date"),
    "model_metadata": StoreLayout(("metadata_id",)),
}
# Adds the remaining history tables, which are stored once landed data is merged into them.
LAYOUTS = STORE_TABLES | {
    "trades": StoreLayout(("trade_id",), "ts"),
    "order_books": StoreLayout(("book_id", "fetched_at"), "fetched_at"),
}
# Columns that jobs add to a table's stored schema.
_EXTRA_COLUMNS = {
    "predictions": ", brier_score double",
    "model_metadata": ", importance_rank int",
}


class Workspace:
    """The job output directory. If ``root`` is None, a new shared scratch directory is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "output"))
        self.lake = DataLake(spark, f"{self.root}/lake")

    def table(
        self,
        name: str,
        schema: str,
        dated_by: str | None = None,
        bucketed_by: Sequence[str] = (),
    ) -> PartitionedTable:
        """Return the table at a relative path, partitioned by date range, hash bucket or both.

        An upsert whose key includes all partitioning columns reads only the affected partitions.
        """
        partition_expr = "0"
        partition_days = None
        n_buckets = get_shuffle_partitions(self.spark)
        if dated_by:
            is_date = StructType.fromDDL(schema)[dated_by].dataType == DateType()
            n_splits = n_buckets // _SHUFFLE_PARTITIONS_PER_SPLIT + 1
            default_days = max(1, MAX_PARTITION_DAYS // n_splits)
            partition_days = int(
                self.spark.conf.get(PARTITION_DAYS_SETTING, str(default_days))
            )
            partition_expr = f"unix_date({dated_by if is_date else utc_day(dated_by)}) DIV {partition_days}"
            n_buckets = int(self.spark.conf.get(DAY_BUCKETS_SETTING, str(n_splits)))
        if bucketed_by:
            partition_expr = f"{partition_expr} * {n_buckets} + pmod(xxhash64({', '.join(bucketed_by)}), {n_buckets})"
        columns = [*filter(None, [dated_by]), *bucketed_by]
        partitioning = PartitionSpec(
            columns, partition_expr, partition_days, n_buckets if bucketed_by else 1
        )
        return PartitionedTable(self.spark, f"{self.root}/{name}", schema, partitioning)

    def store(self, name: str) -> PartitionedTable:
        """Return a store table by name."""
        schema = TABLE_SCHEMAS[name] + _EXTRA_COLUMNS.get(name, "")
        layout = LAYOUTS[name]
        return self.table(f"store/{name}", schema, layout.dated_by, layout.bucketed_by)

    def seeded_store(self, name: str, seed_df: DataFrame) -> PartitionedTable:
        """Insert the rows of ``seed_df`` whose key is not yet stored and return the store table."""
        table, layout = self.store(name), LAYOUTS[name]
        if table.is_empty():
            table.load(seed_df)
            return table
        seed_df = seed_df.drop(GATHERED)
        if seed_df.isEmpty():
            return table
        missing_df = join_null_safe(
            seed_df, table.read().select(*layout.key), layout.key, "anti"
        )
        if layout.keyless:
            new_keyless_df = seed_df.filter(layout.keyless).exceptAll(
                table.read().filter(layout.keyless)
            )
            missing_df = missing_df.filter(f"NOT ({layout.keyless})").union(
                new_keyless_df
            )
        # Merging on all columns determines each row's partition, which avoids a stored key scan.
        table.merge(missing_df, missing_df.columns, lambda *dfs: union_all(dfs))
        return table

    def create_store(self) -> list[str]:
        """Create any missing store tables and return the names of all that now exist."""
        for name in STORE_TABLES:
            self.store(name).create()
        return [name for name in STORE_TABLES if self.store(name).exists()]

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL query against the store tables. See ``SqlQueryRunner`` for details."""
        tables = {name: self.store(name).read() for name in LAYOUTS}
        return SqlQueryRunner(self.spark, tables).query(statement, parameters)

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite ``reports/<name>`` with ``df`` and return the data read back from storage."""
        with self.output(f"reports/{name}").publish() as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        return self.spark.read.parquet(self.output(f"reports/{name}").current_folder())

    def save_document(self, name: str, content: Any) -> None:
        """Overwrite the small JSON document ``documents/<name>``."""
        with self.output(f"documents/{name}").publish() as folder:
            write_json(self.spark, folder, f"{name}.json", content)

    def has_document(self, name: str) -> bool:
        """Return whether a document has been saved under this name."""
        return self.output(f"documents/{name}").current() is not None

    def read_document(self, name: str) -> Any:
        """Read the latest version of a document."""
        folder = self.output(f"documents/{name}").current_folder()
        return read_document(self.spark, folder, f"{name}.json")

    def output(self, name: str) -> VersionedOutput:
        """Return the versioned output at a relative path."""
        return VersionedOutput(self.spark, f"{self.root}/{name}")

    def model_path(self, model_name: str) -> str:
        """Return the storage path of the named model."""
        return f"{self.root}/models/{model_name}"
