"""Helpers for projections and aggregations written as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` expressions, then the ``computed`` expressions aliased by keyword."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def with_columns(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def summarise(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``by`` columns and compute the named aggregates."""
    return rows.groupBy(*by).agg(*map(F.expr, _alias_expressions(aggregates)))


def fingerprint(*columns: str) -> str:
    """Return a SQL aggregate that checksums the given columns, independent of row order."""
    # xxhash64 skips nulls, so add null flags to distinguish which column is null.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"concat_ws('/', count(*), sum(CAST(xxhash64({hash_args}) AS decimal(19))))"


def explode_numbered(rows: DataFrame, array_expr: str, *kept: str) -> DataFrame:
    """Explode an array into one row per ``item``, with its 1-based ``position``.

    ``posexplode_outer`` stops Spark from inferring a non-empty filter, which would evaluate an
    expensive array expression, such as a parsed document, twice.
    """
    exploded_df = rows.selectExpr(
        *kept, f"posexplode_outer({array_expr}) AS (position, item)"
    )
    return with_columns(
        exploded_df.where("position IS NOT NULL"), position="position + 1"
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``version_cols`` values.

    Spark applies the limit within each input partition before the shuffle, so even a hot key
    shuffles only one row per partition.
    """
    order_by = ", ".join(f"{column} DESC" for column in version_cols)
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def get_superseded_rows(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the duplicate rows that ``keep_latest`` drops."""
    order_by = ", ".join(f"{column} DESC" for column in version_cols)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(rows, _rank=row_number).where("_rank > 1").drop("_rank")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows by SQL ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(rows, **{rank_col: row_number}).where(f"{rank_col} <= {int(n)}")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_local_df(
    spark: SparkSession, records: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker.

    Records are tuples in column order or dicts keyed by column name.
    """
    spark_schema = StructType.fromDDL(schema)
    record_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(spark_schema.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(spark_schema)), spark_schema
    )
