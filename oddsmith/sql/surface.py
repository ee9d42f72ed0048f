"""Run SQL queries in an isolated session, leaving the caller's session unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from oddsmith.features.price_series import price_series
from oddsmith.sql.functions import FUNCTIONS


class SqlQueryRunner:
    """Runs queries with ``tables`` registered as temp views and all ``FUNCTIONS`` available.

    The ``price_series`` view has one valid price per market and timestamp. Views and functions are
    registered in a separate session that copies the caller's SQL config, so they never replace the
    caller's own.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._caller = spark
        self._session = spark.newSession()
        for name, value in spark.conf.getAll.items():
            if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
                self._session.conf.set(name, value)
        for name, df in {
            **tables,
            "price_series": price_series(tables["price_history"]),
        }.items():
            _rebind_to_session(df, self._session).createTempView(name)
        for name, function in FUNCTIONS.items():
            self._session.sql(function.definition(name))

    def query(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a read-only query and return the result as a DataFrame in the caller's session.

        ``:name`` markers are bound to ``parameters`` as values and never interpolated into the SQL.
        The statement is wrapped in parentheses, where only queries parse, so DDL and DML fail.
        """
        subquery = f"({statement.strip().rstrip(';')}\n)"
        return _rebind_to_session(
            self._session.sql(subquery, args=dict(parameters or {})), self._caller
        )


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session`` through a union with an empty DataFrame.

    A union belongs to the session of its first input, and the empty input is optimised away.
    """
    return session.createDataFrame([], df.schema).limit(0).union(df)
