"""Incremental file reads, so that a recurring job processes only new or modified input files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from oddsmith.operators.frames import create_local_df, project, union_all
from oddsmith.schemas import TABLE_SCHEMAS
from oddsmith.sources.tables import Tables


class IncrementalReader:
    """Reads each table's rows from new or modified files, e.g. ``reader["trades"]``.

    A file is identified by a hash of its path, size and modification time. ``signatures`` covers
    all current files; pass it as ``seen_signatures`` on the next run. Change detection only lists
    directories and does not open any files.
    """

    def __init__(self, tables: Tables, seen_signatures: Collection[int]):
        self._tables = tables
        listing_dfs = [
            project(
                tables.spark.read.load(locations, "binaryFile"),
                name=f"'{name}'",
                path="path",
                signature="xxhash64(path, length, modificationTime)",
            )
            for name in TABLE_SCHEMAS
            if (locations := tables.locations(name))
        ]
        files, seen_signatures = (
            union_all(listing_dfs).collect() if listing_dfs else []
        ), set(seen_signatures)
        self.signatures = sorted(file.signature for file in files)
        self._new = [file for file in files if file.signature not in seen_signatures]
        self._known_tables = {
            file.name for file in files if file.signature in seen_signatures
        }

    def __getitem__(self, name: str) -> DataFrame:
        spark = self._tables.spark
        new_paths = [file.path for file in self._new if file.name == name]
        if not new_paths:
            return create_local_df(spark, [], TABLE_SCHEMAS[name])
        if name not in self._known_tables:
            return self._tables[name]
        reader = spark.read.schema(TABLE_SCHEMAS[name])
        locations = self._tables.locations(name)
        # Set basePath so Spark discovers any partition columns encoded in directory names.
        read_options = {"basePath": locations[0]} if len(locations) == 1 else {}
        return reader.options(**read_options).parquet(*new_paths)
