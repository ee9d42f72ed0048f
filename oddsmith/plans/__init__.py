"""Ready-to-run queries and jobs.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules contain equivalent DuckDB SQL that the tests use as reference implementations.
"""
