"""Corpus loading, and the null and duplicate handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.frames import keep_latest, project
from oddsmith.operators.sizes import repartition_for_parsing

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioned across cores. Null text becomes empty."""
    texts_df = project(docs, doc_id="bigint(doc_id)", text="coalesce(string(text), '')")
    return repartition_for_parsing(texts_df, "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, plus all rows with a null id.

    Checks for duplicates first, to avoid shuffling the text when the ids are already unique.
    """
    with_id_df = docs.filter("doc_id IS NOT NULL")
    if with_id_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    deduplicated_df = keep_latest(
        project(with_id_df, "doc_id", row="struct(*)"), ["doc_id"], ["row.text"]
    )
    return deduplicated_df.select("row.*").union(docs.filter("doc_id IS NULL"))


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Return one text per ``doc_id``, for operators that compare documents with each other.

    Rows with the same id are deduplicated, keeping the text that sorts last. Rows with a null id
    are dropped because a result could not reference them.
    """
    return select_texts(
        deduplicate_by_id(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
