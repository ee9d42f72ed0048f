"""Build a training mix from raw documents in five sequential stages.

Each stage takes the session, the documents and the directory containing the auxiliary tables
``labels`` and ``benchmark``. The first four filter rows and preserve all columns. The last
returns each row once per time it is sampled, with the repeats numbered in ``epoch``.

Edge cases: null text is treated as empty, and text is never truncated. Exact deduplication
leaves one row per ``doc_id``. Rows with a null id cannot be identified, so both deduplication
stages pass them through. Extra columns are preserved regardless of name, except that an existing
``epoch`` column is overwritten. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR NEW_OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from oddsmith.llm.corpus import deduplicate_by_id, read_table
from oddsmith.llm.decontamination import Decontaminator
from oddsmith.llm.exact_dedup import find_exact_duplicates
from oddsmith.llm.jaccard_join import jaccard_join
from oddsmith.llm.queries import TOXICITY_THRESHOLD, TRAINING_MIXTURE
from oddsmith.llm.scratch import releasing_shuffles
from oddsmith.llm.toxicity import train_toxicity_model
from oddsmith.runtime import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those scored as toxic."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return model.remove(docs, TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id."""
    return _exclude_docs(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    components = jaccard_join(docs, shingle_words=5, threshold=0.8)
    return _exclude_docs(
        deduplicate_by_id(docs), components.filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).remove(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target weight."""
    return TRAINING_MIXTURE.apply(docs)


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    # The id list grows with the corpus. A shuffle hash join avoids sorting the full documents.
    ids = excluded_docs.select("doc_id").hint("shuffle_hash")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(stage_output)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
