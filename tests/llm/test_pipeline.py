"""End-to-end tests for the corpus pipeline on a small synthetic corpus with injected test cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from oddsmith.operators.frames import create_local_df
from oddsmith.runtime import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_random_words,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import text

TOXIC_DOC_IDS = set(range(0, 200, 5))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(4)
    base_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: text(rng, n in TOXIC_DOC_IDS, rng.randrange(60, 200)) for n in range(200)
    }
    question = " ".join(generate_random_words(rng, 30))
    texts |= {
        301: texts[1].upper(),
        302: texts[2] + " end",
        303: f"{text(rng, False)} {question}",
        304: None,
        305: "",
        306: text(rng, False, 60_000),
    }
    sources = ["web", "books", None]
    rows = [(n, doc_text, None, sources[n % 3], None) for n, doc_text in texts.items()]
    rows += [rows[3], (None, text(rng, False), "en", "web", 7)]
    tables = {
        "documents": with_conflicting_columns(
            create_local_df(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_local_df(
            spark,
            [(n, int(n in TOXIC_DOC_IDS)) for n in range(160)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(1, question)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_each_stage_drops_only_expected_rows(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    # Document 3 appears twice, so deduplication drops one of its rows.
    for (_, stage), dropped_ids in zip(
        filter_stages, [TOXIC_DOC_IDS, {1, 3, 304}, {302}, {303}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        before, after = Counter(docs_df.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        assert sorted(row.doc_id for row in (before - after).elements()) == sorted(
            dropped_ids
        )
        docs_df = filtered_df
    mixed_rows = mix_stage(spark, docs_df, corpus_dir).collect()
    assert {row[:-1] for row in mixed_rows} <= set(after)
    assert {row.epoch for row in mixed_rows} == {1, 2, 3}
    assert Counter(corpus_pipeline.run(spark, corpus_dir).collect()) == Counter(
        mixed_rows
    )


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
