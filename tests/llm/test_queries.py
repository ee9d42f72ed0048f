"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmith.llm import queries, queries_sql
from tests.llm.corpora import collect_by_doc_id
from tests.llm.test_clustering import reference_k_means
from tests.llm.test_jaccard_join import reference_jaccard_join, drop_link_counts
from tests.llm.test_repeats import reference_remove_repeated_bytes
from tests.llm.test_token_counts import reference_token_counts, get_tokenizer_path
from tests.support import assert_same_rows, pairwise_auc, read_table, collect_dicts

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": ("()(AKIA[A-Z0-9]+)", 18),
    "hex": ("()([0-9a-f]+)", 16),
}


@pytest.fixture(scope="module")
def texts(small_dir):
    return {row["doc_id"]: row["text"] for row in read_table(small_dir, "documents")}


@pytest.mark.parametrize(
    "name",
    ["exact_copies", "repeated_passage_removal", "url_verdicts", "source_divergence"],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        expected = (
            connection.sql(getattr(queries_sql, name.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(collect_dicts(getattr(queries, name)(spark, small_dir)), expected)


def test_contamination_flags_documents_containing_benchmark_items(
    spark, small_dir, texts
):
    items = [row["text"].casefold() for row in read_table(small_dir, "benchmark")]
    match_counts = {
        n: sum(item in text.casefold() for item in items) for n, text in texts.items()
    }
    actual = collect_by_doc_id(
        queries.benchmark_contamination(spark, small_dir), "contaminated", "n_items"
    )
    assert any(match_counts.values()) and actual == {
        n: (count > 0, count) for n, count in match_counts.items()
    }


def test_near_duplicate_groups_match_reference(spark, small_dir, texts):
    result_df = queries.near_copy_groups(spark, small_dir)
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == drop_link_counts(reference_jaccard_join(texts, 3, 0.9))


def test_toxicity_on_held_out_labels(spark, data_dir):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = [
        row for row in read_table(data_dir, "labels") if predictions[row["doc_id"]][0]
    ]
    y_true = [row["toxic"] for row in labels]
    scores = [predictions[row["doc_id"]][1] for row in labels]
    assert pairwise_auc(y_true, scores) > 0.9
    assert sum(
        label == (score >= 0.7) for label, score in zip(y_true, scores)
    ) > 0.95 * len(y_true)


def test_repeated_byte_removal(spark, small_dir, texts):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in reference_remove_repeated_bytes(
            texts, 100
        ).items()
    }
    result_df = queries.repeated_byte_removal(spark, small_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_source_mix_allocates_full_word_budget(spark, small_dir, texts):
    rows = queries.source_mix(spark, small_dir).collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size and row.target <= 3 * row.source_size
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    for (source, target), n_words in sampled_words.items():
        assert (
            abs(n_words - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_detects_plaintext_secrets(spark, small_dir, texts):
    rows = queries.secret_findings(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[2]) >= min_length
        )
        spans, pattern_counts = [span for *_, span in matches], Counter(
            rank for _, rank, _ in matches
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            pattern_counts[rank] for rank in range(3)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_token_counts(spark, small_dir, texts):
    counts = dict(
        zip(texts, reference_token_counts(get_tokenizer_path(), list(texts.values())))
    )
    actual = collect_by_doc_id(
        queries.token_counts(spark, small_dir), "n_tokens", "over_limit"
    )
    assert actual == {doc_id: (count, count > 2048) for doc_id, count in counts.items()}


def test_embedding_clusters(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(small_dir, "embeddings")
    ]
    assignments, centroids = reference_k_means(rows, n_clusters=16, rounds=3)
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    ]
    assert sorted(queries.embedding_clusters(spark, small_dir).collect()) == sorted(
        expected
    )


def test_quality_on_held_out_labels(spark, data_dir):
    predictions = collect_by_doc_id(
        queries.quality_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = [
        row for row in read_table(data_dir, "labels") if predictions[row["doc_id"]][0]
    ]
    y_true = [row["quality"] for row in labels]
    scores = [predictions[row["doc_id"]][1] for row in labels]
    assert pairwise_auc(y_true, scores) > 0.95
    assert sum(
        label == (score >= 0.7) for label, score in zip(y_true, scores)
    ) > 0.95 * len(y_true)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, query):
    before = collect_by_doc_id(query(spark, small_dir), "held_out", "score")
    labels = []
    for row in read_table(small_dir, "labels"):
        flipped = {name: 1 - row[name] for name in ("quality", "toxic")}
        labels.append(row | flipped if before[row["doc_id"]][0] else row)
    for name, rows in (
        ("labels", labels),
        ("documents", read_table(small_dir, "documents")),
    ):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    after = collect_by_doc_id(query(spark, str(tmp_path)), "held_out", "score")
    assert [after[n][1] for n in before] == pytest.approx(
        [score for _, score in before.values()]
    )


@pytest.mark.parametrize(
    "query, unwanted",
    [
        (queries.source_mix, "Python|Pandas|Arrow"),
        (queries.url_verdicts, "Python|Pandas|Arrow|Join|Exchange"),
    ],
)
def test_native_query_plans_have_no_python_udfs(spark, small_dir, query, unwanted):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(unwanted, plan)
