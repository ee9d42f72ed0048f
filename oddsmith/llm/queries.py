"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.clustering import cluster_embeddings
from oddsmith.llm.corpus import read_table
from oddsmith.llm.decontamination import Decontaminator
from oddsmith.llm.divergence import audit_sources
from oddsmith.llm.exact_dedup import find_exact_duplicates
from oddsmith.llm.jaccard_join import jaccard_join
from oddsmith.llm.mixing import MixtureConfig, cyclic_weights
from oddsmith.llm.quality import extract_quality_features, train_quality_model
from oddsmith.llm.secret_scan import scan_secrets
from oddsmith.llm.substring_dedup import remove_repeated_words
from oddsmith.llm.suffix_dedup import remove_repeated_bytes
from oddsmith.llm.token_counts import count_tokens
from oddsmith.llm.toxicity import train_toxicity_model
from oddsmith.llm.url_filter import classify_urls, create_rule_table
from oddsmith.operators.frames import project
from oddsmith.runtime import materialize

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.7
TRAINING_MIXTURE = MixtureConfig(
    cyclic_weights([1, 2, 3]), budget_share=1.0, max_epochs=3
)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
_HELD_OUT_OF_QUALITY = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
_REMOVED = "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and best match location."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return project(
        decontaminator.find(read_table(spark, data_dir, "documents")),
        "doc_id",
        contaminated="size(matches) > 0",
        n_items="bigint(size(matches))",
        similarity="coalesce(get(matches, 0).similarity, 0D)",
        item_id="get(matches, 0).item_id",
        first_word="get(matches, 0).first_word",
        n_words="get(matches, 0).n_words",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate groups and links at 90% Jaccard similarity of three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from training."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT}")
    return project(
        train_toxicity_model(docs_df, labels_df).score(docs_df),
        "doc_id",
        held_out=_HELD_OUT,
        score="score",
        predicted=f"int(score >= {TOXICITY_THRESHOLD}D)",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report what each document has removed and retained."""
    return project(
        remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=100),
        "doc_id",
        "n_bytes",
        n_removed=_REMOVED,
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 35-word passages and report the result for each document."""
    return project(
        remove_repeated_words(read_table(spark, data_dir, "documents"), window=35),
        "doc_id",
        "n_words",
        n_removed=_REMOVED,
        kept_sha256="sha2(kept, 256)",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    allocation_df = TRAINING_MIXTURE.allocate(read_table(spark, data_dir, "documents"))
    return allocation_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and return the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and all secret spans."""
    plaintext_expr = "filter(findings, found -> size(found.encodings) = 0)"

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter({plaintext_expr}, found -> found.kind = '{kind}')))"

    def build_spans_expr(findings_expr: str) -> str:
        span_expr = "concat_ws(':', found.kind, found.start, found.end)"
        return f"array_join(transform({findings_expr}, found -> {span_expr}), ',')"

    return project(
        scan_secrets(read_table(spark, data_dir, "documents")),
        "doc_id",
        n_assign=build_count_expr("assign"),
        n_access=build_count_expr("access"),
        n_hex=build_count_expr("hex"),
        base_sha256=f"sha2({build_spans_expr(plaintext_expr)}, 256)",
        spans=build_spans_expr("findings"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding the model's context length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return project(counts_df, "*", over_limit=f"n_tokens > {int(limit)}")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances between same-language sources, and each one's top 50 distinctive terms."""
    audit = audit_sources(
        read_table(spark, data_dir, "documents"),
        min_documents=30,
        smoothing=5,
        top_terms=50,
    )
    group_cols = ("lang", "source")
    pairs_df = project(
        audit.pairs,
        *group_cols,
        part="'pair'",
        item="other",
        value="distance",
        rank="rank",
    )
    terms_df = project(
        audit.terms,
        *group_cols,
        part="'term'",
        item="term",
        value="excess",
        rank="rank",
    )
    return pairs_df.union(terms_df)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 16 clusters in three iterations, with their distances and inertias."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    result = cluster_embeddings(
        embeddings_df, n_clusters=16, dimensions=64, rounds=3, scale=64, seed=1
    )
    clusters_df = project(
        result.clusters,
        "cluster",
        cluster_inertia="inertia",
        inertia=f"{result.inertia}L",
        centroid_sha256="sha2(array_join(CAST(centroid AS array<string>), ','), 256)",
    )
    joined_df = result.assignments.join(F.broadcast(clusters_df), "cluster")
    return joined_df.select(*result.assignments.columns, *clusters_df.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of them from training."""
    features_df = materialize(
        extract_quality_features(read_table(spark, data_dir, "documents"))
    )
    labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT {_HELD_OUT_OF_QUALITY}"
    )
    return project(
        train_quality_model(features_df, labels_df).score(features_df),
        "doc_id",
        held_out=_HELD_OUT_OF_QUALITY,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD}D)",
    )
