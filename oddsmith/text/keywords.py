"""Lexicon-based lemmatisation and keyword extraction over the full text of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.ingestion.forum import keep_latest_fetch
from oddsmith.operators.frames import with_columns, project, summarise, top_per_group
from oddsmith.text.cleaning import join_lexicon, explode_tokens

MIN_WORD_LENGTH = 3
_LEMMA_EXPR = "nvl(lemma, word)"
_IS_KEYWORD = "word_class IN ('noun', 'name')"


def _tokenize_posts(posts: DataFrame, *keys: str) -> DataFrame:
    return explode_tokens(posts, keys, ["title", "selftext"]).filter(
        f"length(word) >= {MIN_WORD_LENGTH}"
    )


def _count_keywords_per_post(
    posts: DataFrame, lexicon: DataFrame, *keys: str
) -> DataFrame:
    return _count_keywords(
        join_lexicon(_tokenize_posts(posts, *keys), lexicon, _IS_KEYWORD), *keys
    )


def _count_keywords(nouns: DataFrame, *keys: str) -> DataFrame:
    return summarise(
        with_columns(nouns, keyword=_LEMMA_EXPR),
        [*keys, "keyword"],
        occurrences="count(*)",
        first_position="min(position)",
    )


def lemmatize(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each post's lemmas in text order, excluding stop words and short tokens."""
    tokens = join_lexicon(
        _tokenize_posts(posts, "hit_id"),
        lexicon,
        "word_class = 'stop' OR lemma != word",
        "left",
    )
    lemmas_per_post = summarise(
        with_columns(tokens.filter("NOT word_class <=> 'stop'"), base=_LEMMA_EXPR),
        ["hit_id"],
        bases="sort_array(collect_list(struct(position, base))).base",
    )
    return project(
        posts.select("hit_id").join(lemmas_per_post, "hit_id", "left"),
        "hit_id",
        lemmas="concat_ws(' ', bases)",
        n_tokens="nvl(array_size(bases), 0)",
    )


def post_keywords(posts: DataFrame, lexicon: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each post's most frequent nouns and names, breaking ties by first occurrence."""
    return _select_top_keywords(
        _count_keywords_per_post(posts, lexicon, "hit_id"), top_n
    )


def tagged_keywords(tokens: DataFrame, lexicon: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each post's top keywords from tokens already tagged with a ``word_class``.

    Unlike ``post_keywords``, this includes words that are missing from the lexicon.
    """
    nouns = tokens.filter(f"{_IS_KEYWORD} AND length(word) >= {MIN_WORD_LENGTH}")
    lemmatized = join_lexicon(
        nouns, lexicon.select("word", "lemma"), "lemma != word", "left"
    )
    return _select_top_keywords(_count_keywords(lemmatized, "hit_id"), top_n)


def _select_top_keywords(counts: DataFrame, top_n: int) -> DataFrame:
    order_by = "occurrences DESC, first_position"
    ranked = top_per_group(counts, ["hit_id"], order_by, top_n, "keyword_rank")
    return ranked.select("hit_id", "keyword_rank", "keyword", "occurrences")


def market_keywords(posts: DataFrame, lexicon: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each market's most frequent nouns and names, using the latest version of each post."""
    latest_posts = keep_latest_fetch(posts, ["market_id", "post_id"])
    counts = summarise(
        _count_keywords_per_post(latest_posts, lexicon, "market_id", "post_id"),
        ["market_id", "keyword"],
        occurrences="sum(occurrences)",
        n_posts="count(*)",
    )
    order_by = "occurrences DESC, keyword"
    ranked = top_per_group(counts, ["market_id"], order_by, top_n, "keyword_rank")
    return ranked.select(
        "market_id", "keyword_rank", "keyword", "occurrences", "n_posts"
    )
