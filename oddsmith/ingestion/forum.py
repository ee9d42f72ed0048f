"""Forum posts and their comment threads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.times import from_unix_seconds, utc_day
from oddsmith.operators.frames import (
    with_columns,
    explode_numbered,
    keep_latest,
    project,
)
from oddsmith.text.stars import with_star_scores

FETCH_ORDER = ("fetched_at", "hit_id")


def _fill_missing_author(author: str) -> str:
    return f"nvl(nullif({author}, ''), '[deleted]')"


def keep_latest_fetch(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the most recently fetched row per key, since posts can be refetched later with edits."""
    return keep_latest(posts, keys, FETCH_ORDER)


def normalise_posts(posts: DataFrame) -> DataFrame:
    """Add the fetch date and creation timestamp to posts, and fill in missing bodies and authors."""
    return with_columns(
        posts,
        run_date=utc_day("fetched_at"),
        created_at=from_unix_seconds("created_utc"),
        selftext="nvl(selftext, '')",
        author=_fill_missing_author("author"),
    )


def to_mentions(scored_posts: DataFrame) -> DataFrame:
    """Convert normalised, scored posts with a creation time to the sentiment scores schema."""
    return project(
        with_star_scores(scored_posts.filter("created_at IS NOT NULL")),
        *("market_id", "vader_compound", "bert_score", "score", *FETCH_ORDER),
        source="'reddit'",
        text_id="post_id",
        ts="created_at",
    )


def comments(posts: DataFrame) -> DataFrame:
    """Explode each post's most recently fetched thread into one row per comment."""
    threads = posts.filter("comments IS NOT NULL").select(
        "post_id", *FETCH_ORDER, "comments"
    )
    return project(
        explode_numbered(
            keep_latest_fetch(threads, ["post_id"]), "comments", "post_id"
        ),
        "post_id",
        "position",
        comment_id="item.comment_id",
        body="item.body",
        score="item.score",
        created_at=from_unix_seconds("item.created_utc"),
        author=_fill_missing_author("item.author"),
    )
