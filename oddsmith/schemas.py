"""Explicit schemas for the input tables. No job relies on schema inference."""

_BOOK_SIDE_TYPE = "array<struct<price: string, size: string>>"
_COMMENTS_TYPE = (
    "array<struct<comment_id: string, body: string, score: int, created_utc: double,"
    " author: string>>"
)

TABLE_SCHEMAS = {
    "api_responses": (
        "response_id bigint, endpoint string, market_id string, token_id string,"
        " fetched_at timestamp, body string"
    ),
    "price_history": (
        "market_id string, token_id string, ts timestamp, price double, fetched_at timestamp"
    ),
    "trades": (
        "trade_id string, market_id string, token_id string, ts timestamp, price double,"
        " size double, side string"
    ),
    "order_books": (
        "book_id bigint, market_id string, token_id string, fetched_at timestamp,"
        f" bids {_BOOK_SIDE_TYPE}, asks {_BOOK_SIDE_TYPE}"
    ),
    "posts": (
        "hit_id bigint, post_id string, market_id string, title string, selftext string,"
        " score int, num_comments int, created_utc double, subreddit string, author string,"
        f" url string, upvote_ratio double, fetched_at timestamp, comments {_COMMENTS_TYPE},"
        " star_logits array<double>"
    ),
    "search_interest": (
        "market_id string, keyword string, interest_date date, interest_value int,"
        " fetched_at timestamp"
    ),
    "markets": (
        "market_id string, question string, slug string, category string, end_date timestamp,"
        " resolved boolean, resolution_outcome string, liquidity decimal(18,2),"
        " volume decimal(18,2), created_at timestamp"
    ),
    "sentiment_scores": (
        "market_id string, source string, text_id string, ts timestamp, vader_compound double,"
        " bert_score double, score int"
    ),
    "feature_store": (
        "snapshot_id bigint, market_id string, snapshot_date date, features string,"
        " created_at timestamp"
    ),
    "predictions": (
        "prediction_id bigint, market_id string, model_name string, model_version string,"
        " predicted_probability double, actual_outcome int, prediction_date date,"
        " created_at timestamp"
    ),
    "model_metadata": (
        "metadata_id bigint, model_name string, model_version string, feature_name string,"
        " importance_score double, trained_at timestamp"
    ),
    "lexicon": "word string, lemma string, word_class string, valence double",
}

# The event-time column of each time-series table.
EVENT_TIME_COLUMNS = {
    "price_history": "ts",
    "trades": "ts",
    "order_books": "fetched_at",
    "sentiment_scores": "ts",
    "search_interest": "interest_date",
    "feature_store": "snapshot_date",
    "predictions": "prediction_date",
}
