"""Test that deduplicating revised records reuses the shuffle needed to compute features."""

from oddsmith.features import price_tails, trends
from tests.support import at, day, collect_single_row, table


def count_shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def create_revised_prices_df(spark, final_prices):
    points = [
        {"market_id": "m", "ts": at(days), "price": value, "fetched_at": at(fetch_day)}
        for days, price in enumerate(final_prices)
        for fetch_day, value in enumerate([1 - price, price])
    ]
    return table(spark, "price_history", points)


def test_search_interest_is_shuffled_once(spark):
    record_key = {"market_id": "m", "keyword": "k", "interest_date": day()}
    revisions = [
        record_key | {"interest_value": 9 - n, "fetched_at": at(n)} for n in range(3)
    ]
    features_df = trends.keyword_features(table(spark, "search_interest", revisions))
    assert count_shuffles(features_df) == 1
    assert features_df.select("n_points", "trend_current").collect() == [(1, 7)]


def test_price_chunking_shuffles_once(spark):
    chunked_df = price_tails.chunk_price_series(
        create_revised_prices_df(spark, [0.25, 0.125])
    )
    assert (
        count_shuffles(chunked_df.groupBy("market_id", price_tails.CHUNK_COL).count())
        == 1
    )
    assert collect_single_row(price_tails.compute_final_tails(chunked_df))[
        "recent_prices"
    ] == [0.125, 0.25]


def test_latest_features_shuffle_only_price_tails(spark, monkeypatch):
    shuffle_counts = []
    original_materialize = price_tails.materialize

    def materialize_spy(df):
        shuffle_counts.append(count_shuffles(df))
        return original_materialize(df)

    monkeypatch.setattr(price_tails, "materialize", materialize_spy)
    tails = collect_single_row(
        price_tails.compute_latest_tails(
            create_revised_prices_df(spark, [0.25, 0.5, *[0.0] * 70])
        )
    )
    assert (tails["recent_prices"], tails["recent_returns"]) == ([0] * 60, [-1, 1])
    assert shuffle_counts[0] == 1
