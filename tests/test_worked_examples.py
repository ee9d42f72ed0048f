"""Test queries on a small synthetic dataset against hand-computed expected values."""

import json
import math

import pytest

from oddsmith.plans.directory import get_all_queries
from tests.support import NAN, assert_same_rows, at, day, collect_dicts, write_tables

# Market a has 12 mentions: six with a sentiment of -0.2, followed by six with 0.6.
MENTION_DEVIATION = math.sqrt(12 * 0.4**2 / 11)
# Its price stays at 0.4 for seven days and then rises to 0.5: six returns of 0 and one of 0.25.
VOLATILITY = 0.25 / math.sqrt(7)
# Its volume is 10 shares on the first of eight days and 30 on the last: a daily mean of 5.
VOLUME_ZSCORE = 25 / math.sqrt((5**2 + 6 * 5**2 + 25**2) / 7)
SMART_MONEY = math.log(1 + 40) * (1 - MENTION_DEVIATION)


def _tables():
    def make_price(market_id, days, price, fetched_day=20):
        fields = {
            "market_id": market_id,
            "token_id": market_id,
            "fetched_at": at(fetched_day),
        }
        return fields | {"ts": days if days is None else at(days), "price": price}

    def make_prediction(
        prediction_id, model_name, market_id, days, probability, outcome
    ):
        return {
            "prediction_id": prediction_id,
            "model_name": model_name,
            "market_id": market_id,
        } | {
            "prediction_date": day(days),
            "predicted_probability": probability,
            "actual_outcome": outcome,
        }

    def make_response(response_id, endpoint, body):
        fields = {
            "response_id": response_id,
            "endpoint": endpoint,
            "body": json.dumps(body),
        }
        return fields | {"fetched_at": at(response_id), "market_id": "a"}

    resolved_market = {"resolved": True, "end_date": at(8)}
    mention = {"market_id": "a", "bert_score": 0.5}
    unkeyed_mention = {"source": "news", "ts": at()}
    trade = {"market_id": "a", "token_id": "a"}
    importance = {"model_name": "m", "trained_at": at(2)}
    return {
        "markets": [
            resolved_market
            | {"market_id": "a", "question": "A" * 45, "category": "x"}
            | {"resolution_outcome": "Yes"},
            resolved_market
            | {"market_id": "b", "question": "B?", "resolution_outcome": "No"},
        ],
        "price_history": [
            *(make_price("a", days, 0.4) for days in range(7)),
            *(make_price("a", 7, 0.5, fetched_day) for fetched_day in (20, 21)),
            *(
                make_price("b", 0, 0.25),
                make_price("b", None, 0.3),
                make_price("b", 1, NAN),
                make_price("b", 2, 55.0),
            ),
            make_price("unknown", 0, 0.5),
        ],
        "trades": [
            trade | {"trade_id": "1", "ts": at(), "price": 0.2, "size": 10.0},
            *[trade | {"trade_id": "2", "ts": at(7), "price": 0.6, "size": 30.0}] * 2,
            trade | {"trade_id": "3", "ts": at(7), "price": NAN, "size": 5.0},
        ],
        "sentiment_scores": [
            *(
                mention
                | {"source": "reddit", "ts": at(hours=n), "vader_compound": -0.2}
                | {"score": -4}
                for n in range(6)
            ),
            *(
                mention
                | {"source": "twitter", "ts": at(7), "vader_compound": 0.6, "score": 3}
                | {"text_id": str(n)}
                for n in range(6)
            ),
            *(
                unkeyed_mention | {"vader_compound": value}
                for value in (None, NAN, 1.5)
            ),
        ],
        # Constant at 10 for a week, then increasing by 5 per day to 45.
        "search_interest": [
            {
                "market_id": "a",
                "keyword": "k",
                "interest_date": day(n),
                "fetched_at": at(20),
            }
            | {"interest_value": 10 + 5 * max(n - 6, 0)}
            for n in range(14)
        ],
        "predictions": [
            make_prediction(1, "m", "a", 1, 0.85, 1),
            make_prediction(2, "m", "b", 1, 0.85, 0),
            make_prediction(3, "m", "b", 8, 0.2, 0),
            make_prediction(4, "n", "a", 1, 0.5, 1),
            make_prediction(5, "n", "a", 8, 0.7, None),
            make_prediction(6, "m", "a", 8, NAN, 1),
        ],
        "feature_store": [
            {
                "snapshot_id": snapshot_id,
                "market_id": "a",
                "snapshot_date": day(days),
                "features": "{}",
            }
            for snapshot_id, days in ((1, 5), (2, 3))
        ],
        "model_metadata": [
            importance | {"feature_name": "vwap", "importance_score": 0.2},
            importance | {"feature_name": "vwap", "importance_score": 0.5},
            importance
            | {"feature_name": "sentiment_x_volume", "importance_score": 0.5},
            importance
            | {"feature_name": "spread", "importance_score": 0.9, "trained_at": at(1)},
        ],
        "api_responses": [
            make_response(
                1,
                "trades",
                {
                    "data": [
                        {
                            "id": "t",
                            "match_time": "1704067260",
                            "price": "0.25",
                            "size": "n/a",
                        },
                        {
                            "id": "u",
                            "match_time": "2024-01-01T03:00:00+02:00",
                            "size": "4",
                        },
                    ]
                },
            ),
            make_response(
                2,
                "closed_markets",
                [
                    {"id": "a", "resolved": True, "resolution_outcome": "No"},
                ],
            ),
            make_response(
                3,
                "closed_markets",
                [
                    {"id": "a", "resolved": True, "resolution_outcome": "Yes"},
                    {"id": "b", "resolved": True, "resolution_outcome": "yes"},
                    {"id": "c", "resolution_outcome": "Yes"},
                ],
            ),
            make_response(
                4, "related", {"keyword": "k", "top": [{"query": "q", "value": 9}, {}]}
            ),
        ],
    }


# Maps each query name to (columns to select, filter condition, expected rows).
EXAMPLES = {
    "ingest_trades": (
        "trade_id ts price size",
        "true",
        [("t", at(minutes=1), 0.25, None), ("u", at(hours=1), None, 4.0)],
    ),
    "ingest_resolved_markets": ("market_id outcome", "true", [("a", 1), ("b", None)]),
    "ingest_related_queries": (
        "kind position related_query value",
        "true",
        [("top", 1, "q", 9), ("top", 2, None, None)],
    ),
    "validate_prices": (
        "market_id total_rows null_timestamps null_prices out_of_range duplicates is_valid",
        "market_id != 'unknown'",
        [("a", 9, 0, 0, 0, 1, True), ("b", 4, 1, 1, 1, 0, False)],
    ),
    "validate_sentiment": (
        "source total_rows null_scores out_of_range duplicates is_valid",
        "source != 'twitter'",
        [("reddit", 6, 0, 0, 0, True), ("news", 3, 2, 1, 1, False)],
    ),
    "null_counts": (
        "column_name total_rows null_count",
        "table_name = 'price_history' AND null_count > 0",
        [("ts", 14, 1), ("price", 14, 1)],
    ),
    "duplicate_rows": (
        "market_id ts copies first_fetched_at last_fetched_at",
        "true",
        [("a", at(7), 2, at(20), at(21))],
    ),
    "orphan_market_ids": (
        "table_name market_id n_rows",
        "true",
        [("price_history", "unknown", 1)],
    ),
    "trade_volume_stats": (
        "trade_count_24h volume_total volume_mean vwap",
        "true",
        [(2, 40.0, 20.0, 0.5)],
    ),
    "sentiment_features": (
        "sentiment_mean_vader sentiment_std_vader sentiment_weighted_vader positive_ratio"
        " sentiment_momentum sentiment_slope mention_velocity mention_count_reddit"
        " sentiment_mean_reddit sentiment_mean_twitter sentiment_mean_bert",
        "true",
        [
            (
                0.2,
                MENTION_DEVIATION,
                0.4,
                0.5,
                0.8,
                0.4 * 36 / 143,
                12 / 7,
                6,
                -0.2,
                0.6,
                0.5,
            )
        ],
    ),
    "daily_sentiment_vs_price": (
        "day mention_count vader_pct bert_pct price_pct",
        "market_id = 'a' AND dayofmonth(day) IN (1, 2, 8)",
        [
            (day(0), 6, 40.0, 50.0, 40.0),
            (day(1), 0, None, None, 40.0),
            (day(7), 6, 80.0, 50.0, 50.0),
        ],
    ),
    "trend_slopes": (
        "trend_slope_7d trend_slope_30d trend_acceleration",
        "true",
        [(5.0, None, 5.0)],
    ),
    "interaction_features": (
        "sentiment_x_volume trend_x_momentum sentiment_price_divergence divergence_flag"
        " smart_money_indicator attention_adjusted_price consensus_strength contrarian_signal",
        "true",
        [
            (0.2 * VOLUME_ZSCORE, 0.5, 0.7, 0, SMART_MONEY, 0.3625, 0.0, 0),
            (None, None, None, 0, None, None, None, 0),
        ],
    ),
    "market_features": (
        "volatility_7d volume_zscore",
        "market_id = 'a'",
        [(VOLATILITY, VOLUME_ZSCORE)],
    ),
    "latest_feature_snapshots": ("snapshot_id snapshot_date", "true", [(1, day(5))]),
    "paired_forecasts": (
        "market_id model_a model_b p_a p_b",
        "true",
        [("a", "m", "n", 0.85, 0.5)],
    ),
    "calibration_curve": (
        "bin n_samples mean_predicted fraction_positive ece mce",
        "model_name = 'm'",
        [(1, 1, 0.2, 0.0, 0.3, 0.35), (8, 2, 0.85, 0.5, 0.3, 0.35)],
    ),
    "quantile_calibration_curve": (
        "bin n_samples mean_predicted",
        "model_name = 'm'",
        [(0, 1, 0.2), (4, 2, 0.85)],
    ),
    "reliability_diagram": (
        "bin bin_center n_samples calibration_error",
        "model_name = 'm' AND bin IN (1, 2, 8)",
        [(1, 0.15, 0, None), (2, 0.25, 1, 0.2), (8, 0.85, 2, 0.35)],
    ),
    "favorite_longshot_bias": (
        "bin bias bias_direction",
        "true",
        [
            (2, 0.2, "overconfident"),
            (5, -0.5, "underconfident"),
            (8, 0.35, "overconfident"),
        ],
    ),
    "temporal_bias": (
        "period n_samples brier_score mean_bias",
        "model_name = 'm'",
        [
            ("2024-01", 3, 0.785 / 3, 0.3),
            ("2024-01-01/2024-01-07", 2, 0.3725, 0.35),
            ("2024-01-08/2024-01-14", 1, 0.04, 0.2),
        ],
    ),
    "latest_predictions": (
        "position prediction_id label band",
        "true",
        [
            (1, 5, "A" * 40 + "...", "medium"),
            (2, 3, "B?...", "low"),
            (3, 6, "A" * 40 + "...", "low"),
        ],
    ),
    "market_prediction_history": (
        "position prediction_id brier_score",
        "true",
        [(1, 1, 0.0225), (2, 4, 0.25), (3, 5, None), (4, 6, None)],
    ),
    "compare_models": (
        "prediction_id brier_score",
        "true",
        [(1, 0.0225), (2, 0.7225), (3, 0.04), (4, 0.25), (6, None)],
    ),
    "stored_feature_importance": (
        "importance_rank feature_name importance_score family",
        "true",
        [(1, "sentiment_x_volume", 0.5, "interaction"), (2, "vwap", 0.5, "market")],
    ),
    "brier_by_model_and_category": (
        "level category n_samples brier_score skill_score",
        "level IN ('category', 'all')",
        [
            ("category", "x", 2, 0.13625, 0.0),
            ("category", None, 2, 0.38125, 0.0),
            ("all", None, 4, 0.25875, -0.035),
        ],
    ),
    "market_price_accuracy": (
        "lead_days n_markets brier_score skill_score",
        "true",
        [(1, 2, 0.15625, 0.375), (7, 2, 0.21125, 0.155)],
    ),
    "market_price_longshot_bias": (
        "bin n_samples n_markets bias",
        "true",
        [(2, 1, 1, 0.25), (4, 7, 1, -0.6), (5, 1, 1, -0.5)],
    ),
    "model_vs_market_price": (
        "model_name n_samples model_brier market_brier improvement_pct",
        "true",
        [("m", 3, 0.785 / 3, 0.485 / 3, -30 / 0.485), ("n", 1, 0.25, 0.36, 11 / 0.36)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("example"), **_tables())


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_values(spark, example_dir, name):
    columns, condition, expected_rows = EXAMPLES[name]
    actual_df = (
        get_all_queries()[name](spark, example_dir)
        .filter(condition)
        .select(columns.split())
    )
    assert_same_rows(
        collect_dicts(actual_df),
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )


def test_category_bias_bands_and_efficiency(spark, tmp_path):
    # Brier score of ten 0.73 forecasts, seven resolving Yes: (7 * 0.27^2 + 3 * 0.73^2) / 10 = 0.2109.
    forecast = {"market_id": "a", "model_name": "m", "predicted_probability": 0.73}
    forecasts = [forecast | {"actual_outcome": int(n < 7)} for n in range(10)]
    markets = [{"market_id": "a", "category": "x"}]
    input_dir = write_tables(spark, tmp_path, markets=markets, predictions=forecasts)
    (row,) = collect_dicts(get_all_queries()["category_bias"](spark, input_dir))
    assert (row["brier_band"], row["bias_band"]) == (4, 2)
    assert row["efficiency_pct"] == pytest.approx(29.7)
