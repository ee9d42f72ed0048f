"""Small synthetic test tables with far more edge cases than real data.

The data is skewed: one hot market holds a third of the rows, most of them on a single day. Series
contain long runs of zeros, timestamps and scores tie, rows are duplicated, and every optional
column has nulls and NaN.
"""

import json
import random
from decimal import Decimal

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.ingestion.responses import PAYLOAD_SPECS
from tests.support import INF, NAN, at, day

MARKETS = ["hot", *(f"m{i}" for i in range(24)), "É", "Z"]
SERIES_LENGTHS = [1, 2, 6, 7, 8, 13, 14, 15, 29, 30, 31, 32, 59, 60, 61, 62, 150, 240]
LAST_DAY = 40


class RandomDataGenerator(random.Random):
    def spoil(self, value, *bad_values, chance=0.08):
        """Replace ``value`` with one of ``bad_values`` (default None) with probability ``chance``."""
        return self.choice(bad_values or [None]) if self.random() < chance else value

    def market(self):
        return (
            "hot" if self.random() < 1 / 3 else self.choice([*MARKETS[1:], "stranger"])
        )

    def instant(self, market=None):
        if market == "hot" and self.random() < 0.7:
            return at(20, minutes=self.randrange(30))
        return at(self.randrange(LAST_DAY), hours=self.choice([0, 0, 6, 23]))

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
        )
        self.shuffle(rows)
        return rows


def _generate_markets(dice):
    return [
        {
            "market_id": market,
            "question": f"Will {market} happen? " + "🙂" * dice.randrange(40),
            "category": dice.choice(["Sports", "Sports", "Sports ", "", None]),
            "end_date": dice.spoil(
                at(dice.choice([10, 30, 45, 130, 400]), hours=12 * (i % 2))
            ),
            "resolved": market == "hot" or dice.choice([True, True, True, False, None]),
            "resolution_outcome": dice.spoil(["Yes", "No"][i % 2], "yes", "No ", None),
            "liquidity": dice.spoil(Decimal("1.50")),
            "created_at": dice.spoil(at(-i)),
        }
        for i, market in enumerate([*MARKETS, "silent"])
    ]


def _generate_prices(dice):
    rows = []
    for i, market in enumerate([*MARKETS, "stranger"]):
        length = 900 if market == "hot" else SERIES_LENGTHS[i % len(SERIES_LENGTHS)]
        zeros_left = 0
        for step in range(length):
            if not zeros_left and dice.random() < 0.015:
                zeros_left = dice.choice([1, 2, 5, 70, 130])
            price = (
                0.0 if zeros_left else 0.25 if i % 7 == 3 else dice.randint(1, 20) / 20
            )
            zeros_left = max(0, zeros_left - 1)
            hours = step * 24 * LAST_DAY // length
            in_burst = market == "hot" and 200 < step < 700
            point = {
                "market_id": market,
                "token_id": f"t-{market}",
                "ts": at(20, seconds=step) if in_burst else at(hours=hours),
                "price": price,
                "fetched_at": at(50 + step % 3),
            }
            rows.append(point)
            if dice.random() < 0.1:
                revised_price = dice.choice([None, NAN, -0.1, 55.0, INF, price / 2])
                rows.append(
                    point
                    | {
                        "price": revised_price,
                        "ts": dice.spoil(point["ts"]),
                        "fetched_at": at(51),
                    }
                )
    return dice.with_copies(rows)


def _generate_trades(dice):
    def make_trade(i, market):
        return {
            "trade_id": f"x{i}",
            "market_id": market,
            "token_id": f"t-{market}",
            "ts": dice.spoil(dice.instant(market)),
            "price": dice.spoil(dice.random(), None, NAN, INF, 7.0),
            "size": (
                0.0
                if market == "m1"
                else dice.spoil(dice.randint(0, 99) / 4, None, NAN, -3.0)
            ),
        }

    constant_trades = [
        make_trade(-i - 1, "steady") | {"ts": at(i), "price": 0.5, "size": 0.1}
        for i in range(9)
    ]
    return dice.with_copies(
        [make_trade(i, dice.market()) for i in range(300)] + constant_trades
    )


def _generate_order_books(dice):
    def make_amount():
        return dice.spoil(
            str(dice.randint(1, 120) / 100), None, "", "n/a", "NaN", "1e-1"
        )

    def make_levels():
        levels = [
            {"price": make_amount(), "size": make_amount()}
            for _ in range(dice.randrange(8))
        ]
        return dice.spoil([dice.spoil(level) for level in levels])

    return dice.with_copies(
        [
            {
                "book_id": i,
                "market_id": dice.market(),
                "token_id": "t",
                "fetched_at": at(dice.randrange(5) * 8),
                "bids": make_levels(),
                "asks": make_levels(),
            }
            for i in range(70)
        ]
    )


def _generate_sentiment(dice):
    def make_mention(market):
        score = 0.3 if market == "m2" else dice.randint(-20, 20) / 20
        return {
            "market_id": dice.spoil(market, chance=0.02),
            "source": dice.choice(["reddit", "twitter", "news", "Reddit"]),
            "text_id": dice.choice([None, "a", "B", "é"]),
            "ts": dice.instant(market),
            "vader_compound": (
                None if market == "m3" else dice.spoil(score, None, NAN, 1.5, -INF)
            ),
            "bert_score": dice.spoil(dice.random(), None, NAN, 1.2),
            "score": dice.spoil(dice.randint(-3, 40)),
        }

    return dice.with_copies([make_mention(dice.market()) for _ in range(550)])


def _generate_search_interest(dice):
    rows = []
    for market in [*MARKETS[:20], None]:
        for keyword in dice.sample(
            ["apple", "Zebra", "é.b", "b c"], dice.randint(1, 3)
        ):
            length = dice.choice([1, 6, 7, 13, 14, 29, 30, 45])
            level = dice.choice([0, 9, 50, 50])
            start = dice.randrange(-20, 15)
            for step in range(length):
                value = (
                    dice.spoil(dice.randint(30, 50), 100, None)
                    if level == 50
                    else level
                )
                point = {
                    "market_id": market,
                    "keyword": keyword,
                    "interest_value": value,
                }
                point |= {"interest_date": day(start + step), "fetched_at": at(50)}
                rows.append(point)
                if level == 50 and dice.random() < 0.1:
                    rows.append(
                        point | {"interest_value": 41, "fetched_at": at(49 + step % 3)}
                    )
    return dice.with_copies(rows)


def _generate_snapshots(dice):
    def make_features_json():
        values = {
            name: dice.spoil(
                dice.randint(0, 8) / 8, None, "NaN", "0.5", True, [1], chance=0.2
            )
            for name in FEATURE_NAMES[:-3]
        }
        text = json.dumps(values | {FEATURE_NAMES[-2]: 0.1, "unknown": 1})
        return dice.spoil(text, "{}", text[:-1], f"{text} and more", f"[{text}]", "")

    snapshot_keys = [
        (market, offset)
        for market in [*MARKETS, "stranger", "silent"]
        for offset in ([19, 20, 21] if market == "hot" else [])
        + dice.sample(range(-2, 19), 2)
        + dice.sample([*range(22, 44), 365, 365 + 1], 3)
    ]
    return [
        {"snapshot_id": i, "market_id": market, "snapshot_date": day(offset)}
        | {"features": make_features_json(), "created_at": dice.spoil(at(offset))}
        for i, (market, offset) in enumerate(snapshot_keys)
    ]


def _generate_predictions(dice):
    def make_probability(model):
        if model == "constant":
            return 0.5
        return dice.random() if model == "smooth" else dice.randint(0, 10) / 10

    models = dice.choices(["smooth", "Steps", "steps", "constant"], k=1200) + ["single"]
    return [
        {
            "prediction_id": i,
            "market_id": dice.spoil(dice.market(), chance=0.03),
            "model_name": model,
            "model_version": dice.choice(["v1", None]),
            "predicted_probability": dice.spoil(
                make_probability(model), None, NAN, -0.2, 70.0
            ),
            "actual_outcome": dice.spoil(dice.randint(0, 1), None, -1),
            "prediction_date": day(dice.choice([-2, -1, 0, 10, 11, 20, 21, 31, 46])),
        }
        for i, model in enumerate(models)
    ]


def _generate_model_metadata(dice):
    return [
        {
            "metadata_id": i,
            "model_name": dice.choice(["a", "a", "a", "b"]),
            "feature_name": dice.spoil(dice.choice([*FEATURE_NAMES[::2], "retired"])),
            "importance_score": dice.spoil(dice.randint(0, 5) / 5, None, NAN, INF),
            "trained_at": dice.spoil(at(dice.randrange(2))),
        }
        for i in range(160)
    ]


def _generate_response_body(dice, endpoint, market_ids):
    def make_market(market_id):
        fields = {
            "id": market_id,
            "question": dice.spoil(f"{market_id}?"),
            "category": dice.choice(["Sports", "", None]),
            "end_date": dice.choice(
                ["2024-03-01T10:00:00Z", "2024-03-01T23:30:00-05:00", "TBD"]
            ),
            "active": dice.spoil(True, "maybe", None),
            "closed": False,
            "resolved": dice.choice([True, True, False, None]),
            "resolution_outcome": dice.choice(["Yes", "No", "yes"]),
            "liquidity": dice.choice([1.25, 100, "12.345", "n/a", None]),
            "volume": dice.choice([0.125, "7", ""]),
            "outcomes": dice.spoil(
                '["Yes","No"]', "Yes/No", '["Yes"', None, chance=0.3
            ),
            "outcome_prices": dice.choice(['["0.4","0.6"]', '["n/a","1"]', "[]", "{}"]),
            "tags": [{"id": "inner"}],
        }
        return {
            key: value
            for key, value in fields.items()
            if key == "id" or dice.random() > 0.1
        }

    def make_list(factory):
        return [dice.spoil(factory(), None, {}) for _ in range(dice.randrange(7))]

    def make_price_point():
        seconds = int(dice.instant().timestamp())
        return {
            "t": dice.spoil(seconds, None, "soon"),
            "p": dice.choice(["0.5", 0.75, "n/a", 55]),
        }

    def make_trade():
        match_time = dice.choice(
            ["1704067200", "2024-01-02T03:04:05+05:30", "", "soon"]
        )
        return {
            "id": "x",
            "match_time": match_time,
            "price": dice.choice(["0.5", ""]),
            "size": "2",
        }

    def make_interest_point():
        values = {
            keyword: dice.spoil(dice.randint(0, 100), None, "<1", 1.5)
            for keyword in keywords
        }
        date_str = dice.spoil(str(day(dice.randrange(6))), "2024-02-30", None)
        return {"date": date_str, **values, "isPartial": False}

    def make_related_queries():
        return dice.spoil(
            make_list(lambda: {"query": "q", "value": dice.choice([5, 2**40, None])})
        )

    keywords = dice.sample(["a.b", "A.B", "é c", "Date"], 2)
    if endpoint.endswith("markets"):
        return [
            make_market(market_ids.pop()) for _ in range(dice.randrange(1, 4))
        ] + dice.spoil([], [3, None])
    return {
        "prices": {"history": dice.spoil(make_list(make_price_point))},
        "trades": {"data": make_list(make_trade), "next_cursor": "z"},
        "interest": make_list(make_interest_point),
        "related": {
            "keyword": "k",
            "top": make_related_queries(),
            "rising": make_related_queries(),
        },
    }[endpoint]


def _generate_api_responses(dice):
    rows = []
    for offset in range(3):
        for endpoint in PAYLOAD_SPECS:
            market_ids = (
                dice.sample([*MARKETS, "new", None], 27)
                if offset != 1
                else ["m1", "m2"] * 14
            )
            for _ in range(9):
                body = json.dumps(_generate_response_body(dice, endpoint, market_ids))
                market = (
                    None
                    if endpoint.endswith("markets")
                    else dice.choice(["hot", "m1", None])
                )
                bad_bodies = (
                    None,
                    body[:-1],
                    f"{body} x",
                    "<html>",
                    '{"error": "slow down"}',
                    "[]",
                )
                rows.append(
                    {
                        "response_id": len(rows),
                        "endpoint": endpoint,
                        "market_id": market,
                        "token_id": dice.spoil(f"t-{market}"),
                        "fetched_at": at(20 + offset, hours=dice.choice([0, 23])),
                        "body": dice.spoil(body, *bad_bodies, chance=0.25),
                    }
                )
    return rows


def _generate_posts(dice):
    words = [entry["word"] for entry in LEXICON] + [
        "Good!",
        "unknown",
        "of",
        "it's",
        "x-ray",
    ]
    noise = [
        "&amp;amp;",
        "&#64;bob",
        "@émile",
        "#cats",
        "##",
        "www.a.b bad",
        "http://",
        "🙂",
    ]

    def make_text(token_limit):
        tokens = dice.choices(words * 2 + noise, k=dice.randrange(token_limit))
        return dice.spoil(" ".join(tokens))

    def make_comment():
        fields = {
            "comment_id": dice.choice(["c", None]),
            "body": make_text(4),
            "score": 1,
        }
        seconds = dice.spoil(1.7e9 + 0.25, None, NAN, INF, 1e300, chance=0.3)
        return dice.spoil(
            fields | {"created_utc": seconds, "author": dice.choice(["a", "", None])}
        )

    def make_logits():
        values = [dice.choice([900.0, 899.0, 0.5, -900.0]) for _ in range(5)]
        bad_values = (
            None,
            values[:4],
            [*values, 1.0],
            [*values[:4], None],
            [*values[:4], NAN],
        )
        return dice.spoil(values, *bad_values, chance=0.3)

    return [
        {
            "hit_id": i,
            "post_id": f"p{dice.randrange(25)}",
            "market_id": dice.market(),
            "title": make_text(9),
            "selftext": make_text(dice.choice([20, 300])),
            "score": dice.spoil(i),
            "created_utc": dice.spoil(1.7e9 + i, None, NAN, INF),
            "subreddit": "forum",
            "author": dice.choice(["someone", "", None]),
            "fetched_at": at(20 + dice.randrange(3)),
            "comments": dice.spoil(
                [make_comment() for _ in range(dice.randrange(4))], chance=0.3
            ),
            "star_logits": make_logits(),
        }
        for i in range(90)
    ]


LEXICON = [
    dict(zip(("word", "lemma", "word_class", "valence"), entry, strict=True))
    for entry in [
        ("good", "good", "adjective", 1.9),
        ("bad", None, "adjective", -1.9),
        ("meh", "meh", None, NAN),
        ("very", "very", "booster", None),
        ("not", "not", "negation", None),
        ("never", "never", "negation", -0.5),
        ("the", "the", "stop", None),
        ("cats", "cat", "noun", 0.0),
        ("cat", "cat", "noun", 0.4),
        ("oxen", "ox", "noun", None),
        ("ox", "ox", "noun", None),
        *((name, None, "name", None) for name in ("ann", "bob", "cyd", "dee", "eve")),
    ]
]


def generate_edge_case_tables(seed=7):
    """Generate the rows of all twelve tables, keyed by table name."""
    generators = {
        "api_responses": _generate_api_responses,
        "price_history": _generate_prices,
        "trades": _generate_trades,
        "order_books": _generate_order_books,
        "posts": _generate_posts,
        "search_interest": _generate_search_interest,
        "markets": _generate_markets,
        "sentiment_scores": _generate_sentiment,
        "feature_store": _generate_snapshots,
        "predictions": _generate_predictions,
        "model_metadata": _generate_model_metadata,
    }
    return {
        name: generate(RandomDataGenerator(seed))
        for name, generate in generators.items()
    } | {"lexicon": LEXICON}
