"""The library's formulas as SQL functions.

Spark inlines them into the calling statement, so they run in the JVM with no call overhead. Arrays
of ``prices`` are ordered newest first.
"""

from __future__ import annotations

from typing import NamedTuple

from oddsmith.evaluation.forecasts import SKILL_SCORE, is_scorable
from oddsmith.features import prices
from oddsmith.features.price_tails import RECENT_RETURNS, TAIL_LENGTHS
from oddsmith.functions.bins import bin_center, bin_index
from oddsmith.functions.times import utc_day, utc_midnight, whole_days_between


class SqlFunction(NamedTuple):
    """A scalar SQL function, or a table function if ``returns`` is TABLE."""

    parameters: str
    returns: str
    purpose: str
    body: str

    def definition(self, name: str) -> str:
        """Return the DDL that registers this as a temporary, session-scoped function."""
        return (
            f"CREATE TEMPORARY FUNCTION {name}({self.parameters}) RETURNS {self.returns}"
            f" COMMENT '{self.purpose}' RETURN {self.body}"
        )


def _format_select_list(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _latest_prices_sql(table_name: str, length: int) -> str:
    """Build a query for each market's latest prices. The limit is applied before the shuffle."""
    recency_rank = "row_number() OVER (PARTITION BY market_id ORDER BY ts DESC)"
    return f"""SELECT market_id, sort_array(collect_list(struct(age, price))).price AS recent_prices
        FROM (SELECT market_id, price, {recency_rank} AS age FROM {table_name})
        WHERE age <= {length} GROUP BY market_id"""


_FEATURES = (
    prices.MOMENTUM | prices.VOLATILITY | prices.RANGE_AND_CROSSOVER | prices.EXTREMITY
)
# Returns are undefined while a price stays at 0, so such markets use the returns up to the drop.
_PRICE_FEATURES = f"""
WITH points AS (SELECT * FROM price_series WHERE ts < {utc_midnight("through_day + 1")}),
latest AS ({_latest_prices_sql("points", TAIL_LENGTHS["price"])}),
sunk AS (
    SELECT market_id, max(IF(price > 0, ts, NULL)) AS last_above_zero FROM points
    GROUP BY market_id HAVING max_by(price, ts) = 0),
before_fall AS (SELECT * FROM points JOIN sunk USING (market_id) WHERE ts <= last_above_zero),
falls AS ({_latest_prices_sql("before_fall", TAIL_LENGTHS["return"])}),
moving AS (
    SELECT market_id, latest.recent_prices,
           nvl(array_prepend(falls.recent_prices, 0D), latest.recent_prices) AS moves
    FROM latest LEFT JOIN falls USING (market_id)),
measured AS (
    SELECT *, {RECENT_RETURNS} AS recent_returns, {_format_select_list(prices.PRICE_STATISTICS)} FROM moving),
centred AS (SELECT *, {_format_select_list(prices.RETURN_MEANS)} FROM measured),
complete AS (SELECT *, {_format_select_list(prices.RETURN_STDDEVS)} FROM centred)
SELECT market_id, price AS current_price, {_format_select_list(_FEATURES)} FROM complete"""

_BIN_STATS = """
SELECT model_name, probability_bin(predicted_probability) AS bin, count(*) AS n_samples,
       avg(predicted_probability) AS predicted_mean, avg(actual_outcome) AS actual_frequency,
       avg(brier(predicted_probability, actual_outcome)) AS brier_score
FROM predictions
WHERE prediction_date <= through_day AND brier(predicted_probability, actual_outcome) IS NOT NULL
GROUP BY 1, 2"""

# Listed in dependency order: a function may call those defined above it.
FUNCTIONS = {
    "utc_day": SqlFunction(
        "instant TIMESTAMP", "DATE", "The UTC date", utc_day("instant")
    ),
    "days_to_resolution": SqlFunction(
        "forecast_date DATE, end_date TIMESTAMP",
        "BIGINT",
        "Whole days from a date to the end of a market",
        whole_days_between(utc_midnight("forecast_date"), "end_date"),
    ),
    "probability_bin": SqlFunction(
        "p DOUBLE, n_bins INT DEFAULT 10",
        "INT",
        "The equal-width bin of a probability, from 0; null for any other number",
        f"IF(p BETWEEN 0 AND 1 AND n_bins > 0, {bin_index('p', 'n_bins')}, NULL)",
    ),
    "bin_center": SqlFunction(
        "bin_number INT, n_bins INT DEFAULT 10",
        "DOUBLE",
        "The midpoint of a probability bin",
        bin_center("bin_number", "n_bins"),
    ),
    "brier": SqlFunction(
        "p DOUBLE, outcome INT",
        "DOUBLE",
        "The squared error of a forecast, whose mean is the Brier score; null if it has none",
        f"IF({is_scorable('p', 'outcome')}, (p - outcome) * (p - outcome), NULL)",
    ),
    "brier_skill": SqlFunction(
        "brier_score DOUBLE, base_rate DOUBLE",
        "DOUBLE",
        "The share by which a Brier score undercuts that of the base rate",
        SKILL_SCORE,
    ),
    "bin_records": SqlFunction(
        "through_day DATE",
        "TABLE",
        "Per model and tenth of probability, how its forecasts up to a day came out",
        _BIN_STATS,
    ),
    "price_features": SqlFunction(
        "through_day DATE",
        "TABLE",
        "Per market, the 13 price features at the end of a UTC day",
        _PRICE_FEATURES,
    ),
}
