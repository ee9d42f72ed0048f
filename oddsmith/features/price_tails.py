"""Compute each market's tail (most recent prices and returns) without a single-task bottleneck.

A run of zero prices produces no returns, so the lookback for the last 30 returns is unbounded. The
series is therefore processed in order, in segments that end at chunk boundaries and cutoffs. Each
segment keeps its own tail, and the few segments of each market are then merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.features.price_series import (
    REVISION_ORDER,
    price_series,
    filter_valid_prices,
)
from oddsmith.functions.times import utc_midnight
from oddsmith.operators.frames import (
    with_columns,
    keep_latest,
    project,
    summarise,
    top_per_group,
    union_all,
)
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordered import (
    PRECEDING_FRAME,
    CHUNK_COL,
    IS_SPLIT_COL,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    GroupRangePartitioner,
    over,
)
from oddsmith.runtime import materialize

# Maximum lengths of the recent_prices and recent_returns arrays, both ordered newest first.
TAIL_LENGTHS = {"price": 60, "return": 30}
# Returns between consecutive prices in the `moves` array column, newest first.
RECENT_RETURNS = f"""transform(slice(moves, 2, {TAIL_LENGTHS["return"]}),
    (previous, at) -> IF(previous > 0, moves[at] / previous - 1, double('inf')))"""


def _collect_newest_first(value: str, age: str, condition: str = "true") -> str:
    entry = f"IF({condition}, struct({age} AS age, {value} AS value), NULL)"
    return f"sort_array(collect_list({entry})).value"


def _price_return(price: str) -> str:
    """Build the SQL for a price return: infinite on a rise from 0, null if the price stays at 0."""
    return f"""CASE WHEN previous > 0 THEN {price} / previous - 1
                    WHEN {price} > previous THEN double('inf') END"""


def collect_recent_prices(series: DataFrame, n_points: int) -> DataFrame:
    """Collect only ``recent_prices`` for each market. The limit is applied before the shuffle."""
    latest_prices = top_per_group(series, ["market_id"], "ts DESC", n_points, "age")
    return summarise(
        latest_prices,
        ["market_id"],
        recent_prices=_collect_newest_first("price", "age"),
    )


def compute_latest_tails(prices: DataFrame) -> DataFrame:
    """Return each market's most recent prices and the returns needed to compute its volatility.

    Only the tails are sorted. A rise from 0 is an infinite return, which makes any volatility
    window containing it undefined. Only a trailing run of zeros therefore needs a longer lookback,
    so only markets currently priced at 0 are rescanned.
    """
    n_prices = TAIL_LENGTHS["price"]
    n_returns = TAIL_LENGTHS["return"]
    # Revisions of a timestamp share a rank, so the limit can be applied before deduplication.
    ranked_prices = with_columns(
        filter_valid_prices(prices),
        age=f"dense_rank() {over(['market_id'], ['ts DESC'])}",
    )
    latest_prices = keep_latest(
        ranked_prices.filter(f"age <= {n_prices}"), ["market_id", "age"], REVISION_ORDER
    )
    tails = materialize(
        summarise(
            latest_prices,
            ["market_id"],
            recent_prices=_collect_newest_first("price", "age"),
        )
    )
    # The size estimate covers all markets; materializing the few priced at 0 gives their true size.
    zero_price_markets = materialize(
        tails.filter("recent_prices[0] = 0").select("market_id")
    )
    nonzero_prices = price_series(
        join_lookup(prices, zero_price_markets, ["market_id"])
    ).filter("price > 0")
    last_nonzero_times = materialize(
        summarise(nonzero_prices, ["market_id"], last_above_zero="max(ts)")
    )
    earlier_prices = join_lookup(prices, last_nonzero_times, ["market_id"]).filter(
        "ts <= last_above_zero"
    )
    zero_price_tails = project(
        collect_recent_prices(price_series(earlier_prices), n_returns),
        "market_id",
        moves="array_prepend(recent_prices, 0D)",
    )
    merged_tails = with_columns(
        tails.join(zero_price_tails, "market_id", "left"),
        moves="nvl(moves, recent_prices)",
    )
    return with_columns(merged_tails, recent_returns=RECENT_RETURNS)


def chunk_price_series(
    prices: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Range-partition the series into chunks, adding an end-of-day null-price row per cutoff."""
    timeline = filter_valid_prices(prices)
    chunk_keys = ["market_id", CHUNK_COL]
    time_keys = ["ts"]
    if cutoffs is not None:
        day_end = f"timestamp_micros(unix_micros({utc_midnight('day + 1')}) - 1)"
        timeline = union_all([timeline, with_columns(cutoffs, ts=day_end)])
        time_keys = ["ts", "day"]
    # Revisions of a timestamp share a chunk, so deduplication needs no extra shuffle.
    partitioner = GroupRangePartitioner(prices, ["market_id"], ["ts"])
    chunked = partitioner.split(timeline).repartition(*partitioner.spread_by)
    return keep_latest(
        chunked, [*chunk_keys, IS_SPLIT_COL, *time_keys], REVISION_ORDER
    ).drop("fetched_at")


def _summarise_segments(chunked: DataFrame) -> DataFrame:
    """Return one row per segment with its tails; ``age`` ranks a market's segments newest first."""
    chunk_keys = ["market_id", CHUNK_COL]
    newest_first = ["ts DESC", "price NULLS FIRST"]
    window_exprs = {"previous": f"lead(price) {over(chunk_keys, newest_first)}"}
    segment_keys = chunk_keys
    segment_order = [f"{CHUNK_COL} DESC"]
    aggs = {}
    if "day" in chunked.columns:
        window_exprs["cutoffs_ahead"] = (
            f"count(day) {over(chunk_keys, newest_first, CUMULATIVE_FRAME)}"
        )
        segment_keys = [*chunk_keys, "cutoffs_ahead"]
        segment_order = [*segment_order, "cutoffs_ahead"]
        aggs["day"] = "max(day)"

    count_exprs = {
        "n_returns": f"count(return) {over(segment_keys, newest_first, UNBOUNDED_FRAME)}"
    }
    keep_conditions = ["price IS NULL", "previous IS NULL"]
    for column, length in TAIL_LENGTHS.items():
        count_exprs[f"{column}_age"] = (
            f"count({column}) {over(segment_keys, newest_first, CUMULATIVE_FRAME)}"
        )
        keep_conditions.append(f"({column} IS NOT NULL AND {column}_age <= {length})")
        aggs[f"recent_{column}s"] = _collect_newest_first(
            column, f"{column}_age", keep_conditions[-1]
        )
    returns_df = with_columns(
        with_columns(chunked, **window_exprs), **{"return": _price_return("price")}
    )
    segments = summarise(
        with_columns(returns_df, **count_exprs).filter(" OR ".join(keep_conditions)),
        segment_keys,
        opening="max(IF(previous IS NULL, price, NULL))",
        n_returns="max(n_returns)",
        **aggs,
    )

    # Add each segment's oldest return, which depends on the last price of the preceding segment.
    ranked_segments = with_columns(
        segments, age=f"row_number() {over(['market_id'], segment_order)}"
    )
    preceding_window = over(["market_id"], ["age DESC"], PRECEDING_FRAME)
    with_previous = with_columns(
        ranked_segments,
        previous=f"last(get(recent_prices, 0), true) {preceding_window}",
    )
    boundary_return = f"array_compact(array({_price_return('opening')}))"
    return with_columns(
        with_previous,
        recent_returns=f"concat(recent_returns, {boundary_return})",
        n_returns=f"n_returns + size({boundary_return})",
    )


def compute_final_tails(chunked: DataFrame) -> DataFrame:
    """Return each market's most recent prices and returns, and its total number of returns."""
    tail_aggs = {
        f"recent_{column}s": f"slice(flatten({_collect_newest_first(f'recent_{column}s', 'age')}), 1, {n})"
        for column, n in TAIL_LENGTHS.items()
    }
    return summarise(
        _summarise_segments(chunked),
        ["market_id"],
        n_returns="sum(n_returns)",
        **tail_aggs,
    )


def compute_running_tails(chunked: DataFrame) -> DataFrame:
    """Return the most recent prices and returns as of each chunk end and each cutoff ``day``."""
    offset_exprs, tail_exprs = {}, {}
    for column, length in TAIL_LENGTHS.items():
        array_col = f"recent_{column}s"
        offset_col = f"newer_{column}s"
        offset_exprs[offset_col] = (
            f"nvl(sum(size({array_col})) {over(['market_id'], ['age'], PRECEDING_FRAME)}, 0)"
        )
        lookback_window = over(
            ["market_id"],
            [offset_col],
            f"RANGE BETWEEN 0 PRECEDING AND {length} FOLLOWING",
        )
        tail_exprs[array_col] = (
            f"slice(flatten(collect_list({array_col}) {lookback_window}), 1, {length})"
        )
    return with_columns(
        with_columns(_summarise_segments(chunked), **offset_exprs), **tail_exprs
    )
