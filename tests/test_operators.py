"""Test that the generic operators match single-partition equivalents and split hot keys."""

import random

import numpy as np
import pytest

from oddsmith.operators import summing
from oddsmith.operators.frames import (
    with_columns,
    keep_latest,
    create_local_df,
    project,
    summarise,
)
from oddsmith.operators.history import aggregate_as_of
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordered import (
    PRECEDING_FRAME,
    CHUNK_COL,
    GroupRangePartitioner,
    with_row_numbers,
    with_running_totals,
)
from oddsmith.operators.sizes import repartition_for_parsing
from tests.support import assert_same_rows, collect_by_key, day, collect_dicts


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data with a hot key, a null key, small groups and long runs of null values."""
    rng = random.Random(1)
    group_sizes = {
        "hot": 600,
        None: 90,
        "one": 1,
        **{f"k{number}": number for number in range(2, 12)},
    }
    records = [
        (key, step, None if step % 150 > 40 else rng.randint(-5, 9))
        for key, size in group_sizes.items()
        for step in range(size)
    ]
    rng.shuffle(records)
    return create_local_df(spark, records, "key string, step int, value int")


def test_running_totals_carry_across_chunks(rows):
    expected_df = with_columns(
        rows,
        value_before=f"nvl(sum(value) OVER (PARTITION BY key ORDER BY step {PRECEDING_FRAME}), 0)",
        value_total="sum(value) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        collect_dicts(with_running_totals(rows, ["key"], ["step"], ["value"])),
        collect_dicts(expected_df),
    )


def test_row_numbers_over_multiple_columns_sort_nulls_first(rows):
    expected_df = with_columns(
        rows,
        position="row_number() OVER (PARTITION BY key ORDER BY value, step)",
        group_rows="count(*) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        collect_dicts(with_row_numbers(rows, ["key"], ["value", "step"])),
        collect_dicts(expected_df),
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_hot_key_is_split_into_small_chunks(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    skewed_df = project(
        spark.range(90_000), key="IF(id % 3 = 0, -1, id % 1000)", step="id * id"
    )
    chunked_df = GroupRangePartitioner(skewed_df, ["key"], ["step"]).split(skewed_df)
    chunk_sizes = [
        row["n"]
        for row in collect_dicts(
            summarise(chunked_df, ["key", CHUNK_COL], n="count(*)")
        )
    ]
    assert sum(chunk_sizes) == 90_000
    assert max(chunk_sizes) < 30_000 / 5


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_is_salted_and_matches_plain_join(spark, rows, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("k3", 2), ("absent", 3)], "key string, label int"
    )
    joined_df = join_lookup(rows, lookup_df, ["key"], how)
    assert_same_rows(
        collect_dicts(joined_df), collect_dicts(rows.join(lookup_df, "key", how))
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert "Broadcast" not in plan


def test_single_file_is_repartitioned_for_parsing_unless_tiny(spark, tmp_path):
    for n_rows, should_repartition in ((10, False), (50_000, True)):
        path = f"{tmp_path}/{n_rows}"
        project(
            spark.range(0, n_rows, 1, 1), "id", body="sha1(string(id))"
        ).write.parquet(path)
        result_df = repartition_for_parsing(spark.read.parquet(path), "id")
        assert result_df.count() == n_rows
        assert (
            result_df.selectExpr("spark_partition_id()").distinct().count() > 1
        ) == should_repartition


def test_keep_latest_ranks_nulls_last(spark):
    versions = [("a", 1, None), ("a", 1, "x"), ("a", 0, "z"), (None, None, None)]
    df = create_local_df(spark, versions, "key string, version int, text string")
    latest = collect_by_key(keep_latest(df, ["key"], ["version", "text"]), "key")
    assert {key: row["text"] for key, row in latest.items()} == {"a": "x", None: None}


def test_as_of_includes_cutoff_day_and_excludes_later_days(spark):
    daily_rows = [("a", day(offset), offset) for offset in (1, 2, 5)]
    daily_df = create_local_df(spark, daily_rows, "key string, day date, value int")
    cutoffs = [("a", day(offset)) for offset in (0, 2, 3, 9)] + [("b", day(9))]
    cutoffs_df = create_local_df(spark, cutoffs, "key string, day date")
    result_df = aggregate_as_of(
        daily_df, cutoffs_df, ["key"], {"total": "sum(value)"}, recent=("value", 2)
    )
    actual = collect_by_key(result_df, "key", "day")
    assert [(actual[key]["total"], actual[key]["recent_value"]) for key in cutoffs] == [
        (None, []),
        (3, [2, 1]),
        (3, [2, 1]),
        (8, [5, 2]),
        (None, []),
    ]


def test_salted_join_supports_unhashable_columns(spark, as_if_large):
    unhashable_exprs = (
        "map(id, 1) AS `a map`",
        "array(map(1, 2)) AS nested",
        "parse_json('1') AS parsed",
    )
    facts_df = spark.range(50).selectExpr("0L AS key", *unhashable_exprs)
    joined_df = join_lookup(
        facts_df, spark.range(1).selectExpr("id AS key", "7 AS found"), ["key"]
    )
    assert [row.found for row in joined_df.collect()] == [7] * 50


@pytest.mark.parametrize("collected_bytes", [0, 2**20])
def test_array_sums_match_for_driver_and_tree_aggregation(
    spark, monkeypatch, collected_bytes
):
    def emit_keyed_arrays(batch):
        for row_id in batch["id"].to_pylist():
            yield row_id % 3, np.array([row_id, 0, 1.0])

    monkeypatch.setattr(summing, "MAX_COLLECTED_BYTES", collected_bytes)
    monkeypatch.setattr(summing, "FAN_IN", 3)
    sums = summing.sum_arrays(spark.range(0, 9, 1, 11), emit_keyed_arrays, n_values=9)
    assert [sums[key].tolist() for key in range(3)] == [
        [9, 0, 3],
        [12, 0, 3],
        [15, 0, 3],
    ]
