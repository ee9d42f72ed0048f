"""Tests for water-filling budget allocation and sampling of document repeat counts."""

import random
from collections import Counter

import pytest

from oddsmith.llm.mixing import MixtureConfig, fixed_weights, cyclic_weights
from oddsmith.operators.frames import with_columns, create_local_df
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string, source string")


def create_sources_df(spark, **documents):
    """Create a DataFrame with the given number of ten-word documents per source."""
    names = [name for name, count in documents.items() for _ in range(count)]
    return table(spark, [(n, "w " * 10, name) for n, name in enumerate(names)])


def get_targets_by_source(rows):
    return {row.source: row.target for row in rows}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = create_sources_df(spark, a=1, b=11, c=44, d=44)
    mixture = MixtureConfig(fixed_weights({"a": 3, "b": 3, "c": 3, "d": 1}))
    # The budget is 1000 words. Capping a at 30 pushes b from 300 past its cap of 330,
    # so c and d split the remaining 640.
    expected = {"a": 30, "b": 330, "c": 480, "d": 160}
    assert get_targets_by_source(mixture.allocate(docs_df).collect()) == pytest.approx(
        expected
    )


def test_oversized_budget_is_capped_and_unweighted_sources_get_zero_copies(spark):
    mixture = MixtureConfig(
        fixed_weights({"a": 1, "b": 5}), budget_share=10, max_epochs=2
    )
    rows = mixture.allocate(create_sources_df(spark, a=3, b=2, c=4)).collect()
    assert {(row.source, row.copies) for row in rows} == {("a", 2), ("b", 2), ("c", 0)}


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["b", None, "Z", "", "é"]
    docs_df = table(spark, [(n, "w " * 18, name) for n, name in enumerate(names)])
    actual = get_targets_by_source(
        MixtureConfig(cyclic_weights([1, 2, 3])).allocate(docs_df).collect()
    )
    assert actual == pytest.approx({"": 10, "Z": 20, "b": 30, "é": 10, None: 20})


def test_sampled_size_is_within_half_a_document_of_target_for_any_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (n, "w\n" * rng.randrange(40), rng.choice("aaaabcdefg")) for n in range(3000)
    ]
    docs_df = table(spark, rows)
    mixture = MixtureConfig(cyclic_weights([1, 2, 3]))
    allocated = sorted(mixture.allocate(docs_df).collect())
    sampled_words = Counter()
    for row in allocated:
        sampled_words[row.source] += row.size * row.copies
        assert abs(row.copies - row.target / row.source_size) < 1
    assert all(
        abs(sampled_words[name] - target) <= 39 / 2
        for name, target in get_targets_by_source(allocated).items()
    )
    copy_counts = Counter(
        row.doc_id for row in mixture.apply(docs_df.repartition(7)).collect()
    )
    assert copy_counts == {row.doc_id: row.copies for row in allocated if row.copies}
    assert (
        sorted(MixtureConfig(mixture.weighing, seed=7).allocate(docs_df).collect())
        != allocated
    )


def test_handles_dirty_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", None),
        (3, "z", None),
        (3, "z", None),
    ]
    docs_df = with_conflicting_columns(table(spark, [*rows, (4, "w " * 300_000, "b")]))
    mixture = MixtureConfig(cyclic_weights([1, 2, 3]))
    actual = [
        (row.doc_id or 0, row.size, row.copies)
        for row in mixture.allocate(docs_df).collect()
    ]
    assert sorted(actual) == [
        (0, 2, 3),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 3),
        (3, 1, 3),
        (4, 300_000, 1),
    ]
    mixed_df = mixture.apply(with_columns(docs_df, epoch="'old'"))
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert sorted(row.epoch for row in mixed_df.filter("doc_id IS NULL").collect()) == [
        1,
        2,
        3,
    ]


def test_empty_input_returns_no_rows(spark):
    mixture = MixtureConfig(cyclic_weights([1]))
    assert mixture.allocate(table(spark, [])).collect() == []
    assert mixture.apply(table(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_reference_water_filling(spark, seed):
    rng = random.Random(seed)
    documents = {f"s{n}": rng.choice([1, 2, 5, 40, 90]) for n in range(9)}
    weights = {source: rng.randint(1, 9) for source in documents}
    expected, uncapped = {}, set(documents)
    while True:
        remaining_budget = 10 * sum(documents.values()) - sum(expected.values())
        level = remaining_budget / sum(map(weights.get, uncapped))
        over_cap = {
            source
            for source in uncapped
            if level * weights[source] > 30 * documents[source]
        }
        if not over_cap:
            break
        expected, uncapped = (
            expected | {s: 30 * documents[s] for s in over_cap},
            uncapped - over_cap,
        )
    allocated = (
        MixtureConfig(fixed_weights(weights))
        .allocate(create_sources_df(spark, **documents))
        .collect()
    )
    assert get_targets_by_source(allocated) == pytest.approx(
        expected | {s: level * weights[s] for s in uncapped}
    )


def test_preserves_map_columns_at_any_input_size(spark, as_if_large):
    docs_df = with_columns(create_sources_df(spark, a=5), tags="map('kind', 'plain')")
    mixed_rows = MixtureConfig(fixed_weights({"a": 1})).apply(docs_df).collect()
    assert [row.tags for row in mixed_rows] == [{"kind": "plain"}] * 5
