"""Test edge cases of row-level SQL expressions."""

import math
from datetime import date

import numpy as np
import pytest

from oddsmith.functions import distributions, times
from oddsmith.functions.bins import bin_index
from oddsmith.functions.documents import parse_json_as, parse_json_numbers
from oddsmith.functions.numbers import parse_number
from oddsmith.operators.frames import create_local_df, project
from tests.support import INF, NAN, at, collect_dicts


def evaluate(spark, expr, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row["result"] for row in collect_dicts(project(df, result=expr))]


def assert_formula_results(spark, expr, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expr, cases, data_type), strict=True)) == cases
    )


@pytest.mark.parametrize("n_bins", [1, 3, 7, 10, 49])
def test_bin_index_matches_numpy_at_bin_boundaries(spark, n_bins):
    edges = np.linspace(0, 1, n_bins + 1)
    input_arrays = [
        edges,
        np.nextafter(edges, 0),
        np.nextafter(edges, 1),
        np.arange(101) / 100,
    ]
    values = np.concatenate(input_arrays).tolist()
    for closed, side in (("left", "right"), ("right", "left")):
        expected = np.searchsorted(edges[1:-1], values, side=side).tolist()
        assert (
            evaluate(spark, bin_index("x", n_bins, closed), values, "double")
            == expected
        )


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {"0.5": 0.5, " -2 ": -2.0, ".5": 0.5, "1e3": 1000.0}
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", None]
    )
    assert_formula_results(spark, parse_number("x"), valid_cases | invalid_cases)


def test_parse_timestamp_applies_offsets_and_defaults_to_utc(spark):
    valid_cases = {
        "2024-01-01T10:00:00Z": at(hours=10),
        "2024-01-01T10:00:00.25-05:30": at(hours=15, minutes=30, milliseconds=250),
        "2024-01-01T10:00+0100": at(hours=9),
        "2024-01-01 10:00:00": at(hours=10),
        "2024-01-02": at(1),
    }
    invalid_cases = dict.fromkeys(
        ["TBD", "2024", "10:00:00", "now", "2024-02-30T00:00:00Z", "", None]
    )
    assert_formula_results(
        spark, times.parse_timestamp("x"), valid_cases | invalid_cases
    )


def test_from_unix_seconds_returns_null_when_out_of_range(spark):
    cases = {
        at().timestamp() + 0.5: at(milliseconds=500),
        NAN: None,
        INF: None,
        -1e300: None,
    }
    assert_formula_results(spark, times.from_unix_seconds("x"), cases, "double")


def test_utc_day_handles_midnight_and_pre_epoch_timestamps(spark):
    timestamps = [at(), at(microseconds=-1), at(-20_000, hours=23)]
    cases = {ts: ts.date() for ts in timestamps}
    assert_formula_results(spark, times.utc_day("x"), cases, "timestamp")


@pytest.mark.parametrize(
    ("freq", "label"),
    [("W", "2024-12-30/2025-01-05"), ("M", "2025-01"), ("Q", "2025Q1"), ("Y", "2025")],
)
def test_period_labels(spark, freq, label):
    assert_formula_results(
        spark, times.period_label("x", freq), {date(2025, 1, 5): label}, "date"
    )


def test_parse_json_rejects_malformed_input_and_wrong_root_type(spark):
    # The invalid inputs are synthetic.
    invalid_cases = dict.fromkeys(
        ["[1", "[1] x", "[1]]", "[1],[2]", "['1']", "{}", "null", "", None]
    )
    cases = {' [1, "x", null] ': [1, None, None], "[]": []} | invalid_cases
    assert_formula_results(spark, parse_json_as("x", "array<int>"), cases)


def test_parse_json_rejects_trailing_content_after_object(spark):
    # The invalid inputs are synthetic.
    suffixes = [',"z":1', "}", "}]", ",{}", ",1]", '},{"a":2', " x"]
    invalid_cases = dict.fromkeys(
        ["{'a': 0.5}", '[{"a":0.5}]', *(f'{{"a":0.5}}{suffix}' for suffix in suffixes)]
    )
    cases = {
        ' {"a": 0.5, "b": "NaN", "c": [1]} ': 0.5,
        '{"b": {}, "a": 0.5}': 0.5,
    } | invalid_cases
    assert_formula_results(spark, parse_json_as("x", "double", ".a"), cases)
    assert_formula_results(
        spark, f"{parse_json_numbers('x', ['a', 'b', 'c'])}.a", cases
    )


@pytest.mark.parametrize(
    ("formula", "critical_value"),
    [
        (distributions.normal_two_sided_p_value("x"), -1.959964),
        (distributions.chi_square_p_value("x"), 3.841459),
        (distributions.student_t_two_sided_p_value("x", "1"), 12.706205),
        (distributions.student_t_two_sided_p_value("x", "10"), 2.228139),
        (distributions.student_t_two_sided_p_value("x", "1e8"), 1.959964),
        (distributions.student_t_two_sided_p_value("x", "1e13"), 1.959964),
    ],
)
def test_p_values_at_published_five_percent_critical_values(
    spark, formula, critical_value
):
    assert evaluate(spark, formula, [critical_value], "double") == pytest.approx(
        [0.05], rel=1e-5
    )


def test_exact_binomial_p_value(spark):
    def expected_p_value(successes):
        return min(
            1,
            2
            * sum(math.comb(24, k) for k in range(min(successes, 24 - successes) + 1))
            / 2**24,
        )

    actual = evaluate(
        spark, distributions.binomial_two_sided_p_value("x", "24 - x"), range(25), "int"
    )
    assert actual == pytest.approx(
        [expected_p_value(successes) for successes in range(25)], rel=1e-12
    )
