"""Test metrics on known values, significance tests against NumPy, and approximation error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from oddsmith.evaluation import brier, calibration, paired, ranking
from oddsmith.evaluation.bias import category_bias
from oddsmith.features.sentiment import approximate_velocity
from oddsmith.operators.frames import with_columns, create_local_df, project
from oddsmith.plans import evaluation, evaluation_sql, features, store
from oddsmith.plans.shared_sql import SCORED_PREDICTIONS
from oddsmith.plans.store_sql import STORED_FEATURES
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    collect_single_row,
    pairwise_auc,
    collect_dicts,
    run_duckdb,
    table,
)

PAIR_SCHEMA = (
    "model_a string, model_b string, actual_outcome int, p_a double, p_b double"
)


def forecasts(spark, outcomes, probabilities):
    return create_local_df(
        spark, zip(outcomes, probabilities, strict=True), "y int, p double"
    )


def load_model_comparisons(input_dir):
    """Return the model names and arrays of outcomes and probabilities for each model pair."""
    groups = defaultdict(list)
    for row in run_duckdb(input_dir, evaluation_sql.PAIRED_FORECASTS):
        groups[row["model_a"], row["model_b"]].append(
            (row["actual_outcome"], row["p_a"], row["p_b"])
        )
    return [
        ({"model_a": a, "model_b": b}, *np.array(rows).T)
        for (a, b), rows in groups.items()
    ]


def verdict(p_value):
    if p_value is None:
        return {"p_value": None, "significant": False}
    return {
        "p_value": p_value if p_value >= 1e-12 else 0,
        "significant": p_value < 0.05,
    }


def student_t_p_value(t, dof):
    """Compute the two-sided p-value by Gauss quadrature, substituting t = sqrt(dof) * tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    half_angle = math.atan(abs(t) / math.sqrt(dof)) / 2
    area = half_angle * weights @ np.cos(half_angle * (nodes + 1)) ** (dof - 1)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    return 1 - 2 * area * scale / math.sqrt(math.pi)


@pytest.mark.parametrize(
    ("probabilities", "score", "skill"),
    [([1, 1, 1, 0, 0], 0, 1), ([0, 0, 0, 1, 1], 1, 1 - 1 / 0.24), ([0.6] * 5, 0.24, 0)],
)
def test_brier_summary_for_perfect_worst_and_base_rate_forecasts(
    spark, probabilities, score, skill
):
    row = collect_single_row(
        brier.brier_summary(forecasts(spark, [1, 1, 1, 0, 0], probabilities), by=())
    )
    assert (row["brier_score"], row["skill_score"]) == pytest.approx((score, skill))
    assert (row["uncertainty"], row["decomposition_check"]) == pytest.approx(
        (0.24, score)
    )


def test_reports_work_without_grouping_columns(spark):
    df = forecasts(spark, [0, 1, 0, 1], [0.2, 0.2, 0.0, 1.0])
    assert (
        collect_single_row(ranking.compute_classification_metrics(df, by=()))["roc_auc"]
        == 3.5 / 4
    )
    assert (
        collect_single_row(ranking.approximate_roc_auc(df, by=()))["roc_auc"] == 3.5 / 4
    )
    for curve_fn in (
        calibration.calibration_curve,
        calibration.reliability_diagram,
        calibration.quantile_calibration_curve,
        calibration.approximate_quantile_curve,
    ):
        assert (
            sum(
                row["n_samples"] for row in collect_dicts(curve_fn(df, by=(), n_bins=4))
            )
            == 4
        )


def test_groups_require_ten_forecasts_and_negative_half_day_horizon_is_zero(spark):
    markets = [
        {"market_id": "ten", "category": "kept", "end_date": at(hours=-12)},
        {"market_id": "nine", "category": "dropped", "end_date": at(7)},
    ]
    forecasts_df = project(
        spark.range(19),
        market_id="IF(id < 10, 'ten', 'nine')",
        prediction_date="DATE '2024-01-01'",
        p="0.5D",
        y="1",
    )
    markets_df = table(spark, "markets", markets)
    assert (
        collect_single_row(category_bias(forecasts_df, markets_df))["category"]
        == "kept"
    )
    assert (
        collect_single_row(brier.compute_brier_by_horizon(forecasts_df, markets_df))[
            "horizon"
        ]
        == "0-7 days"
    )


@pytest.mark.parametrize(
    ("only_a", "only_b", "statistic", "p_value", "better"),
    [
        (0, 0, 0.0, 1.0, None),
        (12, 12, None, 1.0, None),
        (0, 24, None, 2.0**-23, "b"),
        (25, 0, 24**2 / 25, math.erfc(math.sqrt(24**2 / 50)), "a"),
        (13, 12, 0.0, 1.0, None),
    ],
)
def test_mcnemar_uses_chi_square_from_25_discordant_pairs(
    spark, only_a, only_b, statistic, p_value, better
):
    cases = [(0.9, 0.9)] + [(0.9, 0.5)] * only_a + [(0.5, 0.9)] * only_b
    pairs_df = create_local_df(
        spark, [("a", "b", 1, *case) for case in cases], PAIR_SCHEMA
    )
    row = collect_single_row(paired.mcnemar_test(pairs_df))
    assert (row["statistic"], row["p_value"]) == pytest.approx((statistic, p_value))
    assert row["better_model"] == better


def test_mcnemar_matches_brute_force_reference(spark, any_dir):
    expected = []
    for models, y, p_a, p_b in load_model_comparisons(any_dir):
        correct_a = (p_a > 0.5) == y
        correct_b = (p_b > 0.5) == y
        b, c = int((correct_a > correct_b).sum()), int((correct_a < correct_b).sum())
        statistic = (
            (abs(b - c) - 1) ** 2 / (b + c) if b + c >= 25 else None if b + c else 0.0
        )
        if statistic is None:
            tail_prob = sum(math.comb(b + c, k) for k in range(min(b, c) + 1)) / 2 ** (
                b + c
            )
            result = verdict(min(1, 2 * tail_prob))
        else:
            result = verdict(math.erfc(math.sqrt(statistic / 2)))
        better = (
            models["model_a" if b > c else "model_b"] if result["significant"] else None
        )
        counts = {"n_pairs": len(y), "b_count": b, "c_count": c}
        expected.append(
            models | counts | result | {"statistic": statistic, "better_model": better}
        )
    assert_same_rows(collect_dicts(evaluation.mcnemar_test(spark, any_dir)), expected)


def test_delong_matches_pairwise_reference(spark, any_dir):
    expected = []
    for models, y, p_a, p_b in load_model_comparisons(any_dir):
        counts = {"n_positive": int(y.sum()), "n_negative": int((1 - y).sum())}
        if min(counts.values()) < 2:
            continue
        concordance = [p[y == 1, None] > p[None, y == 0] for p in (p_a, p_b)]
        variance = 0
        for axis in (0, 1):
            a, b = (matrix.mean(axis=axis) for matrix in concordance)
            variance += (a.var() + b.var() - 2 * np.cov(a, b)[0, 1]) / len(a)
        aucs = {"auc_a": pairwise_auc(y, p_a), "auc_b": pairwise_auc(y, p_b)}
        z = (
            (aucs["auc_a"] - aucs["auc_b"]) / math.sqrt(variance)
            if variance > 1e-24
            else None
        )
        result = verdict(1 if z is None else math.erfc(abs(z) / math.sqrt(2)))
        expected.append(models | counts | aucs | result | {"z_statistic": z})
    assert_same_rows(collect_dicts(evaluation.delong_test(spark, any_dir)), expected)


def test_paired_brier_matches_brute_force_reference(spark, any_dir):
    expected = []
    for models, y, p_a, p_b in load_model_comparisons(any_dir):
        error_a, error_b = (p_a - y) ** 2, (p_b - y) ** 2
        diff = error_a - error_b
        has_variance = len(y) > 1 and diff.std(ddof=1) >= 1e-12
        t = diff.mean() / diff.std(ddof=1) * math.sqrt(len(y)) if has_variance else None
        metrics = {
            "n_pairs": len(y),
            "mean_brier_a": error_a.mean(),
            "mean_brier_b": error_b.mean(),
            "mean_diff": diff.mean(),
            "improvement_pct": (
                -100 * diff.mean() / error_b.mean() if error_b.any() else None
            ),
            "t_statistic": t,
            "better_model": models["model_a" if diff.mean() < -1e-12 else "model_b"],
        }
        p_value = student_t_p_value(t, len(y) - 1) if has_variance else None
        expected.append(models | metrics | verdict(p_value))
    assert_same_rows(
        collect_dicts(evaluation.paired_brier_test(spark, any_dir)), expected
    )


def test_approximate_monthly_auc_is_within_error_bound(spark, any_dir):
    monthly_groups = run_duckdb(
        any_dir,
        f"""WITH {SCORED_PREDICTIONS} SELECT model_name, strftime(prediction_date, '%Y-%m') AS month,
        list([y, p]) AS cases FROM scored GROUP BY 1, 2""",
    )
    actual = collect_by_key(
        evaluation.approx_roc_auc(spark, any_dir), "model_name", "month"
    )
    assert len(actual) == len(monthly_groups)
    for group in monthly_groups:
        row, (y, p) = (
            actual[group["model_name"], group["month"]],
            np.array(group["cases"]).T,
        )
        assert (row["n_positive"], row["n_negative"]) == (y.sum(), (1 - y).sum())
        exact = pairwise_auc(y, p) if 0 < y.sum() < len(y) else None
        assert row["roc_auc"] == pytest.approx(exact, abs=0.003)


def test_approximate_auc_handles_tightly_clustered_probabilities(spark):
    df = with_columns(
        project(
            spark.range(0, 300_000, 1, 6),
            "id",
            y="int(id % 5 = 0)",
            model_name="id % 2",
        ),
        p="0.5D + (pmod(xxhash64(id), IF(model_name = 0, 100000, 4)) * (1 + y / 2)) * 1e-13",
    )
    exact = collect_by_key(ranking.compute_classification_metrics(df), "model_name")
    for model, row in collect_by_key(
        ranking.approximate_roc_auc(df), "model_name"
    ).items():
        assert row["roc_auc"] == pytest.approx(exact[model]["roc_auc"], abs=0.003)


def test_approximate_deciles_have_bounded_rank_error_and_exact_bin_stats(
    spark, any_dir
):
    actual = collect_by_key(
        evaluation.approx_quantile_calibration(spark, any_dir), "model_name", "bin"
    )
    groups = run_duckdb(
        any_dir,
        f"WITH {SCORED_PREDICTIONS} SELECT model_name, list([y, p]) AS cases FROM scored GROUP BY 1",
    )
    assert len(actual) == 10 * len(groups)
    for group in groups:
        y, p = np.array(group["cases"]).T
        bins = [actual[group["model_name"], index] for index in range(10)]
        edges = [row["upper_edge"] for row in bins]
        assert edges == sorted(edges)
        assert edges[-1] == 1
        for index, row in enumerate(bins):
            quantile = (index + 1) / 10
            in_bin = np.searchsorted(edges, p) == index
            assert (p < edges[index]).sum() <= (quantile + 0.005) * len(p) + 1
            assert (p <= edges[index]).sum() >= (quantile - 0.005) * len(p) - 1
            assert (row["model_rows"], row["n_samples"]) == (len(p), in_bin.sum())
            means = (
                (p[in_bin].mean(), y[in_bin].mean()) if in_bin.any() else (None, None)
            )
            assert (row["mean_predicted"], row["fraction_positive"]) == pytest.approx(
                means
            )


def test_approximate_mention_velocity_is_within_five_percent(spark, any_dir):
    exact = collect_by_key(features.mention_activity(spark, any_dir), "market_id")
    actual = collect_by_key(
        features.approx_mention_velocity(spark, any_dir), "market_id"
    )
    assert actual.keys() == exact.keys()
    for market_id, row in actual.items():
        assert row["mention_count"] == exact[market_id]["mention_count"]
        assert row["mention_velocity"] == pytest.approx(
            exact[market_id]["mention_velocity"], rel=0.05
        )


def test_approximate_distinct_timestamps_are_within_five_percent_for_large_market(
    spark,
):
    scores_df = project(
        spark.range(400_000), market_id="'m'", ts="timestamp_seconds(id DIV 2)"
    )
    full_schema_df = table(spark, "sentiment_scores", []).unionByName(
        scores_df, allowMissingColumns=True
    )
    estimate = collect_single_row(approximate_velocity(full_schema_df))[
        "distinct_times"
    ]
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_approximate_medians_have_bounded_rank_error(spark, any_dir):
    snapshots = run_duckdb(
        any_dir, f"WITH {STORED_FEATURES} SELECT * FROM stored_features"
    )
    actual = collect_by_key(
        store.approx_feature_medians(spark, any_dir), "feature_name"
    )
    assert len(actual) == 53
    for name, row in actual.items():
        values = np.array(
            [snapshot[name] for snapshot in snapshots if snapshot[name] is not None]
        )
        median = row["median_value"]
        assert row["n_present"] == len(values)
        if len(values):
            assert median in values
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.505 * len(values) + 1
            )
        else:
            assert median is None
