"""Paired significance tests between models.

Each test takes a DataFrame of forecast pairs with the columns model_a, model_b, actual_outcome
and the probabilities p_a and p_b.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import improvement_pct, scored
from oddsmith.functions.distributions import (
    chi_square_p_value,
    binomial_two_sided_p_value,
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from oddsmith.operators.frames import with_columns, keep_latest, project, summarise
from oddsmith.operators.ordered import with_running_totals
from oddsmith.runtime import materialize

MODEL_COLUMNS = ("model_a", "model_b")
SIGNIFICANCE_LEVEL = 0.05
# Below this many discordant pairs, McNemar's test uses the exact binomial instead of chi-square.
MIN_CHI_SQUARE_DISAGREEMENTS = 25

_PAIR_COLUMNS = (*MODEL_COLUMNS, "actual_outcome", "p_a", "p_b")
_P_VALUE_TOLERANCE = 1e-12


def pair_forecasts(predictions: DataFrame) -> DataFrame:
    """Pair the latest forecasts of every two models for the same market, date and outcome.

    Reruns are deduplicated first, leaving one row per model in each group, so the number of pairs
    grows only linearly with the data.
    """
    keys = ["market_id", "prediction_date"]
    forecasts = scored(predictions.filter("market_id IS NOT NULL"))
    latest = keep_latest(forecasts, [*keys, "model_name"], ["prediction_id"])
    grouped = summarise(
        latest,
        [*keys, "actual_outcome"],
        panel="sort_array(collect_list(struct(model_name, p)))",
    )
    exploded = grouped.selectExpr("*", "posexplode(panel) AS (seat, a)")
    return with_columns(
        exploded, b="explode(slice(panel, seat + 2, size(panel)))"
    ).selectExpr(
        *keys,
        "a.model_name AS model_a",
        "b.model_name AS model_b",
        "actual_outcome",
        "a.p AS p_a",
        "b.p AS p_b",
    )


def _with_significance(stats: DataFrame, p_value_sql: str) -> DataFrame:
    return with_columns(
        with_columns(stats, p_value=p_value_sql),
        p_value=f"IF(p_value < {_P_VALUE_TOLERANCE}, 0D, p_value)",
        significant=f"nvl(p_value < {SIGNIFICANCE_LEVEL}D, false)",
    )


def mcnemar_test(pairs: DataFrame) -> DataFrame:
    """Test whether two models' error rates differ, using the pairs where only one is correct."""
    flagged = with_columns(
        pairs,
        a_right="(p_a > 0.5D) = (actual_outcome = 1)",
        b_right="(p_b > 0.5D) = (actual_outcome = 1)",
    )
    counts = summarise(
        flagged,
        MODEL_COLUMNS,
        n_pairs="count(*)",
        b_count="count_if(a_right AND NOT b_right)",
        c_count="count_if(b_right AND NOT a_right)",
    )
    stats = with_columns(
        counts,
        statistic=f"""CASE
            WHEN b_count + c_count = 0 THEN 0D
            WHEN b_count + c_count >= {MIN_CHI_SQUARE_DISAGREEMENTS}
            THEN pow(abs(b_count - c_count) - 1, 2) / (b_count + c_count) END""",
    )
    exact = binomial_two_sided_p_value("b_count", "c_count")
    approximate = chi_square_p_value("statistic")
    return with_columns(
        _with_significance(stats, f"IF(statistic IS NULL, {exact}, {approximate})"),
        better_model="IF(significant, IF(b_count > c_count, model_a, model_b), NULL)",
    )


def paired_brier_test(pairs: DataFrame) -> DataFrame:
    """Run a paired t-test on the squared errors and report model_a's relative improvement."""
    errors = with_columns(
        pairs,
        error_a="(p_a - actual_outcome) * (p_a - actual_outcome)",
        error_b="(p_b - actual_outcome) * (p_b - actual_outcome)",
    )
    moments = summarise(
        errors,
        MODEL_COLUMNS,
        n_pairs="count(*)",
        mean_brier_a="avg(error_a)",
        mean_brier_b="avg(error_b)",
        mean_diff="avg(error_a - error_b)",
        deviation="stddev_samp(error_a - error_b)",
    )
    stats = with_columns(
        moments,
        improvement_pct=improvement_pct("mean_brier_a", "mean_brier_b"),
        t_statistic=f"IF(deviation >= {_P_VALUE_TOLERANCE}, mean_diff * sqrt(n_pairs) / deviation, NULL)",
    ).drop("deviation")
    p_value_sql = student_t_two_sided_p_value("t_statistic", "n_pairs - 1")
    return with_columns(
        _with_significance(stats, f"IF(t_statistic IS NULL, NULL, {p_value_sql})"),
        better_model=f"IF(mean_diff < -{_P_VALUE_TOLERANCE}, model_a, model_b)",
    )


def _compute_placement_moments(unpivoted: DataFrame) -> DataFrame:
    """Compute the count, mean placement values and variance term per model pair and outcome."""
    # Positives sort before tied negatives, so the running counts exclude ties for both classes.
    # Sorting by pair_id as well lets a heavily skewed probability be split across chunks.
    order_by = ["p", "negative", "pair_id"]
    ranked = with_running_totals(
        unpivoted, [*MODEL_COLUMNS, "side"], order_by, ["positive", "negative"]
    )
    placements = with_columns(
        ranked,
        placement="IF(positive = 1, try_divide(negative_before, negative_total),"
        " try_divide(positive_total - positive_before, positive_total))",
    )
    pivoted = summarise(
        placements,
        [*MODEL_COLUMNS, "positive", "pair_id"],
        a="max(IF(side = 'a', placement, NULL))",
        b="max(IF(side = 'b', placement, NULL))",
    )
    return summarise(
        pivoted,
        [*MODEL_COLUMNS, "positive"],
        n="count(*)",
        mean_a="avg(a)",
        mean_b="avg(b)",
        variance="(var_pop(a) + var_pop(b) - 2 * covar_samp(a, b)) / count(*)",
    )


def delong_test(pairs: DataFrame) -> DataFrame:
    """Test whether two models' ROC AUCs differ.

    Placement values are computed from running counts in O(n log n).
    """
    with_ids = materialize(
        with_columns(
            pairs.select(*_PAIR_COLUMNS), pair_id="monotonically_increasing_id()"
        )
    )
    unpivoted = project(
        with_ids,
        *MODEL_COLUMNS,
        "pair_id",
        "stack(2, 'a', p_a, 'b', p_b) AS (side, p)",
        positive="actual_outcome",
        negative="1 - actual_outcome",
    )
    moments = summarise(
        _compute_placement_moments(unpivoted),
        MODEL_COLUMNS,
        n_positive="sum(n * positive)",
        n_negative="sum(n * (1 - positive))",
        wins_a="sum(mean_a * positive)",
        wins_b="sum(mean_b * positive)",
        variance="sum(variance)",
    ).filter("least(n_positive, n_negative) >= 2")
    ties = summarise(
        summarise(
            unpivoted,
            [*MODEL_COLUMNS, "side", "p"],
            ties="double(sum(positive)) * sum(negative)",
        ),
        MODEL_COLUMNS,
        ties_a="sum(IF(side = 'a', ties, 0))",
        ties_b="sum(IF(side = 'b', ties, 0))",
    )
    aucs = with_columns(
        moments.join(ties, list(MODEL_COLUMNS)),
        auc_a="wins_a + ties_a / 2 / n_positive / n_negative",
        auc_b="wins_b + ties_b / 2 / n_positive / n_negative",
    )
    stats = project(
        aucs,
        *MODEL_COLUMNS,
        *("n_positive", "n_negative", "auc_a", "auc_b"),
        z_statistic=f"IF(variance > {_P_VALUE_TOLERANCE**2:.0e}, (auc_a - auc_b) / sqrt(variance), NULL)",
    )
    p_value_sql = normal_two_sided_p_value("z_statistic")
    return _with_significance(stats, f"IF(z_statistic IS NULL, 1D, {p_value_sql})")
