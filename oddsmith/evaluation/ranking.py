"""Classification metrics, including ROC AUC, computed without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import BY_MODEL
from oddsmith.functions.numbers import array_sum, double
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.ordered import (
    PRECEDING_FRAME,
    CHUNK_COL,
    GroupRangePartitioner,
    over,
    with_running_totals,
)

# Probabilities are clipped to [_EPSILON, 1 - _EPSILON] in the log loss.
_EPSILON = 2.0**-52
# Number and accuracy of the quantiles that summarise each class. The CDF error per class is at
# most 1/(2 * 500) + 1/2000, and the AUC error is at most twice that: 0.003.
_N_QUANTILES = 500
_QUANTILE_ACCURACY = 2000


def _ensure_group_keys(
    forecasts: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a constant group key if ``by`` is empty, since range partitioning requires a key."""
    return (
        (forecasts, list(by))
        if by
        else (with_columns(forecasts, _all="p IS NULL"), ["_all"])
    )


def _count_labels_by_probability(
    forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return summarise(
        forecasts, [*keys, "p"], positives="sum(y)", negatives="sum(1 - y)"
    )


def rank_probabilities(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n``, ``positives``, ``n_before`` and ``n_total`` for each distinct probability."""
    forecasts, keys = _ensure_group_keys(forecasts, by)
    label_counts = with_columns(
        _count_labels_by_probability(forecasts, keys), n="positives + negatives"
    )
    return with_running_totals(label_counts, keys, ["p"], ["n"], guide=forecasts)


def compute_classification_metrics(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute accuracy, Brier score, log loss and the exact ROC AUC, counting ties as half.

    Probabilities are range-partitioned into chunks. Concordant pairs are counted within each chunk,
    then the pairs between its positives and the negatives of all lower chunks are added.
    """

    def sum_by_label(if_positive: str, if_negative: str) -> str:
        return f"sum(positives * {if_positive} + negatives * {if_negative})"

    def clipped_log_loss(probability: str) -> str:
        return f"-ln(greatest({double(_EPSILON)}, least({double(1 - _EPSILON)}, {probability})))"

    forecasts, keys = _ensure_group_keys(forecasts, by)
    partitioner = GroupRangePartitioner(forecasts, keys, ["p"])
    label_counts = partitioner.split(_count_labels_by_probability(forecasts, keys))
    chunk_totals = summarise(
        with_columns(
            label_counts,
            beaten=f"nvl(sum(negatives) {partitioner.over(PRECEDING_FRAME)}, 0) + negatives / 2",
        ),
        [*keys, CHUNK_COL],
        n_yes="sum(positives)",
        n_no="sum(negatives)",
        hits=sum_by_label("int(p > 0.5D)", "int(p <= 0.5D)"),
        squared_error=sum_by_label("(1 - p) * (1 - p)", "p * p"),
        surprise=sum_by_label(clipped_log_loss("p"), clipped_log_loss("1 - p")),
        wins="sum(positives * beaten)",
    )
    return summarise(
        with_columns(
            chunk_totals,
            below=f"nvl(sum(n_no) {over(keys, [CHUNK_COL], PRECEDING_FRAME)}, 0D)",
            n="n_yes + n_no",
        ),
        by,
        n_samples="sum(n)",
        n_positive="sum(n_yes)",
        accuracy="sum(hits) / sum(n)",
        brier_score="sum(squared_error) / sum(n)",
        log_loss="sum(surprise) / sum(n)",
        roc_auc="try_divide(sum(wins + n_yes * below), double(sum(n_yes)) * sum(n_no))",
    )


def approximate_roc_auc(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Approximate the ROC AUC to within 0.003, using one aggregation and no global sort.

    Each class is reduced to evenly spaced quantiles, which stay accurate even when probabilities
    are tightly clustered. The AUC is computed from a rank sum over the two quantile arrays.
    """
    quantile_levels = f"array({', '.join(double((i + 0.5) / _N_QUANTILES) for i in range(_N_QUANTILES))})"
    sketches = summarise(
        forecasts,
        by,
        n_positive="count_if(y = 1)",
        n_negative="count_if(y = 0)",
        positive=f"percentile_approx(IF(y = 1, p, NULL), {quantile_levels}, {_QUANTILE_ACCURACY})",
        negative=f"percentile_approx(IF(y = 0, p, NULL), {quantile_levels}, {_QUANTILE_ACCURACY})",
    )
    # Include each negative twice, before and after equal positives, so that ties count as half.
    tagged_quantiles = ", ".join(
        f"transform({column}, value -> struct(value, {side} AS side))"
        for side, column in enumerate(("negative", "positive", "negative"))
    )
    rank_sum = array_sum(
        f"transform(sort_array(concat({tagged_quantiles})), (entry, rank) -> IF(entry.side = 1, rank, 0))"
    )
    n_positive_pairs = _N_QUANTILES * (_N_QUANTILES - 1) // 2
    auc = f"({rank_sum} - {n_positive_pairs}) / {2 * _N_QUANTILES**2}"
    return project(sketches, *by, "n_positive", "n_negative", roc_auc=auc)
