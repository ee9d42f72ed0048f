"""Calibration curves that compare predicted probabilities with observed frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.evaluation.forecasts import BY_MODEL
from oddsmith.evaluation.ranking import rank_probabilities
from oddsmith.functions.bins import bin_center, bin_index
from oddsmith.functions.numbers import snap_to_zero, double
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import materialize

# Accuracy for percentile_approx. The relative rank error of a bin edge is at most 1/accuracy.
_EDGE_ACCURACY = 2000

_BIN_AGGS = {
    "n_samples": "count(*)",
    "mean_predicted": "avg(p)",
    "fraction_positive": "avg(y)",
}


def _fill_empty_bins(
    bins: DataFrame, by: Sequence[str], n_bins: int, **group_aggs: str
) -> DataFrame:
    """Add each group's missing bins, with 0 samples and null means."""
    bin_map = (
        f"map_from_entries(collect_list(struct(bin, struct({', '.join(_BIN_AGGS)}))))"
    )
    groups = summarise(bins, by, filled=bin_map, **group_aggs).filter(
        "size(filled) > 0"
    )
    return project(
        with_columns(groups, bin=f"explode(sequence(0, {n_bins - 1}))"),
        *by,
        "bin",
        *group_aggs,
        n_samples="nvl(filled[bin].n_samples, 0)",
        mean_predicted="filled[bin].mean_predicted",
        fraction_positive="filled[bin].fraction_positive",
    )


def calibration_curve(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 10
) -> DataFrame:
    """Return non-empty equal-width bins with the group's expected and maximum calibration error."""
    binned = with_columns(forecasts, bin=bin_index("p", n_bins, closed="right"))
    window = f"OVER (PARTITION BY {', '.join(by)})" if by else "OVER ()"
    abs_error = "abs(mean_predicted - fraction_positive)"
    return with_columns(
        summarise(binned, [*by, "bin"], **_BIN_AGGS),
        ece=f"sum(n_samples * {abs_error}) {window} / sum(n_samples) {window}",
        mce=f"max({abs_error}) {window}",
    )


def reliability_diagram(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed frequency in every equal-width bin, including empty ones."""
    bins = summarise(
        with_columns(forecasts, bin=bin_index("p", n_bins)), [*by, "bin"], **_BIN_AGGS
    )
    return project(
        _fill_empty_bins(bins, by, n_bins),
        *by,
        "bin",
        bin_center=bin_center("bin", n_bins),
        n_samples="n_samples",
        predicted_mean="mean_predicted",
        actual_frequency="fraction_positive",
        calibration_error=snap_to_zero("abs(mean_predicted - fraction_positive)"),
    )


def quantile_calibration_curve(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 10
) -> DataFrame:
    """Compute a calibration curve over exact quantile bins. Tied probabilities share a bin."""
    # Edge k has rank floor(k * (n_total - 1) / n_bins). The bin index of each distinct
    # probability is the number of edges ranked below it.
    edges_below = (
        f"IF(n_before = 0, 0, int(({n_bins} * n_before - 1) DIV (n_total - 1)))"
    )
    binned = with_columns(rank_probabilities(forecasts, by), bin=edges_below)
    return summarise(
        binned,
        [*by, "bin"],
        n_samples="sum(n)",
        min_predicted="min(p)",
        max_predicted="max(p)",
        mean_predicted="sum(p * n) / sum(n)",
        fraction_positive="sum(positives) / sum(n)",
    )


def approximate_quantile_curve(
    forecasts: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 10
) -> DataFrame:
    """Compute a calibration curve over approximate quantile bins, including empty ones.

    This takes two scans and no sort. The means within each bin are exact.
    """
    grouped = with_columns(forecasts, group=f"struct({', '.join([*by, '0'])})")
    percentages = ", ".join(double(step / n_bins) for step in range(1, n_bins + 1))
    quantiles = f"percentile_approx(p, array({percentages}), {_EDGE_ACCURACY})"
    # The quantile sketch depends on merge order, so materialize the edges before binning rows.
    edges = materialize(
        summarise(
            grouped,
            ["group"],
            edges=f"slice({quantiles}, 1, {n_bins - 1}) || array(1D)",
        )
    )
    edges_below = " + ".join(f"int(p > edges[{index}])" for index in range(n_bins))
    binned = with_columns(join_lookup(grouped, edges, ["group"]), bin=edges_below)
    bins = summarise(binned, ["group", "bin"], **_BIN_AGGS)
    all_bins = _fill_empty_bins(bins, ["group"], n_bins, model_rows="sum(n_samples)")
    return all_bins.join(edges, "group").selectExpr(
        *(f"group.{key}" for key in by),
        *("bin", "model_rows", "edges[bin] AS upper_edge"),
        *_BIN_AGGS,
    )
