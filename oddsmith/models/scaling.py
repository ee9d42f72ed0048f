"""Median imputation and standardisation of features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.functions.numbers import double
from oddsmith.operators.frames import with_columns, project, summarise
from oddsmith.operators.ordered import with_running_totals
from oddsmith.runtime import materialize


class Scale(NamedTuple):
    """A feature's median, and its mean and population standard deviation after imputation."""

    median: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0


@dataclass(frozen=True)
class FeatureScaling:
    """Fitted statistics for applying the same preprocessing at training and scoring time."""

    scales: dict[str, Scale]

    def standardised(self) -> dict[str, str]:
        """Return SQL that imputes and standardises each feature. Constant features become 0."""
        return {
            name: (
                f"(nvl({name}, {double(median)}) - {double(mean)}) / {double(stddev)}"
                if stddev > 0
                else "0D"
            )
            for name, (median, mean, stddev) in self.scales.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values."""
        return with_columns(df, **self.standardised())

    def apply_to_matrix(self, values: np.ndarray) -> np.ndarray:
        """Impute and standardise a matrix with one row per sample and NaN for missing values."""
        medians, means, stddevs = np.array(list(self.scales.values())).T
        centred = np.where(np.isnan(values), medians, values) - means
        return centred / np.where(stddevs > 0, stddevs, np.inf)

    def only(self, features: Sequence[str]) -> FeatureScaling:
        """A scaling that turns all other features into 0, which hides them from a model."""
        selected = {name: self.scales[name] for name in features}
        return FeatureScaling(dict.fromkeys(self.scales, Scale()) | selected)

    def to_document(self) -> dict:
        """Return the statistics as a JSON-serializable dict."""
        return {name: scale._asdict() for name, scale in self.scales.items()}

    @classmethod
    def from_document(cls, document: dict) -> FeatureScaling:
        """Restore a scaling from the output of ``to_document``."""
        return cls({name: Scale(**scale) for name, scale in document.items()})


def _exact_medians(value_counts_df: DataFrame) -> dict[int, float]:
    """Compute medians by distributed ranking; the built-in gathers a whole column in one task."""
    ranked_df = with_running_totals(
        value_counts_df.filter("value IS NOT NULL"), ["feature"], ["value"], ["n"]
    )
    middle_df = ranked_df.filter(
        "n_before <= n_total DIV 2 AND n_before + n > (n_total - 1) DIV 2"
    )
    return dict(summarise(middle_df, ["feature"], median="avg(value)").collect())


def fit_scaling(
    df: DataFrame, features: Sequence[str] = FEATURE_NAMES
) -> FeatureScaling:
    """Fit a scaling in one scan of ``df``, collecting one row of statistics per feature."""
    return fit_scalings(with_columns(df, fold="0"), ["true"], features)[0]


def fit_scalings(
    df: DataFrame, fold_filters: Sequence[str], features: Sequence[str] = FEATURE_NAMES
) -> list[FeatureScaling]:
    """Fit one scaling for each of ``fold_filters``, SQL predicates on ``fold``, in a single scan."""
    exploded_df = df.selectExpr(
        "fold", f"posexplode(array({', '.join(features)})) AS (place, value)"
    )
    fold_counts_df = summarise(exploded_df, ["fold", "place", "value"], n="count(*)")
    # Assign a unique index to each (filter, feature) pair.
    indices_sql = ", ".join(
        f"IF({predicate}, {index * len(features)} + place, NULL)"
        for index, predicate in enumerate(fold_filters)
    )
    value_counts_df = materialize(
        project(
            fold_counts_df,
            "value",
            "n",
            feature=f"explode(array_compact(array({indices_sql})))",
        )
    )
    medians = _exact_medians(value_counts_df)
    n_scales = len(fold_filters) * len(features)
    # Centre on the median, so imputed values are 0 and the variance avoids catastrophic cancellation.
    medians_sql = ", ".join(double(medians.get(index, 0)) for index in range(n_scales))
    moments_df = summarise(
        with_columns(
            value_counts_df, gap=f"nvl(value - array({medians_sql})[feature], 0D)"
        ),
        ["feature"],
        shift="sum(n * gap) / sum(n)",
        square="sum(n * gap * gap) / sum(n)",
    )
    scales = [Scale()] * n_scales
    for index, shift, mean_square in moments_df.collect():
        median = medians.get(index, 0.0)
        scales[index] = Scale(
            median, median + shift, math.sqrt(mean_square - shift * shift)
        )
    return [
        FeatureScaling(dict(zip(features, chunk)))
        for chunk in batched(scales, len(features))
    ]
