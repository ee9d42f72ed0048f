"""Test the market-grouped split, and check the backtest and ablation against NumPy models."""

import numpy as np
import pandas as pd
import pytest

from oddsmith.jobs.experiments import FEATURE_SETS
from oddsmith.models.dataset import split_by_market
from oddsmith.operators.frames import project
from oddsmith.plans import modelling, modelling_sql
from oddsmith.sources.workspace import Workspace
from tests.support import reference_logistic_probabilities, run_duckdb


def training_rows(input_dir):
    query = f"""SELECT dataset.*, end_date::DATE AS end_day
        FROM ({modelling_sql.LOAD_TRAINING_DATASET}) dataset JOIN markets USING (market_id)"""
    return pd.DataFrame(run_duckdb(input_dir, query)).set_index("snapshot_id")


def test_no_market_spans_two_splits_or_folds(spark, any_dir):
    splits = modelling.market_grouped_split(spark, any_dir).toPandas()
    assert sorted(splits.snapshot_id) == sorted(training_rows(any_dir).index)
    markets = splits.drop(columns="snapshot_id").drop_duplicates()
    assert markets.market_id.is_unique
    assert (markets.fold.isna() == (markets.split == "test")).all()
    for _, group in markets.groupby("outcome"):
        n_test = (group.split == "test").sum()
        assert (
            set(group.class_markets) == {len(group)}
            and abs(n_test - len(group) / 5) <= 0.5
        )
        assert all(
            abs((group.fold == n).sum() - (len(group) - n_test) / 5) < 1
            for n in range(5)
        )


def test_split_assignment_is_independent_of_snapshot_count(spark):
    def get_split_assignments(n_snapshots):
        ids_df = spark.range(n_snapshots)
        df = project(ids_df, market_id="string(id % 90)", outcome="int(id % 3 = 0)")
        return set(split_by_market(df).collect())

    assert get_split_assignments(90) == get_split_assignments(1000)


def test_walk_forward_trains_on_markets_ended_before_each_month(
    spark, data_dir, tmp_path
):
    dataset = training_rows(data_dir).dropna(subset="end_day")
    dataset = dataset[dataset.snapshot_date < dataset.end_day]
    actual = modelling.walk_forward_backtest(spark, data_dir, tmp_path).toPandas()
    actual = actual.set_index("snapshot_id")
    expected_ids = []
    report = Workspace(spark, tmp_path).read_report("walk_forward").toPandas()
    for month, test in dataset.groupby(
        dataset.snapshot_date.map(lambda day: day.replace(day=1))
    ):
        train = dataset[dataset.end_day < month]
        if min(np.bincount(train.outcome, minlength=2)) < 10:
            continue
        expected_ids += list(test.index)
        forecast, expected_probs = actual.loc[
            test.index
        ], reference_logistic_probabilities(train, test)
        assert set(zip(forecast.period_start, forecast.n_train)) == {
            (month, len(train))
        }
        assert forecast.probability.to_numpy() == pytest.approx(
            expected_probs, abs=1e-5
        )
        has_valid_price = test.current_price.between(0, 1)
        brier_scores = [
            ((p - test.outcome) ** 2)[has_valid_price].mean()
            for p in (expected_probs, test.current_price)
        ]
        metrics = report.set_index("period_start").loc[month]
        assert [metrics.model_brier, metrics.market_brier] == pytest.approx(
            brier_scores, abs=1e-5
        )
    assert expected_ids and sorted(actual.index) == sorted(expected_ids)


def test_ablation_fits_each_feature_set_on_training_split(spark, data_dir):
    actual = (
        modelling.feature_family_ablation(spark, data_dir)
        .toPandas()
        .set_index("snapshot_id")
    )
    splits = (
        modelling.market_grouped_split(spark, data_dir)
        .toPandas()
        .set_index("snapshot_id")
    )
    dataset = training_rows(data_dir).join(splits.split)
    brier_scores = {}
    assert [len(features) for features in FEATURE_SETS.values()] == [1, 22, 36, 31, 53]
    for name, features in FEATURE_SETS.items():
        predictions = actual[actual.feature_set == name].loc[dataset.index]
        expected_probs = reference_logistic_probabilities(
            dataset[dataset.split == "train"], dataset, features=features
        )
        assert (predictions.split == dataset.split).all()
        assert predictions.probability.to_numpy() == pytest.approx(
            expected_probs, abs=1e-5
        )
        brier_scores[name] = ((expected_probs - dataset.outcome) ** 2)[
            dataset.split == "test"
        ].mean()
    expected = actual.feature_set.map(brier_scores).to_numpy()
    assert len(actual) == 5 * len(
        dataset
    ) and actual.test_brier.to_numpy() == pytest.approx(expected)
    expected_improvement = 100 * (1 - expected / brier_scores["market"])
    assert actual.improvement_pct.to_numpy() == pytest.approx(
        expected_improvement, abs=1e-4
    )
