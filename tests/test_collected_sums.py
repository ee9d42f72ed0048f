"""Tests that training collects only final results to the driver, not per-task partial sums."""

import numpy as np
import pytest

from oddsmith.models.regularised import histograms, training
from oddsmith.models.regularised.binning import BinnedForest, Binning
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.nodes import Forest
from oddsmith.models.regularised.search import run_successive_halving
from oddsmith.models.regularised.training import TreeFitSpec, fit_trees_together
from oddsmith.operators import summing
from tests.support import settings

FEATURES = ("a", "b", "c")
# A single task's histogram for one node over these features already exceeds this limit.
MAX_RESULT_BYTES = 4000


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of every Arrow table collected to the driver."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        sizes.append((table := original_to_arrow(df)).nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return sizes


@pytest.fixture
def train(spark, monkeypatch, collected):
    monkeypatch.setattr(histograms, "training_tasks", lambda _: 3)
    feature_exprs = [
        f"double(pmod(hash(id, '{name}'), 100)) AS {name}" for name in FEATURES
    ]
    df = spark.range(900).selectExpr(
        "id AS snapshot_id", "int(id % 2) AS fold", *feature_exprs
    )
    df = df.selectExpr("*", "int(a + b > 100) AS outcome")
    binning = Binning.fit(df, FEATURES)
    collected.clear()
    return lambda fit_specs: fit_trees_together(
        df, fit_specs, FEATURES, binning=binning
    )


@pytest.fixture
def scan_tasks(monkeypatch):
    """Record the task count of each scan of the training data."""
    task_counts = []

    def spy_sum_arrays(df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return summing.sum_arrays(df, *args)

    monkeypatch.setattr(histograms, "sum_arrays", spy_sum_arrays)
    return task_counts


@pytest.fixture
def train_on_many_files(spark, monkeypatch, train):
    """Like ``train``, but with three files per core, which Spark would read as one task each."""

    def train_with_small_partitions(fit_specs):
        n_files = 3 * spark.sparkContext.defaultParallelism
        monkeypatch.setattr(histograms, "training_tasks", lambda _: n_files)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            return train(fit_specs)

    return train_with_small_partitions


@pytest.mark.parametrize("tasks", [1, 5])
def test_finish_callback_is_applied_once_to_the_total_sum(spark, monkeypatch, tasks):
    def emit_value_and_count(batch):
        return (
            (value % 2, np.array([value, 1.0])) for value in batch["id"].to_pylist()
        )

    monkeypatch.setattr(summing, "FAN_IN", 2)
    df = spark.range(0, 10, 1, tasks)
    means = summing.sum_arrays(
        df, emit_value_and_count, 4, finish=lambda key, sums: [key, sums[0] / sums[1]]
    )
    assert {key: result.tolist() for key, result in means.items()} == {
        0: [0, 4],
        1: [1, 5],
    }


def test_successive_halving_does_not_collect_histograms(train, collected):
    candidates = [TreeSettings(n_trees=2, max_depth=depth) for depth in (1, 2)]
    assert sorted(
        missed_rungs
        for _, missed_rungs in run_successive_halving(
            candidates, train, 2, rungs=2
        ).values()
    ) == [0, 1]
    assert 0 < max(collected) < MAX_RESULT_BYTES


def test_cross_validation_does_not_collect_histograms(train, collected):
    results = train([TreeFitSpec(TreeSettings(n_trees=1), fold) for fold in range(2)])
    assert all(
        len(result.model.nodes) > 3 and result.held_out_brier < 0.25
        for result in results
    )
    assert 0 < max(collected) < MAX_RESULT_BYTES


def test_cross_validation_task_count_does_not_grow_with_file_count(
    spark, train, train_on_many_files, scan_tasks
):
    fit_specs = [
        TreeFitSpec(TreeSettings(n_trees=1, max_depth=2), fold) for fold in range(2)
    ]
    for expected, actual in zip(
        train(fit_specs), train_on_many_files(fit_specs), strict=True
    ):
        assert expected.model.nodes.tobytes() == actual.model.nodes.tobytes()
        assert expected.held_out_brier == actual.held_out_brier
    assert max(scan_tasks) <= spark.sparkContext.defaultParallelism


def test_large_gradient_is_collected_once_regardless_of_task_count(spark, collected):
    size = 2**18
    sums = summing.sum_arrays(
        spark.range(0, 6, 1, 6), lambda _: [(0, np.ones(size))], size
    )
    assert (sums[0] == 6).all() and sum(collected) < 9 * size


def test_early_stopping_does_not_collect_histograms(train, collected):
    (result,) = train(
        [TreeFitSpec(TreeSettings(n_trees=3, max_depth=1), held_out=1, patience=2)]
    )
    assert len(result.curve.losses) == 3 and 0 < max(collected) < MAX_RESULT_BYTES


def test_early_stopping_task_count_does_not_grow_with_file_count(
    spark, train, train_on_many_files, scan_tasks
):
    fit_specs = [
        TreeFitSpec(TreeSettings(n_trees=2, max_depth=1), held_out=1, patience=2)
    ]
    assert (
        train(fit_specs)[0].curve.losses
        == train_on_many_files(fit_specs)[0].curve.losses
    )
    assert max(scan_tasks) <= spark.sparkContext.defaultParallelism


@pytest.fixture
def many_rows(spark):
    """Return a DataFrame spanning several blocks, with about 1/7 of each feature's values null."""
    expr_template = "IF(pmod(hash(id, '{0}'), 7) = 0, NULL, double(pmod(hash('{0}', id), 100))) AS {0}"
    feature_exprs = map(expr_template.format, FEATURES)
    df = spark.range(70_000).selectExpr(
        "id AS snapshot_id", "int(id % 2) AS fold", *feature_exprs
    )
    return df.selectExpr("*", "int(nvl(a, 90) + nvl(b, 0) > 100) AS outcome")


def test_early_stopping_task_count_stays_low_after_checkpoints(
    many_rows, monkeypatch, scan_tasks
):
    monkeypatch.setattr(training, "TREES_PER_CHECKPOINT", 1)
    fit_spec = TreeFitSpec(TreeSettings(n_trees=3, max_depth=2), held_out=1, patience=2)
    (result,) = fit_trees_together(many_rows, [fit_spec], FEATURES)
    assert max(scan_tasks) <= 2

    held_out_pdf = many_rows.where("fold = 1").toPandas()
    margins = Forest(result.model.nodes).margins(
        held_out_pdf[list(FEATURES)].to_numpy()
    )
    errors = 1 / (1 + np.exp(-margins)) - held_out_pdf["outcome"].to_numpy()
    assert result.held_out_brier == pytest.approx(np.mean(errors**2), abs=1e-9)
    assert set(result.model.nodes["n_rows"][result.model.nodes["node"] == 1]) == {
        35_000
    }


def test_scan_task_count_grows_sublinearly_until_row_limit_per_task():
    row_counts = [7_000, 70_000, 700_000, 4_200_000, 12_000_000, 100_000_000]
    assert [
        histograms.choose_scan_task_count(n_rows, 1, cores=12) for n_rows in row_counts
    ] == [1, 2, 4, 9, 12, 100]
    assert histograms.choose_scan_task_count(700_000, 20, cores=12) == 12


def test_binned_and_raw_values_reach_the_same_leaves(many_rows):
    df = many_rows.where("snapshot_id < 2000")
    binning = Binning.fit(df, FEATURES)
    fit_spec = TreeFitSpec(TreeSettings(n_trees=2, max_depth=5))
    nodes = fit_trees_together(df, [fit_spec], FEATURES, binning=binning)[0].model.nodes
    assert set(nodes["missing_left"][nodes["feature"] >= 0]) == {False, True}

    values = df.toPandas()[list(FEATURES)].to_numpy()
    binned_leaves = BinnedForest(nodes, binning).leaves(binning.bins(values))
    assert (binned_leaves == Forest(nodes).leaves(values)).all()
