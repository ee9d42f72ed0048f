"""Test the Spark ML pipeline stages and stream scoring with a saved pipeline."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import CrossValidator

from oddsmith.features.snapshots import label_snapshots
from oddsmith.jobs.training import TrainingData
from oddsmith.models.dataset import with_probability
from oddsmith.models.logistic import C_GRID
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.training import fit_regularised_trees
from oddsmith.models.stages import (
    BalancedLogistic,
    BrierEvaluator,
    MedianScaler,
    RegularisedTreesClassifier,
    SnapshotReader,
)
from oddsmith.plans.streams import stream_snapshot_scoring
from oddsmith.sources.tables import Tables
from tests.support import (
    append_table_file,
    collect_by_key,
    day,
    reference_logistic_probabilities,
    read_table,
    write_tables,
)


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return TrainingData.load(Tables(spark, small_dir), split=True).rows.toPandas()


def test_unfitted_and_fitted_pipelines_round_trip(spark, small_dir, rows, tmp_path):
    feature_names = ["current_price", "volume_total"]
    tables = Tables(spark, small_dir)
    stages = [
        SnapshotReader(featureNames=feature_names, outputCol="two"),
        MedianScaler(inputCol="two"),
        BalancedLogistic(c=0.5, probabilityCol="chance"),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    labelled_df = label_snapshots(tables["feature_store"], tables["markets"])
    Pipeline.load(f"{tmp_path}/unfitted").fit(labelled_df).save(f"{tmp_path}/fitted")
    scored_df = PipelineModel.load(f"{tmp_path}/fitted").transform(labelled_df)

    expected = reference_logistic_probabilities(rows, rows, 0.5, feature_names)
    actual = collect_by_key(scored_df, "snapshot_id")
    assert [actual[n]["chance"] for n in rows.snapshot_id] == pytest.approx(
        expected, abs=1e-6
    )
    brier = np.mean(np.square(expected - rows.outcome))
    assert BrierEvaluator(probabilityCol="chance").evaluate(scored_df) == pytest.approx(
        brier
    )


def test_cross_validated_trees_score_raw_snapshots_after_reloading(
    spark, small_dir, tmp_path
):
    tables = Tables(spark, small_dir)
    reader = SnapshotReader()
    classifier = RegularisedTreesClassifier()
    labelled_df = label_snapshots(tables["feature_store"], tables["markets"])
    grid = [
        {"n_trees": 2, "max_depth": 1, "learning_rate": rate} for rate in (0.001, 0.4)
    ]
    cross_validator = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=[{classifier.settings: settings} for settings in grid],
        evaluator=BrierEvaluator(),
        numFolds=2,
        foldCol="fold",
    )
    cv_df = reader.transform(labelled_df).selectExpr(
        "*", "int(snapshot_id % 2) AS fold"
    )
    PipelineModel([reader, cross_validator.fit(cv_df).bestModel]).save(
        f"{tmp_path}/trees"
    )
    actual = collect_by_key(
        PipelineModel.load(f"{tmp_path}/trees").transform(labelled_df), "snapshot_id"
    )

    parsed_df = TrainingData.load(tables, split=False).rows
    expected_df = with_probability(
        parsed_df, fit_regularised_trees(parsed_df, TreeSettings(**grid[1]))
    )
    assert all(
        actual[row.snapshot_id]["probability"] == row.probability
        for row in expected_df.collect()
    )


def test_tuned_pipeline_stream_scores_match_reference_model(
    spark, small_dir, rows, tmp_path
):
    input_tables = {
        name: read_table(small_dir, name) for name in ("feature_store", "markets")
    }
    input_dir = write_tables(spark, tmp_path / "in", **input_tables)
    output_dir = tmp_path / "out"
    actual = collect_by_key(
        stream_snapshot_scoring(spark, input_dir, output_dir), "snapshot_id"
    )
    train_pdf = rows[rows.split == "train"]

    def cross_validated_brier(c):
        cv_splits = [
            (train_pdf[train_pdf.fold != fold], train_pdf[train_pdf.fold == fold])
            for fold in range(5)
        ]
        errors = [
            reference_logistic_probabilities(train, val, c, scaled_by=train_pdf)
            - val.outcome
            for train, val in cv_splits
        ]
        return np.mean([np.mean(np.square(error)) for error in errors])

    best_c = min(C_GRID, key=cross_validated_brier)
    assert len(actual) == len(input_tables["feature_store"]) > len(rows)
    assert {row["chosen_c"] for row in actual.values()} == {best_c}
    assert {n: row["split"] for n, row in actual.items() if row["split"]} == dict(
        zip(rows.snapshot_id, rows.split)
    )
    expected = reference_logistic_probabilities(train_pdf, rows, best_c)
    assert [actual[n]["probability"] for n in rows.snapshot_id] == pytest.approx(
        expected, abs=1e-6
    )
    assert all(
        row["probability"] == row["batch_probability"] for row in actual.values()
    )

    invalid_payloads = {
        -1: "{}",
        -2: '{"current_price": 0.9',
        -3: '{"current_price": "NaN"}',
    }
    invalid_rows = [
        {"snapshot_id": n, "snapshot_date": day(), "features": invalid_payloads[n]}
        for n in invalid_payloads
    ]
    append_table_file(spark, input_dir, "feature_store", invalid_rows)
    resumed = collect_by_key(
        stream_snapshot_scoring(spark, input_dir, output_dir, refit=False),
        "snapshot_id",
    )
    assert resumed.keys() == actual.keys() | invalid_payloads.keys()
    assert len({resumed[n]["probability"] for n in invalid_payloads} - {None}) == 1
    assert all(
        resumed[n]["probability"] == row["probability"] for n, row in actual.items()
    )
    written_counts = [
        spark.read.parquet(str(path)).count()
        for path in output_dir.glob("live/*/*/data-*")
    ]
    assert sorted(written_counts) == [len(invalid_payloads), len(actual)]
