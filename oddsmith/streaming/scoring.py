"""Streaming inference on feature snapshots using only a saved pipeline."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from oddsmith.features.snapshots import label_snapshots
from oddsmith.functions.numbers import double
from oddsmith.models.dataset import MIN_CLASS_ROWS, class_counts, assign_split_and_folds
from oddsmith.models.stages import fit_snapshot_pipeline
from oddsmith.operators.frames import keep_latest, create_local_df, project
from oddsmith.operators.sizes import repartition_for_parsing
from oddsmith.runtime import materialize
from oddsmith.sources.batch_log import BatchLog
from oddsmith.sources.workspace import Workspace
from oddsmith.streaming.runner import StreamRunner

_PIPELINE_PATH = "models/snapshot_pipeline"
_SNAPSHOT_COLUMNS = ("snapshot_id", "market_id", "snapshot_date")
_SNAPSHOT_SCHEMA = "snapshot_id bigint, market_id string, snapshot_date date"
_AUDIT_SCHEMA = (
    f"{_SNAPSHOT_SCHEMA}, split string, chosen_c double, probability double, predicted int,"
    " batch_probability double"
)


def save_pipeline(workspace: Workspace, model: PipelineModel) -> None:
    """Publish ``model`` to ``models/snapshot_pipeline`` in the workspace."""
    with workspace.output(_PIPELINE_PATH).publish() as folder:
        model.save(folder)


def load_pipeline(workspace: Workspace) -> PipelineModel:
    """Load the most recently saved pipeline."""
    return PipelineModel.load(workspace.output(_PIPELINE_PATH).current_folder())


def score_snapshots(runner: StreamRunner) -> BatchLog:
    """Score the snapshot stream with the saved pipeline, keeping the latest row per snapshot.

    The checkpoint and output are keyed by the model's hash. A restart with the same model reads
    only new files; a different model rescores all snapshots, so a table never mixes two models.
    """
    model = load_pipeline(runner.workspace)
    name = f"snapshot_scores/{_hash_model(model)}"
    score_log = BatchLog(
        runner.tables.spark,
        f"{runner.workspace.root}/live/{name}",
        f"{_SNAPSHOT_SCHEMA}, created_at timestamp, probability double",
        lambda df: keep_latest(df, ["snapshot_id"], ["created_at", "probability"]),
    )
    scored = model.transform(runner.read("feature_store"))
    runner.run(
        name,
        scored.select(*_SNAPSHOT_COLUMNS, "created_at", "probability"),
        score_log.append,
    )
    return score_log


def fit_and_score(runner: StreamRunner, refit: bool = True) -> DataFrame:
    """Fit and save the pipeline, run the stream, and join the streaming scores to batch scores.

    With ``refit=False`` the saved pipeline produces both sets of scores and ``split`` is null.
    """
    snapshots = runner.tables["feature_store"]
    spark = runner.tables.spark
    if refit:
        labels = label_snapshots(snapshots, runner.tables["markets"])
        splits = materialize(
            assign_split_and_folds(labels.select("snapshot_id", "outcome"))
        )
        counts = class_counts(splits)
        if min(counts[0], counts[1]) < MIN_CLASS_ROWS:
            return create_local_df(spark, [], _AUDIT_SCHEMA)
        model = fit_snapshot_pipeline(
            snapshots.join(splits.filter("split = 'train'"), "snapshot_id")
        )
        save_pipeline(runner.workspace, model)
    else:
        splits = create_local_df(spark, [], "snapshot_id bigint, split string")
        model = load_pipeline(runner.workspace)

    scored = model.transform(repartition_for_parsing(snapshots, "snapshot_id"))
    batch_scores = project(scored, "snapshot_id", batch_probability="probability")
    comparison = (
        score_snapshots(runner)
        .read()
        .join(batch_scores, "snapshot_id", "left")
        .join(splits.select("snapshot_id", "split"), "snapshot_id", "left")
    )
    return comparison.selectExpr(
        *(
            *_SNAPSHOT_COLUMNS,
            "split",
            f"{double(model.stages[-1].getOrDefault('c'))} AS chosen_c",
        ),
        *("probability", "int(probability > 0.5D) AS predicted", "batch_probability"),
    )


def _hash_model(model: PipelineModel) -> str:
    stage_params = [
        {p.name: value for p, value in s.extractParamMap().items()}
        for s in model.stages
    ]
    return hashlib.sha256(
        repr([sorted(params.items()) for params in stage_params]).encode()
    ).hexdigest()[:16]
