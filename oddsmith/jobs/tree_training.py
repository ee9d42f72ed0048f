"""Jobs that train and tune the regularised trees and save the results to a workspace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from oddsmith.evaluation.response import compute_response_curves
from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.functions.numbers import finite_or_null
from oddsmith.jobs.training import TrainingData
from oddsmith.models.boosting import SearchBudget
from oddsmith.models.dataset import SEED, split_by_market
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.model import RegularisedTrees
from oddsmith.models.regularised.search import AdaptiveTrial, search_trees
from oddsmith.models.regularised.stopping import Losses
from oddsmith.models.regularised.training import (
    TreeFitSpec,
    fit_regularised_trees,
    fit_trees_together,
)
from oddsmith.operators.frames import with_columns, fingerprint, create_local_df
from oddsmith.sources.workspace import Workspace

REGULARISED = "regularised_trees"
TRIAL_SCHEMA = (
    "trial int, search_round int, n_trees int, max_depth int, learning_rate double,"
    " subsample double, feature_fraction double, reg_alpha double, reg_lambda double,"
    " min_child_weight int, gamma double, positive_weight double, fold_briers array<double>,"
    " cv_brier double, is_best boolean"
)
PRUNED_TRIAL_SCHEMA = f"{TRIAL_SCHEMA}, trees_grown int, rungs_missed int"
CONSTRAINT_SCHEMA = (
    "model string, n_held_out bigint, held_out_brier double, n_reversals bigint"
)
CURVE_SCHEMA = f"tree int, {' double, '.join(Losses._fields)} double, is_best boolean"
# With early stopping, the number of trees is only an upper limit.
EARLY_STOPPING_SETTINGS = TreeSettings(n_trees=1000)
EARLY_STOPPING_ROUNDS = 10
# A higher Yes price should never lower the predicted probability of Yes.
MONOTONE_PRICE_SETTINGS = TreeSettings(
    rising=("current_price", "vwap", "attention_adjusted_price")
)

_SEARCH_CHECKPOINT_NAME = "tree_search"


def train_trees(
    df: DataFrame, workspace: Workspace, settings: TreeSettings | None, seed: int = SEED
) -> RegularisedTrees:
    """Fit trees, save them as ``models/regularised_trees`` and return them as saved."""
    path = workspace.model_path(REGULARISED)
    fit_regularised_trees(df, settings, seed=seed).save(path)
    return RegularisedTrees.load(path)


def train_with_early_stopping(
    df: DataFrame,
    workspace: Workspace,
    settings: TreeSettings | None = None,
    patience: int = EARLY_STOPPING_ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """Train with early stopping on 20% of markets and save the best model as ``regularised_trees``.

    The holdout is grouped by market to avoid label leakage. A market's snapshots share one outcome,
    so with a row-level split the validation loss would keep falling as the trees memorise markets.
    Returns the losses after each tree; validation losses are null if there are too few markets to
    hold one out.
    """
    split_df = with_columns(split_by_market(df, seed), fold="int(split = 'test')")
    fit_spec = TreeFitSpec(
        settings or EARLY_STOPPING_SETTINGS, held_out=1, patience=patience
    )
    model, _, curve = fit_trees_together(split_df, [fit_spec], seed=seed)[0]
    model.save(workspace.model_path(REGULARISED))
    records = [
        (n, *losses, n == curve.best_tree)
        for n, losses in enumerate(curve.losses, start=1)
    ]
    curve_df = create_local_df(workspace.spark, records, CURVE_SCHEMA)
    return with_columns(
        curve_df, **{name: finite_or_null(name) for name in Losses._fields}
    )


def train_with_monotone_constraints(
    df: DataFrame,
    workspace: Workspace,
    settings: TreeSettings | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Save a monotone-constrained model as ``regularised_trees`` and report the accuracy trade-off.

    The saved model is trained on all rows. In the same scans, a constrained (``monotone``) and an
    unconstrained (``free``) model are trained on 80% of the markets. Returns each one's Brier score
    on the holdout markets (null if there are none) and its number of reversals, i.e. monotonicity
    violations in the holdout predictions at a split threshold.
    """
    settings = settings or MONOTONE_PRICE_SETTINGS
    violation_columns = dict.fromkeys(settings.rising, "n_falling")
    violation_columns |= dict.fromkeys(settings.falling, "n_rising")
    if not violation_columns:
        raise ValueError("The settings name no rising or falling feature.")
    variants = {"monotone": settings, "free": replace(settings, rising=(), falling=())}
    split_df = with_columns(split_by_market(df, seed), fold="int(split = 'test')")
    fit_specs = [
        TreeFitSpec(settings),
        *(TreeFitSpec(variant, held_out=1) for variant in variants.values()),
    ]
    final_fit, *variant_fits = fit_trees_together(split_df, fit_specs, seed=seed)
    final_fit.model.save(workspace.model_path(REGULARISED))

    holdout_df = split_df.filter("fold = 1")
    n_held_out, records = holdout_df.count(), []
    for name, (model, brier, _) in zip(variants, variant_fits, strict=True):
        steps = compute_response_curves(
            holdout_df, model, list(violation_columns)
        ).collect()
        n_reversals = sum(step[violation_columns[step.feature_name]] for step in steps)
        records.append((name, n_held_out, brier, n_reversals))
    report_df = create_local_df(workspace.spark, records, CONSTRAINT_SCHEMA)
    return with_columns(report_df, held_out_brier=finite_or_null("held_out_brier"))


def search_and_train(
    data: TrainingData,
    workspace: Workspace,
    budget: SearchBudget,
    seed: int = SEED,
    rungs: int = 1,
) -> DataFrame:
    """Tune on the training folds, then train with the best settings on the full training split.

    Trials are checkpointed to the ``tree_search`` document after each round. A search with the same
    data, seed and ``rungs`` resumes from there. The best settings are saved for later training.
    Returns one row per trial. A trial pruned at any rung cannot be selected as the best.
    """
    fingerprint_expr = fingerprint("snapshot_id", "outcome", "fold", *FEATURE_NAMES)
    checkpoint_key = {
        "rows": data.train.selectExpr(fingerprint_expr).first()[0],
        "seed": seed,
        "rungs": rungs,
    }
    previous_trials = _load_previous_trials(workspace, checkpoint_key)
    for trials in search_trees(
        data.train, budget, seed=seed, earlier=previous_trials, rungs=rungs
    ):
        workspace.save_document(
            _SEARCH_CHECKPOINT_NAME,
            {"basis": checkpoint_key, "trials": list(map(asdict, trials))},
        )
    best = min(trials, key=lambda trial: trial.loss)
    train_trees(data.train, workspace, best.settings, seed)
    workspace.save_document(
        "tuning", {"regularised": True, "best_settings": asdict(best.settings)}
    )
    records = [
        vars(trial)
        | asdict(trial.settings)
        | {"trial": trial.number, "cv_brier": trial.cv_brier, "is_best": trial is best}
        | {"trees_grown": trial.trees_grown}
        for trial in trials
    ]
    return create_local_df(workspace.spark, records, PRUNED_TRIAL_SCHEMA)


def _load_previous_trials(
    workspace: Workspace, checkpoint_key: dict
) -> Sequence[AdaptiveTrial]:
    checkpoint = (
        workspace.read_document(_SEARCH_CHECKPOINT_NAME)
        if workspace.has_document(_SEARCH_CHECKPOINT_NAME)
        else {}
    )
    if checkpoint.get("basis") != checkpoint_key:
        return []
    return [
        AdaptiveTrial(**trial | {"settings": TreeSettings(**trial["settings"])})
        for trial in checkpoint["trials"]
    ]
