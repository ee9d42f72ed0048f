"""Adaptive cross-validated search over ten hyperparameters, each round informed by earlier ones.

A round can use successive halving over several rungs (Jamieson and Talwalkar, 2016). Its trials
start with a fraction of their trees, and after each rung the best third continue training to three
times as many. This avoids fitting most trees, at the risk of pruning a trial that converges slowly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, product
from statistics import fmean

from pyspark.sql import DataFrame

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.models.boosting import SearchBudget
from oddsmith.models.dataset import N_FOLDS, SEED
from oddsmith.models.parzen import ParzenSearch, ParamRange
from oddsmith.models.regularised.binning import Binning
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.training import (
    FittedTrees,
    TreeFitSpec,
    fit_trees_together,
)

log = logging.getLogger(__name__)

BUDGETS = {"full": SearchBudget(30, 100, 1000), "small": SearchBudget(8, 5, 15)}
MIN_ROUNDS = 3
MAX_RANDOM_TRIALS = 10
MAX_TRIALS_PER_ROUND = 5
# Each rung divides the number of trials and multiplies the number of trees by this factor.
RUNG_FACTOR = 3


@dataclass(frozen=True)
class AdaptiveTrial:
    """An evaluated configuration, the round that proposed it, and its Brier score on each fold.

    A pruned trial has ``rungs_missed > 0``, and its scores come from the last rung it completed.
    """

    number: int
    search_round: int
    settings: TreeSettings
    fold_briers: list[float]
    rungs_missed: int = 0

    @property
    def cv_brier(self) -> float:
        """The mean Brier score across folds."""
        return fmean(self.fold_briers)

    @property
    def loss(self) -> float:
        """The ranking objective. Missed rungs dominate, since a Brier score never exceeds 1."""
        return self.rungs_missed + self.cv_brier

    @property
    def trees_grown(self) -> int:
        """The number of trees trained for each fold's model."""
        return _scale_settings_to_rung(self.settings, self.rungs_missed).n_trees


def get_adaptive_budget(
    name: str = "full", n_trials: int | None = None
) -> SearchBudget:
    """Return the named search budget, optionally overriding its number of trials."""
    if name not in BUDGETS or (n_trials is not None and n_trials < MIN_ROUNDS):
        raise ValueError(
            f"budget must be {' or '.join(BUDGETS)}, with {MIN_ROUNDS} trials or more"
        )
    return replace(BUDGETS[name], n_trials=n_trials or BUDGETS[name].n_trials)


def build_search_space(budget: SearchBudget) -> dict[str, ParamRange]:
    """Return the search range for each hyperparameter."""
    return {
        "n_trees": ParamRange(budget.min_trees, budget.max_trees, whole=True),
        "max_depth": ParamRange(3, 10, whole=True),
        "learning_rate": ParamRange(0.01, 0.3, log=True),
        "subsample": ParamRange(0.6, 1.0),
        "feature_fraction": ParamRange(0.5, 1.0),
        "reg_alpha": ParamRange(1e-8, 10.0, log=True),
        "reg_lambda": ParamRange(1e-8, 10.0, log=True),
        "min_child_weight": ParamRange(1, 10, whole=True),
        "gamma": ParamRange(0.0, 5.0),
        "positive_weight": ParamRange(0.5, 3.0),
    }


def plan_round_sizes(n_trials: int) -> list[int]:
    """Return the trial count per round: one random round, then at least two adaptive rounds."""
    n_random = max(1, min(MAX_RANDOM_TRIALS, n_trials // 2))
    round_size = max(
        1,
        min(MAX_TRIALS_PER_ROUND, math.ceil((n_trials - n_random) / (MIN_ROUNDS - 1))),
    )
    return [n_random, *map(len, batched(range(n_trials - n_random), round_size))]


def _scale_settings_to_rung(settings: TreeSettings, rungs_left: int) -> TreeSettings:
    return replace(
        settings, n_trees=math.ceil(settings.n_trees / RUNG_FACTOR**rungs_left)
    )


def run_successive_halving(
    candidates: Sequence[TreeSettings],
    train_fn: Callable[[list[TreeFitSpec]], list[FittedTrees]],
    n_folds: int,
    rungs: int,
) -> dict[TreeSettings, tuple[list[float], int]]:
    """Return each candidate's final per-fold scores and the number of rungs it missed.

    Each rung warm-starts from the previous one, so no tree is trained twice.
    """
    if rungs < 1:
        raise ValueError("rungs must be at least 1")
    results, models = {}, {}
    for rungs_left in reversed(range(rungs)):
        runs = list(product(candidates, range(n_folds)))
        fitted = train_fn(
            [
                TreeFitSpec(
                    _scale_settings_to_rung(settings, rungs_left),
                    fold,
                    start=models.get((settings, fold)),
                )
                for settings, fold in runs
            ]
        )
        models = {run: result.model for run, result in zip(runs, fitted, strict=True)}
        for settings, fold_results in zip(
            candidates, batched(fitted, n_folds), strict=True
        ):
            results[settings] = [
                result.held_out_brier for result in fold_results
            ], rungs_left
        ranked = sorted(candidates, key=lambda settings: fmean(results[settings][0]))
        candidates = ranked[: math.ceil(len(ranked) / RUNG_FACTOR)]
    return results


def search_trees(
    rows: DataFrame,
    budget: SearchBudget,
    features: Sequence[str] = FEATURE_NAMES,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    earlier: Sequence[AdaptiveTrial] = (),
    rungs: int = 1,
) -> Iterator[list[AdaptiveTrial]]:
    """Run the search, yielding all trials so far after each round. Fits in a round share scans.

    To resume an interrupted search on the same data, pass its trials as ``earlier``: they are
    proposed again and their scores are reused. With a single rung, no trial is pruned.
    """
    sampler = ParzenSearch(build_search_space(budget), seed)
    binning = Binning.fit(rows, features)
    train_fn = partial(
        fit_trees_together, rows, features=features, seed=seed, binning=binning
    )
    cache, trials = {
        trial.settings: (trial.fold_briers, trial.rungs_missed) for trial in earlier
    }, []
    for search_round, round_size in enumerate(
        plan_round_sizes(budget.n_trials), start=1
    ):
        proposed = {
            TreeSettings(**params): params for params in sampler.propose(round_size)
        }
        if uncached := [settings for settings in proposed if settings not in cache]:
            cache |= run_successive_halving(uncached, train_fn, n_folds, rungs)
        for settings, params in proposed.items():
            trials.append(
                AdaptiveTrial(len(trials) + 1, search_round, settings, *cache[settings])
            )
            sampler.record(params, trials[-1].loss)
        best_loss = min(trial.loss for trial in trials)
        log.info(
            "After %d trials the lowest Brier score is %.5f", len(trials), best_loss
        )
        yield list(trials)
