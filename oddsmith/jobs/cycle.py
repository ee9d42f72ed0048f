"""Incremental pipeline for one store: merge, snapshot, train, forecast, settle and evaluate."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from oddsmith.evaluation.brier import brier_summary
from oddsmith.evaluation.forecasts import ROW_BRIER, scored
from oddsmith.features.assembly import build_features_as_of, filter_history_by_markets
from oddsmith.features.snapshots import label_snapshots, save_snapshots
from oddsmith.jobs import training
from oddsmith.jobs.landing import FETCH_DAY, RawIngestor
from oddsmith.jobs.merging import merge_landed
from oddsmith.jobs.updating import settle_predictions
from oddsmith.models.boosting import SearchBudget
from oddsmith.operators.frames import with_columns, project, summarise, union_all
from oddsmith.runtime import run_concurrently
from oddsmith.sources.arrivals import IncrementalReader
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import LAYOUTS, Workspace

log = logging.getLogger(__name__)

_PROGRESS = "cycle_progress"


@dataclass
class _CycleCheckpoint:
    """Progress persisted across runs on a store. Dates are ISO 8601 strings."""

    seen_files: list[int] = field(default_factory=list)
    # Maps each fetch date to whether its data is fully merged into the store.
    is_merged: dict[str, bool] = field(default_factory=dict)
    # High-water mark: the latest fetch date that may be at least partially merged.
    reached: str = ""
    # Maps each started run date to whether the run completed.
    is_complete: dict[str, bool] = field(default_factory=dict)


@dataclass(frozen=True)
class _IncrementalTables(Tables):
    """Reads only new files for tables that are copied to the store, and other tables in full."""

    arrivals: IncrementalReader

    def __getitem__(self, name: str) -> DataFrame:
        return self.arrivals[name] if name in LAYOUTS else super().__getitem__(name)


@dataclass(frozen=True)
class ForecastCycle:
    """Incrementally updates the store in ``workspace`` from the input tables in ``given``.

    Every stage reads the stored output of earlier stages and runs, and is idempotent, so an
    interrupted run can simply be restarted. A run parses only the days that have new responses,
    and copies only new input files. If ``budget`` is set, the boosted trees are tuned first.
    """

    given: Tables
    workspace: Workspace
    budget: SearchBudget | None = None
    importance_type: str = "gain"

    @property
    def stored(self) -> Tables:
        """A reader for the current state of the store's tables."""
        return Tables(self.workspace.spark, self.workspace.root)

    def run(self, run_date: date) -> None:
        """Finish any earlier incomplete runs, then process data fetched through ``run_date``.

        If the store already holds later fetches, a completed run is skipped. Any other run raises
        ``ValueError``, since future data would leak into its forecasts.
        """
        progress = self._load()
        run_date_iso = run_date.isoformat()
        if progress.reached > run_date_iso:
            if not progress.is_complete.get(run_date_iso):
                raise ValueError(
                    f"The store holds fetches of {progress.reached}, after {run_date_iso}."
                )
            log.info("The run of %s is complete already.", run_date_iso)
            return
        for started_date, is_complete in sorted(progress.is_complete.items()):
            if started_date < run_date_iso and not is_complete:
                self._run(date.fromisoformat(started_date), progress)
        self._run(run_date, progress)

    def scorecard(self) -> DataFrame:
        """Return per-model scores for the settled input forecasts and for those generated here."""
        input_ids = project(self.given["predictions"], "prediction_id", is_given="true")
        forecasts = self.stored["predictions"].join(input_ids, "prediction_id", "left")
        new_brier_expr = f"IF(is_given, NULL, {ROW_BRIER})"
        new_metrics = summarise(
            forecasts,
            ["model_name"],
            new_forecasts="count_if(is_given IS NULL)",
            new_samples=f"count({new_brier_expr})",
            new_brier_score=f"avg({new_brier_expr})",
        )
        labelled = label_snapshots(self.stored["feature_store"], self.stored["markets"])
        input_metrics = brier_summary(scored(forecasts.filter("is_given")))
        return new_metrics.join(input_metrics, "model_name", "left").selectExpr(
            *(
                "model_name",
                "nvl(n_samples, 0) AS n_samples",
                "brier_score",
                "skill_score",
            ),
            *(
                "reliability",
                "resolution",
                "new_forecasts",
                "new_samples",
                "new_brier_score",
            ),
            f"{labelled.count()}L AS training_rows",
        )

    def _load(self) -> _CycleCheckpoint:
        has_checkpoint = self.workspace.has_document(_PROGRESS)
        return (
            _CycleCheckpoint(**self.workspace.read_document(_PROGRESS))
            if has_checkpoint
            else _CycleCheckpoint()
        )

    def _save(self, progress: _CycleCheckpoint) -> None:
        self.workspace.save_document(_PROGRESS, asdict(progress))

    def _run(self, run_date: date, progress: _CycleCheckpoint) -> None:
        self._merge(run_date, progress)
        self._snapshot(run_date)
        workspace = self.workspace
        input_predictions = self.given["predictions"]
        markets = self.stored["markets"]
        if self._train(run_date):
            snapshots = self.stored.during("feature_store", run_date, run_date)
            training.forecast_open_markets(
                snapshots, markets, input_predictions, workspace
            )
        # The merge stage already stored the input predictions, so pass an empty DataFrame.
        settled = settle_predictions(
            input_predictions.limit(0), markets, workspace
        ).read()
        workspace.save_report("brier_summary", brier_summary(scored(settled)))
        progress.is_complete[run_date.isoformat()] = True
        self._save(progress)

    def _merge(self, run_date: date, progress: _CycleCheckpoint) -> None:
        reader = IncrementalReader(self.given, progress.seen_files)
        run_date_iso = run_date.isoformat()
        fetches = union_all(
            project(reader[name], day=FETCH_DAY) for name in ("api_responses", "posts")
        )
        changed_days = sorted(
            day.isoformat() for (day,) in fetches.distinct().collect()
        )
        # The latest fetch takes precedence, so re-merge every day after the earliest changed one.
        stale_days = [
            day for day in progress.is_merged if changed_days and day > changed_days[0]
        ]
        progress.is_merged |= dict.fromkeys([*changed_days, *stale_days], False)
        pending_days = [
            day
            for day, merged in progress.is_merged.items()
            if day <= run_date_iso and not merged
        ]
        progress.reached, progress.is_complete[run_date_iso] = (
            max([progress.reached, *pending_days]),
            False,
        )
        self._save(progress)

        tables = _IncrementalTables(**vars(self.given), arrivals=reader)
        seed_store = self.workspace.seeded_store
        ingestor = RawIngestor(
            tables, self.workspace, list(map(date.fromisoformat, pending_days))
        )
        # Store forecasts with their Brier scores, so only those whose outcome changes need settling.
        forecasts = with_columns(tables["predictions"], brier_score=ROW_BRIER)
        run_concurrently(
            self.workspace.spark,
            lambda: merge_landed(ingestor),
            lambda: seed_store("feature_store", tables["feature_store"]),
            lambda: seed_store("predictions", forecasts),
            lambda: seed_store("model_metadata", tables["model_metadata"]),
        )
        progress.seen_files = reader.signatures
        progress.is_merged |= dict.fromkeys(pending_days, True)
        self._save(progress)

    def _snapshot(self, run_date: date) -> None:
        open_markets = self.stored["markets"].filter("resolved IS NOT TRUE")
        target_keys = project(
            open_markets, "market_id", snapshot_date=f"DATE '{run_date}'"
        )
        features = build_features_as_of(
            target_keys, filter_history_by_markets(self.stored, open_markets)
        )
        save_snapshots(self.workspace.store("feature_store"), features)

    def _train(self, run_date: date) -> bool:
        """Refit and save both models. Return False if there are too few labelled rows."""
        data = training.TrainingData.load(self.stored, split=self.budget is not None)
        if not data.is_enough:
            return False
        if self.budget:
            training.tune_hyperparameters(data, self.workspace, self.budget)
        training.refit_models(data, self.workspace)
        boosted_model = training.load_model(self.workspace, training.BOOSTED)
        as_of = datetime.combine(run_date, time.max, UTC)
        training.record_importance(
            self.workspace, boosted_model, self.importance_type, as_of
        )
        return True
