"""Binned training data and the distributed scans that aggregate it for many models at once.

Each row stores its bin indices, its outcome and one margin per model. Margins are checkpointed only
every few trees; a scan applies the trees added since then. Gradients are quantized to multiples of
a power of two, chosen so that their floating-point sums are exact. This makes every histogram, and
therefore every tree, independent of partitioning and row order.

A fit can take thousands of scans, and every task of every scan reports to the driver. To limit the
overhead, rows are stored in packed blocks that need no conversion, and each scan uses few tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.models.layout import training_tasks
from oddsmith.models.regularised.binning import (
    N_BINS,
    BinnedForest,
    Binning,
    feature_array_sql,
)
from oddsmith.models.regularised.growth import HISTOGRAM_STATS, SplitRules
from oddsmith.models.regularised.nodes import Forest, sigmoid
from oddsmith.models.regularised.stopping import Losses
from oddsmith.operators.frames import project
from oddsmith.operators.summing import FinalizeFn, to_matrix, sum_arrays
from oddsmith.runtime import CheckpointedTable, share

# A block stores one Arrow batch of rows, serialized as one binary array per column in these dtypes.
_ARRAYS = {"outcome": "i4", "fold": "i4", "draw": "u8", "bins": "i1", "margins": "f8"}
_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAYS)
# By default Parquet would buffer 100 blocks into one row group, which can't be split across tasks.
_BLOCK_FILES = {
    "compression": "zstd",
    "parquet.block.size": str(2**18),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_MANTISSA_BITS = 52
# Up to this workload (rows x models), a single task is faster than shuffling histograms.
_SINGLE_TASK_WORK = 32_000
# Packed rows are cheap to scan, so this many count as one plain row when choosing the task count.
_PACKED_ROWS_PER_ROW = 32
# A scan uses more tasks than cores only if each task would otherwise exceed this row count.
MAX_ROWS_PER_SCAN_TASK = 1_000_000
# Cap the log loss, equivalent to clipping probabilities at 1e-15.
_MAX_LOG_LOSS = -math.log(1e-15)


class SplitRequest(NamedTuple):
    """A model's request for the best splits of the given ``nodes`` in its current ``tree``."""

    recent_trees: np.ndarray
    tree: np.ndarray
    nodes: np.ndarray
    features: np.ndarray
    held_out: int
    row_salt: np.uint64
    subsample: float
    positive_weight: float
    rules: SplitRules

    @property
    def shape(self) -> tuple[int, int, int, int]:
        """The histogram shape: (nodes, statistics, features, bins)."""
        return len(self.nodes), len(HISTOGRAM_STATS), len(self.features), N_BINS


def _quantize_for_exact_sum(values: np.ndarray, max_sum: float) -> np.ndarray:
    step = 2.0 ** (math.frexp(max_sum)[1] - _MANTISSA_BITS)
    return np.rint(values / step) * step


def _serialize_arrays(**arrays: np.ndarray) -> pa.RecordBatch:
    record = {
        name: np.asarray(arrays[name], dtype).tobytes()
        for name, dtype in _ARRAYS.items()
    }
    return pa.RecordBatch.from_pylist([record])


class _Block:
    """A deserialized block of training rows. Bins are feature-major and margins are model-major."""

    def __init__(self, batch: pa.RecordBatch, index: int, binning: Binning):
        self.outcome, self.fold, self._draw, bins, margins = (
            np.frombuffer(batch[name][index].as_buffer(), dtype)
            for name, dtype in _ARRAYS.items()
        )
        self._bins, self._margins = (
            arr.reshape(-1, len(self.fold)) for arr in (bins, margins)
        )
        self._binning = binning

    def with_trees(self, recent_trees: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Serialize this block with each model's recent trees added to its margins."""
        margins = [
            BinnedForest(trees, self._binning).margins(self._bins.T, base_margins)
            for trees, base_margins in zip(recent_trees, self._margins, strict=True)
        ]
        unchanged = {"outcome": self.outcome, "fold": self.fold, "draw": self._draw}
        return _serialize_arrays(**unchanged, bins=self._bins, margins=margins)

    def forecasts(
        self, model: int, recent_trees: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins and the model's predicted probabilities for the given row indices."""
        bins = self._bins.take(rows, axis=1)
        forest = BinnedForest(recent_trees, self._binning)
        return bins, sigmoid(forest.margins(bins.T, self._margins[model][rows]))

    def histograms(self, model: int, request: SplitRequest, n_rows: int) -> np.ndarray:
        node_to_slot = np.full(len(request.tree), -1)
        node_to_slot[request.nodes] = np.arange(len(request.nodes))
        slots = node_to_slot[
            BinnedForest(request.tree, self._binning).leaves(self._bins.T)[0]
        ]
        # Multiply-shift hashing gives each tree its own row subsample.
        is_sampled = (self._draw * request.row_salt) >> 32 < request.subsample * 2**32
        rows = np.flatnonzero(
            (slots >= 0) & is_sampled & (self.fold != request.held_out)
        )

        bins, probs = self.forecasts(model, request.recent_trees, rows)
        outcome = self.outcome[rows]
        weight = np.where(outcome == 1, request.positive_weight, 1.0)
        derivatives = weight * np.array([probs - outcome, probs * (1 - probs)])
        quantized = _quantize_for_exact_sum(
            derivatives, n_rows * max(1.0, request.positive_weight)
        )

        sums = np.empty(request.shape)
        node_offsets = slots[rows] * N_BINS
        for column, feature in enumerate(request.features):
            flat_bins = node_offsets + bins[feature]
            for stat_idx, stat_values in enumerate((*quantized, None)):
                bin_sums = np.bincount(flat_bins, stat_values, len(sums) * N_BINS)
                sums[:, stat_idx, column] = bin_sums.reshape(-1, N_BINS)
        return sums

    def losses(
        self, model: int, trees: np.ndarray, held_out: int, n_rows: int
    ) -> np.ndarray:
        """Sum log loss, squared error and row count after each tree, for train and held-out rows."""
        forest = BinnedForest(trees, self._binning)
        margins = forest.staged_margins(self._bins.T, self._margins[model])
        log_loss = np.minimum(
            np.logaddexp(0, (1 - 2 * self.outcome) * margins), _MAX_LOG_LOSS
        )
        metrics = [
            log_loss,
            np.square(sigmoid(margins) - self.outcome),
            np.ones_like(margins),
        ]
        masks = np.column_stack([self.fold != held_out, self.fold == held_out])
        return (
            _quantize_for_exact_sum(np.stack(metrics, axis=1), n_rows * _MAX_LOG_LOSS)
            @ masks
        )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows checkpointed to shared storage. Models are indexed from 0."""

    table: CheckpointedTable
    binning: Binning
    n_rows: int

    def best_splits(
        self, requests: Mapping[int, SplitRequest]
    ) -> dict[int, np.ndarray]:
        """Find the best splits for all requests in one scan. Histograms stay on the executors."""
        n_rows = self.n_rows

        def compute_histograms(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
            for model, request in requests.items():
                yield from enumerate(
                    block.histograms(model, request, n_rows), start=model << 32
                )

        def find_best_split(key: int, histogram: np.ndarray) -> np.ndarray:
            model, node = divmod(key, 1 << 32)
            request = requests[model]
            return request.rules.best_split(node, histogram.reshape(request.shape[1:]))

        n_values = sum(math.prod(request.shape) for request in requests.values())
        splits = self._scan(compute_histograms, n_values, find_best_split)
        return {
            model: np.array(
                [splits[model << 32 | slot] for slot in range(len(request.nodes))]
            )
            for model, request in requests.items()
        }

    def add_trees(self, recent_trees: Sequence[np.ndarray]) -> None:
        """Add each model's recent trees to the checkpointed margins."""
        binning = self.binning

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield _Block(batch, index, binning).with_trees(recent_trees)

        self.table.replace(self.table.rows.mapInArrow(update_margins, _SCHEMA))

    def staged_losses(
        self, eval_specs: Mapping[int, tuple[np.ndarray, int]]
    ) -> dict[int, list[Losses]]:
        """Return the losses after each tree, given each model's (recent trees, held-out fold)."""
        n_rows = self.n_rows

        def sum_losses(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
            for model, (trees, fold) in eval_specs.items():
                yield model, block.losses(model, trees, fold, n_rows)

        def average(sums: np.ndarray) -> Losses:
            return Losses(
                *(sums[:2] / np.where(sums[2] > 0, sums[2], np.nan)).ravel().tolist()
            )

        n_trees = sum(
            np.count_nonzero(trees["node"] == 1) for trees, _ in eval_specs.values()
        )
        totals = self._scan(sum_losses, n_trees * 3 * 2)
        return {
            model: list(map(average, sums.reshape(-1, 3, 2)))
            for model, sums in totals.items()
        }

    def brier_scores(
        self, recent_trees: Sequence[np.ndarray], folds: Sequence[int]
    ) -> list[float]:
        """Return each model's unweighted Brier score on its fold, or NaN if the fold is empty."""
        n_rows = self.n_rows

        def sum_squared_errors(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
            for model, (trees, fold) in enumerate(
                zip(recent_trees, folds, strict=True)
            ):
                rows = np.flatnonzero(block.fold == fold)
                _, probs = block.forecasts(model, trees, rows)
                errors = probs - block.outcome[rows]
                yield model, np.array(
                    [_quantize_for_exact_sum(errors * errors, n_rows).sum(), len(rows)]
                )

        sums = self._scan(sum_squared_errors, 2 * len(folds))
        totals = (sums[model].tolist() for model in range(len(folds)))
        return [
            squared_error / count if count else math.nan
            for squared_error, count in totals
        ]

    def _scan(
        self,
        block_fn: Callable[[_Block], Iterator[tuple[int, np.ndarray]]],
        n_values: int,
        finish: FinalizeFn | None = None,
    ) -> dict[int, np.ndarray]:
        binning = self.binning

        def map_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for index in range(len(batch)):
                yield from block_fn(_Block(batch, index, binning))

        return sum_arrays(
            self.table.rows, map_blocks, n_values, self.table.tasks, finish
        )


def choose_scan_task_count(n_rows: int, n_models: int, cores: int) -> int:
    """Choose the number of tasks per scan, balancing parallelism against per-task overhead.

    Each task shuffles all its partial sums and reports to the driver, so the count grows with the
    square root of the workload, up to one per core unless ``MAX_ROWS_PER_SCAN_TASK`` requires more.
    """
    target_tasks = training_tasks(n_rows * n_models // _PACKED_ROWS_PER_ROW)
    return max(min(target_tasks, cores), math.ceil(n_rows / MAX_ROWS_PER_SCAN_TASK))


@contextmanager
def binned_rows(
    rows: DataFrame,
    features: Sequence[str],
    binning: Binning,
    starts: Sequence[Forest],
    key: str,
) -> Iterator[BinnedRows]:
    """Bin and checkpoint ``rows``, which need an ``outcome``, a ``fold`` and a unique ``key``.

    Each model's margins are initialized from its warm-start trees in ``starts``. These are applied
    to the raw feature values, so their thresholds may come from a different dataset.
    """
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("Training needs at least one row.")
    forests = share(rows.sparkSession, starts)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = to_matrix(batch["values"], len(features))
            margins = [forest.margins(values) for forest in forests.value]
            passthrough = {
                name: batch[name].to_numpy() for name in ("outcome", "fold", "draw")
            }
            yield _serialize_arrays(
                **passthrough, bins=binning.bins(values).T, margins=margins
            )

    columns = {
        "outcome": "int(outcome)",
        "fold": "int(fold)",
        "draw": f"xxhash64({key})",
    }
    input_df = project(rows, **columns, values=feature_array_sql(features))
    workload = n_rows * len(starts)
    partitioned_df = input_df.repartition(
        training_tasks(workload if workload > _SINGLE_TASK_WORK else 1), "draw"
    )
    blocks_df = partitioned_df.mapInArrow(bin_batches, _SCHEMA)
    n_tasks = choose_scan_task_count(
        n_rows, len(starts), rows.sparkSession.sparkContext.defaultParallelism
    )
    with CheckpointedTable(
        blocks_df, cache=True, max_tasks=n_tasks, options=_BLOCK_FILES
    ) as table:
        yield BinnedRows(table, binning, n_rows)
