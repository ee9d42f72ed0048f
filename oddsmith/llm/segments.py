"""Co-locate all occurrences of a text window without shuffling each window individually.

Every window has one *anchor*, a short substring determined only by the window's content, so equal
windows have equal anchors. A *segment* is the text of consecutive windows with the same anchor.
Segments are partitioned by anchor, and windows are compared within each partition.

Sets of windows are encoded as *edges*: the starts and ends of their runs. Set membership toggles
at each edge, so a subset can be subtracted from a set by appending its edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.batches import build_list_array
from oddsmith.llm.scratch import ScratchDir
from oddsmith.operators.frames import with_columns, project, summarise, top_per_group

# ``lead`` is the anchor's offset in the body; ``start`` is the body's offset in the document.
SEGMENT_SCHEMA = "anchor bigint, lead bigint, body binary, doc_id bigint, start bigint"
EDGE_SCHEMA = "doc_id bigint, start bigint, end bigint"
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
MAX_SEGMENTS_PER_ANCHOR = 2**15

# Roughly the number of windows per segment.
_GROUPS_PER_SPLIT = 32


def partition_segments(
    segments: DataFrame,
    windows_expr: str,
    scratch: ScratchDir,
    max_copies: int,
    max_per_anchor: int,
) -> DataFrame:
    """Return the segments that need comparing, repartitioned and sorted by anchor.

    If a segment has more than ``max_copies`` copies, only the two earliest are kept. The rest are
    redundant and would overload a task. An anchor that still has more than ``max_per_anchor``
    segments, as happens at the boundary of a very common passage, is salted: the SQL expression
    ``windows_expr`` splits each of its bodies into individual windows, which are hashed into a
    number of buckets proportional to the anchor's segment count.
    """

    def drop_excess_copies(df: DataFrame) -> DataFrame:
        key_columns = ["anchor", "lead", "body"]
        order_by = "doc_id, start"
        earliest = top_per_group(df, key_columns, order_by, max_copies + 1, "copy")
        counted = with_columns(
            earliest, copies=f"max(copy) OVER (PARTITION BY {', '.join(key_columns)})"
        )
        return counted.filter(f"copy <= 2 OR copies <= {max_copies}").drop(
            "copy", "copies"
        )

    candidates = scratch.table(drop_excess_copies(segments))
    anchor_counts = summarise(candidates, ["anchor"], segments="count(*)")
    skewed_anchors = scratch.table(
        anchor_counts.filter(f"segments > {int(max_per_anchor)}")
    )
    if not skewed_anchors.isEmpty():
        n_buckets_expr = f"{_GROUPS_PER_SPLIT} * segments DIV {int(max_per_anchor)}"
        salted_windows = project(
            candidates.join(skewed_anchors, "anchor").selectExpr(
                "*", f"posexplode({windows_expr}) AS (step, piece)"
            ),
            anchor=f"xxhash64(anchor, pmod(xxhash64(piece), {n_buckets_expr}))",
            lead="greatest(lead - step, 0)",
            body="piece",
            doc_id="doc_id",
            start="start + step",
        )
        candidates = candidates.join(skewed_anchors, "anchor", "left_anti").unionByName(
            drop_excess_copies(salted_windows)
        )
    return candidates.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )


def collect_edges_per_document(edges: DataFrame) -> DataFrame:
    """Collect ``edges`` into one array per ``doc_id``, bounded in size by the document length."""
    return summarise(
        edges, ["doc_id"], edges="flatten(collect_list(array(start, end)))"
    )


def compute_covered_spans(edges: np.ndarray, width: int) -> np.ndarray:
    """Return the maximal spans covered by a set of windows of ``width``, as (start, end) rows."""
    window_runs = np.sort(edges).reshape(-1, 2)
    spans = window_runs[window_runs[:, 0] < window_runs[:, 1]] + (0, width - 1)
    is_boundary = np.ones(spans.shape, bool)
    is_boundary[1:, 0] = is_boundary[:-1, 1] = spans[1:, 0] > spans[:-1, 1]
    return spans[is_boundary].reshape(-1, 2)


def gaps(spans: np.ndarray) -> list[slice]:
    """Return slices for the regions before, between and after the spans."""
    bounds = [0, *spans.ravel().tolist(), None]
    return list(map(slice, bounds[::2], bounds[1::2]))


def to_span_array(spans: list[np.ndarray]) -> pa.ListArray:
    """Convert per-document spans to an Arrow array matching ``SPANS_SCHEMA``."""
    flat_spans = pa.StructArray.from_arrays(
        np.concatenate(spans).T.copy(), ["start", "end"]
    )
    return build_list_array(flat_spans, np.array(list(map(len, spans))))
