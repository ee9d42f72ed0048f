"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.llm.scratch import ScratchDir
from oddsmith.operators.frames import project, summarise


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable via (``one``, ``other``) edges.

    Root nodes are omitted from the result. In each iteration, every node takes its smallest
    neighbour as its parent, shortcuts to its grandparent, and rewires its other edges to the
    parents (Liu and Tarjan, 2019). The number of iterations is logarithmic in the component size.
    Adjacency lists are never collected: minima are partially aggregated before the shuffle, and
    adaptive query execution splits the skewed joins on high-degree nodes.
    """
    edges = _downward(edges)
    while True:
        parents = scratch.table(summarise(edges, ["high"], parent="min(low)"))
        low_parents = project(parents, low="high", low_parent="parent")
        joined = edges.join(parents, "high").join(low_parents, "low", "left")
        rewired = project(
            joined, "high", one="parent", other="coalesce(low_parent, low)"
        )
        rewired = scratch.table(rewired.distinct())
        if rewired.filter("one != other").isEmpty():
            return project(parents, node="high", root="parent")
        edges = project(rewired, "high", low="least(one, other)").union(
            _downward(rewired)
        )


def _downward(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("one != other")
    return project(non_loop_edges, high="greatest(one, other)", low="least(one, other)")
