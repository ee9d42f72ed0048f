"""Sparse matrices as k^2-trees with k = 2 (Brisaboa, Ladra and Navarro, 2009), and row overlaps.

A strip of ``TILE_SIDE`` rows is split into square tiles, and each tile recursively into quadrants
down to single cells. The tree is stored in level order, with one bit per tile and four bits per
non-empty internal node. The rank of a set bit is its node's index on the next level. Values are
stored in leaf order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from oddsmith.llm.arrays import starts_run

TREE_HEIGHT = 5
TILE_SIDE = 2**TREE_HEIGHT
TILES_PER_STRIP = 256
STRIP_WIDTH = TILES_PER_STRIP * TILE_SIDE

# Maximum number of node pairs expanded per step when traversing two trees together.
_PAIR_BATCH_SIZE = 2**15


class QuadTree(NamedTuple):
    """The non-empty cells of a ``TILE_SIDE`` by ``STRIP_WIDTH`` matrix strip."""

    bits: bytes
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> QuadTree:
        """Build a tree from cells in coordinate (COO) format. Coordinates must be unique."""
        paths = columns.astype(np.int64) >> TREE_HEIGHT
        for bit in reversed(range(TREE_HEIGHT)):
            paths = paths << 2 | (rows >> bit & 1) << 1 | columns >> bit & 1
        order = np.argsort(paths)
        paths, levels = paths[order], []
        for _ in range(TREE_HEIGHT):
            is_first_child = starts_run(paths >> 2)
            level = np.zeros(4 * is_first_child.sum(), bool)
            level[4 * (np.cumsum(is_first_child) - 1) + (paths & 3)] = True
            paths = paths[is_first_child] >> 2
            levels = [level, *levels]
        tile_mask = np.bincount(paths, minlength=TILES_PER_STRIP) > 0
        return cls(
            np.packbits(np.concatenate([tile_mask, *levels])).tobytes(), values[order]
        )

    def levels(self) -> list[np.ndarray]:
        """Decode the bitmap into one array of node indices per level.

        The first array is indexed by tile, and the rest by (parent node, row half, column half).
        Empty tiles and quadrants are -1.
        """
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8))
        size = TILES_PER_STRIP
        node_ids = []
        for _ in range(TREE_HEIGHT + 1):
            level, bits = bits[:size], bits[size:]
            node_ids.append(np.where(level, np.cumsum(level, dtype=np.int32) - 1, -1))
            size = 4 * np.count_nonzero(level)
        return [node_ids[0], *(level.reshape(-1, 2, 2) for level in node_ids[1:])]

    def leaf_rows(self) -> np.ndarray:
        """Return the row index of each value."""
        tiles, *levels = self.levels()
        rows = np.zeros(np.count_nonzero(tiles >= 0), np.int64)
        for level in levels:
            parents, row_halves, _ = np.nonzero(level >= 0)
            rows = 2 * rows[parents] + row_halves
        return rows


EMPTY_TREE = QuadTree(bytes(TILES_PER_STRIP // 8), np.zeros(0, np.int64))


def join_leaves(
    left: QuadTree, right: QuadTree
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join the leaves of two trees on column, yielding batches of (left, right) leaf indices.

    Both trees are traversed together, and a pair of quadrants is pruned as soon as either is empty.
    A self-join yields only the pairs whose left row index is at most the right row index.
    """
    (left_tiles, *left_levels), (right_tiles, *right_levels) = (
        left.levels(),
        right.levels(),
    )
    pair_mask = (left_tiles >= 0) & (right_tiles >= 0)
    stack = [(0, left_tiles[pair_mask], right_tiles[pair_mask])]
    while stack:
        depth, left_nodes, right_nodes = stack.pop()
        if depth == TREE_HEIGHT:
            yield left_nodes, right_nodes
            continue
        if len(left_nodes) > _PAIR_BATCH_SIZE:
            stack.append(
                (depth, left_nodes[_PAIR_BATCH_SIZE:], right_nodes[_PAIR_BATCH_SIZE:])
            )
        left_nodes, right_nodes = np.broadcast_arrays(
            left_levels[depth][left_nodes[:_PAIR_BATCH_SIZE], :, None],
            right_levels[depth][right_nodes[:_PAIR_BATCH_SIZE], None],
        )
        # For nodes covering the same columns, node index order matches row order.
        pair_mask = (left_nodes >= 0) & (
            right_nodes >= (left_nodes if left is right else 0)
        )
        stack.append((depth + 1, left_nodes[pair_mask], right_nodes[pair_mask]))


def compute_overlaps(
    left: QuadTree, right: QuadTree, left_floors: np.ndarray, right_floors: np.ndarray
) -> np.ndarray:
    """Compute sum(min(left cell, right cell) - left floor) for each pair of rows from two strips.

    A row's floor is the fill value of its empty cells and a lower bound on its stored values. The
    result is valid only for pairs whose left floor is at most the right floor and, in a self-join,
    whose left row precedes the right row. Where the left row is empty the minimum is then its
    floor, so those quadrants contribute zero regardless of the right row.

    Left leaves are first compared with the right row's floor using prefix sums over sorted values,
    as if the right row were empty. A correction is then applied where both rows have a leaf.
    """
    left_rows = left.leaf_rows()
    right_rows = right.leaf_rows()
    overlaps = np.zeros((len(left_floors), len(right_floors)), np.int64)
    for row, floor in enumerate(left_floors):
        values = np.sort(left.values[left_rows == row])
        n_below = np.searchsorted(values, right_floors)
        sum_below = np.cumulative_sum(values, include_initial=True)[n_below]
        overlaps[row] = (
            sum_below + (len(values) - n_below) * right_floors - len(values) * floor
        )
    for left_leaves, right_leaves in join_leaves(left, right):
        value = left.values[left_leaves]
        right_row = right_rows[right_leaves]
        correction = np.minimum(value, right.values[right_leaves]) - np.minimum(
            value, right_floors[right_row]
        )
        np.add.at(
            overlaps.reshape(-1),
            left_rows[left_leaves] * len(right_floors) + right_row,
            correction,
        )
    return overlaps
