"""Median-split k-d trees over NumPy arrays, used by the proximity join for spatial partitioning and pruning.

Construction and search are vectorized across all trees in a forest, one level at a time, so many small trees
cost no more than one large tree.
"""

from typing import NamedTuple

import numpy as np


class Places(NamedTuple):
    """Each row's representative point, bounding box and tie-breaker for ordering identical points."""

    point: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    tie: np.ndarray

    def take(self, rows: np.ndarray) -> "Places":
        return Places(*(column[rows] for column in self))


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def box_distance(
    lo_a: np.ndarray, hi_a: np.ndarray, lo_b: np.ndarray, hi_b: np.ndarray
) -> np.ndarray:
    """Return the minimum Euclidean distance between corresponding bounding boxes."""
    return lengths(np.maximum(np.maximum(lo_a - hi_b, lo_b - hi_a), 0))


def _split_near_median(
    values: np.ndarray, offsets: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return the split position in each sorted run of ``values``. Ties stay together unless the whole run is equal."""
    median = np.repeat(values[offsets + size // 2], size)
    n_below = np.add.reduceat(values < median, offsets)
    n_above = np.add.reduceat(values > median, offsets)
    return np.select(
        [n_below + n_above == 0, n_below >= n_above],
        [size // 2, n_below],
        size - n_above,
    )


class KdForest:
    """One k-d tree per value in ``tree_ids`` (0, 1, ...), rooted at the node with that index.

    Nodes are split along their widest axis until they hold at most ``leaf_size`` rows. ``child`` is the index of the
    first of a node's two consecutive children, or -1 for a leaf. A node's rows are ``order[start:start + size]``.
    """

    def __init__(self, places: Places, tree_ids: np.ndarray, leaf_size: int):
        self.order = np.argsort(tree_ids, kind="stable")
        self.size = np.bincount(tree_ids)
        self.start = np.cumsum(self.size) - self.size
        self.levels: list[np.ndarray] = []
        splits, level_start = [], 0
        while len(
            nodes := level_start + np.flatnonzero(self.size[level_start:] > leaf_size)
        ):
            level_start = len(self.size)
            self.levels.append(nodes)
            splits.append(
                (
                    level_start + 2 * np.arange(len(nodes)),
                    *self._add_children(nodes, places),
                )
            )

        self.n_nodes = len(self.size)
        self.child, self.axis = np.full((2, self.n_nodes), -1)
        self.cut, self.cut_tie = np.zeros((2, self.n_nodes))
        for nodes, split in zip(self.levels, splits):
            (
                self.child[nodes],
                self.axis[nodes],
                self.cut[nodes],
                self.cut_tie[nodes],
            ) = split
        self.lo = np.full((self.n_nodes, places.point.shape[1]), np.inf)
        self.hi = -self.lo

    def _add_children(
        self, nodes: np.ndarray, places: Places
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ``nodes`` and return each one's axis and the value and tie-breaker at which its right child starts."""
        node_idx, rows = self.members(nodes)
        start, size = self.start[nodes], self.size[nodes]
        offsets = np.cumsum(size) - size
        points = places.point[rows]
        axis = (
            np.maximum.reduceat(points, offsets) - np.minimum.reduceat(points, offsets)
        ).argmax(axis=1)
        rows = rows[
            np.lexsort((places.tie[rows], places.point[rows, axis[node_idx]], node_idx))
        ]
        self.order[np.arange(len(rows)) + (start - offsets)[node_idx]] = rows

        values = places.point[rows, axis[node_idx]]
        left_size = _split_near_median(values, offsets, size)
        self.start = np.append(self.start, np.column_stack([start, start + left_size]))
        self.size = np.append(self.size, np.column_stack([left_size, size - left_size]))
        pivot = offsets + left_size
        return (
            axis,
            values[pivot],
            np.where(
                values[pivot - 1] == values[pivot], places.tie[rows[pivot]], -np.inf
            ),
        )

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``nodes`` and the row index for every row under those nodes."""
        size = self.size[nodes]
        node_idx = np.repeat(np.arange(len(nodes)), size)
        return (
            node_idx,
            self.order[
                np.arange(len(node_idx))
                + (self.start[nodes] - np.cumsum(size) + size)[node_idx]
            ],
        )

    def leaf_of(self, places: Places, roots: np.ndarray) -> np.ndarray:
        node = roots.astype(np.int64)
        while len(rows := np.flatnonzero(self.child[node] >= 0)):
            parent = node[rows]
            value = places.point[rows, self.axis[parent]]
            goes_right = np.where(
                value == self.cut[parent],
                places.tie[rows] >= self.cut_tie[parent],
                value > self.cut[parent],
            )
            node[rows] = self.child[parent] + goes_right
        return node

    def enclose(self, leaves: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> None:
        """Expand the bounding boxes of ``leaves`` and their ancestors to contain the given boxes."""
        np.minimum.at(self.lo, leaves, lo)
        np.maximum.at(self.hi, leaves, hi)
        for nodes in reversed(self.levels):
            child = self.child[nodes]
            self.lo[nodes] = np.minimum(self.lo[child], self.lo[child + 1])
            self.hi[nodes] = np.maximum(self.hi[child], self.hi[child + 1])

    def leaves_within(
        self,
        places: Places,
        roots: np.ndarray,
        radius: np.ndarray,
        k: int,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) pairs whose leaf may hold one of the row's ``k`` nearest, or a tie within ``tolerance``.

        The search ``radius`` shrinks during descent, because a node with at least ``k`` rows guarantees ``k``
        neighbours within the distance to its farthest corner.
        """
        radius = radius.copy()
        rows = np.arange(len(roots))
        nodes = roots.astype(np.int64)
        pairs = [(rows[:0], nodes[:0])]
        while len(rows):
            lo = self.lo[nodes]
            hi = self.hi[nodes]
            point = places.point[rows]
            max_distance = lengths(np.maximum(point - lo, hi - point))
            np.minimum.at(
                radius,
                rows,
                np.where(self.size[nodes] >= k, max_distance + tolerance, np.inf),
            )
            in_range = (
                box_distance(places.lo[rows], places.hi[rows], lo, hi) <= radius[rows]
            )
            is_leaf = self.child[nodes] < 0
            pairs.append((rows[in_range & is_leaf], nodes[in_range & is_leaf]))
            rows = np.repeat(rows[in_range & ~is_leaf], 2)
            nodes = (self.child[nodes[in_range & ~is_leaf], None] + [0, 1]).ravel()
        return tuple(np.concatenate(arrays) for arrays in zip(*pairs))
