"""Shape-to-shape distances for the nearest-neighbour join, vectorized over the pairs in an Arrow batch."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

COMBINATIONS_PER_BATCH = 16_384


class _Shapes(NamedTuple):
    """Flattened shapes: edge coordinates in rows x1, y1, x2, y2, edge offsets per part and part offsets per shape."""

    edges: np.ndarray
    edge_starts: np.ndarray
    piece_starts: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(cls, locations: pa.StructArray) -> "_Shapes":
        def get_offsets(lists: pa.ListArray) -> np.ndarray:
            return np.cumulative_sum(
                lists.value_lengths().to_numpy(), include_initial=True
            )

        shapes = locations.field("pieces")
        parts = shapes.flatten()
        rings = parts.flatten()
        x, y = (rings.flatten().field(axis).to_numpy() for axis in "xy")
        # Each vertex ends one edge. A ring's first vertex gets a zero-length edge, so a single point also has an edge.
        prev_index = np.arange(len(x)) - ~np.isin(np.arange(len(x)), get_offsets(rings))
        filled = locations.field("filled").to_numpy(zero_copy_only=False)
        return cls(
            np.stack([x[prev_index], y[prev_index], x, y]),
            get_offsets(rings)[get_offsets(parts)],
            get_offsets(shapes),
            filled,
        )


def _iter_combination_batches(
    a: np.ndarray, a_offsets: np.ndarray, b: np.ndarray, b_offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield the Cartesian product of the members of ``a[pair]`` and ``b[pair]`` in batches of bounded size.

    Each batch has three index arrays: the pair, the member of ``a`` and the member of ``b``.
    """
    a_start = a_offsets[a]
    b_start = b_offsets[b]
    b_count = b_offsets[b + 1] - b_offsets[b]
    pair_offsets = np.cumulative_sum(
        (a_offsets[a + 1] - a_start) * b_count, include_initial=True
    )
    for batch_start in range(0, pair_offsets[-1], COMBINATIONS_PER_BATCH):
        index = np.arange(
            batch_start, min(batch_start + COMBINATIONS_PER_BATCH, pair_offsets[-1])
        )
        pair = np.searchsorted(pair_offsets, index, side="right") - 1
        i, j = np.divmod(index - pair_offsets[pair], b_count[pair])
        yield pair, a_start[pair] + i, b_start[pair] + j


def _compare_edges(
    edge: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether ``edge`` crosses the line through ``other``, the squared distance from its end point to
    ``other``, and whether a ray cast east from that point crosses ``other``."""
    (x1, y1, x2, y2), (dx, dy) = edge - other[[0, 1, 0, 1]], other[2:] - other[:2]
    start_side = dx * y1 - dy * x1
    end_side = dx * y2 - dy * x2
    length_sq = dx * dx + dy * dy
    dot_product = x2 * dx + y2 * dy
    dist_sq = np.minimum(x2 * x2 + y2 * y2, (x2 - dx) ** 2 + (y2 - dy) ** 2)
    np.divide(
        end_side * end_side,
        length_sq,
        out=dist_sq,
        where=(dot_product > 0) & (dot_product < length_sq),
    )
    return (
        start_side * end_side < 0,
        dist_sq,
        ((y2 < 0) != (y2 < dy)) & ((end_side > 0) == (dy > 0)),
    )


def shape_ruler(
    left_places: pa.StructArray, right_places: pa.StructArray
) -> Callable[..., np.ndarray]:
    """Build a distance function for shapes given as connected parts (``pieces``) and a ``filled`` flag."""
    left = _Shapes.of(left_places)
    right = _Shapes.of(right_places)

    def compare_parts(
        a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the boundary distance and whether each part's first vertex is inside the other's boundary."""
        dist_sq, (a_crossings, b_crossings) = np.full(len(a), np.inf), np.zeros(
            (2, len(a)), dtype=np.int64
        )
        for pair, i, j in _iter_combination_batches(
            a, left.edge_starts, b, right.edge_starts
        ):
            a_edges = left.edges.take(i, axis=1)
            b_edges = right.edges.take(j, axis=1)
            (a_crosses, a_dist_sq, a_ray_hits), (b_crosses, b_dist_sq, b_ray_hits) = (
                _compare_edges(a_edges, b_edges),
                _compare_edges(b_edges, a_edges),
            )
            np.minimum.at(
                dist_sq,
                pair,
                np.where(a_crosses & b_crosses, 0, np.minimum(a_dist_sq, b_dist_sq)),
            )
            np.add.at(
                a_crossings, pair[a_ray_hits & (i == left.edge_starts[a[pair]])], 1
            )
            np.add.at(
                b_crossings, pair[b_ray_hits & (j == right.edge_starts[b[pair]])], 1
            )
        return np.sqrt(dist_sq), a_crossings % 2 == 1, b_crossings % 2 == 1

    def compute_shape_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        distance = np.full(len(a), np.inf)
        for pair, i, j in _iter_combination_batches(
            a, left.piece_starts, b, right.piece_starts
        ):
            boundary_distance, a_inside, b_inside = compare_parts(i, j)
            overlaps = (a_inside & right.filled[b[pair]]) | (
                b_inside & left.filled[a[pair]]
            )
            np.minimum.at(distance, pair, np.where(overlaps, 0, boundary_distance))
        return distance

    return compute_shape_distances
