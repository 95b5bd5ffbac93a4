"""Test shape builders and an exact-arithmetic reference geometry for verifying spatial joins."""

import math
import random
from fractions import Fraction
from itertools import pairwise


def _make_shape(kind: str, pieces) -> dict:
    return {
        "kind": kind,
        "pieces": [
            [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in piece]
            for piece in pieces
        ],
    }


def point(*positions) -> dict:
    return _make_shape("point", [[[position]] for position in positions])


def line(*paths) -> dict:
    return _make_shape("line", [[path] for path in paths])


def polygon(*pieces) -> dict:
    """Build a polygon. Each piece is a list of unclosed rings, exterior ring first."""
    return _make_shape(
        "polygon", [[[*ring, ring[0]] for ring in piece] for piece in pieces]
    )


def rectangle(x0, y0, x1, y1) -> list:
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def box(x0, y0, x1, y1) -> dict:
    return polygon([rectangle(x0, y0, x1, y1)])


def random_shape(rng: random.Random, extent: int) -> dict | None:
    """Generate a random shape on a quarter-degree grid, so touching shapes and distance ties are common."""

    def jitter(x, y, max_steps):
        return (
            x + rng.randint(-max_steps, max_steps) / 4,
            y + rng.randint(-max_steps, max_steps) / 4,
        )

    x, y = jitter(0, 0, 4 * extent)
    w = rng.randint(3, 12) / 4
    h = rng.randint(3, 12) / 4
    return rng.choice(
        [
            point((x, y)),
            point((x, y), jitter(x, y, 8)),
            line([jitter(x, y, 5) for _ in range(3)]),
            box(x, y, x + w, y + h),
            polygon(
                [[(x, y), (x + w, y + h), (x + w, y)]],
                [rectangle(x - 1, y - 1, x - 0.5, y - 0.5)],
            ),
            polygon(
                [
                    rectangle(x, y, x + w, y + h)[::-1],
                    rectangle(x + 0.25, y + 0.25, x + w - 0.25, y + h - 0.25),
                ]
            ),
            rng.choice([None, polygon(), box(x, y, x + 0.25, y + 0.25)]),
        ]
    )


def _get_edges_by_piece(shape: dict) -> list[list[tuple]]:
    pieces = [
        [[(Fraction(v["x"]), Fraction(v["y"])) for v in ring] for ring in piece]
        for piece in shape["pieces"]
    ]
    return [
        [edge for ring in piece for edge in pairwise([*ring, ring[-1]])]
        for piece in pieces
    ]


def _squared_distance_to_edge(p, edge) -> Fraction:
    (ax, ay), (bx, by) = edge
    length_sq = (bx - ax) ** 2 + (by - ay) ** 2
    t = (
        min(1, max(0, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length_sq))
        if length_sq
        else 0
    )
    return (p[0] - ax - t * (bx - ax)) ** 2 + (p[1] - ay - t * (by - ay)) ** 2


def _edges_intersect(edge_a, edge_b) -> bool:
    ((ax, ay), (bx, by)), ((cx, cy), (dx, dy)) = edge_a, edge_b
    determinant = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    if not determinant:
        return False
    s = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / determinant
    t = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / determinant
    return 0 <= s <= 1 and 0 <= t <= 1


def _is_inside(p, edges) -> bool:
    spanning_edges = [
        ((ax, ay), (bx, by))
        for (ax, ay), (bx, by) in edges
        if (ax > p[0]) != (bx > p[0])
    ]
    return (
        sum(
            ay + (p[0] - ax) * (by - ay) / (bx - ax) > p[1]
            for (ax, ay), (bx, by) in spanning_edges
        )
        % 2
        == 1
    )


def distance(a: dict | None, b: dict | None) -> float:
    """Return the minimum distance between two shapes, or infinity if either is null or empty."""
    if not (a and b and a["pieces"] and b["pieces"]):
        return math.inf
    min_dist_sq = math.inf
    for shape, other in ((a, b), (b, a)):
        edges = [edge for boundary in _get_edges_by_piece(shape) for edge in boundary]
        for boundary in _get_edges_by_piece(other):
            if other["kind"] == "polygon" and any(
                _is_inside(edge[0], boundary) for edge in edges
            ):
                return 0.0
            min_dist_sq = min(
                min_dist_sq,
                *(
                    0 if _edges_intersect(e, f) else _squared_distance_to_edge(e[0], f)
                    for e in edges
                    for f in boundary
                )
            )
    return math.sqrt(min_dist_sq)
