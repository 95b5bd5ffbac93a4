import math
import random
from dataclasses import replace

import pytest

from signalmill.functions.geometry import SHAPE_TYPE
from signalmill.operators.spatial import (
    NEAREST_WITH_TIES,
    intersects_join,
    approx_nearest_join,
    nearest_join,
)
from tests.shapes import box, distance, line, point, polygon, random_shape, rectangle
from tests.support import collect_sorted_rows


def make_join_inputs(spark, left, right):
    return (
        spark.createDataFrame(list(enumerate(left)), f"a int, shape {SHAPE_TYPE}"),
        spark.createDataFrame(list(enumerate(right)), f"b int, shape {SHAPE_TYPE}"),
    )


@pytest.fixture(scope="module")
def scene():
    rng = random.Random(3)
    left = [random_shape(rng, 7) for _ in range(70)] + [point((150, -80))]
    right = [random_shape(rng, 5) for _ in range(45)]
    return (
        left,
        right,
        {
            (a, b): distance(s, t)
            for a, s in enumerate(left)
            for b, t in enumerate(right)
        },
    )


def test_intersects_join_includes_boundaries_and_excludes_holes(spark):
    county = polygon([rectangle(0, 0, 6, 6), rectangle(2, 2, 4, 4)])
    intersecting = [
        point((0, 3)),
        point((6, 6)),
        point((2, 3)),
        point((1, 1)),
        box(-1, 0.5, 7, 1),
        box(-9, -9, 9, 9),
        line([(-1, 1), (1, -1)]),
        point((3, 3), (5, 5)),
    ]
    disjoint = [
        point((3, 3)),
        box(2.5, 2.5, 3.5, 3.5),
        line([(-1, 0.5), (0.5, -1)]),
        line([(-1, -1), (7, -1), (7, 7), (-1, 7), (-1, -1)]),
        polygon([rectangle(-9, -9, 9, 9), rectangle(-1, -1, 7, 7)]),
        polygon(),
        None,
    ]
    assert collect_sorted_rows(
        intersects_join(*make_join_inputs(spark, intersecting + disjoint, [county]))
    ) == [(a, 0) for a in range(len(intersecting))]


@pytest.mark.parametrize("tile_degrees", [0.25, 0.7, 50])
def test_intersects_join_matches_brute_force(spark, scene, tile_degrees):
    left, right, distances = scene
    expected = sorted(pair for pair, dist in distances.items() if dist == 0)
    assert (
        collect_sorted_rows(
            intersects_join(*make_join_inputs(spark, left, right), tile_degrees)
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_task", [4, 100_000])
def test_nearest_join_matches_brute_force(spark, scene, rows_per_task):
    left, right, distances = scene
    min_distances = [
        min(distances[a, b] for b in range(len(right))) for a in range(len(left))
    ]
    expected = {
        (a, b): dist
        for (a, b), dist in distances.items()
        if dist <= min_distances[a] + 1e-9 < math.inf
    }
    config = replace(NEAREST_WITH_TIES, rows_per_task=rows_per_task)
    actual = collect_sorted_rows(
        nearest_join(*make_join_inputs(spark, left, right), search=config)
    )
    assert len(actual) == len(expected)
    assert {(a, b): dist for a, b, dist in actual} == pytest.approx(expected)


def test_approx_nearest_join_stays_within_error_bound(spark, scene):
    left, right, distances = scene
    actual = collect_sorted_rows(
        approx_nearest_join(
            *make_join_inputs(spark, left, right), stretch=1.5, margin=0.5
        )
    )
    assert [a for a, _, _ in actual] == [
        a for a, shape in enumerate(left) if shape and shape["pieces"]
    ]
    for a, b, dist in actual:
        assert dist == pytest.approx(distances[a, b])
        assert (
            dist
            <= 1.5 * min(distances[a, candidate] for candidate in range(len(right)))
            + 0.5
        )


def test_nearest_join_keeps_all_ties_when_duplicates_exceed_task_size(spark):
    cells = [box(0, 0, 1, 1)] * 300 + [box(x, 5, x + 1, 6) for x in range(100)]
    config = replace(NEAREST_WITH_TIES, rows_per_task=40)
    actual = collect_sorted_rows(
        nearest_join(*make_join_inputs(spark, [point((-3, -4))], cells), search=config)
    )
    assert actual == [(0, b, 5.0) for b in range(300)]


def test_nearest_join_handles_max_distance_and_empty_inputs(spark):
    plants = [point((0, 0)), point((10, 0))]
    assert collect_sorted_rows(
        nearest_join(
            *make_join_inputs(spark, plants, [box(1, 0, 2, 1)]), max_distance=2
        )
    ) == [(0, 0, 1.0)]
    assert collect_sorted_rows(nearest_join(*make_join_inputs(spark, plants, []))) == []
    assert collect_sorted_rows(nearest_join(*make_join_inputs(spark, [], plants))) == []
