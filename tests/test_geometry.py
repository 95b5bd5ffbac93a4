import pytest

from signalmill.functions import geometry
from tests.shapes import box, line, point, polygon, rectangle


def evaluate(spark, expression, shapes):
    df = spark.createDataFrame(
        list(enumerate(shapes)), f"id int, shape {geometry.SHAPE_TYPE}"
    )
    return [value for _, value in sorted(df.selectExpr("id", expression).collect())]


def test_centroids(spark):
    l_shape = [(0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2)]
    cases = [
        (polygon([l_shape]), (5 / 6, 5 / 6)),
        (polygon([l_shape[3::-1] + l_shape[:3:-1]]), (5 / 6, 5 / 6)),
        (polygon([rectangle(0, 0, 4, 4), rectangle(2, 1, 3, 3)]), (27 / 14, 2)),
        (polygon([rectangle(0, 0, 1, 1)], [rectangle(2, 0, 5, 1)[::-1]]), (2.75, 0.5)),
        (polygon([[(0, 0), (1, 0), (4, 0)]]), (2, 0)),
        (line([(0, 0), (3, 0), (3, 1)]), (1.875, 0.125)),
        (line([(2, 2), (2, 2)]), (2, 2)),
        (point((0, 0), (1, 4)), (0.5, 2)),
        (box(-100, 40, -100 + 1e-7, 40 + 1e-7), (-100 + 5e-8, 40 + 5e-8)),
    ]
    centroids = evaluate(
        spark,
        geometry.centroid("shape"),
        [shape for shape, _ in cases] + [None, polygon()],
    )
    assert centroids[-2:] == [None, None]
    for centroid, (_, expected) in zip(centroids, cases):
        assert tuple(centroid) == pytest.approx(expected, abs=1e-12)


def test_well_known_text(spark):
    cases = {
        "POINT (1.0 -2.5)": point((1, -2.5)),
        "MULTIPOINT ((0.0 0.0), (0.30000000000000004 1.0E-7))": point(
            (0, 0), (0.1 + 0.2, 1e-7)
        ),
        "LINESTRING (0.0 0.0, 1.0 1.0)": line([(0, 0), (1, 1)]),
        "MULTILINESTRING ((0.0 0.0, 1.0 1.0), (2.0 2.0, 3.0 2.0))": line(
            [(0, 0), (1, 1)], [(2, 2), (3, 2)]
        ),
        "POLYGON ((0.0 0.0, 9.0 0.0, 0.0 9.0, 0.0 0.0), (1.0 1.0, 2.0 1.0, 1.0 2.0, 1.0 1.0))": polygon(
            [[(0, 0), (9, 0), (0, 9)], [(1, 1), (2, 1), (1, 2)]]
        ),
        "MULTIPOLYGON (((0.0 0.0, 1.0 0.0, 0.0 1.0, 0.0 0.0)), ((5.0 5.0, 6.0 5.0, 5.0 6.0, 5.0 5.0)))": polygon(
            [[(0, 0), (1, 0), (0, 1)]], [[(5, 5), (6, 5), (5, 6)]]
        ),
    }
    assert evaluate(spark, geometry.wkt("shape"), [*cases.values(), None, line()]) == [
        *cases,
        None,
        None,
    ]


def test_polygon_from_positions_closes_ring_and_drops_invalid_positions(spark):
    ring_sql = "array(array(0D, 0D), array(1D, 0D), array(7D), array(1D, 1D, 99D), array(0D, 1D))"
    [(shape,)] = spark.sql(
        f"SELECT {geometry.polygon_from_positions(ring_sql)}"
    ).collect()
    assert shape.asDict(recursive=True) == box(0, 0, 1, 1)
