"""Spatial joins in planar degrees.

Both sides of a join have a ``shape`` column. Their other columns identify a row, must not share names, and
make up the result. Null and empty shapes match nothing.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, flatten, struct

from signalmill.functions import geometry
from signalmill.operators.proximity import SearchConfig, nearest_candidates
from signalmill.operators.ranking import first_per_key
from signalmill.operators.shape_distance import shape_ruler

TILE_DEGREES = 0.5
MAX_DEGREES = 180
# Distances within this tolerance of the minimum count as ties.
NEAREST_WITH_TIES = SearchConfig(dimensions=2, ruler=shape_ruler, slack=1e-9)


def _attribute_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "shape"]


def _explode_shape_parts(df: DataFrame, prefix: str) -> DataFrame:
    """Return one row per connected part, with its edges, bounding box and first vertex in prefixed columns."""
    return (
        df.selectExpr("*", f"explode({geometry.connected_parts('shape')}) AS _rings")
        .withColumn("_points", flatten("_rings"))
        .filter("size(_points) > 0")
        .selectExpr(
            *_attribute_columns(df),
            f"shape.kind = 'polygon' AS {prefix}_filled",
            f"{geometry.edges('_rings')} AS {prefix}_edges",
            f"{geometry.bounds('_points')} AS {prefix}_box",
            f"_points[0] AS {prefix}_start",
        )
    )


def intersects_join(
    left: DataFrame, right: DataFrame, tile_degrees: float = TILE_DEGREES
) -> DataFrame:
    """Return the distinct row pairs whose shapes intersect, including boundaries but not the interiors of holes.

    Parts are equi-joined on grid tiles. Each tile keeps only the edges that cross it or lie due east of it,
    so an intersection test reads few edges even for a ring with thousands. Spark broadcasts the tiles of a small
    side, and otherwise splits hot tiles with its usual skew join handling.
    """

    def to_tile_index(degrees: str) -> str:
        return f"floor(least(greatest({degrees}, -{MAX_DEGREES}), {MAX_DEGREES}) / {tile_degrees}D)"

    def explode_tile_range(axis: str, bbox: str):
        return expr(
            f"explode(sequence({to_tile_index(f'{bbox}.{axis}min')}, {to_tile_index(f'{bbox}.{axis}max')}))"
        )

    in_tile_row = f"{to_tile_index('least(e.y1, e.y2)')} <= _tile_y AND {to_tile_index('greatest(e.y1, e.y2)')} >= _tile_y"
    in_or_east_of_tile = f"{to_tile_index('greatest(e.x1, e.x2)')} >= _tile_x"

    def explode_to_tiles(df: DataFrame, prefix: str) -> DataFrame:
        return (
            _explode_shape_parts(df, prefix)
            .withColumn("_tile_y", explode_tile_range("y", f"{prefix}_box"))
            .withColumn(
                f"{prefix}_edges", expr(f"filter({prefix}_edges, e -> {in_tile_row})")
            )
            .withColumn("_tile_x", explode_tile_range("x", f"{prefix}_box"))
            .withColumn(
                f"{prefix}_edges",
                expr(f"filter({prefix}_edges, e -> {in_or_east_of_tile})"),
            )
        )

    def is_first_vertex_inside(inner: str, outer: str) -> str:
        return f"""({outer}_filled AND {to_tile_index(f"{inner}_start.x")} = _tile_x AND {to_tile_index(f"{inner}_start.y")} = _tile_y
            AND {geometry.contains_point(f"{outer}_edges", f"{inner}_start")})"""

    # Connected parts intersect if their boundaries do, or if one contains the other's first vertex.
    bboxes_overlap = """_l_box.xmin <= _r_box.xmax AND _r_box.xmin <= _l_box.xmax
        AND _l_box.ymin <= _r_box.ymax AND _r_box.ymin <= _l_box.ymax"""
    boundaries_intersect = f"""exists(_r_edges, b ->
        least(b.y1, b.y2) <= _l_box.ymax AND greatest(b.y1, b.y2) >= _l_box.ymin
        AND least(b.x1, b.x2) <= _l_box.xmax AND greatest(b.x1, b.x2) >= _l_box.xmin
        AND exists(_l_edges, a -> {geometry.edges_intersect("a", "b")}))"""
    return (
        explode_to_tiles(left, "_l")
        .join(explode_to_tiles(right, "_r"), ["_tile_x", "_tile_y"])
        .filter(
            f"{bboxes_overlap} AND ({is_first_vertex_inside('_l', '_r')} OR {is_first_vertex_inside('_r', '_l')} OR {boundaries_intersect})"
        )
        .select(*_attribute_columns(left), *_attribute_columns(right))
        .distinct()
    )


def _with_search_location(df: DataFrame, payload_col: str) -> DataFrame:
    points = expr(geometry.vertices("shape")).alias("points")
    with_points = df.select(
        struct(*_attribute_columns(df)).alias(payload_col), "shape", points
    )
    return with_points.filter("size(points) > 0").selectExpr(
        payload_col,
        f"""named_struct(
            'scope', '', 'point', array(points[0].x, points[0].y),
            'lo', array(array_min(points.x), array_min(points.y)),
            'hi', array(array_max(points.x), array_max(points.y)),
            'pieces', {geometry.connected_parts("shape")}, 'filled', shape.kind <=> 'polygon') AS place""",
    )


def _candidate_distances(
    left: DataFrame, right: DataFrame, search: SearchConfig
) -> DataFrame:
    pairs = nearest_candidates(
        _with_search_location(left, "query"),
        _with_search_location(right, "item"),
        search,
    )
    return pairs.select("query.*", "item.*", "distance")


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: float | None = None,
    search: SearchConfig = NEAREST_WITH_TIES,
) -> DataFrame:
    """Join each left row to its nearest right rows, including ties, and add the ``distance`` between their shapes."""
    min_distance = F.min("distance").over(Window.partitionBy(*_attribute_columns(left)))
    pairs = _candidate_distances(left, right, search).withColumn("_least", min_distance)
    nearest = pairs.filter(col("distance") <= col("_least") + search.slack).drop(
        "_least"
    )
    return (
        nearest
        if max_distance is None
        else nearest.filter(col("distance") <= max_distance)
    )


def approx_nearest_join(
    left: DataFrame, right: DataFrame, stretch: float, margin: float
) -> DataFrame:
    """Join each left row to one right row within ``stretch`` times the nearest distance, plus ``margin``.

    Compares far fewer shapes than ``nearest_join``; ``distance`` is still exact for the returned pair.
    """
    search = replace(NEAREST_WITH_TIES, slack=0.0, stretch=stretch, margin=margin)
    pairs = _candidate_distances(left, right, search)
    return first_per_key(
        pairs, _attribute_columns(left), ["distance", *_attribute_columns(right)]
    )
