"""DuckDB queries for the map feature jobs. Spatial operations use brute-force pairwise edge comparisons."""

FEATURES = """
features AS (SELECT DISTINCT ON (element_type, osmid) *, {'t': element_type, 'n': osmid} AS id FROM map_features),
plants AS (
    SELECT *, tags['name'] AS name, tags['operator'] AS operator, tags['plant:source'] AS plant_source
    FROM features WHERE tags['power'] = 'plant')"""


def edges_sql(relation: str) -> str:
    """Build SQL for the edges of a relation with ``id`` and ``shape``. A ring's last vertex yields a zero-length edge."""
    return f"""
    SELECT id, kind, piece_no, ring_no, vertex_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS a, generate_subscripts(ring, 1) AS vertex_no,
                 unnest(if(kind = 'point', ring, ring[2:] || ring[-1:])) AS b
          FROM (SELECT id, kind, piece_no, unnest(piece) AS ring, generate_subscripts(piece, 1) AS ring_no
                FROM (SELECT id, shape.kind AS kind, unnest(shape.pieces) AS piece,
                             generate_subscripts(shape.pieces, 1) AS piece_no
                      FROM {relation})))"""


def _bounding_boxes_sql(edges: str) -> str:
    return f"(SELECT id, min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax FROM {edges} GROUP BY id)"


def _orientation_sql(edge: str, x: str, y: str) -> str:
    return f"sign(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def intersects_sql(left_edges: str, right_edges: str) -> str:
    """Build SQL for the distinct ``(left_id, right_id)`` pairs of intersecting geometries.

    Two geometries intersect if their edges touch or cross, or if one has a vertex inside the other.
    """
    edge_pairs = f"close JOIN {left_edges} l ON l.id = left_id JOIN {right_edges} r ON r.id = right_id"

    def point_in_polygon_sql(v: str, e: str) -> str:
        return f"""
        SELECT left_id, right_id FROM {edge_pairs}
        WHERE {e}.kind = 'polygon' AND ({e}.y1 > {v}.y1) != ({e}.y2 > {v}.y1)
          AND {v}.x1 < {e}.x1 + ({v}.y1 - {e}.y1) * ({e}.x2 - {e}.x1) / ({e}.y2 - {e}.y1)
        GROUP BY left_id, right_id, {v}.piece_no, {v}.ring_no, {v}.vertex_no, {e}.piece_no HAVING count(*) % 2 = 1"""

    return f"""
    WITH close AS MATERIALIZED (
        SELECT a.id AS left_id, b.id AS right_id FROM {_bounding_boxes_sql(left_edges)} a JOIN {_bounding_boxes_sql(right_edges)} b
        ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax)
    SELECT left_id, right_id FROM {edge_pairs}
    WHERE greatest(least(l.x1, l.x2), least(r.x1, r.x2)) <= least(greatest(l.x1, l.x2), greatest(r.x1, r.x2))
      AND greatest(least(l.y1, l.y2), least(r.y1, r.y2)) <= least(greatest(l.y1, l.y2), greatest(r.y1, r.y2))
      AND {_orientation_sql("l", "r.x1", "r.y1")} * {_orientation_sql("l", "r.x2", "r.y2")} <= 0
      AND {_orientation_sql("r", "l.x1", "l.y1")} * {_orientation_sql("r", "l.x2", "l.y2")} <= 0
    UNION {point_in_polygon_sql("l", "r")}
    UNION {point_in_polygon_sql("r", "l")}"""


def distances_sql(left_edges: str, right_edges: str) -> str:
    """Build SQL for the ``(left_id, right_id, distance)`` of nearest-neighbor candidate pairs.

    A pair is pruned if its bounding box distance exceeds an upper bound on the left geometry's nearest distance.
    """

    def vertex_edge_distance_sql(v: str, e: str) -> str:
        dx = f"({e}.x2 - {e}.x1)"
        dy = f"({e}.y2 - {e}.y1)"
        projection = f"(({v}.x1 - {e}.x1) * {dx} + ({v}.y1 - {e}.y1) * {dy}) / nullif({dx} ^ 2 + {dy} ^ 2, 0)"
        clamped = f"least(1, greatest(0, coalesce({projection}, 0)))"
        return f"sqrt(({v}.x1 - {e}.x1 - {clamped} * {dx}) ^ 2 + ({v}.y1 - {e}.y1 - {clamped} * {dy}) ^ 2)"

    return f"""
    WITH close AS MATERIALIZED (
        SELECT a.id AS left_id, b.id AS right_id FROM {_bounding_boxes_sql(left_edges)} a, {_bounding_boxes_sql(right_edges)} b
        QUALIFY sqrt(greatest(a.xmin - b.xmax, b.xmin - a.xmax, 0) ^ 2
                     + greatest(a.ymin - b.ymax, b.ymin - a.ymax, 0) ^ 2)
            <= 1e-6 + min(sqrt(greatest(a.xmax - b.xmin, b.xmax - a.xmin) ^ 2
                               + greatest(a.ymax - b.ymin, b.ymax - a.ymin) ^ 2)) OVER (PARTITION BY a.id))
    SELECT left_id, right_id, min(distance) AS distance
    FROM (SELECT left_id, right_id, least({vertex_edge_distance_sql("l", "r")}, {vertex_edge_distance_sql("r", "l")}) AS distance
          FROM close JOIN {left_edges} l ON l.id = left_id JOIN {right_edges} r ON r.id = right_id
          UNION ALL SELECT *, 0 FROM ({intersects_sql(left_edges, right_edges)}))
    GROUP BY ALL"""


FEATURE_EDGES = f"""{FEATURES},
feature_edges AS MATERIALIZED ({edges_sql("features")})"""

FEATURE_COUNTIES = f"""
county_edges AS MATERIALIZED ({edges_sql("(SELECT county_id AS id, shape FROM counties)")}),
feature_counties AS (SELECT left_id AS id, right_id AS county_id FROM ({intersects_sql("feature_edges", "county_edges")}))"""

CENTROIDS = """
shifted AS (
    SELECT id, kind, piece_no, ring_no, min(x1) OVER shape AS x0, min(y1) OVER shape AS y0,
           x1 - x0 AS ax, y1 - y0 AS ay, x2 - x0 AS bx, y2 - y0 AS "by", ax * "by" - bx * ay AS doubled,
           sqrt((bx - ax) ^ 2 + ("by" - ay) ^ 2) AS length
    FROM feature_edges WINDOW shape AS (PARTITION BY id)),
masses AS (
    SELECT id, x0, y0, 2 AS dimension, if(ring_no = 1, 1, -1) * abs(sum(doubled)) * 3 AS weight,
           if(ring_no = 1, 1, -1) * sign(sum(doubled)) * sum((ax + bx) * doubled) AS mx,
           if(ring_no = 1, 1, -1) * sign(sum(doubled)) * sum((ay + "by") * doubled) AS my
    FROM shifted WHERE kind = 'polygon' GROUP BY id, x0, y0, piece_no, ring_no
    UNION ALL SELECT id, x0, y0, 1, length, length * (ax + bx) / 2, length * (ay + "by") / 2
    FROM shifted WHERE kind != 'point'
    UNION ALL SELECT id, x0, y0, 0, 1, ax, ay FROM shifted),
centroids AS (
    SELECT id, x0 + sum(mx) / sum(weight) AS centroid_x, y0 + sum(my) / sum(weight) AS centroid_y
    FROM masses GROUP BY id, x0, y0, dimension HAVING sum(weight) != 0
    QUALIFY dimension = max(dimension) OVER (PARTITION BY id))"""


def wkt_sql(shape: str) -> str:
    ring = "'(' || array_to_string([v.x || ' ' || v.y FOR v IN ring], ', ') || ')'"
    rings = f"array_to_string([{ring} FOR ring IN piece], ', ')"
    part = f"if({shape}.kind = 'polygon', '(' || {rings} || ')', {rings})"
    parts = f"array_to_string([{part} FOR piece IN {shape}.pieces], ', ')"
    wkt_type = f"replace(upper({shape}.kind), 'LINE', 'LINESTRING')"
    return f"""CASE WHEN len({shape}.pieces) = 1 THEN {wkt_type} || ' ' || {parts}
        WHEN len({shape}.pieces) > 1 THEN 'MULTI' || {wkt_type} || ' (' || {parts} || ')' END"""


FEATURE_CENTROIDS = f"""
WITH {FEATURE_EDGES}, {CENTROIDS}
SELECT element_type, osmid, shape.kind AS kind, centroid_x, centroid_y FROM features LEFT JOIN centroids USING (id)"""

FEATURE_COUNTY_INTERSECTIONS = f"""
WITH {FEATURE_EDGES}, {FEATURE_COUNTIES}
SELECT element_type, osmid, county_id, features.shape.kind AS kind, fips
FROM features JOIN feature_counties USING (id) JOIN counties USING (county_id)"""

FEATURE_WKT_EXPORT = f"""
WITH {FEATURES}
SELECT element_type, osmid, nullif(tags['name'], '') AS name, regexp_extract(wkt, '^[A-Z]+') AS wkt_type, wkt,
       coalesce(len(flatten(flatten(shape.pieces))), 0)::INT AS n_vertices
FROM (SELECT *, {wkt_sql("shape")} AS wkt FROM features)"""
