"""Planar geometry on shape columns.

A *shape* has a ``kind`` (point, line or polygon) and ``pieces``, nested as piece > ring > vertex. A polygon
piece lists its shell and then its holes; rings are closed and may have either winding order. An *edge* is a
struct ``(x1, y1, x2, y2)``.

The formulas are most readable as SQL, so every function here takes and returns SQL expression strings. These can be
nested and passed to ``selectExpr``, ``where`` or ``F.expr``.
"""

SHAPE_TYPE = (
    "struct<kind: string, pieces: array<array<array<struct<x: double, y: double>>>>>"
)

WEB_MERCATOR_RADIUS = 6378137


def polygon(pieces: str) -> str:
    return f"named_struct('kind', 'polygon', 'pieces', {pieces})"


def polygon_from_positions(ring: str) -> str:
    """Build a polygon from a GeoJSON ring of ``[x, y]`` positions, closing the ring if it is open."""
    closed_ring = f"if({ring}[0] <=> element_at({ring}, -1), {ring}, array_append({ring}, {ring}[0]))"
    shell = f"transform({closed_ring}, xy -> named_struct('x', get(xy, 0), 'y', get(xy, 1)))"
    return polygon(
        f"array(array(filter({shell}, vertex -> vertex.x + vertex.y IS NOT NULL)))"
    )


def vertices(shape: str) -> str:
    return f"flatten(flatten({shape}.pieces))"


def vertex_count(shape: str) -> str:
    return f"coalesce(array_size({vertices(shape)}), 0)"


def has_vertices(shape: str) -> str:
    return f"({vertex_count(shape)} > 0)"


def bounds(points: str) -> str:
    """Return the bounding box ``(xmin, ymin, xmax, ymax)`` of an array of vertices."""
    return f"""named_struct(
        'xmin', array_min({points}.x), 'ymin', array_min({points}.y),
        'xmax', array_max({points}.x), 'ymax', array_max({points}.y))"""


def connected_parts(shape: str) -> str:
    """Return the shape's pieces, treating each vertex of a point shape as a separate piece."""
    return f"if({shape}.kind = 'point', transform({vertices(shape)}, dot -> array(array(dot))), {shape}.pieces)"


def ring_edges(ring: str) -> str:
    """Return the edge ending at each vertex. The first has zero length, so a single point also has an edge."""
    return f"""transform({ring}, (vertex, place) -> named_struct(
        'x1', {ring}[greatest(place - 1, 0)].x, 'y1', {ring}[greatest(place - 1, 0)].y,
        'x2', vertex.x, 'y2', vertex.y))"""


def edges(rings: str) -> str:
    return f"flatten(transform({rings}, outline -> {ring_edges('outline')}))"


def _orientation(edge: str, x: str, y: str) -> str:
    """Return twice the signed area of the edge-point triangle: positive left of the edge, zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _straddles(edge: str, other: str) -> str:
    """Test whether ``other`` touches or crosses the line through ``edge``."""
    start = _orientation(edge, f"{other}.x1", f"{other}.y1")
    end = _orientation(edge, f"{other}.x2", f"{other}.y2")
    return f"signum({start}) * signum({end}) <= 0"


def edges_intersect(a: str, b: str) -> str:
    """Test whether two edges intersect. The bounding box check handles the collinear cases."""
    return f"""(
        least({a}.x1, {a}.x2) <= greatest({b}.x1, {b}.x2) AND least({b}.x1, {b}.x2) <= greatest({a}.x1, {a}.x2)
        AND least({a}.y1, {a}.y2) <= greatest({b}.y1, {b}.y2)
        AND least({b}.y1, {b}.y2) <= greatest({a}.y1, {a}.y2)
        AND {_straddles(a, b)} AND {_straddles(b, a)})"""


def contains_point(boundary: str, point: str) -> str:
    """Test whether ``point`` is inside the ``boundary`` edges by casting a ray east (even-odd rule).

    The result is undefined for a point on the boundary; ``edges_intersect`` covers that case.
    """
    return f"""(size(filter({boundary}, crossed ->
        (crossed.y1 > {point}.y) != (crossed.y2 > {point}.y)
        AND ({_orientation("crossed", f"{point}.x", f"{point}.y")} > 0) = (crossed.y2 > crossed.y1))) % 2 = 1)"""


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring, positive for counter-clockwise winding."""
    cross = _orientation("rim", f"{ring}[0].x", f"{ring}[0].y")
    return f"(aggregate({ring_edges(ring)}, 0D, (area, rim) -> area + {cross}) / 2)"


def area(shape: str) -> str:
    """Return the area of a polygon's shells minus its holes, or null for a null or empty shape."""
    ring_area = f"if(ring_no = 0, 1, -1) * abs({signed_area('ring')})"
    areas = f"flatten(transform({shape}.pieces, piece -> transform(piece, (ring, ring_no) -> {ring_area})))"
    return f"if({has_vertices(shape)}, aggregate({areas}, 0D, (total, part) -> total + part), NULL)"


def _sum_moments(
    items: str, item_var: str, weight: str, moment_x: str, moment_y: str
) -> str:
    """Sum a weight and its x and y moments over an array. ``item_var`` names the element in those expressions."""
    return f"""aggregate({items}, named_struct('weight', 0D, 'x', 0D, 'y', 0D), (mass, {item_var}) -> named_struct(
        'weight', mass.weight + {weight}, 'x', mass.x + {moment_x}, 'y', mass.y + {moment_y}))"""


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def centroid(shape: str) -> str:
    """Return the area-weighted centroid ``(x, y)``, falling back to length weighting and then to the vertex mean.

    Moments are computed about the first vertex to preserve precision for small shapes with large coordinates.
    """
    sum_x = "(e.x1 - origin.x + (e.x2 - origin.x))"
    sum_y = "(e.y1 - origin.y + (e.y2 - origin.y))"
    cross = _orientation("e", "origin.x", "origin.y")
    length = "hypot(e.x2 - e.x1, e.y2 - e.y1)"

    ring_moments = _sum_moments(
        ring_edges("ring"),
        "e",
        f"3 * {cross}",
        f"{cross} * {sum_x}",
        f"{cross} * {sum_y}",
    )
    rings = f"""flatten(transform({shape}.pieces, piece -> transform(piece, (ring, ring_no) ->
        named_struct('mass', {ring_moments}, 'sign', if(ring_no = 0, 1, -1)))))"""
    signed_moments = "r.sign * signum(r.mass.weight) * r.mass"
    by_area = _sum_moments(
        rings,
        "r",
        f"{signed_moments}.weight",
        f"{signed_moments}.x",
        f"{signed_moments}.y",
    )
    by_length = _sum_moments(
        edges(f"flatten({shape}.pieces)"),
        "e",
        f"2 * {length}",
        f"{length} * {sum_x}",
        f"{length} * {sum_y}",
    )
    by_count = _sum_moments(
        vertices(shape), "v", "1", "(v.x - origin.x)", "(v.y - origin.y)"
    )

    centre = """if(total.weight = 0, NULL,
        named_struct('x', origin.x + total.x / total.weight, 'y', origin.y + total.y / total.weight))"""
    first_non_null = f"""coalesce(
        if({shape}.kind = 'polygon', {_let("total", by_area, centre)}, NULL),
        if({shape}.kind != 'point', {_let("total", by_length, centre)}, NULL),
        {_let("total", by_count, centre)})"""
    return _let(
        "origin",
        f"get({vertices(shape)}, 0)",
        f"if(origin IS NULL, NULL, {first_non_null})",
    )


def wkt_type(shape: str) -> str:
    """Return the well-known text (WKT) geometry type, or null for a null or empty shape."""
    base_type = f"if({shape}.kind = 'line', 'LINESTRING', upper({shape}.kind))"
    return f"if({has_vertices(shape)}, if(size({shape}.pieces) > 1, 'MULTI', '') || {base_type}, NULL)"


def wkt(shape: str) -> str:
    """Return the shape as WKT with coordinates that round-trip exactly, or null for a null or empty shape."""

    def format_list(items: str) -> str:
        return f"'(' || array_join({items}, ', ') || ')'"

    ring_text = format_list("transform(ring, vertex -> vertex.x || ' ' || vertex.y)")
    ring_texts = f"transform(piece, ring -> {ring_text})"
    piece_text = (
        f"if({shape}.kind = 'polygon', {format_list(ring_texts)}, get({ring_texts}, 0))"
    )
    piece_texts = f"transform({shape}.pieces, piece -> {piece_text})"
    return f"{wkt_type(shape)} || ' ' || if(size({shape}.pieces) > 1, {format_list(piece_texts)}, get({piece_texts}, 0))"


def web_mercator_to_degrees(rings: str) -> str:
    """Convert rings from Web Mercator metres (EPSG:3857) to longitude and latitude."""
    return f"""transform({rings}, projected -> transform(projected, metres -> named_struct(
        'x', degrees(metres.x / {WEB_MERCATOR_RADIUS}),
        'y', degrees(2 * atan(exp(metres.y / {WEB_MERCATOR_RADIUS})) - pi() / 2))))"""
