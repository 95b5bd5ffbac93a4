"""Bulk ingest of polygon shapefiles.

Spark groups the component files of each shapefile and computes the geometry. Python only parses the two binary
formats, as specified by the ESRI Shapefile Technical Description and dBase III.
"""

import struct
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, regexp_extract, regexp_replace, when

from signalmill.functions import geometry
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.python_rows import flat_map_rows

SHP_FILE_CODE = 9994
SHP_HEADER_BYTES = 100
NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM, whose records all start with the same 2D layout.
POLYGON_TYPES = (5, 15, 25)
RECORD_HEADER_BYTES = 8
POLYGON_HEADER_BYTES = 44

DBF_HEADER_BYTES = 32
DBF_FIELD_BYTES = 32
DBF_HEADER_TERMINATOR = 0x0D
DBF_DELETED = ord("*")

# CRS names as they appear in a .prj file. The two geographic systems differ by a metre or two at most.
GEOGRAPHIC_SYSTEMS = ("GCS_WGS_1984", "GCS_North_American_1983")
WEB_MERCATOR = "WGS_1984_Web_Mercator_Auxiliary_Sphere"


class InvalidShapefileError(Exception):
    """Raised when a shapefile cannot be loaded. The message is the reason code."""


def _rings(record: memoryview) -> list[tuple[np.ndarray, np.ndarray]]:
    """Parse the x and y coordinates of each ring in a .shp record."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == NULL_SHAPE:
        return []
    if shape_type not in POLYGON_TYPES:
        raise InvalidShapefileError("not_polygons")
    n_rings, n_points = struct.unpack_from("<36xII", record)
    starts = np.frombuffer(record, "<i4", n_rings, POLYGON_HEADER_BYTES).tolist()
    points = np.frombuffer(
        record, "<f8", 2 * n_points, POLYGON_HEADER_BYTES + 4 * n_rings
    )
    x, y = points[0::2].copy(), points[1::2].copy()
    return [
        (x[start:end], y[start:end])
        for start, end in zip(starts, [*starts[1:], n_points])
    ]


def _read_shp(content: bytes) -> Iterator[list]:
    file_code, length_in_words = struct.unpack_from(">i20xi", content)
    if file_code != SHP_FILE_CODE or len(content) < SHP_HEADER_BYTES:
        raise InvalidShapefileError("unreadable_shp")
    if 2 * length_in_words != len(content):
        raise InvalidShapefileError("shp_length_mismatch")
    end = SHP_HEADER_BYTES
    while end < len(content):
        start = end + RECORD_HEADER_BYTES
        end = start + 2 * struct.unpack_from(">4xI", content, end)[0]
        if end > len(content):
            raise InvalidShapefileError("unreadable_shp")
        yield _rings(memoryview(content)[start:end])


def _read_dbf(content: bytes, fields: Sequence[str]) -> Iterator[list | None]:
    """Yield the requested fields of each record, or None for a deleted record."""
    n_records, header_bytes, record_bytes = struct.unpack_from("<4xIHH", content)
    spans = {}
    position = DBF_HEADER_BYTES
    field_offset = 1
    while content[position] != DBF_HEADER_TERMINATOR:
        name, width = struct.unpack_from("<11s5xB", content, position)
        spans[name.split(b"\0")[0].decode()] = slice(field_offset, field_offset + width)
        position = position + DBF_FIELD_BYTES
        field_offset = field_offset + width
    end = header_bytes + n_records * record_bytes
    if position >= header_bytes or field_offset > record_bytes or end > len(content):
        raise InvalidShapefileError("unreadable_dbf")
    selected_spans = [spans.get(name, slice(0)) for name in fields]
    for start in range(header_bytes, end, record_bytes):
        record = content[start : start + record_bytes]
        values = (
            record[span].decode(errors="replace").rstrip(" ") or None
            for span in selected_spans
        )
        yield None if record[0] == DBF_DELETED else list(values)


def _collect_records(extension: str, file_count: int, records: Iterator) -> list:
    if file_count != 1:
        raise InvalidShapefileError(
            f"several_{extension}" if file_count else f"missing_{extension}"
        )
    try:
        return list(records)
    except (struct.error, ValueError, IndexError) as error:
        raise InvalidShapefileError(f"unreadable_{extension}") from error


def scan_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively load the files under ``directory`` as ``(path, content)`` rows for ``read_shapefiles``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files.select("path", "content")


def _group_files_by_stem(files: DataFrame) -> DataFrame:
    """Return one row per file stem with its .shp and .dbf contents, their file counts, and its ``crs``."""
    files_with_stem = files.select(
        regexp_replace("path", r"\.[^./]*\z", "").alias("stem"),
        lower(regexp_extract("path", r"\.([^./]*)\z", 1)).alias("extension"),
        "content",
    )
    first_quoted_name = (
        """regexp_extract(make_valid_utf8(string(content)), '"([^"]*)"', 1)"""
    )
    agg_exprs = (
        "count_if(extension = 'shp') AS n_shp",
        "count_if(extension = 'dbf') AS n_dbf",
        "min(content) FILTER (WHERE extension = 'shp') AS shp",
        "min(content) FILTER (WHERE extension = 'dbf') AS dbf",
        f"min(if(extension = 'prj', nullif({first_quoted_name}, ''), NULL)) AS crs",
    )
    component_files = repartition_if_small(
        files_with_stem.filter("extension IN ('shp', 'dbf', 'prj')"), "stem"
    )
    return component_files.groupBy("stem").agg(*map(expr, agg_exprs))


def read_shapefiles(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``(path, content)`` rows into one row per shapefile record, skipping deleted records.

    Each row has ``stem``, ``crs``, ``record_no``, ``rings`` in file order, and a string column for each entry of
    ``fields`` (field name to column name). An invalid shapefile yields a single row with the reason in ``problem``.
    """

    def parse_shapefile(n_shp: int, shp: bytes, n_dbf: int, dbf: bytes) -> list[tuple]:
        try:
            shapes = _collect_records("shp", n_shp, _read_shp(shp))
            attributes = _collect_records("dbf", n_dbf, _read_dbf(dbf, list(fields)))
            if len(shapes) != len(attributes):
                raise InvalidShapefileError("record_count_mismatch")
        except InvalidShapefileError as error:
            return [(str(error), None, None, *[None] * len(fields))]
        records = enumerate(zip(shapes, attributes), start=1)
        return [
            (None, record_no, rings, *values)
            for record_no, (rings, values) in records
            if values is not None
        ]

    output_ddl = [
        "problem string",
        "record_no int",
        "rings array<struct<x: array<double>, y: array<double>>>",
    ]
    output_ddl += [f"{column} string" for column in fields.values()]
    records = flat_map_rows(
        _group_files_by_stem(files),
        parse_shapefile,
        ["n_shp", "shp", "n_dbf", "dbf"],
        ", ".join(output_ddl),
    )
    rings = expr("transform(rings, ring -> arrays_zip(ring.x, ring.y))")
    return records.withColumn(
        "rings", rings.cast("array<array<struct<x: double, y: double>>>")
    )


def with_shape(records: DataFrame) -> DataFrame:
    """Add ``areas``, the signed area of each ring, and ``shape``, the rings grouped into polygon parts.

    Shells are wound clockwise. The format allows rings in any order, so each hole is assigned to the smallest shell
    that contains at least half of its vertices. A hole with no enclosing shell becomes a separate part.
    """
    ring_indices = "transform(rings, (ring, number) -> number)"
    contains_hole = f"""exists(array({geometry.ring_edges("rings[shell]")}), fence ->
        2 * size(filter(rings[hole], corner -> {geometry.contains_point("fence", "corner")})) >= size(rings[hole]))"""
    enclosing_shells = f"filter({ring_indices}, shell -> -areas[shell] > areas[hole] AND {contains_hole})"
    smallest_shell = f"array_max(transform({enclosing_shells}, shell -> struct(areas[shell] AS area, shell AS number)))"
    parent_shells = f"transform({ring_indices}, hole -> if(areas[hole] < 0, NULL, {smallest_shell}.number))"
    parts = f"""transform(filter({ring_indices}, number -> owners[number] IS NULL), shell ->
        array_prepend(filter(rings, (ring, number) -> owners[number] <=> shell), rings[shell]))"""
    return (
        records.withColumn(
            "areas", expr(f"transform(rings, ring -> {geometry.signed_area('ring')})")
        )
        .withColumn("owners", expr(parent_shells))
        .withColumn(
            "shape", expr(f"if(size(rings) > 0, {geometry.polygon(parts)}, NULL)")
        )
        .drop("owners")
    )


def reproject_to_lon_lat(records: DataFrame) -> DataFrame:
    """Reproject ``rings`` to longitude and latitude, or set them to null if ``crs`` is unsupported."""
    crs = col("crs")
    reprojected = when(crs.isin(*GEOGRAPHIC_SYSTEMS), col("rings")).when(
        crs == WEB_MERCATOR, expr(geometry.web_mercator_to_degrees("rings"))
    )
    return records.withColumn("rings", reprojected)
