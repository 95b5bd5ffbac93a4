"""Ingest county boundaries from shapefiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from signalmill.functions import geometry
from signalmill.functions.text import strip_leading_zeros
from signalmill.operators.joins import lookup_join
from signalmill.operators.ranking import with_row_number
from signalmill.session import side_by_side
from signalmill.sources.outputs import OutputStore
from signalmill.sources.shapefiles import (
    read_shapefiles,
    reproject_to_lon_lat,
    with_shape,
)
from signalmill.sources.tables import read_table, read_tables
from signalmill.workspace import materialize

# Maps county shapefile attribute fields to output column names.
COUNTY_FIELDS = {"FIPS": "fips", "STATE": "state", "COUNTYNAME": "county_name"}
RECORD_COLUMNS = ("stem", "record_no", *COUNTY_FIELDS.values(), "crs")


def parse_county_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records from valid shapefile sets, and the rejected sets with their rejection reason."""
    parsed = materialize(read_shapefiles(files, COUNTY_FIELDS))
    return (
        parsed.filter("problem IS NULL").drop("problem"),
        parsed.select("stem", "problem").dropna(),
    )


def boundary_shapefile_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all shapefile sets into one boundary table, and return each record's ring counts and bounding box.

    Writes ``boundaries`` (full geometries in their source CRS) and ``rejected_sets``.
    """
    outputs = OutputStore(spark, out_dir)
    records, rejected = parse_county_records(
        read_table(spark, data_dir, "boundary_files")
    )
    boundaries = with_shape(records).selectExpr(
        *RECORD_COLUMNS,
        "size(filter(areas, area -> area < 0)) AS n_shells",
        "size(filter(areas, area -> area >= 0)) AS n_holes",
        "size(flatten(rings)) AS n_vertices",
        f"inline(array({geometry.bounds('flatten(rings)')}))",
        "shape",
    )
    with side_by_side(spark) as submit:
        submit(outputs.write_csv, "rejected_sets", rejected)
        return outputs.through_table("boundaries", boundaries).drop("shape")


def boundary_reprojection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject all boundaries to longitude/latitude, and return their vertices numbered in file order.

    Writes ``boundaries_lon_lat``, ``unsupported_records`` and ``rejected_sets``.
    """
    outputs = OutputStore(spark, out_dir)
    records, rejected = parse_county_records(
        read_table(spark, data_dir, "boundary_files")
    )
    reprojected = reproject_to_lon_lat(records)
    boundaries = with_shape(reprojected.filter("rings IS NOT NULL")).select(
        *RECORD_COLUMNS, "rings", "shape"
    )
    with side_by_side(spark) as submit:
        submit(outputs.write_csv, "rejected_sets", rejected)
        submit(
            outputs.write_csv,
            "unsupported_records",
            reprojected.filter("rings IS NULL").select(*RECORD_COLUMNS),
        )
        stored = outputs.through_table("boundaries_lon_lat", boundaries)
    vertices = stored.selectExpr(
        "stem", "record_no", "posexplode(flatten(rings)) AS (vertex_no, vertex)"
    )
    return vertices.selectExpr(
        "stem", "record_no", "vertex_no", "vertex.x AS lon", "vertex.y AS lat"
    )


def refresh_counties(
    spark: SparkSession, data_dir: str, outputs: OutputStore
) -> DataFrame:
    """Upsert the latest shapefile version of each FIPS code into the county table, and return the result.

    Versions are ordered by ``stem``. Upserted records get new IDs above the current maximum, and keep their ``stem``
    and ``record_no``. Leading zeros are stripped from FIPS codes. Writes ``counties.parquet``, ``rejected_sets`` and
    ``unusable_records``.
    """
    files, counties = read_tables(spark, data_dir, "boundary_files", "counties")
    records, rejected = parse_county_records(files)
    problem_sql = """CASE WHEN fips IS NULL THEN 'no_code' WHEN rings IS NULL THEN 'unsupported_system'
        WHEN size(flatten(rings)) = 0 THEN 'no_shape' END"""
    records = reproject_to_lon_lat(records).withColumns(
        {"fips": strip_leading_zeros("fips"), "problem": expr(problem_sql)}
    )
    valid = records.filter("problem IS NULL")
    invalid = records.filter("problem IS NOT NULL")
    with side_by_side(spark) as submit:
        submit(outputs.write_csv, "rejected_sets", rejected)
        submit(
            outputs.write_csv,
            "unusable_records",
            invalid.select(*RECORD_COLUMNS, "problem"),
        )
        max_id_future = submit(counties.agg(coalesce(F.max("county_id"), lit(0))).first)
        latest_stems = materialize(
            valid.groupBy("fips").agg(F.max("stem").alias("latest"))
        )
        latest_records = lookup_join(
            valid, latest_stems, "fips", ["stem", "record_no"]
        ).filter("stem = latest")
        upserts = with_row_number(
            with_shape(latest_records),
            ["stem", "record_no"],
            "county_id",
            max_id_future.result()[0] + 1,
        )
        retained = counties.withColumn("fips", strip_leading_zeros("fips")).join(
            latest_stems, "fips", "left_anti"
        )
        merged = upserts.select(*counties.columns, "stem", "record_no").unionByName(
            retained, allowMissingColumns=True
        )
        return outputs.through_table("counties.parquet", merged)


def county_boundary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the county table from the input shapefiles, and return each record's area and bounding box."""
    return refresh_counties(spark, data_dir, OutputStore(spark, out_dir)).selectExpr(
        "* EXCEPT (shape)",
        f"{geometry.area('shape')} AS shape_area",
        f"inline(array({geometry.bounds(geometry.vertices('shape'))}))",
    )
