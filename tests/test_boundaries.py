import math

import pytest

from signalmill.plans.boundaries import (
    COUNTY_FIELDS,
    boundary_reprojection,
    boundary_shapefile_ingest,
)
from signalmill.sources.csv_files import read_csv
from signalmill.sources.shapefiles import read_shapefiles, scan_files
from tests.shapefiles import dbf, inner_ring, outer_ring, shp
from tests.shapes import polygon
from tests.support import collect_sorted_rows

SQUARE_SHP = shp([outer_ring(0, 0, 1, 1)])
SINGLE_FIPS_DBF = dbf({"FIPS": 5}, ("01001",))


def test_records_round_trip(spark, tables, out_dir):
    island_rings = [outer_ring(2, 2, 7, 7), inner_ring(3, 3, 4, 4)]
    rings = [
        inner_ring(21, 1, 22, 2),
        outer_ring(0, 0, 9, 9),
        outer_ring(20, 0, 23, 3),
        inner_ring(1, 1, 8, 8),
        *island_rings,
    ]
    records = [("Île Verte", "x", "01001"), ("Gone", "x", "01002"), (" Lead", "x", "")]
    files = [
        ("v1.0/a.SHP", shp(rings, [outer_ring(0, 0, 1, 1)], [])),
        (
            "v1.0/a.dbf",
            dbf({"COUNTYNAME": 12, "EXTRA": 3, "FIPS": 6}, *records, deleted=[1]),
        ),
        ("v1.0/a.Prj", b'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]'),
    ]
    assert collect_sorted_rows(
        boundary_shapefile_ingest(
            spark, tables.add("boundary_files", files).path, out_dir
        )
    ) == [
        (
            "v1.0/a",
            1,
            "01001",
            None,
            "Île Verte",
            "GCS_WGS_1984",
            3,
            3,
            30,
            0,
            0,
            23,
            9,
        ),
        (
            "v1.0/a",
            3,
            None,
            None,
            " Lead",
            "GCS_WGS_1984",
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
    ]
    pieces = [
        [rings[outer][:-1], rings[inner][:-1]]
        for outer, inner in ((1, 3), (2, 0), (4, 5))
    ]
    stored_df = spark.read.parquet(f"{out_dir}/boundaries")
    assert collect_sorted_rows(stored_df, "record_no", "shape") == [
        (1, polygon(*pieces)),
        (3, None),
    ]


def test_invalid_shapefile_sets_are_rejected_with_reason(spark, tables, out_dir):
    # These file sets are intentionally invalid.
    invalid_sets = {
        "missing_dbf": {"shp": SQUARE_SHP},
        "missing_shp": {"dbf": SINGLE_FIPS_DBF},
        "several_shp": {"shp": SQUARE_SHP, "SHP": SQUARE_SHP, "dbf": SINGLE_FIPS_DBF},
        "shp_length_mismatch": {"shp": SQUARE_SHP[:-16], "dbf": SINGLE_FIPS_DBF},
        "unreadable_shp": {
            "shp": SQUARE_SHP[:148] + b"\xff" * 4 + SQUARE_SHP[152:],
            "dbf": SINGLE_FIPS_DBF,
        },
        "unreadable_dbf": {"shp": SQUARE_SHP, "dbf": SINGLE_FIPS_DBF[:-4]},
        "record_count_mismatch": {"shp": shp([], []), "dbf": SINGLE_FIPS_DBF},
        "not_polygons": {
            "shp": SQUARE_SHP[:108] + b"\x03" + SQUARE_SHP[109:],
            "dbf": SINGLE_FIPS_DBF,
        },
    }
    files = [
        (f"{stem}.{extension}", content)
        for stem, file_set in invalid_sets.items()
        for extension, content in file_set.items()
    ]
    tables.add(
        "boundary_files",
        [
            *files,
            ("good.shp", SQUARE_SHP),
            ("good.dbf", SINGLE_FIPS_DBF),
            ("README", b""),
        ],
    )
    assert collect_sorted_rows(
        boundary_shapefile_ingest(spark, tables.path, out_dir), "stem", "crs"
    ) == [("good", None)]
    assert collect_sorted_rows(read_csv(spark, f"{out_dir}/rejected_sets")) == sorted(
        (stem, stem) for stem in invalid_sets
    )


def test_reprojection_inverts_web_mercator(spark, tables, out_dir):
    ring = outer_ring(-100, 30, -99.5, 45)
    mercator_ring = [
        (6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y))))
        for x, y in ring
    ]
    crs_by_stem = {
        "m": "WGS_1984_Web_Mercator_Auxiliary_Sphere",
        "n": "GCS_North_American_1983",
        "u": "Local_Grid",
    }
    for stem, crs in crs_by_stem.items():
        contents = {
            "shp": shp([mercator_ring if stem == "m" else ring]),
            "dbf": SINGLE_FIPS_DBF,
            "prj": f'PROJCS["{crs}"]'.encode(),
        }
        tables.add(
            "boundary_files",
            [
                (f"{stem}.{extension}", content)
                for extension, content in contents.items()
            ],
        )
    assert collect_sorted_rows(boundary_reprojection(spark, tables.path, out_dir)) == [
        (stem, 1, index, pytest.approx(x), pytest.approx(y))
        for stem in "mn"
        for index, (x, y) in enumerate(ring)
    ]
    assert collect_sorted_rows(
        read_csv(spark, f"{out_dir}/unsupported_records"), "stem", "crs"
    ) == [("u", "Local_Grid")]


def test_reads_shapefiles_from_directory(spark, tmp_path):
    (tmp_path / "a.shp").write_bytes(SQUARE_SHP)
    (tmp_path / "a.dbf").write_bytes(SINGLE_FIPS_DBF)
    assert collect_sorted_rows(
        read_shapefiles(scan_files(spark, str(tmp_path)), COUNTY_FIELDS), "fips"
    ) == [("01001",)]
