"""Map features: tag filtering, centroids, county intersections and WKT export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, try_element_at

from signalmill.functions import geometry
from signalmill.operators.columns import with_column_evaluated_once
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.spatial import intersects_join
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table, read_tables

# An OSM ID is unique only within its element type.
FEATURE_KEY = ["element_type", "osmid"]

# The tag that identifies a power plant, and a mapping from output column names to plant attribute tags.
POWER_PLANT_FILTER = {"power": "plant"}
PLANT_TAGS = {
    "name": "name",
    "operator": "operator",
    "source": "source",
    "plant_source": "plant:source",
    "plant_method": "plant:method",
    "plant_output": "plant:output:electricity",
}


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Drop duplicate features caused by overlapping extracts."""
    return repartition_if_small(features, *FEATURE_KEY).dropDuplicates(FEATURE_KEY)


def filter_features_by_tags(
    features: DataFrame,
    required_tags: Mapping[str, str],
    column_to_tag: Mapping[str, str],
) -> DataFrame:
    """Return the key, shape and selected tags of features matching all ``required_tags``. Does not deduplicate."""
    for tag, value in required_tags.items():
        features = features.filter(try_element_at("tags", lit(tag)) == value)
    tag_columns = (
        try_element_at("tags", lit(tag)).alias(column)
        for column, tag in column_to_tag.items()
    )
    return features.select(*FEATURE_KEY, *tag_columns, "shape")


def filter_power_plants(features: DataFrame) -> DataFrame:
    """Return all power plant rows. Keeps duplicates, since a spatial join drops them without shuffling geometries."""
    return filter_features_by_tags(features, POWER_PLANT_FILTER, PLANT_TAGS)


def with_centroid(features: DataFrame) -> DataFrame:
    """Add ``centroid_x`` and ``centroid_y``. Both are null if the shape is null or empty."""
    centroids = with_column_evaluated_once(
        features, "centroid", expr(geometry.centroid("shape"))
    )
    return centroids.selectExpr(
        *features.columns, "centroid.x AS centroid_x", "centroid.y AS centroid_y"
    )


def shape_as_wkt(df: DataFrame) -> DataFrame:
    """Replace ``shape`` with a ``wkt`` column that can be written to CSV."""
    return df.withColumn("wkt", expr(geometry.wkt("shape"))).drop("shape")


def find_intersecting_counties(features: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the feature key and ``county_id`` of each intersecting feature-county pair."""
    boundaries = repartition_if_small(
        counties.select("county_id", "shape"), "county_id"
    )
    return intersects_join(
        repartition_if_small(features.select(*FEATURE_KEY, "shape"), *FEATURE_KEY),
        boundaries,
    )


def feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planar centroid of each map feature."""
    features = deduplicate_features(
        read_table(spark, data_dir, "map_features").drop("tags")
    )
    return with_centroid(features).select(
        *FEATURE_KEY, "shape.kind", "centroid_x", "centroid_y"
    )


def feature_county_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map feature to every county that it lies within, crosses or touches."""
    features, counties = read_tables(spark, data_dir, "map_features", "counties")
    pairs = intersects_join(
        repartition_if_small(
            features.select(*FEATURE_KEY, "shape.kind", "shape"), *FEATURE_KEY
        ),
        repartition_if_small(
            counties.select("county_id", "fips", "shape"), "county_id"
        ),
    )
    return pairs.select(*FEATURE_KEY, "county_id", "kind", "fips")


def feature_wkt_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all map features to CSV with geometries as well-known text (WKT), and return the exported rows."""
    features = filter_features_by_tags(
        read_table(spark, data_dir, "map_features"), {}, {"name": "name"}
    )
    export = deduplicate_features(features).selectExpr(
        *FEATURE_KEY,
        "name",
        f"{geometry.wkt_type('shape')} AS wkt_type",
        f"{geometry.wkt('shape')} AS wkt",
        f"{geometry.vertex_count('shape')} AS n_vertices",
    )
    return OutputStore(spark, out_dir).through_csv("features", export)
