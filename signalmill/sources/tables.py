"""Schemas and readers for the raw input tables.

Each table is stored as the Parquet file or directory ``<data_dir>/<name>.parquet``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.functions.geometry import SHAPE_TYPE
from signalmill.session import apply_defaults
from signalmill.sources import files

SCHEMAS = {
    "watchlist": "term string, kind string",
    "alert_feeds": "feed_id bigint, state string, fetched_at timestamp, status int, body string",
    "counties": f"county_id bigint, fips string, state string, county_name string, shape {SHAPE_TYPE}",
    "boundary_files": "path string, content binary",
    "map_features": f"osmid bigint, element_type string, shape {SHAPE_TYPE}, tags map<string, string>",
    "weather_replies": "reply_id bigint, url string, fetched_at timestamp, status int, body string",
    "hourly_series": "period string, respondent string, type_name string, value string, fetched_at timestamp",
    "tracks": """
        track_id bigint, unnamed_0 bigint, unnamed_0_1 bigint, genre string, artist_name string,
        track_name string, popularity double, acousticness double, danceability double, duration_ms double,
        energy double, instrumentalness double, liveness double, loudness double, speechiness double,
        tempo double, valence double""",
    "posts": """
        post_id bigint, agency string, full_text string, lang string, is_reply boolean,
        created_at timestamp""",
    "lexicon": "token string, valence double, kind string",
    "play_pages": "page_id bigint, gamecode bigint, fetched_at timestamp, html string",
    "broker_log": "msg_offset bigint, topic string, shard bigint, sent_at timestamp, payload binary",
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    return stream_files(
        spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], files_per_batch
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    apply_defaults(spark)
    if files.is_file(spark, path):
        # A file stream source must be a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local relation from a small list of rows, so that the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema)
    columns = pa.array(rows, pa.struct(list(to_arrow_schema(spark_schema)))).flatten()
    return spark.createDataFrame(pa.table(columns, spark_schema.names), spark_schema)
