"""Schemas and a reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.session import apply_defaults

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, which should include the columns in ``SCHEMAS``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
