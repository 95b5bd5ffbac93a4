"""CSV readers and writers that preserve values on a round trip.

Spark's defaults trim whitespace, escape with backslashes and split rows at quoted line breaks. The options
here are lossless, except that empty strings are read back as null. Each file is read by a single task, and a row
that does not match the schema fails the read instead of being parsed as nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    to_csv,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from signalmill.workspace import materialize

DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
WRITE_OPTIONS = DIALECT | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
READ_OPTIONS = DIALECT | {"multiLine": True, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.options(**WRITE_OPTIONS).csv(path, mode=mode)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header. If no schema is given, it is inferred in an extra pass."""
    return spark.read.options(**READ_OPTIONS | options).csv(
        path, schema, inferSchema=schema is None
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    required: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Read the given columns by header name. Return the valid rows and the text of each malformed ``record``.

    A record is malformed if it has the wrong number of fields, a value that cannot be cast, or a null in a
    ``required`` column. All files must have the same header; line endings may be LF or CRLF.
    """
    options = READ_OPTIONS | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_record",
        "enforceSchema": False,
    }
    first_line = spark.read.text(path, lineSep="\n").first()
    options["lineSep"] = (
        "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    )
    header = spark.read.options(**options).csv(path).columns
    if missing := [name for name in column_types if name not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = StructType(
        [StructField(name, StringType()) for name in [*header, "_record"]]
    )
    raw = materialize(spark.read.options(**options).csv(path, schema))

    casts = {
        name: col(name).try_cast(data_type) for name, data_type in column_types.items()
    }
    violations = [
        value.isNull() & (isnotnull(name) | lit(name in required))
        for name, value in casts.items()
    ]
    is_malformed = greatest(isnotnull("_record"), *violations)
    record = coalesce(
        "_record", to_csv(struct("*").dropFields("_record"), {"escape": '"'})
    ).alias("record")
    return raw.filter(~is_malformed).withColumns(casts).select(
        *column_types
    ), raw.filter(is_malformed).select(record)


def build_csv_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("csv").options(path=path, **WRITE_OPTIONS)


def stream_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.readStream.options(**READ_OPTIONS).csv(path, schema)
