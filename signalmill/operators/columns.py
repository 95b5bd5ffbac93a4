"""Helpers for adding columns that are expensive to compute."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from signalmill.session import apply_defaults


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return transform(array(value), body)[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but ``value`` is evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter. The optimizer cannot push
    such a filter through a generator like ``explode``.
    """
    return df.withColumn(name, explode(array(value)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, replacing any of the same name."""
    apply_defaults(df.sparkSession)
    name = temp_column_name()
    struct_df = with_column_evaluated_once(df, name, struct)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def with_json(df: DataFrame, name: str, text: Column | str, schema: str) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``, which is null unless the text is one complete JSON object.

    A field of the wrong type becomes null without affecting the others. Spark's JSON parsers ignore anything after
    the first value, so the text is parsed as ``[text, checksum]``. Finding the checksum as the second element
    confirms that the text has no trailing content.
    """
    apply_defaults(df.sparkSession)
    checksum = F.hash(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    document = when(
        try_variant_get("_sealed", "$[1]", "int") == checksum,
        try_variant_get("_sealed", "$[0]", f"struct<{schema}>"),
    )
    return with_column_evaluated_once(
        df.withColumn("_sealed", wrapped), name, document
    ).drop("_sealed")
