"""Reporting helpers: dense key grids and column profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from signalmill.operators.joins import broadcast_if_small
from signalmill.operators.partitioning import shuffle_width
from signalmill.workspace import materialize


def report_grid(row_keys: DataFrame, column_keys: DataFrame) -> DataFrame:
    """Cross join two sets of distinct keys, of any size, so that a report includes its empty cells.

    ``row_keys`` is repartitioned across all tasks, each of which joins its partition to ``column_keys``.
    """
    return row_keys.repartition(shuffle_width(row_keys), *row_keys.columns).crossJoin(
        broadcast_if_small(materialize(column_keys))
    )


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nan_to_null(df: DataFrame) -> DataFrame:
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.replace(float("nan"), None, subset=float_cols)


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and counts of present and missing values, in a single pass."""
    categorical_cols = text_columns(df)
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            lit("categorical" if name in categorical_cols else "numeric").alias("kind"),
            count(name).alias("n_present"),
            count_if(isnull(name)).alias("n_missing"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return (
        nan_to_null(df)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def approximate_cardinalities(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = 14
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, with a standard error under 1%."""

    def summarize_column(name: str) -> Column:
        # Hash the values first because the sketch would otherwise skip empty strings.
        sketch = theta_sketch_agg(when(isnotnull(name), xxhash64(name)), sketch_bits)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_present"),
            theta_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(summarize_column, columns)).alias("columns")).select(
        inline("columns")
    )
