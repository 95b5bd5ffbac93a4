"""Join-based one-hot encoding. The vocabulary is a DataFrame, so it can scale with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from signalmill.operators.joins import lookup_join
from signalmill.operators.ranking import with_row_number


def build_one_hot_vocabulary(
    df: DataFrame, columns: Sequence[str], first_index: int = 0
) -> DataFrame:
    """Return one row per distinct value (``level``) of each ``source_column``, with its row ``count``.

    ``feature_index`` is assigned in column order, then by level in code point order.
    """
    values_df = df.select(posexplode(array(*columns)).alias("column_no", "level"))
    counts_df = values_df.groupBy("column_no", "level").count()
    indexed_df = with_row_number(
        counts_df, ["column_no", "level"], "feature_index", first_index
    )
    source_column = lit(list(columns))[col("column_no")].alias("source_column")
    return indexed_df.select("feature_index", source_column, "level", "count")


def join_levels(
    df: DataFrame, column: str, lookup_df: DataFrame, value: str, name: str
) -> DataFrame:
    """Look up ``column`` in a table keyed by ``source_column`` and ``level``, and add its ``value`` as ``name``."""
    levels_df = lookup_df.filter(col("source_column") == column).selectExpr(
        "level AS _level", f"{value} AS {name}"
    )
    return lookup_join(
        df.withColumn("_level", col(column).cast("string")), levels_df, "_level"
    ).drop("_level")


def encode_categories(
    df: DataFrame, columns: Sequence[str], vocabulary_df: DataFrame
) -> DataFrame:
    """Replace each categorical value with its feature index, giving a sparse one-hot encoding."""
    for column in columns:
        indexed_df = join_levels(df, column, vocabulary_df, "feature_index", "_index")
        df = indexed_df.withColumn(column, col("_index")).drop("_index")
    return df
