"""Merging of overlapping time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from signalmill.functions.times import epoch_hour


def _merge_overlapping(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("spell_start", "spell_end")
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = intervals_df.withColumn(
        "_after_gap", col("spell_start") > max_previous_end
    )
    islands_df = gaps_df.withColumn("_spell", count_if("_after_gap").over(window))
    aggs = (
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("n").alias("n"),
    )
    return islands_df.groupBy(*keys, "_spell").agg(*aggs).drop("_spell")


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key into ``spell_start``, ``spell_end`` and their count ``n``.

    Intervals that start in the same hour are merged first, so no single task sorts all rows of a hot key.
    """
    intervals_df = df.select(
        *keys,
        col(start).alias("spell_start"),
        col(end).alias("spell_end"),
        lit(1).alias("n")
    )
    return _merge_overlapping(
        _merge_overlapping(
            intervals_df.withColumn("_hour", epoch_hour("spell_start")),
            [*keys, "_hour"],
        ),
        keys,
    )
