"""Operators for processing many hourly time series in parallel.

A *readings* table has ``keys`` that identify a series, an hourly ``period`` and a ``value``, with one row per
series and hour. Series length is therefore bounded by the hours in the date range, regardless of table size.
Lengths and offsets are measured in readings, so gaps are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    percentile,
    row_number,
    sort_array,
    struct,
    when,
)

from signalmill.functions.times import epoch_hour, from_epoch_hour
from signalmill.operators.joins import lookup_join
from signalmill.workspace import materialize

LAGS = 24
SPIKE_MAD_THRESHOLD = 10


def summarize_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' length, first and last hour, value range and number of missing hours."""
    stats = readings.groupBy(*keys).agg(
        count("*").alias("n_readings"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    expected_hours = epoch_hour("last_period") - epoch_hour("first_period") + 1
    return stats.withColumn("missing_hours", expected_hours - col("n_readings"))


def can_backtest(n_readings: Column, horizon: int, lags: int = LAGS) -> Column:
    """Check whether a series still has a training sample after holding out ``horizon`` readings."""
    return n_readings > horizon + lags


def split_holdout(
    readings: DataFrame, keys: Sequence[str], horizon: int, lags: int = LAGS
) -> DataFrame:
    """Hold out the last ``horizon`` readings of each series, dropping series that are too short to backtest.

    Adds ``split``, a 1-based ``step`` for test readings, ``in_start_window`` for the ``lags`` readings that
    seed a forecast, and ``holdout_start``.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("period")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = readings.withColumns(
        {
            "_length": count("*").over(unbounded_window),
            "_place": row_number().over(ordered_window),
        }
    )
    step = (col("_place") - col("_length") + horizon).cast("int")
    split_cols = {
        "split": when(step > 0, "test").otherwise("train"),
        "step": when(step > 0, step),
        "in_start_window": step.between(1 - lags, 0),
        "holdout_start": F.min(when(step == 1, col("period"))).over(unbounded_window),
    }
    return (
        numbered.filter(can_backtest(col("_length"), horizon, lags))
        .withColumns(split_cols)
        .drop("_length", "_place")
    )


def build_sliding_windows(
    readings: DataFrame, keys: Sequence[str], lags: int = LAGS
) -> DataFrame:
    """Add ``window`` (the preceding ``lags`` values) and ``window_start``, dropping rows with incomplete windows."""
    ordered_window = Window.partitionBy(*keys).orderBy("period")
    window_cols = {
        "window_start": lag("period", lags).over(ordered_window),
        "window": collect_list("value").over(ordered_window.rowsBetween(-lags, -1)),
    }
    return readings.withColumns(window_cols).filter("window_start IS NOT NULL")


def repair_series(
    readings: DataFrame, keys: Sequence[str], mad_threshold: float = SPIKE_MAD_THRESHOLD
) -> DataFrame:
    """Interpolate spikes and gaps, returning one row per hour from each series' first reading to its last.

    Adds ``status`` and ``raw_value``. A ``spike`` is more than ``mad_threshold`` median absolute deviations (MAD) from
    the series median; none are flagged if the MAD is 0. For spikes and ``missing`` hours, ``value`` is linearly
    interpolated between the nearest ``kept`` readings, or copied from the nearest one at either end of the series.
    The readings are sorted once, before the missing hours are generated.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("hour")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hourly = readings.select(*keys, epoch_hour("period").alias("hour"), "value")
    deviations = hourly.withColumn(
        "offset", F.abs(col("value") - percentile("value", 0.5).over(unbounded_window))
    )
    flagged = deviations.withColumn(
        "typical", percentile("offset", 0.5).over(unbounded_window)
    )
    is_spike = (col("typical") > 0) & (col("offset") > mad_threshold * col("typical"))
    flagged = flagged.withColumn("verdict", when(is_spike, "spike").otherwise("kept"))

    valid_reading = "if(verdict = 'kept', struct(hour, value), NULL)"
    neighbour_cols = {
        "before": expr(f"last({valid_reading}) IGNORE NULLS").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "after": expr(f"lead({valid_reading}) IGNORE NULLS").over(ordered_window),
        "until": coalesce(lead("hour").over(ordered_window) - 1, "hour"),
    }
    resampled = flagged.withColumns(neighbour_cols).selectExpr(
        *keys,
        "posexplode(sequence(hour, until)) AS (since, hour)",
        "value",
        "verdict",
        "before",
        "after",
    )
    slope = "if(hour = before.hour, NULL, try_divide(after.value - before.value, after.hour - before.hour))"
    return resampled.withColumn("period", from_epoch_hour(col("hour"))).selectExpr(
        *keys,
        "period",
        "if(since = 0, verdict, 'missing') AS status",
        "if(since = 0, value, NULL) AS raw_value",
        f"coalesce(before.value + {slope} * (hour - before.hour), before.value, after.value) AS value",
    )


def _scale_denominator() -> Column:
    return expr("if(hi = lo, 1, hi - lo)")


def scale(value: Column) -> Column:
    """Min-max scale a value using the row's ``lo`` and ``hi``. A zero-width range is treated as width 1."""
    return (value - col("lo")) / _scale_denominator()


def unscale(scaled: Column) -> Column:
    return scaled * _scale_denominator() + col("lo")


def clip(value: Column) -> Column:
    """Clip a value to the row's range ``lo`` to ``hi``, preserving nulls."""
    return (
        when(value < col("lo"), col("lo"))
        .when(value > col("hi"), col("hi"))
        .otherwise(value)
    )


def with_group_range(readings: DataFrame, key: str) -> DataFrame:
    """Add each group's min and max as ``lo`` and ``hi``. Aggregates and joins back to support groups of any size."""
    ranges = readings.groupBy(key).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    return lookup_join(readings, materialize(ranges), key)


def with_training_range(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' training min and max as ``lo`` and ``hi`` to the output of ``split_holdout``."""
    train_value = expr("if(split = 'train', value, NULL)")
    series_window = Window.partitionBy(*keys)
    return split_df.withColumns(
        {
            "lo": F.min(train_value).over(series_window),
            "hi": F.max(train_value).over(series_window),
        }
    )


def collect_sorted_readings(condition: Column | None = None) -> Column:
    """Aggregate readings, optionally filtered by ``condition``, into a sorted array of ``(hour, value)``."""
    reading = struct(epoch_hour("period").alias("hour"), "value")
    return sort_array(
        collect_list(reading if condition is None else when(condition, reading))
    )


def pack_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with its full ``history``, the input format for forecasters."""
    return readings.groupBy(*keys).agg(collect_sorted_readings().alias("history"))


def pack_holdout(
    readings: DataFrame, keys: Sequence[str], horizon: int, lags: int = LAGS
) -> DataFrame:
    """Like ``pack_series``, with the last ``horizon`` readings moved from ``history`` to ``holdout``."""
    is_test = col("split") == "test"
    split_df = split_holdout(readings, keys, horizon, lags)
    return split_df.groupBy(*keys).agg(
        collect_sorted_readings(~is_test).alias("history"),
        collect_sorted_readings(is_test).alias("holdout"),
    )
