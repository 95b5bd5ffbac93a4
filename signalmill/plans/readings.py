"""Ingest and clean hourly electricity readings, and prepare the time series for modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lower,
    struct,
    translate,
    when,
    xxhash64,
)

from signalmill.functions.times import (
    HOURS_PER_DAY,
    DateRange,
    Month,
    parse_hour,
    parse_hour_unchecked,
    utc_date,
)
from signalmill.operators.metrics import error_metrics
from signalmill.operators.partitioning import (
    estimate_sort_partitions,
    repartition_if_small,
)
from signalmill.operators.ranking import with_row_number
from signalmill.operators.series import (
    LAGS,
    can_backtest,
    clip,
    repair_series,
    scale,
    summarize_series,
    build_sliding_windows,
    split_holdout,
    with_group_range,
    with_training_range,
)
from signalmill.session import side_by_side
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import create_local_table, read_table
from signalmill.workspace import materialize

SERIES_KEY = ["respondent", "type_name"]
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# A raw row can take as little as two bytes on disk, but over 100 bytes during a sort.
PULLED_BYTES_PER_TASK = 2**20

# The ten metrics, grouped by the model type used to forecast them.
EMISSIONS_RATE = "Generated CO2 Emissions Rate"
ADDITIVE_METRICS = (
    "CO2 Emissions Consumed",
    "CO2 Emissions Generated",
    "CO2 Emissions Exported",
    "CO2 Emissions Imported",
    EMISSIONS_RATE,
)
CONSUMPTION = "Consumed Electricity"
DEMAND = "Demand"
DAY_AHEAD = "Day-ahead demand forecast"
NET_GENERATION = "Net generation"
INTERCHANGE = "Total interchange"
LSTM_METRICS = (CONSUMPTION, DEMAND, DAY_AHEAD, NET_GENERATION, INTERCHANGE)
MODEL_BY_METRIC = dict.fromkeys(ADDITIVE_METRICS, "additive") | dict.fromkeys(
    LSTM_METRICS, "lstm"
)

SHORT_HOLDOUT = 72
LONG_HOLDOUT = 600
REPORT_MONTH = Month.parse("2024-11")


def _in_range(days: DateRange) -> Column:
    """Check whether ``period`` is within the date range.

    Well-formed periods sort lexicographically, and a string comparison can be pushed down to the Parquet scan.
    """
    return (col("period") >= str(days.start)) & (col("period") < str(days.end))


def _is_valid(days: DateRange) -> Column:
    """Check whether a raw row is a valid reading. IN lookups on the date and hour are much cheaper than parsing."""
    dates = ", ".join(f"'{day}'" for day in days.dates())
    hours = ", ".join(f"'T{hour:02d}'" for hour in range(HOURS_PER_DAY))
    well_formed = expr(f"""respondent IS NOT NULL AND type_name IS NOT NULL
        AND left(period, 10) IN ({dates}) AND substr(period, 11) IN ({hours})""")
    return _in_range(days) & well_formed & col("value").rlike(DECIMAL_PATTERN)


def with_rejection_reason(
    raw_df: DataFrame, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Add a ``fault`` column with each row's first failed validation check, or null if the row is valid."""
    rejection_reason = (
        when(_is_valid(days), None)
        .when(expr("respondent IS NULL OR type_name IS NULL"), "missing_key")
        .when(parse_hour("period").isNull(), "bad_period")
        .when(~_in_range(days), "out_of_range")
        .otherwise("bad_value")
    )
    return raw_df.withColumn("fault", rejection_reason)


def build_quarantine_tables(raw_df: DataFrame, days: DateRange) -> dict[str, DataFrame]:
    """Build the quarantine tables for raw rows that are invalid or outside the date range.

    ``rejected_rows`` holds invalid in-range rows and rows with an unparseable period, with all columns plus
    ``fault``. Rows for other dates belong to other runs, so ``out_of_range`` only counts them by day.
    """
    is_out_of_range = ~_in_range(days) & parse_hour("period").isNotNull()
    hourly_counts = raw_df.filter(~_in_range(days)).groupBy("period").count()
    daily_counts = hourly_counts.groupBy(
        utc_date(parse_hour("period")).alias("day")
    ).agg(F.sum("count").alias("n_rows"))
    rejected = with_rejection_reason(raw_df.filter(~is_out_of_range), days).filter(
        "fault IS NOT NULL"
    )
    return {"rejected_rows": rejected, "out_of_range": daily_counts.dropna()}


def latest_revisions(versions: DataFrame) -> DataFrame:
    """Deduplicate by series and period, keeping the latest ``fetched_at`` and breaking ties by largest ``value``.

    Partial aggregation removes duplicates from repeated fetches within each task, before the shuffle.
    """
    key = [*SERIES_KEY, "period"]
    # This is a sort-based aggregate, and a leading hash resolves nearly every comparison on the first column.
    latest = versions.groupBy(xxhash64(*key), *key).agg(
        F.max(struct("fetched_at", "value")).alias("winner")
    )
    return latest.select(*key, "winner.value", "winner.fetched_at")


def clean_readings(raw_df: DataFrame, days: DateRange = REPORT_MONTH) -> DataFrame:
    """Return typed, deduplicated readings for the date range.

    Invalid rows are dropped before deduplication, so they never supersede a valid value.
    """
    valid_df = repartition_if_small(
        raw_df.filter(_is_valid(days)),
        *SERIES_KEY,
        "period",
        bytes_per_task=PULLED_BYTES_PER_TASK,
    )
    latest = latest_revisions(
        valid_df.withColumn("value", col("value").try_cast("double"))
    )
    return latest.withColumn("period", parse_hour_unchecked("period"))


def load_readings(
    spark: SparkSession,
    data_dir: str,
    days: DateRange,
    *metrics: str,
    respondents: Sequence[str] = (),
) -> DataFrame:
    """Load cleaned readings for the given metrics and respondents.

    An empty filter selects all values. Both filters are pushed down to the scan.
    """
    raw_df = read_table(spark, data_dir, "hourly_series")
    for column, allowed_values in (("type_name", metrics), ("respondent", respondents)):
        raw_df = (
            raw_df.filter(col(column).isin(*allowed_values))
            if allowed_values
            else raw_df
        )
    return clean_readings(raw_df, days).drop("fetched_at")


def metric_folder() -> Column:
    """Return a filesystem-safe partition value for ``type_name``. Unknown metrics map to ``other``."""
    slug = lower(translate("type_name", " -", "__"))
    return when(col("type_name").isin(*MODEL_BY_METRIC), slug).otherwise("other")


def hourly_series_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Ingest a month of raw data into a typed, deduplicated table, and return the stored readings.

    Writes ``readings``, partitioned by month, metric and day, and the tables from ``build_quarantine_tables``.
    A rerun overwrites only that month's partitions.
    """
    outputs = OutputStore(spark, out_dir)
    raw_df = read_table(spark, data_dir, "hourly_series")
    readings = clean_readings(raw_df, month).withColumns(
        {"metric": metric_folder(), "day": utc_date("period")}
    )
    with side_by_side(spark) as submit:
        for name, table in build_quarantine_tables(raw_df, month).items():
            submit(outputs.write_table, f"{name}/month={month}", table)
        stored = outputs.through_table(
            f"readings/month={month}", readings, ["metric", "day"]
        )
    return stored.select(*SERIES_KEY, "period", "value")


def hourly_series_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = REPORT_MONTH,
) -> DataFrame:
    """Fill gaps and replace spikes so that each series has one value per hour. Writes ``repaired_series``."""
    n_partitions = estimate_sort_partitions(
        read_table(spark, data_dir, "hourly_series").filter(_in_range(days))
    )
    repaired = repair_series(
        load_readings(spark, data_dir, days).repartition(n_partitions, *SERIES_KEY),
        SERIES_KEY,
    )
    return OutputStore(spark, out_dir).through_table("repaired_series", repaired)


def hourly_series_validation(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Count raw rows by metric and validation status: kept, superseded, or the rejection reason.

    Distinct hours are tracked in one bitmask per series and day, so no task holds per-reading state.
    """
    raw_df = read_table(spark, data_dir, "hourly_series").withColumn(
        "day", expr("left(period, 10)")
    )
    validated_df = with_rejection_reason(
        repartition_if_small(raw_df, *SERIES_KEY, "day"), days
    )
    hour_bit = expr("if(fault IS NULL, shiftleft(1, int(substr(period, 12))), 0)")
    counts = (
        validated_df.groupBy(*SERIES_KEY, "day", "fault")
        .agg(count("*").alias("count"), bit_or(hour_bit).alias("hours"))
        .groupBy("type_name", "fault")
        .agg(F.sum("count").alias("n_rows"), F.sum(bit_count("hours")).alias("n_hours"))
    )
    status_counts_sql = "if(fault IS NULL, map('kept', n_hours, 'superseded', n_rows - n_hours), map(fault, n_rows))"
    return counts.selectExpr(
        "type_name", f"explode({status_counts_sql}) AS (verdict, n_rows)"
    ).filter("n_rows > 0")


def hourly_series_sorted_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = REPORT_MONTH,
) -> DataFrame:
    """Assign global row numbers ordered by respondent, period and metric.

    Writes ``sorted_readings``, preserving that order across files.
    """
    sort_keys = ["respondent", "period", "type_name"]
    numbered = with_row_number(
        load_readings(spark, data_dir, days), sort_keys, "row_no"
    ).select("row_no", *sort_keys, "value")
    OutputStore(spark, out_dir).write_csv("sorted_readings", numbered)
    return numbered


def metric_route_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = REPORT_MONTH,
) -> DataFrame:
    """Write the ten metrics to ``metrics``, partitioned by metric, and return each one's model type and coverage."""
    readings = load_readings(spark, data_dir, days, *MODEL_BY_METRIC).withColumn(
        "metric", metric_folder()
    )
    stored = OutputStore(spark, out_dir).through_table("metrics", readings, ["metric"])
    metric_stats = (
        summarize_series(stored, SERIES_KEY)
        .groupBy("type_name")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_respondents"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
        )
    )
    model_lookup = create_local_table(
        spark, list(MODEL_BY_METRIC.items()), "type_name string, model string"
    )
    return model_lookup.join(metric_stats, "type_name", "left").fillna(0)


def series_extent(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Summarize each series' length, time span and value range, and whether it is long enough for each backtest."""
    backtest_flags = {
        f"fits_{horizon}": can_backtest(col("n_readings"), horizon)
        for horizon in (SHORT_HOLDOUT, LONG_HOLDOUT)
    }
    return summarize_series(
        load_readings(spark, data_dir, days), SERIES_KEY
    ).withColumns(backtest_flags)


def holdout_split(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Hold out the last 72 readings of each sufficiently long series, and flag the preceding 24 as forecast input."""
    return split_holdout(
        load_readings(spark, data_dir, days), SERIES_KEY, SHORT_HOLDOUT
    )


def sliding_sequences(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Build sliding windows of 24 consecutive values per series, oldest first, with the next value as the target."""
    lags = (f"window[{index}] AS x{index + 1:02d}" for index in range(LAGS))
    samples = build_sliding_windows(load_readings(spark, data_dir, days), SERIES_KEY)
    return samples.selectExpr(
        *SERIES_KEY, "period", "window_start", *lags, "value AS target"
    )


def minmax_scale_global(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Min-max scale each metric to [0, 1] using its range across all respondents."""
    readings_with_range = with_group_range(
        materialize(load_readings(spark, data_dir, days)), "type_name"
    )
    return readings_with_range.select(
        *SERIES_KEY, "period", "value", "lo", "hi", scale(col("value")).alias("scaled")
    )


def minmax_scale_by_series(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Min-max scale each series using only its training range. ``restored`` is the inverse-scaled, clipped value."""
    split_df = split_holdout(
        load_readings(spark, data_dir, days), SERIES_KEY, SHORT_HOLDOUT
    )
    readings_with_range = with_training_range(split_df, SERIES_KEY)
    value = col("value")
    return readings_with_range.select(
        *SERIES_KEY,
        "period",
        "split",
        "value",
        "lo",
        "hi",
        scale(value).alias("scaled"),
        clip(value).alias("restored"),
    )


def day_ahead_error_metrics(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Evaluate each respondent's published day-ahead forecast against its actual demand."""
    readings = load_readings(spark, data_dir, days, DEMAND, DAY_AHEAD)
    pivot_columns = (
        F.max(when(col("type_name") == metric, col("value"))).alias(name)
        for name, metric in (("actual", DEMAND), ("predicted", DAY_AHEAD))
    )
    pairs = readings.groupBy("respondent", "period").agg(*pivot_columns).dropna()
    return error_metrics(
        pairs, ["respondent"], "actual", "predicted"
    ).withColumnRenamed("n", "n_hours")
