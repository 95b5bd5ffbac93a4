from signalmill.functions.times import DateRange, Month
from signalmill.operators.series import repair_series, build_sliding_windows
from signalmill.plans.readings import (
    holdout_split,
    hourly_series_ingest,
    hourly_series_repair,
    hourly_series_sorted_export,
    hourly_series_validation,
    load_readings,
    minmax_scale_by_series,
    minmax_scale_global,
    series_extent,
)
from tests.support import at_hour, make_series_rows, collect_sorted_rows


def test_every_raw_row_is_accounted_for(spark, tables, out_dir):
    period = "2024-11-30T23"
    revisions = [
        (period, "A", "", value, at_hour(fetch_hour))
        for value, fetch_hour in [("50", 1), ("9", 2), ("10", 2), ("n/a", 3)]
    ]
    invalid_rows = [
        (period, None, "", "x", at_hour(0)),
        ("2024-11-31T00", "A", "", "1", at_hour(0)),
        ("2024-12-01T00", "A", "", "7", at_hour(0)),
    ]
    tables.add("hourly_series", revisions + invalid_rows)
    assert dict(
        collect_sorted_rows(
            hourly_series_validation(spark, tables.path), "verdict", "n_rows"
        )
    ) == {
        "kept": 1,
        "superseded": 2,
        "bad_value": 1,
        "missing_key": 1,
        "bad_period": 1,
        "out_of_range": 1,
    }
    assert collect_sorted_rows(hourly_series_ingest(spark, tables.path, out_dir)) == [
        ("A", "", at_hour(719), 10)
    ]
    rejection_reasons = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/rejected_rows"), "fault"
    )
    assert rejection_reasons == [("bad_period",), ("bad_value",), ("missing_key",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/out_of_range"), "day", "n_rows"
    ) == [(at_hour(720).date(), 1)]


def test_out_of_range_rows_are_counted_but_not_ingested(spark, tables, out_dir):
    year_rows = make_series_rows("A", "Demand", range(8760), range(-4000, 4760))
    tables.add(
        "hourly_series",
        [*year_rows, ("2024-06-01T00", None, "Demand", "n/a", at_hour(0))],
    )
    assert hourly_series_ingest(spark, tables.path, out_dir).count() == 720
    assert spark.read.parquet(f"{out_dir}/rejected_rows").count() == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/out_of_range").selectExpr("sum(n_rows)")
    ) == [(8761 - 720,)]


def test_gaps_and_spikes_are_interpolated(spark, tables):
    tables.add(
        "hourly_series",
        make_series_rows("A", "x", [900, 1, 2, -900, 8, 3], [0, 2, 3, 4, 6, 7]),
    )
    repaired_df = hourly_series_repair(
        spark, tables.add("hourly_series", make_series_rows("B", "x", [5, 5, 99])).path
    )
    assert collect_sorted_rows(
        repaired_df, "respondent", "period", "status", "raw_value", "value"
    ) == [
        ("A", at_hour(0), "spike", 900, 1),
        ("A", at_hour(1), "missing", None, 1),
        ("A", at_hour(2), "kept", 1, 1),
        ("A", at_hour(3), "kept", 2, 2),
        ("A", at_hour(4), "spike", -900, 4),
        ("A", at_hour(5), "missing", None, 6),
        ("A", at_hour(6), "kept", 8, 8),
        ("A", at_hour(7), "kept", 3, 3),
        *(
            ("B", at_hour(hour), "kept", value, value)
            for hour, value in enumerate([5, 5, 99])
        ),
    ]


def test_global_minmax_scales_each_metric_across_respondents(spark, tables):
    tables.add(
        "hourly_series",
        make_series_rows("A", "x", [10, 20])
        + make_series_rows("B", "x", [50])
        + make_series_rows("B", "flat", [7]),
    )
    scaled_rows = collect_sorted_rows(
        minmax_scale_global(spark, tables.path), "value", "lo", "hi", "scaled"
    )
    assert scaled_rows == [
        (7, 7, 7, 0),
        (10, 10, 50, 0),
        (20, 10, 50, 0.25),
        (50, 10, 50, 1),
    ]


def test_rerun_overwrites_only_its_month_partition(spark, tables, out_dir):
    tables.add("hourly_series", make_series_rows("A", "Demand", [1, 2], hours=[0, 720]))
    for month in map(Month.parse, ("2024-11", "2024-12", "2024-11")):
        hourly_series_ingest(spark, tables.path, out_dir, month)
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/readings"), "month", "metric", "day", "value"
    )
    assert stored_rows == [
        ("2024-11", "demand", at_hour(0).date(), 1),
        ("2024-12", "demand", at_hour(720).date(), 2),
    ]


def test_date_range_can_span_months_and_is_end_exclusive(spark, tables):
    tables.add(
        "hourly_series",
        make_series_rows("A", "Demand", range(4), hours=[695, 696, 743, 744]),
    )
    extent_df = series_extent(
        spark, tables.path, DateRange.parse("2024-11-30/2024-12-02")
    )
    assert collect_sorted_rows(
        extent_df, "n_readings", "first_period", "last_period"
    ) == [(2, at_hour(696), at_hour(743))]


def test_export_is_globally_sorted_in_filename_order(
    spark, sample_dir, tmp_path, many_partitions
):
    n_rows = hourly_series_sorted_export(spark, sample_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "sorted_readings").glob("*.csv"))
    row_numbers = [
        int(row.split(",")[0])
        for file in files
        for row in file.read_text().splitlines()[1:]
    ]
    assert len(files) > 1 and row_numbers == list(range(1, n_rows + 1))


def test_holdout_counts_readings_not_hours(spark, tables):
    tables.add(
        "hourly_series",
        make_series_rows("short", "Demand", range(96))
        + make_series_rows("gappy", "Demand", range(97), range(0, 194, 2)),
    )
    rows = collect_sorted_rows(
        holdout_split(spark, tables.path),
        "value",
        "respondent",
        "step",
        "in_start_window",
        "holdout_start",
    )
    assert rows == [
        (n, "gappy", n - 24 if n > 24 else None, 1 <= n <= 24, at_hour(50))
        for n in range(97)
    ]


def test_minmax_scaling_is_fit_on_training_data_only(spark, tables):
    tables.add(
        "hourly_series",
        make_series_rows("A", "Demand", [10] + [20] * 24 + [30] * 72)
        + make_series_rows("B", "Demand", [5] * 25 + [3] * 72),
    )
    scaled_df = (
        minmax_scale_by_series(spark, tables.path)
        .select("value", "scaled", "restored")
        .distinct()
    )
    assert collect_sorted_rows(scaled_df) == [
        (3, -2, 5),
        (5, 0, 5),
        (10, 0, 10),
        (20, 1, 20),
        (30, 2, 20),
    ]


def test_sliding_windows_ignore_time_gaps(spark):
    readings_df = spark.createDataFrame(
        [("a", at_hour(n * n), float(n)) for n in range(1, 6)],
        "k string, period timestamp, value double",
    )
    windows = collect_sorted_rows(
        build_sliding_windows(readings_df, ["k"], lags=3),
        "window_start",
        "window",
        "value",
    )
    assert windows == [(at_hour(1), [1, 2, 3], 4), (at_hour(4), [2, 3, 4], 5)]


def test_repair_parallelism_scales_with_input_size(spark, tables, monkeypatch):
    tables.add(
        "hourly_series",
        [
            row
            for respondent_id in range(400)
            for row in make_series_rows(str(respondent_id), "x", range(10))
        ],
    )
    monkeypatch.setattr("signalmill.operators.partitioning.SORTED_ROWS_PER_TASK", 50)
    monkeypatch.setattr("signalmill.plans.readings.PULLED_BYTES_PER_TASK", 64)
    repaired_df = hourly_series_repair(spark, tables.path)
    assert repaired_df.count() == 4000 and len(repaired_df.inputFiles()) > 64
    assert (
        load_readings(spark, tables.path, Month.parse("2024-11")).rdd.getNumPartitions()
        > 32
    )


def test_repair_sorts_once_before_generating_missing_hours(spark, capsys):
    rows = [("a", at_hour(0), 0.0), ("a", at_hour(700), 700.0)]
    repaired_df = repair_series(
        spark.createDataFrame(rows, "k string, period timestamp, value double"), ["k"]
    )
    repaired_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and plan.index("Generate") < plan.index("Sort [")
    assert collect_sorted_rows(repaired_df, "period", "value") == [
        (at_hour(hour), hour) for hour in range(701)
    ]


def test_validation_counts_all_hours_without_grouping_by_period(spark, tables, capsys):
    month_rows = make_series_rows("A", "x", range(720))
    validation_df = hourly_series_validation(
        spark, tables.add("hourly_series", month_rows + month_rows[::7]).path
    )
    validation_df.explain()
    grouping_keys = [
        line.split("functions=")[0]
        for line in capsys.readouterr().out.splitlines()
        if "keys=" in line
    ]
    assert grouping_keys and not any("period" in keys for keys in grouping_keys)
    assert collect_sorted_rows(validation_df) == [
        ("x", "kept", 720),
        ("x", "superseded", 103),
    ]
