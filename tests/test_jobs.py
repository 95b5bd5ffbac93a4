"""Tests for behavior common to all jobs, query plans and the CLI."""

import re

import pytest

from signalmill.catalog import jobs
from signalmill.cli import main
from signalmill.plans.readings import day_ahead_error_metrics
from signalmill.plans.topics import topic_extreme_posts

# These jobs report on fixed lists of metrics or columns, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "metric_route_split": 10,
    "track_column_profile": 17,
    "category_cardinality_approx": 3,
    "one_hot_vocabulary": 10,
}


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables(spark, tables, name):
    assert len(
        jobs()[name](spark, tables.path).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_metric_and_month_filters_are_pushed_down(spark, sample_dir, capsys):
    day_ahead_error_metrics(spark, sample_dir).explain("formatted")
    [pushed_filters] = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert (
        "In(type_name" in pushed_filters
        and "GreaterThanOrEqual(period,2024-11-01)" in pushed_filters
    )


def test_search_and_sentiment_use_native_expressions_and_equi_joins(
    spark, sample_dir, capsys
):
    topic_extreme_posts(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|is_reply", capsys.readouterr().out
    )


def test_cli_lists_and_runs_jobs(spark, sample_dir, out_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *jobs(),
        "catalogue_csv_scoring",
    ]
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    main(
        [
            "run",
            "metric_route_split",
            "--data",
            sample_dir,
            "--out",
            out_dir,
            "--month",
            "2024-10",
            "--conf",
            timezone_conf,
        ]
    )
    assert spark.read.parquet(f"{out_dir}/result").count() == 10
    with pytest.raises(SystemExit):
        main(["run", "genre_counts", "--data", sample_dir, "--month", "2024-10"])
