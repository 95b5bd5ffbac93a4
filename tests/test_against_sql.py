"""Compare each job's output with its DuckDB reference query, where one exists."""

from pathlib import Path

import pytest

from signalmill.catalog import jobs
from tests.support import assert_same_table, run_sql, get_sql_statements


def assert_job_matches_sql(spark, data_dir, job_name):
    expected = run_sql(data_dir, get_sql_statements()[job_name])
    assert len(expected) > 0
    assert_same_table(jobs()[job_name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_sql_on_edge_cases_with_large_table_plans(
    spark, data_root, many_partitions, name
):
    if not Path(data_root, "odd").exists():
        pytest.skip("this data set has no copy with odd rows")
    assert_job_matches_sql(spark, f"{data_root}/odd", name)
