import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, spark_partition_id

from signalmill.operators import joins
from signalmill.operators.intervals import merge_intervals
from signalmill.operators.python_rows import flat_map_rows
from signalmill.operators.ranking import (
    MERGE_FAN_IN,
    top_n_rows,
    first_per_key,
    with_row_number,
    top_per_key,
)
from signalmill.operators.reports import (
    approximate_cardinalities,
    column_profile,
    report_grid,
)
from signalmill.session import side_by_side
from tests.support import at_hour, collect_sorted_rows


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_key_with_a_hot_key(spark, limit):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id % 7) AS key", "id")
    ids_by_key = {}
    for key, row_id in reversed(collect_sorted_rows(df)):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = {
        (key, row_id, rank)
        for key, ids in ids_by_key.items()
        for rank, row_id in enumerate(ids[:limit], start=1)
    }
    assert (
        set(collect_sorted_rows(top_per_key(df, ["key"], [desc("id")], limit, "place")))
        == expected
    )
    assert dict(collect_sorted_rows(first_per_key(df, ["key"], ["id"]))) == {
        key: ids[-1] for key, ids in ids_by_key.items()
    }


def test_hot_key_merge_size_is_bounded_by_fan_in(spark, monkeypatch):
    monkeypatch.setattr("signalmill.operators.ranking.shuffle_width", lambda df: 2000)
    df_class, filtered_dfs = type(spark.range(0)), []
    original_where = df_class.where
    monkeypatch.setattr(
        df_class,
        "where",
        lambda *args: filtered_dfs.append(original_where(*args)) or filtered_dfs[-1],
    )
    top_df = top_per_key(
        spark.range(100_000).selectExpr("0 AS key", "id"),
        ["key"],
        ["id"],
        1100,
        "place",
    )
    assert collect_sorted_rows(top_df, "id") == [(row_id,) for row_id in range(1100)]
    assert filtered_dfs[-2].count() <= MERGE_FAN_IN * 1100


def test_adjacent_and_nested_intervals_are_merged(spark):
    hour_ranges = [
        ("a", 0, 50),
        ("a", 1, 2),
        ("a", 1, 2),
        ("a", 30, 31),
        ("a", 50, 51),
        ("a", 51.5, 52),
        ("b", 0, 1),
    ]
    intervals_df = spark.createDataFrame(
        [(key, at_hour(start), at_hour(end)) for key, start, end in hour_ranges],
        ["key", "from", "to"],
    )
    expected = [
        ("a", at_hour(0), at_hour(51), 5),
        ("a", at_hour(51.5), at_hour(52), 1),
        ("b", at_hour(0), at_hour(1), 1),
    ]
    assert (
        collect_sorted_rows(merge_intervals(intervals_df, ["key"], "from", "to"))
        == expected
    )


def test_rows_are_numbered_across_partitions_by_code_point(spark, many_partitions):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("aZ é￮🌧", k=5)) for _ in range(2000)})
    df = spark.createDataFrame(
        [(word,) for word in rng.sample(words, len(words))], "word string"
    )
    numbered_df = with_row_number(df, ["word"], "number", start=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (word, 10 + index) for index, word in enumerate(words)
    ]
    assert collect_sorted_rows(with_row_number(df.limit(0), ["word"], "number")) == []
    assert collect_sorted_rows(top_n_rows(df, ["word"], 2, "place")) == [
        (words[0], 1),
        (words[1], 2),
    ]


def test_row_numbers_are_correct_after_task_retries(spark, many_partitions):
    def fail_on_first_attempt(row_id):
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return [(row_id,)]

    df = flat_map_rows(
        spark.range(0, 2000, 1, 4),
        fail_on_first_attempt,
        ["id"],
        "id bigint",
        rows_per_batch=50,
    )
    assert collect_sorted_rows(with_row_number(df, ["id"], "number", start=0)) == [
        (row_id, row_id) for row_id in range(2000)
    ]


def test_profile_counts_nan_as_missing_and_empty_string_as_present(spark):
    df = spark.createDataFrame(
        [("", float("nan")), (None, float("inf"))], "a string, b double"
    )
    assert collect_sorted_rows(column_profile(df)) == [
        ("a", 0, "string", "categorical", 1, 1),
        ("b", 1, "double", "numeric", 1, 1),
    ]


def test_cardinality_estimates(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 90000) AS many", "'' AS blank", "string(NULL) AS none"
    )
    blank_stats, high_cardinality_stats, null_stats = collect_sorted_rows(
        approximate_cardinalities(df, df.columns)
    )
    assert (blank_stats, null_stats) == (("blank", 300_000, 1), ("none", 0, 0))
    assert high_cardinality_stats[2] == pytest.approx(90_000, rel=0.03)
    for repartitioned_df in (df.distinct().coalesce(1), df.repartition(5, "many")):
        assert collect_sorted_rows(
            approximate_cardinalities(repartitioned_df, ["many"]), "approx_distinct"
        ) == [high_cardinality_stats[2:]]


def test_report_grid_distributes_large_cross_join_across_partitions(spark, capsys):
    assert collect_sorted_rows(
        report_grid(spark.range(2).toDF("a"), spark.range(2).toDF("b"))
    ) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    grid_df = report_grid(spark.range(40).toDF("a"), spark.range(100_001).toDF("b"))
    partition_sizes = [
        size for _, size in grid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 40 * 100_001
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
    grid_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


@pytest.mark.parametrize(("limit", "expected"), [(10_000, True), (100, False)])
def test_broadcast_hint_applies_only_to_small_tables(
    spark, capsys, monkeypatch, limit, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joins.broadcast_if_small(
        spark.range(100_000).selectExpr("id % 100 AS key").distinct()
    ).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == expected


def test_large_lookup_join_distributes_hot_and_null_keys(spark, many_partitions):
    skewed_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            size
            for *_, size in joined_df.groupBy(spark_partition_id(), "key")
            .count()
            .collect()
        )
        < 1000
    )


def test_flat_map_rows_repeats_passthrough_columns(spark):
    df = spark.createDataFrame(
        [("a", [1, 2, 3]), ("b", []), ("c", None), (None, [4])],
        "name string, values array<int>",
    )

    def double_values(values):
        return [] if values is None else [(2 * value,) for value in values]

    doubled_df = flat_map_rows(
        df.coalesce(1), double_values, ["values"], "twice int", rows_per_batch=2
    )
    assert collect_sorted_rows(doubled_df) == [(None, 8), ("a", 2), ("a", 4), ("a", 6)]


def test_concurrent_action_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(lambda: 1 / 0)
