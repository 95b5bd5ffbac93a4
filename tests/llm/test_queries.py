"""Query parity tests against DuckDB and end-to-end tests for the corpus pipeline."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

import corpus_pipeline
from signalmill.llm import queries, queries_sql
from signalmill.llm.decontamination import mark_overlaps
from signalmill.llm.tables import SCHEMAS, read_table
from signalmill.sources.tables import create_local_table
from tests.llm.prose import with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows

QUERY_SQL_PAIRS = [
    (queries.vector_duplicates, queries_sql.VECTOR_DUPLICATES),
    (queries.benchmark_overlaps, queries_sql.BENCHMARK_OVERLAPS),
    (queries.license_findings, queries_sql.BASE_LICENSE_PHRASES),
    (queries.source_mix, queries_sql.SOURCE_TARGETS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_queries_match_reference_sql(spark, data_root, folder, query, sql):
    if not Path(data_root, folder).exists():
        pytest.skip("this data set has no copy with odd rows")
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{folder}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(
        query(spark, f"{data_root}/{folder}").select(expected.column_names).toArrow(),
        expected,
    )


def test_pipeline_applies_every_stage(spark, sample_dir, out_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir, out_dir)
    docs, labels, benchmark = (
        read_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    non_toxic_df, high_quality_df, deduped_df, decontaminated_df = (
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (non_toxic_df, high_quality_df, deduped_df, decontaminated_df)
    )

    def retention_rate(input_df, output_df, condition):
        matching_labels = labels.filter(condition)
        return (
            output_df.join(matching_labels, "doc_id").count()
            / input_df.join(matching_labels, "doc_id").count()
        )

    assert (
        retention_rate(docs, non_toxic_df, "toxic = 1") < 0.25
        and retention_rate(docs, non_toxic_df, "toxic = 0") > 0.97
    )
    assert (
        retention_rate(non_toxic_df, high_quality_df, "quality = 0") < 0.1
        and retention_rate(non_toxic_df, high_quality_df, "quality = 1") > 0.97
    )
    assert (
        deduped_df.select("text").distinct().count()
        == deduped_df.count()
        < high_quality_df.count()
    )
    assert mark_overlaps(deduped_df, benchmark).filter("n_hit > 0").count() > 0
    assert (
        mark_overlaps(decontaminated_df, benchmark)
        .filter("n_hit > 0 OR n_chars != length(text)")
        .count()
        == 0
    )
    assert (
        mixed_df.select(decontaminated_df.columns).subtract(decontaminated_df).count()
        == 0
    )
    total_words = F.sum(regexp_count("text", lit(r"\S+")))
    assert mixed_df.agg(total_words).first()[0] == pytest.approx(
        1.5 * decontaminated_df.agg(total_words).first()[0], rel=0.02
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, data_root, name, stage
):
    data_dir = f"{data_root}/sf0.001"
    labelled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    text = (
        labelled_df.filter("quality = 1 AND toxic = 0 AND n_chars > 999")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [
        (None,) * 5,
        (1, "", "", "", 0),
        (2, text, "en", None, None),
        (2, text, "en", None, None),
    ]
    docs = with_conflicting_columns(
        create_local_table(
            spark, [*rows, (3, f"{text} " * 500, None, "a", 1)], SCHEMAS["documents"]
        )
    )
    result = stage(spark, docs, data_dir)
    assert {(2,), (3,)} <= set(collect_sorted_rows(result, "doc_id"))
    assert result.dtypes == docs.dtypes or name == "mixing"


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_local_table(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
