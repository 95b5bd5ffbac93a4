"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labelled
examples and the benchmark. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from signalmill.llm import queries
from signalmill.llm.decontamination import decontaminate
from signalmill.llm.mixing import sample_mixture
from signalmill.llm.near_duplicates import drop_near_duplicates
from signalmill.llm.tables import read_table
from signalmill.operators.partitioning import repartition_if_small
from signalmill.sources.outputs import OutputStore


def _nest_source_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct, so model output cannot overwrite source columns."""
    return repartition_if_small(docs, "doc_id").select(
        "text", struct("*").alias("document")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Scoring uses only the row's text, treating null as empty."""
    scored_df = queries.toxicity_model(spark, sf_dir).score(_nest_source_rows(docs))
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Scoring uses only the row's text, treating null as empty."""
    scored_df = queries.quality_model(spark, sf_dir).score(_nest_source_rows(docs))
    return scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD).select(
        "document.*"
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster, one row per id, and all null-id rows."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Other rows, including those with null text, pass through unchanged.
    """
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length_col="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into the training mix, numbering repeats in ``epoch``. Null counts as a separate source."""
    _, thresholds = queries.plan_word_mix(docs)
    return sample_mixture(docs, thresholds)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet under the stage's name and read back.

    Output goes to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    outputs = OutputStore(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.through_table(name, stage(spark, docs, sf_dir))
    return docs
