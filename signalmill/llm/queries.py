"""Queries that run each operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    sha2,
    size,
    sort_array,
)

from signalmill.llm import mixing
from signalmill.llm.decontamination import mark_overlaps
from signalmill.llm.embedding_duplicates import embedding_components
from signalmill.llm.license_rules import Rule
from signalmill.llm.licenses import scan_licenses
from signalmill.llm.main_text import extract_main_text
from signalmill.llm.near_duplicates import near_duplicate_classes
from signalmill.llm.quality import QualityModel, fit_quality
from signalmill.llm.tables import read_table
from signalmill.llm.text import count_whitespace_tokens
from signalmill.llm.token_counts import count_tokens, length_histogram
from signalmill.llm.toxicity import ToxicityModel, fit_toxicity
from signalmill.llm.training import sample_examples
from signalmill.operators.partitioning import repartition_if_small

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

# Every occurrence of these phrases is reported, regardless of other matches in the text.
BASE_PHRASES = (
    Rule("gpl", "gnu", "gnu general public license"),
    Rule("apache", "apache", "apache license"),
    Rule("cc-by", "cc", "cc by"),
    Rule("mit", "license", "mit license"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return sample_examples(read_table(spark, data_dir, "documents"), labels, label_col)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model to predict ``labels.toxic``, excluding held-out documents."""
    return fit_toxicity(_load_training_examples(spark, data_dir, "toxic"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model to predict ``labels.quality``, excluding held-out documents."""
    return fit_quality(_load_training_examples(spark, data_dir, "quality"))


def _select_predictions(
    scored: DataFrame, threshold: float, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        detail_col,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are ``held_out`` from training for evaluation."""
    return _select_predictions(
        toxicity_model(spark, data_dir).score(_read_documents(spark, data_dir)),
        TOXICITY_THRESHOLD,
        "worst_word",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. A quarter of the ids are ``held_out`` from training for evaluation."""
    return _select_predictions(
        quality_model(spark, data_dir).score(_read_documents(spark, data_dir)),
        QUALITY_THRESHOLD,
        "size_difference",
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and what truncation at each length retains.

    The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return length_histogram(
        count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the retained representative."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.9, and its connected component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, with a digest of the matching item ids."""
    return mark_overlaps(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its ``BASE_PHRASES`` matches."""

    def format_labels(*label_cols: str) -> Column:
        return array_join(sort_array(array_distinct(concat(*label_cols))), ",")

    return scan_licenses(_read_documents(spark, data_dir), watched=BASE_PHRASES).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels("mentions.label", "licenses.label").alias("labels"),
        "score",
    )


def plan_word_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return document word counts and per-source sampling thresholds for a budget of ``BUDGET_RATIO`` times all words."""
    sizes = mixing.compute_document_sizes(
        repartition_if_small(docs, "doc_id"), count_whitespace_tokens("text")
    )
    sources = mixing.assign_cyclic_weights(mixing.source_sizes(sizes), SOURCE_WEIGHTS)
    budget = BUDGET_RATIO * (sources.agg(F.sum("source_size")).first()[0] or 0)
    return sizes, mixing.compute_sampling_thresholds(
        sizes, mixing.allocate_budget(sources, budget, MAX_EPOCHS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    copy_counts = mixing.with_copy_counts(
        *plan_word_mix(read_table(spark, data_dir, "documents"))
    )
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
