"""Tests for source mixing against a reference that sorts each source's documents by hash."""

import random
from itertools import accumulate

from pyspark.sql.functions import col, explode, expr, lit, shiftrightunsigned, xxhash64

from signalmill.llm import mixing
from signalmill.llm.text import count_whitespace_tokens
from signalmill.sources.tables import create_local_table
from tests.llm.prose import documents, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, source string, size bigint"


def compute_thresholds(docs, budget, weights=(5, 2, 1)):
    sizes = mixing.compute_document_sizes(docs, col("size"))
    targets = mixing.allocate_budget(
        mixing.assign_cyclic_weights(mixing.source_sizes(sizes), weights), budget, 2
    )
    return mixing.compute_sampling_thresholds(sizes, targets)


def test_redistributes_unused_budget_from_capped_sources(spark):
    docs = create_local_table(
        spark,
        [(1, "B", 10), (2, "a", 40), (3, "é", 100), (4, None, 1000), (5, "", 0)],
        SCHEMA,
    )
    assert collect_sorted_rows(
        compute_thresholds(docs, 800), "source", "weight", "target"
    ) == [
        (None, 2.0, 500.0),
        ("", 5.0, 0.0),
        ("B", 2.0, 20.0),
        ("a", 1.0, 80.0),
        ("é", 5.0, 200.0),
    ]


def test_thresholds_select_hash_ordered_prefix_closest_to_target(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot"] * 8 + ["cold", None]), rng.randint(1, 500))
        for doc_id in range(30_000)
    ]
    sizes = mixing.compute_document_sizes(
        create_local_table(spark, rows, SCHEMA), col("size")
    )
    targets = mixing.source_sizes(sizes).withColumn(
        "share", explode(lit([0.2, 0.7, 1.4]))
    )
    thresholds = mixing.compute_sampling_thresholds(
        sizes, targets.withColumn("target", expr("round(share * source_size)"))
    )
    sampling_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1).alias("draw")

    for fraction in (0.2, 0.7, 1.4):
        mixed_df = mixing.with_copy_counts(
            sizes, thresholds.filter(col("share") == fraction)
        )
        sorted_rows = collect_sorted_rows(
            mixed_df.select(sampling_hash, "source", "size", "target", "copies")
        )
        for source in ("hot", "cold", None):
            _, _, doc_sizes, [target, *_], copies = zip(
                *(row for row in sorted_rows if row[1] == source)
            )
            epochs, remainder = divmod(int(target), sum(doc_sizes))
            prefix_sums = list(accumulate(doc_sizes, initial=0))
            n_extra = min(
                range(len(prefix_sums)),
                key=lambda n: (abs(prefix_sums[n] - remainder), -n),
            )
            assert list(copies) == [epochs + (i < n_extra) for i in range(len(copies))]


def test_handles_edge_case_rows(spark, many_partitions):
    rows = [
        (None, "a", 5),
        (None, "a", 5),
        (1, None, None),
        (2, "b", 10),
        (2, "b", 10),
        (3, "b", -4),
    ]
    docs = with_conflicting_columns(create_local_table(spark, rows, SCHEMA))
    mixed_df = mixing.sample_mixture(docs, compute_thresholds(docs, 40, weights=[1]))
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == [
        (None, 1),
        (None, 1),
        (None, 2),
        (None, 2),
        (2, 1),
        (2, 1),
        (3, 1),
    ]
    empty_df = create_local_table(spark, [], SCHEMA)
    assert (
        mixing.sample_mixture(empty_df, compute_thresholds(empty_df, 10)).count() == 0
    )


def test_token_count_splits_on_ascii_whitespace_only(spark):
    docs = documents(
        spark, [None, "", " a\tb\x0bc\r\n", "a\N{NO-BREAK SPACE}b", "w " * 10**6]
    )
    assert [
        size
        for _, size in collect_sorted_rows(
            docs.select("doc_id", count_whitespace_tokens("text"))
        )
    ] == [0, 0, 3, 1, 10**6]
