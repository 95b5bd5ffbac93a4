"""Tests for benchmark decontamination against a brute-force n-gram overlap reference."""

import random

import pytest

from signalmill.llm.decontamination import OverlapConfig, decontaminate, mark_overlaps
from signalmill.sources.tables import create_local_table
from tests.llm.prose import documents, random_words, with_conflicting_columns, words_of
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, texts):
    return create_local_table(
        spark, list(enumerate(texts)), "item_id bigint, text string"
    )


def brute_force_overlap(text, items, config):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        size = config.window(len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "limits", [OverlapConfig(), OverlapConfig(6, 0.7), OverlapConfig(shard_bytes=300)]
)
def test_overlaps_match_brute_force_on_small_vocabulary(spark, limits):
    rng = random.Random(1)
    items = [
        None,
        "",
        "É",
        *(" ".join(rng.choices("ab", k=rng.randint(6, 25))) for _ in range(25)),
    ]
    items += items[-2:]
    texts = [
        rng.choice([" ", ", "]).join(rng.choices("aaaabbbbABcÉé", k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    overlaps = mark_overlaps(documents(spark, texts), benchmark(spark, items), limits)
    expected = [
        (doc_id, *brute_force_overlap(text, items, limits))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(overlaps, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )

    cleaned = dict(
        collect_sorted_rows(
            decontaminate(documents(spark, texts), benchmark(spark, items), limits)
        )
    )
    assert all(
        brute_force_overlap(text, items, limits)[1] == 0 for text in cleaned.values()
    )
    assert all(
        cleaned[doc_id] == texts[doc_id]
        for doc_id, _, n_hit, _ in expected
        if not n_hit
    )
    assert all(
        len(words_of(cleaned[doc_id])) == n_words - n_hit
        for doc_id, n_words, n_hit, _ in expected
        if doc_id in cleaned
    )


def test_removes_matched_spans_and_drops_unrecoverable_documents(
    spark, many_partitions
):
    filler = "Été " * 30
    texts = [
        f"{filler}«x» {BENCHMARK_ITEM.upper()}. End",
        f"Only {BENCHMARK_ITEM}",
        f"{filler}red {BENCHMARK_ITEM} fox",
        filler,
        None,
        filler,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts).selectExpr("*", "-1L AS n_chars")
    )
    cleaned_df = decontaminate(
        docs, benchmark(spark, [BENCHMARK_ITEM, "red fox"]), length_col="n_chars"
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, f"{filler}«x» . End", 129),
        (3, filler, -1),
        (4, None, -1),
        (5, filler, -1),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = " ".join(random_words(random.Random(2), 500_000))
    rows = [
        (None, None),
        (1, ""),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, f"{long_text} {BENCHMARK_ITEM}"),
        (4, "red"),
        (5, "fox"),
        (6, "red fox"),
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    ).coalesce(1)
    items = create_local_table(
        spark,
        [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (None, "red fox")],
        "item_id bigint, text string",
    )
    assert collect_sorted_rows(
        mark_overlaps(docs, items),
        "doc_id",
        "n_words",
        "n_hit",
        "longest_match",
        "item_ids",
    ) == [
        (None, 0, 0, 0, []),
        (1, 0, 0, 0, []),
        (2, 12, 12, 12, ["10", "9"]),
        (2, 12, 12, 12, ["10", "9"]),
        (3, 500_012, 12, 12, ["10", "9"]),
        (4, 1, 0, 0, []),
        (5, 1, 0, 0, []),
        (6, 2, 2, 2, []),
    ]
    assert decontaminate(docs, benchmark(spark, [])).count() == len(rows)
    assert decontaminate(documents(spark, []), items).count() == 0
