"""Tests for invalid UTF-8 handling, using deliberately corrupted synthetic text."""

import pytest

from signalmill.llm.batches import map_texts
from signalmill.llm.decontamination import decontaminate
from signalmill.llm.main_text import extract_main_text
from signalmill.llm.near_duplicates import SimilarityConfig
from signalmill.sources.tables import create_local_table
from tests.support import collect_sorted_rows

TEXTS = [
    b"caf\xe9 \xff\xfe one two three leaked answer four \xe2\x82",
    "café".encode(),
    None,
]


@pytest.fixture
def damaged(spark):
    binary_df = create_local_table(
        spark, list(enumerate(TEXTS)), "doc_id bigint, text binary"
    )
    return binary_df.selectExpr("doc_id", "CAST(text AS string) AS text")


def test_invalid_bytes_decode_as_question_marks_without_affecting_other_rows(damaged):
    actual = collect_sorted_rows(
        extract_main_text(damaged, html_col="text"), "doc_id", "text"
    )
    assert actual == [
        (0, "caf? ?? one two three leaked answer four ??"),
        (1, "café"),
        (2, ""),
    ]


def test_computes_signatures_for_invalid_utf8(damaged):
    signature = map_texts(
        "text", lambda: SimilarityConfig().sign, "weight double, bands array<bigint>"
    )
    assert collect_sorted_rows(damaged.select("doc_id", signature["weight"])) == [
        (0, 3.0),
        (1, 1.0),
        (2, 0.0),
    ]


def test_decontaminate_uses_correct_offsets_after_invalid_bytes(spark, damaged):
    cleaned_df = decontaminate(
        damaged,
        create_local_table(
            spark, [(1, "Leaked answer")], "item_id bigint, text string"
        ),
    )
    expected = [TEXTS[0].replace(b"leaked answer", b""), *TEXTS[1:]]
    assert collect_sorted_rows(
        cleaned_df.selectExpr("doc_id", "CAST(text AS binary)")
    ) == list(enumerate(expected))
