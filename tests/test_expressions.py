import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from signalmill.functions.hashing import draw
from signalmill.functions.text import (
    classify_by_keyword,
    drop_suffix,
    strip_leading_zeros,
    wrap_lines,
)
from signalmill.functions.times import parse_hour, parse_instant, utc_week_start
from signalmill.operators.columns import with_json
from tests.support import at_hour, collect_sorted_rows


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


def assert_expression_results(spark, expression, cases):
    actual_rows = collect_sorted_rows(
        make_texts_df(spark, cases).select("id", expression.alias("value"))
    )
    assert dict(zip(cases, (value for _, value in actual_rows))) == cases


def test_strip_leading_zeros(spark):
    assert_expression_results(
        spark,
        strip_leading_zeros("text"),
        {"001001": "1001", "048100": "48100", "000": "", None: None},
    )


def test_drop_suffix(spark):
    assert_expression_results(
        spark,
        drop_suffix("text", 4),
        {"5 mph": "5", "10 to 15 mph": "10 to 15", "mph": "", None: None},
    )


def test_classify_by_keyword_uses_first_matching_rule(spark):
    label = classify_by_keyword(
        "text", {"TOUCHDOWN": "touchdown", "Penalty": "penalty"}
    )
    assert_expression_results(
        spark,
        label,
        {
            "Penalty, TOUCHDOWN": "touchdown",
            "a Penalty": "penalty",
            "touchdown": None,
            None: None,
        },
    )


def test_draw_matches_reference_hash(spark):
    assert_expression_results(
        spark, draw(col("text").cast("bigint"), 1), {"42": 2707051513}
    )


def test_parse_instant_requires_utc_offset(spark):
    valid_cases = {
        "2024-11-01T14:30:00-05:00": at_hour(19.5),
        "2024-11-01T06:00:00Z": at_hour(6),
        "2024-11-01T06:00Z": at_hour(6),
        "2024-11-01T06:00:00.000+0130": at_hour(4.5),
    }
    invalid_inputs = [
        "2024-11-01T06:00:00",
        "2024-11-31T06:00:00Z",
        "2024-11-01T25:00:00Z",
        "2024-11-01",
        "now",
        "",
        None,
    ]
    assert_expression_results(
        spark, parse_instant("text"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_hour_is_strict(spark):
    invalid_inputs = [
        "2024-11-01T24",
        "2024-11-31T00",
        "2024-11-01T5",
        "2024-11-01T05\n",
        "2024-11-01T05:00",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parse_hour("text"),
        {"2024-11-03T05": at_hour(53)} | dict.fromkeys(invalid_inputs),
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = {
        "2024-11-24T23:59:59Z": date(2024, 11, 18),
        "2024-11-25T00:00:00Z": date(2024, 11, 25),
    }
    assert_expression_results(spark, utc_week_start(parse_instant("text")), cases)


def test_with_json_requires_single_complete_object(spark):
    valid_cases = {
        ' {"a": 1, "b": "é\\u00e9"}\n': (1, "éé"),
        '{"a": [], "b": "x"}': (None, "x"),
        '{"a": 1, "a": 2}': (2, None),
    }
    # Intentionally malformed.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        "{'a': 1}",
        "[{}]",
        "7",
        "null",
        "",
        None,
    ]
    parsed_df = with_json(
        make_texts_df(spark, [*valid_cases, *invalid_inputs]),
        "doc",
        "text",
        "a int, b string",
    )
    docs = [doc for _, doc in sorted(parsed_df.select("id", "doc").collect())]
    assert docs == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def wrap_by_chunks(text: str, width: int) -> list[str]:
    tokens = re.split(
        r"( +)|(?<=[^\W\d_]{2}-)(?=[^\W\d_]{2})", re.sub(r"[\t\n\v\f\r]", " ", text)
    )
    chunks = [token for token in tokens if token]
    lines = []
    while chunks:
        if lines and not chunks[0].strip(" "):
            chunks.pop(0)
        current_line = ""
        while chunks and len(current_line + chunks[0]) <= width:
            current_line += chunks.pop(0)
        if chunks and len(chunks[0]) > width:
            remaining_width = width - len(current_line)
            current_line, chunks[0] = (
                current_line + chunks[0][:remaining_width],
                chunks[0][remaining_width:],
            )
        lines.append(current_line.rstrip(" "))
    return [line for line in lines if line]


@pytest.mark.parametrize("width", [1, 4, 9, 500])
def test_wrap_lines_matches_reference_implementation(spark, width):
    rng = random.Random(width)
    alphabet = [
        "a",
        "bc",
        "é",
        "𝒜𝒜",
        "🌧",
        "7",
        "-",
        "-",
        " ",
        " ",
        "\n",
        "\xa0",
        "\u2028",
        "x" * width,
        " " * width,
    ]
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1500)}
    texts |= {"word " * 30_000, "y" * 20_000}
    assert_expression_results(
        spark,
        wrap_lines("text", width),
        {text: wrap_by_chunks(text, width) for text in texts} | {None: None},
    )
