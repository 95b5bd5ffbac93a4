"""Detect license notices with prioritized signature rules, using built-in Spark functions and no shuffle.

Each text is tokenized into words. A keyword prefilter selects the candidate rules, and each candidate returns the
word spans it matches. A detection nested in another of equal or higher priority is then suppressed, so that
"GNU Lesser General Public License" does not also count as "General Public License".
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    concat,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from signalmill.llm.license_rules import RULES, Rule
from signalmill.llm.text import words
from signalmill.operators.columns import let, with_struct_fields

DETECTIONS_TYPE = "array<struct<first_word bigint, last_word bigint, label string, priority int, confidence double>>"
_RULES_TYPE = "array<struct<label string, keyword string, pattern string, priority int, confidence double, rank int>>"


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _build_rule_array(rules: Sequence[Rule]) -> Column:
    """Build an array of rules by descending priority. Patterns consume the leading space and match whole words only."""
    sorted_rules = sorted(rules, key=lambda rule: -rule.priority)
    rows = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "rank": i}
        for i, rule in enumerate(sorted_rules)
    ]
    return _typed_literal(rows, _RULES_TYPE)


def _match_rule(text: Column, rule: Column) -> Column:
    """Return all detections for one rule by wrapping matches in angle brackets and reading their word positions."""

    def marker_positions(tokens: Column, marker: str) -> Column:
        return array_compact(
            transform(tokens, lambda word, i: when(word.contains(marker), i - 1))
        )

    def build_detection(first: Column, last: Column) -> Column:
        return struct(
            first,
            -last,
            rule["rank"],
            struct(first, last, *(rule[name] for name in output_fields)),
        )

    output_fields = ("label", "priority", "confidence")
    marked_tokens = split(regexp_replace(text, rule["pattern"], lit(" <$1>")), " ")
    matches = let(
        marked_tokens,
        lambda tokens: zip_with(
            marker_positions(tokens, "<"),
            marker_positions(tokens, ">"),
            build_detection,
        ),
    )
    return matches.cast(
        f"array<struct<a int, b int, c int, detection {DETECTIONS_TYPE[6:-1]}>>"
    )


def detect_licenses(tokens: Column, rules: Sequence[Rule]) -> Column:
    """Return all rule matches in a word array, sorted by start, then longest span, highest priority and rule order."""

    def detect_for_keywords(matched_keywords: Column) -> Column:
        def apply_rules(text: Column) -> Column:
            matching_rules = F.filter(
                _build_rule_array(rules),
                lambda rule: array_contains(matched_keywords, rule["keyword"])
                & regexp_like(text, rule["pattern"]),
            )
            return sort_array(
                flatten(transform(matching_rules, lambda rule: _match_rule(text, rule)))
            )["detection"]

        padded_text = concat(lit(" "), array_join(tokens, " "), lit(" "))
        return when(
            size(matched_keywords) > 0, let(padded_text, apply_rules)
        ).otherwise(array().cast(DETECTIONS_TYPE))

    keywords = _typed_literal(sorted({rule.keyword for rule in rules}), "array<string>")
    return let(array_intersect(tokens, keywords), detect_for_keywords)


def suppress_nested_detections(detections: Column, max_priority: int) -> Column:
    """Keep the first detection per label that is not nested in another of equal or higher priority.

    ``detections`` must be sorted. A single pass tracks, for each priority, the maximum end position of the
    detections seen at that priority or higher.
    """

    def accumulate(acc: Column, detection: Column) -> Column:
        is_nested = acc["reach"][detection["priority"]] >= detection["last_word"]
        skip_label = detection["label"].isNull() | array_contains(
            acc["kept"]["label"], detection["label"]
        )
        retained = when(is_nested | skip_label, acc["kept"]).otherwise(
            array_append(acc["kept"], detection)
        )
        max_ends = transform(
            acc["reach"],
            lambda end, priority: greatest(
                end, when(priority <= detection["priority"], detection["last_word"])
            ),
        )
        return struct(max_ends.alias("reach"), retained.alias("kept"))

    initial_state = _typed_literal(
        {"reach": [-1] * (max_priority + 1), "kept": []},
        f"reach array<bigint>, kept {DETECTIONS_TYPE}",
    )
    return aggregate(detections, initial_state, accumulate, lambda acc: acc["kept"])


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    watched: Sequence[Rule] = (),
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each row and add license detection columns. Word positions are zero-based.

    - ``n_words``: the word count, where a word is a run of ASCII letters, digits and non-ASCII characters.
    - ``licenses``: the first unsuppressed detection per label. Ties on the same span go to the higher priority,
      then the earlier rule.
    - ``mentions``: all matches of the ``watched`` rules, without suppression.
    - ``score``: the maximum confidence across ``licenses`` and ``mentions``, or 0 if both are empty.

    Null or empty text has no words and no detections. Duplicate rows get identical results.
    """

    def build_result(tokens: Column) -> Column:
        licenses = suppress_nested_detections(
            detect_licenses(tokens, rules),
            max((rule.priority for rule in rules), default=0),
        )
        n_words = size(tokens).cast("bigint")
        return struct(
            n_words.alias("n_words"),
            licenses.alias("licenses"),
            detect_licenses(tokens, watched).alias("mentions"),
        )

    confidences = concat("licenses.confidence", "mentions.confidence", array(lit(0.0)))
    return with_struct_fields(docs, let(words(text_col), build_result)).withColumn(
        "score", array_max(confidences)
    )
