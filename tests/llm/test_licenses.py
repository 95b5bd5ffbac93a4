"""Tests for license detection on synthetic license notices."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signalmill.llm.license_rules import RULES, Rule
from signalmill.llm.licenses import scan_licenses
from signalmill.llm.queries import BASE_PHRASES
from tests.llm.prose import documents, with_conflicting_columns
from tests.support import collect_sorted_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2.0"],
    "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public Licence": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "Photo: CC BY-NC-SA 4.0, text: CC-BY": ["cc-by-nc-sa", "cc-by"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy": [
        "mit"
    ],
    "the 3-clause BSD License. Tous droits réservés.": [
        "bsd-3-clause",
        "all-rights-reserved",
    ],
    "This is not licensed under the MIT License but under the ISC license.": ["isc"],
    "Please submit license plates; the Apache helicopter had a driving licence.": [],
}


def labels(docs, **options):
    return [
        doc_labels
        for _, doc_labels in collect_sorted_rows(
            scan_licenses(docs, **options), "doc_id", "licenses.label"
        )
    ]


def test_prefers_most_specific_license_rule(spark):
    assert labels(documents(spark, list(NOTICES))) == list(NOTICES.values())


def test_resolves_overlapping_matches_by_containment_priority_and_order(spark):
    rules = [
        Rule("long", "b", "a b c", 1),
        Rule("same words", "b", "a b c", 1),
        Rule("inside", "b", "b", 1),
        Rule("urgent", "c", "c", 2),
        Rule("overlapping", "d", "c d", 0),
    ]
    actual = labels(documents(spark, ["a b c d", "a b c b", "ab c"]), rules=rules)
    assert actual == [
        ["long", "overlapping", "urgent"],
        ["long", "urgent", "inside"],
        ["urgent"],
    ]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: f"{rule.label}:{rule.keyword}")
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    assert rule.keyword in data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(
        " "
    )


def test_handles_edge_case_documents(spark):
    texts = [
        None,
        "",
        "CC by cc, BY",
        "CC by cc, BY",
        "MİT license",
        "word " * 200_000 + "MIT license " * 20_000,
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts)), watched=BASE_PHRASES
    )
    assert collect_sorted_rows(
        scanned_df, "doc_id", "n_words", "mentions.first_word", "score"
    ) == [
        (0, 0, [], 0.0),
        (1, 0, [], 0.0),
        (2, 4, [0, 2], 0.6),
        (3, 4, [0, 2], 0.6),
        (4, 2, [], 0.0),
        (5, 240_000, list(range(200_000, 240_000, 2)), 0.6),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("EvalPython|Arrow|Pandas|Exchange", capsys.readouterr().out)
