"""Tests for URL filter rules and the fallback classifier. All URLs are synthetic."""

import random

import pytest

from signalmill.llm.url_filter import Rule, fit_url_model, classify_urls
from signalmill.sources.tables import create_local_table
from tests.llm.prose import random_words, with_conflicting_columns
from tests.support import collect_sorted_rows


def labelled(seed, n_rows):
    rng, rows = random.Random(seed), []
    for i in range(n_rows):
        words = random_words(rng, 3)
        if i % 2:
            words[rng.randrange(3)] = rng.choice(["casino", "pills", "warez"])
        rows.append(
            (
                "https://{}-{}.example.com/{}/".format(*words)
                + str(rng.randrange(999)),
                i % 2,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_local_table(
            spark, [*labelled(1, 400), (None, 0), ("x", None)], "url string, label int"
        )
    )


def test_classifies_unseen_urls_accurately(spark, model):
    predictions = classify_urls(
        create_local_table(spark, labelled(2, 300), "url string, label int"), model
    )
    assert predictions.filter("(verdict = 'block') = (label = 1)").count() >= 295


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        Rule("allow", "org"),
        Rule("block", "example.org", "/es/"),
        Rule("allow", "example.org", "/es/"),
    ]
    expected = [
        (
            "HTTP://Casino.Example.ORG/en?q=/es/",
            "casino.example.org",
            "/en",
            "org/",
            "allow",
        ),
        (
            "https://example.org/es/#top",
            "example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (
            "https://a.b.example.org/es/X://y",
            "a.b.example.org",
            "/es/X://y",
            "example.org/es/",
            "block",
        ),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        (
            "https://Été-casino.example.com/pills/1",
            "Été-casino.example.com",
            "/pills/1",
            None,
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls = [(i, row[0]) for i, row in enumerate(expected)]
    pages = with_conflicting_columns(
        create_local_table(spark, urls, "n int, url string")
    )
    actual = collect_sorted_rows(
        classify_urls(pages, model, rules),
        "n",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == expected


def test_long_urls_are_not_truncated(spark, model):
    long_url = "https://dolo.example.com/" + "é" * 200_000
    pages = create_local_table(
        spark, [(0, long_url), (1, f"{long_url}/casino/pills/1")], "n int, url string"
    )
    assert collect_sorted_rows(classify_urls(pages, model), "n", "verdict") == [
        (0, "allow"),
        (1, "block"),
    ]


def test_handles_empty_tables(spark, model):
    empty_df = create_local_table(spark, [], "url string, label int")
    assert classify_urls(empty_df, model).count() == 0
    pages = create_local_table(spark, labelled(3, 2), "url string, label int")
    assert (
        collect_sorted_rows(
            classify_urls(pages, fit_url_model(empty_df)), "score", "verdict"
        )
        == [(0.0, "allow")] * 2
    )
