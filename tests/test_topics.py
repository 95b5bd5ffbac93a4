"""Tests for text search and sentiment scoring. All posts are synthetic."""

import math
import time

import pytest

from signalmill.operators.search import match_searches
from signalmill.operators.sentiment import score_sentiment
from signalmill.plans.posts import (
    agency_timelines,
    posting_frequency,
    weekly_posting_frequency,
)
from signalmill.plans.topics import (
    scored_topic_content,
    topic_extreme_posts,
    topic_post_lists,
    topic_sentiment_quantiles_approx,
    topic_sentiment_report,
)
from signalmill.sources.tables import SCHEMAS
from tests.support import at_hour, collect_sorted_rows

LEXICON = [
    ("good", 2.0, "word"),
    ("bad", -2.0, "word"),
    ("naïve", -0.1, "word"),
    ("plain", 0.0, "word"),
    ("odd", None, "word"),
    ("very", None, "booster"),
    ("hardly", None, "dampener"),
    ("isn't", None, "negator"),
]


def test_sentiment_rules(spark):
    raw_scores = {
        "good": 2,
        "GOOD": 2,
        "so GOOD": 2.733,
        "NAÏVE one": -0.833,
        '"isn\'t" ... good.': -1.48,
        "isn't a b c good": 2,
        "very very a good": 2 + 0.293 * 0.95 + 0.293 * 0.9,
        "very isn't good": -1.48 - 0.293 * 0.95,
        "very hardly naïve": 0.193 + 0.293 * 0.95,
        "good BUT bad but good": 1 - 3 + 3,
        "good!!!!!!": 2 + 4 * 0.292,
        "bad?": -2,
        "bad???": -2.54,
        "bad????": -2.96,
        "good bad!": 0,
        "good\xa0day plain odd!": 0,
        "?!": 0,
        "": 0,
        "good bad " * 100_000 + "bad": -2,
    }
    posts_df = spark.createDataFrame(
        [*enumerate([*raw_scores, None]), (0, "good")], "id int, text string"
    )
    scored = collect_sorted_rows(
        score_sentiment(
            posts_df, "text", spark.createDataFrame(LEXICON, SCHEMAS["lexicon"])
        )
    )
    assert scored == list(
        enumerate(
            round(score / math.sqrt(score**2 + 15), 4) for score in raw_scores.values()
        )
    )


@pytest.mark.parametrize(("as_phrase", "expected"), [(False, [0, 1]), (True, [0])])
def test_searches_match_whole_words(spark, as_phrase, expected):
    texts = [
        "RAIL-strike, rail strike",
        "a strike by rail",
        "railway strike",
        "ráil strike",
        "strike",
        "",
        None,
    ]
    posts_df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    searches_df = spark.createDataFrame([("Rail  Strike",), ("?",)], "search string")
    matches_df = match_searches(posts_df, "text", searches_df, "search", as_phrase)
    assert collect_sorted_rows(matches_df, "id", "search") == [
        (post_id, "Rail  Strike") for post_id in expected
    ]


def test_post_limits_apply_only_to_timelines_and_post_lists(spark, tables):
    posts = [
        (post_id, "WIRE", "storm", "en", None, at_hour(post_id // 2))
        for post_id in range(5040)
    ]
    tables.add("posts", posts + posts[-50:]).add(
        "watchlist", [("Wire", "agency"), ("mute", "agency"), ("storm", "topic")]
    )
    assert collect_sorted_rows(posting_frequency(spark, tables.path)) == [
        ("mute", 0, 0, 0),
        ("wire", 5040, 720, 30),
    ]
    assert collect_sorted_rows(
        agency_timelines(spark, tables.path), "position", "post_id"
    ) == [(n, 5040 - n) for n in range(1, 5001)]
    assert collect_sorted_rows(
        topic_post_lists(spark, tables.path), "search", "tweet_count", "post_ids"
    ) == [
        ("storm from:mute", 0, ""),
        ("storm from:wire", 1000, ",".join(map(str, range(5039, 4039, -1)))),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    scores = {}
    for agency, topic, score in collect_sorted_rows(
        scored_topic_content(spark, sample_dir), "agency", "topic", "sentiment_score"
    ):
        scores.setdefault((agency, topic), []).append(score)
    estimates = collect_sorted_rows(topic_sentiment_quantiles_approx(spark, sample_dir))
    assert len(estimates) == len(scores)
    for agency, topic, n, *quantiles in estimates:
        assert n == len(scores[agency, topic]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, score in enumerate(scores[agency, topic], start=1)
                if score == estimate
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def add_posts(tables, texts):
    watchlist = [
        ("wire", "agency"),
        ("mute", "agency"),
        ("storm", "topic"),
        ("rail", "topic"),
    ]
    posts = [
        (post_id, "Wire", text, "en", False, at_hour(0))
        for post_id, text in enumerate(texts)
    ]
    return (
        tables.add("watchlist", watchlist)
        .add("lexicon", LEXICON)
        .add("posts", posts + posts[:1])
        .path
    )


def test_topic_mean_sentiment_and_extreme_posts(spark, tables):
    texts = [
        "good storm rail",
        "good storm",
        "good good storm",
        "good storm",
        "bad storm",
        "storm",
        "good news",
    ]
    data_dir = add_posts(tables, texts)
    assert collect_sorted_rows(topic_sentiment_report(spark, data_dir)) == [
        ("wire", "rail", 1, 0.4588),
        ("wire", "storm", 6, pytest.approx((2 * 0.4588 + 0.7184) / 6)),
    ]
    assert collect_sorted_rows(
        topic_extreme_posts(spark, data_dir),
        "topic",
        "side",
        "place",
        "post_id",
        "sentiment_score",
    ) == [
        ("rail", "positive", 1, 0, 0.4588),
        ("storm", "negative", 1, 4, -0.4588),
        ("storm", "positive", 1, 2, 0.7184),
        ("storm", "positive", 2, 0, 0.4588),
        ("storm", "positive", 3, 1, 0.4588),
    ]


def test_long_post_does_not_take_quadratic_time(spark, tables):
    data_dir = add_posts(tables, ["storm rail " + "good bad " * 100_000 + "bad"])
    start = time.monotonic()
    assert (
        collect_sorted_rows(topic_sentiment_report(spark, data_dir), "mean_sentiment")
        == [(-0.4588,)] * 2
    )
    assert time.monotonic() - start < 90


def test_weekly_posting_frequency_zero_fills_inactive_agency_weeks(spark, tables):
    posts = [(1, "WIRE", 71.9, None)] * 2 + [
        (2, "wire", 0, False),
        (3, "wire", 0, True),
        (4, "x", 72, None),
    ]
    tables.add(
        "posts",
        [
            (post_id, agency, "", "de", is_reply, at_hour(hour))
            for post_id, agency, hour, is_reply in posts
        ],
    )
    rates_df = weekly_posting_frequency(
        spark, tables.add("watchlist", [("Wire", "agency")]).path
    )
    assert collect_sorted_rows(rates_df) == [
        ("wire", at_hour(-96).date(), 2, 2 / 7, 2 / 168),
        ("wire", at_hour(72).date(), 0, 0, 0),
    ]
