"""Tests for the play-by-play and message jobs, using synthetic game data."""

import pytest

from signalmill.plans.messages import message_archive
from signalmill.plans.plays import game_play_counts, latest_two_plays, play_dedupe
from signalmill.streaming.plays import breaking_play_alerts
from tests.support import at_hour, collect_sorted_rows


def make_page_html(*plays: str) -> str:
    rows = "".join(f"<tr><td>{play}</td><td>Penalty</td></tr>" for play in plays)
    return "<table></table>" * 5 + f"<table><tr><th>Play</th></tr>{rows}</table>"


@pytest.fixture
def game(tables) -> str:
    earlier_page = make_page_html("Run", "Punt", "Penalty A")
    later_page = make_page_html(
        "TOUCHDOWN, Penalty", "TOUCHDOWN, Penalty", "", "Run", "Punt"
    )
    return tables.add(
        "play_pages",
        [
            (2, 7, at_hour(0), earlier_page),
            (1, 7, at_hour(1), later_page),
            (3, 8, at_hour(0), None),
        ],
    ).path


def test_play_dedupe_keeps_first_occurrence(spark, game):
    assert collect_sorted_rows(play_dedupe(spark, game)) == [
        (7, "Penalty A", at_hour(0), 2, 3, 1),
        (7, "Punt", at_hour(0), 2, 2, 2),
        (7, "Run", at_hour(0), 2, 1, 2),
        (7, "TOUCHDOWN, Penalty", at_hour(1), 1, 1, 2),
    ]
    assert collect_sorted_rows(game_play_counts(spark, game)) == [
        (7, 2, 4, 1, 1),
        (8, 1, 0, 0, 0),
    ]


def test_breaking_alerts_use_only_latest_two_distinct_plays(spark, game):
    assert collect_sorted_rows(latest_two_plays(spark, game)) == [
        (1, 1, 1, "TOUCHDOWN, Penalty", "touchdown"),
        (1, 2, 4, "Run", None),
        (2, 1, 1, "Run", None),
        (2, 2, 2, "Punt", None),
    ]
    tweet = "TOUCHDOWN, Penalty\n#GameDay\n#PlayByPlay"
    assert collect_sorted_rows(breaking_play_alerts(spark, game)) == [
        (7, tweet, "touchdown", "posted")
    ]


def test_archive_deduplicates_messages_from_both_topics(spark, tables):
    play = (1, "game_plays", 0, at_hour(0), b'{"tweet": "Run", "asset_name": "x"}')
    # The second notice's payload is intentionally truncated.
    notices = [
        (1, "asset_notices", 0, at_hour(1), b'{"asset_name": "Mill"}'),
        (2, "asset_notices", 0, at_hour(2), b'{"asset'),
    ]
    tables.add("broker_log", [play, play, *notices, (1, "other", 0, at_hour(0), b"{}")])
    assert collect_sorted_rows(
        message_archive(spark, tables.path),
        "topic",
        "msg_offset",
        "decoded",
        "tweet",
        "asset_name",
    ) == [
        ("asset_notices", 1, True, None, "Mill"),
        ("asset_notices", 2, False, None, None),
        ("game_plays", 1, True, "Run", None),
    ]
