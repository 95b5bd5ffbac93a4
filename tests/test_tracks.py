"""Tests for cleaning, sampling and encoding a catalogue of synthetic tracks."""

import math
from hashlib import md5

import pytest

from signalmill.plans import tracks
from tests.support import collect_sorted_rows


def make_track(
    track_id: int, genre: str | None, artist: str = "Ann", **overrides: float | None
) -> dict:
    row = {
        "track_id": track_id,
        "genre": genre,
        "artist_name": artist,
        "popularity": 10.0 * track_id,
    }
    return row | dict.fromkeys(tracks.AUDIO_FEATURE_COLUMNS, 0.0) | overrides


@pytest.fixture
def catalogue(tables) -> str:
    valid = [
        make_track(1, "comedy", tempo=90.0),
        make_track(2, "Rock", "Bo", tempo=80.0, energy=0.5),
    ]
    invalid = [
        make_track(3, "Comedy", tempo=None),
        make_track(4, None, energy=math.nan),
        make_track(5, "Jazz", popularity=math.inf),
    ]
    return tables.add("tracks", valid + invalid).path


def test_cleaning_assigns_a_status_to_every_track(spark, catalogue):
    assert collect_sorted_rows(tracks.track_cleaning(spark, catalogue)) == [
        (1, "comedy", "kept", 0),
        (2, "Rock", "kept", 0),
        (3, "Comedy", "excluded_genre", 1),
        (4, None, "incomplete", 2),
        (5, "Jazz", "incomplete", 1),
    ]


def test_one_hot_features_follow_audio_features_in_code_point_order(spark, catalogue):
    audio_features = [
        (index, name, name, {"energy": 1, "tempo": 2}.get(name, 0))
        for index, name in enumerate(tracks.AUDIO_FEATURE_COLUMNS)
    ]
    assert collect_sorted_rows(tracks.one_hot_vocabulary(spark, catalogue)) == [
        *audio_features,
        (10, "genre_Rock", "genre", 1),
        (11, "genre_comedy", "genre", 1),
        (12, "artist_name_Ann", "artist_name", 1),
        (13, "artist_name_Bo", "artist_name", 1),
    ]
    assert collect_sorted_rows(tracks.track_feature_matrix(spark, catalogue)) == [
        *((1, *entry, 10) for entry in [(8, 90), (11, 1), (12, 1)]),
        *((2, *entry, 20) for entry in [(3, 0.5), (8, 80), (10, 1), (13, 1)]),
    ]


def test_sample_selects_ten_lowest_hashes_in_genre(spark, tables):
    tables.add(
        "tracks",
        [
            make_track(track_id, "Soundtrack" if track_id % 2 else "soundtrack")
            for track_id in range(60)
        ],
    )
    expected_ids = sorted(
        range(1, 60, 2), key=lambda track_id: md5(f"1:{track_id}".encode()).hexdigest()
    )[:10]
    assert collect_sorted_rows(
        tracks.soundtrack_sample(spark, tables.path), "draw_no", "track_id"
    ) == list(enumerate(expected_ids, 1))
