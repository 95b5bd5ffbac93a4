"""DuckDB queries for the music catalogue jobs."""

from signalmill.plans.tracks import AUDIO_FEATURE_COLUMNS

_AUDIO_FEATURES = ", ".join(AUDIO_FEATURE_COLUMNS)
_COLUMN_TYPES = (
    dict.fromkeys(("track_id", "unnamed_0", "unnamed_0_1"), "bigint")
    | dict.fromkeys(("genre", "artist_name", "track_name"), "string")
    | dict.fromkeys(("popularity", *AUDIO_FEATURE_COLUMNS), "double")
)


def _nan_to_null(column: str) -> str:
    """Replace NaN with NULL using a string match, because DuckDB's ``isnan`` can miss a NaN in a Parquet file."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


LABELLED_TRACKS = f"""
checked AS (
    SELECT *, [{_AUDIO_FEATURES}] AS sounds, ('0x' || md5('1:' || track_id)[:8])::BIGINT AS draw,
           (genre IN ('Comedy', 'World', $$Children's Music$$, $$'Children's Music'$$)) IS TRUE AS excluded,
           (genre IS NULL)::INT + (artist_name IS NULL)::INT
               + len([1 FOR number IN [popularity, {_AUDIO_FEATURES}] IF isfinite(number) IS NOT TRUE])::INT AS n_missing
    FROM tracks),
usable AS (
    SELECT *, if(draw < 0.3 * 2 ^ 32, 'test', 'train') AS split FROM checked WHERE NOT excluded AND n_missing = 0)"""

_VOCABULARY = f"""{LABELLED_TRACKS},
entries AS (
    SELECT track_id, popularity, unnest(range(12)) AS column_no,
           unnest({[*AUDIO_FEATURE_COLUMNS, "genre", "artist_name"]}) AS source_column,
           unnest({list(AUDIO_FEATURE_COLUMNS)} || ['genre_' || genre, 'artist_name_' || artist_name]) AS feature_name,
           unnest(sounds || [1, 1]) AS feature_value
    FROM usable),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY column_no, feature_name) - 1 AS feature_index, feature_name, source_column,
           count(*) FILTER (feature_value != 0) AS n_nonzero
    FROM entries GROUP BY column_no, feature_name, source_column)"""

TRACK_CSV_INGEST = f"""
SELECT track_id, unnamed_0, unnamed_0_1, nullif(COLUMNS(['genre', 'artist_name', 'track_name']), ''),
       {", ".join(f"{_nan_to_null(name)} AS {name}" for name in ("popularity", *AUDIO_FEATURE_COLUMNS))}
FROM tracks"""

TRACK_CLEANING = f"""
WITH {LABELLED_TRACKS}
SELECT track_id, genre,
       CASE WHEN excluded THEN 'excluded_genre' WHEN n_missing > 0 THEN 'incomplete' ELSE 'kept' END AS verdict,
       n_missing
FROM checked"""

TRACK_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           if(data_type = 'string', 'categorical', 'numeric') AS kind,
           count({_nan_to_null(name) if data_type == "double" else name}) AS n_present,
           count(*) - n_present AS n_missing
    FROM tracks""" for position, (name, data_type) in enumerate(_COLUMN_TYPES.items()))

GENRE_COUNTS = f"WITH {LABELLED_TRACKS} SELECT genre, count(*) AS n_tracks, excluded FROM checked GROUP BY ALL"

SOUNDTRACK_SAMPLE = f"""
WITH {LABELLED_TRACKS}
SELECT track_id, (row_number() OVER (ORDER BY draw, track_id))::INT AS draw_no, genre, track_name
FROM checked WHERE genre = 'Soundtrack' QUALIFY draw_no <= 10"""

TRAIN_TEST_SPLIT = (
    f"WITH {LABELLED_TRACKS} SELECT track_id, split, popularity FROM usable"
)

ONE_HOT_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

TRACK_FEATURE_MATRIX = f"""
WITH {_VOCABULARY}
SELECT track_id, feature_index, feature_value, popularity
FROM entries JOIN vocabulary USING (feature_name) WHERE feature_value != 0"""
