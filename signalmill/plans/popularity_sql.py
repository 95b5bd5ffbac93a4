"""DuckDB query for brute-force k-NN regression, the only one of the regressors expressible in SQL."""

from signalmill.plans.tracks import AUDIO_FEATURE_COLUMNS
from signalmill.plans.tracks_sql import LABELLED_TRACKS

POPULARITY_KNN = f"""
WITH {LABELLED_TRACKS},
neighbours AS (
    SELECT a.track_id, a.popularity, b.track_id AS neighbour_id, b.popularity AS label,
           sqrt({" + ".join(f"(a.{name} - b.{name}) ^ 2" for name in AUDIO_FEATURE_COLUMNS)}
                + 2 * ((a.genre != b.genre)::INT + (a.artist_name != b.artist_name)::INT)) AS distance,
           row_number() OVER (PARTITION BY a.track_id ORDER BY distance, b.track_id) AS place
    FROM usable a, usable b WHERE a.split = 'test' AND b.split = 'train' QUALIFY place <= 5)
SELECT track_id, popularity, avg(label) AS predicted, arg_min(neighbour_id, place) AS nearest_id,
       max(distance) AS reach
FROM neighbours GROUP BY ALL"""
