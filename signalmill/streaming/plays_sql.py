"""DuckDB reference queries for the output of the play streams after all pages are processed."""

from signalmill.plans.plays_sql import LATEST_TWO_PLAYS, PLAYS

STREAM_PLAY_PUBLISH = f"""
WITH {PLAYS} SELECT tweet, type, count(DISTINCT page_id) AS n_messages FROM plays WHERE type IS NOT NULL GROUP BY ALL"""

PLAY_ALERTS = f"""
WITH {PLAYS}
SELECT DISTINCT gamecode, tweet, type, if(length(tweet) > 280, 'refused', 'posted') AS status
FROM plays WHERE type IS NOT NULL"""

BREAKING_PLAY_ALERTS = f"""{PLAY_ALERTS}
AND (page_id, row_idx) IN (SELECT (page_id, row_idx) FROM ({LATEST_TWO_PLAYS}))"""
