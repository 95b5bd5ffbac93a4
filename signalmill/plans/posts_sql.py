"""DuckDB queries equivalent to the posting frequency jobs."""

AGENCY_POSTS = """
agencies AS (SELECT DISTINCT lower(term) AS agency FROM watchlist WHERE kind = 'agency'),
agency_posts AS (
    SELECT * FROM (SELECT DISTINCT * REPLACE (lower(agency) AS agency) FROM posts) JOIN agencies USING (agency)),
own_posts AS (SELECT * FROM agency_posts WHERE is_reply IS NOT TRUE)"""

_RATES = "count(post_id) AS tweets_w, count(post_id) / 7 AS tweets_d, count(post_id) / 168 AS tweets_h"

POSTING_FREQUENCY = f"""
WITH {AGENCY_POSTS} SELECT agency, {_RATES} FROM agencies LEFT JOIN own_posts USING (agency) GROUP BY ALL"""

_WEEK = "date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start"

WEEKLY_POSTING_FREQUENCY = f"""
WITH {AGENCY_POSTS}
SELECT agency, week_start, {_RATES}
FROM (SELECT * FROM agencies, (SELECT DISTINCT {_WEEK} FROM posts))
LEFT JOIN (SELECT *, {_WEEK} FROM own_posts) USING (agency, week_start) GROUP BY ALL"""

AGENCY_TIMELINES = f"""
WITH {AGENCY_POSTS}
SELECT post_id, agency,
       (row_number() OVER (PARTITION BY agency ORDER BY created_at DESC, post_id DESC))::INT AS position,
       make_timestamp(epoch_us(created_at)) AS created_at, full_text
FROM own_posts QUALIFY position <= 5000"""
