"""DuckDB queries for the topic and sentiment jobs."""

from signalmill.plans.posts_sql import AGENCY_POSTS


def _words(text: str) -> str:
    return (
        rf"[lower(word) FOR word IN regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')]"
    )


def _apply_modifier(value: str, distance: int, weight: float) -> str:
    return f"""CASE before_{distance} WHEN 'booster' THEN {value} + sign({value}) * 0.293 * {weight}
        WHEN 'dampener' THEN {value} - sign({value}) * 0.293 * {weight}
        WHEN 'negator' THEN {value} * -0.74 ELSE {value} END"""


MATCHES = f"""{AGENCY_POSTS},
topics AS (SELECT DISTINCT term AS topic, {_words("term")} AS wanted FROM watchlist WHERE kind = 'topic'),
pairs AS (SELECT agency, topic FROM agencies, topics),
matches AS (
    SELECT * FROM (SELECT *, {_words("full_text")} AS words FROM agency_posts WHERE lang = 'en'), topics
    WHERE len(wanted) > 0 AND list_has_all(words, wanted))"""

SCORES = rf"""
texts AS (SELECT DISTINCT post_id, full_text FROM posts WHERE full_text IS NOT NULL),
tokens AS (
    SELECT post_id, regexp_matches(full_text, '\p{{Ll}}') AS mixed, generate_subscripts(runs, 1) AS place,
           regexp_replace(unnest(runs), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS written
    FROM (SELECT *, regexp_split_to_array(full_text, '[[:space:]]+') AS runs FROM texts)),
in_context AS (
    SELECT *, lag(kind, 1) OVER text AS before_1, lag(kind, 2) OVER text AS before_2,
           lag(kind, 3) OVER text AS before_3,
           min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY post_id) AS turn
    FROM tokens LEFT JOIN lexicon ON token = lower(written) WHERE written != ''
    WINDOW text AS (PARTITION BY post_id ORDER BY place)),
valued AS (
    SELECT post_id,
           valence + if(mixed AND written = upper(written) AND written != lower(written), sign(valence) * 0.733, 0)
               AS v0,
           {_apply_modifier("v0", 1, 1.0)} AS v1, {_apply_modifier("v1", 2, 0.95)} AS v2, {_apply_modifier("v2", 3, 0.9)} AS v3,
           v3 * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END AS value
    FROM in_context WHERE kind = 'word' AND valence != 0),
scores AS (
    SELECT post_id, round(s / sqrt(s * s + 15), 4) AS sentiment_score
    FROM (SELECT post_id, len(regexp_extract_all(full_text, '\?')) AS asks,
                 least(len(regexp_extract_all(full_text, '!')), 4) * 0.292
                     + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN asks * 0.18 ELSE 0 END AS emphasis,
                 if(abs(total) >= 1e-9, total + sign(total) * emphasis, 0) AS s
          FROM texts LEFT JOIN (SELECT post_id, sum(value) AS total FROM valued GROUP BY ALL) USING (post_id)))"""

POST_SENTIMENT_SCORES = f"WITH {SCORES} SELECT * FROM scores"

TOPIC_CONTENT_EXPORT = f"""
WITH {MATCHES}
SELECT agency, topic, post_id, count(post_id) OVER (PARTITION BY agency, topic) AS tweet_count,
       full_text AS tweet_content
FROM pairs LEFT JOIN matches USING (agency, topic)"""

SCORED_TOPIC_CONTENT = (
    f"WITH {SCORES} SELECT * FROM ({TOPIC_CONTENT_EXPORT}) JOIN scores USING (post_id)"
)

TOPIC_SENTIMENT_REPORT = f"""
WITH {MATCHES}, {SCORES}
SELECT agency, topic, count(*) AS tweet_count, avg(sentiment_score) AS mean_sentiment
FROM matches JOIN scores USING (post_id) GROUP BY ALL"""

TOPIC_POST_LISTS = f"""
WITH {MATCHES},
kept AS (
    SELECT *, row_number() OVER (PARTITION BY agency, topic ORDER BY created_at DESC, post_id DESC) AS place
    FROM matches QUALIFY place <= 1000)
SELECT agency, topic, topic || ' from:' || agency AS search, count(post_id) AS tweet_count,
       coalesce(string_agg(post_id, ',' ORDER BY place), '') AS post_ids,
       coalesce(string_agg(full_text, ' | ' ORDER BY place), '') AS tweet_content
FROM pairs LEFT JOIN kept USING (agency, topic) GROUP BY agency, topic"""

TOPIC_EXTREME_POSTS = f"""
WITH {MATCHES}, {SCORES}
SELECT agency, topic, if(sentiment_score > 0, 'positive', 'negative') AS side,
       (row_number() OVER (PARTITION BY agency, topic, side ORDER BY abs(sentiment_score) DESC, post_id))::INT
           AS place,
       post_id, sentiment_score
FROM matches JOIN scores USING (post_id) WHERE sentiment_score != 0 QUALIFY place <= 3"""
