"""DuckDB reference queries for the output of the post streams after all posts are processed."""

from signalmill.plans.posts_sql import AGENCY_POSTS
from signalmill.plans.topics_sql import MATCHES, SCORES

STREAM_POSTING_RATE = f"""
WITH {AGENCY_POSTS}
SELECT agency, date_trunc('hour', make_timestamp(epoch_us(created_at))) AS hour_start, count(*) AS tweets_h
FROM own_posts GROUP BY ALL"""

STREAM_TOPIC_SENTIMENT = f"""
WITH {MATCHES}, {SCORES}
SELECT agency, topic, make_timestamp(epoch_us(created_at))::DATE AS day, count(*) AS tweet_count,
       avg(sentiment_score) AS mean_sentiment
FROM matches JOIN scores USING (post_id) GROUP BY ALL"""
