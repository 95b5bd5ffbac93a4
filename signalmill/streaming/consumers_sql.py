"""DuckDB reference queries for the output of the consumers after all messages are processed."""

from signalmill.plans.messages_sql import MESSAGES

STREAM_ASSET_NOTICES = f"""
WITH {MESSAGES}
SELECT shard, msg_offset, asset_name, detailed_forecast FROM messages WHERE topic = 'asset_notices' AND decoded"""

STREAM_PLAY_OUTBOX = f"""
WITH {MESSAGES}
SELECT shard, msg_offset, lower(type) AS type, tweet, if(length(tweet) > 280, 'refused', 'posted') AS status,
       if(length(tweet) > 280, 'too_long', NULL) AS error
FROM messages WHERE topic = 'game_plays' AND tweet IS NOT NULL AND lower(type) IN ('touchdown', 'penalty')"""
