"""DuckDB query for the message archive job."""

MESSAGES = """
messages AS MATERIALIZED (
    SELECT topic, shard, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
           (json_type(document) = 'OBJECT') IS TRUE AS decoded, document ->> '$.tweet' AS tweet,
           document ->> '$.type' AS type, document ->> '$.asset_name' AS asset_name,
           document ->> '$.detailed_forecast' AS detailed_forecast
    FROM (SELECT DISTINCT *, try(decode(payload)) AS text, if(json_valid(text), text, NULL) AS document
          FROM broker_log))"""

MESSAGE_ARCHIVE = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (asset_name, detailed_forecast) FROM messages WHERE topic = 'game_plays'
UNION ALL BY NAME SELECT * EXCLUDE (tweet, type) FROM messages WHERE topic = 'asset_notices'"""
