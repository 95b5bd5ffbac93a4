"""DuckDB reference queries for the weather alert jobs."""

from signalmill.plans.features_sql import wkt_sql


def _parse_utc_timestamp(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    raw_value = f"(entry ->> '{field}')"
    utc_timestamp = f"make_timestamp(epoch_us(try_cast({raw_value} AS TIMESTAMPTZ)))"
    return f"if(regexp_full_match({raw_value}, '{pattern}'), {utc_timestamp}, NULL)"


ALERTS = f"""
entries AS MATERIALIZED (
    SELECT feed_id, state, fetched_at, unnest(items) -> 'properties' AS entry,
           (generate_subscripts(items, 1) - 1)::INT AS pos
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.features[*]') AS items FROM alert_feeds
          WHERE status = 200 AND state IN (SELECT term FROM watchlist WHERE kind = 'state'))),
all_alerts AS (
    SELECT feed_id, pos, entry ->> 'id' AS alert_id, fetched_at, state, entry ->> 'areaDesc' AS area,
           entry ->> 'event' AS event, {_parse_utc_timestamp("sent")} AS sent, {_parse_utc_timestamp("onset")} AS onset,
           {_parse_utc_timestamp("ends")} AS ends,
           [code FOR code IN json_extract_string(entry, '$.geocode.SAME[*]') IF code IS NOT NULL] AS geocodes,
           entry ->> 'severity' AS severity, entry ->> 'certainty' AS certainty, entry ->> 'urgency' AS urgency,
           entry ->> 'headline' AS headline, entry ->> 'description' AS descr
    FROM entries),
alerts AS (SELECT * FROM all_alerts WHERE severity = 'Severe'),
codes AS (SELECT *, ltrim(unnest(geocodes), '0') AS geocode FROM alerts),
first_codes AS (
    SELECT * FROM codes QUALIFY row_number() OVER (PARTITION BY geocode, event, area ORDER BY feed_id, pos) = 1),
coded_counties AS (SELECT *, ltrim(fips, '0') AS geocode FROM counties)"""

STATE_ALERT_FETCH = """
WITH replies AS (
    SELECT *, if(status = 200 AND json_valid(body), body, NULL) AS document FROM alert_feeds
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY fetched_at DESC, feed_id DESC) = 1)
SELECT state, 'https://wx.example/alerts/active?area=' || state AS url, feed_id, status,
       CASE WHEN feed_id IS NULL THEN 'no_reply' WHEN status != 200 THEN 'http_error'
            WHEN json_type(document, '$.features') = 'ARRAY' THEN 'ok' ELSE 'bad_body' END AS outcome,
       coalesce(json_array_length(document, '$.features'), 0)::BIGINT AS n_alerts,
       coalesce(len([1 FOR level IN json_extract_string(document, '$.features[*].properties.severity')
                     IF level = 'Severe']), 0) AS n_severe
FROM (SELECT DISTINCT term AS state FROM watchlist WHERE kind = 'state') LEFT JOIN replies USING (state)"""

SEVERE_ALERT_REPORT = f"""
WITH {ALERTS}
SELECT * EXCLUDE (alert_id, fetched_at)
         REPLACE (if(len(geocodes) > 0, array_to_string(geocodes, ','), NULL) AS geocodes)
FROM alerts"""

AFFECTED_COUNTIES = f"""
WITH {ALERTS}
SELECT county_id, geocode AS fips, state, county_name, (dense_rank() OVER (ORDER BY geocode))::INT AS code_rank,
       {wkt_sql("shape")} AS wkt
FROM coded_counties WHERE geocode IN (SELECT geocode FROM codes)"""

ALERT_COUNTY_MERGE = f"""
WITH {ALERTS}
SELECT feed_id, pos, geocode, county_id, first_codes.state, event, area, urgency, county_name
FROM first_codes LEFT JOIN coded_counties USING (geocode)"""
