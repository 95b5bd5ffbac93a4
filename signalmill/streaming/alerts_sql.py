"""DuckDB reference queries for the output of the alert streams after all polls are processed."""

from signalmill.plans.alerts_sql import ALERTS
from signalmill.plans.exposure_sql import ALERTS_AND_PLANTS, ASSETS_AT_RISK

STREAM_ALERT_UPSERT = f"""
WITH {ALERTS}
SELECT alert_id, feed_id, state, make_timestamp(epoch_us(fetched_at)) AS fetched_at, event, severity, urgency, ends
FROM all_alerts WHERE alert_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC, feed_id DESC, pos DESC) = 1"""

STREAM_PLANT_WARNINGS = f"""
WITH {ALERTS_AND_PLANTS}
SELECT DISTINCT element_type, osmid, coalesce(event, 'NA') AS event, coalesce(name, 'NA') AS asset_name
FROM plants JOIN feature_counties USING (id) JOIN coded_counties USING (county_id) JOIN codes USING (geocode)
WHERE urgency = 'Immediate'"""

ASSET_NOTICE_PUBLISH = (
    f"SELECT name AS asset_name, detailed_forecast FROM ({ASSETS_AT_RISK})"
)
