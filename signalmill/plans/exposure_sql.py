"""DuckDB queries for the plant exposure jobs."""

from signalmill.plans.alerts_sql import ALERTS
from signalmill.plans.features_sql import CENTROIDS, FEATURE_COUNTIES, FEATURE_EDGES
from signalmill.plans.weather_sql import (
    CELL_EDGES,
    FORECASTS,
    LOOKUPS,
    nearest_forecast_sql,
)

ALERTS_AND_PLANTS = f"{ALERTS}, {FEATURE_EDGES}, {FEATURE_COUNTIES}"

EXPOSED = f"""{ALERTS_AND_PLANTS},
exposed AS MATERIALIZED (
    SELECT id, element_type, osmid, county_id, feed_id, pos, coalesce(name, 'NA') AS name,
           coalesce(operator, 'NA') AS operator, coalesce(plant_source, 'NA') AS plant_source,
           coalesce(area, 'NA') AS area, coalesce(event, 'NA') AS event, coalesce(headline, 'NA') AS headline, ends
    FROM plants JOIN feature_counties USING (id) JOIN coded_counties USING (county_id)
    JOIN first_codes USING (geocode)
    WHERE urgency = 'Immediate' QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_id, pos, county_id) = 1)"""

AFFECTED_POWER_PLANTS = f"""
WITH {ALERTS_AND_PLANTS}
SELECT element_type, osmid, name, operator, tags['source'] AS source, plant_source,
       tags['plant:method'] AS plant_method, tags['plant:output:electricity'] AS plant_output
FROM plants
WHERE id IN (SELECT id FROM feature_counties JOIN coded_counties USING (county_id) JOIN codes USING (geocode))"""

PLANT_ALERT_EXPOSURE = f"WITH {EXPOSED}, {CENTROIDS} SELECT * EXCLUDE (id) FROM exposed JOIN centroids USING (id)"

PLANT_FIRST_ALERTS = f"""
WITH {ALERTS_AND_PLANTS}
SELECT element_type, osmid, county_id, feed_id, pos, coalesce(name, 'NA') AS name,
       coalesce(event, 'NA') AS event, urgency, ends
FROM plants JOIN feature_counties USING (id) JOIN coded_counties USING (county_id)
JOIN first_codes USING (geocode)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_id, pos, county_id) = 1"""

OPERATOR_EXPOSURE_SUMMARY = f"""
WITH {EXPOSED}
SELECT coalesce(plants.operator, 'NA') AS operator, coalesce(plants.plant_source, 'NA') AS plant_source,
       count(*) AS n_plants, count(county_id) AS n_exposed, count(DISTINCT county_id) AS n_counties,
       count(county_id) / count(*) AS exposed_share
FROM plants LEFT JOIN exposed USING (id) GROUP BY 1, 2"""

COUNTY_EXPOSURE_SUMMARY = f"""
WITH {ALERTS_AND_PLANTS}
SELECT county_id, fips,
       (SELECT count(DISTINCT alert_id) FROM codes WHERE geocode = c.geocode) AS n_alerts,
       (SELECT count(DISTINCT alert_id) FROM codes WHERE geocode = c.geocode AND urgency = 'Immediate')
           AS n_immediate,
       (SELECT count(*) FROM plants JOIN feature_counties USING (id) WHERE county_id = c.county_id) AS n_plants
FROM coded_counties c"""

ASSETS_AT_RISK = f"""
WITH {EXPOSED}, {CENTROIDS}, {FORECASTS}, {LOOKUPS}, {CELL_EDGES},
plant_edges AS MATERIALIZED (SELECT * FROM feature_edges SEMI JOIN exposed USING (id)),
fetched_edges AS MATERIALIZED (
    SELECT * FROM cell_edges WHERE id IN (SELECT forecast_url FROM lookups SEMI JOIN exposed USING (id)))
SELECT element_type, osmid, forecast_url, name, operator, plant_source, county_id, feed_id, pos, event, headline,
       detailed_forecast, short_forecast, temperature, wind_speed, chance_of_precipitation, elevation, distance
FROM ({nearest_forecast_sql("plant_edges", "fetched_edges")}) JOIN exposed USING (id) JOIN forecasts USING (forecast_url)"""

PLANT_ALERT_SPELLS = f"""
WITH {ALERTS_AND_PLANTS},
latest AS (
    SELECT * FROM all_alerts WHERE alert_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC, feed_id DESC, pos DESC) = 1),
covered AS (
    SELECT DISTINCT id, alert_id, coalesce(onset, sent) AS starts, ends
    FROM plants JOIN feature_counties USING (id) JOIN coded_counties USING (county_id)
    JOIN (SELECT * FROM codes SEMI JOIN latest USING (feed_id, pos)) USING (geocode)
    WHERE ends > coalesce(onset, sent)),
openings AS (
    SELECT DISTINCT id, starts AS spell_start FROM covered a
    WHERE NOT EXISTS (SELECT 1 FROM covered b WHERE b.id = a.id AND b.starts < a.starts AND b.ends >= a.starts))
SELECT element_type, osmid, spell_start, max(ends) AS spell_end, epoch(max(ends) - spell_start) / 3600 AS hours,
       count(*) AS n_alerts, coalesce(name, 'NA') AS name
FROM covered ASOF JOIN openings ON covered.id = openings.id AND starts >= spell_start
JOIN plants ON plants.id = covered.id GROUP BY element_type, osmid, spell_start, name"""
