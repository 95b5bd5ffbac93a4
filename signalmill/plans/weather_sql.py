"""DuckDB queries for the point forecast jobs."""

from signalmill.plans.features_sql import (
    CENTROIDS,
    FEATURE_EDGES,
    distances_sql,
    edges_sql,
)

FORECASTS = """
answers AS MATERIALIZED (
    SELECT url, reply_id, if(json_valid(body), body, NULL) AS document FROM weather_replies WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, reply_id DESC) = 1),
forecasts AS MATERIALIZED (
    SELECT url AS forecast_url, reply_id, now ->> 'detailedForecast' AS detailed_forecast,
           now ->> 'shortForecast' AS short_forecast, (now ->> 'temperature')::INT AS temperature,
           left(now ->> 'windSpeed', -4) AS wind_speed,
           (now ->> '$.probabilityOfPrecipitation.value')::INT AS chance_of_precipitation,
           (document ->> '$.properties.elevation.value')::DOUBLE AS elevation,
           [{'x': xy[1], 'y': xy[2]} FOR xy IN positions] AS cell
    FROM (SELECT *, document -> '$.properties.periods[0]' AS now,
                 (document -> '$.geometry.coordinates[0]')::DOUBLE[][] AS positions FROM answers)
    WHERE contains(url, '/gridpoints/') AND json_array_length(document, '$.properties.periods') > 0
      AND len(positions) >= 4)"""

CELL_EDGES = f"""
cell_edges AS MATERIALIZED (
    {edges_sql("(SELECT forecast_url AS id, {'kind': 'polygon', 'pieces': [[cell]]} AS shape FROM forecasts)")})"""

LOOKUPS = """
points AS (
    SELECT id, element_type, osmid, 'https://wx.example/points/' || round(centroid_y, 2)::DECIMAL(18, 2) || ','
           || round(centroid_x, 2)::DECIMAL(18, 2) AS point_url
    FROM plants JOIN centroids USING (id)),
lookups AS (
    SELECT points.*, document ->> '$.properties.forecast' AS forecast_url
    FROM points LEFT JOIN answers ON url = point_url)"""


def nearest_forecast_sql(left_edges: str, right_edges: str) -> str:
    return f"""
    SELECT left_id AS id, right_id AS forecast_url, distance FROM ({distances_sql(left_edges, right_edges)})
    QUALIFY distance <= min(distance) OVER (PARTITION BY left_id) + 1e-9"""


FORECAST_REPLY_PARSE = f"""
WITH {FORECASTS}
SELECT * EXCLUDE (cell), list_min([v.x FOR v IN cell]) AS xmin, list_min([v.y FOR v IN cell]) AS ymin,
       list_max([v.x FOR v IN cell]) AS xmax, list_max([v.y FOR v IN cell]) AS ymax
FROM forecasts"""

PLANT_FORECAST_LOOKUP = f"""
WITH {FEATURE_EDGES}, {CENTROIDS}, {FORECASTS}, {LOOKUPS}
SELECT element_type, osmid, point_url, forecast_url,
       CASE WHEN forecast_url IS NULL THEN 'no_point' WHEN reply_id IS NULL THEN 'no_forecast'
            ELSE 'ok' END AS outcome,
       short_forecast, temperature
FROM lookups LEFT JOIN forecasts USING (forecast_url)"""

NEAREST_FORECAST_JOIN = f"""
WITH {FEATURE_EDGES}, {FORECASTS}, {CELL_EDGES},
plant_edges AS MATERIALIZED (SELECT * FROM feature_edges SEMI JOIN plants USING (id))
SELECT element_type, osmid, forecast_url, distance, short_forecast, temperature
FROM ({nearest_forecast_sql("plant_edges", "cell_edges")}) JOIN plants USING (id) JOIN forecasts USING (forecast_url)"""
