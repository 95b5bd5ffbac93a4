"""Point forecast jobs: parse forecast service responses and join them to map features.

A lookup takes two requests. The point endpoint returns a forecast URL, which in turn returns the forecast for
a small grid cell around the point.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.functions import geometry
from signalmill.functions.text import drop_suffix
from signalmill.operators.columns import with_json
from signalmill.operators.joins import lookup_join
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.spatial import approx_nearest_join, nearest_join
from signalmill.plans.features import (
    FEATURE_KEY,
    deduplicate_features,
    filter_power_plants,
    with_centroid,
)
from signalmill.sources.outputs import OutputStore
from signalmill.sources.services import (
    HTTP_OK,
    Service,
    fetch_distinct_urls,
    get_latest_responses,
    build_replay_service,
)
from signalmill.sources.tables import read_table, read_tables
from signalmill.workspace import materialize

POINTS_URL = "https://wx.example/points/"
FORECAST_URL_SEGMENT = "/gridpoints/"
WIND_UNIT = " mph"

POINT_SCHEMA = "properties struct<forecast string>"
FORECAST_SCHEMA = """
    geometry struct<coordinates array<array<array<double>>>>,
    properties struct<
        elevation struct<value double>,
        periods array<struct<
            detailedForecast string, shortForecast string, temperature int, windSpeed string,
            probabilityOfPrecipitation struct<value int>>>>"""
CONDITION_COLUMNS = (
    "detailed_forecast",
    "short_forecast",
    "temperature",
    "wind_speed",
    "chance_of_precipitation",
    "elevation",
)

# Error bound for approximate matches: distance <= nearest distance * factor + margin (in degrees).
APPROX_DISTANCE_FACTOR = 1.1
APPROX_DISTANCE_MARGIN = 0.02


def answers(responses: DataFrame) -> DataFrame:
    """Return the recorded responses with HTTP status 200."""
    return repartition_if_small(responses.filter(col("status") == HTTP_OK), "url")


def parse_forecasts(responses: DataFrame) -> DataFrame:
    """Extract the current conditions and grid cell (``shape``) from each valid forecast response."""
    parsed = with_json(
        responses.filter(col("url").contains(FORECAST_URL_SEGMENT)),
        "reply",
        "body",
        FORECAST_SCHEMA,
    )
    current = parsed.selectExpr(
        "*",
        "get(reply.properties.periods, 0) AS now",
        "get(reply.geometry.coordinates, 0) AS positions",
    )
    return (
        current.filter("size(reply.properties.periods) > 0 AND size(positions) >= 4")
        .withColumn("wind_speed", drop_suffix("now.windSpeed", len(WIND_UNIT)))
        .selectExpr(
            "url AS forecast_url",
            "reply_id",
            "now.detailedForecast AS detailed_forecast",
            "now.shortForecast AS short_forecast",
            "now.temperature",
            "wind_speed",
            "now.probabilityOfPrecipitation.value AS chance_of_precipitation",
            "reply.properties.elevation.value AS elevation",
            f"{geometry.polygon_from_positions('positions')} AS shape",
        )
    )


def get_latest_forecasts(responses: DataFrame) -> DataFrame:
    """Parse the latest successful response per URL, with no fallback to an older one if it is malformed."""
    return parse_forecasts(get_latest_responses(answers(responses)))


@dataclass(frozen=True)
class ForecastLookup:
    """Lookup results: each feature's ``point_url``, each point's ``forecast_url``, and the parsed forecasts."""

    points: DataFrame
    links: DataFrame
    forecasts: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each feature's lookup status, with the forecast conditions if it succeeded."""
        conditions = self.forecasts.selectExpr(
            "forecast_url", "true AS found", "short_forecast", "temperature"
        )
        resolved = materialize(self.links.join(conditions, "forecast_url", "left"))
        return lookup_join(self.points, resolved, "point_url").selectExpr(
            *FEATURE_KEY,
            "point_url",
            "forecast_url",
            "CASE WHEN found THEN 'ok' WHEN forecast_url IS NULL THEN 'no_point' ELSE 'no_forecast' END AS outcome",
            "short_forecast",
            "temperature",
        )


def look_up_forecasts(features: DataFrame, service: Service) -> ForecastLookup:
    """Fetch the forecast at each feature's centroid, with one request per distinct URL."""

    def fetch_successful(requests: DataFrame, url_column: str) -> DataFrame:
        return fetch_distinct_urls(requests, url_column, service).filter(
            col("status") == HTTP_OK
        )

    centroids = with_centroid(features.select(*FEATURE_KEY, "shape")).filter(
        "centroid_x IS NOT NULL"
    )
    y, x = (f"try_cast(centroid_{axis} AS decimal(38, 2))" for axis in "yx")
    points = materialize(
        centroids.selectExpr(
            *FEATURE_KEY, f"'{POINTS_URL}' || {y} || ',' || {x} AS point_url"
        )
    )
    # Filtering on each endpoint's URL pattern lets a replay service skip the other endpoint's responses.
    point_responses = fetch_successful(
        points.filter(col("point_url").startswith(POINTS_URL)), "point_url"
    )
    links = (
        with_json(point_responses, "reply", "body", POINT_SCHEMA)
        .selectExpr("url AS point_url", "reply.properties.forecast AS forecast_url")
        .dropna()
    )
    forecast_responses = fetch_successful(
        links.filter(col("forecast_url").contains(FORECAST_URL_SEGMENT)), "forecast_url"
    )
    return ForecastLookup(
        points, links, materialize(parse_forecasts(forecast_responses))
    )


def forecast_reply_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse current conditions and grid cell bounds from the recorded responses. Writes ``forecasts``."""
    forecasts = get_latest_forecasts(
        read_table(spark, data_dir, "weather_replies")
    ).selectExpr(
        "forecast_url",
        "reply_id",
        *CONDITION_COLUMNS,
        f"inline(array({geometry.bounds(geometry.vertices('shape'))}))",
        f"{geometry.wkt('shape')} AS wkt",
    )
    forecasts = materialize(forecasts)
    OutputStore(spark, out_dir).write_csv("forecasts", forecasts)
    return forecasts.drop("wkt")


def plant_forecast_lookup(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Look up the forecast at each power plant's centroid and report which lookups failed at which step.

    Replays the recorded responses if no ``service`` is given.
    """
    service = service or build_replay_service(
        answers(read_table(spark, data_dir, "weather_replies"))
    )
    plants = deduplicate_features(
        filter_power_plants(read_table(spark, data_dir, "map_features"))
    )
    return look_up_forecasts(plants, service).outcomes()


def nearest_forecast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each power plant to the forecast cells nearest its geometry, including ties, with no distance limit."""
    features, responses = read_tables(
        spark, data_dir, "map_features", "weather_replies"
    )
    plants = deduplicate_features(filter_power_plants(features)).select(
        *FEATURE_KEY, "shape"
    )
    cells = get_latest_forecasts(responses).select(
        "forecast_url", "short_forecast", "temperature", "shape"
    )
    nearest = nearest_join(plants, cells)
    return nearest.select(
        *FEATURE_KEY, "forecast_url", "distance", "short_forecast", "temperature"
    )


def nearest_forecast_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map feature to one approximate nearest forecast cell. Use when exact search is too expensive."""
    features, responses = read_tables(
        spark, data_dir, "map_features", "weather_replies"
    )
    shapes = deduplicate_features(features.select(*FEATURE_KEY, "shape.kind", "shape"))
    cells = get_latest_forecasts(responses).select("forecast_url", "shape")
    return approx_nearest_join(
        shapes, cells, APPROX_DISTANCE_FACTOR, APPROX_DISTANCE_MARGIN
    )
