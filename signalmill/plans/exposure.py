"""Identify power plants exposed to severe weather alerts and attach their forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    to_json,
)

from signalmill.functions.times import SECONDS_PER_HOUR
from signalmill.operators.intervals import merge_intervals
from signalmill.operators.joins import broadcast_if_small, lookup_join
from signalmill.operators.ranking import first_per_key
from signalmill.operators.spatial import nearest_join
from signalmill.plans.alerts import (
    ALERT_KEY,
    IMMEDIATE,
    SEVERE,
    explode_alert_geocodes,
    join_alert_counties,
    format_alert_report,
    all_alerts,
    coded_counties,
    filter_alerted_counties,
    format_county_report,
    wrap_description,
    deduplicate_alert_geocodes,
    failed_feeds,
    fetch_feeds,
    latest_versions,
    severe_alerts,
    materialize_severe_feeds,
    parse_watched_feeds,
)
from signalmill.plans.boundaries import refresh_counties
from signalmill.plans.features import (
    FEATURE_KEY,
    find_intersecting_counties,
    deduplicate_features,
    filter_power_plants,
    shape_as_wkt,
    with_centroid,
)
from signalmill.plans.messages import NOTICE_TOPIC
from signalmill.plans.weather import CONDITION_COLUMNS, answers, look_up_forecasts
from signalmill.session import side_by_side
from signalmill.sources.outputs import OutputStore
from signalmill.sources.services import Service, build_replay_service
from signalmill.sources.tables import read_table, read_tables
from signalmill.sources.topics import FolderTopic, Topic
from signalmill.workspace import materialize

# Placeholder for null text values in reports.
MISSING_LABEL = "NA"
PLANT_LABELS = ["name", "operator", "plant_source"]
ALERT_LABELS = ["area", "event", "headline"]


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the alert feeds for watchlist states, the counties and the power plants."""
    feeds, watchlist, counties, features = read_tables(
        spark, data_dir, "alert_feeds", "watchlist", "counties", "map_features"
    )
    return (
        parse_watched_feeds(feeds, watchlist),
        counties,
        filter_power_plants(features),
    )


def get_first_county_alerts(
    alert_geocodes: DataFrame, counties: DataFrame, urgency: str | None = IMMEDIATE
) -> DataFrame:
    """Return each county's first alert with the given ``urgency``, or with any urgency if it is ``None``.

    Expects the output of ``deduplicate_alert_geocodes``. Reducing to one row per county before joining to plants
    avoids a many-to-many fan-out.
    """
    filtered = (
        alert_geocodes
        if urgency is None
        else alert_geocodes.filter(col("urgency") == urgency)
    )
    county_geocodes = coded_counties(counties).select("geocode", "county_id")
    first_alerts = first_per_key(filtered, ["geocode"], ALERT_KEY).join(
        county_geocodes, "geocode"
    )
    return broadcast_if_small(materialize(first_alerts))


def find_exposed_plants(
    plants: DataFrame, plant_counties: DataFrame, county_alerts: DataFrame
) -> DataFrame:
    """Return the plants that intersect an alerted county, each with its first alert and that alert's county.

    ``plants`` must already be deduplicated.
    """
    plant_alerts = plant_counties.join(
        county_alerts.select("county_id", *ALERT_KEY), "county_id"
    )
    first_counties = first_per_key(
        plant_alerts, FEATURE_KEY, [*ALERT_KEY, "county_id"]
    ).drop(*ALERT_KEY)
    exposed = plants.join(first_counties, FEATURE_KEY).join(county_alerts, "county_id")
    return exposed.fillna(MISSING_LABEL, PLANT_LABELS + ALERT_LABELS)


def compute_plant_exposure(
    alerts: DataFrame,
    counties: DataFrame,
    plants: DataFrame,
    urgency: str | None = IMMEDIATE,
) -> DataFrame:
    """Run ``find_exposed_plants`` for the given alerts, limiting the spatial join to alerted counties."""
    alert_geocodes = deduplicate_alert_geocodes(
        alerts.select(*ALERT_KEY, *ALERT_LABELS, "geocodes", "urgency", "ends")
    )
    county_alerts = get_first_county_alerts(alert_geocodes, counties, urgency)
    alerted_counties = counties.join(county_alerts, "county_id", "left_semi")
    return find_exposed_plants(
        deduplicate_features(plants),
        find_intersecting_counties(plants, alerted_counties),
        county_alerts,
    )


def affected_power_plants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the plants that intersect a county under a severe alert. Writes ``affected_plants`` with geometries."""
    feeds, counties, plants = _load_inputs(spark, data_dir)
    plant_counties = find_intersecting_counties(
        plants, filter_alerted_counties(severe_alerts(feeds), counties)
    )
    affected = materialize(
        shape_as_wkt(
            deduplicate_features(plants).join(plant_counties, FEATURE_KEY, "left_semi")
        )
    )
    OutputStore(spark, out_dir).write_csv("affected_plants", affected)
    return affected.drop("wkt")


def plant_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant under a severe, immediate alert, with its first such alert, county and centroid."""
    feeds, counties, plants = _load_inputs(spark, data_dir)
    return with_centroid(
        compute_plant_exposure(severe_alerts(feeds), counties, plants)
    ).select(
        *FEATURE_KEY,
        "county_id",
        *ALERT_KEY,
        *PLANT_LABELS,
        *ALERT_LABELS,
        "ends",
        "centroid_x",
        "centroid_y",
    )


def plant_first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant under a severe alert of any urgency, with its first such alert and that alert's urgency."""
    feeds, counties, plants = _load_inputs(spark, data_dir)
    exposed = compute_plant_exposure(
        severe_alerts(feeds), counties, plants, urgency=None
    )
    return exposed.select(
        *FEATURE_KEY, "county_id", *ALERT_KEY, "name", "event", "urgency", "ends"
    )


def operator_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of plants under a severe, immediate alert, by operator and energy source."""
    feeds, counties, plants = _load_inputs(spark, data_dir)
    group_keys = ["operator", "plant_source"]
    # The union has one row per plant with a null county_id, plus a row with a county_id for each exposed plant.
    all_plants = deduplicate_features(plants).select(*group_keys).fillna(MISSING_LABEL)
    exposed = compute_plant_exposure(severe_alerts(feeds), counties, plants).select(
        *group_keys, "county_id"
    )
    agg_exprs = (
        "count_if(county_id IS NULL) AS n_plants",
        "count(county_id) AS n_exposed",
        "count(DISTINCT county_id) AS n_counties",
    )
    summary = (
        all_plants.unionByName(exposed, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*map(expr, agg_exprs))
    )
    return summary.selectExpr("*", "n_exposed / n_plants AS exposed_share")


def county_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the severe alerts, immediate severe alerts and power plants in each county."""
    feeds, counties, plants = _load_inputs(spark, data_dir)
    alert_counts = (
        explode_alert_geocodes(severe_alerts(feeds).filter("alert_id IS NOT NULL"))
        .groupBy("geocode", "alert_id")
        .agg(bool_or(col("urgency") == IMMEDIATE).alias("immediate"))
        .groupBy("geocode")
        .agg(count("*").alias("n_alerts"), count_if("immediate").alias("n_immediate"))
    )
    plant_counts = (
        find_intersecting_counties(plants, counties)
        .groupBy("county_id")
        .agg(count("*").alias("n_plants"))
    )
    summary = (
        coded_counties(counties)
        .join(alert_counts, "geocode", "left")
        .join(plant_counts, "county_id", "left")
    )
    return summary.select(
        "county_id", "fips", "n_alerts", "n_immediate", "n_plants"
    ).fillna(0)


def plant_alert_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's continuous intervals under severe alerts, using the latest version of each alert.

    Plants that intersect the same counties have the same intervals, so these are merged once per set of counties
    (``place``).
    """
    feeds, counties, plants = _load_inputs(spark, data_dir)
    alerts = latest_versions(all_alerts(feeds).filter("alert_id IS NOT NULL")).filter(
        col("severity") == SEVERE
    )
    alerts = alerts.selectExpr(
        "alert_id", "geocodes", "coalesce(onset, sent) AS starts", "ends"
    ).filter("ends > starts")
    plant_geocodes = find_intersecting_counties(plants, counties).join(
        coded_counties(counties).select("county_id", "geocode"), "county_id"
    )
    plant_places = plant_geocodes.groupBy(*FEATURE_KEY).agg(
        sort_array(collect_set("geocode")).alias("geocodes")
    )
    plant_places = materialize(plant_places.withColumn("place", to_json("geocodes")))
    place_geocodes = plant_places.select(
        "place", explode("geocodes").alias("geocode")
    ).distinct()
    place_alerts = lookup_join(
        materialize(explode_alert_geocodes(alerts)),
        materialize(place_geocodes),
        "geocode",
    ).dropna(subset="place")
    intervals = merge_intervals(
        place_alerts.drop("geocode").distinct(), ["place"], "starts", "ends"
    )

    plant_names = deduplicate_features(plants.select(*FEATURE_KEY, "name")).fillna(
        MISSING_LABEL, "name"
    )
    return (
        lookup_join(plant_places, materialize(intervals), "place")
        .dropna(subset="n")
        .join(plant_names, FEATURE_KEY)
        .selectExpr(
            *FEATURE_KEY,
            "spell_start",
            "spell_end",
            f"(unix_micros(spell_end) - unix_micros(spell_start)) / 1e6 / {SECONDS_PER_HOUR} AS hours",
            "n AS n_alerts",
            "name",
        )
    )


def _build_risk_report(
    feeds: DataFrame,
    counties: DataFrame,
    plants: DataFrame,
    outputs: OutputStore,
    service: Service,
) -> DataFrame:
    """Build ``assets_at_risk`` from the given inputs, materializing intermediate results shared by several reports."""
    with side_by_side(outputs.spark) as submit:
        plants_future = submit(materialize, deduplicate_features(plants))
        feeds = materialize_severe_feeds(feeds)
        alerts = severe_alerts(feeds)
        geocodes_future = submit(materialize, deduplicate_alert_geocodes(alerts))
        immediate_alerts_future = submit(
            lambda: get_first_county_alerts(geocodes_future.result(), counties)
        )
        alerted_counties = materialize(filter_alerted_counties(alerts, counties))
        submit(outputs.write_csv, "failed_feeds", failed_feeds(feeds))
        submit(outputs.write_csv, "severe_alerts", format_alert_report(alerts))
        submit(
            lambda: outputs.write_csv(
                "alert_counties",
                join_alert_counties(geocodes_future.result(), counties),
            )
        )
        submit(
            lambda: outputs.write_csv(
                "affected_counties", format_county_report(alerted_counties)
            )
        )

        plants = plants_future.result()
        plant_counties = materialize(
            find_intersecting_counties(plants, alerted_counties)
        )
        affected = plants.join(plant_counties, FEATURE_KEY, "left_semi")
        submit(outputs.write_csv, "affected_plants", shape_as_wkt(affected))

        exposed = materialize(
            find_exposed_plants(
                plants, plant_counties, immediate_alerts_future.result()
            )
        )
        lookup = look_up_forecasts(exposed, service)
        submit(
            lambda: outputs.write_csv(
                "failed_lookups", lookup.outcomes().filter("outcome != 'ok'")
            )
        )
        submit(outputs.write_csv, "forecasts", shape_as_wkt(lookup.forecasts))

        nearest_forecasts = nearest_join(
            exposed.select(*FEATURE_KEY, "shape"), lookup.forecasts.drop("reply_id")
        )
        at_risk = exposed.join(materialize(nearest_forecasts), FEATURE_KEY)
        columns = [
            *FEATURE_KEY,
            "forecast_url",
            *PLANT_LABELS,
            "county_id",
            "state",
            *ALERT_KEY,
            "event",
            "headline",
        ]
        columns += [*CONDITION_COLUMNS, "distance"]
        description = array_join(wrap_description(), "\n").alias("descr")
        outputs.write_csv(
            "assets_at_risk",
            shape_as_wkt(
                at_risk.select(*columns, "area", "ends", description, "shape")
            ),
        )
    return at_risk.select(*columns)


def _build_replay_forecast_service(spark: SparkSession, data_dir: str) -> Service:
    return build_replay_service(answers(read_table(spark, data_dir, "weather_replies")))


def assets_at_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Return the power plants under a severe, immediate alert, each with its nearest forecasts.

    Forecasts are fetched for these plants only, from ``service`` or, by default, the recorded responses. If a plant's
    lookup fails, it falls back to the nearest forecast fetched for another plant. Writes ``severe_alerts``,
    ``affected_counties``, ``alert_counties``, ``affected_plants``, ``forecasts`` and ``assets_at_risk`` as CSV.
    Failed requests are written to ``failed_feeds`` and ``failed_lookups``.
    """
    service = service or _build_replay_forecast_service(spark, data_dir)
    return _build_risk_report(
        *_load_inputs(spark, data_dir), OutputStore(spark, out_dir), service
    ).drop("state")


def publish_notices(at_risk: DataFrame, topic: Topic, outputs: OutputStore) -> None:
    """Publish one notice per row, skipping those already recorded in the ``published`` table.

    Notices are deduplicated by plant, event and forecast. Delivery is at-least-once: notices are recorded after they
    are sent, so a failure between the two steps causes duplicates rather than data loss.
    """
    notices = at_risk.select(
        *FEATURE_KEY, "name", "event", "forecast_url", "detailed_forecast"
    )
    unsent = materialize(
        notices.subtract(outputs.read_table("published", notices.schema.toDDL()))
    )
    topic.publish(unsent.selectExpr("name AS asset_name", "detailed_forecast"))
    outputs.append_table("published", unsent)


def live_assets_at_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Fetch active alerts for watchlist states, load the county shapefiles, and publish notices for at-risk plants.

    ``service`` handles both alert and forecast requests; by default the latest recorded responses are replayed. Writes
    all outputs of ``state_alert_fetch``, ``county_boundary_refresh`` and ``assets_at_risk``, and publishes one notice
    per row unless it was already sent.
    """
    outputs = OutputStore(spark, out_dir)
    with side_by_side(spark) as submit:
        feeds_future = submit(fetch_feeds, spark, data_dir, outputs, service)
        counties = refresh_counties(spark, data_dir, outputs)
    plants = filter_power_plants(read_table(spark, data_dir, "map_features"))
    service = service or _build_replay_forecast_service(spark, data_dir)
    at_risk = _build_risk_report(
        feeds_future.result(), counties, plants, outputs, service
    )
    publish_notices(
        at_risk, topic or FolderTopic(outputs.path(NOTICE_TOPIC), NOTICE_TOPIC), outputs
    )
    insert_index = at_risk.columns.index("county_id") + 1
    columns = [
        *at_risk.columns[:insert_index],
        "fips",
        "stem",
        *at_risk.columns[insert_index:],
    ]
    return lookup_join(
        at_risk, counties.select("county_id", "fips", "stem"), "county_id"
    ).select(*columns)
