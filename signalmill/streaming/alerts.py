"""Streaming jobs that ingest weather alert polls and publish notices to power plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.operators.joins import salted_join
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.spatial import intersects_join
from signalmill.plans.alerts import (
    IMMEDIATE,
    explode_alert_geocodes,
    all_alerts,
    coded_counties,
    latest_versions,
    severe_alerts,
    parse_watched_feeds,
)
from signalmill.plans.exposure import MISSING_LABEL, assets_at_risk, publish_notices
from signalmill.plans.features import FEATURE_KEY, filter_power_plants
from signalmill.plans.messages import MESSAGE_SCHEMAS, NOTICE_TOPIC
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_tables, stream_table
from signalmill.sources.topics import FolderTopic, Topic, decode
from signalmill.streaming.dedupe import deduplicate_stream
from signalmill.streaming.sinks import BatchTable, append_stream, run_stream
from signalmill.workspace import materialize

WARNING_TOPIC = "plant_warnings"
WARNING_SCHEMA = "element_type string, osmid bigint, event string, asset_name string"


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_polls, watchlist = read_tables(spark, data_dir, "alert_feeds", "watchlist")
    polls = repartition_if_small(
        stream_table(spark, data_dir, "alert_feeds"),
        "feed_id",
        sized_like=existing_polls,
    )
    return parse_watched_feeds(polls, watchlist)


def stream_alert_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each alert into ``alerts``. A late poll never overwrites a newer version."""
    outputs = OutputStore(spark, out_dir)
    alerts = all_alerts(_read_feed_stream(spark, data_dir)).filter(
        "alert_id IS NOT NULL"
    )
    versions = alerts.select(
        "alert_id",
        "feed_id",
        "pos",
        "state",
        "fetched_at",
        "event",
        "severity",
        "urgency",
        "ends",
    )
    table = BatchTable(
        spark, outputs.path("alerts"), versions.schema, merge=latest_versions
    )
    run_stream(versions.writeStream.foreachBatch(table.write), outputs, "alerts")
    return table.read().drop("pos")


def publish_warnings(
    feeds: DataFrame,
    counties: DataFrame,
    plants: DataFrame,
    topic: Topic,
    outputs: OutputStore,
) -> None:
    """Publish one warning per plant and severe, immediate event type in a ``parse_watched_feeds`` stream.

    The spatial join of plants to counties is computed once per run. Events are deduplicated per county, so each
    is joined to the county's plants only once, however many polls repeat it.
    """
    boundaries = coded_counties(repartition_if_small(counties, "county_id")).select(
        "geocode", "shape"
    )
    assets = repartition_if_small(
        plants.selectExpr(*FEATURE_KEY, "name AS asset_name", "shape"), *FEATURE_KEY
    )
    county_assets = materialize(intersects_join(assets, boundaries))
    immediate_alerts = explode_alert_geocodes(
        severe_alerts(feeds).filter(col("urgency") == IMMEDIATE)
    )
    events = deduplicate_stream(
        immediate_alerts.select("geocode", "event"), ["geocode", "event"]
    )
    warnings = (
        salted_join(county_assets, events, "geocode")
        .select(*FEATURE_KEY, "event", "asset_name")
        .fillna(MISSING_LABEL)
    )
    run_stream(
        topic.publisher(warnings.dropDuplicates([*FEATURE_KEY, "event"])),
        outputs,
        "publisher",
    )


def stream_plant_warnings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish plant warnings to a file-backed topic as alert polls arrive, and return all warnings in the topic."""
    outputs = OutputStore(spark, out_dir)
    topic = FolderTopic(outputs.path(WARNING_TOPIC), WARNING_TOPIC)
    counties, features = read_tables(spark, data_dir, "counties", "map_features")
    publish_warnings(
        _read_feed_stream(spark, data_dir),
        counties,
        filter_power_plants(features),
        topic,
        outputs,
    )
    return decode(topic.read(spark), WARNING_SCHEMA).select(
        *FEATURE_KEY, "event", "asset_name"
    )


def consume_notices(topic: Topic, outputs: OutputStore) -> DataFrame:
    """Append new notices to the ``received`` table and return the full table."""
    notices = decode(
        topic.subscribe(outputs.spark, outputs.path("subscription")),
        MESSAGE_SCHEMAS[NOTICE_TOPIC],
    )
    return append_stream(
        notices.filter("decoded").select("asset_name", "detailed_forecast"),
        outputs,
        "received",
    )


def asset_notice_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish a notice for each plant at risk, and return all notices consumed from the earliest offset.

    Later runs with the same ``out_dir`` publish only new notices.
    """
    outputs = OutputStore(spark, out_dir)
    topic = topic or FolderTopic(outputs.path(NOTICE_TOPIC), NOTICE_TOPIC)
    publish_notices(assets_at_risk(spark, data_dir, outputs.root), topic, outputs)
    return consume_notices(topic, outputs)
