"""Weather alert jobs: parse raw alert service responses and map the alerts to affected counties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    current_timestamp,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from signalmill.functions.text import strip_leading_zeros, wrap_lines
from signalmill.functions.times import parse_instant
from signalmill.operators.columns import with_json
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.ranking import first_per_key, with_row_number
from signalmill.plans.features import shape_as_wkt
from signalmill.plans.watchlist import filter_by_watchlist, get_watchlist_terms
from signalmill.session import side_by_side
from signalmill.sources.outputs import OutputStore
from signalmill.sources.services import HTTP_OK, Service, build_replay_service
from signalmill.sources.tables import read_table, read_tables
from signalmill.workspace import materialize

ALERTS_URL = "https://wx.example/alerts/active?area="
FEED_SCHEMA = """features array<struct<properties struct<
    id string, areaDesc string, event string, sent string, onset string, ends string, severity string,
    certainty string, urgency string, headline string, description string,
    geocode struct<SAME array<string>>>>>"""

# The severity to report and the urgency that marks an asset as at risk. Both are matched exactly.
SEVERE = "Severe"
IMMEDIATE = "Immediate"
DESCRIPTION_WIDTH = 500

# Identifies an alert by its feed and position; also the sort order for deduplication.
ALERT_KEY = ["feed_id", "pos"]


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its ``outcome`` and, if that is ``ok``, its parsed ``entries``."""
    parsed = with_json(
        feeds, "feed", expr(f"if(status = {HTTP_OK}, body, NULL)"), FEED_SCHEMA
    )
    outcome = f"""CASE WHEN status IS NULL THEN 'no_reply' WHEN status != {HTTP_OK} THEN 'http_error'
        WHEN feed.features IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome"""
    return parsed.selectExpr("*", outcome, "feed.features.properties AS entries").drop(
        "body", "feed"
    )


def parse_watched_feeds(feeds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter feeds to watchlist states and apply ``parse_feeds``. Also supports streaming DataFrames."""
    return parse_feeds(
        filter_by_watchlist(repartition_if_small(feeds, "feed_id"), watchlist, "state")
    )


def materialize_severe_feeds(feeds: DataFrame) -> DataFrame:
    """Materialize parsed feeds for reuse. Non-severe entries are set to null, preserving array positions."""
    severe_only = (
        f"transform(entries, entry -> if(entry.severity = '{SEVERE}', entry, NULL))"
    )
    return materialize(feeds.withColumn("entries", expr(severe_only)))


def failed_feeds(feeds: DataFrame) -> DataFrame:
    return feeds.filter("outcome != 'ok'").select(
        "feed_id", "state", "fetched_at", "status", "outcome"
    )


def all_alerts(feeds: DataFrame) -> DataFrame:
    """Explode successfully parsed feeds into one typed row per entry."""
    entries = feeds.select(
        "feed_id", "state", "fetched_at", posexplode("entries").alias("pos", "entry")
    )
    timestamp_cols = {
        name: parse_instant(f"entry.{name}") for name in ("sent", "onset", "ends")
    }
    return entries.withColumns(timestamp_cols).selectExpr(
        *ALERT_KEY,
        "entry.id AS alert_id",
        "fetched_at",
        "state",
        "entry.areaDesc AS area",
        "entry.event",
        *timestamp_cols,
        "array_compact(entry.geocode.SAME) AS geocodes",
        "entry.severity",
        "entry.certainty",
        "entry.urgency",
        "entry.headline",
        "entry.description AS descr",
    )


def severe_alerts(feeds: DataFrame, severities: Sequence[str] = (SEVERE,)) -> DataFrame:
    return all_alerts(feeds).filter(col("severity").isin(*severities))


def latest_versions(alerts: DataFrame) -> DataFrame:
    """Return the latest record for each ``alert_id``: its last entry in its most recent poll."""
    return first_per_key(
        alerts, ["alert_id"], [desc("fetched_at"), desc("feed_id"), desc("pos")]
    )


def explode_alert_geocodes(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and county ``geocode``, with leading zeros stripped."""
    alert_geocodes = alerts.withColumn("geocode", explode("geocodes")).drop("geocodes")
    return alert_geocodes.withColumn("geocode", strip_leading_zeros("geocode"))


def coded_counties(counties: DataFrame) -> DataFrame:
    return counties.withColumn("geocode", strip_leading_zeros("fips"))


def deduplicate_alert_geocodes(alerts: DataFrame) -> DataFrame:
    """Keep the first alert for each geocode, event and area, since every poll repeats the active alerts."""
    return first_per_key(
        explode_alert_geocodes(alerts), ["geocode", "event", "area"], ALERT_KEY
    )


def filter_alerted_counties(alerts: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the counties referenced by at least one alert, with their ``geocode``."""
    return coded_counties(counties).join(
        explode_alert_geocodes(alerts).select("geocode").distinct(),
        "geocode",
        "left_semi",
    )


def format_alert_report(alerts: DataFrame) -> DataFrame:
    geocodes_csv = expr("if(size(geocodes) > 0, array_join(geocodes, ','), NULL)")
    return alerts.withColumn("geocodes", geocodes_csv).drop("alert_id", "fetched_at")


def format_county_report(alerted_counties: DataFrame) -> DataFrame:
    """Format the output of ``filter_alerted_counties`` with geocodes ranked lexicographically and shapes as WKT."""
    ranks = with_row_number(
        alerted_counties.select("geocode").distinct(), ["geocode"], "code_rank"
    )
    ranked = shape_as_wkt(
        repartition_if_small(alerted_counties, "county_id").join(ranks, "geocode")
    )
    return ranked.selectExpr(
        "county_id",
        "geocode AS fips",
        "state",
        "county_name",
        "int(code_rank) AS code_rank",
        "wkt",
    )


def join_alert_counties(alert_geocodes: DataFrame, counties: DataFrame) -> DataFrame:
    """Left join alert geocodes to counties and their WKT boundaries, keeping unmatched geocodes."""
    boundaries = shape_as_wkt(
        coded_counties(repartition_if_small(counties, "county_id"))
    ).drop("state")
    return alert_geocodes.join(boundaries, "geocode", "left").select(
        *ALERT_KEY,
        "geocode",
        "county_id",
        "state",
        "event",
        "area",
        "urgency",
        "county_name",
        "wkt",
    )


def wrap_description() -> Column:
    return wrap_lines("descr", DESCRIPTION_WIDTH)


def fetch_feeds(
    spark: SparkSession,
    data_dir: str,
    outputs: OutputStore,
    service: Service | None = None,
) -> DataFrame:
    """Request active alerts once per watchlist state and return the responses parsed as in ``parse_watched_feeds``.

    Writes the raw responses to ``alert_replies``. Without a ``service``, replays each state's latest stored poll.
    """
    url = concat(lit(ALERTS_URL), "state")
    requests = get_watchlist_terms(
        read_table(spark, data_dir, "watchlist"), "state"
    ).withColumn("url", url)
    if service is None:
        polls = read_table(spark, data_dir, "alert_feeds")
        service = build_replay_service(
            polls.withColumns({"url": url, "reply_id": col("feed_id")})
        )
    responses = service(requests.select("url")).withColumn(
        "fetched_at", current_timestamp()
    )
    responses = outputs.through_table("alert_replies", responses).withColumnRenamed(
        "reply_id", "feed_id"
    )
    return parse_feeds(requests.join(responses, "url"))


def state_alert_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Request active alerts once per watchlist state and report each request's outcome. Writes ``alert_replies``."""
    return fetch_feeds(
        spark, data_dir, OutputStore(spark, out_dir), service
    ).selectExpr(
        "state",
        "url",
        "feed_id",
        "status",
        "outcome",
        "coalesce(array_size(entries), 0L) AS n_alerts",
        f"coalesce(array_size(filter(entries, entry -> entry.severity = '{SEVERE}')), 0L) AS n_severe",
    )


def severe_alert_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all severe alerts for watchlist states, with typed columns and UTC timestamps.

    Writes ``severe_alerts`` and ``failed_feeds``, which includes the reason for each failure.
    """
    outputs = OutputStore(spark, out_dir)
    feeds = materialize_severe_feeds(
        parse_watched_feeds(*read_tables(spark, data_dir, "alert_feeds", "watchlist"))
    )
    report = format_alert_report(severe_alerts(feeds))
    with side_by_side(spark) as submit:
        submit(outputs.write_csv, "failed_feeds", failed_feeds(feeds))
        submit(outputs.write_csv, "severe_alerts", report)
    return report


def affected_counties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the counties referenced by any severe alert, with their boundaries. Writes ``affected_counties``."""
    feeds, watchlist, counties = read_tables(
        spark, data_dir, "alert_feeds", "watchlist", "counties"
    )
    report = format_county_report(
        materialize(
            filter_alerted_counties(
                severe_alerts(parse_watched_feeds(feeds, watchlist)), counties
            )
        )
    )
    OutputStore(spark, out_dir).write_csv("affected_counties", report)
    return report


def alert_county_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join deduplicated severe alerts to their counties. Writes ``alert_counties`` with shapes."""
    feeds, watchlist, counties = read_tables(
        spark, data_dir, "alert_feeds", "watchlist", "counties"
    )
    alerts = severe_alerts(parse_watched_feeds(feeds, watchlist))
    alert_geocodes = deduplicate_alert_geocodes(
        alerts.select(*ALERT_KEY, "geocodes", "state", "event", "area", "urgency")
    )
    alert_counties = join_alert_counties(materialize(alert_geocodes), counties)
    OutputStore(spark, out_dir).write_csv("alert_counties", alert_counties)
    return alert_counties.drop("wkt")


def alert_description_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description of each severe alert, word-wrapped for display."""
    alerts = severe_alerts(
        parse_watched_feeds(*read_tables(spark, data_dir, "alert_feeds", "watchlist"))
    )
    return alerts.withColumn("lines", wrap_description()).select(
        *ALERT_KEY,
        array_join("lines", "\n").alias("descr"),
        array_size("lines").alias("n_lines"),
    )
