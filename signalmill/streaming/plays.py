"""Streaming jobs that publish touchdowns and penalties from incoming game pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, count, explode

from signalmill.operators.partitioning import repartition_if_small
from signalmill.plans.messages import MESSAGE_SCHEMAS, PLAY_TOPIC
from signalmill.plans.plays import (
    LATEST_PLAY_COUNT,
    build_announcements,
    keep_latest_plays,
    explode_plays,
    with_plays,
)
from signalmill.sources.csv_files import build_csv_stream_writer, stream_csv
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table, stream_table
from signalmill.sources.topics import FolderTopic, Topic, decode
from signalmill.streaming.consumers import filter_postable_plays
from signalmill.streaming.dedupe import deduplicate_stream
from signalmill.streaming.outbox import Poster, dry_run_poster, post_stream
from signalmill.streaming.sinks import run_stream


def _read_page_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_pages = read_table(spark, data_dir, "play_pages")
    return repartition_if_small(
        stream_table(spark, data_dir, "play_pages"),
        "page_id",
        sized_like=existing_pages,
    )


def publish_plays(pages: DataFrame, topic: Topic, outputs: OutputStore) -> None:
    """Publish each page's distinct touchdowns and penalties. Plays are not deduplicated across snapshots."""
    scraped = with_plays(pages.select("page_id", "html"))
    plays = scraped.select(
        explode(array_distinct("plays.play_text")).alias("play_text")
    )
    run_stream(
        topic.publisher(build_announcements(plays).select("tweet", "type")),
        outputs,
        "publisher",
    )


def stream_play_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify plays as pages arrive, publish them to a file-backed topic, and return message counts per tweet."""
    outputs = OutputStore(spark, out_dir)
    topic = FolderTopic(outputs.path(PLAY_TOPIC), PLAY_TOPIC)
    publish_plays(_read_page_stream(spark, data_dir), topic, outputs)
    published = decode(topic.read(spark), MESSAGE_SCHEMAS[PLAY_TOPIC])
    return published.groupBy("tweet", "type").agg(count("*").alias("n_messages"))


def play_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    poster: Poster = dry_run_poster,
    latest: int | None = None,
) -> DataFrame:
    """Scrape new pages, publish their touchdowns and penalties, and post each once per game.

    The scraper, producer and consumer are three streams, linked by the ``plays`` CSV and the topic. Returns the
    outbox, with the ``status`` of every attempt. ``latest`` limits each page to that many of its most recent plays.
    """
    outputs = OutputStore(spark, out_dir)
    topic = topic or FolderTopic(outputs.path(PLAY_TOPIC), PLAY_TOPIC)

    pages = with_plays(_read_page_stream(spark, data_dir))
    scraped = explode_plays(
        pages if latest is None else keep_latest_plays(pages, latest)
    )
    run_stream(
        build_csv_stream_writer(scraped, outputs.path("plays")), outputs, "scraper"
    )

    announcements = build_announcements(
        stream_csv(spark, outputs.path("plays"), scraped.schema)
    )
    run_stream(
        topic.publisher(announcements.select("tweet", "type", "gamecode")),
        outputs,
        "publisher",
    )

    # Deduplicate in the consumer, where one step handles both overlapping snapshots and broker redeliveries.
    messages = topic.subscribe(spark, outputs.path("subscription"))
    plays = filter_postable_plays(
        decode(messages, f"{MESSAGE_SCHEMAS[PLAY_TOPIC]}, gamecode bigint")
    )
    posts = deduplicate_stream(
        plays.select("gamecode", "tweet", "type"), ["gamecode", "tweet"]
    )
    return post_stream(posts, outputs, poster).drop("error")


def breaking_play_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like ``play_alerts``, but post only plays that are among the two most recent in at least one snapshot."""
    return play_alerts(spark, data_dir, out_dir, latest=LATEST_PLAY_COUNT)
