"""Consumers for topics written by external producers."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, lower

from signalmill.plans.messages import MESSAGE_SCHEMAS, NOTICE_TOPIC, PLAY_TOPIC
from signalmill.plans.plays import PLAY_TYPES
from signalmill.sources import files
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import stream_table
from signalmill.sources.topics import (
    MESSAGE_KEY,
    FolderTopic,
    StartingOffsets,
    Topic,
    decode,
    with_shard_and_offset,
)
from signalmill.streaming.dedupe import deduplicate_stream
from signalmill.streaming.outbox import Poster, dry_run_poster, post_stream
from signalmill.streaming.sinks import append_stream


def load_logged_topic(data_dir: str, name: str) -> Topic:
    """Return the topic ``name`` from the stored broker log."""
    return FolderTopic(f"{data_dir}/broker_log.parquet", name)


def consume_topic(
    topic: Topic, schema: str, outputs: OutputStore, start: StartingOffsets = "earliest"
) -> DataFrame:
    """Consume a topic into the ``delivered`` table, and return the fields of all successfully decoded messages.

    Malformed messages keep their raw payload and are quarantined in the table's ``decoded=false`` partition.
    """
    messages = topic.subscribe(outputs.spark, outputs.path("subscription"), start)
    decoded = decode(deduplicate_stream(messages, MESSAGE_KEY), schema)
    fields = decoded.drop(*messages.columns, "decoded").columns
    records = decoded.withColumn("payload", expr("if(decoded, NULL, payload)"))
    return (
        append_stream(records, outputs, "delivered", "decoded")
        .filter("decoded")
        .select("shard", "msg_offset", *fields)
    )


def filter_postable_plays(
    plays: DataFrame, types: Collection[str] = tuple(PLAY_TYPES.values())
) -> DataFrame:
    """Lowercase ``type`` and keep the decoded play messages that have a tweet and a type in ``types``."""
    normalized = plays.withColumn("type", lower("type"))
    return normalized.filter(col("type").isin(*types) & isnotnull("tweet"))


def store_messages(messages: DataFrame, outputs: OutputStore, run_no: int) -> DataFrame:
    """Deduplicate a message stream and append it to the ``messages`` table, tagged with ``run_no``."""
    validated = decode(deduplicate_stream(messages, MESSAGE_KEY), "type string").drop(
        "type"
    )
    return append_stream(
        validated.withColumn("run_no", lit(run_no)), outputs, "messages"
    )


def summarize_consumption(messages: DataFrame) -> DataFrame:
    """Return message counts and offset ranges per topic, shard and ``store_messages`` run."""
    return messages.groupBy("topic", "shard", "run_no").agg(
        count("*").alias("n_messages"),
        count_if(~col("decoded")).alias("n_undecodable"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )


def stream_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest messages from all topics, and return a consumption summary for every run so far.

    Runs are numbered from 1. Retrying a failed run reuses its number.
    """
    outputs = OutputStore(spark, out_dir)
    run_no = 1 + len(files.glob_paths(spark, outputs.path("finished_runs/[0-9]*")))
    messages = store_messages(
        with_shard_and_offset(stream_table(spark, data_dir, "broker_log")),
        outputs,
        run_no,
    )
    files.create_marker_file(spark, outputs.path(f"finished_runs/{run_no}"))
    return summarize_consumption(messages)


def stream_asset_notices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Consume the notice topic from the earliest offset, and return each notice's asset name and forecast."""
    topic = topic or load_logged_topic(data_dir, NOTICE_TOPIC)
    return consume_topic(
        topic, MESSAGE_SCHEMAS[NOTICE_TOPIC], OutputStore(spark, out_dir)
    )


def stream_play_tail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Consume the play topic from the latest offset as of the first run, so that only new messages are delivered."""
    topic = topic or load_logged_topic(data_dir, PLAY_TOPIC)
    return consume_topic(
        topic, MESSAGE_SCHEMAS[PLAY_TOPIC], OutputStore(spark, out_dir), start="latest"
    )


def stream_play_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    poster: Poster = dry_run_poster,
) -> DataFrame:
    """Consume the play topic, post its touchdowns and penalties, and return the outbox of all attempts."""
    outputs = OutputStore(spark, out_dir)
    messages = (topic or load_logged_topic(data_dir, PLAY_TOPIC)).subscribe(
        spark, outputs.path("subscription")
    )
    plays = filter_postable_plays(
        decode(deduplicate_stream(messages, MESSAGE_KEY), MESSAGE_SCHEMAS[PLAY_TOPIC])
    )
    return post_stream(
        plays.select("shard", "msg_offset", "type", "tweet"), outputs, poster
    )
