"""Topic names, message schemas and the message archive job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.operators.partitioning import repartition_if_small
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table
from signalmill.sources.topics import MESSAGE_KEY, decode

PLAY_TOPIC = "game_plays"
NOTICE_TOPIC = "asset_notices"
MESSAGE_SCHEMAS = {
    PLAY_TOPIC: "tweet string, type string",
    NOTICE_TOPIC: "asset_name string, detailed_forecast string",
}


def message_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the play and notice topics into a single ``archive`` table, flagging messages that fail to decode."""
    broker_log = read_table(spark, data_dir, "broker_log").select(
        *MESSAGE_KEY, "sent_at", "payload"
    )
    messages = repartition_if_small(broker_log, *MESSAGE_KEY).distinct()
    decoded = (
        decode(messages.filter(col("topic") == topic), schema)
        for topic, schema in MESSAGE_SCHEMAS.items()
    )
    archive = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), decoded
    )
    return OutputStore(spark, out_dir).through_table("archive", archive.drop("payload"))
