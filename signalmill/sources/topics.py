"""Message topics backed by Kafka or by files. Messages are unkeyed UTF-8 JSON.

Both backends give subscribers the same columns: ``topic``, ``shard``, ``msg_offset``, ``sent_at`` and ``payload``.
"""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from signalmill.operators.columns import with_json
from signalmill.sources import files
from signalmill.sources.tables import SCHEMAS, stream_files

MESSAGE_KEY = ["topic", "shard", "msg_offset"]

FILE_ID_EXPR = "shiftrightunsigned(xxhash64(_metadata.file_path), 1)"

StartingOffsets = Literal["earliest", "latest"]


def encode(df: DataFrame) -> Column:
    """Serialize each row as a JSON object, including null fields."""
    return to_json(struct(*df.columns), {"ignoreNullFields": "false"}).cast("binary")


def decode(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``payload`` into the fields of ``schema``. ``decoded`` flags whether it is a single UTF-8 JSON object."""
    text = try_validate_utf8(col("payload").cast("string"))
    parsed = with_json(messages, "_message", text, schema)
    return parsed.select(
        *messages.columns, isnotnull("_message").alias("decoded"), "_message.*"
    )


def with_shard_and_offset(messages: DataFrame) -> DataFrame:
    """Set ``shard`` and ``msg_offset`` to the file ID and row index where either is null. Requires a file scan."""
    has_position = isnotnull("shard") & isnotnull("msg_offset")
    defaults = {"shard": expr(FILE_ID_EXPR), "msg_offset": col("_metadata.row_index")}
    return messages.withColumns(
        {
            name: when(has_position, col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


class Topic(Protocol):
    def publish(self, df: DataFrame) -> None:
        """Publish one message per row."""

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes one message per row."""

    def subscribe(
        self, spark: SparkSession, state_dir: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only the first time a consumer's ``state_dir`` is used."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Spark tracks the files by name, and each is treated as a separate shard.

    A directory supports either batch publishers or a single streaming publisher, whose commit log then determines
    which files are visible to subscribers.
    """

    path: str
    name: str

    def _messages(self, df: DataFrame) -> DataFrame:
        return df.select(
            lit(self.name).alias("topic"),
            current_timestamp().alias("sent_at"),
            encode(df).alias("payload"),
        )

    def publish(self, df: DataFrame) -> None:
        self._messages(df).write.parquet(self.path, mode="append")

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        return (
            self._messages(df).writeStream.format("parquet").option("path", self.path)
        )

    def subscribe(
        self, spark: SparkSession, state_dir: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        messages = stream_files(spark, self.path, SCHEMAS["broker_log"])
        if start == "latest" and (backlog_file_ids := self._backlog(spark, state_dir)):
            # Spark evaluates file metadata filters before opening a file, so backlog files are never read.
            messages = messages.filter(
                f"{FILE_ID_EXPR} NOT IN ({', '.join(map(str, backlog_file_ids))})"
            )
        return with_shard_and_offset(messages).filter(col("topic") == self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        messages = spark.read.schema(SCHEMAS["broker_log"]).parquet(self.path)
        return with_shard_and_offset(messages).filter(col("topic") == self.name)

    def _backlog(self, spark: SparkSession, state_dir: str) -> list[int]:
        """Return the IDs of the files that were in the topic when the consumer first subscribed."""
        backlog_dir = f"{state_dir}/backlog"
        if not files.is_file(spark, f"{backlog_dir}/_SUBSCRIBED"):
            file_ids = (
                spark.read.format("binaryFile")
                .load(self.path)
                .selectExpr(f"{FILE_ID_EXPR} AS number")
            )
            file_ids.write.parquet(backlog_dir, mode="append")
            files.create_marker_file(spark, f"{backlog_dir}/_SUBSCRIBED")
        return [
            row.number
            for row in spark.read.schema("number bigint").parquet(backlog_dir).collect()
        ]


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "offset AS msg_offset",
        "topic",
        "bigint(partition) AS shard",
        "timestamp AS sent_at",
        "value AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    servers: str
    name: str

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **extra_options}

    def publish(self, df: DataFrame) -> None:
        df.select(encode(df).alias("value")).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        writer = df.select(encode(df).alias("value")).writeStream
        return writer.format("kafka").options(**self._options(topic=self.name))

    def subscribe(
        self, spark: SparkSession, state_dir: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self._options(subscribe=self.name, startingOffsets=start)
        )
        return from_kafka_records(reader.load())
