"""Post messages and record every attempt in an outbox table.

A *poster* takes rows with a ``tweet``, posts them and adds ``error``: null on success, otherwise the refusal reason.
The outbox records each attempt exactly once. A live post may still be duplicated if its task fails after sending.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, length, when

from signalmill.operators.python_rows import flat_map_rows
from signalmill.sources.outputs import OutputStore
from signalmill.streaming.sinks import BatchTable, process_without_writing, run_stream

MAX_TWEET_LENGTH = 280

Poster = Callable[[DataFrame], DataFrame]


class PostRefusedError(Exception):
    """Raised by a posting client when a post is refused. The message is stored in the outbox's ``error`` column."""


def dry_run_poster(posts: DataFrame) -> DataFrame:
    """Flag posts that exceed the service's length limit, without sending anything."""
    return posts.withColumn(
        "error", when(length("tweet") > MAX_TWEET_LENGTH, "too_long")
    )


def make_live_poster(send: Callable[[str], None]) -> Poster:
    """Return a poster that calls ``send`` on the executors.

    Any exception other than ``PostRefusedError`` fails the batch so that it can be retried.
    """

    def try_post(tweet: str) -> list[tuple]:
        try:
            send(tweet)
        except PostRefusedError as error:
            return [(str(error),)]
        return [(None,)]

    return lambda posts: flat_map_rows(
        posts.withColumn("_text", col("tweet")), try_post, ["_text"], "error string"
    )


def post_stream(
    posts: DataFrame, outputs: OutputStore, poster: Poster = dry_run_poster
) -> DataFrame:
    """Post a stream's tweets and return the full ``outbox``. Refusals are recorded without failing the stream."""

    def with_post_status(batch: DataFrame) -> DataFrame:
        return poster(batch).selectExpr(
            *posts.columns, "if(error IS NULL, 'posted', 'refused') AS status", "error"
        )

    outbox = BatchTable(
        outputs.spark, outputs.path("outbox"), with_post_status(posts).schema
    )

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        if outbox.has_batch(batch_id):
            process_without_writing(batch)
            return
        observation = Observation()
        outbox.write(
            with_post_status(batch).observe(
                observation, count("error").alias("refused")
            ),
            batch_id,
        )
        if n_refused := observation.get["refused"]:
            logging.getLogger(__name__).warning(
                "batch %d: %d posts were refused", batch_id, n_refused
            )

    run_stream(posts.writeStream.foreachBatch(post_batch), outputs, "outbox")
    return outbox.read()
