"""Streaming aggregations of posting rates and topic sentiment.

The streams keep only deduplication state. Each batch's new posts are aggregated and merged into the stored
totals, so a late-arriving post is still counted in the correct hour or day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.times import utc_date, utc_hour
from signalmill.plans.posts import agency_posts, exclude_replies
from signalmill.plans.topics import AGENCY_TOPIC_KEY, score_matches, match_topics
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table, read_tables, stream_table
from signalmill.streaming.dedupe import deduplicate_stream
from signalmill.streaming.sinks import BatchTable, run_stream

# Scores have four decimal places. Scaling them to integers keeps sums exact regardless of batching.
SCORE_SCALE = 10_000


def _update_running_totals(
    stream: DataFrame,
    to_increments: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    outputs: OutputStore,
    name: str,
) -> DataFrame:
    """Apply ``to_increments`` to each batch, sum the result by ``keys`` into table ``name``, and return the table."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in df.drop(*keys).columns)
        )

    table = BatchTable(
        outputs.spark,
        outputs.path(name),
        to_increments(stream).schema,
        merge=sum_by_key,
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: table.write(to_increments(batch), batch_id)
    )
    run_stream(writer, outputs, name)
    return table.read()


def stream_posting_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly post counts per watched agency, excluding replies, in the ``hourly_posts`` table."""
    posts = agency_posts(
        stream_table(spark, data_dir, "posts"), read_table(spark, data_dir, "watchlist")
    )
    posts_with_hour = exclude_replies(posts).select(
        "post_id", "agency", utc_hour("created_at").alias("hour_start")
    )
    keys = ["agency", "hour_start"]

    def to_increments(batch: DataFrame) -> DataFrame:
        return batch.selectExpr(*keys, "1L AS tweets_h")

    return _update_running_totals(
        deduplicate_stream(posts_with_hour, ["post_id"]),
        to_increments,
        keys,
        OutputStore(spark, out_dir),
        "hourly_posts",
    )


def stream_topic_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``daily_sentiment`` and return the daily post count and mean sentiment per agency and topic."""
    watchlist, lexicon = read_tables(spark, data_dir, "watchlist", "lexicon")
    matches = match_topics(stream_table(spark, data_dir, "posts"), watchlist)
    matches_with_day = matches.select(
        *AGENCY_TOPIC_KEY, utc_date("created_at").alias("day"), "post_id", "full_text"
    )
    keys = [*AGENCY_TOPIC_KEY, "day"]

    def to_increments(batch: DataFrame) -> DataFrame:
        scaled_score = f"bigint(round(sentiment_score * {SCORE_SCALE})) AS score_units"
        return score_matches(batch, lexicon).selectExpr(
            *keys, "1L AS tweet_count", scaled_score
        )

    new_matches = deduplicate_stream(matches_with_day, ["post_id", "topic"])
    totals = _update_running_totals(
        new_matches, to_increments, keys, OutputStore(spark, out_dir), "daily_sentiment"
    )
    return totals.selectExpr(
        *keys,
        "tweet_count",
        f"score_units / tweet_count / {SCORE_SCALE} AS mean_sentiment",
    )
