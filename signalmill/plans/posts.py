"""Posting frequency and timelines for news agencies on the watchlist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc, lower

from signalmill.functions.times import DAYS_PER_WEEK, HOURS_PER_WEEK, utc_week_start
from signalmill.operators.joins import lookup_join
from signalmill.operators.ranking import top_per_key
from signalmill.operators.reports import report_grid
from signalmill.plans.watchlist import filter_by_watchlist, get_watchlist_terms
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_tables
from signalmill.workspace import materialize

TIMELINE_LENGTH = 5000


def get_latest_posts(
    candidates: DataFrame, keys: Sequence[str], limit: int, posts: DataFrame
) -> DataFrame:
    """Return the latest ``limit`` distinct posts per key in ``candidates``, with their rank as ``position``.

    Ranking uses only the timestamp and ID; text is joined from ``posts`` for the selected rows only.
    """
    post_timestamps = candidates.select(*keys, "post_id", "created_at").distinct()
    latest = materialize(
        top_per_key(
            post_timestamps,
            keys,
            [desc("created_at"), desc("post_id")],
            limit,
            "position",
        )
    )
    return (
        lookup_join(posts.select("post_id", "full_text"), latest, "post_id")
        .dropna(subset="position")
        .distinct()
    )


def agency_posts(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Lowercase the agency handle and filter posts to watchlist agencies. Keeps duplicates and supports streaming."""
    return filter_by_watchlist(
        posts.withColumn("agency", lower("agency")), watchlist, "agency"
    )


def exclude_replies(posts: DataFrame) -> DataFrame:
    return posts.filter("is_reply IS NOT TRUE")


def _compute_weekly_rates(posts: DataFrame, grid: DataFrame) -> DataFrame:
    """Count distinct non-reply posts per ``grid`` row as a weekly total, and derive daily and hourly rates."""
    counts = (
        exclude_replies(posts)
        .groupBy(*grid.columns)
        .agg(count_distinct("post_id").alias("tweets_w"))
    )
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"tweets_w / {DAYS_PER_WEEK} AS tweets_d",
            f"tweets_w / {HOURS_PER_WEEK} AS tweets_h",
        )
    )


def posting_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute posts per week, day and hour for each watchlist agency, assuming the table covers one week.

    Excludes replies. Writes ``posting_frequency``.
    """
    posts, watchlist = read_tables(spark, data_dir, "posts", "watchlist")
    report = materialize(
        _compute_weekly_rates(
            agency_posts(posts, watchlist), get_watchlist_terms(watchlist, "agency")
        )
    )
    OutputStore(spark, out_dir).write_csv("posting_frequency", report)
    return report


def weekly_posting_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist agency's posting rates for every calendar week present in the posts table."""
    posts, watchlist = read_tables(spark, data_dir, "posts", "watchlist")
    posts_with_week = posts.withColumn("week_start", utc_week_start("created_at"))
    grid = report_grid(
        get_watchlist_terms(watchlist, "agency"),
        posts_with_week.select("week_start").distinct(),
    )
    return _compute_weekly_rates(agency_posts(posts_with_week, watchlist), grid)


def agency_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 5,000 posts for each watchlist agency, excluding replies."""
    posts = exclude_replies(
        agency_posts(*read_tables(spark, data_dir, "posts", "watchlist"))
    )
    timelines = get_latest_posts(posts, ["agency"], TIMELINE_LENGTH, posts)
    return timelines.select("post_id", "agency", "position", "created_at", "full_text")
