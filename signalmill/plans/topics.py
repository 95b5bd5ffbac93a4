"""Topic matching and sentiment analysis for the news agencies and topics on the watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    percentile_approx,
    sort_array,
    struct,
)

from signalmill.operators.joins import broadcast_if_small
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.ranking import top_per_key
from signalmill.operators.reports import report_grid
from signalmill.operators.search import match_searches
from signalmill.operators.sentiment import score_sentiment
from signalmill.plans.posts import agency_posts, get_latest_posts
from signalmill.plans.watchlist import get_watchlist_terms
from signalmill.session import side_by_side
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table, read_tables
from signalmill.workspace import materialize

LANGUAGE = "en"
AGENCY_TOPIC_KEY = ["agency", "topic"]
POSTS_PER_LIST = 1000
EXTREMES_PER_SIDE = 3
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def match_topics(
    posts: DataFrame, watchlist: DataFrame, as_phrase: bool = False
) -> DataFrame:
    """Return watchlist agencies' English posts, one row per matching topic. Keeps duplicates and supports streaming."""
    english_posts = repartition_if_small(
        agency_posts(posts.filter(col("lang") == LANGUAGE), watchlist), "post_id"
    )
    return match_searches(
        english_posts,
        "full_text",
        get_watchlist_terms(watchlist, "topic"),
        "topic",
        as_phrase,
    )


def _build_agency_topic_pairs(watchlist: DataFrame) -> DataFrame:
    return report_grid(
        get_watchlist_terms(watchlist, "agency"),
        get_watchlist_terms(watchlist, "topic"),
    )


def build_topic_content(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return distinct topic matches with the match count for their agency and topic.

    An agency-topic pair with no matches gets one row with a zero count and null post columns.
    """
    matches = match_topics(posts, watchlist).selectExpr(
        *AGENCY_TOPIC_KEY, "post_id", "full_text AS tweet_content"
    )
    matches = materialize(matches.distinct())
    padded_matches = matches.select(*AGENCY_TOPIC_KEY, "post_id").unionByName(
        _build_agency_topic_pairs(watchlist), allowMissingColumns=True
    )
    counts = materialize(
        padded_matches.groupBy(*AGENCY_TOPIC_KEY).agg(
            count("post_id").alias("tweet_count")
        )
    )
    return (
        matches.join(broadcast_if_small(counts), AGENCY_TOPIC_KEY)
        .unionByName(counts.filter("tweet_count = 0"), allowMissingColumns=True)
        .select(*AGENCY_TOPIC_KEY, "post_id", "tweet_count", "tweet_content")
    )


def score_content(content: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment_score`` to the ``build_topic_content`` output, drop rows without a post, and materialize."""
    scores = score_sentiment(
        content.select("post_id", "tweet_content"), "tweet_content", lexicon
    )
    return materialize(
        content.join(scores, "post_id").select(*content.columns, "sentiment_score")
    )


def score_matches(matches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``full_text`` with ``sentiment_score``. Each post is scored once, even if it matches several topics."""
    posts = matches.groupBy(*matches.drop("topic").columns).agg(
        collect_set("topic").alias("topic")
    )
    return score_sentiment(posts, "full_text", lexicon).withColumn(
        "topic", explode("topic")
    )


def _load_scored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, watchlist, lexicon = read_tables(
        spark, data_dir, "posts", "watchlist", "lexicon"
    )
    return score_matches(
        match_topics(posts, watchlist).select(
            *AGENCY_TOPIC_KEY, "post_id", "full_text"
        ),
        lexicon,
    )


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentiment score from -1 to 1 for each post that has text."""
    posts, lexicon = read_tables(spark, data_dir, "posts", "lexicon")
    texts = repartition_if_small(posts.select("post_id", "full_text"), "post_id")
    return score_sentiment(texts, "full_text", lexicon)


def topic_content_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the posts and post count for each agency and topic as ``content``, and return the exported rows."""
    content = build_topic_content(*read_tables(spark, data_dir, "posts", "watchlist"))
    # Restore empty terms, which the CSV reader parses as null.
    return (
        OutputStore(spark, out_dir)
        .through_csv("content", content)
        .fillna("", AGENCY_TOPIC_KEY)
    )


def scored_topic_content(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the sentiment of the exported ``content``, dropping rows without a post. Writes ``scored_content``."""
    outputs = OutputStore(spark, out_dir)
    scored = score_content(
        topic_content_export(spark, data_dir, outputs.root),
        read_table(spark, data_dir, "lexicon"),
    )
    outputs.write_csv("scored_content", scored)
    return scored


def topic_sentiment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the post count and mean sentiment for each agency-topic pair with at least one match.

    Writes the underlying posts as ``content`` and ``scored_content``.
    """
    outputs = OutputStore(spark, out_dir)
    posts, watchlist, lexicon = read_tables(
        spark, data_dir, "posts", "watchlist", "lexicon"
    )
    content = build_topic_content(posts, watchlist)
    with side_by_side(spark) as submit:
        submit(outputs.write_csv, "content", content)
        scored = score_content(content, lexicon)
        outputs.write_csv("scored_content", scored)
    mean_sentiment = avg("sentiment_score").alias("mean_sentiment")
    return scored.groupBy(*AGENCY_TOPIC_KEY).agg(
        count("*").alias("tweet_count"), mean_sentiment
    )


def topic_post_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency-topic pair's search query and its latest 1,000 posts as delimited ID and text lists."""
    posts, watchlist = read_tables(spark, data_dir, "posts", "watchlist")
    post_lists = (
        get_latest_posts(
            match_topics(posts, watchlist),
            AGENCY_TOPIC_KEY,
            POSTS_PER_LIST,
            agency_posts(posts, watchlist),
        )
        .groupBy(*AGENCY_TOPIC_KEY)
        .agg(
            sort_array(collect_list(struct("position", "post_id", "full_text"))).alias(
                "posts"
            )
        )
    )
    return (
        _build_agency_topic_pairs(watchlist)
        .join(post_lists, AGENCY_TOPIC_KEY, "left")
        .selectExpr(
            *AGENCY_TOPIC_KEY,
            "topic || ' from:' || agency AS search",
            "coalesce(array_size(posts), 0L) AS tweet_count",
            "concat_ws(',', cast(posts.post_id AS array<string>)) AS post_ids",
            "concat_ws(' | ', posts.full_text) AS tweet_content",
        )
    )


def topic_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative posts for each agency and topic."""
    non_neutral = _load_scored_matches(spark, data_dir).filter("sentiment_score != 0")
    with_polarity = non_neutral.withColumn(
        "side", expr("if(sentiment_score > 0, 'positive', 'negative')")
    )
    sort_keys = [F.abs("sentiment_score").desc(), "post_id"]
    top_posts = top_per_key(
        with_polarity,
        [*AGENCY_TOPIC_KEY, "side"],
        sort_keys,
        EXTREMES_PER_SIDE,
        "place",
    )
    return top_posts.select(
        *AGENCY_TOPIC_KEY, "side", "place", "post_id", "sentiment_score"
    )


def topic_sentiment_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sentiment quantiles per agency and topic using mergeable, bounded-size sketches."""
    percentiles = percentile_approx(
        "sentiment_score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        _load_scored_matches(spark, data_dir)
        .groupBy(*AGENCY_TOPIC_KEY)
        .agg(count("*").alias("tweet_count"), *quantile_columns)
    )
