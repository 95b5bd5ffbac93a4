"""Extract plays from snapshots of live play-by-play pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, inline, lit, posexplode, struct

from signalmill.functions.text import classify_by_keyword
from signalmill.operators.partitioning import repartition_if_small
from signalmill.session import side_by_side
from signalmill.sources.html_tables import with_table_cells
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table
from signalmill.workspace import materialize

# Plays are listed in the first column of each page's sixth table, newest first.
PLAY_TABLE_INDEX = 5
PLAY_COLUMN_INDEX = 0
LATEST_PLAY_COUNT = 2

# Maps the keywords that trigger an announcement to play types, in order of precedence.
PLAY_TYPES = {"TOUCHDOWN": "touchdown", "Penalty": "penalty"}
HASHTAGS = ("#GameDay", "#PlayByPlay")


def with_plays(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``n_tables`` and ``plays``, an array of ``(row_idx, play_text)``. Supports streaming."""
    plays_sql = """transform(
        filter(cells, cell -> NOT cell.is_header AND cell.cell_text != ''),
        cell -> named_struct('row_idx', cell.row_idx, 'play_text', cell.cell_text))"""
    parsed_pages = with_table_cells(
        repartition_if_small(pages, "page_id"), PLAY_TABLE_INDEX, PLAY_COLUMN_INDEX
    )
    return parsed_pages.withColumn("plays", expr(plays_sql)).drop("cells")


def keep_latest_plays(parsed_pages: DataFrame, count: int) -> DataFrame:
    """Limit each page's ``plays`` to the latest ``count`` distinct plays, keeping the first occurrence of each."""
    latest_texts_sql = f"slice(array_distinct(plays.play_text), 1, {count})"
    first_occurrence_sql = "plays[int(array_position(plays.play_text, text)) - 1]"
    return parsed_pages.withColumn(
        "plays", expr(f"transform({latest_texts_sql}, text -> {first_occurrence_sql})")
    )


def explode_plays(parsed_pages: DataFrame) -> DataFrame:
    """Explode the output of ``with_plays`` into one row per play per page."""
    return parsed_pages.select("*", inline("plays")).select(
        "page_id", "row_idx", "gamecode", "play_text"
    )


def classify_play() -> Column:
    return classify_by_keyword("play_text", PLAY_TYPES)


def build_announcements(
    plays: DataFrame, hashtags: Sequence[str] = HASHTAGS
) -> DataFrame:
    """Return the plays that match a ``PLAY_TYPES`` keyword, adding ``tweet`` and ``type`` columns."""
    tweet = concat_ws("\n", "play_text", *map(lit, hashtags))
    return plays.withColumns({"tweet": tweet, "type": classify_play()}).filter(
        "type IS NOT NULL"
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table cells from the stored pages."""
    pages = repartition_if_small(
        read_table(spark, data_dir, "play_pages").select("page_id", "html"), "page_id"
    )
    return with_table_cells(pages).select("page_id", inline("cells"))


def play_table_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each page's plays to the ``plays`` CSV and return its rows. Also writes ``pages_without_plays``."""
    outputs = OutputStore(spark, out_dir)
    parsed_pages = materialize(with_plays(read_table(spark, data_dir, "play_pages")))
    with side_by_side(spark) as submit:
        submit(
            outputs.write_csv,
            "pages_without_plays",
            parsed_pages.filter(col("n_tables") <= PLAY_TABLE_INDEX).drop("plays"),
        )
        return outputs.through_csv("plays", explode_plays(parsed_pages))


def play_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays within each game, returning each play's first occurrence and occurrence count."""
    occurrences = with_plays(read_table(spark, data_dir, "play_pages")).select(
        "*", inline("plays")
    )
    return (
        occurrences.groupBy("gamecode", "play_text")
        .agg(
            F.min(struct("fetched_at", "page_id", "row_idx")).alias("first"),
            F.count("*").alias("n_seen"),
        )
        .select("gamecode", "play_text", "first.*", "n_seen")
    )


def latest_two_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest distinct plays on each page, with their type (null if unclassified)."""
    parsed_pages = with_plays(
        read_table(spark, data_dir, "play_pages").select("page_id", "html")
    )
    latest = keep_latest_plays(parsed_pages, LATEST_PLAY_COUNT).select(
        "page_id", posexplode("plays")
    )
    return latest.selectExpr("page_id", "pos + 1 AS place", "col.*").withColumn(
        "type", classify_play()
    )


def game_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and the distinct plays, touchdowns and penalties for each game."""
    parsed_pages = with_plays(
        read_table(spark, data_dir, "play_pages").drop("fetched_at")
    )
    # Append a null sentinel to each page's plays so that pages and plays are counted in a single pass.
    play_texts = parsed_pages.selectExpr(
        "gamecode", "explode(array_append(plays.play_text, NULL)) AS play_text"
    )
    agg_exprs = (
        "sum(if(play_text IS NULL, count, 0)) AS n_pages",
        "count(play_text) AS n_plays",
        "count_if(type = 'touchdown') AS n_touchdowns",
        "count_if(type = 'penalty') AS n_penalties",
    )
    distinct_plays = (
        play_texts.groupBy("gamecode", "play_text")
        .count()
        .withColumn("type", classify_play())
    )
    return distinct_plays.groupBy("gamecode").agg(*map(expr, agg_exprs))
