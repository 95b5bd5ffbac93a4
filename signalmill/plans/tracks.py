"""Music catalogue jobs: ingestion, profiling, cleaning, encoding and train/test splitting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    when,
)

from signalmill.functions.hashing import draw, assign_train_test_split
from signalmill.operators.encoding import encode_categories, build_one_hot_vocabulary
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.ranking import top_n_rows
from signalmill.operators.reports import (
    approximate_cardinalities,
    column_profile,
    nan_to_null,
    text_columns,
)
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import read_table

LABEL = "popularity"
CATEGORICAL_COLUMNS = ("genre", "artist_name")
AUDIO_FEATURE_COLUMNS = (
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)
# Genres excluded from modelling, matched exactly. One also appears with literal quotes in the catalogue.
EXCLUDED_GENRES = ("Comedy", "World", "Children's Music", "'Children's Music'")

TEST_FRACTION = 0.3
SEED = 1
SAMPLE_GENRE = "Soundtrack"
SAMPLE_SIZE = 10


def is_excluded() -> Column:
    return coalesce(col("genre").isin(*EXCLUDED_GENRES), lit(False))


def _is_present(column: str) -> str:
    """Return a SQL predicate for a non-null category or a finite number. NaN sorts above infinity."""
    return (
        f"{column} IS NOT NULL"
        if column in CATEGORICAL_COLUMNS
        else f"(abs({column}) < double('inf')) IS TRUE"
    )


def filter_complete_tracks(tracks: DataFrame) -> DataFrame:
    """Drop tracks with an excluded genre or missing features, and set non-finite ``popularity`` to null."""
    is_complete = " AND ".join(
        map(_is_present, CATEGORICAL_COLUMNS + AUDIO_FEATURE_COLUMNS)
    )
    return (
        tracks.filter(~is_excluded())
        .filter(is_complete)
        .selectExpr(
            "track_id",
            *CATEGORICAL_COLUMNS,
            f"if({_is_present(LABEL)}, {LABEL}, NULL) AS {LABEL}",
            *AUDIO_FEATURE_COLUMNS,
        )
    )


def filter_labelled_tracks(tracks: DataFrame) -> DataFrame:
    """Return the complete tracks that also have a ``popularity`` label."""
    return filter_complete_tracks(tracks).filter(isnotnull(LABEL))


def with_split(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn(
        "split", assign_train_test_split("track_id", TEST_FRACTION, SEED)
    )


def track_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the catalogue to the ``tracks`` CSV output and read it back. Raises if a row was lost or split."""
    tracks = read_table(spark, data_dir, "tracks")
    loaded = OutputStore(spark, out_dir).through_csv(
        "tracks", nan_to_null(repartition_if_small(tracks, "track_id"))
    )
    signed_ids = tracks.selectExpr("track_id", "1 AS sign").unionByName(
        loaded.selectExpr("track_id", "-1 AS sign")
    )
    if any(signed_ids.selectExpr("sum(sign)", "bit_xor(xxhash64(track_id))").first()):
        raise RuntimeError(
            "the delivered CSV does not hold the same tracks as the catalogue"
        )
    return loaded


def track_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each track as kept, incomplete or excluded by genre. Writes ``kept_tracks``."""
    tracks = read_table(spark, data_dir, "tracks")
    OutputStore(spark, out_dir).write_table(
        "kept_tracks", filter_labelled_tracks(tracks)
    )
    n_missing = expr(
        " + ".join(
            f"int(NOT {_is_present(name)})"
            for name in (*CATEGORICAL_COLUMNS, LABEL, *AUDIO_FEATURE_COLUMNS)
        )
    )
    verdict = (
        when(is_excluded(), "excluded_genre")
        .when(n_missing > 0, "incomplete")
        .otherwise("kept")
    )
    return tracks.select(
        "track_id", "genre", verdict.alias("verdict"), n_missing.alias("n_missing")
    )


def track_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, kind (categorical or numeric) and non-missing value count."""
    return column_profile(read_table(spark, data_dir, "tracks"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per genre and flag the genres excluded from modelling."""
    counts = (
        read_table(spark, data_dir, "tracks")
        .groupBy("genre")
        .agg(count("*").alias("n_tracks"))
    )
    return counts.withColumn("excluded", is_excluded())


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to gauge the width of a one-hot encoding."""
    tracks = read_table(spark, data_dir, "tracks")
    return approximate_cardinalities(tracks, text_columns(tracks))


def soundtrack_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten soundtrack titles."""
    soundtracks = read_table(spark, data_dir, "tracks").filter(
        col("genre") == SAMPLE_GENRE
    )
    hashed = soundtracks.select(
        draw("track_id", SEED).alias("draw"), "track_id", "genre", "track_name"
    )
    sample = top_n_rows(hashed, ["draw", "track_id"], SAMPLE_SIZE, "draw_no")
    return sample.select("track_id", "draw_no", "genre", "track_name")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled tracks roughly 70/30 into train and test sets, based only on ``track_id``."""
    return with_split(
        filter_labelled_tracks(read_table(spark, data_dir, "tracks"))
    ).select("track_id", "split", LABEL)


def build_track_vocabulary(tracks: DataFrame) -> DataFrame:
    """Build the one-hot vocabulary for genre and artist, indexed after the audio features."""
    return build_one_hot_vocabulary(
        tracks, CATEGORICAL_COLUMNS, first_index=len(AUDIO_FEATURE_COLUMNS)
    )


def encode_tracks(tracks: DataFrame) -> DataFrame:
    return encode_categories(
        tracks, CATEGORICAL_COLUMNS, build_track_vocabulary(tracks)
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed regression features with their non-zero counts across the labelled tracks."""
    tracks = filter_labelled_tracks(read_table(spark, data_dir, "tracks"))
    audio_structs = ", ".join(
        f"struct({index}L, '{name}', '{name}', count_if({name} != 0))"
        for index, name in enumerate(AUDIO_FEATURE_COLUMNS)
    )
    one_hot_features = build_track_vocabulary(tracks).selectExpr(
        "feature_index",
        "source_column || '_' || level AS feature_name",
        "source_column",
        "count AS n_nonzero",
    )
    return one_hot_features.union(
        tracks.selectExpr(f"array({audio_structs}) AS sounds").select(inline("sounds"))
    )


def track_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse feature matrix with one row per labelled track and non-zero feature, including the label."""
    tracks = encode_tracks(
        filter_labelled_tracks(read_table(spark, data_dir, "tracks"))
    )
    entries = [
        *enumerate(AUDIO_FEATURE_COLUMNS),
        *((column, "1D") for column in CATEGORICAL_COLUMNS),
    ]
    structs = ", ".join(
        f"struct(bigint({index}) AS feature_index, {value} AS feature_value)"
        for index, value in entries
    )
    return tracks.selectExpr("track_id", f"inline(array({structs}))", LABEL).filter(
        "feature_value != 0"
    )
