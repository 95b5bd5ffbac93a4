"""Predict track popularity from audio features, genre and artist using nine regression models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, desc, expr, isnull, lit, when

from signalmill.functions.hashing import draw
from signalmill.models.binned_table import BinnedTable
from signalmill.models.boosting import BoostingParams, fit_boosting, predict_from_nodes
from signalmill.models.deep_tree import DeepTreeParams, predict_by_deep_tree
from signalmill.models.design import FeatureSpec
from signalmill.models.linear import (
    LEAST_SQUARES,
    LinearModel,
    Penalty,
    elastic_net,
    fit_linear,
    lasso,
    ridge,
)
from signalmill.models.neighbours import nearest_neighbours, predict_by_neighbours
from signalmill.operators.encoding import encode_categories
from signalmill.operators.metrics import error_metrics
from signalmill.operators.partitioning import repartition_if_small
from signalmill.operators.ranking import top_n_rows
from signalmill.plans.tracks import (
    CATEGORICAL_COLUMNS,
    LABEL,
    SEED,
    AUDIO_FEATURE_COLUMNS,
    filter_complete_tracks,
    encode_tracks,
    build_track_vocabulary,
    filter_labelled_tracks,
    with_split,
)
from signalmill.session import side_by_side
from signalmill.sources.csv_files import read_by_header
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import create_local_table, read_table
from signalmill.workspace import materialize

# Models train on ``known_popularity``, which is null for test tracks, to prevent label leakage.
DESIGN = FeatureSpec(
    key="track_id",
    label="known_popularity",
    numeric=AUDIO_FEATURE_COLUMNS,
    categorical=CATEGORICAL_COLUMNS,
)
PREDICTION = ["track_id", "split", LABEL, "predicted"]

LINEAR_MODELS = {
    "linear": LEAST_SQUARES,
    "ridge": ridge(alpha=1.0),
    "lasso": lasso(alpha=1.0),
    "elastic_net": elastic_net(alpha=1.0, l1_ratio=0.5),
}
TREE_MODELS = {
    "deep_boosting": BoostingParams(n_trees=100, depth=6, learning_rate=0.3),
    "gradient_boosting": BoostingParams(n_trees=100, depth=3, learning_rate=0.1),
    "decision_tree": DeepTreeParams(),
    "extra_tree": DeepTreeParams(seed=SEED),
}
NEIGHBOURS = 5

STORED_BOOSTING = replace(TREE_MODELS["deep_boosting"], leaf_penalty=1.0, min_gain=1e-6)
TREE_STORE = "boosted_trees"
TREE_STORE_SCHEMA = """tree_no int, node_no int, threshold double, n_rows bigint, gain double, leaf_value double,
    source_column string, level string"""
RIDGE_PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
CATALOGUE_TYPES = {"track_id": "bigint"} | dict.fromkeys(CATEGORICAL_COLUMNS, "string")
CATALOGUE_TYPES |= dict.fromkeys((LABEL, *AUDIO_FEATURE_COLUMNS), "double")


def _with_split_and_masked_label(tracks: DataFrame) -> DataFrame:
    """Add ``split`` (train, test or unrated) and a label column that is null outside the training split."""
    split_df = with_split(tracks).withColumn(
        "split", expr(f"if({LABEL} IS NULL, 'unrated', split)")
    )
    return split_df.withColumn(
        DESIGN.label, expr(f"if(split = 'train', {LABEL}, NULL)")
    )


def _load_split_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_split_and_masked_label(
        filter_labelled_tracks(read_table(spark, data_dir, "tracks"))
    )


def _empty_predictions(tracks: DataFrame) -> DataFrame:
    return tracks.limit(0).withColumn("predicted", lit(0.0)).select(*PREDICTION)


def _fit_predict_linear(tracks: DataFrame, *penalties: Penalty) -> list[DataFrame]:
    models = fit_linear(tracks, DESIGN, *penalties)
    return [
        model.predict(tracks, CATEGORICAL_COLUMNS).select(*PREDICTION)
        for model in models
    ] or [_empty_predictions(tracks)]


def _fit_predict_trees(
    encoded: DataFrame, table: BinnedTable | None, spec: BoostingParams | DeepTreeParams
) -> DataFrame:
    if table is None:
        return _empty_predictions(encoded)
    if isinstance(spec, BoostingParams):
        return fit_boosting(table, spec).predict(encoded).select(*PREDICTION)
    return predict_by_deep_tree(table, encoded, spec).select(*PREDICTION)


def _fit_predict_knn(tracks: DataFrame) -> DataFrame:
    return predict_by_neighbours(nearest_neighbours(tracks, DESIGN, NEIGHBOURS))


def _run_linear_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return _fit_predict_linear(
        _load_split_tracks(spark, data_dir), LINEAR_MODELS[model]
    )[0]


def _run_tree_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    encoded = materialize(encode_tracks(_load_split_tracks(spark, data_dir)))
    return _fit_predict_trees(
        encoded, BinnedTable.build(encoded, DESIGN), TREE_MODELS[model]
    )


def _filter_test_split(predictions: DataFrame) -> DataFrame:
    return predictions.filter("split = 'test'").drop("split")


def popularity_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for complete, labelled tracks using ordinary least squares."""
    return _run_linear_model(spark, data_dir, "linear")


def popularity_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for test tracks using ridge regression (alpha=1)."""
    return _filter_test_split(_run_linear_model(spark, data_dir, "ridge"))


def popularity_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for test tracks using lasso regression (alpha=1)."""
    return _filter_test_split(_run_linear_model(spark, data_dir, "lasso"))


def popularity_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for test tracks using an elastic net (alpha=1, l1_ratio=0.5)."""
    return _filter_test_split(_run_linear_model(spark, data_dir, "elastic_net"))


def popularity_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for complete, labelled tracks using a regression tree of depth 30."""
    return _run_tree_model(spark, data_dir, "decision_tree")


def popularity_extra_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for complete, labelled tracks using an extremely randomized tree of depth 30."""
    return _run_tree_model(spark, data_dir, "extra_tree")


def popularity_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for complete, labelled tracks using 100 boosted trees (depth 3, learning rate 0.1)."""
    return _run_tree_model(spark, data_dir, "gradient_boosting")


def popularity_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for complete, labelled tracks using 100 boosted trees (depth 6, learning rate 0.3)."""
    return _run_tree_model(spark, data_dir, "deep_boosting")


def popularity_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test track's popularity as the mean label of its five nearest training tracks."""
    return _fit_predict_knn(
        repartition_if_small(_load_split_tracks(spark, data_dir), "track_id")
    ).drop("split")


def popularity_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest training neighbours per test track, with their mean label.

    Does a quarter of the work of the exact search.
    """
    neighbours = nearest_neighbours(
        repartition_if_small(_load_split_tracks(spark, data_dir), "track_id"),
        DESIGN,
        NEIGHBOURS,
        exact=False,
    )
    predicted = avg("neighbour_label").over(Window.partitionBy("track_id"))
    return neighbours.select(
        "track_id",
        "neighbour_rank",
        "neighbour_id",
        "distance",
        predicted.alias("predicted"),
    )


def unrated_track_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression on all rated tracks, save it as ``ridge_model``, and reload it to score unrated tracks."""
    outputs = OutputStore(spark, out_dir)
    tracks = filter_complete_tracks(
        read_table(spark, data_dir, "tracks")
    ).withColumnRenamed(LABEL, DESIGN.label)
    models = fit_linear(tracks, DESIGN, LINEAR_MODELS["ridge"])
    if not models:
        return tracks.limit(0).selectExpr(
            "track_id", "false AS known_artist", "0D AS predicted"
        )
    outputs.write_table("ridge_model", models[0].as_table())
    saved_model = LinearModel.load(spark, outputs.path("ridge_model"))
    scored = saved_model.predict(
        tracks.filter(isnull(DESIGN.label)), CATEGORICAL_COLUMNS
    )
    return scored.selectExpr(
        "track_id", "artist_name_weight IS NOT NULL AS known_artist", "predicted"
    )


def _compare_models(tracks: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Fit all nine regressors on the same encoding and split, and return their predictions and the leaderboard."""
    encoded = materialize(encode_tracks(tracks))
    with side_by_side(tracks.sparkSession) as submit:
        linear_future = submit(_fit_predict_linear, encoded, *LINEAR_MODELS.values())
        futures = {"knn": submit(_fit_predict_knn, encoded)}
        table = BinnedTable.build(encoded, DESIGN)
        futures |= {
            model: submit(_fit_predict_trees, encoded, table, spec)
            for model, spec in TREE_MODELS.items()
        }
    predictions = dict(zip(LINEAR_MODELS, linear_future.result())) | {
        model: future.result() for model, future in futures.items()
    }

    test_predictions = (
        _filter_test_split(df).select(lit(model).alias("model"), LABEL, "predicted")
        for model, df in predictions.items()
    )
    scores = error_metrics(
        reduce(DataFrame.union, test_predictions), ["model"], LABEL, "predicted"
    )
    scores_with_sort_key = scores.withColumn(
        "unexplained", expr("coalesce(-r_squared, double('inf'))")
    )
    return predictions, top_n_rows(
        scores_with_sort_key, ["unexplained", "model"], len(predictions), "place"
    ).selectExpr(
        "model",
        f"{table.n_rows if table else 0}L AS n_train",
        "n AS n_test",
        "r_squared",
        "rmse",
        "mae",
        "place",
    )


def popularity_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all nine regressors on the same encoding and split, and rank them by R squared on the test set."""
    return _compare_models(_load_split_tracks(spark, data_dir))[1]


def score_catalogue_csv(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the nine regressors on a CSV of tracks, and score the test and unrated tracks with the best model.

    Columns are matched by header name. Writes ``unreadable_records``, ``leaderboard`` and ``predictions`` as CSV.
    """
    outputs = OutputStore(spark, out_dir)
    tracks, malformed_records = read_by_header(
        spark, csv_path, CATALOGUE_TYPES, required=["track_id"]
    )
    outputs.write_csv("unreadable_records", malformed_records)
    predictions, leaderboard = _compare_models(
        _with_split_and_masked_label(filter_complete_tracks(tracks))
    )
    best = outputs.through_csv("leaderboard", leaderboard).filter("place = 1").first()
    model, r_squared = (best.model, best.r_squared) if best else (None, None)
    best_predictions = predictions[model] if best else predictions["linear"].limit(0)
    model_columns = lit(model).cast("string").alias("model"), lit(r_squared).cast(
        "double"
    ).alias("r_squared")
    scored = best_predictions.filter("split != 'train'").select(
        "track_id", "split", LABEL, *model_columns, "predicted"
    )
    return outputs.through_csv("predictions", scored)


def boosted_tree_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: BoostingParams = STORED_BOOSTING,
) -> DataFrame:
    """Fit deep boosted trees with an L2 leaf penalty, save them as ``boosted_trees``, and return their nodes.

    The saved table also holds the initial prediction (the label mean) as tree 0.
    """
    tracks = _load_split_tracks(spark, data_dir)
    vocabulary = build_track_vocabulary(tracks)
    table = BinnedTable.build(
        materialize(encode_categories(tracks, CATEGORICAL_COLUMNS, vocabulary)), DESIGN
    )
    nodes = (
        fit_boosting(table, spec).as_table(vocabulary)
        if table
        else create_local_table(spark, [], TREE_STORE_SCHEMA)
    )
    return (
        OutputStore(spark, out_dir)
        .through_table(TREE_STORE, nodes)
        .filter("tree_no > 0")
        .selectExpr(
            "tree_no",
            "node_no",
            "source_column || coalesce('_' || level, '') AS feature_name",
            "threshold",
            "n_rows AS n_tracks",
            "gain",
            "leaf_value",
        )
    )


def stored_tree_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score tracks with complete features using the trees saved in ``out_dir``, fitting the trees first if missing."""
    outputs = OutputStore(spark, out_dir)
    if outputs.read_table(TREE_STORE, TREE_STORE_SCHEMA).isEmpty():
        boosted_tree_store(spark, data_dir, outputs.root)
    nodes = outputs.read_table(TREE_STORE, TREE_STORE_SCHEMA)
    tracks = read_table(spark, data_dir, "tracks")
    tracks = _with_split_and_masked_label(
        repartition_if_small(filter_complete_tracks(tracks), "track_id")
    )
    return (
        _empty_predictions(tracks)
        if nodes.isEmpty()
        else predict_from_nodes(nodes, tracks).select(*PREDICTION)
    )


def popularity_cross_validation(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Select the ridge penalty by cross-validation on the training set, and evaluate it on the test set.

    Folds are assigned by hashing the track ID. Ties in RMSE go to the largest penalty.
    """
    tracks = materialize(
        _load_split_tracks(spark, data_dir).withColumn(
            "fold", draw("track_id", SEED) % n_folds
        )
    )
    train = tracks.filter("split = 'train'")

    def predict_fold(fold: int) -> list[DataFrame]:
        models = fit_linear(
            train.filter(col("fold") != fold), DESIGN, *map(ridge, penalties)
        )
        fold_predictions = (
            model.predict(train.filter(col("fold") == fold), CATEGORICAL_COLUMNS)
            for model in models
        )
        return [
            df.withColumn("penalty", lit(float(penalty)))
            for penalty, df in zip(penalties, fold_predictions)
        ]

    with side_by_side(spark) as submit:
        futures = [submit(predict_fold, fold) for fold in range(n_folds)]
    empty_df = train.limit(0).withColumns({"predicted": lit(0.0), "penalty": lit(0.0)})
    prediction_dfs = [empty_df, *(df for future in futures for df in future.result())]
    cv_predictions = reduce(
        DataFrame.union,
        (df.select("penalty", LABEL, "predicted") for df in prediction_dfs),
    )
    scores = materialize(error_metrics(cv_predictions, ["penalty"], LABEL, "predicted"))

    best_penalty, test_rmse = None, None
    if best := scores.orderBy("rmse", desc("penalty")).first():
        test_predictions = _filter_test_split(
            _fit_predict_linear(tracks, ridge(best.penalty))[0]
        )
        best_penalty = best.penalty
        test_rmse = error_metrics(test_predictions, [], LABEL, "predicted").first().rmse
    is_best = col("penalty") == lit(best_penalty)
    selection_columns = {
        "chosen": is_best,
        "test_rmse": when(is_best, test_rmse).cast("double"),
    }
    return scores.selectExpr(
        "penalty", "n AS n_train", "mae AS cv_mae", "rmse AS cv_rmse"
    ).withColumns(selection_columns)
