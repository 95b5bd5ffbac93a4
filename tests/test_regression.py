from dataclasses import replace
from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, nanvl, when

from signalmill.models.binned_table import BinnedTable
from signalmill.models.boosting import BoostingParams, fit_boosting
from signalmill.models.deep_tree import DeepTreeParams, predict_by_deep_tree
from signalmill.models.design import FeatureSpec
from signalmill.models.linear import (
    LEAST_SQUARES,
    ConvergenceError,
    elastic_net,
    fit_linear,
    lasso,
    ridge,
)
from signalmill.models.neighbours import nearest_neighbours
from signalmill.plans import popularity
from signalmill.plans.tracks import (
    CATEGORICAL_COLUMNS,
    AUDIO_FEATURE_COLUMNS,
    filter_complete_tracks,
    filter_labelled_tracks,
    with_split,
)
from signalmill.sources.csv_files import read_csv
from signalmill.sources.tables import read_table
from tests.support import collect_sorted_rows

DESIGN = FeatureSpec(
    key="id",
    label="known",
    numeric=("small", "large", "fixed"),
    categorical=("genre", "artist"),
)


@pytest.fixture(scope="module")
def problem() -> pd.DataFrame:
    """Regression data with unscaled and constant columns, skewed and rare artists, and 1/3 duplicate feature rows."""
    rng, n = np.random.default_rng(5), 450
    pdf = pd.DataFrame(
        {
            "small": rng.integers(0, 30, n) / 10,
            "large": 1e6 + 1000.0 * rng.integers(0, 12, n),
            "fixed": 0.1,
            "genre": rng.integers(0, 4, n),
            "artist": np.where(rng.random(n) < 0.3, 40, rng.integers(4, 90, n)),
        }
    )
    pdf = pdf.iloc[np.where(np.arange(n) % 3, np.arange(n), 0)].reset_index(drop=True)
    signal = 8 * pdf.small + (pdf.large - 1e6) / 900
    signal += 12 * (pdf.genre == 1) + 15 * (pdf.artist == 40) + pdf.artist % 7
    pdf = pdf.assign(id=np.arange(n), y=signal + rng.normal(0, 2, n))
    return pdf.assign(known=pdf.y.where(rng.random(n) < 0.7))


@pytest.fixture(scope="module")
def rows(spark, problem):
    return (
        spark.createDataFrame(problem)
        .withColumn("known", nanvl("known", lit(None)))
        .repartition(3)
        .cache()
    )


@pytest.fixture(scope="module")
def table(rows):
    return BinnedTable.build(rows, DESIGN)


def dense(pdf, numeric=DESIGN.numeric, categorical=DESIGN.categorical):
    return np.hstack(
        [pdf[list(numeric)], *(pd.get_dummies(pdf[name]) for name in categorical)]
    ).astype(float)


def predictions(df, key="id"):
    return np.array([value for _, value in collect_sorted_rows(df, key, "predicted")])


def reference_ridge(x, y, alpha):
    is_train = ~np.isnan(y)
    centred = x - x[is_train].mean(axis=0)
    augmented_x = np.vstack([centred[is_train], np.sqrt(alpha) * np.eye(x.shape[1])])
    augmented_y = np.concatenate(
        [y[is_train] - y[is_train].mean(), np.zeros(x.shape[1])]
    )
    return y[is_train].mean() + centred @ np.linalg.lstsq(augmented_x, augmented_y)[0]


def reference_elastic_net(x, y, l1, l2):
    is_train = ~np.isnan(y)
    centred = x - x[is_train].mean(axis=0)
    residual = y[is_train] - y[is_train].mean()
    weights = np.zeros(x.shape[1])
    for _ in range(1500):
        for index, column in enumerate(centred[is_train].T):
            residual += column * weights[index]
            rho = np.mean(column * residual)
            weights[index] = (
                np.sign(rho) * (abs(rho) - l1) / (np.mean(column**2) + l2)
                if abs(rho) > l1
                else 0
            )
            residual -= column * weights[index]
    return y[is_train].mean() + centred @ weights


def reference_tree(x, y, depth):
    """Return the training predictions of a greedy tree that tries every threshold of every column."""
    left_masks = (
        [column <= value for column in x.T for value in np.unique(column)[:-1]]
        if depth
        else []
    )
    gains = [
        left.sum() * (~left).sum() * (y[left].mean() - y[~left].mean()) ** 2
        for left in left_masks
    ]
    fitted = np.full(len(y), y.mean())
    if gains and max(gains) > 1e-18:
        left = left_masks[np.argmax(gains)]
        fitted[left] = reference_tree(x[left], y[left], depth - 1)
        fitted[~left] = reference_tree(x[~left], y[~left], depth - 1)
    return fitted


def test_linear_models_match_dense_solutions(rows, problem):
    x = dense(problem)
    y = problem.known.to_numpy()
    is_train = problem.known.notna()
    models = fit_linear(
        rows,
        DESIGN,
        LEAST_SQUARES,
        ridge(1),
        lasso(1),
        lasso(0.02),
        elastic_net(1, 0.5),
    )
    ols, *penalized = (
        predictions(model.predict(rows, DESIGN.categorical)) for model in models
    )
    np.testing.assert_allclose(
        ols[is_train], reference_ridge(x, y, 0)[is_train], atol=1e-6
    )
    expected = [
        reference_ridge(x, y, 1),
        *(
            reference_elastic_net(x, y, l1, l2)
            for l1, l2 in ((1, 0), (0.02, 0), (0.5, 0.5))
        ),
    ]
    np.testing.assert_allclose(penalized, expected, atol=1e-6)


def test_linear_models_are_optimal_with_high_cardinality_features(spark):
    rng, n = np.random.default_rng(6), 30_000
    genre = np.where(rng.random(n) < 0.3, 0, np.arange(n) % 5000)
    pdf = pd.DataFrame({"id": np.arange(n), "x": rng.normal(size=n), "genre": genre})
    pdf["artist"] = np.where(rng.random(n) < 0.3, 0, rng.integers(0, 2000, n))
    pdf["known"] = (
        3 * pdf.x
        + 20 * (genre == 0)
        + genre % 5
        - 9 * (pdf.artist == 0)
        + rng.normal(size=n)
    )
    spec = FeatureSpec("id", "known", ("x",), ("genre", "artist"))
    df = spark.createDataFrame(pdf)
    penalties = [
        (LEAST_SQUARES, 0, 0),
        (ridge(1), 0, 1),
        (lasso(1), n, 0),
        (elastic_net(1, 0.5), n / 2, n / 2),
    ]

    # The objective is convex, so weights that satisfy the KKT conditions are a global optimum.
    for model, (_, l1, l2) in zip(
        fit_linear(df, spec, *(penalty for penalty, _, _ in penalties)), penalties
    ):
        residual = pdf.known - predictions(model.predict(df, spec.categorical))
        level_sums = {
            name: residual.groupby(pdf[name]).sum() for name in spec.categorical
        }
        one_hot = [
            (level_sums[name][int(level)], weight)
            for name, level, weight in collect_sorted_rows(model.flags)
        ]
        neg_grad, weight = np.array([(residual @ pdf.x, model.slopes["x"]), *one_hot]).T
        assert (
            len(one_hot) == pdf.genre.nunique() + pdf.artist.nunique()
            and abs(residual.sum()) < 1e-5
        )
        np.testing.assert_allclose(
            (neg_grad - l2 * weight)[weight != 0],
            l1 * np.sign(weight[weight != 0]),
            atol=1e-5,
        )
        assert (np.abs(neg_grad[weight == 0]) <= l1 + 1e-5).all()


def test_fit_linear_converges_without_leading_columns_and_raises_at_max_passes(
    rows, problem, monkeypatch
):
    monkeypatch.setattr("signalmill.models.linear.LEADING_COLUMNS", 0)
    monkeypatch.setattr("signalmill.models.linear.FREQUENT_SHARE", 2)
    x, y = dense(problem), problem.known.to_numpy()
    models = fit_linear(rows, DESIGN, ridge(1), elastic_net(1, 0.5))
    actual = [predictions(model.predict(rows, DESIGN.categorical)) for model in models]
    np.testing.assert_allclose(
        actual,
        [reference_ridge(x, y, 1), reference_elastic_net(x, y, 0.5, 0.5)],
        atol=1e-6,
    )
    monkeypatch.setattr("signalmill.models.linear.MAX_PASSES", 2)
    for penalty in (ridge(1), elastic_net(1, 0.5)):
        with pytest.raises(ConvergenceError):
            fit_linear(rows, DESIGN, penalty)


def test_single_training_row_gives_constant_predictions(rows):
    df = rows.withColumn("known", when(col("id") == 1, 42.0))
    for model in fit_linear(df, DESIGN, LEAST_SQUARES, ridge(), lasso()):
        np.testing.assert_allclose(
            predictions(model.predict(df, DESIGN.categorical)), 42
        )
    table = BinnedTable.build(df, DESIGN)
    np.testing.assert_allclose(
        predictions(predict_by_deep_tree(table, df, DeepTreeParams())), 42
    )
    np.testing.assert_allclose(
        predictions(fit_boosting(table, BoostingParams(2, 2, 0.1)).predict(df)), 42
    )
    assert set(
        collect_sorted_rows(
            nearest_neighbours(df, DESIGN, 5), "neighbour_rank", "neighbour_id"
        )
    ) == {(1, 1)}


def test_tree_matches_exhaustive_search(rows, table, problem):
    is_train = problem.known.notna()
    actual = predictions(predict_by_deep_tree(table, rows, DeepTreeParams(max_depth=5)))
    np.testing.assert_allclose(
        actual[is_train],
        reference_tree(dense(problem)[is_train], problem.y[is_train].to_numpy(), 5),
        atol=1e-8,
    )


@pytest.mark.parametrize("spec", [DeepTreeParams(), DeepTreeParams(seed=1)])
def test_distributed_deep_tree_matches_single_task_tree(
    rows, table, problem, monkeypatch, spec
):
    single_task = predictions(predict_by_deep_tree(table, rows, spec, task_rows=1000))
    monkeypatch.setattr("signalmill.models.binned_table.MAX_GATHERED_CELLS", 0)
    np.testing.assert_array_equal(
        predictions(predict_by_deep_tree(table, rows, spec, task_rows=25)), single_task
    )
    leaf_means = problem.known.groupby(single_task).transform("mean")
    np.testing.assert_allclose(single_task, leaf_means, atol=1e-8)
    assert np.nanmean((problem.known - single_task) ** 2) < 0.05 * problem.known.var()


@pytest.mark.parametrize("spec", [DeepTreeParams(), DeepTreeParams(seed=1)])
def test_deep_trees_split_values_that_share_a_global_bin(spark, monkeypatch, spec):
    monkeypatch.setattr("signalmill.models.deep_tree.MAX_TASK_ROWS", 800)
    df = spark.range(4200).selectExpr(
        "id", "120 + id % 1400 * 1e-7 AS x", "0 AS kind", "id % 1400 div 7 AS y"
    )
    df = df.selectExpr("*", "if(id < 1400, double(y), NULL) AS known")
    table = BinnedTable.build(df, FeatureSpec("id", "known", ("x",), ("kind",)))
    np.testing.assert_allclose(
        predictions(predict_by_deep_tree(table, df, spec, 800)),
        np.arange(4200) % 1400 // 7,
    )


@pytest.mark.parametrize("model", ["gradient_boosting", "deep_boosting"])
def test_boosting_matches_exhaustive_search(rows, table, problem, model):
    params = replace(popularity.TREE_MODELS[model], n_trees=18)
    is_train = problem.known.notna()
    x = dense(problem)[is_train]
    y = problem.y[is_train].to_numpy()
    expected = np.full(len(y), y.mean())
    for _ in range(params.n_trees):
        expected += params.learning_rate * reference_tree(x, y - expected, params.depth)
    actual = predictions(fit_boosting(table, params).predict(rows))
    np.testing.assert_allclose(actual[is_train], expected, atol=1e-7)


def test_stored_trees_match_recomputed_node_stats_and_training_predictions(
    spark, data_root, out_dir
):
    data_dir = f"{data_root}/sf0.001"
    params = replace(popularity.STORED_BOOSTING, n_trees=7)
    nodes = {
        row[:2]: row
        for row in popularity.boosted_tree_store(
            spark, data_dir, out_dir, params
        ).collect()
    }
    tracks = with_split(
        filter_labelled_tracks(read_table(spark, data_dir, "tracks"))
    ).where("split = 'train'")
    tracks = tracks.toArrow().to_pandas().sort_values("track_id", ignore_index=True)
    features = pd.get_dummies(
        tracks[[*AUDIO_FEATURE_COLUMNS, *CATEGORICAL_COLUMNS]]
    ).astype(float)
    one_hot = features.to_numpy()[:, len(AUDIO_FEATURE_COLUMNS) :]
    predicted = np.full(len(tracks), tracks.popularity.mean())

    def check_subtree(tree_no, node_no, in_node, residual):
        node = nodes.pop((tree_no, node_no))
        n = in_node.sum()
        total = residual[in_node].sum()
        counts = one_hot[in_node].sum(axis=0)
        sums = residual[in_node] @ one_hot[in_node]
        best_one_hot_gain = max(
            sums**2 / (counts + 1) + (total - sums) ** 2 / (n - counts + 1)
        ) - total**2 / (n + 1)
        assert node.n_tracks == n > 0 and (
            node_no >= 64 or best_one_hot_gain <= (node.gain or 0) + 1e-4
        )
        if node.feature_name is None:
            assert node.leaf_value == pytest.approx(0.3 * total / (n + 1), abs=1e-8)
            predicted[in_node] += node.leaf_value
        else:
            goes_left = features[node.feature_name].to_numpy() < node.threshold
            children_score = check_subtree(
                tree_no, 2 * node_no, in_node & goes_left, residual
            )
            children_score += check_subtree(
                tree_no, 2 * node_no + 1, in_node & ~goes_left, residual
            )
            assert (
                node.gain == pytest.approx(children_score - total**2 / (n + 1))
                and node.gain > 1e-6
            )
        return total**2 / (n + 1)

    for tree_no in range(1, 8):
        check_subtree(
            tree_no,
            1,
            np.ones(len(tracks), bool),
            tracks.popularity.to_numpy() - predicted,
        )
    assert not nodes
    scored_df = popularity.stored_tree_scoring(spark, data_dir, out_dir).where(
        "split = 'train'"
    )
    np.testing.assert_allclose(predictions(scored_df, "track_id"), predicted, atol=1e-7)


def test_cross_validation_matches_direct_fits(spark, data_root):
    tracks = (
        filter_labelled_tracks(read_table(spark, f"{data_root}/sf0.001", "tracks"))
        .toArrow()
        .to_pandas()
    )
    hashes = np.array(
        [
            int(md5(f"1:{track_id}".encode()).hexdigest()[:8], 16)
            for track_id in tracks.track_id
        ]
    )
    x = dense(tracks, AUDIO_FEATURE_COLUMNS, CATEGORICAL_COLUMNS)
    y = tracks.popularity.to_numpy()
    is_train = hashes >= 0.3 * 2**32

    def compute_errors(penalty, held_out):
        return (
            reference_ridge(x, np.where(is_train & ~held_out, y, np.nan), penalty) - y
        )[held_out]

    penalties = (0.1, 10.0)
    folds = [is_train & (hashes % 5 == fold) for fold in range(5)]
    cv_errors = [
        np.concatenate([compute_errors(penalty, fold) for fold in folds])
        for penalty in penalties
    ]
    best_penalty = penalties[np.argmin([np.mean(errors**2) for errors in cv_errors])]
    test_rmse = np.sqrt(np.mean(compute_errors(best_penalty, ~is_train) ** 2))
    actual = collect_sorted_rows(
        popularity.popularity_cross_validation(spark, f"{data_root}/sf0.001", penalties)
    )
    for row, penalty, errors in zip(actual, penalties, cv_errors, strict=True):
        assert row[:4] == pytest.approx(
            (
                penalty,
                is_train.sum(),
                np.abs(errors).mean(),
                np.sqrt(np.mean(errors**2)),
            )
        )
        assert row[4:] == (
            (True, pytest.approx(test_rmse))
            if penalty == best_penalty
            else (False, None)
        )


def test_best_model_scores_csv_regardless_of_column_order(
    spark, data_root, tmp_path, out_dir, monkeypatch
):
    for model in ("gradient_boosting", "deep_boosting"):
        monkeypatch.setitem(
            popularity.TREE_MODELS,
            model,
            replace(popularity.TREE_MODELS[model], n_trees=3),
        )
    tracks = read_table(spark, f"{data_root}/sf0.001", "tracks")
    input_pdf = (
        tracks.toArrow()
        .to_pandas()
        .rename(columns={"unnamed_0_1": "Unnamed: 0.1"})
        .iloc[:, ::-1]
    )
    # The last two records are intentionally malformed.
    malformed = "too,short\r\n" + "1," * 16 + "one\r\n"
    (tmp_path / "tracks.csv").write_bytes(
        (input_pdf.to_csv(index=False, lineterminator="\r\n") + malformed).encode()
    )

    scored_df = popularity.score_catalogue_csv(spark, f"{tmp_path}/tracks.csv", out_dir)
    expected_df = with_split(filter_complete_tracks(tracks)).where(
        "split = 'test' OR popularity IS NULL"
    )
    assert collect_sorted_rows(
        scored_df, "track_id", "popularity"
    ) == collect_sorted_rows(expected_df, "track_id", "popularity")
    assert collect_sorted_rows(read_csv(spark, f"{out_dir}/unreadable_records")) == [
        ("1," * 16 + "one",),
        ("too,short",),
    ]
    leaderboard = collect_sorted_rows(
        read_csv(spark, f"{out_dir}/leaderboard"), "place", "model", "r_squared"
    )
    assert len(leaderboard) == 9 and set(
        collect_sorted_rows(scored_df, "model", "r_squared")
    ) == {leaderboard[0][1:]}
    actual, predicted = np.array(
        collect_sorted_rows(
            scored_df.where("split = 'test'"), "popularity", "predicted"
        )
    ).T
    assert 1 - np.mean((actual - predicted) ** 2) / actual.var() == pytest.approx(
        leaderboard[0][2]
    )


def test_boosting_is_independent_of_partitioning(rows, monkeypatch):
    # With one artist per two rows, many equally frequent one-hot features are split candidates at each node.
    rare_artists_df = rows.withColumn("artist", expr("10 + id div 2"))

    def fit_predict(table):
        return predictions(
            fit_boosting(table, BoostingParams(8, 4, 0.5)).predict(rare_artists_df)
        )

    two_block_predictions = fit_predict(BinnedTable.build(rare_artists_df, DESIGN))
    monkeypatch.setattr("signalmill.models.binned_table.MAX_BLOCK_ROWS", 40)
    small_block_table = BinnedTable.build(rare_artists_df, DESIGN)
    np.testing.assert_array_equal(fit_predict(small_block_table), two_block_predictions)
    monkeypatch.setattr("signalmill.models.binned_table.MAX_GATHERED_CELLS", 0)
    np.testing.assert_array_equal(fit_predict(small_block_table), two_block_predictions)


@pytest.mark.parametrize("rows_per_task", [30, 100_000])
def test_nearest_neighbours_match_brute_force(rows, problem, rows_per_task):
    x = dense(problem)
    train_ids = np.flatnonzero(problem.known.notna())
    expected = []
    for test_id in np.flatnonzero(problem.known.isna()):
        sq_diffs = np.square(x[train_ids] - x[test_id])
        nearest = sorted(
            zip(
                np.sqrt(sq_diffs[:, :3].sum(axis=1) + sq_diffs[:, 3:].sum(axis=1)),
                train_ids,
            )
        )[:5]
        expected += [
            (test_id, rank, train_id, pytest.approx(dist))
            for rank, (dist, train_id) in enumerate(nearest, start=1)
        ]
    neighbours_df = nearest_neighbours(rows, DESIGN, 5, rows_per_task=rows_per_task)
    assert (
        collect_sorted_rows(
            neighbours_df, "id", "neighbour_rank", "neighbour_id", "distance"
        )
        == expected
    )


def test_approximate_neighbours_have_high_recall(spark, sample_dir):
    kth_distance = dict(
        collect_sorted_rows(
            popularity.popularity_knn(spark, sample_dir), "track_id", "reach"
        )
    )
    neighbours = collect_sorted_rows(
        popularity.popularity_knn_approx(spark, sample_dir), "track_id", "distance"
    )
    assert len(neighbours) == 5 * len(kth_distance)
    assert (
        np.mean([dist <= kth_distance[track_id] for track_id, dist in neighbours])
        >= 0.99
    )


def test_saved_model_scores_unrated_tracks(spark, sample_dir):
    tracks = (
        filter_complete_tracks(read_table(spark, sample_dir, "tracks"))
        .toArrow()
        .to_pandas()
        .sort_values("track_id")
    )
    is_unrated = tracks.popularity.isna()
    expected = reference_ridge(
        dense(tracks, AUDIO_FEATURE_COLUMNS, CATEGORICAL_COLUMNS),
        tracks.popularity.to_numpy(),
        1,
    )[is_unrated]
    scored_df = popularity.unrated_track_scoring(spark, sample_dir)
    np.testing.assert_allclose(predictions(scored_df, "track_id"), expected, atol=1e-7)
    is_known_artist = tracks.artist_name[is_unrated].isin(
        tracks.artist_name[~is_unrated]
    )
    assert collect_sorted_rows(scored_df, "track_id", "known_artist") == list(
        zip(tracks.track_id[is_unrated], is_known_artist)
    )


def test_leaderboard_ranks_nine_models_on_held_out_tracks(spark, sample_dir):
    leaderboard = (
        popularity.popularity_model_report(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    assert (
        list(leaderboard.place) == list(range(1, 10))
        and leaderboard.r_squared.is_monotonic_decreasing
    )
    metrics = leaderboard.set_index("model")
    assert (
        metrics.r_squared[["ridge", "linear", "gradient_boosting", "deep_boosting"]]
        > 0.5
    ).all()
    for model in ("lasso", "extra_tree", "knn"):
        scored_pdf = (
            getattr(popularity, f"popularity_{model}")(spark, sample_dir)
            .toArrow()
            .to_pandas()
        )
        test_pdf = (
            scored_pdf[scored_pdf.split == "test"]
            if "split" in scored_pdf
            else scored_pdf
        )
        assert metrics.n_test[model] == len(test_pdf)
        assert metrics.mae[model] == pytest.approx(
            (test_pdf.popularity - test_pdf.predicted).abs().mean()
        )


def test_boosting_pass_reads_one_byte_per_numeric_feature(table):
    blocks = table.relabelled(lambda block: block.label).blocks.collect()
    bytes_per_row = (
        sum(len(field) for block in blocks for field in block) / table.n_rows
    )
    assert bytes_per_row == len(DESIGN.numeric) + 4 * len(DESIGN.categorical) + 8


def test_split_scan_and_split_lookup_give_same_predictions(rows, table, monkeypatch):
    model = fit_boosting(table, BoostingParams(2, 9, 0.5))
    scan_predictions = predictions(model.predict(rows))
    monkeypatch.setattr("signalmill.models.boosting.MAX_SCANNED_SPLITS", 0)
    np.testing.assert_array_equal(predictions(model.predict(rows)), scan_predictions)
