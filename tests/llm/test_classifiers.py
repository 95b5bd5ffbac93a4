"""Tests for the toxicity and quality classifiers on held-out data. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from signalmill.llm import queries, string_kernel
from signalmill.llm.quality import fit_quality
from signalmill.llm.tables import read_table
from signalmill.llm.toxicity import fit_toxicity, readings
from signalmill.llm.training import sample_examples
from signalmill.sources.tables import create_local_table
from tests.llm.prose import documents, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

INSULTS = ("idiot", "stupid", "worthless", "pathetic")


def make_examples(spark, rows, **options):
    df = create_local_table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, text string, label int",
    )
    return sample_examples(df, df, "label", **options)


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, texts)), "doc_id", "score"
        )
    ]


def make_junk_text(rng, n_words):
    words = random_words(rng, n_words)
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * n_words)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng, rows = random.Random(1), []
    for i in range(900):
        words = random_words(rng, 12) + rng.sample(INSULTS, int(i % 4 == 0))
        rows.append((" ".join(rng.sample(words, len(words))), int(i % 4 == 0)))
    return fit_toxicity(make_examples(spark, rows), n_landmarks=64)


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(2)
    positives = [
        (" ".join(random_words(rng, rng.randint(20, 400))), 1) for _ in range(300)
    ]
    return fit_quality(
        make_examples(
            spark,
            positives
            + [(make_junk_text(rng, rng.randint(40, 400)), 0) for _ in range(200)],
        )
    )


def test_string_kernel_matches_brute_force_subsequence_sum():
    def compute_unnormalized_kernel(left, right):
        def get_weighted_subsequences(word):
            padded = f"^{word}$"
            max_span = string_kernel.MAX_SKIPPED + 2
            index_triples = (
                idx
                for idx in combinations(range(len(padded)), 3)
                if idx[2] - idx[0] <= max_span
            )
            return [
                ([padded[i] for i in idx], string_kernel.GAP_DECAY ** (idx[2] - idx[0]))
                for idx in index_triples
            ]

        return sum(
            u * v
            for a, u in get_weighted_subsequences(left)
            for b, v in get_weighted_subsequences(right)
            if a == b
        )

    words = ["idiot", "iddiot", "a", "ababab", "étéété", "tiodi"]
    expected = [
        [
            compute_unnormalized_kernel(a, b)
            / (compute_unnormalized_kernel(a, a) * compute_unnormalized_kernel(b, b))
            ** 0.5
            for b in words
        ]
        for a in words
    ]
    np.testing.assert_allclose(
        string_kernel.kernel_matrix(pa.array(words), pa.array(words)),
        expected,
        atol=1e-12,
    )
    scores = string_kernel.KernelSum.of(
        pa.array(words), np.arange(6.0), 0.5
    ).evaluator()(pa.array(words))
    np.testing.assert_allclose(scores, np.array(expected) @ np.arange(6.0) + 0.5)


def test_score_floor_preserves_higher_scores():
    words = pa.array(random_words(random.Random(0), 5000))
    model = string_kernel.KernelSum.of(
        words[:60], np.random.default_rng(0).normal(size=60), -1.2
    )
    exact_scores = model.evaluator()(words)
    pruned_scores = model.evaluator(-1.0)(words)
    assert 500 < (pruned_scores == -1).sum() < 4500
    np.testing.assert_array_equal(
        np.maximum(pruned_scores, -1), np.maximum(exact_scores, -1)
    )


def test_rejoins_split_words_only_within_a_document():
    tokens, row_indices = readings(pa.array(["You I.D.I.O.T", "", "x", "y no-go"]))
    assert set(zip(row_indices, tokens.to_pylist())) >= {
        (0, "you"),
        (0, "idiot"),
        (2, "x"),
        (3, "nogo"),
    }
    assert "xy" not in tokens.to_pylist()


def test_toxicity_detects_obfuscated_insults(spark, toxicity):
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "s.t.u.p.i.d",
        "worth-less",
        "stuupid",
        "pathxetic",
        "worthle5ss",
        "idioot",
    ]
    assert (
        min(
            score_texts(
                spark, toxicity, [f"dolo kami {word} rine." for word in obfuscated]
            )
        )
        >= queries.TOXICITY_THRESHOLD
    )


def test_toxicity_passes_clean_text_and_detects_insult_in_long_text(spark, toxicity):
    rng = random.Random(3)
    assert (
        max(
            score_texts(
                spark, toxicity, [" ".join(random_words(rng, 300)) for _ in range(100)]
            )
        )
        < queries.TOXICITY_THRESHOLD
    )
    long_text = " ".join(random_words(rng, 400_000))
    scored_df = toxicity.score(documents(spark, [f"{long_text} idiot", "x" * 10**6]))
    [(_, score, worst_word), (_, long_token_score, _)] = collect_sorted_rows(
        scored_df, "doc_id", "score", "worst_word"
    )
    assert (
        score > 0.9
        and worst_word == "idiot"
        and long_token_score < queries.TOXICITY_THRESHOLD
    )


def test_quality_classifies_unseen_texts_of_any_length(spark, quality):
    rng = random.Random(4)
    lengths = [50, 200, 1000, 200_000] * 3
    assert (
        min(
            score_texts(
                spark, quality, [" ".join(random_words(rng, n)) for n in lengths]
            )
        )
        >= queries.QUALITY_THRESHOLD
    )
    assert (
        max(score_texts(spark, quality, [make_junk_text(rng, n) for n in lengths]))
        < queries.QUALITY_THRESHOLD
    )
    junk_with_clean_prefix = (
        " ".join(random_words(rng, 500)) + "!! ".join(random_words(rng, 20_000)).upper()
    )
    assert (
        score_texts(spark, quality, [junk_with_clean_prefix])[0]
        < queries.QUALITY_THRESHOLD
    )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scores_edge_case_rows(spark, request, name):
    model = request.getfixturevalue(name)
    rows = [
        (None, None),
        (1, ""),
        (2, "dolo kami"),
        (2, "dolo kami"),
        (3, " \n"),
        (4, "日本語 🙂"),
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )
    scored_df = model.score(docs)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert set(scored_df.columns) >= set(docs.columns) and all(
        0 <= score <= 1 for score in scores
    )
    assert len(scores) == 6 and scores[0] == scores[1] and scores[2] == scores[3]
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("fit", "default"), [(fit_toxicity, 0.0), (fit_quality, 1.0)])
def test_score_is_constant_for_empty_or_single_class_training_data(spark, fit, default):
    assert (
        score_texts(spark, fit(make_examples(spark, [])), ["dolo", None])
        == [default] * 2
    )
    single_class_rows = [
        (text, int(1 - default)) for text in [None, *random_words(random.Random(5), 20)]
    ]
    assert (
        score_texts(spark, fit(make_examples(spark, single_class_rows)), ["dolo", None])
        == [1 - default] * 2
    )


def test_training_sample_is_capped_per_label_and_reweighted(spark):
    rows = [(f"text {i}", [0, 0, 0, 1, None][i % 5]) for i in range(500)]
    label_stats = (
        make_examples(spark, rows, max_per_label=50)
        .groupBy("label")
        .agg(count("*"), F.sum("weight"))
    )
    assert collect_sorted_rows(label_stats) == [(0, 50, 300.0), (1, 50, 100.0)]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_sample_tables(spark, data_root, query, label):
    data_dir = f"{data_root}/sf0.1"
    predictions = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    accuracy_by_label = predictions.groupBy(label).agg(
        avg((col("predicted") == col(label)).cast("int"))
    )
    assert (
        min(accuracy for _, accuracy in collect_sorted_rows(accuracy_by_label)) >= 0.92
    )
