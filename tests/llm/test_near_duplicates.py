"""Tests for text and embedding near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list

from signalmill.llm import binary_codes, embedding_duplicates, near_duplicates
from signalmill.llm.dart_hash import compute_signatures, weighted_shingles
from signalmill.llm.embedding_duplicates import embedding_components
from signalmill.llm.groups import TILE_KEYS, connected_components, assign_tiles
from signalmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from signalmill.sources.tables import create_local_table
from tests.llm.prose import (
    documents,
    apply_random_edits,
    find_connected_components,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def weights(text):
    words = words_of(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    shingle_weights = [weights(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(shingle_weights[a], shingle_weights[b]) >= 0.8
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in find_connected_components(range(len(texts)), edges).items()
    ]


def make_vectors_df(spark, vectors):
    return create_local_table(
        spark,
        [(i, list(vector)) for i, vector in enumerate(vectors)],
        "vec_id bigint, embedding array<double>",
    )


@pytest.mark.parametrize("n_words", [8, 300, 30_000])
def test_signature_match_rate_approximates_weighted_jaccard(n_words):
    rng = random.Random(n_words)
    base = random_words(rng, n_words)
    texts = list(
        map(
            " ".join,
            [
                base,
                base * 20,
                apply_random_edits(rng, base, n_words // 20 + 1),
                random_words(rng, n_words),
            ],
        )
    )
    signatures = compute_signatures(weighted_shingles(pa.array(texts), 5), 4096)
    for a, b in combinations(range(4), 2):
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            jaccard(weights(texts[a]), weights(texts[b])), abs=0.03
        )
    assert (
        compute_signatures(weighted_shingles(pa.array(texts[2:3]), 5), 4096)
        == signatures[2]
    ).all()


@pytest.mark.parametrize("block_docs", [512, 6])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, many_partitions, monkeypatch, block_docs
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    rng = random.Random(1)
    cluster_base = random_words(rng, 120)
    prefix = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    borderline = random_words(rng, 104)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(120)]
        + chain
        + [borderline, borderline[:84], borderline[21:]]
    )
    prefixed_docs = [prefix + random_words(rng, 16) for _ in range(40)]
    texts += (
        prefixed_docs
        + [apply_random_edits(rng, words, 2) for words in prefixed_docs]
        + [random_words(rng, 60) for _ in range(30)]
    )
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    assert collect_sorted_rows(
        near_duplicate_classes(documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_handles_edge_case_documents(spark, many_partitions):
    long_doc = random_words(random.Random(2), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two,\N{NO-BREAK SPACE}WORDS."),
        (6, "two words more"),
    ]
    rows += [
        (7, "again"),
        (7, "again"),
        (8, "a"),
        (8, "again"),
        (None, "again"),
        (-9, " ".join(long_doc)),
    ]
    rows += [
        (10, " ".join(long_doc[5:])),
        (11, " ".join(long_doc[:150_000] + long_doc[:149_999:-1])),
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )
    expected_clusters = {
        -9: -9,
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 7,
        10: -9,
        11: 11,
    }
    assert collect_sorted_rows(
        near_duplicate_classes(docs), "doc_id", "class_id"
    ) == list(expected_clusters.items())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (-9,),
        (1,),
        (3,),
        (4,),
        (6,),
        (7,),
        (11,),
    ]
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_connected_components_on_paths_stars_and_self_loops(spark, many_partitions):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(400, 700)),
        (2000, 2000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_cover_unresolved_pairs_with_bounded_size_and_replication(spark):
    rows = [(0, i, 1 / 20, None if i < 15 else 7) for i in range(2000)]
    tiles = assign_tiles(
        create_local_table(
            spark, rows, "`group` bigint, id bigint, load double, family bigint"
        )
    )
    tile_members = [
        set(row.ids)
        for row in tiles.groupBy(*TILE_KEYS)
        .agg(collect_list("id").alias("ids"))
        .collect()
    ]
    assert max(map(len, tile_members)) < 60 and sum(map(len, tile_members)) < 4000
    for unclustered_id in range(15):
        assert set().union(
            *(tile for tile in tile_members if unclustered_id in tile)
        ) == set(range(2000))


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = binary_codes.fit_rotation(vectors, rng)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.abs(vectors @ rotation).sum() > max(
        np.abs(vectors @ random_rotation).sum(), np.abs(vectors).sum()
    )


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (384, 1.0)])
def test_recall_for_pairs_just_above_similarity_threshold(spark, width, offset):
    rng = np.random.default_rng(1)
    anchors = binary_codes.normalize_rows(rng.normal(size=(1500, width)) + offset)
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal = binary_codes.normalize_rows(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.resize([0.9001, 0.9001, 0.8999], (1500, 1))
    vectors = np.concatenate(
        [anchors, 3 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    unit_vectors = binary_codes.normalize_rows(vectors)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual = np.array(
        [
            n
            for _, n in collect_sorted_rows(
                embedding_components(make_vectors_df(spark, vectors)),
                "vec_id",
                "n_links",
            )
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


def test_dense_embedding_clusters_match_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=32)
    cluster = centroid + rng.normal(size=(300, 32)) * rng.uniform(0, 0.45, (300, 1))
    vectors = rng.permutation(
        np.concatenate(
            [cluster, cluster[:40], [centroid] * 50, rng.normal(size=(300, 32))]
        )
    )
    unit_vectors = binary_codes.normalize_rows(vectors)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]
    assert (
        collect_sorted_rows(
            embedding_components(make_vectors_df(spark, vectors), recall=1.0)
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, 0.0]),
        (24, [1.0, 0.0, 0.0]),
        (25, [2.0]),
        (26, [5.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_table(spark, rows, "vec_id bigint, embedding array<double>")
    )
    expected = [(vec_id, 0, vec_id) for vec_id in range(10)]
    expected += [
        (20, 2, 20),
        (21, 2, 20),
        (22, 2, 20),
        (23, 0, 23),
        (24, 0, 24),
        (25, 1, 25),
        (26, 1, 25),
    ]
    assert (
        collect_sorted_rows(
            embedding_components(vectors_df), "vec_id", "n_links", "component_id"
        )
        == expected
    )
    assert embedding_components(make_vectors_df(spark, [])).count() == 0
