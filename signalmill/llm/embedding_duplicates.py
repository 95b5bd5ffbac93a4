"""Find near-duplicate embeddings using Hamming hash tables over learned binary codes and exact cosine verification.

Only the codes are shuffled for candidate retrieval. A full vector is joined only to the tiles where its code has a
candidate. Tasks return counts and one link per vector, never pairs; a pair is counted only in the first hash table
where it collides.

Dense clusters take linear time. Exact duplicates are collapsed into one vector. Near-duplicates within half the
threshold angle of a common centroid are all linked by the triangle inequality, so they are counted without pairwise
comparison.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from signalmill.llm.binary_codes import (
    MAX_TABLES,
    HammingTables,
    Quantiser,
    fit_quantiser,
    plan_hash_tables,
    normalize_rows,
)
from signalmill.llm.groups import (
    TILE_KEYS,
    connected_components,
    assign_tiles,
    local_component_roots,
    with_representatives,
)
from signalmill.llm.training import sample_rows
from signalmill.operators.joins import lookup_join
from signalmill.operators.partitioning import shuffle_width
from signalmill.session import apply_defaults
from signalmill.workspace import materialize_compacted

BLOCK_ROWS = 1024
MAX_SAMPLE_NUMBERS = 2**23
MIN_CROWD = 8


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.reshape(-1)
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return all_finite & exists(vector, lambda x: x != 0)


def _find_dense_clusters(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of dense near-duplicate clusters, and the sample with each cluster reduced to one row."""
    unassigned = np.ones(len(sample), bool)
    centroids = []
    n_neighbours = np.concatenate(
        [
            (chunk @ sample.T >= min_cosine).sum(axis=1)
            for chunk in np.array_split(sample, 16)
        ]
    )
    for row in np.argsort(-n_neighbours, kind="stable")[
        : (n_neighbours >= MIN_CROWD).sum()
    ]:
        in_cluster = (
            unassigned & (sample @ sample[row] >= min_cosine) if unassigned[row] else []
        )
        if sum(in_cluster) >= MIN_CROWD:
            centroids.append(sample[in_cluster].mean(axis=0))
            unassigned &= ~in_cluster
    centroids = normalize_rows(np.reshape(centroids, (-1, sample.shape[1])))
    return centroids, np.concatenate([sample[unassigned], centroids])


def _encode(
    vectors: DataFrame,
    quantiser: Quantiser,
    tables: HammingTables,
    centroids: np.ndarray,
    min_cosine: float,
):
    """Compute each vector's ``code``, ``buckets`` and ``family`` (first centroid within half the threshold angle)."""
    half_angle_cos = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normed = normalize_rows(_lists_to_matrix(batch["vector"]))
            bits = quantiser.bits(normed)
            family = np.column_stack(
                [normed @ centroids.T >= half_angle_cos, np.ones(len(normed), bool)]
            ).argmax(axis=1)
            new_columns = {
                "code": _matrix_to_lists(np.packbits(bits, axis=1).view(np.int64)),
                "buckets": _matrix_to_lists(tables.keys(bits)),
                "family": pa.array(family, mask=family == len(centroids)),
            }
            yield pa.record_batch(
                {"id": batch["id"], "copies": batch["copies"], **new_columns}
            )

    return vectors.mapInArrow(
        encode_batches,
        "id long, copies long, code array<long>, buckets array<long>, family long",
    )


def _find_candidate_pairs(
    tile: pa.Table, tables: HammingTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of this tile's candidate pairs.

    Candidates are within the Hamming radius, do not share a family, and do not collide in an earlier hash table.
    """
    bucket, low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    codes = _lists_to_matrix(tile["code"]).view(np.uint64)
    blocks = tile["block"].to_numpy()
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    distances = np.zeros((len(low_rows), len(high_rows)), np.uint16)
    for word in codes.T:
        distances += np.bitwise_count(word[low_rows, None] ^ word[high_rows])
    left, right = np.nonzero(distances <= tables.radius)
    left = low_rows[left]
    right = high_rows[right]
    families = tile["family"].fill_null(-1).to_numpy()
    is_candidate = ((left < right) | (low < high)) & (
        (families[left] != families[right]) | (families[left] < 0)
    )
    left = left[is_candidate]
    right = right[is_candidate]
    if len(left):
        for keys in tables.keys(np.unpackbits(codes.view(np.uint8), axis=1)).T[
            : bucket % MAX_TABLES
        ]:
            keys_differ = keys[left] != keys[right]
            left = left[keys_differ]
            right = right[keys_differ]
    return left, right


def _link_similar_vectors(
    vectors: DataFrame,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    sample_size: int,
) -> DataFrame:
    """Return ``id``, ``root`` and ``links`` for distinct vectors of the same dimension.

    ``links`` is a partial count; sum it per id to get the total.
    """
    rng = np.random.default_rng(0)
    sample = normalize_rows(
        _lists_to_matrix(
            sample_rows(vectors, "id", sample_size, n_vectors).toArrow()["vector"]
        )
    )
    centroids, deduped_sample = _find_dense_clusters(sample, min_cosine)
    quantiser = fit_quantiser(deduped_sample, rng)
    tables = plan_hash_tables(quantiser, sample, n_vectors, min_cosine, recall, rng)
    encoded = materialize_compacted(
        _encode(vectors, quantiser, tables, centroids, min_cosine)
    )

    def retrieve_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*_find_candidate_pairs(tile, tables)))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, tables)
        normed = normalize_rows(_lists_to_matrix(tile["vector"]))
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_similar = (normed @ normed.T)[left, right] >= min_cosine
        left, right = left[is_similar], right[is_similar]
        links = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(ids)
        ).astype(np.int64)
        return pa.table(
            {"id": ids, "root": local_component_roots(ids, left, right), "links": links}
        ).filter(links > 0)

    def group_by_tile(df: DataFrame):
        return df.repartition(shuffle_width(df), *TILE_KEYS).groupBy(*TILE_KEYS)

    postings = encoded.select(explode("buckets").alias("group"), "id", "code", "family")
    tiles = assign_tiles(postings.withColumn("load", lit(1 / BLOCK_ROWS))).drop(
        "load", "crowded"
    )
    candidates = group_by_tile(tiles).applyInArrow(retrieve_candidates, tiles.schema)
    verified_links = group_by_tile(candidates.join(vectors, "id")).applyInArrow(
        verify_candidates, "id long, root long, links long"
    )

    # Safe to broadcast: there is at most one family per MIN_CROWD sample rows.
    families = encoded.groupBy("family").agg(
        F.min("id").alias("root"), F.sum("copies").alias("members")
    )
    family_links = encoded.join(broadcast(families), "family").selectExpr(
        "id", "root", "members - copies AS links"
    )
    return verified_links.union(family_links)


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    sample_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per integer id, with ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Vectors are linked only if their double-precision cosine similarity is at least ``min_cosine``. The index is
    fitted on at most ``sample_size`` vectors but covers every vector. It is sized to reach ``recall`` for pairs
    exactly at the threshold; more similar pairs have higher recall.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Rows with the same id are deduplicated to the greatest valid vector. Rows with a
    null id are dropped.
    """
    apply_defaults(embeddings.sparkSession)
    vectors = embeddings.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    max_valid = F.max(when(_is_valid_vector(col("vector")), col("vector")))
    vectors = materialize_compacted(
        vectors.filter("id IS NOT NULL").groupBy("id").agg(max_valid.alias("vector"))
    )
    fingerprint = struct(*(xxhash64(lit(seed), "vector") for seed in (1, 2)))
    representatives = with_representatives(
        vectors.filter("vector IS NOT NULL").withColumn("key", fingerprint)
    )
    representatives = materialize_compacted(representatives.select("id", "leader"))
    copy_counts = representatives.groupBy(col("leader").alias("id")).agg(
        count("*").alias("copies")
    )
    deduped = materialize_compacted(vectors.join(copy_counts, "id"))

    link_dfs = [deduped.selectExpr("id", "id AS root", "copies - 1 AS links")]
    for dim, n_vectors in (
        deduped.groupBy(size("vector")).count().filter("count > 1").collect()
    ):
        n_samples = max(2, min(sample_size, MAX_SAMPLE_NUMBERS // dim))
        link_dfs.append(
            _link_similar_vectors(
                deduped.filter(size("vector") == dim),
                n_vectors,
                min_cosine,
                recall,
                n_samples,
            )
        )
    links = materialize_compacted(reduce(DataFrame.union, link_dfs).filter("links > 0"))

    linked = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    linked = linked.join(connected_components(links.select("id", "root")), "id", "left")
    members = lookup_join(
        representatives,
        materialize_compacted(linked.withColumnRenamed("id", "leader")),
        "leader",
        ["id"],
    )
    component_id = coalesce("root", "leader", "id")
    return vectors.join(members, "id", "left").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )
