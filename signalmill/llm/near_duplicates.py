"""Cluster near-duplicate documents: generate candidates with DartMinHash LSH, then verify them on the full text.

1. Exact duplicates are reduced to one representative.
2. Representatives with the same band key share a bucket. Buckets with the same minimum id form one group.
3. Each group is compared within a task, which emits one edge per document instead of all pairs. Oversized groups
   are split into blocks that each also include the group's minimum id.
4. In oversized groups, members that are still in different clusters are compared across blocks. A linear-time
   filter first prunes those that overlap too little with other clusters to reach the threshold.

Any two similar documents that share a bucket therefore end up in the same cluster, with no cap on bucket size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    md5,
    octet_length,
    struct,
    unhex,
    when,
)

from signalmill.llm.batches import map_texts, iter_text_slices
from signalmill.llm.dart_hash import (
    compute_band_keys,
    compute_signatures,
    find_similar_pairs,
    weighted_shingles,
)
from signalmill.llm.groups import (
    TILE_KEYS,
    connected_components,
    assign_tiles,
    local_component_roots,
    with_representatives,
)
from signalmill.operators.columns import temp_column_name, with_struct_fields
from signalmill.operators.joins import broadcast_if_small, lookup_join, with_lookup
from signalmill.operators.partitioning import shuffle_width, repartition_if_small
from signalmill.workspace import materialize_compacted

BLOCK_DOCS = 512
BLOCK_BYTES = 2**21
SIGNING_BYTES = 2**19
SIGNING_BYTES_PER_DOC = 2**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts match if the weighted Jaccard similarity of their word shingles is >= ``threshold``.

    With the default bands, the false negative rate is 1 in 17,000 at exactly 0.8 and 1 in 3.7 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    def sign(self, texts: pa.Array) -> tuple:
        """Return the total shingle weight and LSH band keys for each text."""
        weights, band_keys = [], []
        for batch in iter_text_slices(texts, SIGNING_BYTES, SIGNING_BYTES_PER_DOC):
            shingles = weighted_shingles(batch, self.shingle_words)
            weights.extend(shingles.totals)
            band_keys.extend(
                compute_band_keys(
                    compute_signatures(shingles, self.n_bands * self.band_size),
                    self.n_bands,
                )
            )
        return weights, band_keys

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        shingle_lists = []
        for batch in iter_text_slices(texts, SIGNING_BYTES, SIGNING_BYTES_PER_DOC):
            shingles = weighted_shingles(batch, self.shingle_words)
            pairs = pa.StructArray.from_arrays(
                [shingles.hashes.view(np.int64), shingles.weights], ["hash", "weight"]
            )
            shingle_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(shingles.rows, np.arange(len(batch) + 1)), pairs
                )
            )
        return pa.concat_arrays(shingle_lists)


def _link_within_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each tile member to the minimum id of its connected component of similar texts within the tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        shingles = weighted_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        roots = local_component_roots(
            ids, *find_similar_pairs(shingles, similarity.threshold)
        )
        return pa.table({"id": ids, "root": roots}).filter(ids != roots)

    # Tiles are expensive relative to their size, so repartition explicitly to prevent size-based AQE coalescing.
    tile_texts = (
        tiles.select(*TILE_KEYS, "id")
        .join(texts, "id")
        .repartition(shuffle_width(tiles), *TILE_KEYS)
    )
    return tile_texts.groupBy(*TILE_KEYS).applyInArrow(
        link_tile, "id bigint, root bigint"
    )


def _filter_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could match a member of another cluster (``family``) in their group.

    The total weight of shingles that occur in multiple clusters is an upper bound on the overlap. This prunes
    documents that collided only on a shared passage, and copies with too many unique edits.
    """
    shingles = map_texts(
        "text",
        lambda: similarity.list_shingles,
        "array<struct<hash bigint, weight double>>",
    )
    member_texts = members.select("id", "family").distinct().join(texts, "id")
    doc_shingles = member_texts.select("id", "family", inline(shingles))
    shared_hashes = (
        doc_shingles.groupBy("hash")
        .agg((F.min("family") < F.max("family")).alias("common"))
        .filter("common")
    )
    shared_shingles = lookup_join(
        doc_shingles, materialize_compacted(shared_hashes), "hash", ["id"]
    ).filter("common")
    overlaps = shared_shingles.groupBy("id").agg(
        (F.sum("weight") * (1 + 1e-9)).alias("overlap")
    )

    threshold = similarity.threshold
    candidates = materialize_compacted(
        members.join(overlaps, "id").filter(col("overlap") >= threshold * col("weight"))
    )
    min_weights = materialize_compacted(
        candidates.groupBy("group").agg(F.min("weight").alias("lightest"))
    )
    required_overlap = threshold / (1 + threshold) * (col("weight") + col("lightest"))
    return lookup_join(candidates, min_weights, "group", ["id"]).filter(
        col("overlap") >= required_overlap
    )


def _link_representatives(
    signatures: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` for each ``id`` in ``signatures`` that is connected to a smaller id."""
    buckets = signatures.filter("weight > 0").select(
        explode("bands").alias("key"), "id"
    )
    members = (
        with_representatives(buckets)
        .filter("shared")
        .selectExpr("leader AS `group`", "id")
    )
    members = materialize_compacted(
        members.repartition("id")
        .distinct()
        .join(signatures.select("id", "weight", "load"), "id")
    )
    texts = materialize_compacted(
        docs.join(broadcast_if_small(members.select("id")), "id", "left_semi")
    )

    # The first pass assumes that all group members except the minimum id belong to one cluster.
    tiles = assign_tiles(
        members.withColumn("family", when(col("id") != col("group"), col("group")))
    )
    roots = connected_components(_link_within_tiles(tiles, texts, similarity))
    oversized_groups = tiles.filter("crowded").select(*members.columns)
    if oversized_groups.isEmpty():
        return roots
    oversized_groups = (
        oversized_groups.repartition("id").distinct().join(roots, "id", "left")
    )
    tiles = assign_tiles(
        _filter_candidates(
            materialize_compacted(
                oversized_groups.withColumn("family", coalesce("root", "id"))
            ),
            texts,
            similarity,
        )
    )
    return connected_components(
        roots.union(_link_within_tiles(tiles, texts, similarity))
    )


def _deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep the row with the lexicographically greatest text per id. Only rows with duplicate ids are shuffled."""
    duplicate_ids = (
        docs.groupBy(col(id_col).alias("key"))
        .count()
        .filter("count > 1 AND key IS NOT NULL")
    )
    duplicate_ids = materialize_compacted(duplicate_ids)
    if duplicate_ids.isEmpty():
        return docs
    lookup_col = temp_column_name()
    flagged = with_lookup(docs, lookup_col, col(id_col), duplicate_ids)
    duplicate_rows = (
        flagged.filter(isnotnull(lookup_col))
        .drop(lookup_col)
        .select(struct("*").alias("row"))
    )
    max_text_row = max_by("row", struct(col("row")[text_col]))
    deduplicated = (
        duplicate_rows.groupBy(col("row")[id_col])
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )
    return flagged.filter(isnull(lookup_col)).drop(lookup_col).union(deduplicated)


def _find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Materialize a lookup from id (``key``) to ``class_id``, omitting each cluster's minimum id. Ids must be unique."""
    docs = docs.select(
        col(id_col).cast("bigint").alias("id"),
        coalesce(text_col, lit("")).alias("text"),
    )
    docs = docs.filter("id IS NOT NULL")
    block_fraction = least(
        lit(1.0), greatest(lit(1 / BLOCK_DOCS), octet_length("text") / BLOCK_BYTES)
    )
    signature = map_texts(
        "text", lambda: similarity.sign, "weight double, bands array<bigint>"
    )
    signatures = with_struct_fields(repartition_if_small(docs, "id"), signature)
    signatures = materialize_compacted(
        signatures.withColumns(
            {"key": unhex(md5("text")), "load": block_fraction}
        ).drop("text")
    )

    exact_duplicates = materialize_compacted(
        with_representatives(signatures)
        .filter("shared AND id > leader")
        .select("id", "leader")
    )
    roots = _link_representatives(
        signatures.join(broadcast_if_small(exact_duplicates), "id", "left_anti"),
        docs,
        similarity,
    )
    exact_duplicates = lookup_join(
        exact_duplicates, roots.withColumnRenamed("id", "leader"), "leader", ["id"]
    )
    clusters = exact_duplicates.select("id", coalesce("root", "leader")).union(roots)
    return materialize_compacted(clusters.toDF("key", "class_id"))


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id, with ``class_id`` (its cluster's minimum id) and ``kept`` (true for that id).

    Null text is treated as empty, and texts without words are clustered only if identical. Rows with the same id
    are deduplicated, keeping the lexicographically greatest text. Rows with a null id are dropped.
    """
    docs = _deduplicate_by_id(
        docs.select(id_col, text_col).filter(isnotnull(id_col)), id_col, text_col
    )
    duplicates = _find_duplicates(docs, similarity, id_col, text_col)
    clusters = docs.select(col(id_col).alias("key")).join(duplicates, "key", "left")
    class_id = coalesce("class_id", "key").alias("class_id")
    return clusters.select(
        col("key").alias(id_col), class_id, isnull("class_id").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all columns. Rows with a null id are also kept."""
    docs = _deduplicate_by_id(docs, id_col, text_col)
    lookup_col = temp_column_name()
    duplicates = _find_duplicates(docs, similarity, id_col, text_col)
    return (
        with_lookup(docs, lookup_col, col(id_col), duplicates)
        .filter(isnull(lookup_col))
        .drop(lookup_col)
    )
