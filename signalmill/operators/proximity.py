"""Distributed nearest-neighbour search, used by the spatial nearest join and k-NN regression.

1. Space is partitioned into *cells* with roughly equal item counts. As in a range partitioner, the boundaries come
   from a sample. Sampling only affects load balancing; every item is searched.
2. Each query is searched in its own cell, which gives an upper bound on the distance to its neighbours.
3. The few queries whose search radius overlaps other cells are forwarded to those cells.

This takes two shuffle passes regardless of how far away a neighbour is. Dense regions are split into many small
cells, and a cell with too many queries is replicated across several tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.operators.kd_forest import KdForest, Places, box_distance, lengths
from signalmill.operators.partitioning import default_parallelism
from signalmill.workspace import materialize

ROWS_PER_TASK = 100_000
MIN_ROWS_PER_TASK = 64
# Cells depend only on the items, not on the cluster, so approximate search results are reproducible.
MIN_CELLS = 8
# These two cap the size of the sample and of every per-cell summary, regardless of input size.
MAX_CELLS = 50_000
SAMPLES_PER_CELL = 32
# Number of query-item pairs a task may evaluate per batch if nothing is pruned.
PAIRS_PER_STEP = 10_000_000
MIN_QUERIES_PER_STEP = 64
# Limit how many queries and pairs have their coordinates copied at a time.
MAX_QUERIES_PER_STEP = 2_048
PAIRS_PER_SLICE = 4_096
LEAF_SIZE_PER_NEIGHBOUR = 8

# Takes the query and item place structs and returns a function that maps their row indices to exact distances.
DistanceFactory = Callable[
    [pa.StructArray, pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the ``k`` nearest items, including ties within the tolerance ``slack``.

    Non-point geometries need a distance factory (``ruler``). A ``stretch`` above 1 or a ``margin`` above 0 makes the
    search approximate: it may miss an item at distance ``d`` once it has found ``k`` within ``stretch * d + margin``.
    """

    dimensions: int
    k: int = 1
    ruler: DistanceFactory | None = None
    slack: float = 0.0
    stretch: float = 1.0
    margin: float = 0.0
    rows_per_task: int = ROWS_PER_TASK

    def reach(self, bound: np.ndarray) -> np.ndarray:
        """Return the search radius once ``k`` items have been found within ``bound``."""
        return (bound - self.margin) / self.stretch + self.slack

    def task_size(self, n_rows: int, min_tasks: int) -> int:
        return min(
            self.rows_per_task, max(math.ceil(n_rows / min_tasks), MIN_ROWS_PER_TASK)
        )


def nearest_candidates(
    queries_df: DataFrame, items_df: DataFrame, search: SearchConfig
) -> DataFrame:
    """Pair each query with a small set of candidate items from its scope that includes its nearest neighbours.

    Both inputs have a ``place`` struct with a string ``scope`` and an array ``point``. Non-point geometries also need
    the bounding box corners ``lo`` and ``hi`` and any fields that ``search.ruler`` reads. The payloads are the
    ``query`` and ``item`` structs. The result contains both payloads and their ``distance``.
    """
    union_df = queries_df.unionByName(items_df, allowMissingColumns=True)
    tie_breaker = F.hash("query", "item", "place.point")
    df = materialize(
        union_df.withColumn("place", col("place").withField("tie", tie_breaker))
    )
    partitioner = _CellPartitioner(df.where("item IS NOT NULL"), search)
    cell_udf = arrow_udf(
        lambda place, scope_hash: partitioner.locate(place, scope_hash), "bigint"
    )
    position = struct("place.scope", "place.point", "place.tie")
    df = materialize(df.withColumn("cell", cell_udf(position, F.hash("place.scope"))))
    items_df = df.where("item IS NOT NULL").select("cell", "place", "item")
    queries_df = df.where("item IS NULL").select(
        "cell", "place", "query", lit(math.inf).alias("bound")
    )

    first_pass_df = materialize(
        _search_cells(
            queries_df,
            partitioner.measure(df),
            items_df,
            search,
            forward_over=partitioner,
        )
    )
    pairs_df = first_pass_df.where("item IS NOT NULL")
    forwarded_df = first_pass_df.where("item IS NULL").select(*queries_df.columns)
    if len(query_counts := forwarded_df.groupBy("cell").count().toArrow()):
        pairs_df = pairs_df.unionByName(
            _search_cells(
                forwarded_df, query_counts, items_df, search, forward_over=None
            )
        )
    return pairs_df.select("query", "item", "distance")


def _unpack_places(place: pa.StructArray, dimensions: int) -> Places:
    def to_matrix(name: str) -> np.ndarray:
        column = place.field(name if place.type.get_field_index(name) >= 0 else "point")
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)

    return Places(
        to_matrix("point"),
        to_matrix("lo"),
        to_matrix("hi"),
        place.field("tie").to_numpy(zero_copy_only=False),
    )


def _slices(length: int, size: int) -> list[slice]:
    """Split ``length`` into slices of ``size``. Always returns at least one, so results can be concatenated."""
    return [slice(start, start + size) for start in range(0, length or 1, size)]


def _distances(
    queries: Places, query_idx: np.ndarray, items: Places, item_idx: np.ndarray
) -> np.ndarray:
    chunks = _slices(len(query_idx), PAIRS_PER_SLICE)
    deltas = (
        queries.point.take(query_idx[chunk], axis=0)
        - items.point.take(item_idx[chunk], axis=0)
        for chunk in chunks
    )
    return np.concatenate(list(map(lengths, deltas)))


def _scope_indices(place: pa.StructArray, scopes: pa.Array) -> np.ndarray:
    """Return the index of each row's scope in ``scopes``, or -1 if it is missing."""
    return pc.index_in(place.field("scope"), scopes).fill_null(-1).to_numpy()


class _CellPartitioner:
    """Assigns rows to cells. Large scopes are split by a k-d tree; small ones are hashed into shared cells."""

    def __init__(self, items_df: DataFrame, search: SearchConfig):
        n_items = items_df.count()
        self.search = search
        self.count = (
            min(math.ceil(n_items / search.task_size(n_items, MIN_CELLS)), MAX_CELLS)
            or 1
        )
        stride = math.ceil(n_items / (self.count * SAMPLES_PER_CELL)) or 1
        sample_df = items_df.where(f"pmod(hash(place.tie, place.scope), {stride}) = 0")
        sample = (
            sample_df.select("place.scope", "place.point", "place.tie")
            .toArrow()
            .to_struct_array()
            .combine_chunks()
        )
        counts = sample.field("scope").value_counts()
        self.large_scopes = counts.field("values").filter(
            pc.greater(counts.field("counts"), SAMPLES_PER_CELL)
        )
        tree_ids = _scope_indices(sample, self.large_scopes)
        self.forest = KdForest(
            _unpack_places(sample, search.dimensions).take(tree_ids >= 0),
            tree_ids[tree_ids >= 0],
            SAMPLES_PER_CELL,
        )

    def locate(self, place: pa.StructArray, scope_hash: pa.Array) -> pa.Array:
        tree_ids = _scope_indices(place, self.large_scopes)
        cell = self.forest.n_nodes + scope_hash.to_numpy().astype(np.int64) % self.count
        cell[tree_ids >= 0] = self.forest.leaf_of(
            _unpack_places(place, self.search.dimensions).take(tree_ids >= 0),
            tree_ids[tree_ids >= 0],
        )
        return pa.array(cell)

    def measure(self, df: DataFrame) -> pa.Table:
        """Record the bounding box of each cell's items, and return the ``count`` of queries per ``cell``."""
        lo, hi = ("lo", "hi") if self.search.ruler else ("point", "point")
        bbox_aggs = (
            expr(f"{agg_func}(place.{corner}[{axis}]) FILTER (WHERE item IS NOT NULL)")
            for agg_func, corner in (("min", lo), ("max", hi))
            for axis in range(self.search.dimensions)
        )
        summary = (
            df.groupBy("cell").agg(count("query").alias("count"), *bbox_aggs).toArrow()
        )
        leaves = summary.filter(pc.field("cell") < self.forest.n_nodes).drop_null()
        cell, _, *bounds = (column.to_numpy() for column in leaves.columns)
        self.forest.enclose(cell, *np.hsplit(np.column_stack(bounds), 2))
        return summary.select(["cell", "count"]).filter(pc.field("count") > 0)

    def others_within(
        self, place: pa.StructArray, bound: np.ndarray, home: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs for cells other than ``home`` that may still hold one of the row's neighbours."""
        tree_ids = _scope_indices(place, self.large_scopes)
        search = self.search
        large_scope_idx = np.flatnonzero(tree_ids >= 0)
        places = _unpack_places(place, search.dimensions)
        radius = search.reach(bound)
        pairs = []
        for batch in (
            large_scope_idx[chunk]
            for chunk in _slices(len(large_scope_idx), MAX_QUERIES_PER_STEP)
        ):
            query_idx, cell = self.forest.leaves_within(
                places.take(batch),
                tree_ids[batch],
                radius[batch],
                search.k,
                search.slack,
            )
            pairs.append((batch[query_idx[cell != home]], cell[cell != home]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _search_cells(
    queries_df: DataFrame,
    query_counts: pa.Table,
    items_df: DataFrame,
    search: SearchConfig,
    forward_over: _CellPartitioner | None,
) -> DataFrame:
    """Search each query in its assigned cell. Output rows with a null ``item`` are queries forwarded to another cell.

    ``query_counts`` holds the ``count`` of queries per ``cell``, which determines how many tasks the cell gets.
    """
    counts = query_counts["count"].to_numpy()
    replicas = np.maximum(
        counts // search.task_size(counts.sum(), default_parallelism(queries_df)), 1
    )
    task_map = pa.table(
        {
            "cell": query_counts["cell"],
            "first_task": np.cumsum(replicas) - replicas,
            "copies": replicas,
        }
    )
    # Safe to broadcast: there is one row per cell, so MAX_CELLS bounds its size.
    task_map = broadcast(queries_df.sparkSession.createDataFrame(task_map))
    salted_df = queries_df.join(task_map, "cell").selectExpr(
        *queries_df.columns, "int(first_task + pmod(place.tie, copies)) AS task"
    )
    replicated_df = items_df.join(task_map, "cell").selectExpr(
        "place AS item_place",
        "item",
        "explode(sequence(int(first_task), int(first_task + copies - 1))) AS item_task",
    )
    schema = (
        StructType([*queries_df.schema, items_df.schema["item"]])
        .add("distance", "double")
        .toNullable()
    )

    def search_cell(queries: pa.Table, items: pa.Table) -> pa.Table:
        place = queries["place"].combine_chunks()
        bound = queries["bound"].to_numpy().copy()
        batches = _nearest_in_cell(
            place, items["item_place"].combine_chunks(), bound, search
        )
        query_idx, item_idx, distance = (
            np.concatenate(column) for column in zip(*batches)
        )
        pairs = {
            "query": queries["query"].take(query_idx),
            "item": items["item"].take(item_idx),
            "distance": distance,
        }
        query_idx = cell = query_idx[:0]
        if forward_over is not None and len(queries):
            query_idx, cell = forward_over.others_within(
                place, bound, home=queries["cell"][0].as_py()
            )
        forwarded = {
            "cell": cell,
            "place": place.take(query_idx),
            "query": queries["query"].take(query_idx),
            "bound": bound[query_idx],
        }
        combined = pa.concat_tables(
            [pa.table(pairs), pa.table(forwarded)], promote_options="default"
        )
        return combined.select(schema.names).cast(to_arrow_schema(schema))

    n_tasks = int(replicas.sum()) or 1
    grouped_queries = salted_df.repartitionById(n_tasks, "task").groupBy("task")
    grouped_items = replicated_df.repartitionById(n_tasks, "item_task").groupBy(
        "item_task"
    )
    return grouped_queries.cogroup(grouped_items).applyInArrow(search_cell, schema)


def _nearest_in_cell(
    query_place: pa.StructArray,
    item_place: pa.StructArray,
    bound: np.ndarray,
    search: SearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query index, item index, distance) arrays, lowering ``bound`` in place to the k-th smallest distance."""
    queries = _unpack_places(query_place, search.dimensions)
    items = _unpack_places(item_place, search.dimensions)
    scopes = item_place.field("scope").unique()
    query_tree_ids = _scope_indices(query_place, scopes)
    item_tree_ids = _scope_indices(item_place, scopes)
    forest = KdForest(
        items, item_tree_ids, leaf_size=LEAF_SIZE_PER_NEIGHBOUR * search.k
    )
    leaves = np.flatnonzero(forest.child < 0)
    leaf_idx, members = forest.members(leaves)
    forest.enclose(leaves[leaf_idx], items.lo[members], items.hi[members])
    exact_distance = search.ruler(query_place, item_place) if search.ruler else None

    def update_bounds(query_idx: np.ndarray, distance: np.ndarray) -> None:
        closer = np.flatnonzero(distance < bound[query_idx])
        ranked = closer[np.lexsort((distance[closer], query_idx[closer]))]
        kth = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            == search.k - 1
        ]
        bound[query_idx[kth]] = np.minimum(bound[query_idx[kth]], distance[kth])

    def scan_leaves(
        query_idx: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        leaf_idx, item_idx = forest.members(leaves)
        query_idx = query_idx[leaf_idx]
        distance = _distances(queries, query_idx, items, item_idx)
        update_bounds(query_idx, distance)
        if exact_distance:
            lower_bound = box_distance(
                queries.lo[query_idx],
                queries.hi[query_idx],
                items.lo[item_idx],
                items.hi[item_idx],
            )
            is_candidate = (distance <= bound[query_idx]) | (
                lower_bound <= search.reach(bound[query_idx])
            )
            query_idx = query_idx[is_candidate]
            item_idx = item_idx[is_candidate]
            distance = np.minimum(
                exact_distance(query_idx, item_idx), distance[is_candidate]
            )
            update_bounds(query_idx, distance)
        return query_idx, item_idx, distance

    in_scope_idx = np.flatnonzero(query_tree_ids >= 0)
    batch_size = np.clip(
        PAIRS_PER_STEP // forest.size.max(initial=1),
        MIN_QUERIES_PER_STEP,
        MAX_QUERIES_PER_STEP,
    )
    for batch in np.array_split(in_scope_idx, len(in_scope_idx) // batch_size + 1):
        batch_queries = queries.take(batch)
        roots = query_tree_ids[batch]
        own_leaf = forest.leaf_of(batch_queries, roots)
        own_leaf_pairs = scan_leaves(batch, own_leaf)
        query_idx, leaves = forest.leaves_within(
            batch_queries, roots, search.reach(bound[batch]), search.k, search.slack
        )
        other_leaf_pairs = scan_leaves(
            batch[query_idx[leaves != own_leaf[query_idx]]],
            leaves[leaves != own_leaf[query_idx]],
        )
        query_idx, item_idx, distance = map(
            np.concatenate, zip(own_leaf_pairs, other_leaf_pairs)
        )
        update_bounds(query_idx, distance)
        in_range = distance <= bound[query_idx] + search.slack
        yield query_idx[in_range], item_idx[in_range], distance[in_range]
