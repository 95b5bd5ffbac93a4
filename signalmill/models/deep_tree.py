"""A single deep regression tree, greedy or extremely randomized (Geurts, Ernst and Wehenkel, 2006).

A deep tree has about as many nodes as there are rows, so it is never held on one machine. As in Panda et al.,
"PLANET" (2009), large nodes are split by passes over the whole table. Rows are then shuffled by node, and the
subtree of each sufficiently small node is fully grown and used for prediction within a task.

Each node's thresholds lie between its own minimum and maximum raw values, so they get finer with depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    isnan,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from signalmill.functions.hashing import splitmix64
from signalmill.models.binned_table import BinnedTable, Block, deserialize_blocks
from signalmill.models.splits import (
    Splits,
    find_best_splits,
    merge_histograms,
    build_histograms,
)
from signalmill.operators.partitioning import default_parallelism

NODE_BINS = 1024
# Task size is the number of rows per core, clamped to these limits and capped at a quarter of all rows.
MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 500_000
MAX_TASK_FRACTION = 0.25
# Small nodes have a candidate split per row and column, so a task splits them in batches of about this many rows.
MAX_STEP_ROWS = 16_000


class Nodes(NamedTuple):
    """Nodes sorted by *path*, with the range of each numeric column (one array row each) over their training rows.

    The root's path is 1, and the children of ``p`` are ``2 p`` and ``2 p + 1``.
    """

    paths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(cls, paths: np.ndarray, node: np.ndarray, values: np.ndarray) -> "Nodes":
        lows, highs = (
            np.full((len(values), len(paths)), fill_value)
            for fill_value in (np.inf, -np.inf)
        )
        for low, high, column_values in zip(lows, highs, values):
            np.minimum.at(low, node, column_values)
            np.maximum.at(high, node, column_values)
        return cls(paths, lows, highs)


Level = tuple[Nodes, Splits]


@dataclass(frozen=True)
class DeepTreeParams:
    """A node evaluates ``NODE_BINS`` evenly spaced thresholds per feature, or one random threshold if ``seed`` is set.

    ``max_depth`` must be at most 60.
    """

    max_depth: int = 30
    seed: int | None = None

    def may_split(self, paths: np.ndarray) -> np.ndarray:
        return paths < 2**self.max_depth

    def _bins(
        self, nodes: Nodes, column: int, values: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Bin values of a numeric column using the thresholds of each value's node."""
        lows = nodes.lows[column] / 2
        highs = nodes.highs[column] / 2
        half_spans = np.maximum(highs - lows, np.finfo(float).tiny)[node]
        normalized = np.clip(values / 2 - lows[node], 0, half_spans) / half_spans
        if self.seed is None:
            return np.minimum(normalized * NODE_BINS, NODE_BINS - 1)
        draws = splitmix64(
            _column_seed(self.seed, column) ^ nodes.paths.astype(np.uint64)
        ) >> np.uint64(11)
        return normalized > (draws / 2**53)[node]

    def code(
        self,
        nodes: Nodes,
        block: Block,
        column: int,
        rows: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        """Return one column's feature codes for the given row indexes."""
        if column >= len(block.values):
            return block.codes[column][rows]
        return self._bins(nodes, column, block.values[column][rows], node).astype(
            np.uint32
        )

    def codes(
        self, nodes: Nodes, block: Block, rows: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [
                self.code(nodes, block, column, rows, node)
                for column in range(len(block.codes))
            ]
        )


def _column_seed(seed: int, column: int) -> np.uint64:
    return np.random.default_rng(seed).integers(
        2**64, size=column + 1, dtype=np.uint64
    )[column]


def _match_paths(
    row_paths: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the rows whose path is in the sorted ``paths``, and each match's index in ``paths``."""
    node = np.searchsorted(paths, row_paths).clip(max=len(paths) - 1)
    rows = np.flatnonzero(paths[node] == row_paths)
    return rows, node[rows]


def _traverse_levels(
    spec: DeepTreeParams, levels: list[Level], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's path after ``levels``, and its node's mean label if that node is a leaf (otherwise NaN)."""
    row_paths = np.ones(len(block.label), dtype=np.int64)
    leaf_means = np.full(len(block.label), np.nan)
    for nodes, splits in levels:
        rows, node = _match_paths(row_paths, nodes.paths)
        code = np.zeros(len(rows), np.uint32)
        split_columns = splits.column[node]
        for column in np.unique(splits.column):
            matches = np.flatnonzero(split_columns == column)
            code[matches] = spec.code(
                nodes, block, column, rows[matches], node[matches]
            )
        goes_right = splits.goes_right(code, node)
        row_paths[rows] = np.where(
            splits.helps[node], 2 * row_paths[rows] + goes_right, row_paths[rows]
        )
        leaf_means[rows] = np.where(splits.helps, np.nan, splits.child_means()[:, 0])[
            node
        ]
    return row_paths, leaf_means


def _compute_node_ranges(
    table: BinnedTable, spec: DeepTreeParams, levels: list[Level], paths: np.ndarray
) -> Nodes:
    """Compute the minimum and maximum of each numeric column per open node in one pass."""

    def compute_block_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in deserialize_blocks(batches):
            rows, node = _match_paths(_traverse_levels(spec, levels, block)[0], paths)
            _, lows, highs = Nodes.around(paths, node, block.values[:, rows])
            yield pa.record_batch(
                {
                    "cell": np.arange(lows.size),
                    "low": lows.ravel(),
                    "high": highs.ravel(),
                }
            )

    ranges = table.blocks.mapInArrow(
        compute_block_ranges, "cell bigint, low double, high double"
    ).filter("low <= high")
    ranges = (
        ranges.groupBy("cell")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .toArrow()
        .sort_by("cell")
    )
    return Nodes(
        paths,
        *(
            ranges[bound].to_numpy().reshape(-1, len(paths))
            for bound in ("low", "high")
        ),
    )


def _assign_to_open_nodes(
    spec: DeepTreeParams, levels: list[Level], nodes: Nodes, block: Block
) -> tuple:
    rows, node = _match_paths(_traverse_levels(spec, levels, block)[0], nodes.paths)
    return spec.codes(nodes, block, rows, node), node, block.label[rows]


def _grow_top_levels(
    table: BinnedTable, spec: DeepTreeParams, task_rows: int
) -> list[Level]:
    """Split until every node has at most ``task_rows`` training rows or is a leaf."""
    levels, paths = [], np.ones(1, dtype=np.int64)
    while len(paths):
        nodes = _compute_node_ranges(table, spec, levels, paths)
        splits = table.find_splits(
            partial(_assign_to_open_nodes, spec, levels, nodes), len(paths), NODE_BINS
        )
        if not spec.may_split(paths).all():
            splits = splits.undone()
        levels.append((nodes, splits))
        paths = (2 * paths[:, None] + [0, 1])[
            splits.helps[:, None] & (splits.child_counts > task_rows)
        ]
    return levels


def _grow_subtree(spec: DeepTreeParams, root: int, block: Block) -> np.ndarray:
    """Grow the subtree at ``root`` from the rows whose label is not NaN, and return every row's leaf mean."""
    leaf_means = np.full(len(block.label), np.nanmean(block.label))

    def split_nodes(
        rows: np.ndarray, row_paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        paths, node = np.unique(row_paths, return_inverse=True)
        has_label = ~np.isnan(block.label[rows])
        train_rows = rows[has_label]
        train_node = node[has_label]
        codes = spec.codes(
            Nodes.around(paths, train_node, block.values[:, train_rows]),
            block,
            rows,
            node,
        )
        histograms = build_histograms(
            codes.compress(has_label, axis=1), train_node, block.label[train_rows]
        )
        splits = find_best_splits(
            merge_histograms(histograms), len(paths), len(block.values)
        )
        goes_right = splits.goes_right(
            codes[splits.column[node], np.arange(len(node))], node
        ).astype(np.int64)
        leaf_means[rows] = splits.child_means()[node, goes_right]
        still_open = splits.helps[node] & (splits.child_counts[node, goes_right] > 1)
        return rows[still_open], (2 * row_paths + goes_right)[still_open]

    rows, row_paths = np.arange(len(leaf_means)), np.full(len(leaf_means), root)
    while len(rows) and spec.may_split(row_paths[0]):
        order = np.argsort(row_paths, kind="stable")
        rows, row_paths = rows[order], row_paths[order]
        offsets = np.unique(np.searchsorted(row_paths, row_paths[::MAX_STEP_ROWS]))[1:]
        rows, row_paths = map(
            np.concatenate,
            zip(
                *map(split_nodes, np.split(rows, offsets), np.split(row_paths, offsets))
            ),
        )
    return leaf_means


def _salt_nodes(assigned_df: DataFrame, key: str, label: str) -> DataFrame:
    """Add the salt column ``_share``, which spreads a node's rows across as many tasks as needed.

    Training rows of a node that is still to be grown are replicated to every salt value and numbered by ``_copy``.
    A large leaf, such as one of many duplicate rows, already has its mean and needs no replication.
    """
    is_single_copy = isnull(label) | ~isnan("_mean")
    # Small enough to broadcast: one row per node below the top levels, and there are far fewer of those than tasks.
    salt_counts = assigned_df.groupBy("_path").agg(
        ceil((count_if(is_single_copy) + 1) / MAX_TASK_ROWS).alias("_shares")
    )
    hashed_salt = array(pmod(xxhash64(key), "_shares"))
    all_salts = sequence(lit(0), col("_shares") - 1)
    exploded_salts = posexplode(
        when(is_single_copy, hashed_salt).otherwise(all_salts)
    ).alias("_copy", "_share")
    return assigned_df.join(broadcast(salt_counts), "_path").select("*", exploded_salts)


def predict_by_deep_tree(
    table: BinnedTable,
    df: DataFrame,
    spec: DeepTreeParams,
    task_rows: int | None = None,
) -> DataFrame:
    """Grow a tree on ``table`` and replace the features and label of ``df`` with ``predicted``, each row's leaf mean.

    ``df`` is the data that ``table`` was built from, including unlabelled rows. The result does not depend on
    ``task_rows``, the maximum number of training rows per task.
    """
    binning = table.binning
    design = table.binning.design
    rows_per_core = max(table.n_rows // default_parallelism(df), MIN_TASK_ROWS)
    task_rows = task_rows or min(
        rows_per_core, MAX_TASK_ROWS, math.ceil(table.n_rows * MAX_TASK_FRACTION)
    )
    levels = _grow_top_levels(table, spec, task_rows)
    passthrough_df = df.drop(design.label, *design.features)
    passthrough_columns = passthrough_df.columns

    def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_paths, leaf_means = _traverse_levels(spec, levels, binning.block(batch))
            yield batch.append_column("_path", pa.array(row_paths)).append_column(
                "_mean", pa.array(leaf_means)
            )

    def predict_group(group: pa.Table) -> pa.Table:
        leaf_means = group["_mean"].to_numpy()
        if np.isnan(leaf_means[0]):
            leaf_means = _grow_subtree(
                spec, group["_path"][0].as_py(), binning.block(group)
            )
        predictions = group.select(passthrough_columns).append_column(
            "predicted", pa.array(leaf_means * binning.label_unit)
        )
        return predictions.filter(group["_copy"].to_numpy() == 0)

    n_partitions = max(default_parallelism(df), 2 * math.ceil(table.n_rows / task_rows))
    assigned_df = df.mapInArrow(
        assign_nodes, df.selectExpr("*", "0L AS _path", "0D AS _mean").schema
    )
    salted_df = _salt_nodes(assigned_df, design.key, design.label).repartition(
        n_partitions, "_path", "_share"
    )
    return salted_df.groupBy("_path", "_share").applyInArrow(
        predict_group, passthrough_df.selectExpr("*", "0D AS predicted").schema
    )
