"""Gradient-boosted regression trees with squared loss (Friedman, 2001).

Each tree is fitted to the residuals of all previous trees, in one pass over the training rows per level.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, get, lit, struct

from signalmill.models.binned_table import BinnedTable, Binning, Block
from signalmill.models.splits import SplitObjective, Splits
from signalmill.sources.tables import create_local_table

# Residuals are checkpointed after this many trees, which limits how many trees a pass has to re-evaluate.
TREES_PER_CHECKPOINT = 5
# Up to this many splits per level, evaluating each on all rows is faster than a per-row split lookup.
MAX_SCANNED_SPLITS = 64

NODE_SCHEMA = """tree_no int, node_no int, feature_index bigint, threshold double, n_rows bigint, gain double,
    leaf_value double"""

# A tree is stored as one ``Splits`` per level. Node ``i`` of a level has the children ``2 i`` and ``2 i + 1``.
Tree = list[Splits]


@dataclass(frozen=True)
class BoostingParams:
    """``leaf_penalty`` is an L2 penalty on leaf values (Chen and Guestrin, 2016). A split must exceed ``min_gain``."""

    n_trees: int
    depth: int
    learning_rate: float
    leaf_penalty: float = 0.0
    min_gain: float = 0.0

    def steps(self, level: Splits) -> np.ndarray:
        """Return the leaf value of each child of ``level``, scaled by the learning rate, in whole label units."""
        return np.rint(
            self.learning_rate * level.child_means(self.leaf_penalty)
        ).ravel()


def _traverse_tree(tree: Tree, codes: list[np.ndarray]) -> np.ndarray:
    """Return the index of the node each row reaches after the tree's last level."""
    node = np.zeros(len(codes[0]), np.min_scalar_type(2 ** len(tree)))
    for level in tree:
        if (
            len(split_nodes := np.flatnonzero(level.helps).tolist())
            > MAX_SCANNED_SPLITS
        ):
            goes_right = level.goes_right(
                np.array(codes)[level.column[node], np.arange(len(node))], node
            )
        else:
            goes_right = np.zeros(len(node), bool)
            for node_idx in split_nodes:
                code = codes[level.column[node_idx]]
                low = int(level.low[node_idx])
                high = int(level.high[node_idx])
                goes_right |= (node == node_idx) & (
                    code != low if low == high else code > high
                )
        node += node + goes_right.view(np.uint8)
    return node


def _sum_tree_predictions(
    trees: list[Tree], spec: BoostingParams, codes: list[np.ndarray]
) -> np.ndarray:
    return sum(spec.steps(tree[-1]).take(_traverse_tree(tree, codes)) for tree in trees)


def _residual(
    trees: list[Tree], spec: BoostingParams, offset: float, block: Block
) -> np.ndarray:
    return block.label - offset - _sum_tree_predictions(trees, spec, block.codes)


def _place(
    finished: list[Tree], growing: Tree, spec: BoostingParams, block: Block
) -> tuple:
    return (
        block.codes,
        _traverse_tree(growing, block.codes),
        _residual(finished, spec, 0, block),
    )


@dataclass(frozen=True)
class BoostedTrees:
    binning: Binning
    spec: BoostingParams
    start: float
    trees: list[Tree]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to ``df``, which must be encoded like the training rows."""

        def score(features: pa.StructArray) -> pa.Array:
            codes = self.binning.codes(pa.RecordBatch.from_struct_array(features))
            return pa.array(
                (self.start + _sum_tree_predictions(self.trees, self.spec, codes))
                * self.binning.label_unit
            )

        score_udf = arrow_udf(lambda features: score(features), "double")
        return df.withColumn(
            "predicted", score_udf(struct(*self.binning.design.features))
        )

    def _nodes(
        self, tree: Tree, depth: int = 0, node_idx: int = 0, node_no: int = 1
    ) -> list[tuple]:
        unit = self.binning.label_unit
        edges = self.binning.edges
        if depth == len(tree) or not tree[depth].helps[node_idx]:
            # Rows of an unsplit node go left at every remaining level.
            leaf_idx = node_idx << len(tree) - depth
            n_rows = tree[-1].child_counts.ravel()[leaf_idx]
            leaf_value = self.spec.steps(tree[-1])[leaf_idx]
            return [(node_no, None, None, n_rows, None, leaf_value * unit)]
        split = tree[depth].take(node_idx)
        is_flag = int(split.column >= len(edges))
        condition = (
            (split.low, 0.5)
            if is_flag
            else (split.column, np.nextafter(edges[split.column][split.high], np.inf))
        )
        return [
            (
                node_no,
                *condition,
                split.left_count + split.right_count,
                split.gain(self.spec.leaf_penalty) * unit**2,
                None,
            ),
            *self._nodes(tree, depth + 1, 2 * node_idx + is_flag, 2 * node_no),
            *self._nodes(tree, depth + 1, 2 * node_idx + 1 - is_flag, 2 * node_no + 1),
        ]

    def as_table(self, vocabulary: DataFrame) -> DataFrame:
        """Return one row per node, with its feature's ``source_column`` and, for a ``vocabulary`` flag, ``level``.

        Node ``k`` sends rows whose feature is below ``threshold`` to ``2 k`` and the others to ``2 k + 1``. A
        prediction is the sum of one ``leaf_value`` per tree; tree 0 is a single leaf holding the mean label.
        """
        node_rows = [
            (tree_no, *node)
            for tree_no, tree in enumerate(self.trees, 1)
            for node in self._nodes(tree)
        ]
        base_row = (
            0,
            1,
            None,
            None,
            self.trees[0][0].child_counts.sum(),
            None,
            self.start * self.binning.label_unit,
        )
        nodes_df = create_local_table(
            vocabulary.sparkSession, [base_row, *node_rows], NODE_SCHEMA
        )
        joined_df = nodes_df.join(
            vocabulary.select("feature_index", "source_column", "level"),
            "feature_index",
            "left",
        )
        numeric_name = get(
            lit(list(self.binning.design.numeric)), col("feature_index").try_cast("int")
        )
        return joined_df.withColumn(
            "source_column", coalesce("source_column", numeric_name)
        ).drop("feature_index")


def fit_boosting(table: BinnedTable, spec: BoostingParams) -> BoostedTrees:
    """Fit boosted trees with the mean label as the base score and no row subsampling."""
    root = table.find_splits(partial(_place, [], [], spec), n_nodes=1)
    base_score = round(int(root.left_total[0] + root.right_total[0]) / table.n_rows)
    objective = SplitObjective(
        spec.leaf_penalty, spec.min_gain / table.binning.label_unit**2
    )
    trees: list[Tree] = []
    for batch_start in range(0, spec.n_trees, TREES_PER_CHECKPOINT):
        table = table.relabelled(
            partial(
                _residual,
                trees[-TREES_PER_CHECKPOINT:],
                spec,
                0 if batch_start else base_score,
            )
        )
        # Passes read from the cache; if an executor is lost, its partitions are rebuilt from the materialized blocks.
        table.blocks.persist()
        try:
            while len(trees) < min(batch_start + TREES_PER_CHECKPOINT, spec.n_trees):
                tree: Tree = []
                assign_nodes = partial(_place, trees[batch_start:], tree, spec)
                for depth in range(spec.depth):
                    tree.append(
                        table.find_splits(assign_nodes, 2**depth, objective=objective)
                    )
                trees.append(tree)
        finally:
            table.blocks.unpersist()
    return BoostedTrees(table.binning, spec, base_score, trees)


def predict_from_nodes(nodes_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column to rows with raw features, using the saved output of ``BoostedTrees.as_table``.

    Each tree compiles to one nested SQL conditional, so scoring runs in the JVM and needs no vocabulary.
    """
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes_df.collect()}

    def to_sql(tree_no: int, node_no: int) -> str:
        node = nodes_by_key[tree_no, node_no]
        if node.leaf_value is not None:
            return f"{node.leaf_value}D"
        condition = (
            f"< {node.threshold}D"
            if node.level is None
            else f"!= string(X'{node.level.encode().hex()}')"
        )
        return f"if(`{node.source_column}` {condition}, {to_sql(tree_no, 2 * node_no)}, {to_sql(tree_no, 2 * node_no + 1)})"

    trees = ", ".join(to_sql(*key) for key in sorted(nodes_by_key) if key[1] == 1)
    return df.withColumn(
        "predicted",
        expr(f"aggregate(array({trees}), 0D, (total, step) -> total + step)"),
    )
