"""Binned training data for tree models, and the Spark pass that finds the next level of splits.

Spark's built-in trees store a bin for every feature of every row, which grows quadratically with the table when
artists or customers are one-hot encoded. Here a categorical column is stored as one index per row, and every
one-hot flag is a split candidate.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    posexplode,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from signalmill.models.design import FeatureSpec
from signalmill.models.splits import (
    CODE_MASK,
    COLUMN_MASK,
    COLUMN_SHIFT,
    NODE_SHIFT,
    SQUARED_ERROR,
    SplitObjective,
    Splits,
    find_best_splits,
    prune_dominated_flags,
    merge_histograms,
    build_histograms,
    make_leaf_splits,
)
from signalmill.operators.partitioning import default_parallelism
from signalmill.session import side_by_side
from signalmill.workspace import materialize

BINS = 64
# Values are quantized to this many significant bits and counted before binning.
GRID_BITS = 12
# Bit budgets for label sums (with headroom for residuals that exceed the labels) and for a task's row count.
DOUBLE_SUM_BITS = 51
INTEGER_SUM_BITS = 61
TASK_ROW_BITS = 21
MIN_BLOCK_ROWS = 8_000
MAX_BLOCK_ROWS = 500_000
# Histograms that cannot exceed this many cells in total are merged on the driver to avoid a shuffle.
MAX_GATHERED_CELLS = 2_000_000


class Block(NamedTuple):
    """Labelled rows in columnar form: ``bins`` and raw ``values`` per numeric feature, ``flags`` per categorical."""

    bins: np.ndarray
    flags: np.ndarray
    label: np.ndarray
    values: np.ndarray

    @property
    def codes(self) -> list[np.ndarray]:
        return [*self.bins, *self.flags]


BLOCK_SCHEMA = "bins binary, flags binary, label binary, values binary"
BIN, FLAG = np.min_scalar_type(BINS), np.uint32

# Maps a block to the feature codes, node indexes and labels of its rows that belong to an open node.
NodeAssigner = Callable[[Block], tuple[Sequence[np.ndarray], np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Binning:
    """Encodes a table as feature codes and quantized labels. ``edges`` holds each numeric column's upper bin edges."""

    design: FeatureSpec
    edges: list[np.ndarray]
    label_unit: float

    def codes(self, table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        bins = (
            np.searchsorted(edges, table[name].to_numpy())
            for name, edges in zip(self.design.numeric, self.edges)
        )
        flags = [
            table[name].to_numpy().astype(FLAG) for name in self.design.categorical
        ]
        return [column_bins.astype(BIN) for column_bins in bins] + flags

    def block(self, table: pa.Table | pa.RecordBatch) -> Block:
        """Encode ``table`` as a block. Null labels become NaN."""
        label = np.rint(
            table[self.design.label].to_numpy(zero_copy_only=False) / self.label_unit
        )
        values = np.array(
            [table[name].to_numpy() for name in self.design.numeric], float
        )
        codes = self.codes(table)
        shape = (len(self.edges), len(label))
        bins = np.array(codes[: len(self.edges)], BIN)
        flags = np.array(codes[len(self.edges) :])
        return Block(bins.reshape(shape), flags, label, values.reshape(shape))


def _bin_edges(train: DataFrame, columns: tuple[str, ...]) -> list[np.ndarray]:
    """Compute equal-frequency bin edges from exact counts of quantized values.

    Quantizing bounds the number of values to rank. A low-cardinality column gets one bin per value.
    """
    step = f"pow(2, floor(log2(abs(value))) - {GRID_BITS})"
    values = train.select(posexplode(array(*columns)).alias("column", "value"))
    counts = values.groupBy(
        "column", expr(f"coalesce(ceil(try_divide(value, {step})) * {step}, 0) AS edge")
    ).count()
    by_column = Window.partitionBy("column")
    n_below = F.sum("count").over(by_column.orderBy("edge")) - col("count")
    quantile = floor(n_below * BINS / F.sum("count").over(by_column))
    binned = counts.withColumn(
        "bin", when(count("*").over(by_column) > BINS, quantile).otherwise(n_below)
    )
    edges = binned.groupBy("column", "bin").agg(F.max("edge").alias("edge")).toArrow()
    return [
        np.sort(edges["edge"].to_numpy()[edges["column"].to_numpy() == index])
        for index in range(len(columns))
    ]


def _label_bits(n_rows: int) -> int:
    """Return the label precision in bits that keeps per-task sums exact as doubles and table-wide sums as integers."""
    row_bits = n_rows.bit_length()
    return min(
        DOUBLE_SUM_BITS - min(row_bits, TASK_ROW_BITS), INTEGER_SUM_BITS - row_bits
    )


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [field.tobytes()] for name, field in block._asdict().items()}
    )


def deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for fields in zip(*batch.columns):
            buffers = (field.as_buffer() for field in fields)
            bins, flags, label, values = map(
                np.frombuffer, buffers, (BIN, FLAG, float, float)
            )
            shape = (-1, len(label))
            yield Block(
                bins.reshape(shape), flags.reshape(shape), label, values.reshape(shape)
            )


@dataclass(frozen=True)
class BinnedTable:
    """Training rows materialized as ``blocks`` of feature codes, one block per partition.

    Blocks are range-partitioned by the wide (high-cardinality) column and the key. A frequent value therefore spans
    many blocks, while a value strictly between a block's first and last occurs only there and can be pruned locally.
    """

    binning: Binning
    blocks: DataFrame
    n_rows: int
    n_blocks: int
    n_narrow_flags: int

    @classmethod
    def build(cls, df: DataFrame, design: FeatureSpec) -> Self | None:
        """Bin the training rows, or return None if there are none. Categorical columns must hold flag indexes."""
        train = design.training_rows(df)
        with side_by_side(df.sparkSession) as submit:
            edges_future = submit(_bin_edges, train, design.numeric)
            narrow_widths = (F.max(name) - F.min(name) + 1 for name in design.narrow)
            n_rows, max_abs_label, *widths = train.agg(
                count("*"), F.max(F.abs(design.label)), *narrow_widths
            ).first()
        if not n_rows:
            return None
        label_unit = 2.0 ** (
            math.ceil(math.log2(max_abs_label or 1)) - _label_bits(n_rows)
        )
        binning = Binning(design, edges_future.result(), label_unit)

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                yield _serialize_block(binning.block(pa.Table.from_batches(batches)))

        n_blocks = max(
            2,
            min(default_parallelism(df), math.ceil(n_rows / MIN_BLOCK_ROWS)),
            math.ceil(n_rows / MAX_BLOCK_ROWS),
        )
        blocks = train.repartitionByRange(n_blocks, design.wide, design.key).mapInArrow(
            serialize_partition, BLOCK_SCHEMA
        )
        return cls(binning, materialize(blocks), n_rows, n_blocks, sum(widths))

    def _max_cells(self, n_nodes: int, n_bins: int) -> int:
        """Return an upper bound on the total number of histogram cells in one pass."""
        # Flags covering ``r`` rows in total have at most sqrt(2 r) distinct counts.
        max_wide_flags = (
            2 * math.ceil(math.sqrt(2 * self.n_rows / (self.n_blocks * n_nodes))) + 2
        )
        return (
            self.n_blocks
            * n_nodes
            * (len(self.binning.edges) * n_bins + self.n_narrow_flags + max_wide_flags)
        )

    def relabelled(self, label_fn: Callable[[Block], np.ndarray]) -> Self:
        """Return a materialized copy with the same codes, labels from ``label_fn`` and no raw values."""

        def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(
                    block._replace(label=label_fn(block), values=block.values[:0])
                )
                for block in deserialize_blocks(batches)
            )

        return replace(
            self,
            blocks=materialize(self.blocks.mapInArrow(relabel, self.blocks.schema)),
        )

    def find_splits(
        self,
        assign_nodes: NodeAssigner,
        n_nodes: int,
        n_bins: int = BINS,
        objective: SplitObjective = SQUARED_ERROR,
    ) -> Splits:
        """Find each node's best split in one pass over all rows, using ``assign_nodes`` to map rows to nodes."""
        n_numeric = len(self.binning.design.numeric)
        if self._max_cells(n_nodes, n_bins) > MAX_GATHERED_CELLS:
            return _find_splits_on_executors(
                self.blocks, assign_nodes, n_nodes, n_numeric, objective
            )

        def serialize_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for histogram in _build_block_histograms(batches, assign_nodes):
                yield pa.record_batch({"tally": [histogram.tobytes()]})

        collected = self.blocks.mapInArrow(
            serialize_histograms, StructType().add("tally", "binary")
        ).collect()
        histogram = merge_histograms(
            [np.frombuffer(row.tally, np.int64).reshape(3, -1) for row in collected]
        )
        return find_best_splits(histogram, n_nodes, n_numeric, objective)


def _build_block_histograms(
    batches: Iterator[pa.RecordBatch], assign_nodes: NodeAssigner
) -> Iterator[np.ndarray]:
    for block in deserialize_blocks(batches):
        codes, node, label = assign_nodes(block)
        if len(node):
            *others, wide = build_histograms(codes, node, label)
            flag = wide[0] & CODE_MASK
            is_boundary = (flag == block.flags[-1].min()) | (
                flag == block.flags[-1].max()
            )
            yield np.hstack(
                [
                    *others,
                    wide[:, is_boundary],
                    prune_dominated_flags(wide.compress(~is_boundary, axis=1)),
                ]
            )


def _find_splits_on_executors(
    blocks: DataFrame,
    assign_nodes: NodeAssigner,
    n_nodes: int,
    n_numeric: int,
    objective: SplitObjective,
) -> Splits:
    """Merge histograms with a shuffle and select each node's split in a task, so only the splits are collected."""
    cell_columns = ["key", "count", "total"]

    def emit_histogram_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(histogram), cell_columns)
            for histogram in _build_block_histograms(batches, assign_nodes)
        )

    def find_node_split(group_key: tuple, cells: pa.Table) -> pa.Table:
        node = group_key[0].as_py()
        histogram = merge_histograms(
            [np.array([cells[name].to_numpy() for name in cell_columns])]
        )
        histogram[0] -= node << NODE_SHIFT
        return pa.table(
            {
                "slot": [node],
                **find_best_splits(histogram, 1, n_numeric, objective)._asdict(),
            }
        )

    cells = blocks.mapInArrow(
        emit_histogram_cells, "key bigint, count bigint, total bigint"
    ).groupBy("key")
    cells = cells.agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    # Prune flags dominated by another with the same count, this time across blocks. Numeric bins are all kept.
    column_key = f"shiftright(key, {COLUMN_SHIFT})"
    pruning_key = expr(
        f"if(({column_key} & {COLUMN_MASK}) < {n_numeric}, key, key | {CODE_MASK})"
    )
    asc_desc_ranks = (
        row_number().over(
            Window.partitionBy("rivals", "count").orderBy(direction("total"), "key")
        )
        for direction in (asc, desc)
    )
    ranked = cells.withColumn("rivals", pruning_key).withColumn(
        "place", least(*asc_desc_ranks)
    )
    by_node = (
        ranked.filter("place = 1")
        .select(*cell_columns)
        .groupBy(shiftright("key", NODE_SHIFT))
    )
    node_splits = by_node.applyInArrow(
        find_node_split,
        ", ".join(f"{name} bigint" for name in ("slot", *Splits._fields)),
    ).toArrow()

    splits = make_leaf_splits(*np.zeros((2, n_nodes), dtype=np.int64))
    for name, field in splits._asdict().items():
        field[node_splits["slot"].to_numpy()] = node_splits[name].to_numpy()
    return splits
