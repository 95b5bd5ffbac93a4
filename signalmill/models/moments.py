"""Sufficient statistics for fitting a linear model.

The *shared* columns are the label, a constant, the numeric features and the one-hot indicators of the low-cardinality
(narrow) columns, in that order. With the label's weight fixed at -1, the dot product of a row and the shared weights
is its negative residual. Indicator sums are stored sparsely, so their size grows at most linearly with the number of
observed category combinations.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, expr, lit

from signalmill.models.design import FeatureSpec
from signalmill.operators.encoding import encode_categories
from signalmill.session import side_by_side
from signalmill.sources.tables import create_local_table
from signalmill.workspace import materialize

LABEL, CONSTANT = 0, 1


def add_up(
    rows: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors that ``summarize`` returns for each Arrow batch, first within and then across partitions."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarize, batches), np.zeros(length))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "amount": total[total != 0]}
        )

    sums = rows.mapInArrow(partial_sum, "cell bigint, amount double")
    sums = sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["cell"], sums["amount"], length).astype(float)


class LevelSums(NamedTuple):
    """Shared-column sums (a sparse COO matrix) and row counts for a batch of high-cardinality (wide) levels."""

    rows: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sums: pa.ListArray) -> Self:
        columns, values = (field.to_numpy() for field in sums.flatten().flatten())
        return cls(
            sums.value_parent_indices().to_numpy(),
            columns,
            values,
            values[columns == CONSTANT],
        )

    def weights(self, shared_weights: np.ndarray, l1: float, l2: float) -> np.ndarray:
        """Return each level's optimal weight given the shared weights: its residual sum with L1/L2 shrinkage."""
        residual_sums = -np.bincount(
            self.rows, self.amounts * shared_weights[self.columns], len(self.counts)
        )
        return soft_threshold(residual_sums, l1) / (self.counts + l2)

    def explained(self, shared_weights: np.ndarray, l1: float, l2: float) -> np.ndarray:
        """Return the dot product of each shared column with the level weights' contribution to the predictions."""
        return np.bincount(
            self.columns,
            self.amounts * self.weights(shared_weights, l1, l2)[self.rows],
            len(shared_weights),
        )


def soft_threshold(values: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - l1, 0)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics, with the label and numeric features centered on their ``means``.

    ``dense`` is the Gram matrix of the columns that precede the one-hot ``flags``. Each combination of narrow values
    has a row in ``group_sums`` (its sums over those columns) and in ``group_columns`` (its indicator indices). The
    ``levels`` table holds the ``count`` and sparse ``sums`` for each ``level`` of the wide column.
    """

    design: FeatureSpec
    n_rows: int
    means: dict[str, float]
    flags: list[tuple[str, str]]
    dense: np.ndarray
    group_sums: np.ndarray
    group_columns: np.ndarray
    levels: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, spec: FeatureSpec) -> Self | None:
        """Compute the statistics over the training rows, or return None if there are none."""
        train_df = spec.training_rows(rows)
        centered_columns = [spec.label, *spec.numeric]
        train_df = train_df.withColumns(
            {name: col(name).cast("string") for name in spec.categorical}
        )
        n_rows, *averages = train_df.agg(
            count("*"), *map(avg, centered_columns)
        ).first()
        if not n_rows:
            return None
        means = dict(zip(centered_columns, averages))
        label, *numeric = (col(name) - mean for name, mean in means.items())
        dense = [label, lit(1.0), *numeric]
        sum_names = [f"_sum_{index}" for index in range(len(dense))]

        def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
            matrix = np.array([column.to_numpy() for column in batch.columns])
            return (matrix @ matrix.T).ravel()

        with side_by_side(rows.sparkSession) as submit:
            gram = submit(
                add_up,
                train_df.select(*dense).toDF(*sum_names),
                compute_gram,
                len(dense) ** 2,
            )
            sums_df = (
                train_df.groupBy(*spec.categorical)
                .agg(*map(F.sum, dense))
                .toDF(*spec.categorical, *sum_names)
            )
            sums_df = materialize(sums_df)
            groups = (
                sums_df.groupBy(*spec.narrow)
                .agg(*(F.sum(name).alias(name) for name in sum_names))
                .toArrow()
            )
        group_sums = np.column_stack([groups[name].to_numpy() for name in sum_names])
        flags, flag_indices = _index_flags(
            groups.select(spec.narrow), group_sums[:, CONSTANT]
        )

        indexed_flags = [
            (*flag, len(dense) + index) for index, flag in enumerate(flags)
        ]
        vocabulary_df = create_local_table(
            rows.sparkSession,
            indexed_flags,
            "source_column string, level string, feature_index int",
        )
        entries = [
            f"array({', '.join(f'struct({index}, sum({name}))' for index, name in enumerate(sum_names))})"
        ]
        entries += [
            f"sort_array(collect_list(struct({name}, {sum_names[CONSTANT]})))"
            for name in spec.narrow
        ]
        sums = concat(
            *(
                expr(entry).cast("array<struct<place int, amount double>>")
                for entry in entries
            )
        )
        levels_df = encode_categories(sums_df, spec.narrow, vocabulary_df).groupBy(
            col(spec.wide).alias("level")
        )
        levels_df = materialize(
            levels_df.agg(F.sum(sum_names[CONSTANT]).alias("count"), sums.alias("sums"))
        )
        gram = gram.result().reshape(len(dense), -1)
        return cls(
            spec,
            n_rows,
            means,
            flags,
            gram,
            group_sums,
            len(dense) + flag_indices,
            levels_df,
        )

    @property
    def width(self) -> int:
        return len(self.dense) + len(self.flags)

    def _by_flag(self, group_values: np.ndarray) -> np.ndarray:
        repeated = np.repeat(group_values, self.group_columns.shape[1])
        return np.bincount(self.group_columns.ravel(), repeated, self.width)[
            len(self.dense) :
        ]

    def squares(self) -> np.ndarray:
        """Return each shared column's sum of squares (the diagonal of the Gram matrix)."""
        return np.concatenate(
            [self.dense.diagonal(), self._by_flag(self.group_sums[:, CONSTANT])]
        )

    def products(self, shared_weights: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix of the shared columns by ``shared_weights``."""
        slopes = shared_weights[: len(self.dense)]
        effects = shared_weights[self.group_columns].sum(axis=1)
        flag_products = self._by_flag(
            self.group_sums @ slopes + self.group_sums[:, CONSTANT] * effects
        )
        return np.concatenate(
            [self.dense @ slopes + effects @ self.group_sums, flag_products]
        )

    def explained(
        self,
        shared_weights: np.ndarray,
        l1: float,
        l2: float,
        below_count: float = math.inf,
    ) -> np.ndarray:
        """Sum ``LevelSums.explained`` in one pass over the wide levels with fewer than ``below_count`` rows."""
        levels_df = self.levels.filter(col("count") < below_count).select("sums")
        return add_up(
            levels_df,
            lambda batch: LevelSums.of(batch["sums"]).explained(shared_weights, l1, l2),
            self.width,
        )


def _index_flags(
    groups: pa.Table, counts: np.ndarray
) -> tuple[list[tuple[str, str]], np.ndarray]:
    """Return the ``(column, value)`` indicators by descending frequency, and each group's indices into that list."""
    flags, flag_indices = [], np.zeros((len(counts), groups.num_columns), int)
    for index, name in enumerate(groups.column_names):
        values, inverse = np.unique(groups[name].to_numpy(), return_inverse=True)
        flag_indices[:, index] = len(flags) + inverse
        flags += [(name, value) for value in values]
    order = np.argsort(
        -np.bincount(flag_indices.ravel(), np.repeat(counts, groups.num_columns)),
        kind="stable",
    )
    return [flags[i] for i in order], np.argsort(order)[flag_indices]
