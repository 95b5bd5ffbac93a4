"""Histogram-based split finding for regression trees.

Rows are passed as ``codes``, one array per column: bin indices for the numeric columns, then one-hot indices for
the categorical ones. A *histogram* is an array with three rows: a key packed from node, column and code, and the
row count and label sum for that key. Labels are integers, so histograms merge exactly in any order and the fitted
tree does not depend on how the data was partitioned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

COLUMN_SHIFT = 32
NODE_SHIFT = 40
CODE_MASK = 2**COLUMN_SHIFT - 1
COLUMN_MASK = 2 ** (NODE_SHIFT - COLUMN_SHIFT) - 1


class SplitObjective(NamedTuple):
    """An L2 penalty on leaf values, and the gain that a split must exceed."""

    penalty: float = 0.0
    min_gain: float = 0.0


SQUARED_ERROR = SplitObjective()


class Splits(NamedTuple):
    """Per-node split conditions and child statistics. A row goes left if ``low <= code <= high`` in ``column``."""

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left_count: np.ndarray
    right_count: np.ndarray
    left_total: np.ndarray
    right_total: np.ndarray

    @property
    def helps(self) -> np.ndarray:
        """Whether each node is split. If no split reduces the squared error, all of its rows go left."""
        return self.right_count > 0

    @property
    def child_counts(self) -> np.ndarray:
        return np.column_stack([self.left_count, self.right_count])

    def child_means(self, penalty: float = 0.0) -> np.ndarray:
        """Return each child's regularized mean label, as if it had ``penalty`` extra rows with a label of 0."""
        return np.column_stack([self.left_total, self.right_total]) / np.maximum(
            self.child_counts + penalty, 1
        )

    def gain(self, penalty: float = 0.0) -> np.ndarray:
        """Return the children's summed ``total ** 2 / (count + penalty)`` minus the parent's.

        The formula is rearranged to avoid catastrophic cancellation.
        """
        left = self.left_count + penalty
        right = self.right_count + penalty
        mean_diff = self.left_total / np.maximum(
            left, 1
        ) - self.right_total / np.maximum(right, 1)
        leaf_cost = (
            penalty
            * np.square(self.left_total + self.right_total, dtype=float)
            / (left + right - penalty)
        )
        return (
            self.helps
            * (mean_diff * mean_diff * (left * right) - leaf_cost)
            / (left + right)
        )

    def take(self, nodes: np.ndarray) -> "Splits":
        return Splits(*(field[nodes] for field in self))

    def undone(self) -> "Splits":
        """Return the same nodes collapsed into leaves, with all rows going left."""
        return make_leaf_splits(
            self.left_count + self.right_count, self.left_total + self.right_total
        )

    def goes_right(self, code: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return whether each row goes right, given its ``code`` in the split column of its ``node``."""
        return (code < self.low[node]) | (code > self.high[node])


def make_leaf_splits(count: np.ndarray, total: np.ndarray) -> Splits:
    zero = np.zeros_like(count)
    return Splits(*np.stack([zero, zero, zero + CODE_MASK, count, zero, total, zero]))


def _run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def build_histograms(
    codes: Sequence[np.ndarray], node: np.ndarray, label: np.ndarray
) -> list[np.ndarray]:
    """Build one histogram per column. Labels and counts are packed into complex numbers to sum both in one pass."""
    row_stats = label + 1j
    n_nodes = int(node.max()) + 1
    histograms = []
    for column, code in enumerate(codes):
        min_code = int(code.min())
        n_bins = int(code.max()) - min_code + 1
        bin_idx = (
            node.astype(np.min_scalar_type(n_nodes * n_bins)) * n_bins
            + (code - min_code)
        ).astype(np.int64)
        bins, bin_idx = (
            np.unique(bin_idx, return_inverse=True)
            if n_nodes * n_bins > 4 * len(bin_idx)
            else (None, bin_idx)
        )
        sums = np.zeros(n_nodes * n_bins if bins is None else len(bins), complex)
        np.add.at(sums, bin_idx, row_stats)
        nonempty = np.flatnonzero(sums.imag > 0)
        bin_node, code_offset = np.divmod(nonempty if bins is None else bins, n_bins)
        key = bin_node << NODE_SHIFT | column << COLUMN_SHIFT | code_offset + min_code
        sums = sums[nonempty]
        histograms.append(
            np.stack([key, sums.imag.astype(np.int64), sums.real.astype(np.int64)])
        )
    return histograms


def prune_dominated_flags(histogram: np.ndarray) -> np.ndarray:
    """Drop categories that cannot be a node's best split.

    Among a node's categories with equal counts, only the first with the minimum or maximum label sum can be best.
    """
    key, count, total = histogram
    node = key >> NODE_SHIFT
    keep_mask = np.zeros(len(key), dtype=bool)
    # Each node gets one bucket per count up to its maximum, so there are never more buckets than rows.
    n_buckets = np.zeros(node.max(initial=0) + 1, np.int64)
    np.maximum.at(n_buckets, node, count)
    bucket = np.cumsum(n_buckets)[node] - count
    for signed_total in (total, -total):
        min_total, first_idx = np.full((2, n_buckets.sum()), np.iinfo(np.int64).max)
        np.minimum.at(min_total, bucket, signed_total)
        tied_idx = np.flatnonzero(signed_total == min_total[bucket])
        np.minimum.at(first_idx, bucket[tied_idx], tied_idx)
        keep_mask[first_idx[bucket[tied_idx]]] = True
    return histogram[:, keep_mask]


def merge_histograms(histograms: list[np.ndarray]) -> np.ndarray:
    """Sum histograms by key and return the result in key order."""
    stacked = np.hstack(histograms)
    stacked = stacked[:, np.argsort(stacked[0], kind="stable")]
    starts = _run_starts(stacked[0])
    return np.vstack([stacked[0, starts], np.add.reduceat(stacked[1:], starts, axis=1)])


def _candidate_splits(histogram: np.ndarray, parents: Splits, n_numeric: int) -> Splits:
    """Return one candidate split per bin of a merged histogram. Thresholds lie midway to the next non-empty bin."""
    key, count, total = histogram
    node = key >> NODE_SHIFT
    column = key >> COLUMN_SHIFT & COLUMN_MASK
    code = key & CODE_MASK
    starts = _run_starts(key >> COLUMN_SHIFT)
    first_bin = np.repeat(starts, np.diff(starts, append=len(key)))
    is_numeric = column < n_numeric

    def sum_by_child(
        bin_stat: np.ndarray, node_stat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(bin_stat)
        left = np.where(
            is_numeric, cumulative - (cumulative - bin_stat)[first_bin], bin_stat
        )
        return left, node_stat[node] - left

    low = np.where(is_numeric, 0, code)
    high = np.where(is_numeric, (code + np.roll(code, -1) - 1) // 2, code)
    return Splits(
        column,
        low,
        high,
        *sum_by_child(count, parents.left_count),
        *sum_by_child(total, parents.left_total)
    )


def find_best_splits(
    histogram: np.ndarray,
    n_nodes: int,
    n_numeric: int,
    objective: SplitObjective = SQUARED_ERROR,
) -> Splits:
    """Return each node's highest-gain split from a merged histogram, breaking ties by lowest key."""
    node = histogram[0] >> NODE_SHIFT
    is_first_column = histogram[0] >> COLUMN_SHIFT & COLUMN_MASK == 0
    node_sums = np.zeros((n_nodes, 2), dtype=np.int64)
    np.add.at(node_sums, node[is_first_column], histogram[1:, is_first_column].T)
    splits = make_leaf_splits(*node_sums.T)
    candidates = _candidate_splits(histogram, splits, n_numeric)
    gain = candidates.gain(objective.penalty)
    max_gain = np.zeros(n_nodes)
    np.maximum.at(max_gain, node, gain)
    best_idx = np.flatnonzero((gain > objective.min_gain) & (gain == max_gain[node]))
    best_idx = best_idx[_run_starts(node[best_idx])]
    for field, best_values in zip(splits, candidates.take(best_idx)):
        field[node[best_idx]] = best_values
    return splits
