"""Tests that a task's peak working memory stays small relative to its input."""

import tracemalloc

import numpy as np
import pyarrow as pa

from signalmill.models.binned_table import Binning
from signalmill.models.deep_tree import DeepTreeParams, _grow_subtree
from signalmill.models.design import FeatureSpec
from signalmill.operators.proximity import SearchConfig, _nearest_in_cell


def measure_peak_megabytes(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_growing_large_subtree_uses_bounded_memory(monkeypatch):
    values = np.random.default_rng(0).random((10, 80_000))
    numeric = {f"x{index}": column for index, column in enumerate(values)}
    table = pa.table(
        {**numeric, "kind": np.arange(80_000) % 7, "y": 1000 * values.sum(axis=0)}
    )
    block = Binning(
        FeatureSpec("id", "y", tuple(numeric), ("kind",)), [np.ones(1)] * 10, 1.0
    ).block(table)
    means, peak_mb = measure_peak_megabytes(
        lambda: _grow_subtree(DeepTreeParams(max_depth=11), 1, block)
    )
    assert peak_mb < 60
    monkeypatch.setattr("signalmill.models.deep_tree.MAX_STEP_ROWS", len(table))
    np.testing.assert_array_equal(
        means, _grow_subtree(DeepTreeParams(max_depth=11), 1, block)
    )


def test_knn_search_over_many_small_scopes_uses_bounded_memory():
    points = np.random.default_rng(1).random((30_000, 10))
    ids = np.arange(30_000)
    fields = [
        pa.array((ids // 40).astype(str)),
        pa.array(points.tolist()),
        pa.array(ids),
    ]
    locations = pa.StructArray.from_arrays(fields, ["scope", "point", "tie"])
    bounds = np.full(len(points), np.inf)
    batches, peak_mb = measure_peak_megabytes(
        lambda: list(
            _nearest_in_cell(locations, locations, bounds, SearchConfig(10, k=5))
        )
    )
    assert peak_mb < 60 and sum(len(rows) for rows, _, _ in batches) == 5 * len(points)
    kth_distances = [
        np.sort(np.linalg.norm(scope[:, None] - scope, axis=2))[:, 4]
        for scope in points.reshape(-1, 40, 10)
    ]
    np.testing.assert_allclose(bounds, np.concatenate(kth_distances))
