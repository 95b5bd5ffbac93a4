"""Size-aware partitioning helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalmill.sources.files import estimated_bytes
from signalmill.workspace import materialize

SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20
MAX_SMALL_INPUT_BYTES = 256 * 2**20
TASKS_PER_CORE = 4
MAX_TASKS = 200_000
SORTED_ROWS_PER_TASK = 400_000


def default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_width(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        default_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed to sort ``df`` with bounded memory per task.

    Uses the row count because Spark sizes tasks by compressed bytes, a poor predictor of a sort's memory usage.
    """
    return min(
        max(default_parallelism(df), math.ceil(df.count() / SORTED_ROWS_PER_TASK)),
        MAX_TASKS,
    )


def repartition_if_small(
    df: DataFrame,
    *keys: str,
    sized_like: DataFrame | None = None,
    bytes_per_task: int = SMALL_INPUT_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy work.

    Targets at most ``bytes_per_task`` of file data per partition; a small file would otherwise be read by only one
    or two tasks. Large inputs already have enough splits and are not shuffled. Streams are only repartitioned
    if ``sized_like`` is a small table.
    """
    max_bytes = min(
        default_parallelism(df) * SMALL_INPUT_BYTES_PER_CORE, MAX_SMALL_INPUT_BYTES
    )
    reference_df = sized_like or df
    if (
        reference_df.isStreaming
        or (size_bytes := estimated_bytes(reference_df)) > max_bytes
    ):
        return df
    return df.repartition(
        max(default_parallelism(df), math.ceil(size_bytes / bytes_per_task)), *keys
    )


def repartition_evenly(
    df: DataFrame, keys: Sequence[str], max_rows_per_task: int
) -> DataFrame:
    """Range-partition into small, even partitions, for rows that each take seconds to process.

    ``keys`` must uniquely identify a row.
    """
    materialized_df = materialize(df)
    n_tasks = max(
        TASKS_PER_CORE * default_parallelism(df),
        math.ceil(materialized_df.count() / max_rows_per_task),
    )
    return materialized_df.repartitionByRange(min(n_tasks, MAX_TASKS), *keys)
