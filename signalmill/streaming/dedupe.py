"""Stream deduplication by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key across all batches. Duplicates can arrive at any time, so no watermark expires the state.

    Spark shuffles every row of a key to the task that holds its state, without the map-side aggregation of a batch
    ``distinct``. Each Arrow batch is therefore deduplicated first, which keeps bursts of duplicates out of the shuffle.
    """
    keys = list(keys)

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates(keys)
