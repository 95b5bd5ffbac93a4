"""Helpers for running streaming queries, and table sinks that commit each batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from signalmill.sources import files
from signalmill.sources.outputs import OutputStore

COMMIT_MARKER = "_COMMITTED"
MAX_PENDING_CHANGES = 100


def run_stream(writer: DataStreamWriter, outputs: OutputStore, name: str) -> None:
    """Resume from the checkpoint ``name``, process all available input, and stop."""
    checkpointed = writer.option(
        "checkpointLocation", outputs.path(f"checkpoints/{name}")
    )
    checkpointed.trigger(availableNow=True).start().awaitTermination()


def append_stream(
    stream: DataFrame, outputs: OutputStore, name: str, *partition_by: str
) -> DataFrame:
    """Append a stream to the Parquet table ``name`` and return the full table."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", outputs.path(name))
    )
    run_stream(writer, outputs, name)
    return outputs.spark.read.schema(stream.schema).parquet(outputs.path(name))


def process_without_writing(batch: DataFrame) -> None:
    """Execute a replayed batch against the no-op sink. Spark commits streaming state only for executed batches."""
    batch.write.format("noop").mode("append").save()


class BatchTable:
    """A Parquet table written from ``foreachBatch``, with one directory per batch.

    A directory becomes visible once its commit marker exists. Readers therefore never see a partial batch, replays
    are idempotent, and committed files are immutable.

    With ``merge``, writes are upserts. ``merge`` reduces rows to one per key and must be associative and commutative,
    like a maximum or a sum. A batch normally stores only its own changes, which are merged on read. Once the
    changes are as large as the last snapshot, they are compacted into a new one. This avoids rewriting a large
    table for every small batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge

    def has_batch(self, batch_id: int) -> bool:
        markers = (
            f"{self.path}/{batch_id:012d}-{kind}/{COMMIT_MARKER}"
            for kind in ("changes", "snapshot")
        )
        return any(files.is_file(self.spark, marker) for marker in markers)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            process_without_writing(df)
            return
        kind = "changes"
        if self.merge:
            folders = self._current_folders()
            if self._snapshot_is_due(folders):
                kind = "snapshot"
                df = df.unionByName(self._scan(df.sparkSession, folders))
            df = self.merge(df)
        folder = f"{self.path}/{batch_id:012d}-{kind}"
        df.write.parquet(folder, mode="overwrite")
        files.create_marker_file(self.spark, f"{folder}/{COMMIT_MARKER}")

    def read(self) -> DataFrame:
        folders = self._current_folders()
        df = self._scan(self.spark, folders)
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def _current_folders(self) -> list[str]:
        """Return the paths of the latest snapshot and the changes committed after it."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        folders = sorted(marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers)
        snapshot_indices = [
            index for index, folder in enumerate(folders) if folder.endswith("snapshot")
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _snapshot_is_due(self, folders: list[str]) -> bool:
        sizes = [files.folder_bytes(self.spark, folder) for folder in folders]
        return len(folders) > MAX_PENDING_CHANGES or sum(sizes[1:]) >= sum(sizes[:1])

    def _scan(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders)
