"""Shared checkpoint storage for intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from signalmill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STORED_BYTES_PER_TASK = 16 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{files.qualify_path(spark, configured_dir)}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalmill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but coalesce partitions based on the checkpoint size. Row order is not preserved.

    Otherwise, a small result of a wide shuffle keeps its high partition count and adds tasks to every later stage.
    """
    checkpointed = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(parallelism, files.checkpoint_bytes(checkpointed) // STORED_BYTES_PER_TASK)
    )
