"""File utilities that the DataFrame API does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def folder_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is based on the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checkpoint_bytes(checkpointed_df: DataFrame) -> int:
    """Return the size in bytes of the files backing a DataFrame returned by ``checkpoint()``."""
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return folder_bytes(checkpointed_df.sparkSession, checkpoint_dir)
