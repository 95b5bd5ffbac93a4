"""Read and write datasets in a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalmill.sources import files
from signalmill.sources.csv_files import read_csv, write_csv
from signalmill.sources.tables import create_local_table
from signalmill.workspace import new_temp_path


class OutputStore:
    """Named results under ``out_dir``, by default a new folder below ``spark.checkpoint.dir``.

    Writing a name again replaces that result. Anything that is in the way but was not written as a result is
    left alone, and fails the job.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = out_dir or new_temp_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _claim(self, name: str) -> str:
        """Register output ``name`` with a marker file before its first write, and return the output path."""
        marker_path = f"{self.root}/_results/{name}"
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not an earlier result"
                )
            files.create_marker_file(self.spark, marker_path)
        return self.path(name)

    def write_csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self._claim(name), mode="overwrite")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet(self._claim(name), mode="overwrite")

    def append_table(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self._claim(name), mode="append")

    def read_table(self, name: str, schema: str) -> DataFrame:
        """Read the current contents of Parquet output ``name``, or return an empty DataFrame if it is missing."""
        if not files.exists(self.spark, self.path(name)):
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def through_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV and read it back."""
        self.write_csv(name, df)
        return read_csv(self.spark, self.path(name), df.schema)

    def through_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        self.write_table(name, df, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))
