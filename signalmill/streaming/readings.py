"""Streaming upserts of electricity readings, including late-arriving revisions."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.functions.times import DateRange
from signalmill.plans.readings import (
    REPORT_MONTH,
    clean_readings,
    latest_revisions,
    with_rejection_reason,
)
from signalmill.session import side_by_side
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import stream_table
from signalmill.streaming.sinks import BatchTable, run_stream


def upsert_readings(
    raw_readings: DataFrame, outputs: OutputStore, days: DateRange = REPORT_MONTH
) -> DataFrame:
    """Upsert a stream of raw readings into ``readings`` and return the table. Invalid rows go to ``rejected_rows``."""
    spark = outputs.spark
    readings = BatchTable(
        spark,
        outputs.path("readings"),
        clean_readings(raw_readings, days).schema,
        merge=latest_revisions,
    )
    rejected = BatchTable(
        spark,
        outputs.path("rejected_rows"),
        with_rejection_reason(raw_readings, days).dropna(subset="fault").schema,
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with side_by_side(spark) as submit:
            submit(
                rejected.write,
                with_rejection_reason(batch, days).dropna(subset="fault"),
                batch_id,
            )
            readings.write(clean_readings(batch, days), batch_id)

    run_stream(raw_readings.writeStream.foreachBatch(upsert_batch), outputs, "readings")
    return readings.read()


def stream_hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = REPORT_MONTH,
) -> DataFrame:
    """Maintain a table with the latest revision of each reading, no matter how late the revision arrives."""
    return upsert_readings(
        stream_table(spark, data_dir, "hourly_series"),
        OutputStore(spark, out_dir),
        days,
    )
