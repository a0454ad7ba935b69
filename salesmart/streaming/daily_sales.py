"""The daily sales summary as a Structured Streaming job over the fact table.

The fact table's folder is read as a file stream from its start, so every appended batch of
facts is picked up once. State is one running total per calendar day, kept in the checkpoint;
sales of any age are accepted, so no watermark drops late rows. Each micro-batch rewrites the
stored summary with the absolute totals (complete output mode), which makes a replayed batch
harmless. The fact table must stay append-only, and a new warehouse needs a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.marts import daily_sales
from salesmart.schemas import DAILY_SALES_SUMMARY, SALES_TRANSACTION


def daily_sales_stream(spark: SparkSession, facts_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming aggregate: total sales per calendar day of every fact in the folder.

    `max_files_per_trigger` bounds each micro-batch, so a first run over a large fact table
    proceeds in steps instead of one batch holding the whole backlog.
    """
    reader = spark.readStream.schema(SALES_TRANSACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return daily_sales(reader.parquet(facts_path))


def start_daily_sales_stream(spark: SparkSession, facts_path: str, summary_path: str, checkpoint_path: str,
                             available_now: bool = True, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job; with `available_now` it processes what is there and stops.

    Progress and per-day state live under `checkpoint_path`, so a restart resumes where the
    last committed batch ended, without loss or double counting.
    """
    def write_summary(batch: DataFrame, _epoch: int) -> None:
        batch.select(*[f.name for f in DAILY_SALES_SUMMARY.fields]).write.mode("overwrite").parquet(summary_path)

    writer = (daily_sales_stream(spark, facts_path, max_files_per_trigger).writeStream.outputMode("complete")
              .foreachBatch(write_summary).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def run_daily_sales_stream(spark: SparkSession, facts_path: str, summary_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Process every fact not yet counted, then stop."""
    query = start_daily_sales_stream(spark, facts_path, summary_path, checkpoint_path, available_now=True,
                                     max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SALES_SUMMARY).parquet(summary_path)
