"""Daily sales straight from arriving feed files, counting a line that is delivered again once.

Lines are known by (file_name, line_no). The keys seen so far are the stream's state and stay in its
checkpoint, however old, because a line may be delivered again at any time; sessions with long
histories should use the RocksDB state store. Each micro-batch adds its sales per day to the totals that
the batch before it left, and stores them in a folder of its own. So a batch that is replayed after a
crash replaces itself, and no batch reads more than one row per day of what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_day_first_date, parse_money
from salesmart.operators.cleaning import null_cells
from salesmart.operators.sampling import all_present
from salesmart.schemas import FEED_ROWS, LOCATION_KEY, MONEY
from salesmart.sources.feed import FILE_ORDER

SUMS = ["n_sales", "total_daily_sales"]
SUMMARY_SCHEMA = "sale_date date, n_sales bigint, total_daily_sales decimal(18,2)"


def feed_sales(lines: DataFrame) -> DataFrame:
    """Feed lines that are sales (product and location present), each once, with day and amount."""
    cells = null_cells(lines)
    return (cells.where(all_present(["product", *LOCATION_KEY]))
            .select(*FILE_ORDER, parse_day_first_date(F.col("invoice_date")).alias("sale_date"),
                    parse_money(F.col("total_sales")).alias("total_sales"))
            .dropDuplicates(FILE_ORDER))


def run_feed_sales_stream(spark: SparkSession, feed_path: str, summary_path: str, checkpoint_path: str) -> None:
    """Count every feed file not yet counted, then stop; a later run goes on from there."""
    def add(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumns({"n_sales": F.lit(1).cast("long"), "total_daily_sales": F.col("total_sales")}).select("sale_date", *SUMS)
        if batch_id:
            days = days.unionByName(read_feed_sales(spark, f"{summary_path}_totals/batch={batch_id - 1}"))
        totals = f"{summary_path}_totals/batch={batch_id}"
        days.groupBy("sale_date").agg(F.sum("n_sales").alias("n_sales"), F.sum("total_daily_sales").cast(MONEY).alias("total_daily_sales")) \
            .write.mode("overwrite").parquet(totals)
        read_feed_sales(spark, totals).write.mode("overwrite").parquet(summary_path)

    lines = spark.readStream.schema(FEED_ROWS).parquet(feed_path)
    query = (feed_sales(lines).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_feed_sales(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)
