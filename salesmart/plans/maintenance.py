"""Keeping the daily sales summary current as facts are appended, without a rebuild.

Each batch of new facts is reduced to one row per day and stored as its own partition of an
increments table, keyed by a batch id. The summary is then the per-day sum of the base (the last
rebuild) and all increments: a table of (batch, day) rows, far smaller than the facts. Replaying
a batch overwrites its own partition, so the summary comes out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.marts import daily_sales
from salesmart.schemas import MONEY
from salesmart.sources.warehouse import UPKEEP_TABLES, Warehouse, batch_id as batch_id_from, batch_measures

INCREMENTS, COVERED, APPENDED = UPKEEP_TABLES
INCREMENTS_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType(), True),
    T.StructField("total_daily_sales", MONEY, True),
    T.StructField("plainly", T.BooleanType(), True),  # added as SQL adds: a null amount makes the total null
    T.StructField("batch_id", T.StringType(), True),
])
BASE_BATCH = "base"


def batch_id_of(new_facts: DataFrame) -> str:
    """A content-derived id for a batch: its row count and an order-free hash of its transaction ids."""
    return batch_id_from(new_facts.select(*batch_measures()).first())


def _plain_daily_sales(new_facts: DataFrame) -> DataFrame:
    """Daily sales of dated facts by plain addition: a day with a null amount has no total."""
    return (new_facts.where(F.col("invoice_date").isNotNull()).groupBy(F.to_date("invoice_date").alias("sale_date"))
            .agg(F.when(F.count("total_sales") == F.count(F.lit(1)), F.sum("total_sales")).cast(MONEY).alias("total_daily_sales")))


def add_new_sales(summary: DataFrame, new_facts: DataFrame, new_dates: str = "insert") -> DataFrame:
    """The summary after adding the new facts' sales to their days.

    new_dates="insert": late sales raise old days and sales on days the summary lacks add rows;
    null dates share one null day; a day is null only when none of its sales has an amount.
    new_dates="ignore": only days already in the summary change, null-date sales are lost, and
    amounts are added plainly: a null on either side makes the day's total null.
    """
    if new_dates == "insert":
        delta = daily_sales(new_facts).withColumn("plainly", F.lit(False))
    elif new_dates == "ignore":
        delta = _plain_daily_sales(new_facts).join(summary.select("sale_date"), "sale_date", "left_semi").withColumn("plainly", F.lit(True))
    else:
        raise ValueError("new_dates must be 'insert' or 'ignore'")
    return _summed(summary.select("sale_date", "total_daily_sales", F.lit(False).alias("plainly")).unionByName(delta))


def _summed(increments: DataFrame) -> DataFrame:
    """Each day's total over its increments."""
    plainly = F.coalesce("plainly", F.lit(False))
    known = F.sum(F.when(~plainly, F.col("total_daily_sales")))
    added = F.sum(F.when(plainly, F.col("total_daily_sales")))
    total = (F.when(F.count_if(plainly) == 0, known)
             .when(F.count_if(plainly & F.col("total_daily_sales").isNull()) == 0, known + added))
    return increments.groupBy("sale_date").agg(total.cast(MONEY).alias("total_daily_sales"))


def _read_increments(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(INCREMENTS_SCHEMA).parquet(warehouse.path(INCREMENTS))


def reset_daily_increments(warehouse: Warehouse) -> None:
    """Make the stored summary, rebuilt from all facts, the base that later increments add to.

    Batches appended or applied before are part of those facts: they are remembered, so that
    applying them later, or again, changes nothing.
    """
    base = warehouse.read("daily_sales_summary").select("*", F.lit(False).alias("plainly"), F.lit(BASE_BATCH).alias("batch_id"))
    staged = warehouse.stage("daily_base", base)
    if warehouse.has_folder(INCREMENTS):
        applied = _read_increments(warehouse).select("batch_id").distinct().where(F.col("batch_id") != BASE_BATCH)
        warehouse.stage("daily_applied", applied).write.mode("append").parquet(warehouse.path(COVERED))
    if warehouse.has_folder(APPENDED):
        warehouse.spark.read.schema("batch_id string").parquet(warehouse.path(APPENDED)).write.mode("append").parquet(warehouse.path(COVERED))
    (staged.write.option("partitionOverwriteMode", "static").mode("overwrite")
     .partitionBy("batch_id").parquet(warehouse.path(INCREMENTS)))


def _is_covered(warehouse: Warehouse, batch_id: str, new_facts: DataFrame) -> bool:
    """Whether the last rebuild already holds the batch, by the id it was applied or appended under."""
    return warehouse.has_folder(COVERED) and not warehouse.spark.read.schema("batch_id string").parquet(
        warehouse.path(COVERED)).where(F.col("batch_id").isin(batch_id, batch_id_of(new_facts))).isEmpty()


def update_daily_summary(warehouse: Warehouse, new_facts: DataFrame, batch_id: str | None = None,
                         new_dates: str = "insert") -> DataFrame:
    """Apply one batch of appended facts to the stored summary; replaying a batch changes nothing.

    Only the new facts and the small increments table are read, never the whole fact table.
    """
    batch_id = batch_id or batch_id_of(new_facts)
    if new_dates not in ("insert", "ignore"):
        raise ValueError("new_dates must be 'insert' or 'ignore'")
    if _is_covered(warehouse, batch_id, new_facts):
        return warehouse.read("daily_sales_summary")
    delta = daily_sales(new_facts)
    if new_dates == "ignore":
        # Days the summary holds without this batch; sales on other days and on null days are lost.
        others = _read_increments(warehouse).where(F.col("batch_id") != batch_id)
        known = others.where(F.col("sale_date").isNotNull()).select("sale_date").distinct()
        delta = _plain_daily_sales(new_facts).join(known, "sale_date", "left_semi")
    staged = warehouse.stage("daily_increment", delta.select("*", F.lit(new_dates == "ignore").alias("plainly"), F.lit(batch_id).alias("batch_id")))
    (staged.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("batch_id").parquet(warehouse.path(INCREMENTS)))
    warehouse.replace("daily_sales_summary", _summed(_read_increments(warehouse)))
    return warehouse.read("daily_sales_summary")
