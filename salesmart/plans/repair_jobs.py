"""Runnable jobs that correct a stored warehouse: merge products, drop repeated sales, rerun a refresh, start over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts, repairs
from salesmart.plans.common import cleaned_feed, stored, stored_warehouse
from salesmart.plans.load import fact_append, load_star
from salesmart.plans.refresh import append_market_snapshot, rebuild_daily_summary, refresh_marts, refresh_product_mart
from salesmart.session import write_once
from salesmart.sources.warehouse import TABLE_SCHEMAS, Warehouse


def merge_products(warehouse: Warehouse) -> None:
    """Keep the latest row of every product name and give it the sales of the others.

    The sales move first, so each refers to a stored product at any time.
    """
    moved = write_once(repairs.repeated_products(warehouse.read("product")), "merged-products")
    warehouse.replace("sales_transaction", warehouse.read("sales_transaction").join(moved, "product_id", "left")
                      .withColumn("product_id", F.coalesce("kept_id", "product_id")))
    warehouse.replace("product", warehouse.read("product").join(moved, "product_id", "left_anti"))


def merge_repeated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product lifecycle view once products stored under several ids are merged."""
    wh = stored_warehouse(spark, data_dir, "merge-products")
    merge_products(wh)
    refresh_product_mart(wh)
    return marts.product_lifecycle_view(wh.read("product_analytics"), wh.read("product"))


def drop_repeated_sales(warehouse: Warehouse) -> DataFrame:
    """Remove sales stored again under a later id, correct the daily summary, and return what was removed."""
    facts = warehouse.read("sales_transaction")
    repeats = write_once(repairs.repeated_sales(facts), "repeated-sales")
    warehouse.replace("sales_transaction", facts.join(repeats.select("transaction_id"), "transaction_id", "left_anti"))
    rebuild_daily_summary(warehouse)
    return repeats


def remove_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales removed because a batch was loaded twice, each with the sale that stays."""
    return drop_repeated_sales(stored_warehouse(spark, data_dir, "repeated-sales"))


def market_snapshot_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region history after one of its two dates was refreshed again over more sales."""
    wh = stored_warehouse(spark, data_dir, "market-rerun")
    append_market_snapshot(wh, "2021-12-31")
    append_market_snapshot(wh, "2022-02-28")
    fact_append(wh, stored(spark, data_dir, "new_sale_facts"))
    append_market_snapshot(wh, "2021-12-31")
    return wh.read("market_performance").select("snapshot_date", "region", *marts.MART_MEASURES)


def _row_counts(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.read(name).count() for name in TABLE_SCHEMAS}


def warehouse_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table of a used warehouse before its reset, after it, and after a new load and refresh."""
    wh = stored_warehouse(spark, data_dir, "reset")
    refresh_marts(wh, "2021-12-31")
    before = _row_counts(wh)
    after_reset = _row_counts(wh.reset())
    load_star(wh, cleaned_feed(spark, data_dir), sample=False)
    refresh_marts(wh, "2022-03-01")
    after_load = _row_counts(wh)
    rows = []
    for name in TABLE_SCHEMAS:
        table = wh.read(name)
        sales = next((c for c in ("total_sales", "total_daily_sales") if c in table.columns), None)
        total = table.agg(F.sum(sales)).first()[0] if sales else None
        rows.append((name, before[name], after_reset[name], after_load[name], total))
    schema = "table_name string, rows_before long, rows_after_reset long, rows_after_load long, total_sales decimal(28,2)"
    return spark.createDataFrame(rows, schema).withColumn("total_sales", F.col("total_sales").cast("decimal(18,2)"))
