"""Mart refresh jobs over the stored star.

The product mart and the daily summary are rebuilt whole; the region mart keeps a history with
one snapshot per date, stored partitioned by snapshot_date so that a rerun for a date replaces
only that date's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.operators.marts import daily_sales, market_history, market_snapshot, product_analytics
from salesmart.operators.numbering import next_id_after, with_consecutive_ids
from salesmart.plans.concurrency import run_side_by_side
from salesmart.session import write_once
from salesmart.sources.warehouse import Warehouse


def _counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def refresh_product_mart(warehouse: Warehouse) -> Observation:
    """Replace the product mart with one computed from the stored facts and products."""
    mart, obs = _counted(product_analytics(warehouse.read("sales_transaction"), warehouse.read("product")),
                         "product_analytics")
    warehouse.replace("product_analytics", mart)
    return obs


def append_market_snapshot(warehouse: Warehouse, snapshot_date: str) -> Observation:
    """Store an all-time region aggregate for `snapshot_date`, replacing that date if present."""
    snapshot = market_snapshot(warehouse.read("sales_transaction"), warehouse.read("location"),
                               warehouse.read("product"), snapshot_date, history=warehouse.read("market_performance"))
    snapshot, obs = _counted(snapshot, "market_performance")
    warehouse.replace_partitions("market_performance", snapshot, "snapshot_date")
    return obs


def backfill_market_history(warehouse: Warehouse) -> None:
    """Store the region mart of every day from the first to the last dated sale; a rerun replaces what it wrote."""
    past = write_once(market_history(warehouse.read("sales_transaction"), warehouse.read("location"), warehouse.read("product")), "market-history")
    first, last = past.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if first is None:
        return
    others = warehouse.read("market_performance").where(~F.col("snapshot_date").between(first, last))
    numbered = with_consecutive_ids(past, ["snapshot_date", "region"], "market_performance_id", start=next_id_after(others, "market_performance_id"))
    warehouse.replace_partitions("market_performance", numbered, "snapshot_date")


def rebuild_daily_summary(warehouse: Warehouse) -> Observation:
    """Replace the daily summary with daily sales over every stored fact."""
    from salesmart.plans.maintenance import reset_daily_increments

    summary, obs = _counted(daily_sales(warehouse.read("sales_transaction")), "daily_sales_summary")
    warehouse.replace("daily_sales_summary", summary)
    reset_daily_increments(warehouse)
    return obs


def refresh_marts(warehouse: Warehouse, snapshot_date: str) -> DataFrame:
    """Rebuild the product mart, the region snapshot for the date and the daily summary, side by side.

    Returns (table_name, n_rows) with the rows each write stored, counted while writing.
    """
    product, region, daily = run_side_by_side(
        lambda: refresh_product_mart(warehouse),
        lambda: append_market_snapshot(warehouse, snapshot_date),
        lambda: rebuild_daily_summary(warehouse),
    )
    counts = {"product_analytics": product, "market_performance": region, "daily_sales_summary": daily}
    rows = [(name, int(obs.get["n_rows"])) for name, obs in counts.items()]
    return warehouse.spark.createDataFrame(rows, "table_name string, n_rows bigint")
