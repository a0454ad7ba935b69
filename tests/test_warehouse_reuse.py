"""What a warehouse holds after it is used again: rebuilt, interrupted, refreshed or reset."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.marts import daily_sales, market_performance, product_analytics
from salesmart.plans.changes import add_sales_once, start_marts
from salesmart.plans.common import stored as stored_table, stored_warehouse
from salesmart.plans.load import fact_append
from salesmart.plans.maintenance import add_new_sales, reset_daily_increments, update_daily_summary
from salesmart.plans.refresh import append_market_snapshot, backfill_market_history, rebuild_daily_summary
from salesmart.sources.warehouse import MARKET_PENETRATION_VIEW, Warehouse


def sales(spark, first_id, amounts):
    names = [f.name for f in schemas.SALES_TRANSACTION.fields]
    rows = [{"transaction_id": first_id + i, "invoice_date": dt.datetime(2022, 1, 1 + i), "total_sales": a and Decimal(a)}
            for i, a in enumerate(amounts)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.SALES_TRANSACTION)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rebuilds_and_replays_count_each_sale_once(spark, warehouse, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        first, second = sales(spark, 1, ["5", "7"]), sales(spark, 10, ["11", "13", "17"])

        def rebuild():
            warehouse.replace("daily_sales_summary", daily_sales(warehouse.read("sales_transaction")))
            reset_daily_increments(warehouse)

        rebuild()
        warehouse.append("sales_transaction", first)
        update_daily_summary(warehouse, first, "one")
        rebuild()
        update_daily_summary(warehouse, first, "one")
        warehouse.append("sales_transaction", second)
        update_daily_summary(warehouse, second, "two")
        rows = update_daily_summary(warehouse, second, "two").collect()
        assert sorted(r.total_daily_sales for r in rows) == [Decimal(16), Decimal(17), Decimal(20)]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_interrupted_replacement_keeps_a_whole_table(spark, warehouse):
    rows = spark.createDataFrame([(1, "a", Decimal(2))], schemas.PRODUCT)
    warehouse.replace("product", rows)
    broken = rows.selectExpr("cast(raise_error('stopped') as long) as product_id", "product_name", "price_per_unit")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("product", broken)
    assert warehouse.read("product").count() == 1
    # Stopped between the two renames: the new version is complete but not in place.
    rows.union(rows).write.mode("overwrite").parquet(warehouse._next_path("product"))
    warehouse._rename(warehouse.path("product"), warehouse._staging_path("product"))
    assert warehouse.read("product").count() == 2


def test_views_follow_writes_and_reset_empties_everything(spark, warehouse):
    warehouse.register_views()
    warehouse.replace("product", spark.createDataFrame([(1, "a", Decimal(2))], schemas.PRODUCT))
    assert spark.table("product").count() == 1
    warehouse.reset()
    assert warehouse.read("product").count() == 0 and spark.table("product").count() == 0


def test_a_batch_that_a_rebuild_covers_is_never_added_again(warehouse, spark):
    first, second = sales(spark, 1, ["5", "7"]), sales(spark, 10, ["11"])
    rebuild_daily_summary(warehouse)
    fact_append(warehouse, first)
    update_daily_summary(warehouse, first)
    fact_append(warehouse, second)
    rebuild_daily_summary(warehouse)  # between the append and the update
    for _ in range(2):
        rows = update_daily_summary(warehouse, second, "a name of its own").collect()
        assert sorted(r.total_daily_sales for r in rows) == [Decimal(7), Decimal(16)]


def test_null_amounts_by_rule(warehouse, spark):
    stored = sales(spark, 1, ["5", None, "7"])
    batch = sales(spark, 10, ["1", "2", None, "4"]).union(sales(spark, 20, ["1"]))
    warehouse.append("sales_transaction", stored)
    rebuild_daily_summary(warehouse)
    plainly = {r.sale_date.day: r.total_daily_sales for r in update_daily_summary(warehouse, batch, new_dates="ignore").collect()}
    assert plainly == {1: Decimal(7), 2: None, 3: None}
    summary = daily_sales(stored)
    assert {r.sale_date.day: r.total_daily_sales for r in add_new_sales(summary, batch, "ignore").collect()} == plainly
    assert {r.sale_date.day: r.total_daily_sales for r in add_new_sales(summary, batch).collect()} == {
        1: Decimal(7), 2: Decimal(2), 3: Decimal(7), 4: Decimal(4)}


def test_views_registered_before_the_first_snapshot_show_it(warehouse, spark, tmp_path):
    fresh = Warehouse(spark, str(tmp_path / "fresh"))
    fresh.register_views()
    fresh.replace("location", spark.createDataFrame([(1, "West", "s", "c")], schemas.LOCATION))
    fresh.replace("product", spark.createDataFrame([(1, "a", Decimal(2))], schemas.PRODUCT))
    fact_append(fresh, sales(spark, 1, ["5"]).withColumns({"location_id": F.lit(1), "product_id": F.lit(1)}))
    append_market_snapshot(fresh, "2022-03-01")
    assert spark.table(MARKET_PENETRATION_VIEW).count() == 1


def test_changes_equal_a_rebuild_and_can_be_applied_again(warehouse, spark, data_root):
    folder = os.path.join(data_root, "odd")
    wh = stored_warehouse(spark, folder, "change-test")
    start_marts(wh, "2021-12-31")
    for _ in range(2):
        add_sales_once(wh, stored_table(spark, folder, "new_sale_facts"), "2022-02-28")
        facts, location, product = (wh.read(t) for t in ("sales_transaction", "location", "product"))

        def rows(df):
            return sorted(map(str, df.collect()))

        assert rows(wh.read("product_analytics")) == rows(product_analytics(facts, product))
        assert rows(wh.read("daily_sales_summary")) == rows(daily_sales(facts))
        measures = wh.read("market_performance").where("snapshot_date = '2022-02-28'").drop("snapshot_date", "market_performance_id")
        assert rows(measures) == rows(market_performance(facts, location, product))


def test_backfilling_again_replaces_the_same_snapshots(spark, data_root):
    wh = stored_warehouse(spark, os.path.join(data_root, "sf0.001"), "backfill-test")
    append_market_snapshot(wh, "2030-01-01")
    backfill_market_history(wh)
    once = sorted(map(str, wh.read("market_performance").collect()))
    backfill_market_history(wh)
    assert once == sorted(map(str, wh.read("market_performance").collect())) and any("2030" in row for row in once)
