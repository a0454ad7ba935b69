"""Runnable mart jobs over the stored star: joins, measures, marts, views and summary upkeep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts
from salesmart.plans.common import stored, stored_warehouse
from salesmart.plans.load import fact_append
from salesmart.plans.maintenance import update_daily_summary
from salesmart.plans.refresh import append_market_snapshot, rebuild_daily_summary, refresh_marts as refresh_all
from salesmart.plans.refresh import refresh_product_mart
from salesmart.schemas import MONEY
from salesmart.sources.warehouse import MARKET_PENETRATION_VIEW, PRODUCT_LIFECYCLE_VIEW
from salesmart.sources.tables import table_path
from salesmart.streaming.daily_sales import read_summary, run_daily_sales_stream
from salesmart.streaming.feed_sales import read_feed_sales, run_feed_sales_stream


def _star(spark: SparkSession, data_dir: str):
    return stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "location_dim"), stored(
        spark, data_dir, "product_dim")


def sales_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored sale with its product's price."""
    return marts.sales_with_product(stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "product_dim"))


def sales_with_location_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored sale with its region and product price."""
    facts, location, product = _star(spark, data_dir)
    return marts.sales_with_location_product(facts, location, product).select(
        "transaction_id", "region", "product_id", "units_sold", "total_sales", "price_per_unit")


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: first sale date, total units and total sales."""
    return marts.product_totals(stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "product_dim"))


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: total sales less units times the stored price."""
    return marts.product_profit(stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "product_dim"))


def avg_unit_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the unweighted mean of per-sale unit prices."""
    return marts.avg_unit_price_by_product(stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "product_dim"))


def avg_unit_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: the unweighted mean of per-sale unit prices."""
    return marts.avg_unit_price_by_region(*_star(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: total sales and units."""
    return marts.region_totals(*_star(spark, data_dir))


def avg_unit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: the unweighted mean of per-sale margin per unit."""
    return marts.avg_unit_margin(*_star(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: its share of all stored sales."""
    return marts.market_share(*_star(spark, data_dir))


def lifecycle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's total units and lifecycle stage."""
    return marts.lifecycle_stages(product_totals(spark, data_dir))


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product mart, written over a warehouse copy of the star and read back."""
    wh = stored_warehouse(spark, data_dir, "product-mart")
    refresh_product_mart(wh)
    return wh.read("product_analytics")


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region mart over the stored star."""
    return marts.market_performance(*_star(spark, data_dir))


def retailer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which retailers sell and earn most."""
    return marts.retailer_profitability(stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "retailer_dim"))


def monthly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's monthly sales beside the month before and the year to date."""
    return marts.monthly_region_sales(stored(spark, data_dir, "sale_facts"), stored(spark, data_dir, "location_dim"))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales summary, written over a warehouse copy of the facts and read back."""
    wh = stored_warehouse(spark, data_dir, "daily-sales")
    rebuild_daily_summary(wh)
    return wh.read("daily_sales_summary")


def product_lifecycle_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product lifecycle and profitability view, read as a named view over the stored mart."""
    wh = stored_warehouse(spark, data_dir, "lifecycle-view")
    refresh_product_mart(wh)
    wh.register_views()
    return spark.table(PRODUCT_LIFECYCLE_VIEW)


def _snapshot_history(spark: SparkSession, data_dir: str):
    """Snapshot the stored facts at 2021-12-31, append the later batch, snapshot 2022-02-28 twice."""
    wh = stored_warehouse(spark, data_dir, "market-history")
    append_market_snapshot(wh, "2021-12-31")
    fact_append(wh, stored(spark, data_dir, "new_sale_facts"))
    append_market_snapshot(wh, "2022-02-28")
    append_market_snapshot(wh, "2022-02-28")
    return wh


def market_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored region history after daily refreshes, one row per (snapshot_date, region)."""
    history = _snapshot_history(spark, data_dir).read("market_performance")
    return history.select("snapshot_date", "region", *marts.MART_MEASURES)


def market_penetration_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market penetration view: the latest region snapshot, read as a named view."""
    _snapshot_history(spark, data_dir).register_views()
    return spark.table(MARKET_PENETRATION_VIEW)


def market_penetration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market penetration view with every stored snapshot."""
    history = _snapshot_history(spark, data_dir).read("market_performance")
    return marts.market_penetration_view(history, include_history=True)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals of the facts, both marts and the daily summary, with the facts each covers."""
    facts, location, product = _star(spark, data_dir)
    rows = [
        facts.agg(F.lit("facts").alias("source"), F.sum("total_sales").cast(MONEY).alias("total_sales"),
                  F.count(F.lit(1)).alias("n_facts")),
        marts.product_coverage(facts, product).select(F.lit("product_mart").alias("source"), "total_sales", "n_facts"),
        marts.region_coverage(facts, location, product).select(F.lit("region_mart").alias("source"), "total_sales",
                                                              "n_facts"),
        marts.daily_coverage(facts).select(F.lit("daily_summary").alias("source"), "total_sales", "n_facts"),
    ]
    return reduce(DataFrame.unionByName, rows)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts and the daily summary for 2021-12-31; rows written per table."""
    return refresh_all(stored_warehouse(spark, data_dir, "refresh"), "2021-12-31")


def _summary_then_batch(spark: SparkSession, data_dir: str, new_dates: str) -> DataFrame:
    wh = stored_warehouse(spark, data_dir, f"daily-{new_dates}")
    rebuild_daily_summary(wh)
    batch = stored(spark, data_dir, "new_sale_facts")
    fact_append(wh, batch)
    return update_daily_summary(wh, batch, new_dates=new_dates)


def daily_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary after adding the later batch of sales, new days inserted."""
    return _summary_then_batch(spark, data_dir, "insert")


def daily_sales_incremental_ignore_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary after the later batch, updating only days it already had."""
    return _summary_then_batch(spark, data_dir, "ignore")


def feed_stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary kept current from the arriving feed itself, stopped and restarted once."""
    wh = stored_warehouse(spark, data_dir, "feed-stream")
    for _ in range(2):  # the second run resumes from the first one's checkpoint
        run_feed_sales_stream(spark, f"{table_path(data_dir, 'feed_rows')}*", wh.path("feed_daily_sales"),
                              wh.path("_checkpoints/feed_daily_sales"))
    return read_feed_sales(spark, wh.path("feed_daily_sales"))


def daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming daily summary over the fact table, stopped and restarted between batches."""
    wh = stored_warehouse(spark, data_dir, "daily-stream")
    wh.materialize("sales_transaction")
    facts_path, summary_path = wh.path("sales_transaction"), wh.path("daily_sales_summary")
    checkpoint = wh.path("_checkpoints/daily_sales_stream")
    run_daily_sales_stream(spark, facts_path, summary_path, checkpoint)
    fact_append(wh, stored(spark, data_dir, "new_sale_facts"))
    run_daily_sales_stream(spark, facts_path, summary_path, checkpoint)
    return read_summary(spark, summary_path)
