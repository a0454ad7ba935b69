"""Runnable load jobs: whole loads of the raw feed into new or stored warehouses, and the
end-to-end reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_money
from salesmart.operators.cleaning import MalformedFeedError, clean_feed, feed_validation, malformed_columns, null_cells, number_lines
from salesmart.operators.marts import MART_MEASURES, market_penetration_view, product_lifecycle_view
from salesmart.operators.sampling import all_present
from salesmart.plans.common import cleaned_feed, empty_warehouse, ingested_feed, raw_feed, stored, stored_warehouse
from salesmart.plans.load import STAGES, fact_append as append_facts, load_feed, load_star, loaded_facts, loaded_facts_through_keys
from salesmart.plans.refresh import append_market_snapshot, refresh_product_mart
from salesmart.schemas import LOCATION_KEY, MONEY
from salesmart.session import write_once

INCREMENTAL_COLUMNS = ["retailer_entry_id", "product_id", "location_id", "product_name", "region", "state", "city",
                       "invoice_date", "units_sold", "total_sales", "operating_profit", "operating_margin",
                       "sales_method"]


def star_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty warehouse; the written facts read back through their keys."""
    wh = empty_warehouse(spark, "first-load")
    result = load_star(wh, cleaned_feed(spark, data_dir))
    return loaded_facts_through_keys(wh, result)


def star_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every cleaned row (no dedup, no sample) into an empty warehouse; facts read back."""
    wh = empty_warehouse(spark, "full-load")
    result = load_star(wh, cleaned_feed(spark, data_dir), sample=False)
    return loaded_facts_through_keys(wh, result)


def _incremental(spark: SparkSession, data_dir: str, label: str):
    wh = stored_warehouse(spark, data_dir, label)
    return wh, load_star(wh, cleaned_feed(spark, data_dir))


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the stored warehouse; the appended facts with ids and natural keys."""
    wh, result = _incremental(spark, data_dir, "incremental-load")
    return (loaded_facts(wh, result)
            .join(wh.read("product").select("product_id", "product_name"), "product_id")
            .join(wh.read("location").select("location_id", "region", "state", "city"), "location_id")
            .select(*INCREMENTAL_COLUMNS))


def star_reload_same_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same feed twice into an empty warehouse and count each table's rows."""
    wh = empty_warehouse(spark, "reload")
    clean = cleaned_feed(spark, data_dir)
    load_star(wh, clean)
    load_star(wh, clean)
    counts = [wh.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for t in ("retailer", "product", "location", "sales_transaction")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table after appending the later batch of sales."""
    wh = stored_warehouse(spark, data_dir, "fact-append")
    append_facts(wh, stored(spark, data_dir, "new_sale_facts"))
    return wh.read("sales_transaction")


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept after dedup, sampled and written as facts by a first load, counted as it runs."""
    wh = empty_warehouse(spark, "stage-counts")
    counts = load_star(wh, cleaned_feed(spark, data_dir)).stage_counts()
    return spark.createDataFrame([(s, counts[s]) for s in STAGES], "stage string, n_rows bigint")


def feed_to_market_performance(spark: SparkSession, data_dir: str,
                               snapshot_date: str | None = None) -> DataFrame:
    """Which regions sell most, and each one's market share, straight from the raw feed."""
    wh = empty_warehouse(spark, "feed-market")
    load_star(wh, cleaned_feed(spark, data_dir))
    append_market_snapshot(wh, snapshot_date or dt.date.today().isoformat())
    return market_penetration_view(wh.read("market_performance")).select("region", *MART_MEASURES)


def feed_to_product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product lifecycle view after loading every cleaned feed row."""
    wh = empty_warehouse(spark, "feed-lifecycle")
    load_star(wh, cleaned_feed(spark, data_dir), sample=False)
    refresh_product_mart(wh)
    return product_lifecycle_view(wh.read("product_analytics"), wh.read("product"))


def incremental_load_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the stored warehouse, refresh the product mart, read the lifecycle view."""
    wh, _ = _incremental(spark, data_dir, "incremental-lifecycle")
    refresh_product_mart(wh)
    return product_lifecycle_view(wh.read("product_analytics"), wh.read("product"))


def incremental_load_market_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the stored warehouse, snapshot the region mart, read the penetration view."""
    wh, _ = _incremental(spark, data_dir, "incremental-market")
    append_market_snapshot(wh, "2022-03-01")
    return market_penetration_view(wh.read("market_performance"))


def feed_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first load that refuses a feed with malformed cells: was it refused, and what do the tables hold."""
    wh = empty_warehouse(spark, "strict-load")
    ingested = ingested_feed(spark, data_dir)
    malformed = feed_validation(ingested).count()
    try:
        load_feed(wh, ingested, strict=True)
        refused = False
    except MalformedFeedError:
        refused = True
    rows = [(t, refused, malformed, wh.read(t).count()) for t in ("retailer", "product", "location", "sales_transaction")]
    return spark.createDataFrame(rows, "table_name string, load_refused boolean, malformed_cells long, n_rows long")


def feed_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readable lines of a feed, store the others as received, and count both per delivered file."""
    wh = empty_warehouse(spark, "quarantine-load")
    received = number_lines(raw_feed(spark, data_dir))
    marks = null_cells(received).select("src_order", malformed_columns().alias("malformed_columns")).where("size(malformed_columns) > 0")
    quarantined = wh.stage("quarantined", received.join(write_once(marks, "malformed"), "src_order"))
    readable = null_cells(received.join(quarantined.select("src_order"), "src_order", "left_anti"))
    load_star(wh, clean_feed(readable), sample=False)

    loads = all_present(["product", *LOCATION_KEY])
    lines = readable.select("file_name", F.when(loads, "loaded").otherwise("skipped").alias("fate"),
                            parse_money(F.col("total_sales")).alias("sales")).unionByName(
        quarantined.select("file_name", F.lit("quarantined").alias("fate"), F.lit(None).cast(MONEY).alias("sales")))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), *[F.count_if(F.col("fate") == fate).alias(f"n_{fate}") for fate in ("quarantined", "loaded", "skipped")],
        F.sum(F.when(F.col("fate") == "loaded", F.col("sales"))).cast(MONEY).alias("loaded_sales"))
