"""Runnable dimension and key jobs: first-load dimensions, upserts, key maps and fact keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dimensions as dims
from salesmart.operators.facts import drop_unresolved_facts as drop_unresolved
from salesmart.operators.facts import resolve_fact_keys as resolve
from salesmart.operators.quality import key_violations as audit_keys
from salesmart.plans.common import empty_warehouse, first_load_sample, stored, stored_warehouse
from salesmart.schemas import LOCATION_KEY, RETAILER_KEY


def retailer_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retailer table of a first load, written and read back."""
    s = first_load_sample(spark, data_dir)
    wh = empty_warehouse(spark, "retailer-build")
    wh.replace("retailer", dims.retailer_insert_new(wh.read("retailer"), s.retailer_rows))
    return wh.read("retailer")


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table of a first load: one row per name, priced by its last row in load order."""
    s = first_load_sample(spark, data_dir)
    wh = empty_warehouse(spark, "product-build")
    wh.replace("product", dims.product_upsert(wh.read("product"), dims.incoming_products(s.sample, s.load_order)))
    return wh.read("product")


def location_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table of a first load, written and read back."""
    s = first_load_sample(spark, data_dir)
    wh = empty_warehouse(spark, "location-build")
    wh.replace("location", dims.location_upsert(wh.read("location"), s.rows))
    return wh.read("location")


def retailer_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored retailers plus the feed's new code and name pairs."""
    s = first_load_sample(spark, data_dir)
    wh = stored_warehouse(spark, data_dir, "retailer-insert", facts=False)
    wh.replace("retailer", dims.retailer_insert_new(wh.read("retailer"), s.retailer_rows))
    return wh.read("retailer")


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored products repriced by the feed, plus its new names."""
    s = first_load_sample(spark, data_dir)
    wh = stored_warehouse(spark, data_dir, "product-upsert", facts=False)
    wh.replace("product", dims.product_upsert(wh.read("product"), dims.incoming_products(s.sample, s.load_order)))
    return wh.read("product")


def product_upsert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored products plus one appended row per sampled row with a name."""
    s = first_load_sample(spark, data_dir)
    wh = stored_warehouse(spark, data_dir, "product-append", facts=False)
    wh.append("product", dims.product_append_rows(wh.read("product"), s.sample, s.load_order))
    return wh.read("product")


def location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored locations plus the feed's new ones."""
    s = first_load_sample(spark, data_dir)
    wh = stored_warehouse(spark, data_dir, "location-upsert", facts=False)
    wh.replace("location", dims.location_upsert(wh.read("location"), s.rows))
    return wh.read("location")


def location_upsert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored locations plus one appended row per sampled row with a full location."""
    s = first_load_sample(spark, data_dir)
    wh = stored_warehouse(spark, data_dir, "location-append", facts=False)
    wh.append("location", dims.location_append_rows(wh.read("location"), s.sample, s.load_order))
    return wh.read("location")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new locations of the feed with ids continuing after the stored maximum."""
    return dims.location_new_rows(stored(spark, data_dir, "location_dim"), first_load_sample(spark, data_dir).rows)


def latest_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product name to the latest stored product id."""
    return dims.product_key_map(stored(spark, data_dir, "product_dim")).select("product_name", "product_id")


def retailer_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer code and name to the latest stored retailer entry."""
    return dims.retailer_key_map(stored(spark, data_dir, "retailer_dim")).select(*RETAILER_KEY, "retailer_entry_id")


def location_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, state and region to the latest stored location id."""
    return dims.location_key_map(stored(spark, data_dir, "location_dim")).select(*LOCATION_KEY, "location_id")


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled feed rows as fact rows keyed by the stored dimensions."""
    return resolve(first_load_sample(spark, data_dir).rows, stored(spark, data_dir, "retailer_dim"),
                   stored(spark, data_dir, "product_dim"), stored(spark, data_dir, "location_dim"))


def drop_unresolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved fact rows that have a product and a location."""
    return drop_unresolved(resolve_fact_keys(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending rows per primary and foreign key of the stored star."""
    return audit_keys(stored(spark, data_dir, "retailer_dim"), stored(spark, data_dir, "product_dim"),
                      stored(spark, data_dir, "location_dim"), stored(spark, data_dir, "sale_facts"))
