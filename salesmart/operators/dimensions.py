"""Dimension maintenance: incoming keys, inserts of new keys, upserts and key maps.

Natural keys are compared exactly (case, blanks and Unicode form count); a stored row with a
null key part matches nothing. New rows get consecutive ids after the stored maximum, in
natural-key order, so a rerun on the same input produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.numbering import next_id_after, with_consecutive_ids
from salesmart.operators.sampling import all_present
from salesmart.schemas import LOCATION_KEY, PRODUCT_KEY, RETAILER_KEY

RETAILER_COLUMNS = ["retailer_entry_id", "retailer_id", "retailer_name"]
PRODUCT_COLUMNS = ["product_id", "product_name", "price_per_unit"]
LOCATION_COLUMNS = ["location_id", "region", "state", "city"]


def key_map(dim: DataFrame, natural_key: list[str], id_col: str) -> DataFrame:
    """One id per natural key whose parts are all present: among repeats the largest (latest) id."""
    return dim.where(all_present(natural_key)).groupBy(*natural_key).agg(F.max(id_col).alias(id_col))


def retailer_key_map(retailer: DataFrame) -> DataFrame:
    return key_map(retailer, RETAILER_KEY, "retailer_entry_id")


def product_key_map(product: DataFrame) -> DataFrame:
    return key_map(product, PRODUCT_KEY, "product_id")


def location_key_map(location: DataFrame) -> DataFrame:
    return key_map(location, LOCATION_KEY, "location_id")


def incoming_keys(rows: DataFrame, natural_key: list[str]) -> DataFrame:
    """Distinct natural keys of `rows` with every part present."""
    return rows.where(all_present(natural_key)).select(*natural_key).distinct()


def incoming_products(rows: DataFrame, load_order: Column) -> DataFrame:
    """One price per present product name: that of the name's last row in `load_order`, even null."""
    return (rows.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.max_by("price_per_unit", load_order).alias("price_per_unit")))


def new_keys(stored: DataFrame, incoming: DataFrame, natural_key: list[str], id_col: str,
             order: list[str] | None = None) -> DataFrame:
    """Incoming keys equal to no stored key, numbered after the stored maximum in `order`."""
    fresh = incoming.join(stored.where(all_present(natural_key)).select(*natural_key).distinct(),
                          natural_key, "left_anti")
    return with_consecutive_ids(fresh, order or natural_key, id_col, start=next_id_after(stored, id_col))


def insert_new(stored: DataFrame, incoming: DataFrame, natural_key: list[str], id_col: str,
               columns: list[str], order: list[str] | None = None) -> DataFrame:
    """Every stored row unchanged plus one row per new incoming key; rerunning adds nothing."""
    added = new_keys(stored, incoming, natural_key, id_col, order)
    return stored.select(*columns).unionByName(added.select(*columns))


def retailer_insert_new(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the (retailer_id, retailer_name) pairs of `rows` that the stored dimension lacks."""
    return insert_new(stored, incoming_keys(rows, RETAILER_KEY), RETAILER_KEY, "retailer_entry_id",
                      RETAILER_COLUMNS)


def location_new_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Locations of `rows` missing from the stored dimension, with ids ascending by (city, state, region)."""
    return new_keys(stored, incoming_keys(rows, LOCATION_KEY), LOCATION_KEY, "location_id").select(*LOCATION_COLUMNS)


def location_upsert(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert missing locations; known ones stay as they are (an update would only rewrite the key)."""
    return stored.select(*LOCATION_COLUMNS).unionByName(location_new_rows(stored, rows))


def product_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Known names take the incoming price (every stored row of that name); new names are added.

    `incoming` has one row per product_name with its price. The join to reprice is on the
    product names, one small table against another; the stored ids never change.
    """
    offers = incoming.select("product_name", F.col("price_per_unit").alias("_offer"), F.lit(True).alias("_known"))
    repriced = (stored.join(offers, "product_name", "left")
                .select("product_id", "product_name",
                        F.when(F.col("_known"), F.col("_offer")).otherwise(F.col("price_per_unit")).alias("price_per_unit")))
    added = new_keys(stored, incoming.select("product_name"), PRODUCT_KEY, "product_id") \
        .join(incoming, "product_name")
    return repriced.select(*PRODUCT_COLUMNS).unionByName(added.select(*PRODUCT_COLUMNS))


def product_append_rows(stored: DataFrame, rows: DataFrame, load_order: Column) -> DataFrame:
    """Append inserts: one new product row per row with a name, ids in load order; no merging."""
    named = rows.where(F.col("product_name").isNotNull()).select(
        "product_name", "price_per_unit", load_order.alias("_load_order"))
    added = with_consecutive_ids(named, ["_load_order"], "product_id", start=next_id_after(stored, "product_id"))
    return added.select(*PRODUCT_COLUMNS)


def product_append(stored: DataFrame, rows: DataFrame, load_order: Column) -> DataFrame:
    """Every stored product row plus the appended ones; nothing is merged or repriced."""
    return stored.select(*PRODUCT_COLUMNS).unionByName(product_append_rows(stored, rows, load_order))


def location_append_rows(stored: DataFrame, rows: DataFrame, load_order: Column) -> DataFrame:
    """Append inserts: one new location row per row with a full location, ids in load order."""
    located = rows.where(all_present(LOCATION_KEY)).select(*LOCATION_KEY, load_order.alias("_load_order"))
    added = with_consecutive_ids(located, ["_load_order"], "location_id", start=next_id_after(stored, "location_id"))
    return added.select(*LOCATION_COLUMNS)
