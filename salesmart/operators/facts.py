"""Fact rows: swapping natural keys for dimension ids and reading facts back through the star.

The key maps are dimension-sized and written before the join. Spark broadcasts one when its size is
under the broadcast threshold and otherwise falls back to a sort-merge join, where adaptive execution
splits the partitions of a hot key. It could not split them if the map were an aggregate right below
the join. No hint forces either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import date_as_timestamp
from salesmart.operators.dimensions import location_key_map, product_key_map, retailer_key_map
from salesmart.schemas import LOCATION_KEY, PRODUCT_KEY, RETAILER_KEY
from salesmart.session import write_once

FACT_VALUE_COLUMNS = ["units_sold", "total_sales", "operating_profit", "operating_margin", "sales_method"]
RESOLVED_COLUMNS = ["src_order", "retailer_entry_id", "product_id", "location_id", "invoice_date",
                    *FACT_VALUE_COLUMNS]
READ_BACK_COLUMNS = ["retailer_id", "retailer_name", "product_name", "product_price", "region", "state", "city",
                     "invoice_date", *FACT_VALUE_COLUMNS]


def resolve_fact_keys(rows: DataFrame, retailer: DataFrame, product: DataFrame, location: DataFrame) -> DataFrame:
    """One fact row per input row: the largest stored id of each exact natural key, null on a miss.

    An equi-join never matches a null key part, so a row with a missing part gets a null id.
    """
    resolved = (rows
                .join(write_once(retailer_key_map(retailer), "keys"), RETAILER_KEY, "left")
                .join(write_once(product_key_map(product), "keys"), PRODUCT_KEY, "left")
                .join(write_once(location_key_map(location), "keys"), LOCATION_KEY, "left"))
    return resolved.select(
        "src_order", "retailer_entry_id", "product_id", "location_id",
        date_as_timestamp(F.col("invoice_date")).alias("invoice_date"), *FACT_VALUE_COLUMNS)


def drop_unresolved_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a product and a location id; a missing retailer id is allowed."""
    return facts.where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull())


def facts_through_keys(facts: DataFrame, retailer: DataFrame, product: DataFrame, location: DataFrame) -> DataFrame:
    """Stored facts with the natural keys and product price their ids point to."""
    return (facts
            .join(retailer.select("retailer_entry_id", "retailer_id", "retailer_name"), "retailer_entry_id", "left")
            .join(product.select("product_id", "product_name", F.col("price_per_unit").alias("product_price")),
                  "product_id")
            .join(location.select("location_id", "region", "state", "city"), "location_id")
            .select(*READ_BACK_COLUMNS))
