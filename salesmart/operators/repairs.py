"""Finding products and sales that are stored more than once, and what to keep of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dimensions import product_key_map
from salesmart.schemas import FACT_COLUMNS
from salesmart.session import write_once


def repeated_products(product: DataFrame) -> DataFrame:
    """(product_id, kept_id) of every product whose exact name also has a larger id; null names repeat nothing."""
    latest = product_key_map(product).withColumnRenamed("product_id", "kept_id")
    return product.join(latest, "product_name").where("product_id < kept_id").select("product_id", "kept_id").distinct()


def repeated_sales(facts: DataFrame) -> DataFrame:
    """(transaction_id, kept_transaction_id, total_sales) of every sale that equals one with a smaller id.

    Sales are equal when all other columns are, null equal to null. The groups with repeats are
    written before they fetch their sales, so a sale stored very many times is spread over tasks.
    """
    values = [c for c in FACT_COLUMNS if c != "transaction_id"]
    groups = write_once(facts.groupBy(*values).agg(F.min("transaction_id").alias("kept_transaction_id"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "repeats")
    same = reduce(lambda a, b: a & b, [F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}")) for c in values])
    return (facts.alias("f").join(groups.alias("g"), same).where("transaction_id <> kept_transaction_id")
            .select("transaction_id", "kept_transaction_id", "f.total_sales"))
