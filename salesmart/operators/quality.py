"""Key audits of the stored star, run before a write in place of database constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """The star breaks a primary or foreign key."""


def primary_key_violations(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows whose key is null or occurs more than once, as one (constraint_name, n_rows) row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("n_rows")) \
        .select(F.lit(name).alias("constraint_name"), "n_rows")


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """Child rows whose non-null key is absent from the parent; null keys are legal."""
    orphans = child.select(fk).where(F.col(fk).isNotNull()).join(
        parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("n_rows")) \
        .select(F.lit(name).alias("constraint_name"), "n_rows")


def key_violations(retailer: DataFrame, product: DataFrame, location: DataFrame, facts: DataFrame) -> DataFrame:
    """Seven rows, zeros included: four primary keys and the fact table's three foreign keys."""
    checks = [
        primary_key_violations(retailer, "retailer_entry_id", "retailer_pk"),
        primary_key_violations(product, "product_id", "product_pk"),
        primary_key_violations(location, "location_id", "location_pk"),
        primary_key_violations(facts, "transaction_id", "transaction_pk"),
        foreign_key_violations(facts, "retailer_entry_id", retailer, "retailer_entry_id", "fact_retailer_fk"),
        foreign_key_violations(facts, "product_id", product, "product_id", "fact_product_fk"),
        foreign_key_violations(facts, "location_id", location, "location_id", "fact_location_fk"),
    ]
    return reduce(DataFrame.unionByName, checks)


def assert_keys_valid(violations: DataFrame) -> None:
    """Raise when any constraint has offending rows; used to block a write."""
    bad = [r for r in violations.collect() if r.n_rows]
    if bad:
        raise KeyViolationError(", ".join(f"{r.constraint_name}: {r.n_rows}" for r in bad))
