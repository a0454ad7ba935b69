"""Keeping all marts current from changed sales alone, without reading the others again.

The marts are quotients and labels of sums, so the sums are what is stored: per product and day,
and per location. A change is a set of added sales and one of withdrawn sales. Its own sums, the
withdrawn ones negative, are added to the stored ones, and the marts are computed anew from these
few rows. All sums are exact, so the result equals a rebuild over the remaining facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators import marts, repairs
from salesmart.plans.maintenance import reset_daily_increments
from salesmart.schemas import FACT_COLUMNS, MONEY
from salesmart.session import write_once
from salesmart.sources.warehouse import SIDE_TABLES, Warehouse

PRODUCT_DAYS, LOCATIONS = "product_day_sums", "location_sums"
KEYS = {PRODUCT_DAYS: ["product_id", "sale_date"], LOCATIONS: ["location_id"]}


def _signed_sums(sales: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Per key: the number of `sales` and each measure's sum and count; rows with `sign` -1 count negatively."""
    rows = sales.select(*keys, "sign", *[value.alias(name) for name, value in measures.items()])
    sums = [F.sum("sign").alias("n_facts")]
    for name in measures:
        sums += [F.sum(F.col(name) * F.col("sign")).alias(name), F.sum(F.when(F.col(name).isNotNull(), F.col("sign")).otherwise(0)).alias(f"n_{name}")]
    return rows.groupBy(*keys).agg(*sums)


def sums_of(sales: DataFrame, product: DataFrame) -> dict[str, DataFrame]:
    """The stored tables' sums over `sales` (facts with a `sign`)."""
    measures = {"sales": F.col("total_sales"), "units": F.col("units_sold"), "price": marts.unit_price()}
    priced = sales.join(product.select("product_id", "price_per_unit"), "product_id")
    return {PRODUCT_DAYS: _signed_sums(sales.withColumn("sale_date", F.to_date("invoice_date")), KEYS[PRODUCT_DAYS], measures),
            LOCATIONS: _signed_sums(priced, KEYS[LOCATIONS], measures | {"margin": marts.unit_margin()})}


def _total(name: str) -> Column:
    """A sum that has no value when nothing was summed."""
    return F.when(F.sum(f"n_{name}") > 0, F.sum(name))


def _write_marts(warehouse: Warehouse, snapshot_date: str | None) -> None:
    days, places = warehouse.read(PRODUCT_DAYS), warehouse.read(LOCATIONS)
    product = warehouse.read("product").select("product_id", "price_per_unit")
    per_product = days.groupBy("product_id").agg(
        F.min("sale_date").alias("date_first_sold"), _total("units").alias("total_units_sold"), _total("sales").alias("_sales"),
        F.sum("price").alias("_unit_price_sum"), F.sum("n_price").alias("_unit_price_n"))
    warehouse.replace("product_analytics", marts.product_mart(per_product.join(product, "product_id")))
    warehouse.replace("daily_sales_summary", days.groupBy("sale_date").agg(_total("sales").cast(MONEY).alias("total_daily_sales")))
    reset_daily_increments(warehouse)
    if snapshot_date:
        per_region = places.join(warehouse.read("location").select("location_id", "region"), "location_id").groupBy("region").agg(
            _total("sales").alias("_sales"), _total("units").alias("total_units_sold"), F.sum("price").alias("_price_sum"),
            F.sum("n_price").alias("_price_n"), F.sum("margin").alias("_margin_sum"), F.sum("n_margin").alias("_margin_n"))
        mart = marts.region_mart(per_region, days.select(_total("sales")).scalar())
        warehouse.replace_partitions("market_performance", marts.dated_snapshot(mart, snapshot_date, warehouse.read("market_performance")),
                                     "snapshot_date")


def start_marts(warehouse: Warehouse, snapshot_date: str | None = None) -> None:
    """Store the sums of all facts and the marts made of them; later changes build on these.

    Product prices are part of the sums, so start again after repricing products.
    """
    for name, sums in sums_of(warehouse.read("sales_transaction").withColumn("sign", F.lit(1)), warehouse.read("product")).items():
        warehouse.replace(name, sums)
    _write_marts(warehouse, snapshot_date)


def apply_change(warehouse: Warehouse, added: DataFrame, withdrawn: DataFrame, snapshot_date: str | None = None) -> None:
    """Bring the marts up to date with `added` and `withdrawn` sales, which are all that is read of the facts."""
    changed = added.select(*FACT_COLUMNS, F.lit(1).alias("sign")).unionByName(withdrawn.select(*FACT_COLUMNS, F.lit(-1).alias("sign")))
    for name, sums in sums_of(changed, warehouse.read("product")).items():
        columns = [f.name for f in SIDE_TABLES[name].fields if f.name not in KEYS[name]]
        both = warehouse.read(name).unionByName(sums).groupBy(*KEYS[name]).agg(*[F.sum(c).alias(c) for c in columns])
        warehouse.replace(name, both.where("n_facts <> 0"))
    _write_marts(warehouse, snapshot_date)


def add_sales_once(warehouse: Warehouse, new_facts: DataFrame, snapshot_date: str | None = None) -> None:
    """Add a batch of sales, withdraw those stored twice, and update the marts from both.

    Of sales that are equal in all but their transaction id, the one with the smallest id stays.
    Sales whose id is stored already are not added again, and sales withdrawn before come and go
    within one change, so applying the same batch again changes nothing.
    """
    stored = warehouse.read("sales_transaction")
    added = write_once(new_facts.join(stored.select("transaction_id"), "transaction_id", "left_anti").select(*FACT_COLUMNS), "added")
    everything = stored.unionByName(added)
    repeats = write_once(repairs.repeated_sales(everything).select("transaction_id"), "repeats")
    withdrawn = write_once(everything.join(repeats, "transaction_id", "left_semi").select(*FACT_COLUMNS), "withdrawn")
    warehouse.replace("sales_transaction", everything.join(repeats, "transaction_id", "left_anti"))
    apply_change(warehouse, added, withdrawn, snapshot_date)
