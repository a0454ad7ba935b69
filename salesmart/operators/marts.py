"""Analytical joins, measures and marts over the stored star.

Each measure is defined once as a column expression. The product mart aggregates the facts per
product_id before joining the product table (one row per product rather than per sale); the
region mart needs each sale's product price for its margin, so there the dimension-sized
tables join first, normally as map-side broadcast joins, and one aggregate follows.

Definitions: "cost" is the stored selling
price, so profit can be zero or negative; averages are unweighted means of per-sale ratios; a
market share's denominator covers every stored sale, including sales the joins drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from salesmart.functions.bands import lifecycle_stage
from salesmart.functions.rounding import cents_of, mean_of_micros_to_cents, micros_per_unit, ratio_rounded, scaled
from salesmart.operators.numbering import next_id_after, with_consecutive_ids
from salesmart.schemas import MONEY
from salesmart.session import write_once

RATIO = "decimal(24,6)"
MART_MEASURES = ["total_sales", "total_units_sold", "avg_sales_per_unit", "avg_margin_per_unit", "market_share"]
LIFECYCLE_VIEW_COLUMNS = ["product_name", "date_first_sold", "total_units_sold", "total_sales", "total_profit",
                          "lifecycle_stage", "avg_unit_price", "avg_unit_cost"]


def _per_unit_exact(amount: Column) -> Column:
    """amount / units_sold by Spark's decimal division, rounded half away from zero to 6 places.

    With the dividend widened to decimal(38,2) the quotient's type has scale 6, so Spark rounds
    once to 6 places (after an exact-enough 38-place step): one rounding of the true quotient.
    """
    return F.try_divide(amount.cast("decimal(38,2)"), F.col("units_sold")).cast(RATIO)


def unit_price() -> Column:
    """A sale's sales per unit in whole millionths, rounded half away from zero; none for zero units."""
    exact = scaled(_per_unit_exact(F.col("total_sales")), 6)
    return micros_per_unit(cents_of(F.col("total_sales")), F.col("units_sold"), exact)


def unit_margin() -> Column:
    """A sale's (sales - units x stored price) per unit in whole millionths; none for zero units."""
    exact = scaled(_per_unit_exact(F.col("total_sales") - F.col("units_sold") * F.col("price_per_unit")), 6)
    margin_cents = F.try_subtract(cents_of(F.col("total_sales")),
                                  F.try_multiply(F.col("units_sold"), cents_of(F.col("price_per_unit"))))
    return micros_per_unit(margin_cents, F.col("units_sold"), exact)


def mean_to_cents(total: Column, n: Column) -> Column:
    """The mean of per-sale values summed in whole millionths, rounded half away from zero to cents."""
    return mean_of_micros_to_cents(total, n, MONEY)


def total_sales_of(facts: DataFrame) -> Column:
    """A scalar Column: the sum of total_sales over every row of `facts`."""
    return facts.select(F.sum("total_sales")).scalar()


def sales_with_product(facts: DataFrame, product: DataFrame) -> DataFrame:
    """Each sale with its product's stored price; sales of unknown products drop out."""
    return facts.join(product.select("product_id", "price_per_unit"), "product_id").select(
        "transaction_id", "product_id", "invoice_date", "units_sold", "total_sales", "price_per_unit")


def sales_with_location_product(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    """Each sale with its region and product price, through a three-table star join."""
    return (facts.join(location.select("location_id", "region"), "location_id")
            .join(product.select("product_id", "price_per_unit"), "product_id"))


def _per_product(facts: DataFrame, product: DataFrame) -> DataFrame:
    """Per product id: partial sums of the facts, then the product's price (unsold products absent)."""
    # Per-sale ratios are computed once, in the projection, before the aggregate sums them.
    per_id = facts.select("product_id", "invoice_date", "units_sold", "total_sales",
                          unit_price().alias("_unit_price")).groupBy("product_id").agg(
        F.min(F.to_date("invoice_date")).alias("date_first_sold"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("total_sales").alias("_sales"),
        F.sum("_unit_price").alias("_unit_price_sum"),
        F.count("_unit_price").alias("_unit_price_n"),
        F.count(F.lit(1)).alias("_n_facts"),
    )
    return per_id.join(product.select("product_id", "price_per_unit"), "product_id")


def product_totals(facts: DataFrame, product: DataFrame) -> DataFrame:
    return _per_product(facts, product).select(
        "product_id", "date_first_sold", "total_units_sold", F.col("_sales").cast(MONEY).alias("total_sales"))


def _profit() -> Column:
    # Sum of units x price over rows with both present equals the price times the units' sum.
    return (F.col("_sales") - F.col("price_per_unit") * F.col("total_units_sold")).cast(MONEY)


def product_profit(facts: DataFrame, product: DataFrame) -> DataFrame:
    """Total sales less total units times the stored price; null when either total has no value."""
    return _per_product(facts, product).select("product_id", _profit().alias("total_profit"))


def avg_unit_price_by_product(facts: DataFrame, product: DataFrame) -> DataFrame:
    return _per_product(facts, product).select(
        "product_id", mean_to_cents(F.col("_unit_price_sum"), F.col("_unit_price_n")).alias("avg_unit_price"))


def lifecycle_stages(totals: DataFrame) -> DataFrame:
    return totals.select("product_id", "total_units_sold", lifecycle_stage(F.col("total_units_sold")).alias("lifecycle_stage"))


def product_analytics(facts: DataFrame, product: DataFrame) -> DataFrame:
    """The product mart: one row per sold product id, with ids numbered in product_id order."""
    return product_mart(_per_product(facts, product))


def product_mart(per_product: DataFrame) -> DataFrame:
    """The product mart from each product's sums and stored price."""
    mart = per_product.select(
        "product_id", "date_first_sold", "total_units_sold",
        F.col("_sales").cast(MONEY).alias("total_sales"),
        _profit().alias("total_profit"),
        mean_to_cents(F.col("_unit_price_sum"), F.col("_unit_price_n")).alias("avg_unit_price"),
        F.col("price_per_unit").alias("avg_unit_cost"),
        lifecycle_stage(F.col("total_units_sold")).alias("lifecycle_stage"),
    )
    numbered = with_consecutive_ids(mart, ["product_id"], "product_analytics_id")
    return numbered.select("product_analytics_id", *mart.columns)


def _per_region(facts: DataFrame, location: DataFrame, product: DataFrame, *keys: Column) -> DataFrame:
    """Partial sums per region and, if given, further keys of the sale."""
    sales = sales_with_location_product(facts, location, product).select(
        "region", *keys, "units_sold", "total_sales", unit_price().alias("_price"), unit_margin().alias("_margin"))
    return sales.groupBy(*sales.columns[:1 + len(keys)]).agg(
        F.sum("total_sales").alias("_sales"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("_price").alias("_price_sum"), F.count("_price").alias("_price_n"),
        F.sum("_margin").alias("_margin_sum"), F.count("_margin").alias("_margin_n"),
        F.count(F.lit(1)).alias("_n_facts"),
    )


def _share(all_sales: Column) -> Column:
    return ratio_rounded(F.col("_sales") * F.lit(100), 2, all_sales, 2, 2, MONEY)


def region_totals(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    return _per_region(facts, location, product).select(
        "region", F.col("_sales").cast(MONEY).alias("total_sales"), "total_units_sold")


def avg_unit_price_by_region(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    return _per_region(facts, location, product).select(
        "region", mean_to_cents(F.col("_price_sum"), F.col("_price_n")).alias("avg_sales_per_unit"))


def avg_unit_margin(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    return _per_region(facts, location, product).select(
        "region", mean_to_cents(F.col("_margin_sum"), F.col("_margin_n")).alias("avg_margin_per_unit"))


def market_share(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    """Region sales as a 0-100 share of all stored sales; shares may total under 100."""
    return _per_region(facts, location, product).select("region", _share(total_sales_of(facts)).alias("market_share"))


def market_performance(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    """The region mart: total sales and units, mean unit price and margin, market share."""
    return region_mart(_per_region(facts, location, product), total_sales_of(facts))


def region_mart(per_region: DataFrame, all_sales: Column, *keys: str) -> DataFrame:
    """The region mart from each region's sums and the sales of all facts, with further `keys` first."""
    return per_region.select(
        *keys, "region",
        F.col("_sales").cast(MONEY).alias("total_sales"),
        "total_units_sold",
        mean_to_cents(F.col("_price_sum"), F.col("_price_n")).alias("avg_sales_per_unit"),
        mean_to_cents(F.col("_margin_sum"), F.col("_margin_n")).alias("avg_margin_per_unit"),
        _share(all_sales).alias("market_share"),
    )


def market_history(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    """The region mart as it was at the end of every day from the first to the last dated sale.

    Sales are summed per region and day first. Running totals over these few rows then give every
    day's figures, so no sale is read once per day.
    """
    dated = facts.where("invoice_date is not null")
    day = F.to_date("invoice_date").alias("day")
    daily = write_once(_per_region(dated, location, product, day), "region-days")
    totals = write_once(dated.groupBy(day).agg(F.sum("total_sales").alias("_day_sales")), "days")
    last = totals.select(F.max("day")).scalar()
    first = totals.select(F.min("day")).scalar()

    def running(c: str, window: WindowSpec) -> Column:
        return F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(c)

    # Regions appear with their first sale and stay.
    grid = daily.groupBy("region").agg(F.min("day").alias("_first")).select(
        F.col("region").alias("_region"), F.explode(F.sequence("_first", last)).alias("snapshot_date"))
    sums = [c for c in daily.columns if c not in ("region", "day")]
    to_date = grid.join(daily, F.expr("_region <=> region and snapshot_date = day"), "left").select(
        F.col("_region").alias("region"), "snapshot_date",
        *[running(c, Window.partitionBy("_region").orderBy("snapshot_date")) for c in sums])
    days = facts.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("snapshot_date"))
    all_sales = days.join(totals, F.expr("snapshot_date = day"), "left").select(
        "snapshot_date", running("_day_sales", Window.orderBy("snapshot_date")))  # one row per day
    return region_mart(to_date.join(all_sales, "snapshot_date"), F.col("_day_sales"), "snapshot_date")


def lifecycle_history(facts: DataFrame, product: DataFrame) -> DataFrame:
    """Each lifecycle stage a product entered, from when to when, going by its units sold up to then."""
    days = write_once(facts.where("invoice_date is not null").groupBy("product_id", F.to_date("invoice_date").alias("entered_on"))
                      .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units")), "product-days")
    by_day = Window.partitionBy("product_id").orderBy("entered_on")  # one row per day
    stages = days.withColumn("units_to_date", F.sum("units").over(by_day)).withColumn("lifecycle_stage", lifecycle_stage(F.col("units_to_date")))
    entered = stages.withColumn("_before", F.lag("lifecycle_stage").over(by_day)).where("not (_before <=> lifecycle_stage)")
    return entered.withColumn("left_on", F.lead("entered_on").over(by_day)).join(product, "product_id").select(
        "product_id", "product_name", "lifecycle_stage", "entered_on", "left_on", "units_to_date")


def sales_cube(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    """Sales by region, month and product with all subtotals; `grouped_by` names the columns that are not summed over.

    Facts are first summed per location, month, product and retailer, so that the eight groupings
    and the count of distinct retailers work on few rows.
    """
    few = facts.groupBy("location_id", F.trunc("invoice_date", "month").alias("month"), "product_id", "retailer_entry_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_sales").alias("sales"), F.sum("units_sold").alias("units"))
    cells = few.join(location.select("location_id", "region"), "location_id").join(product.select("product_id"), "product_id")
    keys = ["region", "month", "product_id"]
    names = [F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]
    cube = cells.cube(*keys).agg(F.concat_ws("+", *names).alias("by"), F.sum("n").alias("n_sales"),
                                 F.count_distinct("retailer_entry_id").alias("n_retailers"),
                                 F.sum("sales").cast(MONEY).alias("total_sales"), F.sum("units").alias("total_units_sold"))
    return cube.where("n_sales is not null").select(  # the grand total of no facts is no row
        F.when(F.col("by") == "", "all").otherwise(F.col("by")).alias("grouped_by"), *keys, "n_sales", "n_retailers", "total_sales", "total_units_sold")


def retailer_profitability(facts: DataFrame, retailer: DataFrame) -> DataFrame:
    """Per retailer entry with sales: sales, units, profit, margin on sales and share of all stored sales."""
    per_entry = facts.groupBy("retailer_entry_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("total_sales").alias("_sales"),
        F.sum("units_sold").alias("total_units_sold"), F.sum("operating_profit").cast(MONEY).alias("total_operating_profit"))
    return per_entry.join(retailer, "retailer_entry_id").select(
        "retailer_entry_id", "retailer_id", "retailer_name", "n_sales", F.col("_sales").cast(MONEY).alias("total_sales"),
        "total_units_sold", "total_operating_profit",
        ratio_rounded(F.col("total_operating_profit"), 2, F.col("_sales"), 2, 4, "decimal(18,4)").alias("operating_margin"),
        _share(total_sales_of(facts)).alias("market_share"))


def monthly_region_sales(facts: DataFrame, location: DataFrame) -> DataFrame:
    """Per region and month: sales, those of the month before, and those of the year so far.

    Every region has every month from the first to the last one with a located, dated sale.
    """
    dated = facts.where("invoice_date is not null").groupBy("location_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("total_sales").alias("_sales"))
    monthly = write_once(dated.join(location.select("location_id", "region"), "location_id").groupBy("region", "month")
                         .agg(F.coalesce(F.sum("_sales"), F.lit(0)).cast(MONEY).alias("total_sales")), "monthly")
    first, last = (monthly.select(pick("month")).scalar() for pick in (F.min, F.max))
    months = monthly.select("region").distinct().select(
        F.col("region").alias("_region"), F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("_month"))
    by_month = Window.partitionBy("region").orderBy("month")
    return (months.join(monthly, F.expr("region <=> _region and month = _month"), "left")
            .select(F.col("_region").alias("region"), F.col("_month").alias("month"),
                    F.coalesce("total_sales", F.lit(0)).cast(MONEY).alias("total_sales"))
            .select("*", F.lag("total_sales").over(by_month).alias("previous_month_sales"),
                    F.sum("total_sales").over(Window.partitionBy("region", F.year("month")).orderBy("month"))
                    .cast(MONEY).alias("year_to_date_sales")))


def market_snapshot(facts: DataFrame, location: DataFrame, product: DataFrame, snapshot_date: str,
                    history: DataFrame | None = None) -> DataFrame:
    """The region mart stamped with its snapshot date, ids continuing after the stored history."""
    return dated_snapshot(market_performance(facts, location, product), snapshot_date, history)


def dated_snapshot(mart: DataFrame, snapshot_date: str, history: DataFrame | None = None) -> DataFrame:
    """A region mart as the snapshot of a date.

    Ids continue after the other dates' rows, so rerunning a date reproduces its rows exactly.
    """
    day = F.to_date(F.lit(snapshot_date))
    mart = mart.withColumn("snapshot_date", day)
    others = history.where(~F.col("snapshot_date").eqNullSafe(day)) if history is not None else None
    start = next_id_after(others, "market_performance_id") if others is not None else 1
    numbered = with_consecutive_ids(mart, ["region"], "market_performance_id", start=start)
    return numbered.select("market_performance_id", "region", *MART_MEASURES, "snapshot_date")


def daily_sales(facts: DataFrame) -> DataFrame:
    """Sales per calendar date of every fact; null dates form one group; no row for days without sales."""
    return (facts.groupBy(F.to_date("invoice_date").alias("sale_date"))
            .agg(F.sum("total_sales").cast(MONEY).alias("total_daily_sales")))


def product_lifecycle_view(mart: DataFrame, product: DataFrame) -> DataFrame:
    """The product lifecycle and profitability view: the product mart with product names."""
    return mart.join(product.select("product_id", "product_name"), "product_id").select(*LIFECYCLE_VIEW_COLUMNS)


def market_penetration_view(history: DataFrame, include_history: bool = False) -> DataFrame:
    """Region and the five measures of the latest snapshot, or of every snapshot."""
    rows = history if include_history else history.where(
        F.col("snapshot_date") == history.select(F.max("snapshot_date")).scalar())
    return rows.select("region", *MART_MEASURES)


def _coverage(per_group: DataFrame) -> DataFrame:
    return per_group.agg(F.sum(F.col("_sales").cast(MONEY)).cast(MONEY).alias("total_sales"),
                         F.coalesce(F.sum("_n_facts"), F.lit(0)).cast("long").alias("n_facts"))


def product_coverage(facts: DataFrame, product: DataFrame) -> DataFrame:
    """The product mart's total sales and the number of facts its join keeps, as one row."""
    return _coverage(_per_product(facts, product))


def region_coverage(facts: DataFrame, location: DataFrame, product: DataFrame) -> DataFrame:
    """The region mart's total sales and the number of facts its joins keep, as one row."""
    return _coverage(_per_region(facts, location, product))


def daily_coverage(facts: DataFrame) -> DataFrame:
    """The daily summary's total sales and the number of facts it covers (all of them), as one row."""
    per_day = facts.groupBy(F.to_date("invoice_date").alias("sale_date")).agg(
        F.sum("total_sales").alias("_sales"), F.count(F.lit(1)).alias("_n_facts"))
    return _coverage(per_day)
