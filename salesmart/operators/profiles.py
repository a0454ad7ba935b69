"""Typical sales and active retailers of any period, from sketches stored once per region and day.

Neither a median nor a count of distinct retailers can be added up over days, but sketches of them
can be merged. A period of any length is then answered from a few small rows for each of its days,
without reading a sale again, and new sales only add sketches of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rounding import cents_of
from salesmart.schemas import MONEY

# Size of a sketch of amounts. A quantile's rank is off by less than one percent of the sales, almost always.
AMOUNTS_K = 400


def daily_sketches(facts: DataFrame, location: DataFrame) -> DataFrame:
    """Per region and day: the number of sales, and sketches of their retailers and amounts.

    Sales without a date or a known location take no part; those in a location without a region
    share a null region.
    """
    located = facts.where("invoice_date is not null").join(location.select("location_id", "region"), "location_id")
    return located.groupBy("region", F.to_date("invoice_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.hll_sketch_agg("retailer_entry_id").alias("retailers"),
        F.kll_sketch_agg_bigint(cents_of(F.col("total_sales")), AMOUNTS_K).alias("amounts"))


def merged_profile(sketches: DataFrame, *keys: str) -> DataFrame:
    """What the sketches of each group tell: sales, distinct retailers, and the median and 90th percentile amount.

    Several sketches of one day, from sales that came in later, count together. Amounts are null
    where no sale has one.
    """
    def amount_at(rank: float) -> Column:
        found = F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank))
        return F.when(F.kll_sketch_get_n_bigint("amounts") > 0, (found.cast("decimal(20,0)") / 100).cast(MONEY))

    merged = sketches.groupBy(*keys).agg(F.sum("n_sales").alias("n_sales"), F.hll_union_agg("retailers").alias("retailers"),
                                         F.kll_merge_agg_bigint("amounts").alias("amounts"))
    return merged.select(*keys, "n_sales", F.hll_sketch_estimate("retailers").alias("n_retailers"),
                         amount_at(0.5).alias("median_sale"), amount_at(0.9).alias("high_sale"))


def trailing_months(sketches: DataFrame, months: int) -> DataFrame:
    """Each region's profile over the `months` months that end with each month, up to the last one with sales."""
    sold_in = F.trunc("sale_date", "month")
    last = sketches.select(F.max(sold_in)).scalar()
    spread = sketches.withColumn("month", F.explode(F.array(*[F.add_months(sold_in, i).alias("month") for i in range(months)])))
    return merged_profile(spread.where(F.col("month") <= last), "region", "month")
