"""Product prices over time: their history, profit at the price of the day, and amounts that were misread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import MONEY
from salesmart.session import write_once

# How many times its expected value an amount may reach before it looks misread.
SUSPICIOUS_TIMES = 5


def price_history(clean: DataFrame) -> DataFrame:
    """(product_name, price_per_unit, first_day, last_day): each price holds until the name's next date with one.

    On a date with several prices the last line in file order counts. Names are compared exactly.
    """
    priced = clean.where("product_name is not null and invoice_date is not null and price_per_unit is not null")
    daily = priced.groupBy("product_name", F.col("invoice_date").alias("first_day")).agg(
        F.max_by("price_per_unit", "src_order").alias("price_per_unit"))
    following = F.lead("first_day").over(Window.partitionBy("product_name").orderBy("first_day"))  # one row per day
    return daily.select("product_name", "price_per_unit", "first_day", F.date_sub(following, 1).alias("last_day"))


def profit_at_valid_price(facts: DataFrame, product: DataFrame, history: DataFrame) -> DataFrame:
    """Per product: sales less units at the price valid on each sale's day, and how many sales lacked one.

    Those take the product's stored price. Sales are summed per product and day first. Their days
    and the first days of prices are then put in one order, in which the last price before a day is
    the valid one: no sale is compared with more than one price.
    """
    daily = facts.groupBy("product_id", F.to_date("invoice_date").alias("day")).agg(
        F.sum("total_sales").alias("sales"), F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("n"))
    sold = daily.join(product, "product_id").select("product_name", "day", F.lit(1).alias("is_sale"), F.lit(None).cast(MONEY).alias("price"),
                                                    "product_id", F.col("price_per_unit").alias("stored"), "sales", "units", "n")
    changes = history.select("product_name", F.col("first_day").alias("day"), F.lit(0).alias("is_sale"), F.col("price_per_unit").alias("price"))
    order = Window.partitionBy("product_name").orderBy("day", "is_sale").rowsBetween(Window.unboundedPreceding, 0)
    valued = (sold.unionByName(changes, allowMissingColumns=True).withColumn("valid", F.last("price", ignorenulls=True).over(order))
              .where("is_sale = 1").withColumn("cost", F.col("units") * F.coalesce("valid", "stored")))
    return valued.groupBy("product_id", "product_name").agg(
        F.sum("sales").cast(MONEY).alias("total_sales"), (F.sum("sales") - F.sum("cost")).cast(MONEY).alias("total_profit"),
        F.sum(F.when(F.col("valid").isNull(), F.col("n")).otherwise(0)).alias("n_stored_price"))


def usual_prices(clean: DataFrame) -> DataFrame:
    """(product_name, usual_price): the smallest price that at least half of the name's priced rows don't exceed."""
    counts = write_once(clean.where("product_name is not null and price_per_unit is not null")
                        .groupBy("product_name", "price_per_unit").count(), "prices")
    upwards = Window.partitionBy("product_name").orderBy("price_per_unit")  # one row per distinct price
    ranked = counts.withColumns({"_up_to": F.sum("count").over(upwards), "_all": F.sum("count").over(Window.partitionBy("product_name"))})
    return ranked.where("2 * _up_to >= _all").groupBy("product_name").agg(F.min("price_per_unit").alias("usual_price"))


def misread_amounts(clean: DataFrame, times: int = SUSPICIOUS_TIMES) -> DataFrame:
    """Amounts more than `times` what the product's usual price and the units sold make likely."""
    usual = write_once(usual_prices(clean), "usual-prices")
    whole = F.col("units_sold") * F.col("usual_price")
    expected = {"price_per_unit": F.col("usual_price"), "total_sales": whole, "operating_profit": whole}
    amounts = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("amount"), value.cast("decimal(38,2)").alias("expected"))
                        for name, value in expected.items()])
    return (clean.join(usual, "product_name").select("src_order", F.inline(amounts)).where("expected > 0")
            .where(F.abs("amount") > F.col("expected") * times)
            .select("src_order", "column_name", "amount", F.col("expected").cast(MONEY).alias("expected_amount")))
