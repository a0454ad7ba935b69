"""Periods answered from merged sketches against the sales themselves, and products that sell together."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.operators import profiles
from salesmart.schemas import MONEY


def sales(spark, rows):
    columns = "location_id long, day string, product_id long, retailer_entry_id long, amount string"
    return spark.createDataFrame(rows, columns).withColumns({"invoice_date": F.to_timestamp("day"), "total_sales": F.col("amount").cast(MONEY)})


def test_sales_without_amounts_or_retailers(spark):
    location = spark.createDataFrame([(1, "West"), (2, None)], "location_id long, region string")
    rows = [(1, "2021-01-31", 1, None, None), (2, "2021-01-01", 1, 5, "2.00"), (2, "2021-01-02", 1, 5, "-3.00"), (3, "2021-01-01", 1, 1, "1"),
            (1, None, 1, 1, "1")]
    found = profiles.merged_profile(profiles.daily_sketches(sales(spark, rows), location), "region").collect()
    assert {(r.region, r.n_sales, r.n_retailers, r.median_sale and int(r.median_sale)) for r in found} == {("West", 1, 0, None), (None, 2, 1, -3)}
