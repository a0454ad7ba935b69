"""Declared schemas: the raw feed as text and the typed warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MARGIN = T.DecimalType(5, 2)
PERCENT_FRACTION = T.DecimalType(12, 6)

# Feed columns as delivered, after the CSV header has been mapped to snake case.
FEED_TEXT_COLUMNS = [
    "retailer", "retailer_id", "invoice_date", "region", "state", "city", "product",
    "price_per_unit", "units_sold", "total_sales", "operating_profit", "operating_margin",
    "sales_method",
]

# CSV header of a feed file and the feed column each one fills.
CSV_HEADER_TO_FEED = {
    "Retailer": "retailer",
    "Retailer ID": "retailer_id",
    "Invoice Date": "invoice_date",
    "Region": "region",
    "State": "state",
    "City": "city",
    "Product": "product",
    "Price per Unit": "price_per_unit",
    "Units Sold": "units_sold",
    "Total Sales": "total_sales",
    "Operating Profit": "operating_profit",
    "Operating Margin": "operating_margin",
    "Sales Method": "sales_method",
}

FEED_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS]
)

# Feed header names and the warehouse names they take; every other column keeps its name.
FEED_RENAMES = {"retailer": "retailer_name", "product": "product_name"}

CLEAN_FEED = T.StructType([
    T.StructField("src_order", T.LongType(), False),
    T.StructField("retailer_id", T.LongType(), True),
    T.StructField("retailer_name", T.StringType(), True),
    T.StructField("invoice_date", T.DateType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("price_per_unit", MONEY, True),
    T.StructField("units_sold", T.LongType(), True),
    T.StructField("total_sales", MONEY, True),
    T.StructField("operating_profit", MONEY, True),
    T.StructField("operating_margin", MARGIN, True),
    T.StructField("sales_method", T.StringType(), True),
])
CLEAN_FEED_COLUMNS = [f.name for f in CLEAN_FEED.fields]

RETAILER = T.StructType([
    T.StructField("retailer_entry_id", T.LongType(), False),
    T.StructField("retailer_id", T.LongType(), True),
    T.StructField("retailer_name", T.StringType(), True),
])

PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("price_per_unit", MONEY, True),
])

LOCATION = T.StructType([
    T.StructField("location_id", T.LongType(), False),
    T.StructField("region", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
])

SALES_TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("retailer_entry_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("location_id", T.LongType(), True),
    T.StructField("invoice_date", T.TimestampNTZType(), True),
    T.StructField("units_sold", T.LongType(), True),
    T.StructField("total_sales", MONEY, True),
    T.StructField("operating_profit", MONEY, True),
    T.StructField("operating_margin", MARGIN, True),
    T.StructField("sales_method", T.StringType(), True),
])
FACT_COLUMNS = [f.name for f in SALES_TRANSACTION.fields]

PRODUCT_ANALYTICS = T.StructType([
    T.StructField("product_analytics_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("date_first_sold", T.DateType(), True),
    T.StructField("total_units_sold", T.LongType(), True),
    T.StructField("total_sales", MONEY, True),
    T.StructField("total_profit", MONEY, True),
    T.StructField("avg_unit_price", MONEY, True),
    T.StructField("avg_unit_cost", MONEY, True),
    T.StructField("lifecycle_stage", T.StringType(), True),
])

MARKET_PERFORMANCE = T.StructType([
    T.StructField("market_performance_id", T.LongType(), False),
    T.StructField("region", T.StringType(), True),
    T.StructField("total_sales", MONEY, True),
    T.StructField("total_units_sold", T.LongType(), True),
    T.StructField("avg_sales_per_unit", MONEY, True),
    T.StructField("avg_margin_per_unit", MONEY, True),
    T.StructField("market_share", MONEY, True),
    T.StructField("snapshot_date", T.DateType(), True),
])

DAILY_SALES_SUMMARY = T.StructType([
    T.StructField("sale_date", T.DateType(), True),
    T.StructField("total_daily_sales", MONEY, True),
])

# The warehouse tables, in the order a reset creates them and a load writes them.
WAREHOUSE_TABLES = {
    "retailer": RETAILER,
    "product": PRODUCT,
    "location": LOCATION,
    "sales_transaction": SALES_TRANSACTION,
    "product_analytics": PRODUCT_ANALYTICS,
    "market_performance": MARKET_PERFORMANCE,
}

# The price of a product from one day to another; the last price has no last day yet.
PRICE_HISTORY = T.StructType([
    T.StructField("product_name", T.StringType(), True),
    T.StructField("price_per_unit", MONEY, True),
    T.StructField("first_day", T.DateType(), True),
    T.StructField("last_day", T.DateType(), True),
])

# Delivered files by the load run that took them; transaction ids from the first one on are the run's.
LOADED_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("loaded_in_run", T.LongType(), True),
    T.StructField("n_lines", T.LongType(), True),
    T.StructField("n_facts", T.LongType(), True),
    T.StructField("loaded_sales", MONEY, True),
])
LOAD_RUNS = T.StructType([
    T.StructField("run", T.LongType(), True),
    T.StructField("first_transaction_id", T.LongType(), True),
])

# Sums that the marts are made of, so that changed sales can be added to and taken from them exactly.
_SUMS = [T.StructField("n_facts", T.LongType(), True), T.StructField("sales", T.DecimalType(38, 2), True),
         T.StructField("n_sales", T.LongType(), True), T.StructField("units", T.LongType(), True), T.StructField("n_units", T.LongType(), True),
         T.StructField("price", T.DecimalType(38, 0), True), T.StructField("n_price", T.LongType(), True)]
PRODUCT_DAY_SUMS = T.StructType([T.StructField("product_id", T.LongType(), True), T.StructField("sale_date", T.DateType(), True), *_SUMS])
LOCATION_SUMS = T.StructType([T.StructField("location_id", T.LongType(), True), *_SUMS,
                              T.StructField("margin", T.DecimalType(38, 0), True), T.StructField("n_margin", T.LongType(), True)])

# Sketches of the sales of one region and day; a day has several rows when sales came in later.
DAILY_SALE_SKETCHES = T.StructType([
    T.StructField("region", T.StringType(), True),
    T.StructField("sale_date", T.DateType(), True),
    T.StructField("n_sales", T.LongType(), True),
    T.StructField("retailers", T.BinaryType(), True),
    T.StructField("amounts", T.BinaryType(), True),
])

SIDE_TABLES = {"price_history": PRICE_HISTORY, "loaded_files": LOADED_FILES, "load_runs": LOAD_RUNS,
               "product_day_sums": PRODUCT_DAY_SUMS, "location_sums": LOCATION_SUMS,
               "daily_sale_sketches": DAILY_SALE_SKETCHES}

STRATUM = ["sales_method", "region", "state", "product_name"]
COARSE_STRATUM = ["sales_method", "region", "state"]
RETAILER_KEY = ["retailer_id", "retailer_name"]
PRODUCT_KEY = ["product_name"]
LOCATION_KEY = ["city", "state", "region"]
