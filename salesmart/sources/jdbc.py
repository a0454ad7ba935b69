"""Copying the stored star into an external relational database over JDBC, and checking it.

The database must already run and be reachable; its driver jar must be on Spark's class path.
Tables are created first, empty and with the warehouse's column types, then filled by parallel
batched appends, one connection per partition, and finally verified by counts and a sales
total that the database computes itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the star's tables in the external database, matching the warehouse schemas. Text
# columns are left to the database's own type for text of any length.
COLUMN_TYPES = {
    "retailer": "retailer_entry_id BIGINT, retailer_id BIGINT",
    "product": "product_id BIGINT, price_per_unit DECIMAL(18,2)",
    "location": "location_id BIGINT",
    "sales_transaction": ("transaction_id BIGINT, retailer_entry_id BIGINT, product_id BIGINT, location_id BIGINT, "
                          "invoice_date TIMESTAMP, units_sold BIGINT, total_sales DECIMAL(18,2), "
                          "operating_profit DECIMAL(18,2), operating_margin DECIMAL(5,2)"),
}
STAR_ORDER = ["retailer", "product", "location", "sales_transaction"]


def _writer(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int, partitions: int):
    return (df.write.format("jdbc").option("url", url).option("dbtable", table)
            .option("createTableColumnTypes", COLUMN_TYPES[table])
            .option("batchsize", batch_size).option("numPartitions", partitions)
            .options(**properties))


def export_star(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                batch_size: int = 10_000, partitions: int = 8) -> None:
    """Create the four tables, then append each DataFrame unchanged, dimensions before facts."""
    for name in STAR_ORDER:
        _writer(tables[name].limit(0), url, name, properties, batch_size, partitions).mode("append").save()
    for name in STAR_ORDER:
        _writer(tables[name], url, name, properties, batch_size, partitions).mode("append").save()


def read_back_counts(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """(table_name, n_rows, total_sales) as the database counts them; sales only for the facts."""
    parts = []
    for name in STAR_ORDER:
        total = "SUM(total_sales)" if name == "sales_transaction" else "NULL"
        query = f"SELECT COUNT(*) AS n_rows, {total} AS total_sales FROM {name}"
        df = spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()
        parts.append(df.select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
                               F.col("total_sales").cast("decimal(18,2)").alias("total_sales")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
