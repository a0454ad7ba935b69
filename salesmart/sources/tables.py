"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart import schemas

# Declared schemas of the stored tables a data folder holds, keyed by table name.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "feed_rows": schemas.FEED_ROWS,
    "retailer_dim": schemas.RETAILER,
    "product_dim": schemas.PRODUCT,
    "location_dim": schemas.LOCATION,
    "sale_facts": schemas.SALES_TRANSACTION,
    "new_sale_facts": schemas.SALES_TRANSACTION,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one stored table with its declared schema; Parquet binds the columns by name.

    Selecting `columns` here lets the scan read only those columns.
    """
    reader = spark.read
    if name in STORED_SCHEMAS:
        reader = reader.schema(STORED_SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
