"""The warehouse: typed Parquet tables under one root folder.

Parquet tables accept appends and whole overwrites but no row-level updates, so an upsert is
written in full beside the old table and then swapped in by renaming. A crash before the swap
leaves the old table, and one during it is mended by the next read. Dimensions are written before
the facts that refer to them, so an interrupted load leaves no fact with a dangling key.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, Row, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas

# Named views the warehouse registers over its stored tables.
PRODUCT_LIFECYCLE_VIEW = "product_lifecycle_profitability"
MARKET_PENETRATION_VIEW = "market_penetration_sales_performance"

TABLE_SCHEMAS = {**schemas.WAREHOUSE_TABLES, "daily_sales_summary": schemas.DAILY_SALES_SUMMARY}
# Tables that some jobs keep beside those that every warehouse has.
SIDE_TABLES = schemas.SIDE_TABLES

# What the daily summary's upkeep has stored beside the tables.
UPKEEP_TABLES = ("daily_sales_increments", "daily_sales_covered_batches", "appended_sales_batches")


def batch_measures() -> list[Column]:
    """What tells a batch of sales from others: its row count and an order-free hash of its transaction ids."""
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("transaction_id").cast("decimal(38,0)")).alias("h")]


def batch_id(measured: Row | dict) -> str:
    return f"n{measured['n']}-h{measured['h'] or 0}"


def _schema(name: str):
    return TABLE_SCHEMAS.get(name) or SIDE_TABLES[name]


class Warehouse:
    """The star schema, marts and daily summary stored as Parquet folders under `root`.

    A table whose folder does not exist yet reads as empty. `seeds` names existing Parquet
    tables that warehouse tables start from: a table is its seed plus the rows appended since, until
    it is replaced, so appending to a stored table copies none of it.
    """

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._views = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def reset(self) -> "Warehouse":
        """Create every table empty, with its declared schema (drop and recreate)."""
        self.seeds.clear()
        for name in (*UPKEEP_TABLES, *SIDE_TABLES):  # moved out of the way: they belong to the old facts
            if self.has_folder(name):
                self._rename(self.path(name), self._staging_path(name))
        for name, schema in TABLE_SCHEMAS.items():
            empty = self.spark.createDataFrame([], schema)
            self._writer(name, empty).mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))
        self._refresh_views()
        return self

    def _read_path(self, path: str, name: str) -> DataFrame | None:
        schema = _schema(name)
        if not self._exists(path):
            return None
        return self.spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])

    def _own(self, name: str) -> DataFrame | None:
        found = self._read_path(self.path(name), name)
        # A finished new version without a live table: the swap was interrupted.
        if found is None and self._exists(f"{self._next_path(name)}/_SUCCESS"):
            self._rename(self._next_path(name), self.path(name))
            found = self._read_path(self.path(name), name)
        return found

    def _next_path(self, name: str) -> str:
        return f"{self.root}/_next/{name}"

    def has_folder(self, name: str) -> bool:
        return self._exists(self.path(name))

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), hadoop_path

    def _exists(self, path: str) -> bool:
        files, found = self._file_system(path)
        return files.exists(found)

    def _rename(self, source: str, target: str) -> None:
        files, old = self._file_system(source)
        _, new = self._file_system(target)
        files.mkdirs(new.getParent())
        if not files.rename(old, new):
            raise OSError(f"could not rename {source} to {target}")

    def read(self, name: str) -> DataFrame:
        """A stored table, read with its declared schema and columns in declared order."""
        seeded = self._read_path(self.seeds[name], name) if name in self.seeds else None
        parts = [part for part in (seeded, self._own(name)) if part is not None]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], _schema(name))

    def materialize(self, name: str) -> None:
        """Give a seeded table a folder that holds all of its rows, for readers of the folder itself."""
        if name in self.seeds:
            self.replace(name, self.read(name))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _schema(name).fields])

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """A writer of the table's declared columns; the region history is stored by date."""
        writer = self._conform(name, df).write
        return writer.partitionBy("snapshot_date") if name == "market_performance" else writer

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table; nothing is checked for duplicates.

        A batch of sales is noted by its transaction ids, so that a later rebuild knows what it covers.
        """
        if name == "sales_transaction":
            noted = Observation(f"batch_{uuid.uuid4().hex[:8]}")
            df = df.observe(noted, *batch_measures())
        self._writer(name, df).mode("append").parquet(self.path(name))
        if name == "sales_transaction":
            self.spark.createDataFrame([(batch_id(noted.get),)], "batch_id string").write.mode("append").parquet(self.path(UPKEEP_TABLES[2]))
        self._refresh_views()

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows.

        The old table, which `df` may be reading, stays complete until the new one is. It then
        moves to the staging folder.
        """
        if self._own(name) is None:
            self._writer(name, df).mode("overwrite").parquet(self.path(name))
        else:
            self._writer(name, df).mode("overwrite").parquet(self._next_path(name))
            self._rename(self.path(name), self._staging_path(name))
            self._rename(self._next_path(name), self.path(name))
        self.seeds.pop(name, None)
        self._refresh_views()

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions `df` holds rows for; other partitions stay untouched.

        As with `replace`, rows are staged first only when the table has its own folder already.
        """
        self.materialize(name)
        if self._own(name) is None:
            self._conform(name, df).write.mode("overwrite").partitionBy(partition_col).parquet(self.path(name))
        else:
            staged = self._staging_path(name)
            self._conform(name, df).write.mode("overwrite").partitionBy(partition_col).parquet(staged)
            (self.spark.read.schema(_schema(name)).parquet(staged).write
             .option("partitionOverwriteMode", "dynamic").mode("overwrite")
             .partitionBy(partition_col).parquet(self.path(name)))
        self._refresh_views()

    def _refresh_views(self) -> None:
        """A view keeps the files it was registered with, so it is registered again after a write."""
        if self._views:
            self.register_views()

    def stage(self, label: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage.

        Later steps then read the written rows instead of recomputing them, and a lost executor
        costs a reread of shared storage rather than a rerun of the whole chain.
        """
        staged = self._staging_path(label)
        df.write.mode("overwrite").parquet(staged)
        return self.spark.read.schema(df.schema).parquet(staged)

    def register_views(self) -> None:
        """Register each table and the two reporting views as named temporary views, current after every write."""
        self._views = True
        for name in TABLE_SCHEMAS:
            self.read(name).createOrReplaceTempView(name)
        from salesmart.operators.marts import market_penetration_view, product_lifecycle_view

        product_lifecycle_view(self.read("product_analytics"), self.read("product")) \
            .createOrReplaceTempView(PRODUCT_LIFECYCLE_VIEW)
        market_penetration_view(self.read("market_performance")) \
            .createOrReplaceTempView(MARKET_PENETRATION_VIEW)
