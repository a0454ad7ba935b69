"""Helpers shared by the corpus operators: written intermediate tables and connected components."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import scratch_root


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor costs a reread of shared storage), gives Spark the
    table's true size for choosing joins, and lets it split skewed partitions of a later join.
    """
    path = scratch_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW_KEY = ["_file", "_row"]


def with_row_key(df: DataFrame) -> DataFrame:
    """`df` with ROW_KEY, which tells its rows apart however often it is read, also those that are equal.

    Rows read from Parquet files are known by their place in them. Others are written once.
    """
    try:
        keyed = df.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
        # A join or explode repeats the place of a row.
        if keyed.groupBy(*ROW_KEY).count().where("count > 1 or _row is null").isEmpty():
            return keyed
    except AnalysisException:
        pass
    return materialize(df.withColumns({"_file": F.lit(0).cast("long"), "_row": F.monotonically_increasing_id()}), "rows")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones. Each step is an aggregate and a join against
    a written table, so a node with very many links is split over tasks, and only a row count
    and a checksum reach the driver.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def smallest(pairs: DataFrame) -> DataFrame:
        lows = materialize(pairs.groupBy("a").agg(F.min("b").alias("low")), "components")
        return pairs.join(lows, "a")

    links, before = materialize(ordered(edges), "components"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = materialize(ordered(larger), "components")
        smaller = smallest(larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = materialize(ordered(smaller), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def merged_ranges(ranges: str) -> Column:
    """A SQL list of (start, stop) structs as sorted ranges that neither overlap nor touch."""
    return F.expr(f"""aggregate(array_sort({ranges}), cast(array() as array<struct<start: int, stop: int>>),
        (done, x) -> if(size(done) > 0 and x.start <= element_at(done, -1).stop,
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                'stop', greatest(element_at(done, -1).stop, x.stop)))),
            concat(done, array(x))))""")
