"""Consecutive integer ids in a given order, computed without funnelling rows into one task.

`row_number()` over an unpartitioned window sends every row to a single task. Here the rows are
range-partitioned on the order key (sampled bounds split even a hot key range), sorted within each
partition and written once, as Parquet, under the cluster's shared checkpoint folder; the only
global step is a running sum over one count per partition, a table whose size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

_TIE = "_numbering_tie"
_PART = "_numbering_part"
_ROW = "_numbering_row"
_OFFSET = "_numbering_offset"


def with_consecutive_ids(df: DataFrame, order_cols: list[str], id_col: str,
                         start: int | Column = 1, partitions: int | None = None,
                         prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add `id_col` numbering the rows start, start+1, ... ascending by `order_cols`.

    `partitions` fixes the number of ranges; pass it for tables that grow with the data (see
    `data_partitions`), and leave it out for small ones, whose ranges adaptive execution merges.

    Rows that tie on `order_cols` get distinct ids in an arbitrary order among themselves; they
    are split across partitions by a per-row tiebreak, so a group of equal keys holding a large
    share of the rows still spreads over many tasks. The result does not depend on how the
    input is partitioned. `start` may be a scalar Column, such as a stored maximum plus one.
    `prepare` is a row-by-row step (no filter) that runs on the ranges before they are written, for
    work that should spread over them and whose result later steps read.
    """
    spark = df.sparkSession
    keys = [*order_cols, _TIE]
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    # Without a fixed count, adaptive execution may merge neighbouring ranges to fit the data;
    # merged ranges stay contiguous, so the order across partitions is kept.
    ranged = (keyed.repartitionByRange(partitions, *keys) if partitions else keyed.repartitionByRange(*keys)) \
        .sortWithinPartitions(*keys)
    # The partition index and the row's place within it, written once and read back, so that the
    # counts and the numbering below see the same placement, and a lost executor rereads files.
    placed_path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/numbering-{uuid.uuid4().hex}"
    placed = ranged.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW))
    (prepare(placed) if prepare else placed).write.parquet(placed_path)
    placed = spark.read.parquet(placed_path)
    counts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (placed.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (start_col + F.col(_OFFSET) + within).cast("long"))
            .drop(_TIE, _PART, _ROW, _OFFSET))


def next_id_after(stored: DataFrame, id_col: str) -> Column:
    """A scalar Column: one more than the largest stored id, or 1 for an empty table."""
    return F.coalesce(stored.select(F.max(id_col)).scalar(), F.lit(0)) + F.lit(1)


def data_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, for numbering a table that grows with the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
