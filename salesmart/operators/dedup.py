"""First row per group, distinct keys and null-key filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import RETAILER_KEY, STRATUM
from salesmart.session import write_once


def first_row_per_group(df: DataFrame, keys: list[str], order_col: str = "src_order") -> DataFrame:
    """Keep, per distinct `keys` (null equal to null), the row with the smallest `order_col`.

    `order_col` must be unique. The smallest value per group is a hash aggregate combined
    map-side, so a key holding a third of the rows shrinks to one row per task before the
    shuffle. These values, one number per group, are written first, so that Spark knows their size:
    it broadcasts them while they are few, and the rows stay where they are.
    """
    firsts = write_once(df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col), "firsts")
    return df.join(firsts, order_col, "left_semi").select(*df.columns)


def dedup_keep_first(clean: DataFrame, strata: list[str] | None = None) -> DataFrame:
    """The first row in file order of each stratum, compared exactly; null parts form groups."""
    return first_row_per_group(clean, strata or STRATUM)


def distinct_keys(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct key tuples, nulls included and equal to each other."""
    return df.select(*(cols or RETAILER_KEY)).distinct()


def drop_null_keys(clean: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """src_order and the key columns of rows whose key parts are all present."""
    cols = cols or RETAILER_KEY
    return clean.select("src_order", *cols).dropna(subset=cols)
