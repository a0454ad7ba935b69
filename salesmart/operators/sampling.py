"""Seeded, reproducible sampling of the cleaned feed.

Every draw orders rows by a key that depends only on the seed and the row's src_order
(`salesmart.functions.draws.draw_key`), so results are the same for any partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.draws import DEFAULT_SEED, draw_key
from salesmart.operators.dedup import dedup_keep_first, first_row_per_group
from salesmart.operators.numbering import data_partitions, with_consecutive_ids
from salesmart.schemas import STRATUM
from salesmart.session import write_once

DEFAULT_MIN_ROWS = 500

DRAW_RANK = "draw_rank"
SAMPLE_PART = "sample_part"  # 0: one row per stratum, 1: rows added to reach the floor


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def stratified_sample(clean: DataFrame, strata: list[str] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """One seeded row from every stratum whose parts are all present.

    The chosen row has the smallest draw key of its stratum, then the smallest src_order: the
    smallest key is a map-side combined hash aggregate, the rows holding it are kept by a
    semi-join on (stratum, key), and the rare ties go to the first-row rule. A hot stratum never
    gathers in one task.
    """
    strata = strata or STRATUM
    keyed = clean.where(all_present(strata)).withColumn("_draw", draw_key(seed, F.col("src_order")))
    best = write_once(keyed.groupBy(*strata).agg(F.min("_draw").alias("_draw")), "strata")
    holders = keyed.join(best, [*strata, "_draw"], "left_semi")
    return first_row_per_group(holders, strata).select(*clean.columns)


def unsampled_rows(clean: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows of `clean` whose src_order the sample did not take; matched by id, never by value."""
    return clean.join(sample.select("src_order"), "src_order", "left_anti")


def draw_rows(pool: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, |pool|) distinct rows drawn without replacement, with their DRAW_RANK 1..n.

    Only (draw key, src_order) pairs are ranked, by ranges of the key over all tasks, so any n will
    do. The n chosen pairs are written and fetch their rows by src_order.
    """
    keys = pool.select("src_order", draw_key(seed, F.col("src_order")).alias("_draw"))
    ranked = with_consecutive_ids(keys, ["_draw", "src_order"], DRAW_RANK, partitions=data_partitions(pool))
    chosen = ranked.where(F.col(DRAW_RANK) <= n).select("src_order", DRAW_RANK)
    return pool.join(write_once(chosen, "draw"), "src_order").select(*pool.columns, DRAW_RANK)


def sample_exact_n(pool: DataFrame, n: int = DEFAULT_MIN_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, |pool|) seeded rows of the pool, unchanged."""
    return draw_rows(pool, n, seed).drop(DRAW_RANK)


def top_up(base: DataFrame, clean: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """`base` plus seeded rows of `clean` not in it, until there are `min_rows` or none are left.

    A floor, never a cap: a base of that size is left alone, and no pool is built.
    Output adds SAMPLE_PART (0 base, 1 added) and DRAW_RANK.
    """
    tagged = base.withColumn(SAMPLE_PART, F.lit(0)).withColumn(DRAW_RANK, F.lit(None).cast("long"))
    needed = min_rows - base.count()
    if needed <= 0:
        return tagged
    return tagged.unionByName(draw_rows(unsampled_rows(clean, base), needed, seed).withColumn(SAMPLE_PART, F.lit(1)))


def representative_sample(clean: DataFrame, dedup: DataFrame | None = None, strata: list[str] | None = None,
                          min_rows: int = DEFAULT_MIN_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The load's sample: the first row of each full stratum, topped up to at least `min_rows`."""
    strata = strata or STRATUM
    dedup = dedup if dedup is not None else dedup_keep_first(clean, strata)
    return top_up(dedup.where(all_present(strata)), clean, min_rows, seed)


def load_order_key(strata: list[str] | None = None) -> Column:
    """The order in which a sample's rows are loaded: base rows by stratum, then added rows by draw.

    Strings compare by code point, as Spark orders UTF-8 text byte-wise.
    """
    strata = strata or STRATUM
    in_base = F.col(SAMPLE_PART) == 0
    return F.struct(F.col(SAMPLE_PART), *[F.when(in_base, F.col(c)).alias(c) for c in strata],
                    F.col(DRAW_RANK), F.col("src_order"))
