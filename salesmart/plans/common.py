"""Inputs shared by the runnable jobs: the feed, the stored tables and scratch warehouses.

A data folder holds the raw feed (`feed_rows`), the stored dimensions (`retailer_dim`,
`product_dim`, `location_dim`), the stored facts (`sale_facts`) and facts appended later
(`new_sale_facts`), one Parquet table each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.cleaning import clean_lines, ingest_feed
from salesmart.operators.dedup import dedup_keep_first
from salesmart.operators.sampling import DRAW_RANK, SAMPLE_PART, all_present, load_order_key, representative_sample
from salesmart.schemas import CLEAN_FEED_COLUMNS, STRATUM
from salesmart.session import ensure_checkpoint_dir, scratch_root, write_once
from salesmart.sources.feed import read_feed_table
from salesmart.sources.tables import read_table, table_path
from salesmart.sources.warehouse import Warehouse


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_feed_table(spark, table_path(data_dir, "feed_rows"))


def ingested_feed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return ingest_feed(raw_feed(spark, data_dir), columns)


def cleaned_feed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The typed feed, or only some of its raw `columns`."""
    return clean_lines(raw_feed(spark, data_dir), columns).drop("file_name")


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


@dataclass
class FirstLoadSample:
    """The sample a first load takes: S = B plus A, and the deduplicated feed D."""

    clean: DataFrame
    dedup: DataFrame
    sample: DataFrame  # with SAMPLE_PART and DRAW_RANK

    @property
    def rows(self) -> DataFrame:
        return self.sample.select(*CLEAN_FEED_COLUMNS)

    @property
    def added(self) -> DataFrame:
        return self.sample.where(F.col(SAMPLE_PART) == 1).select(*CLEAN_FEED_COLUMNS)

    @property
    def retailer_rows(self) -> DataFrame:
        """The rows retailers come from: the deduplicated feed and the added rows."""
        return self.dedup.unionByName(self.added)

    @property
    def load_order(self):
        return load_order_key()


def first_load_sample(spark: SparkSession, data_dir: str) -> FirstLoadSample:
    clean = cleaned_feed(spark, data_dir)
    dedup = write_once(dedup_keep_first(clean), "dedup")
    return FirstLoadSample(clean, dedup, write_once(representative_sample(clean, dedup), "sample"))


def full_strata(dedup: DataFrame) -> DataFrame:
    return dedup.where(all_present(STRATUM))


def empty_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse in a fresh folder under the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, scratch_root(spark, label))


def stored_warehouse(spark: SparkSession, data_dir: str, label: str, facts: bool = True) -> Warehouse:
    """A new warehouse over the stored dimensions and, optionally, the stored facts.

    The stored tables are seeds: they are read in place, and appended rows are stored beside them.
    """
    seeds = {"retailer": "retailer_dim", "product": "product_dim", "location": "location_dim"}
    if facts:
        seeds["sales_transaction"] = "sale_facts"
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, scratch_root(spark, label),
                     seeds={table: table_path(data_dir, source) for table, source in seeds.items()})


def without_sample_tags(df: DataFrame) -> DataFrame:
    return df.drop(SAMPLE_PART, DRAW_RANK)
