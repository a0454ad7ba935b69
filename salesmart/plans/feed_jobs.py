"""Runnable feed jobs: ingest, cleaning, validation, deduplication and sampling of `feed_rows`.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import cleaning, dedup, sampling
from salesmart.plans.common import cleaned_feed, full_strata, ingested_feed, stored, without_sample_tags
from salesmart.schemas import COARSE_STRATUM, RETAILER_KEY


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed as text with null tokens nulled and lines numbered in file order."""
    return ingested_feed(spark, data_dir)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with warehouse column names; values untouched."""
    return cleaning.rename_columns(stored(spark, data_dir, "feed_rows"))


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, total sales and profit as exact two-place decimals."""
    return cleaning.clean_currency(ingested_feed(spark, data_dir, cleaning.MONEY_COLUMNS))


def clean_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold as whole numbers."""
    return cleaning.clean_integer(ingested_feed(spark, data_dir, ["units_sold"]))


def clean_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating margin as a six-place fraction."""
    return cleaning.clean_percent(ingested_feed(spark, data_dir, ["operating_margin"]))


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice dates parsed day first."""
    return cleaning.clean_date(ingested_feed(spark, data_dir, ["invoice_date"]))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sale values with the types a stored sale has."""
    return cleaning.conform_types(ingested_feed(spark, data_dir, cleaning.CONFORMED_COLUMNS))


def feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole typed feed; malformed cells are null."""
    return cleaned_feed(spark, data_dir)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present feed cell the cleaning rules cannot read."""
    return cleaning.feed_validation(ingested_feed(spark, data_dir, list(cleaning.PARSED_COLUMNS)))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer code and name of every cleaned row that has both."""
    return dedup.drop_null_keys(cleaned_feed(spark, data_dir, ["retailer", "retailer_id"]))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row in file order of each stratum."""
    return dedup.dedup_keep_first(cleaned_feed(spark, data_dir))


def distinct_retailer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct retailer code and name pairs of the deduplicated feed."""
    return dedup.distinct_keys(dedup.dedup_keep_first(cleaned_feed(spark, data_dir)), RETAILER_KEY)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seeded row of every full stratum of the cleaned feed."""
    return sampling.stratified_sample(cleaned_feed(spark, data_dir))


def _pool(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_feed(spark, data_dir)
    return sampling.unsampled_rows(clean, full_strata(dedup.dedup_keep_first(clean)))


def unsampled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows the per-stratum sample did not take."""
    return _pool(spark, data_dir)


def sample_exact_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 500 seeded rows of the unsampled pool (or all of it, if smaller)."""
    return sampling.sample_exact_n(_pool(spark, data_dir), 500)


def sample_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (sales_method, region, state), topped up with seeded rows to 500."""
    clean = cleaned_feed(spark, data_dir)
    base = dedup.first_row_per_group(clean, COARSE_STRATUM).where(sampling.all_present(COARSE_STRATUM))
    return without_sample_tags(sampling.top_up(base, clean, 500))


def representative_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's sample: one row per full stratum, topped up to at least 500 rows."""
    return without_sample_tags(sampling.representative_sample(cleaned_feed(spark, data_dir)))
