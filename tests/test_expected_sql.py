"""Each job against the DuckDB statement that states its result, over the same tables."""

from __future__ import annotations

import os

import pytest

from salesmart.plans.catalog import JOBS
from salesmart.plans.expected_sql import expected_sql
from tests.sql_check import compare, duckdb_rows

SQL = expected_sql()
# Jobs checked on the small copy with nulls, repeated rows and repeated keys as well.
ODD_CHECKED = ["feed_ingest", "feed_clean", "feed_validation", "dedup_keep_first", "representative_sample",
               "key_violations", "market_performance", "product_analytics", "daily_sales_incremental",
               "daily_sales_incremental_ignore_new"
               ]


def _check(spark, data_dir: str, name: str) -> None:
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = duckdb_rows(data_dir, SQL[name])
    diff = compare(df.columns, rows, cols, sql_rows)
    assert diff is None, f"{name}: {diff}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_smallest_scale(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the scales")
    _check(spark, odd, name)
