"""Comparing a Spark job's rows with DuckDB rows from the job's expected SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["feed_rows", "retailer_dim", "product_dim", "location_dim", "sale_facts", "new_sale_facts"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    return v


def compare(spark_cols: list[str], spark_rows: list[tuple], sql_cols: list[str], sql_rows: list[tuple]) -> str | None:
    """None when both hold the same multiset of rows by column name, else a short description."""
    if sorted(spark_cols) != sorted(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    order = [sql_cols.index(c) for c in spark_cols]
    left = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(r[i]) for i in order) for r in sql_rows)
    if left == right:
        return None
    only_left = list((left - right).elements())[:3]
    only_right = list((right - left).elements())[:3]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; only in Spark {only_left}; "
            f"only in SQL {only_right}")
