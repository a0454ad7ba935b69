"""DuckDB SQL stating what the repair, strict load, quarantine and trend jobs return."""

from __future__ import annotations

from salesmart.plans.dimension_sql import FIRST_LOAD_CTES, FULL_LOAD_CTES, LOAD_ORDER
from salesmart.plans.feed_sql import CHECKED_RULES, MALFORMED_CELLS_SQL, SAMPLE_CTES, TEXT_COLUMNS, nulled
from salesmart.plans.mart_sql import ALL_FACTS, cents, daily, half_away, lifecycle_view, product_mart, region_mart

LOCATIONS_APPENDED_SQL = (
    f"WITH {SAMPLE_CTES} SELECT * FROM location_dim UNION ALL SELECT CAST((SELECT max(location_id) FROM location_dim) "
    f"+ row_number() OVER (ORDER BY {LOAD_ORDER}) AS BIGINT), region, state, city FROM sample "
    "WHERE city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL")

_MEASURES = "region, total_sales, total_units_sold, avg_sales_per_unit, avg_margin_per_unit, market_share"
REGION_HISTORY_AFTER_RERUN_SQL = (
    f"SELECT DATE '2021-12-31' AS snapshot_date, {_MEASURES} FROM ({region_mart(ALL_FACTS, 'location_dim', 'product_dim')}) "
    f"UNION ALL SELECT DATE '2022-02-28', {_MEASURES} FROM ({region_mart('sale_facts', 'location_dim', 'product_dim')})")

MERGED_PRODUCTS_VIEW_SQL = (
    "WITH kept AS (SELECT product_name, max(product_id) AS kept_id FROM product_dim WHERE product_name IS NOT NULL GROUP BY 1), "
    "moved AS (SELECT DISTINCT p.product_id, k.kept_id FROM product_dim p JOIN kept k ON p.product_name = k.product_name), "
    "merged_facts AS (SELECT f.* REPLACE (coalesce(m.kept_id, f.product_id) AS product_id) FROM sale_facts f "
    "LEFT JOIN moved m ON f.product_id = m.product_id), merged_products AS (SELECT * FROM product_dim "
    "WHERE product_name IS NULL OR product_id IN (SELECT kept_id FROM kept)) "
    + lifecycle_view("merged_facts", "merged_products"))

REPEATED_SALES_SQL = (
    "SELECT transaction_id, kept_transaction_id, total_sales FROM (SELECT *, min(transaction_id) OVER (PARTITION BY "
    "retailer_entry_id, product_id, location_id, invoice_date, units_sold, total_sales, operating_profit, "
    "operating_margin, sales_method) AS kept_transaction_id FROM sale_facts) WHERE transaction_id <> kept_transaction_id")

RETAILER_PROFITABILITY_SQL = (
    "SELECT r.retailer_entry_id, r.retailer_id, r.retailer_name, count(*) AS n_sales, "
    "CAST(sum(f.total_sales) AS DECIMAL(18,2)) AS total_sales, CAST(sum(f.units_sold) AS BIGINT) AS total_units_sold, "
    "CAST(sum(f.operating_profit) AS DECIMAL(18,2)) AS total_operating_profit, CAST(CAST("
    + half_away("CAST(sum(f.operating_profit) * 100 AS HUGEINT) * 10000", "CAST(sum(f.total_sales) * 100 AS HUGEINT)")
    + " AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS operating_margin, "
    + cents(half_away("CAST(sum(f.total_sales) * 100 AS HUGEINT) * 10000",
                      "(SELECT CAST(sum(total_sales) * 100 AS HUGEINT) FROM sale_facts)"))
    + " AS market_share FROM sale_facts f JOIN retailer_dim r ON f.retailer_entry_id = r.retailer_entry_id GROUP BY 1, 2, 3")

MONTHLY_REGION_SALES_SQL = (
    "WITH located AS (SELECT l.region, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month, f.total_sales FROM sale_facts f "
    "JOIN location_dim l ON f.location_id = l.location_id WHERE f.invoice_date IS NOT NULL), "
    "months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM located), "
    "grid AS (SELECT r.region, m.month, (SELECT CAST(coalesce(sum(x.total_sales), 0) AS DECIMAL(18,2)) FROM located x "
    "WHERE x.region IS NOT DISTINCT FROM r.region AND x.month = m.month) AS total_sales "
    "FROM (SELECT DISTINCT region FROM located) r, months m) "
    "SELECT region, month, total_sales, lag(total_sales) OVER (PARTITION BY region ORDER BY month) AS previous_month_sales, "
    "CAST(sum(total_sales) OVER (PARTITION BY region, year(month) ORDER BY month) AS DECIMAL(18,2)) AS year_to_date_sales FROM grid")

STRICT_LOAD_OUTCOME_SQL = (
    f"WITH {FIRST_LOAD_CTES}, malformed AS (SELECT count(*) AS n FROM ({MALFORMED_CELLS_SQL})) "
    "SELECT t.table_name, m.n > 0 AS load_refused, m.n AS malformed_cells, CASE WHEN m.n > 0 THEN 0 ELSE t.n END AS n_rows "
    "FROM malformed m, (SELECT 'retailer' AS table_name, count(*) AS n FROM retailer_ UNION ALL SELECT 'product', count(*) "
    "FROM product_ UNION ALL SELECT 'location', count(*) FROM location_ UNION ALL SELECT 'sales_transaction', count(*) "
    "FROM loaded) t")

# Feed lines with null tokens nulled, still with their file and line.
_DELIVERED = "delivered AS (SELECT file_name, line_no, " + ", ".join(f"{nulled(c)} AS {c}" for c in TEXT_COLUMNS) + " FROM feed_rows)"
_IS_SALE = "product IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL"
_IS_BAD = " OR ".join(f"({c} IS NOT NULL AND ({rule}) IS NULL)" for c, rule in CHECKED_RULES.items())
QUARANTINE_PER_FILE_SQL = (
    f"WITH {_DELIVERED}, fates AS (SELECT file_name, {CHECKED_RULES['total_sales']} AS sales, CASE WHEN {_IS_BAD} THEN 'q' "
    f"WHEN {_IS_SALE} THEN 'l' ELSE 's' END AS fate FROM delivered) SELECT file_name, count(*) AS n_lines, "
    "count(*) FILTER (fate = 'q') AS n_quarantined, count(*) FILTER (fate = 'l') AS n_loaded, "
    "count(*) FILTER (fate = 's') AS n_skipped, CAST(sum(sales) FILTER (fate = 'l') AS DECIMAL(18,2)) AS loaded_sales "
    "FROM fates GROUP BY file_name")

DELIVERED_DAILY_SALES_SQL = (
    f"WITH {_DELIVERED} SELECT {CHECKED_RULES['invoice_date']} AS sale_date, count(*) AS n_sales, "
    f"CAST(sum({CHECKED_RULES['total_sales']}) AS DECIMAL(18,2)) AS total_daily_sales FROM (SELECT DISTINCT ON (file_name, line_no) * "
    f"FROM delivered) WHERE {_IS_SALE} GROUP BY 1")


def _table_rows(name: str, before: str, after: str, sales: str = "") -> str:
    total = f"(SELECT CAST(sum({sales}) AS DECIMAL(18,2)) FROM {after})" if sales else "CAST(NULL AS DECIMAL(18,2))"
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {before}) AS rows_before, CAST(0 AS BIGINT) AS rows_after_reset, "
            f"(SELECT count(*) FROM {after}) AS rows_after_load, {total} AS total_sales")


RESET_AND_RELOAD_SQL = f"WITH {FULL_LOAD_CTES} " + " UNION ALL ".join([
    _table_rows("retailer", "retailer_dim", "retailer_"),
    _table_rows("product", "product_dim", "product_"),
    _table_rows("location", "location_dim", "location_"),
    _table_rows("sales_transaction", "sale_facts", "loaded", "total_sales"),
    _table_rows("product_analytics", f"({product_mart('sale_facts', 'product_dim')})", f"({product_mart('loaded', 'product_')})",
                "total_sales"),
    _table_rows("market_performance", f"({region_mart('sale_facts', 'location_dim', 'product_dim')})",
                f"({region_mart('loaded', 'location_', 'product_')})", "total_sales"),
    _table_rows("daily_sales_summary", f"({daily('sale_facts')})", f"({daily('loaded')})", "total_daily_sales"),
])

SQL = {
    "location_upsert_append": LOCATIONS_APPENDED_SQL,
    "market_snapshot_rerun": REGION_HISTORY_AFTER_RERUN_SQL,
    "merge_repeated_products": MERGED_PRODUCTS_VIEW_SQL,
    "remove_repeated_sales": REPEATED_SALES_SQL,
    "retailer_profitability": RETAILER_PROFITABILITY_SQL,
    "monthly_region_sales": MONTHLY_REGION_SALES_SQL,
    "feed_strict_load": STRICT_LOAD_OUTCOME_SQL,
    "feed_quarantine_load": QUARANTINE_PER_FILE_SQL,
    "feed_stream_daily_sales": DELIVERED_DAILY_SALES_SQL,
    "warehouse_reset_reload": RESET_AND_RELOAD_SQL,
}
