"""DuckDB SQL stating what the load jobs return: whole loads and the reports built on them."""

from __future__ import annotations

from salesmart.plans.dimension_sql import FIRST_LOAD_CTES, FULL_LOAD_CTES, INCREMENTAL_LOAD_CTES, READ_BACK
from salesmart.plans.mart_sql import lifecycle_view, region_mart

FIRST_LOAD_FACTS_SQL = f"WITH {FIRST_LOAD_CTES} {READ_BACK}"
FULL_LOAD_FACTS_SQL = f"WITH {FULL_LOAD_CTES} {READ_BACK}"
INCREMENTAL_LOAD_FACTS_SQL = (
    f"WITH {INCREMENTAL_LOAD_CTES} SELECT f.retailer_entry_id, f.product_id, f.location_id, p.product_name, l.region, "
    "l.state, l.city, f.invoice_date, f.units_sold, f.total_sales, f.operating_profit, f.operating_margin, "
    "f.sales_method FROM loaded f JOIN product_ p ON f.product_id = p.product_id "
    "JOIN location_ l ON f.location_id = l.location_id")
RELOAD_TABLE_COUNTS_SQL = (
    f"WITH {FIRST_LOAD_CTES} SELECT 'retailer' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM retailer_ "
    "UNION ALL SELECT 'product', count(*) FROM product_ UNION ALL SELECT 'location', count(*) FROM location_ "
    "UNION ALL SELECT 'sales_transaction', 2 * count(*) FROM loaded")
FACTS_AFTER_APPEND_SQL = "SELECT * FROM sale_facts UNION ALL SELECT * FROM new_sale_facts"
LOAD_STAGE_COUNTS_SQL = (
    f"WITH {FIRST_LOAD_CTES} SELECT 'read' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM feed_rows UNION ALL "
    "SELECT 'deduplicated', count(*) FROM dedup UNION ALL SELECT 'sampled', count(*) FROM sample UNION ALL "
    "SELECT 'written', count(*) FROM loaded")
_ENLARGED_FACTS = ("(SELECT retailer_entry_id, product_id, location_id, invoice_date, units_sold, total_sales FROM "
                   "sale_facts UNION ALL SELECT retailer_entry_id, product_id, location_id, invoice_date, units_sold, "
                   "total_sales FROM loaded)")
FEED_REGION_MART_SQL = f"WITH {FIRST_LOAD_CTES} {region_mart('loaded', 'location_', 'product_')}"
FEED_LIFECYCLE_VIEW_SQL = f"WITH {FULL_LOAD_CTES} {lifecycle_view('loaded', 'product_')}"
ENLARGED_LIFECYCLE_VIEW_SQL = f"WITH {INCREMENTAL_LOAD_CTES} {lifecycle_view(_ENLARGED_FACTS, 'product_')}"
ENLARGED_REGION_MART_SQL = f"WITH {INCREMENTAL_LOAD_CTES} {region_mart(_ENLARGED_FACTS, 'location_', 'product_')}"

SQL = {
    "star_first_load": FIRST_LOAD_FACTS_SQL,
    "star_full_load": FULL_LOAD_FACTS_SQL,
    "star_incremental_load": INCREMENTAL_LOAD_FACTS_SQL,
    "star_reload_same_feed": RELOAD_TABLE_COUNTS_SQL,
    "fact_append": FACTS_AFTER_APPEND_SQL,
    "load_stage_counts": LOAD_STAGE_COUNTS_SQL,
    "feed_to_market_performance": FEED_REGION_MART_SQL,
    "feed_to_product_lifecycle": FEED_LIFECYCLE_VIEW_SQL,
    "incremental_load_lifecycle": ENLARGED_LIFECYCLE_VIEW_SQL,
    "incremental_load_market_view": ENLARGED_REGION_MART_SQL,
}
