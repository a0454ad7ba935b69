"""DuckDB SQL stating what the mart jobs return, over the data folder's tables as views.

DuckDB divides decimals as doubles, so every rounded ratio is computed in whole numbers of the
smallest unit: n / d rounded half away from zero is sign(n) * sign(d) * ((2|n| + |d|) // (2|d|)).
"""

from __future__ import annotations


def half_away(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"


def cents(units: str) -> str:
    """A whole number of cents as DECIMAL(18,2)."""
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


UNIT_PRICE_MICROS = half_away("CAST(f.total_sales * 100 AS HUGEINT) * 10000", "f.units_sold")
UNIT_MARGIN_MICROS = half_away("CAST((f.total_sales - f.units_sold * p.price_per_unit) * 100 AS HUGEINT) * 10000",
                               "f.units_sold")


def mean_cents(micros: str) -> str:
    return cents(half_away(f"sum({micros})", f"count({micros}) * 10000"))


def lifecycle(units: str) -> str:
    return (f"CASE WHEN {units} < 500 THEN 'Introduction' WHEN {units} BETWEEN 500 AND 2000 THEN 'Growth' "
            f"WHEN {units} BETWEEN 2001 AND 5000 THEN 'Maturity' ELSE 'Decline' END")


def product_mart(facts: str, product: str) -> str:
    """Per product id of facts joined to products: the product mart's columns (no mart id)."""
    return (
        "SELECT f.product_id, CAST(min(CAST(f.invoice_date AS DATE)) AS DATE) AS date_first_sold, "
        "CAST(sum(f.units_sold) AS BIGINT) AS total_units_sold, "
        "CAST(sum(f.total_sales) AS DECIMAL(18,2)) AS total_sales, "
        "CAST(sum(f.total_sales) - sum(f.units_sold * p.price_per_unit) AS DECIMAL(18,2)) AS total_profit, "
        f"{mean_cents(UNIT_PRICE_MICROS)} AS avg_unit_price, p.price_per_unit AS avg_unit_cost, "
        f"{lifecycle('sum(f.units_sold)')} AS lifecycle_stage "
        f"FROM {facts} f JOIN {product} p ON f.product_id = p.product_id GROUP BY f.product_id, p.price_per_unit"
    )


def lifecycle_view(facts: str, product: str) -> str:
    return (f"SELECT p.product_name, m.date_first_sold, m.total_units_sold, m.total_sales, m.total_profit, "
            f"m.lifecycle_stage, m.avg_unit_price, m.avg_unit_cost FROM ({product_mart(facts, product)}) m "
            f"JOIN {product} p ON m.product_id = p.product_id")


def region_mart(facts: str, location: str, product: str) -> str:
    """Per region of facts joined to locations and products: the five region measures."""
    share = half_away("CAST(sum(f.total_sales) * 100 AS HUGEINT) * 10000",
                      f"(SELECT CAST(sum(total_sales) * 100 AS HUGEINT) FROM {facts})")
    return (
        "SELECT l.region, CAST(sum(f.total_sales) AS DECIMAL(18,2)) AS total_sales, "
        "CAST(sum(f.units_sold) AS BIGINT) AS total_units_sold, "
        f"{mean_cents(UNIT_PRICE_MICROS)} AS avg_sales_per_unit, "
        f"{mean_cents(UNIT_MARGIN_MICROS)} AS avg_margin_per_unit, {cents(share)} AS market_share "
        f"FROM {facts} f JOIN {location} l ON f.location_id = l.location_id "
        f"JOIN {product} p ON f.product_id = p.product_id GROUP BY l.region"
    )


def daily(facts: str) -> str:
    return (f"SELECT CAST(invoice_date AS DATE) AS sale_date, CAST(sum(total_sales) AS DECIMAL(18,2)) "
            f"AS total_daily_sales FROM {facts} GROUP BY 1")


ALL_FACTS = "(SELECT * FROM sale_facts UNION ALL SELECT * FROM new_sale_facts)"

SALES_WITH_PRODUCT_SQL = ("SELECT f.transaction_id, f.product_id, f.invoice_date, f.units_sold, f.total_sales, "
                          "p.price_per_unit FROM sale_facts f JOIN product_dim p ON f.product_id = p.product_id")

SALES_WITH_REGION_AND_PRICE_SQL = (
    "SELECT f.transaction_id, l.region, f.product_id, f.units_sold, f.total_sales, p.price_per_unit "
    "FROM sale_facts f JOIN location_dim l ON f.location_id = l.location_id "
    "JOIN product_dim p ON f.product_id = p.product_id")

_PRODUCT_MART = f"({product_mart('sale_facts', 'product_dim')})"
_REGION_MART = f"({region_mart('sale_facts', 'location_dim', 'product_dim')})"

PRODUCT_TOTALS_SQL = f"SELECT product_id, date_first_sold, total_units_sold, total_sales FROM {_PRODUCT_MART}"
PRODUCT_PROFIT_SQL = f"SELECT product_id, total_profit FROM {_PRODUCT_MART}"
PRODUCT_MEAN_UNIT_PRICE_SQL = f"SELECT product_id, avg_unit_price FROM {_PRODUCT_MART}"
PRODUCT_LIFECYCLE_STAGES_SQL = f"SELECT product_id, total_units_sold, lifecycle_stage FROM {_PRODUCT_MART}"
PRODUCT_MART_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_analytics_id, * "
                    f"FROM {_PRODUCT_MART}")
PRODUCT_LIFECYCLE_VIEW_SQL = lifecycle_view("sale_facts", "product_dim")

REGION_MEAN_UNIT_PRICE_SQL = f"SELECT region, avg_sales_per_unit FROM {_REGION_MART}"
REGION_TOTALS_SQL = f"SELECT region, total_sales, total_units_sold FROM {_REGION_MART}"
REGION_MEAN_UNIT_MARGIN_SQL = f"SELECT region, avg_margin_per_unit FROM {_REGION_MART}"
REGION_MARKET_SHARE_SQL = f"SELECT region, market_share FROM {_REGION_MART}"
REGION_MART_SQL = f"SELECT * FROM {_REGION_MART}"

DAILY_SALES_SQL = daily("sale_facts")

_MEASURES = "region, total_sales, total_units_sold, avg_sales_per_unit, avg_margin_per_unit, market_share"
REGION_HISTORY_SQL = (
    f"SELECT DATE '2021-12-31' AS snapshot_date, {_MEASURES} FROM {_REGION_MART} UNION ALL "
    f"SELECT DATE '2022-02-28' AS snapshot_date, {_MEASURES} FROM ({region_mart(ALL_FACTS, 'location_dim', 'product_dim')})"
)
LATEST_REGION_SNAPSHOT_SQL = f"SELECT {_MEASURES} FROM ({region_mart(ALL_FACTS, 'location_dim', 'product_dim')})"
REGION_SNAPSHOTS_WITHOUT_DATES_SQL = f"SELECT {_MEASURES} FROM ({REGION_HISTORY_SQL})"

TOTALS_RECONCILIATION_SQL = (
    "SELECT 'facts' AS source, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales, CAST(count(*) AS BIGINT) "
    "AS n_facts FROM sale_facts UNION ALL "
    f"SELECT 'product_mart', CAST(sum(total_sales) AS DECIMAL(18,2)), (SELECT CAST(count(*) AS BIGINT) FROM sale_facts f "
    f"JOIN product_dim p ON f.product_id = p.product_id) FROM {_PRODUCT_MART} UNION ALL "
    f"SELECT 'region_mart', CAST(sum(total_sales) AS DECIMAL(18,2)), (SELECT CAST(count(*) AS BIGINT) FROM sale_facts f "
    "JOIN location_dim l ON f.location_id = l.location_id JOIN product_dim p ON f.product_id = p.product_id) "
    f"FROM {_REGION_MART} UNION ALL "
    f"SELECT 'daily_summary', CAST(sum(total_daily_sales) AS DECIMAL(18,2)), (SELECT CAST(count(*) AS BIGINT) "
    f"FROM sale_facts) FROM ({DAILY_SALES_SQL})"
)

REFRESHED_ROW_COUNTS_SQL = (
    f"SELECT 'product_analytics' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {_PRODUCT_MART} UNION ALL "
    f"SELECT 'market_performance', CAST(count(*) AS BIGINT) FROM {_REGION_MART} UNION ALL "
    f"SELECT 'daily_sales_summary', CAST(count(*) AS BIGINT) FROM ({DAILY_SALES_SQL})"
)

DAILY_SALES_AFTER_BATCH_SQL = daily(ALL_FACTS)

# New sales are added plainly, so a null amount on either side leaves the day without a total.
DAILY_SALES_KNOWN_DAYS_SQL = (
    f"WITH known AS ({DAILY_SALES_SQL}), added AS (SELECT CAST(invoice_date AS DATE) AS sale_date, sum(total_sales) AS added, "
    "count(*) > count(total_sales) AS unknown FROM new_sale_facts WHERE invoice_date IS NOT NULL GROUP BY 1) "
    "SELECT k.sale_date, CAST(CASE WHEN a.sale_date IS NULL THEN k.total_daily_sales WHEN NOT a.unknown "
    "THEN k.total_daily_sales + a.added END AS DECIMAL(18,2)) AS total_daily_sales "
    "FROM known k LEFT JOIN added a ON k.sale_date = a.sale_date"
)

SQL = {
    "sales_with_product": SALES_WITH_PRODUCT_SQL,
    "sales_with_location_product": SALES_WITH_REGION_AND_PRICE_SQL,
    "product_totals": PRODUCT_TOTALS_SQL,
    "product_profit": PRODUCT_PROFIT_SQL,
    "avg_unit_price_by_product": PRODUCT_MEAN_UNIT_PRICE_SQL,
    "avg_unit_price_by_region": REGION_MEAN_UNIT_PRICE_SQL,
    "region_totals": REGION_TOTALS_SQL,
    "avg_unit_margin": REGION_MEAN_UNIT_MARGIN_SQL,
    "market_share": REGION_MARKET_SHARE_SQL,
    "lifecycle_stage": PRODUCT_LIFECYCLE_STAGES_SQL,
    "product_analytics": PRODUCT_MART_SQL,
    "market_performance": REGION_MART_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "product_lifecycle_view": PRODUCT_LIFECYCLE_VIEW_SQL,
    "market_snapshot_append": REGION_HISTORY_SQL,
    "market_penetration_view": LATEST_REGION_SNAPSHOT_SQL,
    "market_penetration_history": REGION_SNAPSHOTS_WITHOUT_DATES_SQL,
    "totals_reconciliation": TOTALS_RECONCILIATION_SQL,
    "refresh_marts": REFRESHED_ROW_COUNTS_SQL,
    "daily_sales_incremental": DAILY_SALES_AFTER_BATCH_SQL,
    "daily_sales_incremental_ignore_new": DAILY_SALES_KNOWN_DAYS_SQL,
    "daily_sales_stream": DAILY_SALES_AFTER_BATCH_SQL,
}
