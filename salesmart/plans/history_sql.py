"""DuckDB SQL stating what the jobs on prices, spellings, stages, past markets and changes return."""

from __future__ import annotations

from salesmart.plans.feed_sql import CLEAN_CTE
from salesmart.plans.mart_sql import ALL_FACTS, UNIT_MARGIN_MICROS, UNIT_PRICE_MICROS, cents, half_away, lifecycle, mean_cents, product_mart

PROFIT_AT_VALID_PRICE_SQL = (
    f"WITH {CLEAN_CTE}, prices AS (SELECT product_name, invoice_date AS day, arg_max(price_per_unit, src_order) AS price FROM clean "
    "WHERE product_name IS NOT NULL AND invoice_date IS NOT NULL AND price_per_unit IS NOT NULL GROUP BY 1, 2), "
    "sold AS (SELECT f.product_id, p.product_name, CAST(f.invoice_date AS DATE) AS day, f.total_sales, f.units_sold, "
    "p.price_per_unit AS stored FROM sale_facts f JOIN product_dim p ON f.product_id = p.product_id) "
    "SELECT s.product_id, s.product_name, CAST(sum(s.total_sales) AS DECIMAL(18,2)) AS total_sales, "
    "CAST(sum(s.total_sales) - sum(s.units_sold * coalesce(v.price, s.stored)) AS DECIMAL(18,2)) AS total_profit, "
    "count(*) - count(v.price) AS n_stored_price FROM sold s ASOF LEFT JOIN prices v ON s.product_name = v.product_name AND s.day >= v.day "
    "GROUP BY 1, 2")

_EXPECTED = {"price_per_unit": "u.price", "total_sales": "c.units_sold * u.price", "operating_profit": "c.units_sold * u.price"}
MISREAD_AMOUNTS_SQL = (
    f"WITH {CLEAN_CTE}, ranked AS (SELECT product_name, price_per_unit AS price, row_number() OVER (PARTITION BY product_name "
    "ORDER BY price_per_unit) AS place, count(*) OVER (PARTITION BY product_name) AS n FROM clean "
    "WHERE product_name IS NOT NULL AND price_per_unit IS NOT NULL), "
    "usual AS (SELECT product_name, price FROM ranked WHERE place = (n + 1) // 2) " + " UNION ALL ".join(
        f"SELECT c.src_order, '{c}' AS column_name, c.{c} AS amount, CAST({expected} AS DECIMAL(18,2)) AS expected_amount FROM clean c "
        f"JOIN usual u ON c.product_name = u.product_name WHERE {expected} > 0 AND abs(c.{c}) > 5 * {expected}"
        for c, expected in _EXPECTED.items()))

_NAMES = ["retailer_name", "region", "state", "city", "product_name", "sales_method"]
CONFORMED_NAMES_SQL = (
    f"WITH {CLEAN_CTE}, cells AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS spelling FROM clean" for c in _NAMES)
    + "), spellings AS (SELECT column_name, spelling, count(*) AS n_rows, "
    r"nfc_normalize(lower(nfc_normalize(regexp_replace(spelling, '^\s+|\s+$', '', 'g')))) AS name FROM cells "
    "WHERE spelling IS NOT NULL GROUP BY 1, 2) SELECT column_name, spelling, first_value(spelling) OVER (PARTITION BY column_name, name "
    "ORDER BY n_rows DESC, spelling) AS conformed_name, n_rows FROM spellings")

# Of sales that are equal in all but their id, one stays.
_DISTINCT_FACTS = (
    f"(SELECT * FROM {ALL_FACTS} QUALIFY row_number() OVER (PARTITION BY retailer_entry_id, product_id, location_id, invoice_date, "
    "units_sold, total_sales, operating_profit, operating_margin, sales_method ORDER BY transaction_id) = 1)")
PRODUCT_MART_AFTER_CHANGE_SQL = product_mart(_DISTINCT_FACTS, "product_dim")

MARKET_HISTORY_SQL = (
    "WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(invoice_date AS DATE)), max(CAST(invoice_date AS DATE)), INTERVAL 1 DAY)) "
    "AS DATE) AS day FROM sale_facts), all_sales AS (SELECT d.day, sum(f.total_sales) AS total FROM days d JOIN sale_facts f "
    "ON CAST(f.invoice_date AS DATE) <= d.day GROUP BY 1) "
    "SELECT d.day AS snapshot_date, l.region, CAST(sum(f.total_sales) AS DECIMAL(18,2)) AS total_sales, "
    f"CAST(sum(f.units_sold) AS BIGINT) AS total_units_sold, {mean_cents(UNIT_PRICE_MICROS)} AS avg_sales_per_unit, "
    f"{mean_cents(UNIT_MARGIN_MICROS)} AS avg_margin_per_unit, "
    + cents(half_away("CAST(sum(f.total_sales) * 100 AS HUGEINT) * 10000", "CAST(d.total * 100 AS HUGEINT)")) + " AS market_share "
    "FROM all_sales d JOIN sale_facts f ON CAST(f.invoice_date AS DATE) <= d.day JOIN location_dim l ON f.location_id = l.location_id "
    "JOIN product_dim p ON f.product_id = p.product_id GROUP BY d.day, d.total, l.region")

SALES_CUBE_SQL = (
    "WITH located AS (SELECT l.region, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month, f.product_id, f.retailer_entry_id, "
    "f.total_sales, f.units_sold FROM sale_facts f JOIN location_dim l ON f.location_id = l.location_id "
    "JOIN product_dim p ON f.product_id = p.product_id) SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(region) = 0 THEN 'region' END, "
    "CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(product_id) = 0 THEN 'product_id' END), ''), 'all') AS grouped_by, "
    "region, month, product_id, count(*) AS n_sales, count(DISTINCT retailer_entry_id) AS n_retailers, "
    "CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales, CAST(sum(units_sold) AS BIGINT) AS total_units_sold "
    "FROM located GROUP BY CUBE (region, month, product_id)")

LIFECYCLE_HISTORY_SQL = (
    "WITH days AS (SELECT f.product_id, p.product_name, CAST(f.invoice_date AS DATE) AS day, coalesce(sum(f.units_sold), 0) AS units "
    "FROM sale_facts f JOIN product_dim p ON f.product_id = p.product_id WHERE f.invoice_date IS NOT NULL GROUP BY 1, 2, 3), "
    "running AS (SELECT *, CAST(sum(units) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS units_to_date FROM days), "
    f"stages AS (SELECT *, {lifecycle('units_to_date')} AS stage FROM running), "
    "marked AS (SELECT *, lag(stage) OVER (PARTITION BY product_id ORDER BY day) AS before FROM stages) "
    "SELECT product_id, product_name, stage AS lifecycle_stage, day AS entered_on, lead(day) OVER (PARTITION BY product_id ORDER BY day) "
    "AS left_on, units_to_date FROM marked WHERE before IS DISTINCT FROM stage")

# Every subset of every basket is listed and counted, which only a small table allows.
SOLD_TOGETHER_SQL = (
    "WITH RECURSIVE sold AS (SELECT DISTINCT location_id, CAST(invoice_date AS DATE) AS day, product_id FROM sale_facts "
    "WHERE location_id IS NOT NULL AND invoice_date IS NOT NULL AND product_id IS NOT NULL), "
    "total AS (SELECT count(DISTINCT (location_id, day)) AS n FROM sold), "
    "sets AS (SELECT location_id, day, [product_id] AS products, product_id AS last FROM sold UNION ALL "
    "SELECT s.location_id, s.day, list_append(s.products, b.product_id), b.product_id FROM sets s JOIN sold b "
    "ON s.location_id = b.location_id AND s.day = b.day AND b.product_id > s.last), "
    "counted AS (SELECT products, count(*) AS n_baskets FROM sets GROUP BY 1), "
    "frequent AS (SELECT products, n_baskets FROM counted, total WHERE len(products) > 1 AND n_baskets >= 0.0005 * n), "
    "members AS (SELECT products, n_baskets, unnest(products) AS product_id FROM frequent) "
    "SELECT m.products, m.n_baskets, round(m.n_baskets / any_value(t.n) / product(c.n_baskets / t.n), 3) AS lift "
    "FROM members m JOIN counted c ON c.products = [m.product_id], total t GROUP BY 1, 2")

SQL = {
}
