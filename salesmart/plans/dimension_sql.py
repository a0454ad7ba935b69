"""DuckDB SQL stating what the dimension and key jobs return, and the load fragments they share.

Built on the feed fragments: `sample` holds the load's rows with sample_part (0 base, 1 added)
and draw_rank. New dimension rows are numbered after the stored maximum in natural-key order,
and appended product rows in load order, as the Spark jobs number them.
"""

from __future__ import annotations

from salesmart.plans.feed_sql import CLEAN_CTE, SAMPLE_CTES

# Ascending load order of sample rows: base rows by stratum, then added rows by draw rank.
LOAD_ORDER = ("sample_part, CASE WHEN sample_part = 0 THEN sales_method END NULLS FIRST, "
              "CASE WHEN sample_part = 0 THEN region END NULLS FIRST, CASE WHEN sample_part = 0 THEN state END "
              "NULLS FIRST, CASE WHEN sample_part = 0 THEN product_name END NULLS FIRST, draw_rank NULLS FIRST, src_order")
LOAD_ORDER_DESC = ("sample_part DESC, CASE WHEN sample_part = 0 THEN sales_method END DESC NULLS LAST, "
                   "CASE WHEN sample_part = 0 THEN region END DESC NULLS LAST, CASE WHEN sample_part = 0 THEN state END "
                   "DESC NULLS LAST, CASE WHEN sample_part = 0 THEN product_name END DESC NULLS LAST, "
                   "draw_rank DESC NULLS LAST, src_order DESC")


def _dimension_ctes(rows: str, retailer_rows: str, last_first: str, stored: dict[str, str] | None) -> str:
    """CTEs retailer_, product_, location_ (updated dimensions) over `rows`.

    `stored` names the stored dimension relations, or None for an empty warehouse.
    """
    st = stored or {"retailer": "(SELECT NULL::BIGINT AS retailer_entry_id, NULL::BIGINT AS retailer_id, "
                                "NULL::VARCHAR AS retailer_name WHERE false)",
                    "product": "(SELECT NULL::BIGINT AS product_id, NULL::VARCHAR AS product_name, "
                               "NULL::DECIMAL(18,2) AS price_per_unit WHERE false)",
                    "location": "(SELECT NULL::BIGINT AS location_id, NULL::VARCHAR AS region, NULL::VARCHAR AS state, "
                                "NULL::VARCHAR AS city WHERE false)"}
    return (
        f"in_pairs AS (SELECT DISTINCT retailer_id, retailer_name FROM {retailer_rows} "
        "WHERE retailer_id IS NOT NULL AND retailer_name IS NOT NULL), "
        f"new_pairs AS (SELECT * FROM in_pairs i WHERE NOT EXISTS (SELECT 1 FROM {st['retailer']} d "
        "WHERE d.retailer_id = i.retailer_id AND d.retailer_name = i.retailer_name)), "
        f"retailer_ AS (SELECT * FROM {st['retailer']} UNION ALL SELECT CAST((SELECT coalesce(max(retailer_entry_id), 0) "
        f"FROM {st['retailer']}) + row_number() OVER (ORDER BY retailer_id, retailer_name) AS BIGINT), retailer_id, "
        "retailer_name FROM new_pairs), "
        "in_products AS (SELECT product_name, price_per_unit FROM (SELECT product_name, price_per_unit, "
        f"row_number() OVER (PARTITION BY product_name ORDER BY {last_first}) AS rn FROM {rows} "
        "WHERE product_name IS NOT NULL) WHERE rn = 1), "
        "product_ AS (SELECT d.product_id, d.product_name, CASE WHEN i.product_name IS NOT NULL THEN i.price_per_unit "
        f"ELSE d.price_per_unit END AS price_per_unit FROM {st['product']} d LEFT JOIN in_products i "
        "ON d.product_name = i.product_name UNION ALL "
        f"SELECT CAST((SELECT coalesce(max(product_id), 0) FROM {st['product']}) + row_number() OVER (ORDER BY "
        f"product_name) AS BIGINT), product_name, price_per_unit FROM in_products i WHERE NOT EXISTS (SELECT 1 FROM "
        f"{st['product']} d WHERE d.product_name = i.product_name)), "
        f"in_locations AS (SELECT DISTINCT city, state, region FROM {rows} WHERE city IS NOT NULL AND state IS NOT NULL "
        "AND region IS NOT NULL), "
        f"new_locations AS (SELECT * FROM in_locations i WHERE NOT EXISTS (SELECT 1 FROM {st['location']} d "
        "WHERE d.city = i.city AND d.state = i.state AND d.region = i.region)), "
        f"new_locations_ AS (SELECT CAST((SELECT coalesce(max(location_id), 0) FROM {st['location']}) + row_number() "
        "OVER (ORDER BY city, state, region) AS BIGINT) AS location_id, region, state, city FROM new_locations), "
        f"location_ AS (SELECT * FROM {st['location']} UNION ALL SELECT * FROM new_locations_)"
    )


def _key_maps(retailer: str, product: str, location: str) -> str:
    return (
        f"r_map AS (SELECT retailer_id, retailer_name, max(retailer_entry_id) AS retailer_entry_id FROM {retailer} "
        "WHERE retailer_id IS NOT NULL AND retailer_name IS NOT NULL GROUP BY 1, 2), "
        f"p_map AS (SELECT product_name, max(product_id) AS product_id FROM {product} WHERE product_name IS NOT NULL "
        "GROUP BY 1), "
        f"l_map AS (SELECT city, state, region, max(location_id) AS location_id FROM {location} "
        "WHERE city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3)"
    )


_RESOLVED = (
    "SELECT s.src_order, r.retailer_entry_id, p.product_id, l.location_id, CAST(s.invoice_date AS TIMESTAMP) AS "
    "invoice_date, s.units_sold, s.total_sales, s.operating_profit, s.operating_margin, s.sales_method FROM {rows} s "
    "LEFT JOIN r_map r ON s.retailer_id = r.retailer_id AND s.retailer_name = r.retailer_name "
    "LEFT JOIN p_map p ON s.product_name = p.product_name "
    "LEFT JOIN l_map l ON s.city = l.city AND s.state = l.state AND s.region = l.region"
)
RESOLVED_CTE = "resolved AS (" + _RESOLVED.format(rows="sample") + ")"
LOADED_CTE = "loaded AS (SELECT * FROM resolved WHERE product_id IS NOT NULL AND location_id IS NOT NULL)"

STORED = {"retailer": "retailer_dim", "product": "product_dim", "location": "location_dim"}
_FIRST = _dimension_ctes("sample", "(SELECT * FROM dedup UNION ALL SELECT * EXCLUDE (draw_rank) FROM added)",
                         LOAD_ORDER_DESC, None)
_INCREMENTAL = _dimension_ctes("sample", "(SELECT * FROM dedup UNION ALL SELECT * EXCLUDE (draw_rank) FROM added)",
                               LOAD_ORDER_DESC, STORED)
FIRST_LOAD_CTES = f"{SAMPLE_CTES}, {_FIRST}, {_key_maps('retailer_', 'product_', 'location_')}, {RESOLVED_CTE}, {LOADED_CTE}"
INCREMENTAL_LOAD_CTES = (f"{SAMPLE_CTES}, {_INCREMENTAL}, {_key_maps('retailer_', 'product_', 'location_')}, "
                         f"{RESOLVED_CTE}, {LOADED_CTE}")
FULL_LOAD_CTES = (f"{CLEAN_CTE}, " + _dimension_ctes("clean", "clean", "src_order DESC", None)
                  + f", {_key_maps('retailer_', 'product_', 'location_')}, "
                  + "resolved AS (" + _RESOLVED.format(rows="clean") + "), " + LOADED_CTE)

READ_BACK = (
    "SELECT r.retailer_id, r.retailer_name, p.product_name, p.price_per_unit AS product_price, l.region, l.state, "
    "l.city, f.invoice_date, f.units_sold, f.total_sales, f.operating_profit, f.operating_margin, f.sales_method "
    "FROM loaded f LEFT JOIN retailer_ r ON f.retailer_entry_id = r.retailer_entry_id "
    "JOIN product_ p ON f.product_id = p.product_id JOIN location_ l ON f.location_id = l.location_id"
)

RETAILER_FIRST_BUILD_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM retailer_"
PRODUCT_FIRST_BUILD_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM product_"
LOCATION_FIRST_BUILD_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM location_"
RETAILERS_WITH_NEW_PAIRS_SQL = f"WITH {INCREMENTAL_LOAD_CTES} SELECT * FROM retailer_"
PRODUCTS_UPSERTED_SQL = f"WITH {INCREMENTAL_LOAD_CTES} SELECT * FROM product_"
PRODUCTS_APPENDED_SQL = (
    f"WITH {SAMPLE_CTES} SELECT * FROM product_dim UNION ALL SELECT CAST((SELECT max(product_id) FROM product_dim) "
    f"+ row_number() OVER (ORDER BY {LOAD_ORDER}) AS BIGINT), product_name, price_per_unit FROM sample "
    "WHERE product_name IS NOT NULL")
LOCATIONS_UPSERTED_SQL = f"WITH {INCREMENTAL_LOAD_CTES} SELECT * FROM location_"
NEW_LOCATION_IDS_SQL = f"WITH {INCREMENTAL_LOAD_CTES} SELECT * FROM new_locations_"
LATEST_PRODUCT_IDS_SQL = f"WITH {_key_maps(*STORED.values())} SELECT product_name, product_id FROM p_map"
LATEST_RETAILER_ENTRIES_SQL = f"WITH {_key_maps(*STORED.values())} SELECT * FROM r_map"
LATEST_LOCATION_IDS_SQL = f"WITH {_key_maps(*STORED.values())} SELECT * FROM l_map"
FACT_KEYS_FROM_STORED_SQL = f"WITH {SAMPLE_CTES}, {_key_maps(*STORED.values())}, {RESOLVED_CTE} SELECT * FROM resolved"
RESOLVED_FACTS_KEPT_SQL = (f"WITH {SAMPLE_CTES}, {_key_maps(*STORED.values())}, {RESOLVED_CTE}, {LOADED_CTE} "
                           "SELECT * FROM loaded")


def _pk(table: str, key: str, name: str) -> str:
    return (f"SELECT '{name}' AS constraint_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows FROM (SELECT {key}, "
            f"count(*) AS n FROM {table} GROUP BY {key}) WHERE {key} IS NULL OR n > 1")


def _fk(fk: str, table: str, pk: str, name: str) -> str:
    return (f"SELECT '{name}', CAST(count(*) AS BIGINT) FROM sale_facts f WHERE f.{fk} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {table} d WHERE d.{pk} = f.{fk})")


KEY_VIOLATION_COUNTS_SQL = " UNION ALL ".join([
    _pk("retailer_dim", "retailer_entry_id", "retailer_pk"), _pk("product_dim", "product_id", "product_pk"),
    _pk("location_dim", "location_id", "location_pk"), _pk("sale_facts", "transaction_id", "transaction_pk"),
    _fk("retailer_entry_id", "retailer_dim", "retailer_entry_id", "fact_retailer_fk"),
    _fk("product_id", "product_dim", "product_id", "fact_product_fk"),
    _fk("location_id", "location_dim", "location_id", "fact_location_fk"),
])

SQL = {
    "retailer_dimension_build": RETAILER_FIRST_BUILD_SQL,
    "product_dimension_build": PRODUCT_FIRST_BUILD_SQL,
    "location_dimension_build": LOCATION_FIRST_BUILD_SQL,
    "retailer_insert_new": RETAILERS_WITH_NEW_PAIRS_SQL,
    "product_upsert": PRODUCTS_UPSERTED_SQL,
    "product_upsert_append": PRODUCTS_APPENDED_SQL,
    "location_upsert": LOCATIONS_UPSERTED_SQL,
    "surrogate_keys": NEW_LOCATION_IDS_SQL,
    "latest_key_map": LATEST_PRODUCT_IDS_SQL,
    "retailer_key_map": LATEST_RETAILER_ENTRIES_SQL,
    "location_key_map": LATEST_LOCATION_IDS_SQL,
    "resolve_fact_keys": FACT_KEYS_FROM_STORED_SQL,
    "drop_unresolved_facts": RESOLVED_FACTS_KEPT_SQL,
    "key_violations": KEY_VIOLATION_COUNTS_SQL,
}
