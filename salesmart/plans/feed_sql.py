"""DuckDB SQL stating what the feed jobs return, over the data folder's tables as views.

Shared fragments (the cleaned feed, the deduplicated feed, the load's sample) are composed into
one statement per job. The draw order is the first 15 hex digits of md5("seed:src_order"),
then src_order, the same order the Spark jobs use.
"""

from __future__ import annotations

from salesmart.functions.nulls import NULL_TOKENS

BLANKS = r"[ \t\n\x0B\f\r]"
_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)
TEXT_COLUMNS = ["retailer", "retailer_id", "invoice_date", "region", "state", "city", "product", "price_per_unit",
                "units_sold", "total_sales", "operating_profit", "operating_margin", "sales_method"]
CLEAN_COLUMNS = ("src_order, retailer_id, retailer_name, invoice_date, region, state, city, product_name, "
                 "price_per_unit, units_sold, total_sales, operating_profit, operating_margin, sales_method")


def nulled(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '{BLANKS}*') OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{BLANKS}+|{BLANKS}+$', '', 'g')"


def _money(c: str) -> str:
    t = _strip(f"regexp_replace({c}, '[$,]', '', 'g')")
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


def _units(c: str) -> str:
    t = _strip(f"regexp_replace({c}, ',', '', 'g')")
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _code(c: str) -> str:
    t = _strip(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _percent(c: str) -> str:
    t = _strip(f"regexp_replace({c}, '%', '', 'g')")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(14,4)) * 0.01 AS DECIMAL(12,6)) END")


def _date(c: str) -> str:
    t = _strip(c)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _margin(c: str) -> str:
    return f"TRY_CAST({_percent(c)} AS DECIMAL(5,2))"


# Raw feed with null tokens nulled and lines numbered in file order.
INGESTED_CTE = (
    "ingested AS (SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS src_order, "
    + ", ".join(f"{nulled(c)} AS {c}" for c in TEXT_COLUMNS) + " FROM feed_rows)"
)

# The typed feed: malformed cells are null.
CLEAN_CTE = INGESTED_CTE + ", clean AS (SELECT src_order, " + ", ".join([
    f"{_code('retailer_id')} AS retailer_id", "retailer AS retailer_name", f"{_date('invoice_date')} AS invoice_date",
    "region", "state", "city", "product AS product_name", f"{_money('price_per_unit')} AS price_per_unit",
    f"{_units('units_sold')} AS units_sold", f"{_money('total_sales')} AS total_sales",
    f"{_money('operating_profit')} AS operating_profit", f"{_margin('operating_margin')} AS operating_margin",
    "sales_method",
]) + " FROM ingested)"


def _first_per_group(source: str, keys: str) -> str:
    return (f"SELECT {CLEAN_COLUMNS} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY src_order) AS rn "
            f"FROM {source}) WHERE rn = 1")


def _draw(seed: int = 1) -> str:
    return f"substr(md5('{seed}:' || CAST(src_order AS VARCHAR)), 1, 15)"


def _sample_ctes(base_keys: str, min_rows: int = 500) -> str:
    """CTEs dedup, base (full strata), pool, added and sample over `clean`."""
    full = " AND ".join(f"{k.strip()} IS NOT NULL" for k in base_keys.split(","))
    return (
        f"dedup AS ({_first_per_group('clean', base_keys)}), "
        f"base AS (SELECT * FROM dedup WHERE {full}), "
        "pool AS (SELECT * FROM clean WHERE src_order NOT IN (SELECT src_order FROM base)), "
        f"needed AS (SELECT {min_rows} - count(*) AS n FROM base), "
        f"added AS (SELECT *, CAST(row_number() OVER (ORDER BY {_draw()}, src_order) AS BIGINT) AS draw_rank FROM pool "
        "QUALIFY draw_rank <= (SELECT n FROM needed)), "
        f"sample AS (SELECT {CLEAN_COLUMNS}, 0 AS sample_part, CAST(NULL AS BIGINT) AS draw_rank FROM base "
        f"UNION ALL SELECT {CLEAN_COLUMNS}, 1 AS sample_part, draw_rank FROM added)"
    )


STRATUM_KEYS = "sales_method, region, state, product_name"
# Everything up to the load's sample: clean, dedup, base, pool, added, sample.
SAMPLE_CTES = CLEAN_CTE + ", " + _sample_ctes(STRATUM_KEYS)

FEED_INGEST_SQL = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

RENAMED_FEED_SQL = ("SELECT file_name, line_no, retailer AS retailer_name, product AS product_name, retailer_id, "
                    "invoice_date, region, state, city, price_per_unit, units_sold, total_sales, operating_profit, "
                    "operating_margin, sales_method FROM feed_rows")

CLEAN_CURRENCY_SQL = (f"WITH {INGESTED_CTE} SELECT src_order, {_money('price_per_unit')} AS price_per_unit, "
                      f"{_money('total_sales')} AS total_sales, {_money('operating_profit')} AS operating_profit "
                      "FROM ingested")

CLEAN_INTEGER_SQL = f"WITH {INGESTED_CTE} SELECT src_order, {_units('units_sold')} AS units_sold FROM ingested"

CLEAN_PERCENT_SQL = (f"WITH {INGESTED_CTE} SELECT src_order, {_percent('operating_margin')} AS operating_margin "
                     "FROM ingested")

CLEAN_DATE_SQL = f"WITH {INGESTED_CTE} SELECT src_order, {_date('invoice_date')} AS invoice_date FROM ingested"

CONFORMED_TYPES_SQL = (
    f"WITH {INGESTED_CTE} SELECT src_order, CAST({_date('invoice_date')} AS TIMESTAMP) AS invoice_date, "
    f"{_units('units_sold')} AS units_sold, {_money('total_sales')} AS total_sales, "
    f"{_money('operating_profit')} AS operating_profit, {_margin('operating_margin')} AS operating_margin FROM ingested"
)

CLEAN_FEED_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CHECKED_RULES = {
    "retailer_id": _code("retailer_id"), "invoice_date": _date("invoice_date"),
    "price_per_unit": _money("price_per_unit"), "units_sold": _units("units_sold"),
    "total_sales": _money("total_sales"), "operating_profit": _money("operating_profit"),
    "operating_margin": _margin("operating_margin"),
}
MALFORMED_CELLS_SQL = f"WITH {INGESTED_CTE} " + " UNION ALL ".join(
    f"SELECT src_order, '{c}' AS column_name, {c} AS raw_value FROM ingested WHERE {c} IS NOT NULL AND ({rule}) IS NULL"
    for c, rule in CHECKED_RULES.items())

RETAILER_KEYS_PRESENT_SQL = (f"WITH {CLEAN_CTE} SELECT src_order, retailer_id, retailer_name FROM clean "
                             "WHERE retailer_id IS NOT NULL AND retailer_name IS NOT NULL")

FIRST_ROW_PER_STRATUM_SQL = f"WITH {CLEAN_CTE} {_first_per_group('clean', STRATUM_KEYS)}"

DISTINCT_RETAILER_PAIRS_SQL = (f"WITH {CLEAN_CTE}, dedup AS ({_first_per_group('clean', STRATUM_KEYS)}) "
                               "SELECT DISTINCT retailer_id, retailer_name FROM dedup")

SEEDED_ROW_PER_STRATUM_SQL = (
    f"WITH {CLEAN_CTE} SELECT {CLEAN_COLUMNS} FROM (SELECT *, row_number() OVER (PARTITION BY {STRATUM_KEYS} "
    f"ORDER BY {_draw()}, src_order) AS rn FROM clean WHERE sales_method IS NOT NULL AND region IS NOT NULL "
    "AND state IS NOT NULL AND product_name IS NOT NULL) WHERE rn = 1"
)

UNSAMPLED_POOL_SQL = f"WITH {SAMPLE_CTES} SELECT * FROM pool"

EXACT_N_DRAW_SQL = (f"WITH {SAMPLE_CTES} SELECT {CLEAN_COLUMNS} FROM pool "
                    f"ORDER BY {_draw()}, src_order LIMIT 500")

COARSE_TOP_UP_SQL = (f"WITH {CLEAN_CTE}, {_sample_ctes('sales_method, region, state')} "
                     f"SELECT {CLEAN_COLUMNS} FROM sample")

LOAD_SAMPLE_SQL = f"WITH {SAMPLE_CTES} SELECT {CLEAN_COLUMNS} FROM sample"

FEED_SQL = {
    "feed_ingest": FEED_INGEST_SQL,
    "rename_columns": RENAMED_FEED_SQL,
    "clean_currency": CLEAN_CURRENCY_SQL,
    "clean_integer": CLEAN_INTEGER_SQL,
    "clean_percent": CLEAN_PERCENT_SQL,
    "clean_date": CLEAN_DATE_SQL,
    "conform_types": CONFORMED_TYPES_SQL,
    "feed_clean": CLEAN_FEED_SQL,
    "feed_validation": MALFORMED_CELLS_SQL,
    "drop_null_keys": RETAILER_KEYS_PRESENT_SQL,
    "dedup_keep_first": FIRST_ROW_PER_STRATUM_SQL,
    "distinct_retailer_keys": DISTINCT_RETAILER_PAIRS_SQL,
    "stratified_sample": SEEDED_ROW_PER_STRATUM_SQL,
    "unsampled_rows": UNSAMPLED_POOL_SQL,
    "sample_exact_n": EXACT_N_DRAW_SQL,
    "sample_top_up": COARSE_TOP_UP_SQL,
    "representative_sample": LOAD_SAMPLE_SQL,
}
