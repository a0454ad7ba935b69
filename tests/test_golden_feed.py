"""A nine-line CSV feed covering every lifecycle band, loaded end to end, and its variations.

The feed below is invented for these tests; retailers, places and products are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleaning import MalformedFeedError, clean_feed, ingest_feed
from salesmart.operators.marts import daily_sales, market_penetration_view, market_performance, product_lifecycle_view
from salesmart.plans.load import load_star
from salesmart.plans.maintenance import update_daily_summary
from salesmart.plans.refresh import append_market_snapshot, rebuild_daily_summary, refresh_product_mart
from salesmart.sources.feed import read_feed_csv

HEADER = ("Retailer,Retailer ID,Invoice Date,Region,State,City,Product,Price per Unit,Units Sold,Total Sales,"
          "Operating Profit,Operating Margin,Sales Method")
LINES = [
    'Acme,1,01/02/2021,East,NY,Albany,Boots,$50.00,"1,200","$60,000.00","$30,000.00",50%,Online',
    'Acme,1,2/2/2021,East,NY,Buffalo,Boots,$55.00,100,"$5,500.00","$2,200.00",40%,Online',
    'Bolt,1,02/02/2021,West,CA,Fresno,Boots,$40.00,800,"$32,000.00","$11,200.00",35%,Online',
    'Bolt,1,13/01/2021,West,CA,Fresno,Caps,$10.00,499,"$4,990.00",$998.00,20%,In-store',
    'Core,2,01/02/2021,East,NY,Albany,Socks,"$5.00 ","2,000","$10,000.00","$3,550.00",35.5%,Online',
    'Core,2,3/2/2021,West,CA,Fresno,Socks,$8.00,1,$8.00,$2.00,25%,In-store',
    'Acme,1,03/02/2021,West,WA,Tacoma,Tees,$20.00,"5,001","$100,020.00","$25,005.00",25%,Online',
    'Core,2,02/02/2021,East,NY,Albany,Bags,$30.00,500,"$15,000.00","$4,500.00",30%,In-store',
    'Bolt,1,13/01/2021,East,NY,Albany,Vests,$12.00,"5,000","$60,000.00","$6,000.00",10%,Online',
]

LIFECYCLE = {
    "Bags": (dt.date(2021, 2, 2), 500, D("15000.00"), D("0.00"), "Growth", D("30.00"), D("30.00")),
    "Boots": (dt.date(2021, 2, 1), 2000, D("92000.00"), D("12000.00"), "Growth", D("45.00"), D("40.00")),
    "Caps": (dt.date(2021, 1, 13), 499, D("4990.00"), D("0.00"), "Introduction", D("10.00"), D("10.00")),
    "Socks": (dt.date(2021, 2, 1), 2001, D("10008.00"), D("3.00"), "Maturity", D("6.50"), D("5.00")),
    "Tees": (dt.date(2021, 2, 3), 5001, D("100020.00"), D("0.00"), "Decline", D("20.00"), D("20.00")),
    "Vests": (dt.date(2021, 1, 13), 5000, D("60000.00"), D("0.00"), "Maturity", D("12.00"), D("12.00")),
}
REGIONS = {
    "East": (D("145000.00"), 8700, D("24.25"), D("2.50"), D("51.42")),
    "West": (D("137018.00"), 6301, D("19.50"), D("0.75"), D("48.58")),
}
DAILY = {dt.date(2021, 1, 13): D("64990.00"), dt.date(2021, 2, 1): D("70000.00"),
         dt.date(2021, 2, 2): D("47000.00"), dt.date(2021, 2, 3): D("100028.00")}


def write_feed(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="salesmart-test-feed-")
    with open(os.path.join(folder, "sales_20210204.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    return folder


def cleaned(spark, lines, on_error="null"):
    raw = read_feed_csv(spark, write_feed(lines))
    return clean_feed(ingest_feed(raw), on_error=on_error)


def lifecycle_rows(wh):
    refresh_product_mart(wh)
    view = product_lifecycle_view(wh.read("product_analytics"), wh.read("product")).collect()
    return {r.product_name: tuple(r)[1:] for r in view}


def region_rows(wh, date="2021-02-28"):
    append_market_snapshot(wh, date)
    return {r.region: tuple(r)[1:] for r in market_penetration_view(wh.read("market_performance")).collect()}


def test_golden_load_gives_golden_views(spark, warehouse):
    result = load_star(warehouse, cleaned(spark, LINES), min_rows=0)
    assert {t: warehouse.read(t).count() for t in ("retailer", "product", "location", "sales_transaction")} == {
        "retailer": 3, "product": 6, "location": 3, "sales_transaction": 8}
    assert result.stage_counts() == {"read": 9, "deduplicated": 8, "sampled": 8, "written": 8}
    got = lifecycle_rows(warehouse)
    assert got == {k: (v[0], v[1], v[2], v[3], v[4], v[5], v[6]) for k, v in LIFECYCLE.items()}
    assert region_rows(warehouse) == REGIONS
    rebuild_daily_summary(warehouse)
    assert {r.sale_date: r.total_daily_sales for r in warehouse.read("daily_sales_summary").collect()} == DAILY


def test_floor_above_strata_brings_back_dropped_line(spark, warehouse):
    load_star(warehouse, cleaned(spark, LINES), min_rows=9)
    assert warehouse.read("sales_transaction").count() == 9
    boots = lifecycle_rows(warehouse)["Boots"]
    assert boots[1] == 2100 and boots[4] == "Maturity" and boots[6] == D("55.00")


def test_append_conflict_mode_keeps_views(spark, warehouse):
    load_star(warehouse, cleaned(spark, LINES), min_rows=0, on_conflict="append")
    assert warehouse.read("product").count() == 8
    assert warehouse.read("location").count() == 8
    got = lifecycle_rows(warehouse)
    assert got == {k: (v[0], v[1], v[2], v[3], v[4], v[5], v[6]) for k, v in LIFECYCLE.items()}


def test_share_denominator_includes_facts_without_location(spark, warehouse):
    load_star(warehouse, cleaned(spark, LINES), min_rows=0)
    facts = warehouse.read("sales_transaction")
    extra = facts.limit(1).select(
        F.lit(1000).cast("long").alias("transaction_id"), "retailer_entry_id", "product_id",
        F.lit(None).cast("long").alias("location_id"), "invoice_date", "units_sold",
        F.lit(D("282018.00")).cast("decimal(18,2)").alias("total_sales"), "operating_profit", "operating_margin",
        "sales_method")
    shares = {r.region: r.market_share for r in market_performance(
        facts.unionByName(extra), warehouse.read("location"), warehouse.read("product")).collect()}
    assert shares == {"East": D("25.71"), "West": D("24.29")}


def test_new_sales_raise_old_days_and_add_new_ones(spark, warehouse):
    load_star(warehouse, cleaned(spark, LINES), min_rows=0)
    rebuild_daily_summary(warehouse)
    facts = warehouse.read("sales_transaction")
    template = facts.where(F.col("transaction_id") == 1)
    batch = template.select(F.lit(101).cast("long").alias("transaction_id"), "retailer_entry_id", "product_id",
                            "location_id", F.lit("2021-02-01 00:00:00").cast("timestamp_ntz").alias("invoice_date"),
                            "units_sold", F.lit(D("10.00")).cast("decimal(18,2)").alias("total_sales"),
                            "operating_profit", "operating_margin", "sales_method").unionByName(
        template.select(F.lit(102).cast("long").alias("transaction_id"), "retailer_entry_id", "product_id",
                        "location_id", F.lit("2021-02-04 00:00:00").cast("timestamp_ntz").alias("invoice_date"),
                        "units_sold", F.lit(D("7.00")).cast("decimal(18,2)").alias("total_sales"),
                        "operating_profit", "operating_margin", "sales_method"))
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    summary = {r.sale_date: r.total_daily_sales for r in update_daily_summary(warehouse, batch).collect()}
    assert summary[dt.date(2021, 2, 1)] == D("70010.00") and summary[dt.date(2021, 2, 4)] == D("7.00")
    again = {r.sale_date: r.total_daily_sales for r in update_daily_summary(warehouse, batch).collect()}
    assert again == summary


def test_new_days_are_ignored_in_as_written_mode(spark, warehouse):
    load_star(warehouse, cleaned(spark, LINES), min_rows=0)
    rebuild_daily_summary(warehouse)
    facts = warehouse.read("sales_transaction")
    batch = facts.where(F.col("transaction_id") == 1).select(
        F.lit(102).cast("long").alias("transaction_id"), "retailer_entry_id", "product_id", "location_id",
        F.lit("2021-02-04 00:00:00").cast("timestamp_ntz").alias("invoice_date"), "units_sold",
        F.lit(D("7.00")).cast("decimal(18,2)").alias("total_sales"), "operating_profit", "operating_margin",
        "sales_method")
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    summary = {r.sale_date: r.total_daily_sales for r in update_daily_summary(
        warehouse, batch, new_dates="ignore").collect()}
    assert summary == DAILY


def test_zero_units_leave_the_average_but_stay_in_sums(spark, warehouse):
    lines = LINES + ['Bolt,1,13/01/2021,West,CA,Fresno,Caps,$10.00,0,$5.00,$1.00,20%,Outlet']
    load_star(warehouse, cleaned(spark, lines), min_rows=0)
    caps = lifecycle_rows(warehouse)["Caps"]
    assert caps[2] == D("4995.00") and caps[5] == D("10.00")


def test_missing_retailer_keeps_fact_missing_city_drops_it(spark, warehouse):
    lines = [LINES[0].replace("Acme,1,", ",1,", 1), LINES[2].replace("Fresno", "")]
    result = load_star(warehouse, cleaned(spark, lines), min_rows=0)
    facts = warehouse.read("sales_transaction").collect()
    assert len(facts) == 1 and facts[0].retailer_entry_id is None
    assert result.stage_counts()["written"] == 1


def test_regions_differing_in_case_are_two_groups(spark, warehouse):
    lines = [LINES[2], LINES[3].replace("West,CA", "west,CA")]
    load_star(warehouse, cleaned(spark, lines), min_rows=0)
    assert set(region_rows(warehouse)) == {"West", "west"}


@pytest.mark.parametrize("bad", [("01/02/2021", "31/02/2021"), ("01/02/2021", "01/13/2021"),
                                 ("$50.00", "($5)"), ('"1,200"', "1.5")])
def test_malformed_cells_raise_when_strict_and_load_as_null_otherwise(spark, bad):
    line = LINES[0].replace(bad[0], bad[1], 1)
    with pytest.raises(MalformedFeedError):
        cleaned(spark, [line], on_error="raise")
    row = cleaned(spark, [line]).first()
    assert None in (row.invoice_date, row.price_per_unit, row.units_sold)


def test_margins_are_stored_to_two_places(spark):
    rows = cleaned(spark, [LINES[4], LINES[5].replace("25%", "0.35")]).orderBy("src_order").collect()
    assert [r.operating_margin for r in rows] == [D("0.36"), D("0.00")]


def test_same_file_twice_doubles_facts_only(spark, warehouse):
    feed = cleaned(spark, LINES)
    load_star(warehouse, feed, min_rows=0)
    dims = {t: sorted(warehouse.read(t).collect()) for t in ("retailer", "product", "location")}
    load_star(warehouse, feed, min_rows=0)
    assert warehouse.read("sales_transaction").count() == 16
    assert {t: sorted(warehouse.read(t).collect()) for t in dims} == dims


def test_header_only_feed_gives_empty_tables(spark, warehouse):
    load_star(warehouse, cleaned(spark, []), min_rows=0)
    assert warehouse.read("sales_transaction").count() == 0
    assert lifecycle_rows(warehouse) == {}
    assert daily_sales(warehouse.read("sales_transaction")).count() == 0


def test_load_feed_counts_malformed_cells_and_strict_mode_writes_nothing(spark, warehouse):
    from salesmart.plans.load import load_feed

    lines = [LINES[0].replace("01/02/2021", "31/02/2021", 1), *LINES[1:]]
    ingested = ingest_feed(read_feed_csv(spark, write_feed(lines)))
    with pytest.raises(MalformedFeedError):
        load_feed(warehouse, ingested, strict=True, min_rows=0)
    assert warehouse.read("sales_transaction").count() == 0
    result = load_feed(warehouse, ingested, min_rows=0)
    assert result.malformed_counts()["invoice_date"] == 1
    assert sum(result.malformed_counts().values()) == 1


def test_key_audit_blocks_a_fact_write_that_breaks_keys(spark, warehouse):
    from salesmart.operators.quality import KeyViolationError

    load_star(warehouse, cleaned(spark, LINES), min_rows=0, check_keys=True)
    broken = warehouse.read("sales_transaction").limit(1).withColumn("product_id", F.lit(999).cast("long"))
    warehouse.append("sales_transaction", spark.createDataFrame(broken.collect(), broken.schema))
    with pytest.raises(KeyViolationError):
        load_star(warehouse, cleaned(spark, LINES), min_rows=0, check_keys=True)
    assert warehouse.read("sales_transaction").count() == 9


def test_adding_new_sales_as_a_dataframe_matches_the_stored_upkeep(spark, warehouse):
    from salesmart.plans.maintenance import add_new_sales

    load_star(warehouse, cleaned(spark, LINES[:5]), min_rows=0)
    rebuild_daily_summary(warehouse)
    before = warehouse.read("daily_sales_summary")
    before = spark.createDataFrame(before.collect(), before.schema)
    second = load_star(warehouse, cleaned(spark, LINES[5:]), min_rows=0)
    batch = warehouse.read("sales_transaction").where(F.col("transaction_id") >= second.first_transaction_id)
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    added = sorted(map(tuple, add_new_sales(before, batch).collect()))
    assert added == sorted(map(tuple, daily_sales(warehouse.read("sales_transaction")).collect()))
    assert added == sorted(map(tuple, update_daily_summary(warehouse, batch).collect()))
    known = sorted(map(tuple, add_new_sales(before, batch, new_dates="ignore").collect()))
    assert [d for d, _ in known] == sorted(r.sale_date for r in before.collect())
