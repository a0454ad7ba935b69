"""Invariants: ids and samples do not depend on partitioning, upserts are idempotent, feed CSV
columns bind by header name, and incremental upkeep equals a rebuild."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from salesmart.operators import dimensions as dims
from salesmart.operators.cleaning import clean_feed, ingest_feed
from salesmart.operators.marts import daily_sales
from salesmart.operators.numbering import with_consecutive_ids
from salesmart.operators.sampling import representative_sample, stratified_sample
from salesmart.plans.common import first_load_sample, stored, stored_warehouse
from salesmart.plans.load import fact_append
from salesmart.plans.maintenance import update_daily_summary
from salesmart.plans.refresh import rebuild_daily_summary
from salesmart.schemas import RETAILER_KEY
from salesmart.sources.feed import read_feed_csv, read_feed_table
from salesmart.sources.tables import table_path
from salesmart.streaming.daily_sales import read_summary, run_daily_sales_stream


def test_consecutive_ids_follow_order_and_split_a_hot_tie(spark):
    # One key holds most rows; ids must still be 1..n, ascending with the key.
    rows = [(0 if i % 3 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    for parts in (1, 7):
        numbered = with_consecutive_ids(df.repartition(parts), ["k"], "id", start=11).collect()
        ids = sorted(r.id for r in numbered)
        assert ids == list(range(11, 11 + len(rows)))
        by_id = sorted(numbered, key=lambda r: r.id)
        assert [r.k for r in by_id] == sorted(r.k for r in by_id)


def test_src_order_is_file_order_whatever_the_partitioning(spark, data_root):
    raw = read_feed_table(spark, table_path(os.path.join(data_root, "sf0.001"), "feed_rows"))
    a = ingest_feed(raw.repartition(1)).collect()
    b = ingest_feed(raw.repartition(9, "retailer")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r.src_order for r in a) == list(range(1, len(a) + 1))


def test_samples_do_not_depend_on_partitioning(spark, data_root):
    raw = read_feed_table(spark, table_path(os.path.join(data_root, "sf0.001"), "feed_rows"))
    one = clean_feed(ingest_feed(raw.repartition(1)))
    many = clean_feed(ingest_feed(raw.repartition(11)))
    for draw in (stratified_sample, lambda c: representative_sample(c, min_rows=5000)):
        assert sorted(map(tuple, draw(one).collect())) == sorted(map(tuple, draw(many).collect()))


def test_upserts_are_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    s = first_load_sample(spark, data_dir)
    retailer = stored(spark, data_dir, "retailer_dim")
    once = spark.createDataFrame(dims.retailer_insert_new(retailer, s.retailer_rows).collect(), retailer.schema)
    twice = dims.retailer_insert_new(once, s.retailer_rows)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    product = stored(spark, data_dir, "product_dim")
    offers = dims.incoming_products(s.sample, s.load_order)
    p1 = spark.createDataFrame(dims.product_upsert(product, offers).collect(), product.schema)
    assert sorted(map(tuple, dims.product_upsert(p1, offers).collect())) == sorted(map(tuple, p1.collect()))
    assert once.select(*RETAILER_KEY).distinct().count() == once.count() - retailer.count() + \
        retailer.select(*RETAILER_KEY).distinct().count()


def test_csv_columns_bind_by_header_name(spark):
    # Invented lines; the second file lists the same columns in another order.
    header = ["Retailer", "Retailer ID", "Invoice Date", "Region", "State", "City", "Product", "Price per Unit",
              "Units Sold", "Total Sales", "Operating Profit", "Operating Margin", "Sales Method"]
    line = ["Acme", "1", "01/02/2021", "East", "NY", "Albany", "Boots", "$50.00", "1,200", "$60,000.00",
            "$30,000.00", "50%", "Online"]
    order = list(reversed(range(len(header))))
    folders = []
    for cols in (list(range(len(header))), order):
        folder = tempfile.mkdtemp(prefix="salesmart-test-csv-")
        with open(os.path.join(folder, "feed.csv"), "w", encoding="utf-8") as fh:
            fh.write(",".join(header[i] for i in cols) + "\n")
            fh.write(",".join(f'"{line[i]}"' for i in cols) + "\n")
        folders.append(folder)
    first, second = (clean_feed(ingest_feed(read_feed_csv(spark, f))).collect() for f in folders)
    assert first == second
    assert first[0].units_sold == 1200 and str(first[0].total_sales) == "60000.00"


def test_incremental_summary_and_stream_equal_a_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    wh = stored_warehouse(spark, data_dir, "test-daily")
    rebuild_daily_summary(wh)
    batch = stored(spark, data_dir, "new_sale_facts")
    fact_append(wh, batch)
    incremental = sorted(map(tuple, update_daily_summary(wh, batch).collect()))
    rebuilt = sorted(map(tuple, daily_sales(wh.read("sales_transaction")).collect()))
    assert incremental == rebuilt

    stream_wh = stored_warehouse(spark, data_dir, "test-stream")
    stream_wh.materialize("sales_transaction")
    facts, summary = stream_wh.path("sales_transaction"), stream_wh.path("stream_summary")
    checkpoint = stream_wh.path("_checkpoints/stream")
    run_daily_sales_stream(spark, facts, summary, checkpoint)
    run_daily_sales_stream(spark, facts, summary, checkpoint)  # a restart with nothing new adds nothing
    fact_append(stream_wh, batch)
    fact_append(stream_wh, batch.limit(0))
    run_daily_sales_stream(spark, facts, summary, checkpoint, max_files_per_trigger=1)
    assert sorted(map(tuple, read_summary(spark, summary).collect())) == rebuilt


def test_reconciled_totals_agree(spark, data_root):
    from salesmart.plans.mart_jobs import totals_reconciliation

    rows = {r.source: r for r in totals_reconciliation(spark, os.path.join(data_root, "sf0.01")).collect()}
    facts = stored(spark, os.path.join(data_root, "sf0.01"), "sale_facts")
    assert rows["daily_summary"].total_sales == rows["facts"].total_sales
    assert rows["daily_summary"].n_facts == rows["facts"].n_facts == facts.count()
    kept = facts.join(stored(spark, os.path.join(data_root, "sf0.01"), "product_dim"), "product_id")
    assert rows["product_mart"].n_facts == kept.count()
    assert rows["product_mart"].total_sales == kept.agg(F.sum("total_sales")).first()[0]


def test_csv_lines_of_several_files_are_numbered_in_file_then_line_order(spark):
    # Two invented feed files; names sort by delivery date.
    header = ("Retailer,Retailer ID,Invoice Date,Region,State,City,Product,Price per Unit,Units Sold,Total Sales,"
              "Operating Profit,Operating Margin,Sales Method")
    folder = tempfile.mkdtemp(prefix="salesmart-test-csv-")
    for name, first in (("sales_20210102.csv", 4), ("sales_20210101.csv", 1)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(header + "\n")
            for i in range(first, first + 3):
                fh.write(f"R,{i},01/01/2021,East,NY,Albany,P{i},$1.00,1,$1.00,$0.10,10%,Online\n")
    rows = clean_feed(ingest_feed(read_feed_csv(spark, folder))).collect()
    assert sorted((r.src_order, r.retailer_id) for r in rows) == [(i, i) for i in range(1, 7)]


def test_seeded_warehouse_stores_appended_rows_beside_its_seeds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    wh = stored_warehouse(spark, data_dir, "test-seeds")
    facts = stored(spark, data_dir, "sale_facts")
    assert wh.read("sales_transaction").count() == facts.count()
    batch = stored(spark, data_dir, "new_sale_facts")
    fact_append(wh, batch)
    assert wh.read("sales_transaction").count() == facts.count() + batch.count()
    assert stored(spark, data_dir, "sale_facts").count() == facts.count()
    assert wh.read("product_analytics").count() == 0


def test_refreshing_marts_twice_changes_nothing(spark, data_root):
    from salesmart.plans.refresh import refresh_marts

    wh = stored_warehouse(spark, os.path.join(data_root, "sf0.001"), "test-refresh")
    tables = ("product_analytics", "market_performance", "daily_sales_summary")
    first_counts = sorted(map(tuple, refresh_marts(wh, "2021-12-31").collect()))
    first = {t: sorted(map(tuple, wh.read(t).collect())) for t in tables}
    assert sorted(map(tuple, refresh_marts(wh, "2021-12-31").collect())) == first_counts
    assert {t: sorted(map(tuple, wh.read(t).collect())) for t in tables} == first
    refresh_marts(wh, "2022-01-31")
    ids = [r.market_performance_id for r in wh.read("market_performance").collect()]
    assert len(ids) == len(set(ids)) == 2 * len(first["market_performance"])
