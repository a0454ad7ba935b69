"""Feed files read together by header name, and the daily sales stream over arriving feed files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.schemas import CSV_HEADER_TO_FEED, FEED_ROWS
from salesmart.sources.feed import read_feed_csv
from salesmart.streaming.feed_sales import read_feed_sales, run_feed_sales_stream

HEADERS = list(CSV_HEADER_TO_FEED)


def write_csv(path, headers, rows):
    lines = [",".join(headers), *[",".join(row.get(h, "") for h in headers) for row in rows]]
    path.write_text("\r\n".join(lines), encoding="utf-8")


def test_files_with_other_column_orders_keep_their_cells(spark, tmp_path):
    write_csv(tmp_path / "a.csv", HEADERS, [{"Region": "East", "State": "NY", "Total Sales": '"$1,000.00"'}, {"Region": "West"}])
    write_csv(tmp_path / "b.csv", ["Note", *reversed(HEADERS)], [{"Region": "South", "State": "TX", "City": '"The ""Big"" One"', "Note": "x"}])
    write_csv(tmp_path / "c.csv", HEADERS, [])
    rows = read_feed_csv(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    assert [(r.file_name[-5:], r.line_no, r.region, r.state, r.city, r.total_sales) for r in rows] == [
        ("a.csv", 1, "East", "NY", None, "$1,000.00"), ("a.csv", 2, "West", None, None, None),
        ("b.csv", 1, "South", "TX", 'The "Big" One', None)]


def test_a_file_that_lacks_a_column_fails_the_read(spark, tmp_path):
    write_csv(tmp_path / "a.csv", HEADERS, [{"Region": "East"}])
    write_csv(tmp_path / "b.csv", HEADERS[:-1], [{"Region": "West"}])
    with pytest.raises(ValueError, match="b.csv"):
        read_feed_csv(spark, str(tmp_path))


def test_stream_counts_a_line_delivered_again_once(spark, tmp_path):
    def deliver(lines):
        rows = [{"file_name": "f", "line_no": n, "invoice_date": "01/02/2021", "total_sales": amount, "product": product,
                 "city": "C", "state": "S", "region": "R"} for n, amount, product in lines]
        spark.createDataFrame([tuple(r.get(f.name) for f in FEED_ROWS.fields) for r in rows], FEED_ROWS) \
            .write.mode("append").parquet(str(tmp_path / "feed"))
        run_feed_sales_stream(spark, str(tmp_path / "feed"), str(tmp_path / "daily"), str(tmp_path / "checkpoint"))
        return [tuple(r) for r in read_feed_sales(spark, str(tmp_path / "daily")).collect()]

    day = dt.date(2021, 2, 1)
    assert deliver([(1, "$5.00", "Boots"), (2, "$5.00", "Boots"), (3, "$9.00", "NA")]) == [(day, 2, Decimal("10.00"))]
    assert deliver([(1, "$5.00", "Boots"), (4, "bad", "Caps")]) == [(day, 3, Decimal("10.00"))]
