"""Delivered CSV files are loaded once each, also after an interrupted run. All lines are made up for the test."""

from __future__ import annotations

import pytest

from salesmart.plans import deliveries
from salesmart.schemas import CSV_HEADER_TO_FEED

HEADER = list(CSV_HEADER_TO_FEED)


def write(folder, name: str, sales: list[str | None], header: list[str] = HEADER) -> None:
    cells = {"Product": "Shoe", "City": "Bern", "State": "BE", "Region": "West", "Retailer": "Shop", "Retailer ID": "1"}
    lines = [",".join((cells | {"Total Sales": amount or ""}).get(c, "") for c in header) for amount in sales]
    (folder / name).write_text("\r\n".join([",".join(header), *lines]))


def loaded(rows) -> dict:
    return {r.file_name.rsplit("/", 1)[1]: (r.loaded_in_run, r.n_lines, r.n_facts, r.loaded_sales and int(r.loaded_sales)) for r in rows.collect()}


def test_files_are_loaded_once_whatever_happens(spark, warehouse, tmp_path, monkeypatch):
    write(tmp_path, "a.csv", ["$1.00", "$1.00"])
    write(tmp_path, "empty.csv", [])
    first = {"a.csv": (1, 2, 2, 2), "empty.csv": (1, 0, 0, None)}
    assert loaded(deliveries.load_deliveries(warehouse, str(tmp_path))) == first
    write(tmp_path, "b.csv", ["$4.00", None], HEADER[::-1])
    write(tmp_path, "c [d].csv", ["$8.00"])

    real = warehouse.append

    def stopped(name, df):
        if name == "loaded_files":
            raise OSError("stopped")
        real(name, df)

    monkeypatch.setattr(warehouse, "append", stopped)
    with pytest.raises(OSError, match="stopped"):
        deliveries.load_deliveries(warehouse, str(tmp_path))
    assert warehouse.read("sales_transaction").count() == 5
    monkeypatch.setattr(warehouse, "append", real)
    for _ in range(2):
        rows = loaded(deliveries.load_deliveries(warehouse, str(tmp_path)))
        assert rows == first | {"b.csv": (2, 2, 2, 4), "c%20%5Bd%5D.csv": (2, 1, 1, 8)}
        facts = warehouse.read("sales_transaction")
        assert facts.count() == facts.select("transaction_id").distinct().count() == 5
        assert warehouse.read("product").count() == warehouse.read("location").count() == warehouse.read("retailer").count() == 1
