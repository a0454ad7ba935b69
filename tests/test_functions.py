"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.bands import lifecycle_stage
from salesmart.functions.nulls import NULL_TOKENS, null_tokens_to_null
from salesmart.functions.parsing import parse_code, parse_day_first_date, parse_money, parse_percent, parse_units
from salesmart.functions.rounding import ratio_rounded

BLANK = " \t\n\x0b\f\r"
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+")


def py_money(s):
    t = s.replace("$", "").replace(",", "").strip(BLANK)
    if not NUMBER.fullmatch(t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


def py_units(s):
    t = s.replace(",", "").strip(BLANK)
    if not WHOLE.fullmatch(t) or not -(2 ** 63) <= int(t) < 2 ** 63:
        return None
    return int(t)


def py_percent(s):
    t = s.replace("%", "").strip(BLANK)
    if not NUMBER.fullmatch(t):
        return None
    v = (Decimal(t) / 100).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 6 else None


def py_date(s):
    t = s.strip(BLANK)
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


EDGE_CELLS = ["$1,050.00", " $5.00 ", "1050", "-$120.00", "$5,00", "($5.00)", "USD 5.00", "#VALUE!", "50.00",
              "1.005", "-1.005", "1.004999", "+7", "5.", ".5", "1,200", "0", "12.5", "40 units", "35%", "35.5%",
              "0.355", " 26% ", "n.a.", "13/01/2021", "1/2/2021", "31/02/2021", "03/17/2021", "2021-03-17",
              " 1/2/2021 ", "29/02/2020", "29/02/2021", "1/2/20211", "\t9\t", "-0", "99999999999999999999"]


def _collect(spark, cells, fn):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parsers_match_python_rules_on_edge_cells(spark):
    assert _collect(spark, EDGE_CELLS, parse_money) == [py_money(c) for c in EDGE_CELLS]
    assert _collect(spark, EDGE_CELLS, parse_units) == [py_units(c) for c in EDGE_CELLS]
    assert _collect(spark, EDGE_CELLS, parse_percent) == [py_percent(c) for c in EDGE_CELLS]
    assert _collect(spark, EDGE_CELLS, parse_day_first_date) == [py_date(c) for c in EDGE_CELLS]
    assert _collect(spark, EDGE_CELLS, parse_code) == [py_units(c) if "," not in c else None for c in EDGE_CELLS]


money_text = st.builds(
    lambda sign, dollar, digits, frac, pad: f"{pad}{sign}{dollar}{digits}{frac}{pad}",
    st.sampled_from(["", "-", "+"]), st.sampled_from(["", "$"]),
    st.from_regex(r"[0-9]{1,3}(,[0-9]{3}){0,3}", fullmatch=True),
    st.sampled_from(["", ".5", ".05", ".005", ".125", ".995", ".", "%"]), st.sampled_from(["", " ", "\t"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_and_percent_match_python_on_generated_text(spark, cells):
    assert _collect(spark, cells, parse_money) == [py_money(c) for c in cells]
    assert _collect(spark, cells, parse_percent) == [py_percent(c) for c in cells]


def test_null_tokens(spark):
    cells = [None, "", "  ", "\t", *NULL_TOKENS, " NA", "na", "Null", "x", "0"]
    expected = [None] * (4 + len(NULL_TOKENS)) + [" NA", "na", "Null", "x", "0"]
    assert _collect(spark, cells, null_tokens_to_null) == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 14, 10 ** 14), st.integers(-5000, 5000)), min_size=1, max_size=50))
def test_ratio_rounding_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(Decimal(n).scaleb(-2), d) for n, d in pairs], "n decimal(18,2), d long")
    got = [r[0] for r in df.select(ratio_rounded(F.col("n"), 2, F.col("d"), 0, 6, "decimal(30,6)")).collect()]
    want = [None if d == 0 else py_ratio_scaled(n, 2, d, 6) for n, d in pairs]
    assert got == want


def py_ratio_scaled(n_units: int, n_places: int, d: int, places: int) -> Decimal:
    num = abs(n_units) * 10 ** (places - n_places)
    q = (2 * num + abs(d)) // (2 * abs(d))
    negative = (n_units < 0) != (d < 0)
    return Decimal(-q if negative else q).scaleb(-places)


def test_half_cent_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("0.04"), 10),
                                (Decimal("1.00"), 3), (Decimal("2.00"), 3)], "n decimal(18,2), d long")
    got = [r[0] for r in df.select(ratio_rounded(F.col("n"), 2, F.col("d"), 0, 2, "decimal(18,2)")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), Decimal("0.33"), Decimal("0.67")]


def test_lifecycle_bounds(spark):
    units = [None, 0, 499, 500, 2000, 2001, 5000, 5001, -3]
    df = spark.createDataFrame([(u,) for u in units], "u long")
    got = [r[0] for r in df.select(lifecycle_stage(F.col("u"))).collect()]
    assert got == ["Decline", "Introduction", "Introduction", "Growth", "Growth", "Maturity", "Maturity",
                   "Decline", "Introduction"]


def py_micros(n_cents: int, units: int):
    if units == 0:
        return None
    q = (2 * abs(n_cents) * 10 ** 4 + abs(units)) // (2 * abs(units))
    return -q if (n_cents < 0) != (units < 0) else q


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.integers(-10 ** 6, 10 ** 8), st.integers(-10 ** 17 + 1, 10 ** 17 - 1)),
                          st.one_of(st.integers(-50, 5000), st.integers(-10 ** 18, 10 ** 18)),
                          st.integers(0, 10 ** 7)), min_size=1, max_size=40))
def test_per_sale_ratios_agree_on_both_paths(spark, rows):
    from salesmart.operators.marts import unit_margin, unit_price

    df = spark.createDataFrame([(Decimal(t).scaleb(-2), u, Decimal(p).scaleb(-2)) for t, u, p in rows],
                               "total_sales decimal(18,2), units_sold long, price_per_unit decimal(18,2)")
    got = [(r[0], r[1]) for r in df.select(unit_price(), unit_margin()).collect()]
    want = [(py_micros(t, u), py_micros(t - u * p, u) if abs(t - u * p) < 10 ** 36 else None) for t, u, p in rows]
    assert [(None if a is None else int(a), None if b is None else int(b)) for a, b in got] == want
