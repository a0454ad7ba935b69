"""Strict parsers for feed cells.

Each parser takes a raw text cell whose null tokens are already null and returns a typed value,
or null when the text does not fit the rule. Nothing leaves the JVM: every step is a built-in
expression, so a whole cleaning projection compiles into one generated stage. Characters are
removed with `translate` and blanks with `btrim`; the one regular expression per cell checks
the remaining text's form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.nulls import BLANK_CHARS
from salesmart.schemas import MARGIN, MONEY, PERCENT_FRACTION

# An optional sign, digits and an optional fraction; and the whole-number form.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Day/month/year with one or two digits for day and month and four for the year.
DAY_FIRST_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_DATE_FORMAT = "d/M/yyyy"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(c, F.lit(BLANK_CHARS))


def drop_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character in `chars` (a character map, not a regex)."""
    return F.translate(c, chars, "")


def _checked(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def parse_money(c: Column) -> Column:
    """Money text to decimal(18,2): drop every '$' and ',', then blanks; round half away from zero.

    '$1,050.00' -> 1050.00, '-$120.00' -> -120.00, '$5,00' -> 500.00; '($5.00)' -> null.
    Casting the text straight to the target scale rounds once, so no double rounding occurs.
    """
    text = strip_blanks(drop_chars(c, "$,"))
    return _checked(text, DECIMAL_TEXT, text.try_cast(MONEY))


def parse_units(c: Column) -> Column:
    """Whole-number text with thousands separators to bigint: '1,200' -> 1200; '12.5' -> null."""
    text = strip_blanks(drop_chars(c, ","))
    return _checked(text, INTEGER_TEXT, text.try_cast("bigint"))


def parse_percent(c: Column) -> Column:
    """Percent text to a fraction, decimal(12,6), always divided by 100.

    '35.5%' -> 0.355000 and '0.355' -> 0.003550. Rounding the number to 4 places and then
    dividing by 100 is exact, and equals rounding the fraction to 6 places half away from zero.
    """
    text = strip_blanks(drop_chars(c, "%"))
    fraction = (text.try_cast("decimal(14,4)") / F.lit(100)).try_cast(PERCENT_FRACTION)
    return _checked(text, DECIMAL_TEXT, fraction)


def parse_day_first_date(c: Column) -> Column:
    """Day-first date text to a date; impossible days, month-first and ISO text give null."""
    text = strip_blanks(c)
    return _checked(text, DAY_FIRST_DATE_TEXT, F.try_to_date(text, DAY_FIRST_DATE_FORMAT))


def parse_code(c: Column) -> Column:
    """A retailer code: whole number after trimming blanks."""
    text = strip_blanks(c)
    return _checked(text, INTEGER_TEXT, text.try_cast("bigint"))


def margin_as_stored(fraction: Column) -> Column:
    """A margin fraction rounded half away from zero to two places, as a stored sale keeps it."""
    return fraction.try_cast(MARGIN)


def date_as_timestamp(d: Column) -> Column:
    """A calendar date as a midnight timestamp without time zone."""
    return d.cast("timestamp_ntz")
