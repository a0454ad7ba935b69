"""Null tokens of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in a delivered feed, matched exactly (case and blanks count).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Whitespace characters that count as blanks, as a regex class and as the characters themselves.
BLANKS = r"[ \t\n\x0B\f\r]"
BLANK_CHARS = " \t\n\x0b\f\r"


def is_null_token(c: Column) -> Column:
    """True when a raw cell holds no value: null, empty, only blanks, or a null token."""
    return c.isNull() | (F.btrim(c, F.lit(BLANK_CHARS)) == "") | c.isin(NULL_TOKENS)


def null_tokens_to_null(c: Column) -> Column:
    """The cell unchanged, or null when it holds no value."""
    return F.when(~is_null_token(c), c)
