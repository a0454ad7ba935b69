"""Cleaning the raw feed: null tokens, file-order numbering, typed columns and validation.

All cleaning is column-wise built-in expressions in a single projection, so it runs inside
whole-stage code generation with no Python on the data path and no shuffle, except the one
range exchange that numbers the lines in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.functions.nulls import null_tokens_to_null
from salesmart.functions.parsing import (
    date_as_timestamp, margin_as_stored, parse_code, parse_day_first_date, parse_money,
    parse_percent, parse_units,
)
from salesmart.operators.numbering import data_partitions, with_consecutive_ids
from salesmart.schemas import CLEAN_FEED_COLUMNS, FEED_RENAMES, FEED_TEXT_COLUMNS
from salesmart.sources.feed import FILE_ORDER

MONEY_COLUMNS = ["price_per_unit", "total_sales", "operating_profit"]
CONFORMED_COLUMNS = ["invoice_date", "units_sold", "total_sales", "operating_profit", "operating_margin"]

# Feed columns that are parsed, with the rule that reads each one. Text columns are kept as-is.
PARSED_COLUMNS = {
    "retailer_id": parse_code,
    "invoice_date": parse_day_first_date,
    "price_per_unit": parse_money,
    "units_sold": parse_units,
    "total_sales": parse_money,
    "operating_profit": parse_money,
    "operating_margin": lambda c: margin_as_stored(parse_percent(c)),
}


class MalformedFeedError(ValueError):
    """A strict load met feed cells that cannot be read."""


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename feed headers to warehouse names; every other column passes through unchanged."""
    return df.withColumnsRenamed(mapping or FEED_RENAMES)


def null_cells(lines: DataFrame) -> DataFrame:
    """Feed lines whose cells that hold a null token are null; all other cells stay as received."""
    return lines.withColumns({c: null_tokens_to_null(F.col(c)) for c in FEED_TEXT_COLUMNS if c in lines.columns})


def number_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw feed lines (all text columns, or only `columns`) with src_order, their 1-based place in file order.

    Lines that tie on the file order are exact copies, so any order among them is right.
    """
    lines = raw.select(*FILE_ORDER, *(columns or FEED_TEXT_COLUMNS))
    return with_consecutive_ids(lines, FILE_ORDER, "src_order", partitions=data_partitions(lines))


def ingest_feed(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null tokens become nulls and every line gets src_order, its 1-based place in file order.

    Numbering comes first: its range exchange spreads the rows over all partitions, so the
    per-cell work runs in parallel even when the input arrives in a few large splits. It moves
    only `columns`, so name them where a few are enough.
    """
    columns = columns or FEED_TEXT_COLUMNS
    return null_cells(number_lines(raw, columns)).select("src_order", *columns)


def clean_currency(ingested: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return ingested.select("src_order", *[parse_money(F.col(c)).alias(c) for c in (cols or MONEY_COLUMNS)])


def clean_integer(ingested: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return ingested.select("src_order", *[parse_units(F.col(c)).alias(c) for c in (cols or ["units_sold"])])


def clean_percent(ingested: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return ingested.select("src_order", *[parse_percent(F.col(c)).alias(c) for c in (cols or ["operating_margin"])])


def clean_date(ingested: DataFrame, col: str = "invoice_date") -> DataFrame:
    return ingested.select("src_order", parse_day_first_date(F.col(col)).alias(col))


def conform_types(ingested: DataFrame) -> DataFrame:
    """Cleaned values with the types of a stored sale: midnight timestamp, two-place margin."""
    return ingested.select(
        "src_order",
        date_as_timestamp(parse_day_first_date(F.col("invoice_date"))).alias("invoice_date"),
        parse_units(F.col("units_sold")).alias("units_sold"),
        parse_money(F.col("total_sales")).alias("total_sales"),
        parse_money(F.col("operating_profit")).alias("operating_profit"),
        margin_as_stored(parse_percent(F.col("operating_margin"))).alias("operating_margin"),
    )


def _typed(c: str) -> Column:
    rule = PARSED_COLUMNS.get(c)
    return rule(F.col(c)) if rule else F.col(c)


def _malformed(c: str) -> Column:
    """Whether a parsed column's cell is present but cannot be read."""
    return F.col(c).isNotNull() & PARSED_COLUMNS[c](F.col(c)).isNull()


def malformed_counts() -> list[Column]:
    """One count of malformed cells per parsed column."""
    return [F.count_if(_malformed(c)).alias(c) for c in PARSED_COLUMNS]


def malformed_columns() -> Column:
    """The names of a line's malformed cells, as an array."""
    return F.array_compact(F.array(*[F.when(_malformed(c), F.lit(c)) for c in PARSED_COLUMNS]))


def clean_feed(ingested: DataFrame, on_error: str = "null", observation: Observation | None = None) -> DataFrame:
    """The typed feed: renamed, every cell parsed, malformed cells null, rows kept.

    on_error="raise" fails before anything is computed downstream when any present cell cannot
    be read (see `feed_validation`); on_error="null" loads such cells as null. An `observation`
    collects the per-column malformed counts while the cleaned rows are first computed.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    if on_error == "raise":
        bad = feed_validation(ingested).limit(5).collect()
        if bad:
            sample = ", ".join(f"{r.column_name}={r.raw_value!r} (line {r.src_order})" for r in bad)
            raise MalformedFeedError(f"malformed feed cells, for example {sample}")
    source = ingested.observe(observation, *malformed_counts()) if observation else ingested
    typed = source.select("src_order", *[_typed(c).alias(c) for c in FEED_TEXT_COLUMNS])
    return rename_columns(typed).select(*CLEAN_FEED_COLUMNS)


def clean_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw feed lines (or only some `columns`) straight to the typed feed: numbered, parsed and written once.

    The file name stays as an extra column.
    """
    columns = columns or FEED_TEXT_COLUMNS

    def typed(rows: DataFrame) -> DataFrame:
        return rename_columns(null_cells(rows).withColumns({c: PARSED_COLUMNS[c](F.col(c)) for c in columns if c in PARSED_COLUMNS}))

    lines = raw.select(*FILE_ORDER, *columns)
    numbered = with_consecutive_ids(lines, FILE_ORDER, "src_order", partitions=data_partitions(lines), prepare=typed)
    return numbered.select(*[c for c in CLEAN_FEED_COLUMNS if c in numbered.columns], "file_name")


def feed_validation(ingested: DataFrame) -> DataFrame:
    """Every present cell that the cleaning rules cannot read: (src_order, column_name, raw_value)."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), _malformed(c).alias("bad"))
        for c in PARSED_COLUMNS
    ])
    return (ingested.select("src_order", F.inline(cells))
            .where("bad").select("src_order", "column_name", "raw_value"))
