"""Names written in several ways: which spellings are one name, and the feed with one spelling for each."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import write_once

NAME_COLUMNS = ["retailer_name", "region", "state", "city", "product_name", "sales_method"]


def folded(name: Column) -> Column:
    """Equal for names that differ only in blanks at their ends, letter case or Unicode form."""
    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize("NFC", unicodedata.normalize("NFD", n.strip()).casefold()))

    return fold(name)


def conformed_names(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, spelling, conformed_name, n_rows) for every spelling in the feed.

    A name takes the spelling that most rows have; among equals, the first in code-point order.
    Only distinct spellings are folded and compared, never the feed's rows.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns or NAME_COLUMNS])
    spellings = write_once(clean.select(F.inline(cells)).where("spelling is not null").groupBy("column_name", "spelling")
                           .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("name", folded(F.col("spelling"))), "spellings")
    chosen = spellings.groupBy("column_name", "name").agg(F.min(F.struct(-F.col("n_rows"), "spelling"))["spelling"].alias("conformed_name"))
    return spellings.join(chosen, ["column_name", "name"]).select("column_name", "spelling", "conformed_name", "n_rows")


def conform_feed(clean: DataFrame, names: DataFrame) -> DataFrame:
    """The feed with every name in its conformed spelling. Only spellings that change are joined."""
    changed = write_once(names.where("spelling <> conformed_name").select("column_name", "spelling", "conformed_name"), "respelled")
    out = clean
    for column in [r.column_name for r in changed.select("column_name").distinct().collect()]:  # at most one per name column
        own = changed.where(F.col("column_name") == column).select(F.col("spelling").alias(column), "conformed_name")
        out = out.join(own, column, "left").withColumn(column, F.coalesce("conformed_name", column)).drop("conformed_name")
    return out.select(clean.columns)
