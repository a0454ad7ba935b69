"""Raw sales feed readers: the stored feed table or headed CSV files, every cell as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.numbering import data_partitions, with_consecutive_ids
from salesmart.schemas import CSV_HEADER_TO_FEED, FEED_ROWS, FEED_TEXT_COLUMNS
from salesmart.session import write_once

FILE_ORDER = ["file_name", "line_no"]


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The feed as stored lines: file_name, line_no and the thirteen raw text cells.

    The declared all-text schema binds Parquet columns by name, so column order in the files
    does not matter and no value is cast on read.
    """
    return spark.read.schema(FEED_ROWS).parquet(path)


def read_feed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headed CSV feed files as stored lines: file_name (the whole path), line_no and the thirteen raw cells.

    Every cell is bound by its own file's header, so files may order their columns differently and
    have others besides; a file that lacks one of the thirteen fails the read. A row ends at its
    line break, also within quotes, so large files are read in parallel. Lines without any
    character are no rows.
    """
    within_split = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"),
        within_split.alias("row_in_block"), F.col("value").alias("line")).where("line <> ''")
    lines = with_consecutive_ids(text, ["file_name", "block_start", "row_in_block"], "place", partitions=data_partitions(text))

    # One row per file. A header has at most one column more than it has commas.
    headers = write_once(lines.groupBy("file_name").agg(
        F.regexp_replace(F.min_by("line", "place"), "^\uFEFF", "").alias("header"), F.min("place").alias("header_place")), "headers")
    width = headers.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","))) + 1)).first()[0] or 1

    columns = [f"c{i}" for i in range(width)]

    def with_cells(rows: DataFrame, line: str, name: str) -> DataFrame:
        parsed = F.from_csv(line, ", ".join(f"{c} string" for c in columns), {"escape": '"'})
        return rows.withColumn("_parsed", parsed).withColumn(name, F.array(*[F.col(f"_parsed.{c}") for c in columns])).drop("_parsed")

    # Written before use, so that each header is parsed once and not for every column looked up in it.
    names = write_once(with_cells(headers, "header", "names"), "headers")
    bound = names.select("file_name", "header_place", *[F.array_position("names", header).cast("int").alias(f"{name}_at")
                                                        for header, name in CSV_HEADER_TO_FEED.items()])
    incomplete = bound.where(F.least(*[f"{name}_at" for name in FEED_TEXT_COLUMNS]) == 0).select("file_name").limit(5).collect()
    if incomplete:
        raise ValueError(f"feed files lack columns, for example {[r.file_name for r in incomplete]}")
    return with_cells(lines.join(bound, "file_name").where("place > header_place"), "line", "cells").select(
        "file_name", (F.col("place") - F.col("header_place")).alias("line_no"),
        *[F.element_at("cells", F.col(f"{name}_at")).alias(name) for name in FEED_TEXT_COLUMNS])
