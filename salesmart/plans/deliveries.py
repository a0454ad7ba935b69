"""Loading delivered CSV files into the warehouse as they come in, each file exactly once.

A run first notes which transaction ids it will use, then loads, and at last records its files. A
run without such a record was interrupted: the next one removes what it left among the facts and
loads its files whole.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.cleaning import clean_lines
from salesmart.plans.load import load_star, loaded_facts
from salesmart.schemas import CLEAN_FEED_COLUMNS, MONEY
from salesmart.session import write_once
from salesmart.sources.feed import read_feed_csv
from salesmart.sources.warehouse import Warehouse


def _undo_interrupted_run(warehouse: Warehouse) -> None:
    runs = warehouse.read("load_runs")
    finished = warehouse.read("loaded_files").select(F.col("loaded_in_run").alias("run")).distinct()
    first_id = runs.join(finished, "run", "left_anti").agg(F.min("first_transaction_id")).first()[0]
    if first_id is None:
        return
    facts = warehouse.read("sales_transaction")
    if not facts.where(F.col("transaction_id") >= first_id).isEmpty():
        warehouse.replace("sales_transaction", facts.where(F.col("transaction_id") < first_id))
    warehouse.replace("load_runs", runs.join(finished, "run", "left_semi"))


def load_deliveries(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the files of `folder` (or a path pattern) that no earlier run has loaded; one run at a time.

    Returns every loaded file, by its whole path, with its run, data lines, stored facts and their
    sales. Lines repeated within a file are facts of their own. Without new files nothing is written.
    """
    _undo_interrupted_run(warehouse)
    spark = warehouse.spark
    known = warehouse.read("loaded_files")
    files = write_once(spark.read.format("binaryFile").load(folder).select("path", F.col("_metadata.file_path").alias("file_name"))
                       .join(known.select("file_name"), "file_name", "left_anti"), "deliveries")
    # The paths of one run's files, in which signs of path patterns stand for themselves.
    new = [re.sub(r"([\[\]{}*?\\])", r"\\\1", r.path) for r in files.select("path").collect()]
    if not new:
        return known
    run = (warehouse.read("load_runs").agg(F.max("run")).first()[0] or 0) + 1
    first_id = (warehouse.read("sales_transaction").agg(F.max("transaction_id")).first()[0] or 0) + 1
    warehouse.append("load_runs", spark.createDataFrame([(run, first_id)], "run long, first_transaction_id long"))

    lines = clean_lines(read_feed_csv(spark, new))
    result = load_star(warehouse, lines.select(*CLEAN_FEED_COLUMNS), sample=False)
    facts = loaded_facts(warehouse, result).select((F.col("transaction_id") - first_id + 1).alias("src_order"), F.lit(1).alias("stored"),
                                                   F.col("total_sales").alias("stored_sales"))
    per_file = lines.select("src_order", "file_name").join(facts, "src_order", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("stored").alias("n_facts"), F.sum("stored_sales").cast(MONEY).alias("loaded_sales"))
    warehouse.append("loaded_files", files.join(per_file, "file_name", "left").withColumn("loaded_in_run", F.lit(run))
                     .fillna(0, ["n_lines", "n_facts"]))
    return warehouse.read("loaded_files")
