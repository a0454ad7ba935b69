"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole copies of a source come first; what remains of its
budget is drawn by Efraimidis-Spirakis keys: every document has an exponential key divided by its
quality weight, and the smallest keys are taken until their sizes add up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import ROW_KEY, materialize, with_row_key
from salesmart.operators.numbering import with_consecutive_ids

SOURCE_WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# A document's place in the draw. Equal rows differ in their place in the files only.
PLACE = ["key", "doc_id", *ROW_KEY]


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the share of small letters and spaces in the text."""
    plain = F.length(text) - F.length(F.regexp_replace(text, r"[\p{Ll} ]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def exponential_key(doc_id: Column, weight: Column, seed: int = 0) -> Column:
    """-log(u) / weight with u in (0, 1) drawn from the id, so that reruns draw alike."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(u) / weight


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Per source of `sizes` (source, source_size): its `target`.

    Sources in code-point order, null last, take the weights in turn. Together they get `share`
    of all sizes; a target stops at `most_copies` times its source, and the excess goes to the
    others by weight until none is above.
    """
    ordered = with_consecutive_ids(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "_rank", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ordered = materialize(ordered.select("source", "source_size", weight.alias("weight")), "mixing")
    most, level, full = F.col("source_size") * float(most_copies), 0.0, -1
    while True:
        capped = F.col("weight") * level >= most
        held, open_weight, n, total = ordered.agg(
            F.sum(F.when(capped, most).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)),
            F.count_if(capped), F.sum("source_size")).first()
        if n == full or not open_weight:
            return ordered.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))
        level, full = (share * total - held) / open_weight, n


def mixing_plan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0, **targets) -> tuple[DataFrame, DataFrame]:
    """(`documents` with ROW_KEY, as doc_id, source, size and key; sources with target, copies and `last` place drawn).

    A source takes `copies` of every document, and one more of those whose place in the draw (key,
    doc_id, row) is at most `last`. The last document is drawn if that brings the source nearer to
    its target. Rows that repeat an id have a place each; empty texts have size 0 and change no total.
    """
    text = F.col(text_col)
    rows = materialize(documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        exponential_key(F.col(id_col), prose_weight(text), seed).alias("key"), *ROW_KEY), "mixing")
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    copies = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    plan = materialize(source_targets(sizes, **targets).withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))
                       .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mixing")

    # Sorted by source and key over all tasks; sums per source and task give each task its start.
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(partitions, "source", *PLACE)
                         .withColumn("part", F.spark_partition_id()), "mixing")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(placed.groupBy("source", "part").agg(F.sum("size").alias("sum"))
                         .select("source", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"), "sum")
                         .join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                         .where("start < rest").select("source", "part", "start", "rest"), "mixing")
    running = Window.partitionBy("source", "part").orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, 0)
    drawn = (placed.alias("p").join(starts.alias("s"), F.expr("p.part = s.part and p.source <=> s.source"))
             .select("p.source", "p.part", *PLACE, "size", "start", "rest")
             .withColumn("sum", F.col("start") + F.sum("size").over(running)).where("sum - size / 2 <= rest")
             .groupBy("source").agg(F.max(F.struct(*PLACE)).alias("last")))
    plan = materialize(plan.alias("a").join(drawn.alias("d"), F.expr("a.source <=> d.source"), "left")
                       .select("a.*", "last"), "mixing")
    return rows, plan


def _copies(last: str, copies: str, key: Column, doc_id: Column) -> Column:
    """How many copies of a document the plan of its source takes."""
    place = F.struct(key.alias("key"), doc_id.alias("doc_id"), *ROW_KEY)
    return F.col(copies) + F.when(F.col(last).isNotNull() & (place <= F.col(last)), 1).otherwise(0)


def mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **options) -> DataFrame:
    """Per document: doc_id, size, its source's size and target, and the words the mix takes of it."""
    rows, plan = mixing_plan(with_row_key(documents), id_col, text_col, source_col, **options)
    return (rows.join(plan.alias("plan"), rows["source"].eqNullSafe(F.col("plan.source")))
            .select("doc_id", rows["source"], "size", "source_size", "target",
                    (F.col("size") * _copies("last", "copies", F.col("key"), F.col("doc_id"))).alias("taken")))


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 0, **options) -> DataFrame:
    """The documents that the mix takes, with `mix_copies`: how many times each one belongs in it.

    Keys are computed again where the texts are, so only the sources' small plan has to be joined.
    """
    keyed = with_row_key(documents)
    _, plan = mixing_plan(keyed, id_col, text_col, source_col, seed=seed, **options)
    key = exponential_key(F.col(id_col), prose_weight(F.col(text_col)), seed)
    plan = plan.select(F.struct("*").alias("_plan"))
    return (keyed.withColumn("_key", key).join(plan, F.col(source_col).eqNullSafe(F.col("_plan.source")))
            .withColumn("mix_copies", _copies("_plan.last", "_plan.copies", F.col("_key"), F.col(id_col)))
            .where("mix_copies > 0").drop("_key", "_plan", *ROW_KEY))
