"""Quality rules judged by host: a host most of whose documents fail a rule loses all of them.

Text statistics are computed where the text is, by Spark's own functions. Rule failures are then
counted per host. A host with few documents says little about itself, so its failure rate is drawn
towards that of all hosts: each rule has a beta prior fitted to how the rates spread over hosts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

WINDOW_WORDS = 8
_NO_SYMBOLS = "[^#*$%&|<>]+"
_SPACES = "\t\n\x0b\x0c\r "
_GAP = r"[\x20\x09-\x0D]+"

# What a document must not be. The first two reject it by themselves.
BASE_RULES = {"few_words": "n_words < 20", "repeats_itself": "100 * n_repeat_words > 30 * n_words"}
HOST_RULES = {**BASE_RULES, "symbols": "10 * n_symbols > n_words", "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
              "long_words": "word_chars > 15 * n_words"}
# A host goes when its drawn-in failure rate of any rule is above this.
MOST_FAILING = 0.5
# How many documents the prior counts for, at least and at most.
PRIOR_DOCUMENTS = (2.0, 1000.0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _distinct_missing(items: Column) -> Column:
    """How many items of an array equal an earlier one."""
    return F.size(items) - F.size(F.array_distinct(items))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of `window` words (a power of two) that the array holds twice or more.

    Windows are compared by 64-bit hashes, each combined from those of its halves.
    """
    def widened(hashes: Column, step: int) -> Column:
        if step == window:
            return hashes
        return _let(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step))), lambda wider: widened(wider, step * 2))

    def covered(starts: Column) -> Column:
        """Words under windows at these sorted starts: each covers what the next one doesn't."""
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), lambda done, start: F.struct(
            (done["n"] + F.least(F.lit(window), start - done["last"])).alias("n"), start.alias("last")), lambda done: done["n"])

    def repeats(placed: Column) -> Column:
        same = F.filter(placed, lambda x, i: F.coalesce(F.get(placed, i - 1)["hash"] == x["hash"], F.lit(False))
                        | F.coalesce(F.get(placed, i + 1)["hash"] == x["hash"], F.lit(False)))
        return covered(F.sort_array(F.transform(same, lambda x: x["start"])))

    def counted(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(_distinct_missing(hashes) == 0, 0).otherwise(_let(placed, repeats))

    each = F.transform(words, lambda w: F.xxhash64(w))
    whole_windows = _let(each, lambda h: widened(h, 1))
    return F.when(F.size(words) <= window, 0).otherwise(
        _let(F.slice(whole_windows, 1, F.greatest(F.size(words) - (window - 1), F.lit(0))), counted))


def text_statistics(text: Column) -> Column:
    """A struct of whole numbers about a whole text; all 0 for null and blank texts.

    Words lie between ASCII white space. n_dup_lines counts lines with a word that equal an
    earlier line; n_repeat_words words in repeated windows, the first occurrence included.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACES))) > 0)
    words = F.filter(F.split(text, _GAP), lambda word: word != "")
    return _let(words, lambda w: _let(lines, lambda rows: F.struct(*[c.cast("long").alias(name) for name, c in {
        "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")), "n_symbols": F.length(F.regexp_replace(text, _NO_SYMBOLS, "")),
        "n_lines": F.size(rows), "n_dup_lines": _distinct_missing(rows), "n_repeat_words": repeated_words(w)}.items()])))


def host_verdicts(failures: DataFrame, rules: list[str], most_failing: float = MOST_FAILING) -> DataFrame:
    """Per host of `failures` (host, n documents, and a failure count per rule): whether it is `rejected`.

    Each rule's prior has the mean and the spread of the hosts' rates, less what chance alone
    spreads them. With a single host the prior agrees with it. Adds the shrunk `rates`, a map by rule.
    """
    def moments(rule: str) -> list[Column]:
        rate = F.col(rule) / F.col("n")
        return [F.sum(rule) / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))]

    found = failures.agg(*[m for rule in rules for m in moments(rule)]).first()  # three numbers a rule
    rates = []
    for i, rule in enumerate(rules):
        mean, spread, chance = (float(x or 0) for x in found[3 * i:3 * i + 3])
        between = spread - mean * (1 - mean) * chance
        weight = mean * (1 - mean) / between - 1 if between > 0 else PRIOR_DOCUMENTS[1]
        weight = min(max(weight, PRIOR_DOCUMENTS[0]), PRIOR_DOCUMENTS[1])
        rates.append((F.col(rule) + mean * weight) / (F.col("n") + weight))
    return failures.select("host", "n", F.create_map(*[x for rule, rate in zip(rules, rates) for x in (F.lit(rule), rate)]).alias("rates"),
                           (F.greatest(*rates, F.lit(0.0)) > most_failing).alias("rejected"))


def judge_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    most_failing: float = MOST_FAILING) -> DataFrame:
    """Per document: doc_id, its statistics, `base_failed`, `host_rejected` and `kept`.

    Rows that repeat an id count each. Documents without a host form a host of their own. Only
    rejected hosts are joined back to the documents.
    """
    stats = materialize(documents.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                                         text_statistics(F.col(text_col)).alias("s")), "host-rules").select("doc_id", "host", "s.*")
    stats = stats.fillna(0, ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"])
    failures = materialize(stats.groupBy("host").agg(F.count("*").alias("n"), *[
        F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()]), "host-rules")
    rejected = materialize(host_verdicts(failures, list(HOST_RULES), most_failing).where("rejected").select(
        F.col("host").alias("_host"), F.lit(True).alias("host_rejected")), "host-rules")
    base_failed = F.expr(" or ".join(BASE_RULES.values()))
    return (stats.join(rejected, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False))).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")))
