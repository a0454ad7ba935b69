"""A quality classifier made of a few readable rules over text statistics.

Decision trees are grown on labelled documents' statistics. Every path from a root becomes a
rule, a conjunction of thresholds; a logistic regression with a lasso penalty keeps few of them
and weighs them. The result is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

STATISTICS = ["words", "letters", "capitals", "digits", "spaces", "marks", "word_length", "distinct_words",
              "repeated_lines", "ending_lines", "longest_word"]
TRAINING_ROWS = 20_000
THRESHOLD = 0.3


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The STATISTICS of a whole text, mostly shares from 0 to 1; all 0 for null and empty texts."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return (0.0,) * len(STATISTICS)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    capitals, small, digits = count[65:91].sum(), count[97:123].sum() + count[128:].sum(), count[48:58].sum()
    spaces = count[[9, 10, 11, 12, 13, 32]].sum()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    return (math.log1p(len(words)), capitals + small, capitals, digits, spaces, 1 - capitals - small - digits - spaces,
            len(raw) / n, len(set(words)) / n, 1 - len(set(lines)) / max(len(lines), 1),
            sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / max(len(lines), 1),
            math.log1p(max(map(len, words), default=0)))


def statistics(text: Column) -> Column:
    @F.pandas_udf(f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="float64")

    return of(text)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules, each a tuple of (statistic, '<=' or '>', threshold), and the intercept."""

    rules: list[tuple[tuple[tuple[str, str, float], ...], float]]
    intercept: float

    def score(self, stats: str) -> Column:
        """The chance, from 0 to 1, that a text is good, from a struct column of its statistics."""
        margin = F.lit(self.intercept)
        for rule, weight in self.rules:
            margin += F.when(holds(rule, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))


def holds(rule: tuple[tuple[str, str, float], ...], stats: str) -> Column:
    out = F.lit(True)
    for name, sign, threshold in rule:
        value = F.col(f"{stats}.{name}")
        out &= value <= threshold if sign == "<=" else value > threshold
    return out


def tree_rules(description: str) -> list[tuple[tuple[str, str, float], ...]]:
    """The path to every node below the root, read from a tree's printed form, whose indent is the depth."""
    rules, path = [], []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [*path[:len(indent) - 2], (STATISTICS[int(feature)], sign, float(threshold))]
        rules.append(tuple(path))
    return rules


def train(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
          max_rows: int = TRAINING_ROWS, penalty: float = 0.002) -> RuleModel:
    """Fit rules on `stats` (id, struct `stats`) of at most `max_rows` labelled documents.

    Labels other than 0 and 1, or without a document, are ignored. With labels of one class only
    (or none), every text scores close to that class (or 1: nothing speaks against a text).
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col, "label").limit(max_rows))
    rows = materialize(stats.join(F.broadcast(materialize(chosen, "quality")), id_col).select("stats", "label"), "quality")
    sizes = dict(rows.groupBy("label").count().collect())
    if len(sizes) < 2:
        return RuleModel([], -14.0 if 0.0 in sizes else 14.0)
    features = rows.select("label", "stats", array_to_vector(F.array("stats.*")).alias("features"))
    forest = RandomForestClassifier(numTrees=12, maxDepth=4, featureSubsetStrategy="onethird", seed=1).fit(features)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return RuleModel([], math.log(sizes[1.0] / sizes[0.0]))
    held = materialize(rows.select("label", F.array(*[holds(rule, "stats").cast("double") for rule in rules]).alias("held")), "quality")
    fitted = LogisticRegression(maxIter=50, regParam=penalty, elasticNetParam=1.0).fit(
        held.select("label", array_to_vector("held").alias("features")))
    return RuleModel([(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w], float(fitted.intercept))
