"""A toxicity classifier on character n-grams whose features carry naive Bayes log-count ratios.

Every n-gram has a hashed slot. Training counts in how many toxic and clean texts a slot occurs;
the log of the ratio of both shares scales the slot's feature, and a logistic regression on the
scaled features weighs them. Slots about as common in both classes tell nothing and have no weight. Scoring sums the weights of a text's distinct slots, over the whole
text, as an Arrow function that runs where the text is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

SLOT_BITS = 18
NGRAM_LENGTHS = (4, 5, 6)
# Labelled texts used for training, at most; chosen by a hash of their id.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
# Slots whose log ratio is nearer to 0 than this are left out.
LEAST_RATIO = 1.0
_MIX = 0x9E3779B1  # an odd multiplier that spreads consecutive code points over 32 bits


def text_slots(text: str | None) -> np.ndarray:
    """The distinct slots of a text's n-grams; letter case and kinds of white space don't count."""
    spaced = f" {' '.join((text or '').lower().split())} "
    points = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32)
    found, grams = [], points
    for length in range(2, NGRAM_LENGTHS[-1] + 1):
        grams = grams[:-1] * np.uint32(_MIX) + points[length - 1:] if len(grams) > 1 else grams[:0]
        if length in NGRAM_LENGTHS:
            found.append((grams ^ (grams >> np.uint32(15))) * np.uint32(_MIX) >> np.uint32(32 - SLOT_BITS))
    slots = np.concatenate(found)
    # The last n-gram written to a slot stands for it: distinct slots without sorting.
    last = np.empty(1 << SLOT_BITS, np.int32)
    order = np.arange(len(slots), dtype=np.int32)
    last[slots] = order
    return slots[last[slots] == order]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by slot and the intercept."""

    weights: np.ndarray
    intercept: float

    def text_score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that a text is toxic; null scores as an empty text."""
        margin = self.intercept + float(self.weights[text_slots(text)].sum())
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, margin))))

    def score(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series([self.text_score(t) for t in texts], dtype="float64")

        return scores.asNondeterministic()(text)  # keeps Spark from running it once per use


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = TRAINING_ROWS, smoothing: float = 10.0,
          regularization: float = 1e-4) -> ToxicityModel:
    """Fit a model on labelled documents, at most `max_rows` of them.

    Labels other than 0 and 1 and labels without a document are ignored. Without texts of both
    classes there is nothing to tell apart, and every text scores the share of toxic labels (0
    without labels).
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))

    # The chosen labels are bounded by max_rows, so they can be sent to every scan.
    rows = materialize(documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                       .join(F.broadcast(materialize(chosen, "toxicity")), "_id")
                       .select("text", F.col("_label").cast("double").alias("label")), "toxicity")
    sizes = dict(rows.groupBy("label").count().collect())
    if len(sizes) < 2:
        share = 1 - 1e-6 if 1.0 in sizes else 1e-6
        return ToxicityModel(np.zeros(1 << SLOT_BITS), math.log(share / (1 - share)))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label), text_slots(text)] += 1
        slot = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"slot": slot, "clean": seen[0, slot], "toxic": seen[1, slot]})

    # One row per slot, whatever the number of texts.
    tallied = (rows.mapInPandas(tally, "slot long, clean long, toxic long")
               .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, 1 << SLOT_BITS))
    counts[:, tallied["slot"].to_numpy()] = tallied["clean"].to_numpy(), tallied["toxic"].to_numpy()
    # Smoothing adds texts that have every slot as often as all texts do, so a rare slot stays near 0.
    n = np.array([[sizes[0.0]], [sizes[1.0]]])
    ratio = np.subtract(*np.log((counts + smoothing * n / n.sum()) / n)[::-1])
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    telling = np.flatnonzero(ratio)
    if not len(telling):
        return ToxicityModel(ratio, math.log(sizes[1.0] / sizes[0.0]))
    place = np.full(len(ratio), -1, np.int32)
    place[telling] = np.arange(len(telling))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        places = (np.sort(place[text_slots(t)]) for t in texts)
        return pd.Series([p[p >= 0] for p in places])

    @F.udf(VectorUDT())
    def scaled(present: list[int]) -> SparseVector:
        return SparseVector(len(telling), present, ratio[telling[present]])

    vectors = materialize(rows.select("label", scaled(features("text")).alias("features")), "toxicity")
    fitted = LogisticRegression(maxIter=20, regParam=regularization, standardization=False).fit(vectors.coalesce(4))
    weights = np.zeros(len(ratio))
    weights[telling] = ratio[telling] * fitted.coefficients.toArray()
    return ToxicityModel(weights, float(fitted.intercept))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, with their columns unchanged."""
    return documents.where(model.score(F.col(text_col)) < threshold)
