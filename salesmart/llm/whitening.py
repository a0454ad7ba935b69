"""Embedding whitening by block Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors are centred and reduced to a small block-bidiagonal matrix by alternating
products: X V, distributed over the rows, and X'U, summed over them. Every new block is
orthogonalised against all earlier ones, twice. The singular values of the small matrix are the
deviations, and its right singular vectors, carried back, are the components.

A left block U is never stored: it is X times a small coefficient matrix, which every task applies
to its own rows. So a pass over the data returns only sums whose size depends on the vectors'
length, not on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

# Components become whole numbers floor(SCALE * c) + OFFSET, so that counts, sums and deviations are exact.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"
# Directions whose deviation is below this share of the whole hold rounding errors only.
LEAST_DEVIATION = 1e-7
# A component is settled when its residual is below this share of the whole.
RESIDUAL = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What was learned from the fit list: its size, sums, and unit components with their variances."""

    n: int
    sums: np.ndarray  # one whole number per dimension
    components: np.ndarray  # one column each, by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x) of the usable rows: whole-number vectors of the length that most rows have.

    Null and empty vectors and those with null or non-finite components take no part.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "size(v) > 0 and forall(v, c -> c is not null and abs(c) < double('inf'))")
    whole = materialize(usable.select("vec_id", F.expr(f"transform(v, c -> floor({SCALE} * c) + {OFFSET})").alias("x")), "whitening")
    common = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size("x") == (common["length"] if common else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _summed(rows: DataFrame, of_batch, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all rows of `of_batch` (matrix of rows -> array of `shape`), added up by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += of_batch(_matrix(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = rows.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(shape)
    out.ravel()[sums["place"].to_numpy(np.int64)] = sums["value"]
    return out


def _factor(gram: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(T, R): T makes the columns with this Gram matrix orthonormal and R takes them back.

    Directions no longer than `least` are dropped, so dependent columns do no harm.
    """
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > least ** 2
    length = np.sqrt(values[kept])
    return vectors[:, kept] / length, (vectors[:, kept] * length).T


def _outside(block: np.ndarray, v: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(Q, S) with block = V (...) + Q S: an orthonormal basis of what `block` has outside of V."""
    block = block - v @ (v.T @ block)
    block = block - v @ (v.T @ block)
    q, lengths, _ = np.linalg.svd(block, full_matrices=False)
    q = q[:, lengths > least]
    if q.shape[1]:
        q = np.linalg.qr(q - v @ (v.T @ q))[0]
    return q, q.T @ block


def bidiagonalise(products, d: int, count: int, size: float) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest singular values of X (d columns, Frobenius norm `size`) and their right vectors.

    `products(left, new)` returns [X left, X new]' X new and X' X new. Blocks are as wide as the
    number of components asked for, so values that repeat are all found.
    """
    least = LEAST_DEVIATION * size
    new = np.linalg.qr(np.random.default_rng(0).standard_normal((d, min(count, d))))[0]
    v = np.zeros((d, 0))
    left, back = np.zeros((d, 0)), np.zeros((d, 0))  # U = X left, and back = X' U
    small = np.zeros((0, 0))  # X V = U small
    while True:
        v = np.c_[v, new]
        above, diagonal, coefficients = np.zeros((left.shape[1], new.shape[1])), np.eye(new.shape[1]), new
        for shortest in (least, 0.5):  # the second round removes what rounding left of the earlier blocks
            gram, transposed = products(left, coefficients)
            along = gram[:left.shape[1]]
            turn, taken = _factor(gram[left.shape[1]:] - along.T @ along, shortest)
            above, diagonal = above + along @ diagonal, taken @ diagonal
            coefficients, transposed = (coefficients - left @ along) @ turn, (transposed - back @ along) @ turn
        left, back = np.c_[left, coefficients], np.c_[back, transposed]
        small = np.block([[small, above], [np.zeros((len(diagonal), small.shape[1])), diagonal]])
        new, step = _outside(transposed, v, least)
        p, values, q = np.linalg.svd(small, full_matrices=False)
        rest = np.linalg.norm(step @ p[len(small) - len(diagonal):, :count], axis=0)
        if not new.shape[1] or len(values) >= count and (rest <= RESIDUAL * size).all():
            kept = values[:count] > least
            return values[:count][kept], v @ q[:count][kept].T


def fit_whitening(whole: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """Fit on every distinct x of `whole` once, and measure how far the whitened list is from identity.

    Returns the model and the largest absolute entry of the whitened covariance minus the
    identity, or None without rows. There are fewer components where the vectors span less.
    """
    fit = materialize(whole.select("x").distinct(), "whitening")
    first = fit.select(F.size("x")).first()
    if first is None:
        return None
    d = first[0]
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.element_at("x", i + 1)) for i in range(d)]).first()
    mean = Whitening(n, np.array(sums, np.int64), np.zeros((d, 0)), np.zeros(0), 0.0)
    total = float(_summed(fit, lambda x: np.square(mean.centred(x)).sum(), ()))

    def products(left: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def of_rows(x: np.ndarray) -> np.ndarray:
            centred = mean.centred(x)
            product = centred @ new
            return np.concatenate([(centred @ left).T @ product, product.T @ product, centred.T @ product])

        out = _summed(fit, of_rows, (left.shape[1] + new.shape[1] + d, new.shape[1]))
        return out[:-d], out[-d:]

    values, vectors = bidiagonalise(products, d, components, total ** 0.5) if total else (np.zeros(0), np.zeros((d, 0)))
    model = replace(mean, components=vectors, variances=values ** 2 / n, total_variance=total / n)
    if not len(values):
        return model, 0.0
    square = _summed(fit, lambda x: model.project(x).T @ model.project(x), (len(values), len(values)))
    return model, float(np.abs(square / n - np.eye(len(values))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector's whitened coordinates, one row per vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors fitted on),
    deviation (the exact sum of (n x - sum)^2 over the dimensions, null beyond 64 bits), whitened,
    explained (the component's share of all variance) and identity_error. Repeated rows and ids each get
    theirs. Vectors that are null, empty, hold null or non-finite components or differ in length
    from most take no part. Where all vectors are equal there is no component, and no row.
    """
    whole = whole_vectors(vectors, id_col, vector_col)
    fitted = fit_whitening(whole, components)
    if fitted is None:
        return whole.sparkSession.createDataFrame([], f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, {RESULT}")
    model, error = fitted

    @F.pandas_udf("struct<deviation: long, whitened: array<double>>")
    def coordinates(batch: pd.Series) -> pd.DataFrame:
        x = np.stack(batch.to_numpy())
        apart = model.n * x - model.sums
        fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0 ** 62
        exact = pd.Series(np.square(apart).sum(axis=1), dtype="Int64").where(pd.Series(fits))
        return pd.DataFrame({"deviation": exact, "whitened": list(model.project(x))})

    explained = F.lit([float(v / model.total_variance) for v in model.variances] or [0.0])
    return (whole.select("vec_id", coordinates("x").alias("c")).select("vec_id", "c.deviation", F.posexplode("c.whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.element_at(explained, F.col("pos") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
