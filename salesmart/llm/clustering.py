"""Clustering vectors around centroids in whole-number arithmetic, with Spark's own expressions.

Distances to the centroids, given as literal arrays, come from `zip_with` and `aggregate`; the
nearest is the `array_min` of (distance, number) pairs. A round then moves the centroids by one
aggregate of plain column sums. Only the centroids, their sums and counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024


@dataclass(frozen=True)
class Clustering:
    """Vectors with their cluster, and what is known of each cluster."""

    rows: DataFrame  # vec_id, cluster, distance (squared)
    centroids: list[list[int]]
    inertia: list[int]  # summed distances, by cluster


def whole_vectors(vectors: DataFrame, dimensions: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x) of the vectors with that many finite components, each as floor(SCALE * component)."""
    found = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        (F.size("v") == dimensions) & F.expr("forall(v, c -> c is not null and abs(c) < double('inf'))"))
    return found.select("vec_id", F.expr(f"transform(v, c -> floor({SCALE} * c))").alias("x"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; fewer vectors give fewer centroids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    return [list(row.x) for row in whole.orderBy(order, "x").limit(clusters).collect()]


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(vector, F.lit(centroid).cast("array<long>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def moved(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floored mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.element_at("x", i + 1)) for i in range(len(centroids[0]))]
    new = list(centroids)
    for cluster, n, *totals in (whole.select("x", nearest("x", centroids).getField("cluster").alias("cluster"))
                                .groupBy("cluster").agg(F.count("*"), *sums).collect()):
        new[cluster] = [total // n for total in totals]
    return new


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Cluster all vectors of the given length; others, and null or non-finite ones, take no part.

    Repeated rows count each. Results are exact and do not depend on how the rows are partitioned.
    Components so large that squared distances pass 64 bits fail the run under Spark's ANSI mode.
    An empty table has no clusters.
    """
    whole = materialize(whole_vectors(vectors, dimensions, id_col, vector_col), "clustering")
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return Clustering(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], [])
    for _ in range(rounds):
        before, centroids = centroids, moved(whole, centroids)
        if centroids == before:  # further rounds would change nothing
            break
    rows = materialize(whole.select("vec_id", nearest("x", centroids).alias("n")).select("vec_id", "n.cluster", "n.distance"), "clustering")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    return Clustering(rows, centroids, [inertia.get(i, 0) for i in range(len(centroids))])
