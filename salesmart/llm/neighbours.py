"""Approximate nearest neighbours through learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced parts, and a small
classifier learns to tell a vector's part. Parts that are still large are cut again in the same
way, so their number grows with the table. Every vector is stored under its likeliest part; a query
is sent to its most probable parts, where all vectors are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

SAMPLE_ROWS = 6_000
# One classifier tells this many parts apart, each with so many vectors at least.
PARTS_AT_ONCE = 32
LEAST_ROWS = 250
SAMPLE_RECALL = 0.98
# A part with more vectors is cut again.
PART_ROWS = 8_000
# Vectors that a task holds at once, about; a larger part is searched block by block.
BLOCK_ROWS = 4_096


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The k nearest others of each unit vector."""
    out = []
    for i in range(0, len(unit), 1024):
        near = unit[i:i + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -2
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few edges between them.

    Median splits along the widest direction give the start; then vectors move to the part that
    holds most of their neighbours, as far as it has room.
    """
    part = np.zeros(len(unit), np.int64)
    for _ in range(int(np.log2(parts))):
        halves = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = unit[own] - unit[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += 1
        part = halves
    room = int(len(unit) / parts * 1.1) + 1
    rows = np.arange(len(unit))
    for _ in range(20):
        votes = np.zeros((len(unit), parts))
        np.add.at(votes, (np.repeat(rows, graph.shape[1]), part[graph].ravel()), 1)
        want = votes.argmax(axis=1)
        gain = votes[rows, want] - votes[rows, part]
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if np.count_nonzero(part == want[i]) < room:
                part[i] = want[i]
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from unit vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    probes: int

    def order(self, unit: np.ndarray) -> np.ndarray:
        """The parts of each vector, the most probable first."""
        return np.argsort(-(np.c_[unit, np.ones(len(unit))] @ self.weights), axis=1, kind="stable")


def train_router(vectors: np.ndarray, parts: int, k: int = 10) -> Router:
    """Learn the parts of a sample; probes are as many as its own neighbour graph needs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    if parts < 2 or len(unit) <= 2 * k:
        return Router(np.zeros((unit.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(unit, k)
    part = balanced_parts(unit, graph, parts)
    # A vector's target is how its neighbours and itself are spread over the parts.
    target = np.zeros((len(unit), parts))
    np.add.at(target, (np.repeat(np.arange(len(unit)), k + 1), part[np.c_[np.arange(len(unit)), graph]].ravel()), 1 / (k + 1))
    features, weights = np.c_[unit, np.ones(len(unit))], np.zeros((unit.shape[1] + 1, parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):
        margin = features @ weights
        chance = np.exp(margin - margin.max(axis=1, keepdims=True))
        slope = features.T @ (chance / chance.sum(axis=1, keepdims=True) - target) / len(unit)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    order = Router(weights, 1).order(unit)
    place = np.argsort(order, axis=1)  # at which visit each part comes
    needed = np.take_along_axis(place, order[:, 0][graph], axis=1)
    probes = next(p for p in range(1, parts + 1) if (needed < p).mean() >= SAMPLE_RECALL or p == parts)
    return Router(weights, probes)


def parts_for(rows: int) -> int:
    """A power of two, for `balanced_parts`."""
    return 1 << int(np.log2(max(1, min(PARTS_AT_ONCE, rows / LEAST_ROWS))))


@dataclass(frozen=True)
class RouterTree:
    """Classifiers by the part that each one cuts. Part 0 is the whole table; part p's are p * PARTS_AT_ONCE + 1 onwards."""

    routers: dict[int, Router]

    def visited(self, unit: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(vector, part) for each uncut part that a vector visits, through `most` parts of each cut (default: its probes)."""
        vector, part = np.arange(len(unit)), np.zeros(len(unit), np.int64)
        done = []
        while len(vector):
            following = []
            for p in np.unique(part):
                own = vector[part == p]
                if p not in self.routers:
                    done.append((own, np.full(len(own), p)))
                    continue
                likely = self.routers[p].order(unit[own])[:, :most or self.routers[p].probes]
                following.append((np.repeat(own, likely.shape[1]), p * PARTS_AT_ONCE + 1 + likely.ravel()))
            vector, part = map(np.concatenate, zip(*following)) if following else (vector[:0], part[:0])
        return tuple(map(np.concatenate, zip(*done))) if done else (vector, part)

    def stored(self, unit: np.ndarray) -> np.ndarray:
        """The part that holds each vector."""
        vector, part = self.visited(unit, 1)
        return part[np.argsort(vector, kind="stable")]


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = _stacked(vectors)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def train_tree(rows: DataFrame, n: int, sample_rows: int, part_rows: int) -> tuple[RouterTree, DataFrame]:
    """Routers down to parts of at most `part_rows` of the n `rows`, and the rows with their `part`.

    Each router is trained in a task of its own on about `sample_rows` vectors of its part, chosen
    by a hash of their ids. A part that hardly gets smaller by a cut, since its vectors are too
    much alike, stays as it is.
    """
    def train(sample: pd.DataFrame) -> pd.DataFrame:
        router = train_router(_stacked(sample["vector"]), parts_for(sample["size"].iloc[0]))
        return pd.DataFrame({"part": sample["part"].iloc[:1], "weights": [router.weights.ravel()], "probes": [router.probes]})

    tree, cut, indexed = RouterTree({}), {0: n}, rows.withColumn("part", F.lit(0).cast("long"))
    while cut:
        size = F.element_at(F.create_map(*[F.lit(int(x)) for pair in cut.items() for x in pair]), F.col("part").cast("int"))
        share = F.pmod(F.xxhash64("vec_id", F.lit(len(tree.routers))), F.lit(1_000_003)) / 1_000_003
        sample = indexed.where(F.col("part").isin(list(cut))).withColumn("size", size).where(share * F.col("size") < sample_rows)
        found = sample.groupBy("part").applyInPandas(train, "part long, weights array<double>, probes int").collect()
        length = len(rows.select("vector").first()[0]) + 1
        tree = RouterTree(tree.routers | {r.part: Router(np.reshape(r.weights, (length, -1)), r.probes) for r in found})

        @F.pandas_udf("long")
        def part(batch: pd.Series) -> pd.Series:
            return pd.Series(tree.stored(_unit(batch)))

        indexed = materialize(rows.withColumn("part", part("vector")), "neighbours")
        sizes = dict(indexed.groupBy("part").count().collect())  # at most one row per part
        cut = {p: size for p, size in sizes.items() if size > part_rows and size < 0.9 * cut.get((p - 1) // PARTS_AT_ONCE, 0)}
    return tree, indexed


def _nearest(queries: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The k nearest of each query among vectors sorted by id."""
    asked = _stacked(queries["vector"])
    # Summed pair by pair in one order, so that equal vectors get exactly equal scores.
    length, own = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.sqrt(np.einsum("ij,ij->i", asked, asked))
    for query_id, vector, size in zip(queries["vec_id"], asked, own):
        score = np.einsum("ij,j->i", vectors, vector) / (length * size)
        score[ids == query_id] = -np.inf
        least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
        near = np.flatnonzero((score >= least) & (score > -np.inf))
        near = near[np.argsort(-score[near], kind="stable")][:k]
        yield pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "score": score[near]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       sample_rows: int = SAMPLE_ROWS, part_rows: int = PART_ROWS) -> DataFrame:
    """query_id, rank, vec_id and cosine score of the k nearest found of each query, itself left out.

    Ties go to the smaller id. Vectors that are null, zero, hold null or non-finite components or
    differ in length from most take no part. The index is learned on samples of about `sample_rows`
    vectors and holds all of them, but for those equal to more than k others with smaller ids,
    which can't be among the nearest. Both tables may be of any size.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
            "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(double(x)) < double('inf'))")

    spark = vectors.sparkSession
    rows = usable(vectors)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == common.n) for df in (rows, usable(queries)))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = materialize(rows.withColumn("place", place).where(F.col("place") <= k + 1).drop("place"), "neighbours")
    tree, indexed = train_tree(rows, rows.count(), sample_rows, part_rows)
    sizes = dict(indexed.groupBy("part").count().collect())

    @F.pandas_udf("array<long>")
    def visited(batch: pd.Series) -> pd.Series:
        vector, part = tree.visited(_unit(batch))
        parts = np.split(part[np.argsort(vector, kind="stable")], np.cumsum(np.bincount(vector, minlength=len(batch)))[:-1])
        # Where these hold too few vectors, all parts are visited.
        return pd.Series([p if sum(sizes.get(x, 0) for x in p) > k else np.array(list(sizes)) for p in parts])

    # A part's vectors are dealt into blocks, and each query that visits it goes to all of them.
    blocks = spark.createDataFrame([(p, -(-n // BLOCK_ROWS)) for p, n in sizes.items()], "part long, blocks int")
    held = indexed.join(blocks, "part").select("part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"),
                                               F.lit(0).alias("is_query"), "vec_id", "vector")
    sent = asked.withColumn("part", F.explode(visited("vector"))).join(blocks, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("is_query"), "vec_id", "vector")
    key = ["part", "block"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hold one block's vectors, which come first, and pass its queries by them."""
        at, parts, block = None, [], None
        for batch in batches:
            for where, group in batch.groupby([*key, "is_query"], sort=True):
                if where[:2] != at:
                    at, parts, block = where[:2], [], None
                if not where[2]:
                    parts.append(group)
                elif parts:
                    if block is None:
                        own = pd.concat(parts).sort_values("vec_id")
                        block = own["vec_id"].to_numpy(), _stacked(own["vector"])
                    yield pd.concat(_nearest(group, *block, k))

    found = held.unionByName(sent).repartition(*key).sortWithinPartitions(*key, "is_query").mapInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
