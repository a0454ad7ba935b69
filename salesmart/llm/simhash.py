"""Near-duplicate documents by SimHash, searched with a generalised pigeonhole scheme.

A document's 64-bit fingerprint holds the majority vote of its shingles' hashes. Two fingerprints
within `max_distance` bits are linked, and linked documents form a group. To find the links, the
bits are dealt into parts with a threshold each, such that every linked pair agrees on at least
one part up to that part's threshold. Fingerprints sharing a part's key are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import ROW_KEY, connected_components, materialize, with_row_key

BITS = 64
HASH_SEED = 42
# Relative costs of moving one key row through a shuffle and of comparing one candidate pair.
ROW_COST, PAIR_COST = 1.0, 0.02
# Fingerprints compared in one group; a larger bucket is split into pairs of blocks.
BLOCK_ROWS = 16_384


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned fingerprint of one text; a text without words (or null) has fingerprint 0.

    ASCII letters are lower-cased and words split at ASCII white space. A text shorter than a
    shingle counts as one shingle; repeated shingles vote each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, last = b" ".join(words), max(len(words) - shingle_words, 0)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:last + 1].tolist()
    ends = ends[-last - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint as a bigint with the same 64 bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often each pair of bits is set together."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "both": total.ravel(), "n": float(n)})

    rows = (prints.select("fingerprint").mapInPandas(count, "i int, j int, both double, n double")
            .groupBy("i", "j").agg(F.sum("both"), F.sum("n")).collect())
    both, n = np.zeros((BITS, BITS)), 0
    for i, j, together, n in rows:
        both[i, j] = together
    return int(n), both


def _correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown from one bit by its most correlated others."""
    share = both / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    link = np.abs(share - np.outer(p, p)) / np.maximum(spread, 1e-12)
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        own = [max(sorted(free), key=lambda b: link[b, sorted(free)].sum())]
        free -= {own[0]}
        while len(own) < size:
            own.append(max(sorted(free), key=lambda b: link[b, own].sum()))
            free -= {own[-1]}
        out.append(sorted(own))
    return out


def plan_masks(n: int, both: np.ndarray, max_distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within `max_distance` agree under at least one.

    A part of w bits with threshold t yields a mask for every way to leave t of its bits out, so
    that keys are equal exactly when the part differs in at most those t bits. If the thresholds
    plus one add up to max_distance + 1, no linked pair can exceed all of them. Among such
    allocations, dynamic programming picks the one with the least estimated work.
    """
    n = max(n, 1)  # without rows every plan would cost the same, however many masks it has
    p = np.diag(both) / n
    agree = p * p + (1 - p) * (1 - p)  # the chance that two fingerprints share a bit's value
    best: tuple[float, list] = (math.inf, [])
    for parts in range(2, min(max_distance + 1, 8) + 1):
        plans = {0: (0.0, [])}  # differences covered so far -> cost, (part, threshold) pairs
        for bits in _correlated_parts(n, both, parts):
            left_out = np.zeros(4)  # by number of bits left out: summed chance that the others agree
            left_out[0] = 1
            for q in agree[bits]:
                left_out[1:] = left_out[1:] * q + left_out[:-1]
                left_out[0] *= q
            grown = dict(plans)  # a part may go unused
            for t in range(min(3, max_distance, len(bits) - 1) + 1):
                cost = ROW_COST * n * math.comb(len(bits), t) + PAIR_COST * n * n / 2 * left_out[t]
                for covered, (so_far, chosen) in plans.items():
                    total = min(covered + t + 1, max_distance + 1)
                    if so_far + cost < grown.get(total, (math.inf,))[0]:
                        grown[total] = (so_far + cost, [*chosen, (bits, t)])
            plans = grown
        best = min(best, plans.get(max_distance + 1, best), key=lambda x: x[0])
    return [sum(1 << b for b in bits if b not in out) for bits, t in best[1] for out in combinations(bits, t)]


def _linked(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Spanning links (one index, its new neighbours' indices) of the groups among `prints`.

    Each fingerprint reached leaves the rest, so a group of n costs n - 1 links, not all pairs.
    """
    rest = np.arange(len(prints))
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[reached.pop()]) <= max_distance
            if near.any():
                yield root, rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the nodes of `prints` (node, fingerprint: distinct) within the distance.

    The links span every group; of a group's links, those that add no connection are left out.
    """
    masks = plan_masks(*bit_statistics(prints), max_distance)

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    key = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(signed(m)).alias("key"))
                              for i, m in enumerate(masks)])).alias("k")
    keys = prints.select("node", "fingerprint", key).select("node", "fingerprint", "k.*")
    # Buckets above the block size are cut into blocks, and every pair of blocks is a group.
    large = materialize(keys.groupBy("mask", "key").count().where(F.col("count") > BLOCK_ROWS)
                        .select("mask", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "simhash")
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (keys.join(large, ["mask", "key"], "left").withColumn("block", block)
             .withColumn("other", F.explode(F.when(F.col("blocks") > 1, F.expr(
                 "filter(sequence(0, blocks - 1), x -> x <> block)")).otherwise(F.array("block"))))
             .select("mask", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "fingerprint"))
    group = ["mask", "key", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            ids, prints = rows["node"].to_numpy(), rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
            values = rows[group].to_numpy()
            edge = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]).any(axis=1), [True])))
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in zip(edge[:-1][np.diff(edge) > 1], edge[1:][np.diff(edge) > 1]):
                for root, near in _linked(prints[start:end], max_distance):
                    a.append(np.full(len(near), ids[start + root]))
                    b.append(ids[start + near])
            return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[group] == rows[group].iloc[-1]).all(axis=1) if len(rows) else None
            if last is not None:  # the last group may go on in the next batch
                held = rows[last]
                yield links(rows[~last])
        if held is not None:
            yield links(held)

    return (dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "a long, b long"))


def _named_groups(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, component_id) of `distinct` (node, fingerprint); a group is named by its smallest node."""
    groups = connected_components(fingerprint_links(distinct, max_distance))
    return materialize(distinct.join(groups, "node", "left")
                       .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "simhash")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, `fingerprint` (bigint) and `component_id`, the smallest id in its group.

    A document that nothing links to is its own group. Rows repeating an id count as copies. A row
    with a null id is grouped by its fingerprint, but can't name a group: alone, its group is null.
    """
    prints = materialize(documents.select(F.col(id_col).cast("long").alias("doc_id"),
                                          fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                           .where("node is not null"), "simhash")
    return prints.join(_named_groups(distinct, max_distance), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every group, the one with the smallest id; all columns stay.

    Of rows that repeat that id only one stays, and rows with a null id stay only where their group has no other.
    """
    keyed = with_row_key(documents)
    prints = materialize(keyed.select(*ROW_KEY, F.col(id_col).alias("id"),
                                      fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    distinct = materialize(prints.select("fingerprint").distinct().withColumn("node", F.col("fingerprint")), "simhash")
    rows = prints.join(_named_groups(distinct, max_distance), "fingerprint")
    kept = rows.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", *ROW_KEY)).alias("kept")).select("kept.*")
    repeats = materialize(prints.select(*ROW_KEY).join(kept, ROW_KEY, "left_anti"), "simhash")
    return keyed.join(repeats, ROW_KEY, "left_anti").select(documents.columns)
