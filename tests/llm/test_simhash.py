"""SimHash groups against links between all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from salesmart.llm import simhash
from tests.llm.corpus import documents, prose


def fingerprint(text):
    own = (text or "").encode().lower().split()
    shingles = [b" ".join(own[i:i + 4]) for i in range(max(len(own) - 3, 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, distance: int) -> dict:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= distance:
                    group[i], changed = group[j], True
    return group


def texts():
    pick = random.Random(2)
    base = {i: prose(i, pick.choice([1, 2, 4, 30, 80])) for i in range(1, 40)}
    for i in range(40, 90):  # near copies: a word or two replaced
        own = base[1 + i % 39].split()
        for _ in range(i % 3):
            own[pick.randrange(len(own))] = "changed"
        base[i] = " ".join(own)
    return base | {200: None, 201: "", 202: " \t\n", 203: prose(9, 20_000)}


def test_groups_equal_links_of_all_pairs(spark):
    own = texts()
    prints = {i: fingerprint(t) for i, t in own.items()}
    rows = simhash.near_duplicate_groups(documents(spark, own)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups(prints, 4)


@pytest.mark.parametrize("block_rows", [16_384, 20])
def test_chains_and_dense_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    pick = random.Random(1)
    prints, centre = {}, pick.getrandbits(64)
    for i in range(150):
        flips = pick.sample(range(64), pick.choice([0, 1, 2, 3]))
        prints[centre ^ sum(1 << b for b in flips)] = i
    for i in range(150, 250):  # a chain of steps of four bits, and strangers
        centre = centre ^ sum(1 << b for b in pick.sample(range(64), 4)) if i < 200 else pick.getrandbits(64)
        prints[centre] = i
    by_node = {i: p for p, i in prints.items()}
    nodes = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in by_node.items()], "node long, fingerprint long")
    links = simhash.fingerprint_links(nodes, 4)
    assert all((by_node[a] ^ by_node[b]).bit_count() <= 64 for a, b in links.collect())
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in by_node} == groups(by_node, 4)


@pytest.mark.parametrize("n", [100, 1_000_000, 10_000_000_000])
def test_masks_cover_every_pair_within_the_distance(n):
    both = np.full((64, 64), n / 4.0)
    np.fill_diagonal(both, n / 2.0)
    masks = np.array(simhash.plan_masks(n, both, 4), np.uint64)
    pick = np.random.default_rng(0)
    for _ in range(3000):
        changed = np.uint64(sum(1 << int(b) for b in pick.choice(64, 4, replace=False)))
        assert ((masks & changed) == 0).any()


def test_one_document_of_each_group_stays(spark):
    own = {5: prose(1, 60), 3: prose(1, 60), 9: prose(2, 60), 11: None, 12: ""}
    docs = documents(spark, own)
    kept = simhash.drop_near_duplicates(docs)
    assert set(kept.columns) == set(docs.columns)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9, 11]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_leave_one_document(spark):
    rows = [(3, prose(1, 60)), (3, prose(1, 60)), (None, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)),
            (4, prose(3, 60)), (4, prose(4, 60))]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[3], rows[5], rows[6]], key=str)
