"""Source mixing: targets against step-by-step resharing, and what is taken against the targets."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction

import pytest

from salesmart.llm.mixing import mix, mixed_documents
from tests.llm.corpus import documents, prose


def targets(sizes: dict, share=Fraction(3, 2)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    out, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        own = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if own[s] > 2 * sizes[s]}
        if not above:
            return out | own
        out |= {s: Fraction(2 * sizes[s]) for s in above}
        left -= sum(out[s] for s in above)
        open_ -= above
    return out


def test_targets_and_taken_words(spark):
    texts = {i: prose(i, 5 + i * 13 % 90) for i in range(1, 400)} | {500: None, 501: "", 502: " \x0b\x0c one word "}
    docs = documents(spark, texts)
    rows = mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(want[r.source]))
        assert abs(taken[r.source] - r.target) <= 50
    again = mix(docs.repartition(5)).collect()
    assert sorted(map(tuple, again), key=lambda r: r[0]) == sorted(map(tuple, rows), key=lambda r: r[0])
    copies = {r.doc_id: r.mix_copies for r in mixed_documents(docs).collect()}
    assert {r.doc_id: r.taken for r in rows if r.size} == {r.doc_id: r.size * copies.get(r.doc_id, 0) for r in rows if r.size}


def test_repeated_rows_are_drawn_one_by_one(spark, tmp_path):
    own = [(i, prose(i, 10), "big") for i in range(100)] + [(100, prose(100, 10), "big")] * 300
    own += [(200 + i, prose(i, 10), "other") for i in range(200)]
    docs = spark.createDataFrame(own, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents"))
    for table in (docs, spark.read.parquet(str(tmp_path / "documents"))):
        rows = mix(table).collect()
        assert len(rows) == len(own)
        copies = mixed_documents(table).collect()
        for source in ("big", "other"):
            target = next(r.target for r in rows if r.source == source)
            assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 10
            assert abs(sum(10 * r.mix_copies for r in copies if r.source == source) - target) <= 10


def test_empty_table(spark):
    assert mix(documents(spark, {1: "a"}).limit(0)).count() == 0
