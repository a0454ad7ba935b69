"""Benchmark decontamination against a search of every window at every place."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from salesmart.llm.decontamination import BenchmarkIndex, benchmark_matches, contamination, drop_contaminated, longest_matches
from tests.llm.corpus import documents, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item_id)
    return len(own), len(hit), sorted(found)


def found(rows):
    return {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in rows}


def test_matches_equal_a_full_search(spark):
    pick = random.Random(5)
    texts = {i: " ".join(pick.choices(["a", "B", "c1!", "ß"][:1 + i % 4], k=pick.choice([0, 1, 5, 40]))) for i in range(1, 60)}
    texts |= {100: None, 101: "", 102: prose(1, 5000) + " " + prose(2, 30)}
    items = [(str(i), " ".join(pick.choices(["A", "b", "c1", "ß"], k=k))) for i, k in enumerate([0, 1, 3, 6, 9, 9])]
    items += [("90", prose(2, 30)), ("91", prose(2, 30)), ("92", None), (None, "a b")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = {i: expected(t, [x for x in items if x[0]], 4) for i, t in texts.items()}
    assert found(contamination(documents(spark, texts), bench, window=4).collect()) == want
    # Several small suffix arrays and a benchmark searched in several blocks change nothing.
    assert found(contamination(documents(spark, texts), bench, window=4, shard_words=50, block_chars=60).collect()) == want


def test_longest_match_and_its_place(spark):
    item = prose(3, 40)
    text = f"{prose(8, 20)} {' '.join(item.split()[:12])} stop {' '.join(item.split()[5:35])} end"
    rows = benchmark_matches(documents(spark, {1: text}), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [tuple(m) for m in rows[0].found.matches] == [("7", 30, 33)]


def test_removal_keeps_clean_rows_and_columns(spark):
    docs = documents(spark, {1: prose(1, 50), 2: "x " + prose(4, 12) + " y", 3: None, 4: ""})
    bench = spark.createDataFrame([(1, prose(4, 12))], "item_id long, text string")
    kept = drop_contaminated(docs.union(docs), bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 3, 3, 4, 4]
    assert drop_contaminated(docs, bench.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), bench).count() == 0


def test_items_without_words_have_no_windows():
    assert len(BenchmarkIndex([("1", ""), ("2", "!?")], 10).size) == 0


def test_longest_matches_equal_a_full_search():
    pick = np.random.default_rng(4)
    for _ in range(200):
        text = pick.integers(0, 3, pick.integers(3, 40))
        text[0] = 1
        items = [np.concatenate([[1], pick.integers(1, 4, pick.integers(0, 12))]) for _ in range(3)]
        for item, (n, place) in zip(items, longest_matches(text, items)):
            runs = [(k, -j) for j in range(len(text)) for i in range(len(item)) for k in range(1, 1 + min(len(text) - j, len(item) - i))
                    if (text[j:j + k] == item[i:i + k]).all()]
            assert (n, -place) == max(runs, default=(0, 0))


def test_repetitive_texts_and_items_take_little_time(spark):
    long = "same " * 100_000
    began = time.time()
    rows = contamination(documents(spark, {1: long, 2: "same " * 9}), spark.createDataFrame([("x", long), ("y", "same " * 800)],
                                                                                           "item_id string, text string")).collect()
    assert found(rows) == {1: (100_000, 100_000, ["x", "y"]), 2: (9, 0, [])}
    assert {(m.item_id, m.words, m.start) for m in rows[0].matches} | {(m.item_id, m.words, m.start) for m in rows[1].matches} == {
        ("x", 100_000, 0), ("y", 800, 0)}
    assert time.time() - began < 60
