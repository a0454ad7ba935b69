"""Text statistics against plain Python, and hosts that are rejected as a whole."""

from __future__ import annotations

import re
from collections import defaultdict

from salesmart.llm import host_rules
from tests.llm.corpus import documents, prose

WORD = r"[^\x20\x09-\x0D]+"


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, windows, lines = re.findall(WORD, text), defaultdict(list), [x for x in text.split("\n") if re.search(WORD, x)]
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_python(spark):
    part = prose(5, 11)
    texts = [None, "", " \t\n\x0b ", "a", prose(1, 7), prose(1, 8), f"{part} {part}", f"{part} x {part} y {part[:40]}", "same " * 3000,
             "a b\na b\n\n \n a b\r\na b", "#*$%&|<>     𝔘 é́", f" {part}\n{part}\n", "x\x00y " * 9, prose(7, 20_000),
             " ".join("ab"[i % 2] for i in range(100))]
    rows = host_rules.judge_documents(documents(spark, dict(enumerate(texts)))).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: statistics(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_failing_hosts_lose_all_their_documents(spark):
    junk, good = "buy now " * 40, [prose(i, 60) for i in range(200)]
    rows = [(i, junk if i % 10 else good[i], "bad") for i in range(100)]  # nine in ten fail
    rows += [(100 + i, good[i], f"host{i % 20}") for i in range(200)]
    rows += [(300, junk, "small"), (301, good[1], "small"), (302, good[2], None), (None, good[3], None), (302, good[2], None)]
    found = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = [r.doc_id for r in found.where("kept").collect()]
    assert sorted(kept, key=str) == sorted([*range(100, 300), 301, 302, 302, None], key=str)
    assert found.where("host_rejected").count() == 100


def test_an_empty_table_has_no_verdicts(spark):
    assert host_rules.judge_documents(documents(spark, {1: "x"}).limit(0)).count() == 0
