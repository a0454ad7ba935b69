"""Secret spans against the patterns applied one by one; all credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from salesmart.llm.secret_scan import BASE_KINDS, find_secrets, mask_secrets, text_candidates
from tests.llm.corpus import documents

ASSIGN = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


def test_base_spans_equal_the_patterns():
    pick = random.Random(3)
    parts = ["password", "ToKeN", "api_key", "apikey", "ſecret", "secret", " ", "=", ":", '"', "'", "abc", "abcdef12", "AKIA",
             "ABCDEFGH23456789", "0123456789ab", "ß", "\n", "-", "🙂", "é"]
    kinds = list(BASE_KINDS)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        found = [(c["start"], kinds.index(c["kind"]), c["stop"]) for c in text_candidates(text) if c["kind"] in kinds]
        assert found == base_spans(text), text
    assert text_candidates(None) == text_candidates("") == []


def test_copied_values_are_examples_and_the_rest_is_masked(spark):
    example, live = "AKIA" + "E" * 16, "0123456789abcdef01234567"
    texts = {1: f"é key {example} ok", 2: f"key {example}", 4: f"é token = {live} and {live}!", 5: None, 8: ""}
    texts |= {i: f"{i} other pages show {example}" for i in (10, 11, 13)}
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), "doc_id"))
    rows = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert [len(rows[i].candidates) for i in (1, 2, 4, 5, 8)] == [1, 1, 3, 0, 0]
    assert [len(rows[i].live) for i in (1, 2, 4)] == [0, 0, 3]
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == texts | {4: "é token = [secret] and [secret]!"}
    assert mask_secrets(docs.limit(0)).count() == 0


def test_keys_in_few_sources_or_in_copies_of_one_text_are_live(spark):
    leaked, reposted = "AKIA" + "L" * 16, "AKIA" + "R" * 16
    texts = {1: f"deploy with {leaked}", 2: f"log of {leaked} today"} | {i: f"note {reposted}" for i in range(10, 20)}
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), "doc_id"))
    assert {r.doc_id: len(r.live) for r in find_secrets(docs).collect()} == dict.fromkeys(texts, 1)
    assert all("[secret]" in r.text and "AKIA" not in r.text for r in mask_secrets(docs).collect())


def test_rows_with_null_or_repeated_ids_are_masked_by_their_own_text(spark):
    key = "AKIA" + "N" * 16
    texts = [(None, f"first {key}"), (None, "nothing to hide in this one"), (7, f"{key} leads"), (7, "clean text under the same id"), (7, None)]
    docs = spark.createDataFrame([(i, t, "s1") for i, t in texts], "doc_id long, text string, source string")
    masked = [(r.doc_id, r.text) for r in mask_secrets(docs).collect()]
    assert sorted(masked, key=str) == sorted([(i, t and t.replace(key, "[secret]")) for i, t in texts], key=str)
