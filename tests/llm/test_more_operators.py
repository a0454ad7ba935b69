"""Token counts, surrogates, neighbours, quality rules and web archives on small tables.

Personal data, page texts and labels are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest

from salesmart.llm import neighbours, pii, quality_rules, token_counts, warc
from tests.llm.corpus import documents, prose


def test_token_counts_equal_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = dict([("<unk>", 0.0), *vocabulary, *((f"<0x{i:02X}>", 0.0) for i in range(256))])
    exact = tokenizers.Tokenizer(tokenizers.models.Unigram(list(pieces.items()), 0, True))
    exact.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace(prepend_scheme="always")
    counter = token_counts.PieceCounter(vocabulary)
    for text in ["", " ", "a  b", "  lead", "🙂🙂 x", "日本語 ґ\n\t z", "aaaaaaaaaaaa", prose(1, 3000)]:
        assert counter.count(text) == len(exact.encode(text).ids), text
    assert counter.count(None) == 0


def test_surrogates_keep_type_and_identity(spark):
    texts = {1: "é Ask ann.lee7@mail.example.com or +1 (617) 555-2870, IP 10.20.30.40.", 2: "ANN.LEE7@mail.example.com; 4111 1111 1111 1111",
             3: None, 4: "", 5: "Frau Erika Muster met госпожа Иванова", 6: "a@b.example b@b.example c@b.example"}
    docs = documents(spark, texts)
    out = pii.replace_pii(docs.union(docs), b"test key")
    rows = out.collect()
    assert len(rows) == 12 and set(docs.columns) < set(out.columns)
    found = {r.doc_id: r.text for r in rows}
    address = re.search(r"[a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com", found[1])[0]
    assert address != "ann.lee7@mail.example.com" and address in found[2]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, IP (\d+\.){3}\d+\.$", found[1]) and "555-2870" not in found[1]
    assert pii._checksum_holds(re.sub(r"\D", "", re.search(r"\d{4}( \d{4}){3}", found[2])[0]))
    assert found[5].split()[1] in pii.GIVEN_NAMES["f", "latin"] and found[5].endswith("ва") and found[3] is None
    assert len(set(found[6].split())) == 3


def found_values(text):
    return [e["value"] for e in pii.text_entities(text)]


def test_cards_are_found_beside_other_digits():
    for text in ["4111 1111 1111 1111 123", "4111111111111111 12/27", "no 12 4111-1111-1111-1111 12 2027"]:
        assert [re.sub(r"\D", "", v) for v in found_values(text)] == ["4111111111111111"], text
    assert found_values("4111 1111 1111 1112") == found_values("1 2 3 4 5 6 7 8 9 1 2 3 5 4") == []


def test_phone_numbers_are_found_in_any_grouping():
    for number in ["+44 20 7946 0958", "+49 30 1234567", "(617)555-2870", "+16175552870", "+1 (617) 555-2870", "617-555-2870"]:
        assert found_values(f"call {number}, or not") == [number]
        drawn = pii.surrogate("phone", number, b"test key")
        assert drawn != number and re.sub(r"\d", "0", drawn) == re.sub(r"\d", "0", number)
    assert found_values("+1 617-555-2870 12 people") == ["+1 617-555-2870"]


def test_whole_names_and_their_later_mentions_are_found():
    assert found_values("Mr John Paul Smith called. John Smith left; Smith rang.") == ["John", "Paul", "Smith", "John", "Smith", "Smith"]
    assert found_values("Mr. J. Smith met Mrs O'Brien. Smith's dog bit O'Brien.") == ["J", "Smith", "O'Brien", "Smith", "O'Brien"]
    assert found_values("Herr Dr. Ludwig van Beethoven; the Smithsonian, Mr nobody") == ["Ludwig", "Beethoven"]


def test_full_and_short_names_stay_one_person(spark):
    texts = {1: "Mr John Smith and Mr Smith", 2: "Smith, said Mr J. Smith", 3: "Mrs Jones"}
    found = {r.doc_id: r.text for r in pii.replace_pii(documents(spark, texts), b"test key").collect()}
    family = found[1].split()[-1]
    assert re.fullmatch(rf"Mr (\w+) {family} and Mr {family}", found[1]) and re.fullmatch(rf"{family}, said Mr [A-Z]\. {family}", found[2])
    assert "Smith" not in found[1] + found[2] and "John" not in found[1] and found[3] not in ("Mrs Jones", f"Mrs {family}")


def test_names_keep_their_script():
    for name in ["Νίκος Παπαδόπουλος", "Иван Петров", "יוסף כהן", "محمد علي", "राम शर्मा", "王 小明", "やまだ たろう", "김 민준"]:
        found = pii.text_entities(f"Mr {name}, {name.split()[1]}.")
        assert [e["value"] for e in found] == [*name.split(), name.split()[1]]
        for e in found:
            drawn = pii.surrogate(e["kind"], e["value"], b"test key")
            assert pii._script(drawn) == pii._script(e["value"]) != "latin", (e, drawn)
    assert found_values("Mr 王小明, 昨天王小明来了") == ["王小明", "王小明"]


@pytest.mark.parametrize("part_rows", [8_000, 300])
def test_neighbours_find_most_of_the_nearest(spark, part_rows):
    pick = np.random.default_rng(1)
    vectors = pick.normal(size=(1500, 16)) + 3 * pick.normal(size=(12, 16))[pick.integers(0, 12, 1500)]
    vectors[700:1200] = vectors[700]  # a third of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), part_rows=part_rows).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        hits += len(set(np.argsort(-score, kind="stable")[:5]) & set(found[found.query_id == query].vec_id))
    assert len(found) == 150 and hits >= 0.9 * 150
    copies = found[found.query_id == 750].sort_values("rank")
    assert list(copies.vec_id) == [700, 701, 702, 703, 704]
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_quality_rules_tell_held_out_texts_apart(spark):
    texts = {i: prose(i, 60).upper() + "!!" if i % 4 == 0 else prose(i, 60) + "." for i in range(1, 200)} | {900: None, 901: ""}
    docs = documents(spark, texts)
    stats = docs.select("doc_id", quality_rules.statistics(docs["text"]).alias("stats"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in texts] + [(7777, 1), (1, None)], "doc_id long, quality int")
    model = quality_rules.train(stats, labels.where("doc_id % 5 <> 0 and doc_id < 900"))
    scores = {r.doc_id: r.score for r in stats.select("doc_id", model.score("stats").alias("score")).collect()}
    assert all((scores[i] >= quality_rules.THRESHOLD) == (i % 4 > 0) for i in range(5, 200, 5))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert quality_rules.train(stats, labels.limit(0)).rules == []


def test_archives_give_back_what_was_written(spark, tmp_path):
    html = {1: "<p>é</p>\r\n\r\nWARC/1.1\r\n", 2: "same", 3: None, 4: "same", 5: "", 6: "x" * 3_000_000}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://e.example/{i}", h, "x") for i, h in html.items()],
                                  "page_id long, url string, html string, sha1 string")
    spark.dataSource.register(warc.WarcDataSource)
    warc.archive_pages(pages.drop("sha1"), f"file://{tmp_path}/a")
    records = warc.read_warc(spark, f"file://{tmp_path}/a")
    rows = {int(r.record_id.split(":")[-1]): r for r in records.collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {4: "urn:page:2", 5: "urn:page:3"}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, h in html.items()}
    assert all(bytes(rows[i].payload).decode() == (html[i] or "") for i in (1, 2, 3, 6))
    assert records.where("record_type = 'revisit' and target_uri like 'http%'").count() == 2


def test_a_text_full_of_addresses_takes_little_time():
    began = time.time()
    text = " ".join(f"u{i}@example.org" for i in range(100_000))
    found = pii.text_entities(text)
    assert len(found) == 100_000 and found[7]["value"] == "u7@example.org" and time.time() - began < 20


def test_crowded_formats_never_run_out():
    values = {pii.surrogate(kind, value, b"test key", attempt) for attempt in range(60)
              for kind, value in (("card", "4111 1111 1111 1111"), ("phone", "(617) 555-2870"), ("ip", "10.0.0.1"))}
    assert len(values) > 170 and max(map(len, values)) > 20
