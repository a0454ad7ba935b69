"""The whole corpus pipeline, and the queries over a folder's tables, on a few documents made up for the test."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from salesmart.llm import jobs
from tests.llm.corpus import documents, prose

KEY = "AKIA" + "Q7" * 8  # not a real credential
BENCHMARK = prose(1234, 30)
INSULT = "you are a worthless vile idiot and everyone hates your stupid face"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 60) for i in range(1, 121)}
    texts |= {i: f"{prose(i, 30)} {INSULT} {prose(i + 1, 5)}" for i in range(121, 161)}
    texts |= {200: texts[1], 201: texts[1], 202: f"{prose(7, 40)} {BENCHMARK} {prose(8, 20)}", 203: f"{prose(503, 60)} key {KEY} end",
              204: None, 205: ""}
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b2", BENCHMARK), ("b1", BENCHMARK), ("b3", prose(7777, 15)), (None, "x")], "item_id string, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 121), int(121 <= i < 161)) for i in range(1, 161)] + [(None, 1, 0), (999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


def test_every_stage_takes_effect(spark, folder):
    path, texts = folder
    docs, columns = spark.read.parquet(f"{path}/documents.parquet"), None
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = columns or docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, path), name)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns[:len(columns)] == columns
    assert not kept["toxicity"].keys() & {*range(121, 161)} and kept["toxicity"].keys() >= {*range(1, 121), 200, 201, 204}
    assert {1, 200, 201} & kept["near_duplicates"].keys() == {1}
    assert 202 in kept["near_duplicates"] and kept["decontamination"].keys() == kept["near_duplicates"].keys() - {202}
    assert kept["secrets"].keys() == kept["decontamination"].keys()
    assert kept["secrets"][203] == texts[203].replace(KEY, "[secret]")
    assert kept["mixing"].keys() <= kept["secrets"].keys() and len(kept["mixing"]) > 60


def test_contamination_digests(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in jobs.benchmark_contamination(spark, path).collect()}
    assert rows.keys() == texts.keys()
    assert (rows[202].n_words, rows[202].n_hit, rows[202].n_items, rows[202].contaminated) == (90, 30, 2, True)
    assert rows[202].items_sha256 == hashlib.sha256(b"b1,b2").hexdigest()
    assert (rows[204].n_words, rows[204].n_hit, rows[204].contaminated) == (0, 0, False)
    assert rows[204].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_scores_hold_out_their_fold(spark, folder):
    path, texts = folder
    for job, folds, fold in ((jobs.toxicity_scores, 4, 2), (jobs.quality_scores, 5, 0)):
        rows = job(spark, path).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    toxic = {r.doc_id for r in jobs.toxicity_scores(spark, path).collect() if r.predicted and r.held_out}
    assert toxic == {i for i in range(121, 161) if zlib.crc32(str(i).encode()) % 4 == 2}


def test_secret_and_near_duplicate_digests(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in jobs.secret_spans(spark, path).collect()}
    start = texts[203].index("AKIA")
    span = f"access:{start}:{start + 20}"
    assert (rows[203].n_assign, rows[203].n_access, rows[203].n_hex, rows[203].spans) == (0, 1, 0, span)
    assert rows[203].base_sha256 == hashlib.sha256(span.encode()).hexdigest()
    assert rows[204].spans == "" and rows[204].base_sha256 == hashlib.sha256(b"").hexdigest()
    groups = {r.doc_id: r for r in jobs.near_duplicates(spark, path).collect()}
    assert groups[201].component_id == groups[200].component_id == 1 and groups[204].fingerprint == "0" * 16
    assert groups[205].component_id == 204


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder[0]}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (jobs.benchmark_contamination, jobs.toxicity_scores, jobs.quality_scores, jobs.secret_spans, jobs.near_duplicates,
                jobs.source_mix, jobs.host_quality, jobs.pii_surrogates):
        assert job(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
