"""The toxicity classifier on held-out texts; insults and labels are made up for the test."""

from __future__ import annotations

from salesmart.llm import toxicity
from tests.llm.corpus import documents, prose


def corpus(spark, n=300):
    texts = {i: prose(i, 40) + (" you blockheaded nitwit " if i % 3 == 0 else " ") + prose(-i, 30) for i in range(1, n)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    return documents(spark, texts | {5000: None, 5001: "", 5002: "NITWIT"}), labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = corpus(spark)
    model = toxicity.train(docs, labels.where("doc_id % 4 <> 1"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(docs["text"]).alias("score")).collect()}
    held_out = [i for i in scores if i % 4 == 1 and i < 5000]
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in held_out)
    assert scores[5000] == scores[5001] and all(0 <= s <= 1 for s in scores.values())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and all(r.doc_id % 3 or r.doc_id > 5000 for r in kept.collect())


def test_labels_of_one_class_or_none(spark):
    docs, labels = corpus(spark, 12)
    assert toxicity.train(docs, labels.limit(0)).text_score("any") < 0.01
    assert toxicity.train(docs, labels.where("toxic = 1")).text_score("any") > 0.99
    assert toxicity.train(docs.limit(0), labels).text_score(None) < 0.01
