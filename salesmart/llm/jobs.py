"""Runnable jobs of the corpus operators over a data folder's tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (clustering, decontamination, host_rules, mixing, neighbours, pii, quality_rules, secret_scan, simhash,
                           token_counts, toxicity, warc, whitening)
from salesmart.llm.common import materialize, read_corpus


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def _sha256(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and of which ones."""
    found = decontamination.contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of one fold in four."""
    documents, held_out = read_corpus(spark, data_dir, "documents"), _fold("doc_id", 4) == 2
    model = toxicity.train(documents, read_corpus(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix(read_corpus(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold secrets, and how many of them are no widely copied examples."""
    def count(kind: str) -> Column:
        return F.size(F.expr(f"filter(candidates, c -> c.kind = '{kind}')")).cast("long").alias(f"n_{kind}")

    def spans(kept: str) -> Column:
        return F.expr(f"transform(filter(candidates, c -> {kept}), c -> concat_ws(':', c.kind, c.start, c.stop))")

    base = ", ".join(f"'{kind}'" for kind in secret_scan.BASE_KINDS)
    return secret_scan.find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in secret_scan.BASE_KINDS], _sha256(spans(f"c.kind in ({base})")).alias("base_sha256"),
        F.array_join(spans("true"), ",").alias("spans"), F.size("live").cast("long").alias("n_live"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """How many tokens each document has, under a vocabulary file (by default the one in TOKENIZER_DIR)."""
    vocabulary = token_counts.read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_corpus(spark, data_dir, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), vocabulary).alias("n_tokens"))


def pii_surrogates(spark: SparkSession, data_dir: str, key: str = "set a secret of your own") -> DataFrame:
    """All documents with personal data replaced by keyed surrogates."""
    return pii.replace_pii(read_corpus(spark, data_dir, "documents"), key.encode())


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by a few rules, learned without the labels of one fold in five."""
    held_out = _fold("doc_id", 5) == 0
    stats = materialize(read_corpus(spark, data_dir, "documents").select(
        "doc_id", quality_rules.statistics(F.col("text")).alias("stats")), "quality")
    model = quality_rules.train(stats, read_corpus(spark, data_dir, "labels").where(~held_out))
    return (stats.select("doc_id", held_out.alias("held_out"), model.score("stats").alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_rules.THRESHOLD).cast("int")))


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold for each."""
    def page(urn: str) -> Column:
        return F.substring_index(urn, ":", -1).cast("long")

    return warc.archived_pages(read_corpus(spark, data_dir, "pages")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the sixteen directions of largest variance, each scaled to variance 1."""
    return whitening.whiten(read_corpus(spark, data_dir, "embeddings"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay once failing ones and those of failing hosts are gone."""
    return host_rules.judge_documents(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster, with a digest of the cluster's centroid and how tight clusters are."""
    found = clustering.cluster_vectors(read_corpus(spark, data_dir, "embeddings"))

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.lit(values or [0]).cast(f"array<{kind}>"), F.col("cluster") + 1)

    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    return found.rows.select("vec_id", "cluster", "distance", of_cluster(found.inertia, "long").alias("cluster_inertia"),
                             F.lit(sum(found.inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
