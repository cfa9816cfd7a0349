"""The corpus operators applied to a table folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.llm import (audit, clustering, language, mixing, nearest, packing, privacy, quality, search, sharding,
                        simhash, substrings, tokens)
from qualis.llm.common import WORD, is_held_out, word_count
from qualis.session import materialize
from qualis.sources.tables import read_table

SHARDS = [f"shard-{i:03}" for i in range(256)]
TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's model in ``tokenizer_dir``, by default the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product: ``query_id, rank, vec_id, score``."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes: ``doc_id, source, size, source_size, target, taken``."""
    docs = materialize(read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size")))
    return mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and exact tokens of every text, and whether it exceeds a context of 4,096 tokens.

    ``fitting_chars`` is how much of the text that context holds.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    counted = tokens.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir), budget=4_096)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4_096).alias("over_limit"), "fitting_chars")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every 50-byte string that an earlier document holds does to each document.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``
    """
    found = substrings.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 256: ``doc_id, slot, shard``."""
    return sharding.place(read_table(spark, tables_dir, "documents").select("doc_id"), "doc_id", SHARDS)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark passage best: ``query_id, rank, doc_id, score``."""
    passages = read_table(spark, tables_dir, "benchmark")
    return search.search(read_table(spark, tables_dir, "documents"), passages.select(F.col("item_id").alias("query_id"), "text"), k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document: ``doc_id, held_out, score, predicted``; held-out documents are not learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    model = quality.fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document: ``doc_id, fingerprint, component_id``."""
    grouped = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score, languages``; held-out documents are not learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.LanguageModel.fit(docs.where(~is_held_out("doc_id")))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")


def packed_batches(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The padded batch of every stretch of at most 2,048 tokens of all documents.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return packing.pack(tokens.total_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir)))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    found = clustering.centroid_clusters(read_table(spark, tables_dir, "embeddings"), clusters=8, rounds=10, components=64)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five usual filters remove from each source in each of their 120 orders.

    A: too few words, B: too many repeated words, C: too many capitals, D:
    symbols, E: text of an earlier document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    filters = {"A": F.size("words") < 50,
               "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
               "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"),
               "D": F.col("text").rlike("[#$%&*|]")}
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).cast("int").alias("good"), (F.col("toxic") == 1).cast("int").alias("toxic"))
    return audit.audit(docs.withColumn("words", words), labels, filters, repeats="E")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` also holds the terms that give personal data away, ``base_sha256``
    stands for the rest.
    """
    found = privacy.sanitise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), redact=False)
    base = privacy.KINDS[:4]
    counts = [F.size(privacy.of_kinds(F.col("spans"), kind)).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(privacy.listed(privacy.of_kinds(F.col("spans"), *base)), 256).alias("base_sha256"),
                        privacy.listed(F.col("spans")).alias("spans"))
