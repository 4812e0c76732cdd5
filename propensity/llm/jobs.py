"""Jobs over the tables of a folder: each applies one operator to a whole table.

``root`` holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import chats, filter_audit, jaccard, language, leaks, mixing, packing, personal, repeats, secrets, sharding, spans, topk


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _digest(found: DataFrame, column: str, names: list[str], base: Column) -> DataFrame:
    """Counts of the base kinds, a hash of the base spans and all spans as text."""
    counted = found.select("doc_id", F.col(column).alias("spans"), base.alias("base"))
    kinds = [n for n in names if n in ("assign", "access", "hex", *personal.KINDS)]
    return counted.select(
        "doc_id",
        *[spans.count_kind(F.col("base"), names.index(n)).alias(f"n_{n}") for n in kinds],
        F.sha2(spans.rendered(F.col("base"), names), 256).alias("base_sha256"),
        spans.rendered(F.col("spans"), names).alias("spans"),
    )


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per base rule, a digest of the base spans and all spans."""
    found = secrets.find_secrets(_documents(spark, root))
    base = F.filter("secret_spans", lambda s: s["kind"] < secrets.BASE_RULES)
    return _digest(found, "secret_spans", [r.name for r in secrets.RULES], base)


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of valid spans per kind, their digest and all spans."""
    found = personal.find_personal_data(_documents(spark, root))
    base = F.filter("personal_spans", lambda s: s["valid"])
    return _digest(found, "personal_spans", list(personal.KINDS), base)


def sequence_packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens.

    The tokenizer's folder comes from the environment variable TOKENIZER_DIR.
    """
    return packing.pack_documents(_documents(spark, root), os.environ["TOKENIZER_DIR"])


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from the documents that aren't held out."""
    docs = _documents(spark, root)
    held_out = language.is_held_out(F.col("doc_id"))
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents on eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = sharding.assign_shards(rows)
    return placed.select("*", F.lit(None).cast("int").alias("grown_shard"))


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by inner product of whole numbers, of every fiftieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return topk.exact_top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, through links."""
    return jaccard.near_duplicates(_documents(spark, root), words=3, similarity=90)


def repeated_passage_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    docs = _documents(spark, root)
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    cut = repeats.remove_repeats(docs).select(
        "doc_id",
        F.octet_length("kept").alias("left"),
        F.size("removed").cast("long").alias("spans"),
        F.sha2("kept", 256).alias("rest"),
    )
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"),
    )


def benchmark_leak_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or with a few edits."""
    return leaks.find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def chat_format_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with repaired roles, as one training text."""
    return chats.format_chats(spark.read.parquet(f"{root}/conversations.parquet"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to half as many words again, with source weights 3, 1 and 2 in turn."""
    docs = _documents(spark, root)
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2)))


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from all documents in each of their 120 orders, per language."""
    return filter_audit.audit_filters(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
