"""Prepare a text corpus for training.

Each stage takes the session, the documents that the stage before wrote and the
folder of the tables.  All but the last return the columns of ``documents``:
doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import jaccard, language, leaks, packing, secrets
from propensity.llm.tables import free_name, sent_if_small, stored


def _without(docs: DataFrame, judged: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the texts whose hash is in ``judged``, which is written first so that the join knows its size."""
    dropped = sent_if_small(stored(judged.select("text_hash").distinct(), name))
    return docs.join(dropped, F.xxhash64("text") == dropped["text_hash"], "left_anti")


def _hashed(docs: DataFrame) -> DataFrame:
    """Texts with a hash as their key: decisions depend on the text alone, so ids may repeat or be null."""
    return docs.select(F.xxhash64("text").alias("text_hash"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in which no language covers half of the letters.

    If no document has a language label, only those without letters go.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = language.identify(_hashed(docs), model, "text_hash")
    return _without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)), "no-language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Ids may repeat or be null, so rows are told apart by numbers of their own.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard.near_duplicates(numbered, key=row).join(numbered.select(row, "doc_id"), row)
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row"))
    first = groups.groupBy("component_id").agg(F.min(rank)["row"].alias(row))
    dropped = sent_if_small(stored(groups.join(first, row, "left_anti").select(row), "near-duplicates"))
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(docs, leaks.find_leaks(_hashed(docs), benchmark, "text_hash"), "leaking")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay."""
    found = free_name(docs, "secret_spans")
    text = secrets.mask_spans(F.col("text"), F.col(found), "<secret>")
    masked = secrets.with_secrets(docs, out=found).withColumn("text", text)
    changed = F.when(F.size(found) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
