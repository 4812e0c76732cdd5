"""The corpus pipeline on made-up documents: each stage's decision shows in the result."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR isn't set")


@needs_tokenizers
def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choices(["th", "er", "on", "in", "ea", "nd"], k=draw.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(6)]
    item = " ".join(draw.choices(words, k=40))
    secret = 'token = "f0ddae3b09ae356cbefecdd3232fa5489bb400d6"'  # made up for the test
    rows = [*enumerate(texts), (10, texts[1]), (11, texts[2] + " more"), (12, texts[0][:300] + item), (13, "12345 !"), (14, None)]
    rows.append((15, " ".join(draw.choices(words, k=90)) + " " + secret))
    full = [(i, t, "en", "src", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(left) == {0, 1, 2, 3, 4, 5, 15}
    assert secret not in left[15] and "<secret>" in left[15]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left)


def test_secrets_are_masked_when_ids_repeat_or_are_missing(spark):
    secret = "password = Zk3vQ9xLw2Rt7"  # made up for the test
    hexed = "0f" * 12  # made up for the test
    rows = [(1, f"a {secret}"), (1, f"a {secret}"), (None, f"b {secret}"), (2, hexed), (2, hexed), (3, "clean"), (4, None)]
    full = [(i, t, "en", "src", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    masked = [(r["doc_id"], r["text"], r["n_chars"]) for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()]
    want = [(1, "a <secret>", 10)] * 2 + [(None, "b <secret>", 10)] + [(2, "<secret>", 8)] * 2 + [(3, "clean", 5), (4, None, 0)]
    assert sorted(masked, key=str) == sorted(want, key=str)


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(7, one), (7, one), (7, two), (None, one), (3, two), (None, three), (None, three), (9, None)]
    full = [(i, t, "en", "src", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (3, two), (None, three), (9, None)], key=str)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words"), (2, "слова"), (3, "123 !"), (4, None)]
    full = [(i, t, None, "src", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_extra_columns_with_clashing_names_survive_every_stage(spark, tmp_path):
    words = [f"w{'abcdefgh'[i % 8]}{'klmnop'[i % 6]}" for i in range(60)]
    secret = "password = Zk3vQ9xLw2Rt7"  # made up for the test
    rows = [(1, " ".join(words), 10), (2, "other words " + secret, 20), (None, "third text here", 30)]
    names = ["row", "_text", "secret_spans", "text_hash", "found_key", "key", "body", "component_id", "rules", "id"]
    full = [(i, t, "en", "src", len(t), *[n + k for k in range(len(names))]) for i, t, n in rows]
    columns = "doc_id long, text string, lang string, source string, n_chars long, "
    docs = spark.createDataFrame(full, columns + ", ".join(f"{n} int" for n in names))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(r)[5:] for r in kept.collect()} == {r[5:] for r in full}


def test_a_leaking_document_without_an_id_goes_alone(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "a " + item), (None, "clean"), (5, "b " + item), (5, "clean too"), (6, None)]
    full = [(i, t, "en", "src", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, "clean"), (5, "clean too"), (6, None)}
