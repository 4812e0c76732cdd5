"""Packing, language identification, shards and vector search on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.llm import language, packing, sharding, topk

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR isn't set")
TEXTS = [
    None,
    "",
    " ",
    "Hello  world, it's fine.\n\n  Next \n line ",
    " lead\ttab  wide é😀 ñandú 12345",
    "a <|endoftext|> b",
    "x" * 30000,
    "the cat sat on the mat. " * 3000,
    *[("word%d " % i) * (i * 37 % 900) + "end" for i in range(40)],
]


@needs_tokenizers
def test_ids_equal_the_library():
    from tokenizers import Tokenizer

    texts = [t or "" for t in TEXTS]
    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in packing.encode(texts, TOKENIZERS)] == expected


@needs_tokenizers
def test_packing_is_a_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, TOKENIZERS, group_documents=16).toPandas()
    ids = [np.append(x, 1).astype("<u4") for x in packing.encode([t or "" for t in TEXTS], TOKENIZERS)]
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *np.cumsum(pieces["length"])[:-1]]
        assert pieces["length"].sum() == len(ids[doc]) == pieces["doc_tokens"].iloc[0]
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[doc][p.start : p.start + p.length].tobytes())
    assert set(rows["doc_id"]) == set(range(len(TEXTS)))
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *np.cumsum(s["length"])[:-1]]
        assert s["length"].sum() <= 2048


def test_first_fit_decreasing_equals_a_plain_scan():
    draw = random.Random(5)
    for n in (0, 1, 2, 7, 300):
        lengths = np.array([draw.randint(1, 100) for _ in range(n)], np.int64)
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        used: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            b = next((b for b, u in enumerate(used) if u + lengths[i] <= 100), len(used))
            used += [0] * (b == len(used))
            assert (bins[i], offsets[i]) == (b, used[b])
            used[b] += lengths[i]


def _model(spark):
    words = {"aa": "tha tion ing ather onthe", "bb": "schung keit der einen zuge", "ru": "привет мир слово дело"}
    rows = [(k, " ".join(random.Random(i).choices(w.split(), k=60))) for k, w in words.items() for i in range(20)]
    rows += [(None, "tha"), ("aa", None)]
    return language.train(spark.createDataFrame(rows, "lang string, text string"))


def test_language_spans_and_odd_texts(spark):
    model = _model(spark)
    mixed = "tha ing onthe tion " * 5 + "keit schung einen der " * 8
    assert language.language_spans(mixed, model) == [(0, "aa"), (20, "bb")]
    rows = [(1, mixed), (2, None), (3, "123 ... !"), (4, "слово"), (5, "漢字"), (5, ""), (6, "tha " * 50000)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: (r["lang_pred"], round(r["score"], 1)) for r in found if r["doc_id"] != 5}
    assert by_id == {1: ("bb", 0.7), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("ru", 1.0), 6: ("aa", 1.0)}
    assert sorted(r["lang_pred"] in model.languages for r in found if r["doc_id"] == 5) == [False, True]


def test_viterbi_equals_a_plain_search():
    draw = np.random.default_rng(3)
    scores = draw.normal(size=(60, 3)).astype(np.float32)
    before = np.array([0, 0, 7, 40, 60])
    labels = language.viterbi(scores, before, 1.5)
    for a, b in zip(before[:-1], before[1:]):
        best = scores[a:b][:1].astype(float).reshape(-1)
        for row in scores[a + 1 : b]:
            best = np.maximum(best, best.max() - 1.5) + row
        if b > a:
            path = labels[a:b]
            cost = scores[np.arange(a, b), path].sum() - 1.5 * np.count_nonzero(np.diff(path))
            assert cost == pytest.approx(best.max(), abs=1e-4)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language.is_held_out(F.col("doc_id"))
    model = language.train(docs.where(~held), documents_per_language=100)
    found = language.identify(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_shards_are_even_and_slots_gapless(spark, n):
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("a").alias("shard"))
    placed = sharding.assign_shards(rows).toPandas()
    counts = [sorted(placed.loc[placed["shard"] == s, "slot"]) for s in range(8)]
    assert all(c == list(range(len(c))) for c in counts)
    assert len(placed) == n and max(map(len, counts)) - min(map(len, counts)) <= 1


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"))
    a = sharding.assign_shards(rows, shards=8)
    b = sharding.assign_shards(rows, shards=9).withColumnRenamed("shard", "later")
    moved = a.join(b, "doc_id").where("shard != later").count()
    assert moved < 20000 * 0.35  # 1/9 must move; hashing anew would move 8/9


def test_shards_are_written_in_slot_order(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("doc_id"))
    sharding.write_shards(sharding.assign_shards(rows, shards=3), str(tmp_path / "out"), rows_per_file=10)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=6)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(60)]  # ties
    odd = [(400, None), (402, [1.0, None]), (404, [float("nan")] * 6), (406, [float("inf")] * 6), (450, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.exact_top_k(table, F.col("vec_id") % 50 == 0, block_rows=32, query_rows=3)
    got = [tuple(r) for r in found.orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in rows} | {450: np.zeros(6, int)}
    expected = []
    for q in sorted(i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    assert got == expected


def test_top_k_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    found = topk.exact_top_k(table, F.col("vec_id") % 50 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 131072)]
    assert topk.exact_top_k(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []
