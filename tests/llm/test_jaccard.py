"""Near-duplicate groups against all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from propensity.llm import jaccard
from propensity.llm.components import connected_components
from propensity.llm.shingles import shingle_sets


def shingle_set(text: str | None, n: int) -> set[tuple[str, ...]]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def brute_force(texts: dict[int, str | None], n: int, similarity: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t, n) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {i: (len(sets[i]), find(i)) for i in ids}


def sample(seed: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n ", "one", "One", "one two", "ONE  two", "one two three", "é É", "É é"]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([4, 12, 30, 90, 300, 900]))
        for _ in range(draw.choice([1, 2, 8])):
            copy = words.copy()
            for _ in range(draw.randint(0, max(1, len(words) // 45))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[-1], texts[-1], "same line here again " * 50, "same line here again " * 51]
    draw.shuffle(texts)
    return {3 * i: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("words, similarity, block", [(3, 90, 1024), (5, 80, 1024), (3, 90, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, words, similarity, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)  # small blocks make every family span several
    texts = sample(words)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, unit string, size int")
    found = jaccard.near_duplicates(rows, words=words, similarity=similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(texts, words, similarity)


def test_empty_table(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(2)
    for similarity in (80, 90):
        ends = jaccard.size_bounds(similarity)
        for size in (5, 10, 30, 100, 200, 1000):
            for _ in range(30):
                base = draw.integers(0, 2**64 - 1, size, np.uint64)
                other = base[: -(-size * similarity // 100)]  # the smallest subset that still links
                a, b = (jaccard.signatures(np.sort(s), ends, similarity) for s in (base, other))
                assert set(a) & set(b)


def test_small_similar_sets_share_a_signature_wherever_their_shingles_lie():
    draw = np.random.default_rng(5)
    for similarity in (80, 90):
        ends = jaccard.size_bounds(similarity)
        for size in range(1, max(e for e in ends if e <= jaccard.SMALL) + 1):
            for top in (100, 2**64 - 1):  # hashes close together, and spread
                base = np.unique(draw.integers(1, top, 3 * size + 9, np.uint64))
                base = draw.permutation(base)[:size]
                other = base[: -(-size * similarity // 100)]
                a, b = (jaccard.signatures(np.sort(s), ends, similarity) for s in (base, other))
                assert set(a) & set(b)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 150), (7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 150: 100, 200: 100}


@pytest.mark.parametrize("text", ["one", "one two", "one two three four five"])
def test_a_batch_with_few_words(text):
    values, offsets = shingle_sets(pa.array([text]), 5)
    assert len(values) == 1 and offsets.tolist() == [0, 1]


def test_texts_joined_by_their_leader_are_not_compared_again(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rows = [(i, 7, 400, 50) for i in range(400)]
    families = spark.createDataFrame(rows, "id long, leader long, texts long, size long")
    joined = spark.createDataFrame([(i, 0) for i in range(392)], "id long, component long")
    alone = jaccard._units(families, joined.limit(0), 80).count()
    units = jaccard._units(families, joined, 80).toPandas().groupby("unit")["id"].agg(set)
    assert units.map(len).sum() < 0.1 * alone
    assert all(any({a, b} <= u for u in units) for a in range(392, 400) for b in range(0, 392, 17))
