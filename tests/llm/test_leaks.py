"""Benchmark items in made-up documents, exact, edited and absent."""

from __future__ import annotations

import random

import numpy as np

from propensity.llm import leaks

WORDS = "der the eau ñandú thing onthe schung keit tion ent que los mente ing ä of and zu".split()


def text(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(WORDS, k=draw.randint(1, 3))) for _ in range(n))


def edited(draw: random.Random, s: str, edits: int) -> str:
    out = list(s)
    for _ in range(edits):
        at = draw.randrange(len(out))
        out[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "y"])
    return "".join(out)


def plain_distance(item: bytes, doc: bytes) -> int:
    row = [0] * (len(doc) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(doc, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_edit_distance_equals_the_plain_recurrence():
    draw = random.Random(1)
    for _ in range(60):
        item = bytes(draw.choices(b"abc", k=draw.randint(1, 12)))
        doc = bytes(draw.choices(b"abc", k=draw.randint(0, 25)))
        assert leaks.edit_distance_within(item, doc) == plain_distance(item, doc)


def test_planted_items_are_found_and_clean_texts_stay(spark):
    draw = random.Random(4)
    items = [(i, text(draw, draw.randint(12, 45))) for i in range(60)]
    docs, planted = [(0, None), (1, ""), (2, "short"), (3, items[0][1].upper())], {(3, 0)}
    for i in range(4, 304):
        body = text(draw, draw.randint(20, 300))
        if i % 3 == 0:
            item, passage = draw.choice(items)
            allowed = len(passage.encode()) * 6 // 100
            body += " " + edited(draw, passage, draw.choice([0, allowed // 2, allowed])) + " " + text(draw, 20)
            planted.add((i, item))
        docs.append((i, body))
    rows = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, edits int")
    bench = spark.createDataFrame([*items, (90, None), (91, "tiny")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(rows, bench).collect()}
    assert found <= planted
    assert len(found) >= 0.97 * len(planted)
    blocks = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(rows, bench, block_bytes=4000).collect()}
    assert blocks <= planted and len(blocks) >= 0.97 * len(planted)


def test_shared_phrases_alone_are_no_leak():
    draw = random.Random(6)
    long, short = (text(draw, n).encode() for n in (200, 12))
    bench = leaks.indexed([(1, long.decode()), (2, short.decode())], 6)
    phrase = np.frombuffer(long[: len(short)], np.uint8)  # as many grams as the short item, but of the long one
    assert leaks._found(phrase, np.array([0, len(phrase)]), bench) == []


def test_short_items_are_found_as_whole_words(spark):
    texts = ["So: what is 2+2? Say", "what is 2+2?", "somewhat is 2+2?", "what is 2", "+2?", "", None, "Über uns", "überall", "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, "What is 2+2?"), (2, "Über"), (3, ""), (4, "What is 2+2?")], "item_id long, text string")
    found = [tuple(r) for r in leaks.find_leaks(docs, bench).collect()]
    assert sorted(found) == [(0, 1, 0), (0, 4, 0), (1, 1, 0), (1, 4, 0), (7, 2, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_leaks(docs, bench).collect() == []
    bench = spark.createDataFrame([(1, "a question of some length " * 3)], "item_id long, text string")
    assert leaks.find_leaks(docs.limit(0), bench).collect() == []
    assert np.array_equal(leaks._windowed(np.array([1, 0, 1], bool), 2), [1, 1, 1])
