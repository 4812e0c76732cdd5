"""Removal of repeated passages against a plain search over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from propensity.llm import repeats


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen: set[bytes] = set()
    out = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        own = [data[p : p + length] for p in range(len(data) - length + 1)]
        gone = np.zeros(len(data) + 2, bool)
        for p, w in enumerate(own):
            if w in seen:
                gone[p + 1 : p + 1 + length] = True
        seen.update(own)
        if gone.any():
            edges = np.flatnonzero(np.diff(gone.astype(int)))
            kept = bytes(np.frombuffer(data, np.uint8)[~gone[1:-1]])
            out[i] = (kept, [tuple(e) for e in edges.reshape(-1, 2).tolist()])
    return out


def sample(seed: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    words = ["der", "the", "eau", "ñandú", "thing", "ß", "a", "\n", "schung", "tion.", "0"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(40)
    texts: list[str | None] = [None, "", "short", "ab" * 300, "ab" * 200 + "c", "x" * 49, "x" * 50, "x" * 51, "\0" * 70, "\0" * 60]
    for _ in range(20):
        base = text(draw.choice([10, 60, 200]))
        texts += [base, base]
        for _ in range(draw.choice([0, 3])):
            copy = list(base)
            for _ in range(draw.randint(1, 5)):
                copy[draw.randrange(len(copy))] = draw.choice("xyz😀")
            texts.append("".join(copy))
        texts.append(text(30) + passage[draw.randint(0, 60) :] + text(30))
    draw.shuffle(texts)
    return {5 * i: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed, merged", [(1, 400_000), (2, 50)])
def test_removal_equals_a_plain_search(spark, monkeypatch, seed, merged):
    monkeypatch.setattr(repeats, "MERGED", merged)
    texts = sample(seed)
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, n int, mark string")
    found = repeats.remove_repeats(rows.repartition(5)).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), [(s["start"], s["end"]) for s in r["removed"]]) for r in found}
    assert got == brute_force(texts, 50)


def test_empty_and_distinct_tables(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(1, "a" * 80), (2, "b" * 80)], "doc_id long, text string")
    assert repeats.remove_repeats(rows).collect() == []


def test_rows_with_the_same_key_keep_their_text(spark):
    texts = [(1, "ab" * 40 + "c" * 60), (1, "ab" * 40 + "c" * 60), (1, "x" * 90), (2, "c" * 55)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert [(r["doc_id"], bytes(r["kept"])) for r in repeats.remove_repeats(rows).collect()] == [(2, b"")]


def test_a_common_passage_spreads_over_the_tasks():
    draw = random.Random(3)
    passage = bytes(draw.choices(range(97, 123), k=45))
    texts = [bytes(draw.choices(range(97, 123), k=20)) + passage + b"." * 20 for _ in range(400)]
    offsets = np.arange(401) * 85
    spans = np.stack((offsets[:-1], offsets[1:]), 1).astype(np.uint32)  # every window of every text
    row = [np.arange(400).tobytes()], [offsets.tobytes()], [b"".join(texts)]
    columns = [pa.array([1]), *[pa.array(c, pa.binary()) for c in row], pa.array([[spans.tobytes()]], pa.list_(pa.binary()))]
    block = pa.RecordBatch.from_arrays(columns, names=["block", "ids", "offsets", "data", "open"])
    asked = pa.Table.from_batches(repeats._window_marks(iter([block]), 50, 6)).to_pylist()
    elsewhere = [[{"part": r["part"], "answer": b"\xff" * len(r["marks"])} for r in asked]]
    runs = pa.Table.from_batches(repeats._window_runs(iter([block.append_column("answers", pa.array(elsewhere))]), 50, 6, 8)).to_pylist()
    sent = {r["task"]: len(r["ids"]) // 8 for r in runs}
    distinct = {t[p : p + 50] for t in texts for p in range(36)}
    assert sum(sent.values()) == len(distinct) < 400 * 36 and len(sent) == 8
    assert max(sent.values()) < 1.2 * len(distinct) / 8


@pytest.mark.parametrize("runs", [1, 2, 5, 8])
def test_merged_runs_are_sorted(runs):
    draw = random.Random(runs)
    words = [bytes(draw.choices(b"ab\0", k=6)) for _ in range(300)]
    coded, numbered = [], []
    for part in (sorted(set(words[i::runs])) for i in range(runs)):
        shared = repeats.front_coded(np.array([list(w) for w in part], np.uint8)).tobytes()
        coded.append((shared, b"".join(w[same:] for w, same in zip(part, shared))))
        numbered += part
    order, shared = repeats.merge_runs(coded, 6)
    merged = [numbered[i] for i in order]
    assert merged == sorted(numbered) and sorted(order) == list(range(len(numbered)))
    assert shared[0] == 0
    for x, y, same in zip(merged, merged[1:], shared[1:]):
        assert same == next((k for k in range(6) if x[k] != y[k]), 6)


@pytest.mark.parametrize("other, removed, opened", [(b"a" * 50, 1, 0), (b"a" * 49 + b"b", 0, 2)])
def test_equal_marks_alone_remove_nothing(other, removed, opened):
    runs, one = [], np.ones(1, np.int64)
    for block, text in enumerate([b"a" * 50, other]):
        row = np.frombuffer(text, np.uint8)[None]
        runs += repeats._sorted_runs(block, 0 * one, block * one, 0 * one, 50 * one, lambda some, row=row: row[some])
    merged = repeats._merged(pa.Table.from_batches(runs), 50, repeats.MARK, 50).to_pylist()
    assert [len(r["covers"]) // 8 for r in merged] == [0, removed]
    assert sum(r["windows"] for r in merged) == opened
