"""Mixing sources on small made-up documents."""

from __future__ import annotations

import random

import pytest

from propensity.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target int"


def _rows():
    draw = random.Random(4)
    rows = [(i, " ".join(["w"] * draw.randint(1, 90)), f"s{i % 4}", 1, 2) for i in range(1000)]
    rows += [(5000, "w " * 3000, "s1", 1, 2), (5001, None, "s1", 1, 2), (5002, "\t\n ", None, 1, 2), (5003, "", None, 1, 2)]
    rows += [(6000 + i, "a b c", None, 1, 2) for i in range(50)]  # two words: only ASCII white space parts them
    rows += [(7000, "x y z", "s2", 1, 2)] * 5000 + [(None, "q r", "s3", 1, 2)] * 3
    return rows


def _plain_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Deal the words out by weight, fix the sources that are above their limit, and deal the rest again."""
    left, fixed = share * sum(sizes.values()), {}
    while True:
        free = {s for s in sizes if s not in fixed}
        per = left / sum(weights[s] for s in free) if free else 0
        over = {s for s in free if weights[s] * per > most * sizes[s]}
        if not over:
            return fixed | {s: weights[s] * per for s in free}
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


@pytest.mark.parametrize("share", [0.3, 1.5, 1.9, 3.0])
def test_targets_are_met(spark, share):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    weights = mixing.cycled_weights(docs, (3, 1, 2))
    by_source = {"s0": 3, "s1": 1, "s2": 2, "s3": 3, None: 1}
    assert {r["source"]: r["weight"] for r in weights.collect()} == by_source
    got = mixing.mix_sources(docs, weights, share).collect()
    source = {r[0]: r[2] for r in rows}
    size = {r[0]: len((r[1] or "").replace(" ", "_").split()) for r in rows}
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    totals = dict.fromkeys(by_source, 0)
    for r in rows:
        totals[r[2]] += size[r[0]]
    want = _plain_targets(totals, by_source, share, 2)
    taken = dict.fromkeys(by_source, 0)
    for r in got:
        assert r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]]) and r["source_size"] == totals[source[r["doc_id"]]]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sum(r["size"] > 0 and r["taken"] % r["size"] > 0 for r in got) <= len(want)  # parts of one document per source
    again = mixing.mix_sources(docs.repartition(2), weights, share).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_documents_keep_their_chance(spark):
    """Long and short documents are taken at the same rate, which transfers in words must not change."""
    docs = spark.range(20000).selectExpr("id AS doc_id", "repeat('w ', int(if(id % 2 = 0, 3, 40))) AS text", "'a' AS source")
    got = mixing.mix_sources(docs, mixing.cycled_weights(docs, (1,)), 0.3).groupBy("size").agg({"taken": "sum"})
    rates = {r["size"]: r[1] / r["size"] / 10000 for r in got.collect()}
    assert all(rate == pytest.approx(0.3, abs=0.02) for rate in rates.values()) and len(rates) == 2


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2))).collect() == []
    docs = spark.createDataFrame([(1, None, None, 1, 1)], SCHEMA)
    got = mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2))).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0.0, 0)]
