"""Hard negatives against plain sorting, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, batch int"


def _expected(rows, anchors, least=80):
    whole = {i: (np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), x) for i, v, x in rows}
    out = []
    for a in anchors:
        if a not in whole:
            continue
        v, label = whole[a]
        ranked = sorted((-int(v @ w), i, x) for i, (w, x) in whole.items() if i != a)
        for s, p in [(-s, i) for s, i, x in ranked if x == label][:5]:
            far = [(-t, i) for t, i, x in ranked if x != label and least * s <= -100 * t <= 100 * s][:5]
            out += [(a, p, r, i, s, t) for r, (t, i) in enumerate(far, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, slice_blocks, labels", [(32, 2, 3), (4096, 16, 3), (50, 1, 1)])
def test_equals_plain_sorting(spark, block_rows, slice_blocks, labels):
    draw = np.random.default_rng(3)
    centre = draw.normal(size=(4, 20))
    rows = [(i, [float(x) for x in centre[i % 4] + draw.normal(size=20) * 0.4], int(draw.integers(labels))) for i in range(500)]
    rows += [(500 + i, [0.5] * 20, i % labels) for i in range(60)]  # ties
    odd = [(700, None, 1), (800, [1.0, None], 1), (900, [float("nan")] * 20, 1), (1000, [1.0] * 20, None), (None, [1.0] * 20, 1)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd + rows[:3]], SCHEMA).repartition(4)
    found = negatives.hard_negatives(
        table, F.col("vec_id") % 20 == 0, block_rows=block_rows, anchor_rows=8, slice_blocks=slice_blocks
    )
    want = _expected(rows, range(0, 560, 20))
    assert sorted(map(tuple, found.collect())) == want and bool(want) == (labels > 1)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], 1, 1, 1), (1, [1.0], 1, 1, 1), (2, [0.9], 2, 1, 1), (3, [], 2, 1, 1)], SCHEMA)
    anchor = F.col("vec_id") == 0
    assert [tuple(r) for r in negatives.hard_negatives(table, anchor).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert negatives.hard_negatives(table.limit(0), anchor).collect() == []
    assert negatives.hard_negatives(table, anchor & F.lit(False)).collect() == []


def test_most_components_are_never_read():
    draw = np.random.default_rng(8)
    anchor = np.round(draw.normal(size=64) * 40 * 0.9 ** np.arange(64)).astype(np.int64)
    columns = np.round(draw.normal(size=(64, 5000)) * 40).astype(np.int64)
    columns[:, :5] = anchor[:, None] * 3
    every = np.arange(5000)
    held, scores, read = negatives.vertical_scan(columns, every, anchor, np.array([-(1 << 62)]), np.array([1 << 62]), 5)
    best = np.argsort(-(anchor @ columns), kind="stable")[:5]
    assert set(best) <= set(held) and (scores == anchor @ columns[:, held]).all()
    assert read < 0.5 * columns.size
