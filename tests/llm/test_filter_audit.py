"""The filter audit against removing documents one filter after the other, on made-up texts."""

from __future__ import annotations

import random
from itertools import permutations

from propensity.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, key int, mask int, good string"


def _fails(rows):
    out = []
    for i, text, *_ in rows:
        t = text or ""
        words = [w for w in t.replace("\t", " ").replace("\n", " ").split(" ") if w]
        failed = set()
        failed |= {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t) else set()
        failed |= {"D"} if any(c in "#$%&*|" for c in t) else set()
        smaller = any(j is not None and i is not None and j < i and (u or "") == t for j, u, *_ in rows)
        out.append(failed | ({"E"} if smaller else set()))
    return out


def test_equals_plain_removal(spark):
    draw = random.Random(2)
    texts = [None, "", "a B c", "x y # z"]
    for _ in range(30):
        n, kinds = draw.choice([30, 199, 200, 260]), draw.choice([5, 150, 900])
        text = " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))
        texts.append(draw.choice(["", "ABCDEFGH" * 9, "$\t"]) + text)
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None]), 1, 2, "x") for i in range(150)]
    rows += [rows[0], rows[1], (rows[2][0], rows[2][1], "fr", 1, 2, "x"), (None, texts[5], "en", 1, 2, "x"), (None, texts[5], "en", 1, 2, "x")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 140, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(docs, marks).collect()}

    fails, known = _fails(rows), {i: (q == 1, t == 1) for i, q, t in labels}
    parts = {r[2] or "" for r in rows}
    assert len(got) == 600 * len(parts)
    for part in parts:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        want = {}
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                left = [k for k in left if f not in fails[k]]
                shapley[f] += len(gone)
                want["".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(f in fails[k] for k in own) - len(gone),
                    sum(fails[k] == {f} for k in own),
                    sum(known.get(rows[k][0], (0, 0))[0] for k in gone),
                    sum(known.get(rows[k][0], (0, 0))[1] for k in gone),
                )
        for (order, step), counts in want.items():
            assert got[part, order, step] == (*counts, shapley[order[step - 1]]), (part, order, step)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
