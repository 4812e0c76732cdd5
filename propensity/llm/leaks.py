"""Find benchmark items in documents, also when a few characters differ.

The CGK embedding walks along a text and, at every step, moves on or stays by a
random bit of the step and the byte below it.  Texts at a small edit distance
soon walk in step again, so their embeddings differ in few places.  Windows as
long as the items are embedded, and repeated samples of a few places serve as
hash keys.  Windows that share a key with an item are verified by the exact
edit distance.  Only windows with enough short grams of the benchmark are
embedded at all; any window within the edit limit has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.shingles import _BYTE, _LOWER, chunks, mixed, utf8
from propensity.llm.tables import stored

GRAM, TABLE = 8, 1 << 22
#: Independent walks, samples per walk and places per sample.
WALKS, SAMPLES, PLACES = 8, 16, 4
STRIDE = 3
#: Items with fewer bytes leave no room for edits and too few grams; they are looked up as they are.
SHORT = 16
#: Letters, digits and all bytes of other scripts; between two of them no word ends.
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """Table cell of the GRAM bytes from every position on."""
    values, factor, size = _BYTE[data], 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        values = values[: max(0, len(values) - size)] * np.uint64(factor) + values[size:]
        factor, size = factor * factor % 2**64, 2 * size
    return (mixed(values) >> np.uint64(42)).astype(np.int64)


@dataclass(frozen=True)
class LengthClass:
    """Items of similar length with their sorted hash keys."""

    window: int
    least_grams: int
    steps: int
    places: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    grams: np.ndarray


@dataclass(frozen=True)
class Benchmark:
    ids: list[int]
    texts: list[bytes]
    edits: list[int]
    cells: list[np.ndarray]
    grams: np.ndarray
    unit: int
    unit_grams: int
    classes: list[LengthClass]


def _embedded(data: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """Bytes that every walk from every start meets: steps x starts x walks."""
    bits = np.random.default_rng(7).integers(0, 2, (steps, 256, WALKS), np.uint8)
    walk = np.arange(WALKS)
    at = np.repeat(starts[:, None], WALKS, 1)
    out = np.empty((steps, len(starts), WALKS), np.uint8)
    for step in range(steps):
        out[step] = seen = data[np.minimum(at, len(data) - 1)]
        at += bits[step][seen, walk]
    return out


def _keys(data: np.ndarray, starts: np.ndarray, steps: int, places: np.ndarray) -> np.ndarray:
    """Hash keys, starts x (walks * samples)."""
    seen = _embedded(data, starts, steps)
    key = np.zeros((SAMPLES, len(starts), WALKS), np.int64)
    for column in places.T:
        key = key * 256 + seen[column]
    key += (np.arange(SAMPLES)[:, None, None] * WALKS + np.arange(WALKS)) << 32
    return key.transpose(1, 0, 2).reshape(len(starts), -1)


def indexed(items: list[tuple[int, str]], edit_percent: int) -> Benchmark | None:
    """The search index of the items that are not short."""
    rows = [(i, bytes(_LOWER[np.frombuffer(t.encode(), np.uint8)])) for i, t in items if len(t.encode()) >= SHORT]
    if not rows:
        return None
    rows.sort(key=lambda r: (len(r[1]), r[0]))
    edits = [len(t) * edit_percent // 100 for _, t in rows]
    intact = [len(t) - GRAM + 1 - k * GRAM for (_, t), k in zip(rows, edits, strict=True)]
    grams = np.zeros(TABLE, bool)
    cells = [np.unique(_grams(np.frombuffer(t, np.uint8))) for _, t in rows]
    grams[np.concatenate(cells)] = True
    unit = len(rows[0][1])
    unit_grams = min(-(-g // -(-len(t) // unit)) for g, (_, t) in zip(intact, rows, strict=True))
    classes, start = [], 0
    while start < len(rows):
        low = len(rows[start][1])
        end = next((i for i in range(start, len(rows)) if len(rows[i][1]) > 1.25 * low), len(rows))
        steps = max(PLACES, int(1.7 * low))
        places = np.random.default_rng(steps).integers(0, steps, (SAMPLES, PLACES))
        found = [_keys(np.frombuffer(rows[i][1], np.uint8), np.zeros(1, np.int64), steps, places)[0] for i in range(start, end)]
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        owners = np.repeat(np.arange(start, end), WALKS * SAMPLES)[order]
        window = len(rows[end - 1][1]) + edits[end - 1]
        own = np.unique(np.concatenate(cells[start:end]))
        classes.append(LengthClass(window, min(intact[start:end]), steps, places, keys[order], owners, own))
        start = end
    return Benchmark([i for i, _ in rows], [t for _, t in rows], edits, cells, grams, unit, max(1, unit_grams), classes)


def short_items(items: list[tuple[int, str]]) -> dict[bytes, list[int]]:
    """Ids of the short items by their lower-case bytes."""
    out: dict[bytes, list[int]] = {}
    for i, t in items:
        if 0 < len(t.encode()) < SHORT:
            out.setdefault(bytes(_LOWER[np.frombuffer(t.encode(), np.uint8)]), []).append(i)
    return out


def _codes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every start."""
    code = np.zeros(len(starts), np.uint64)
    for i in range(length):
        code = mixed(code * np.uint64(3) + data[starts + i])
    return code


def _short_found(data: np.ndarray, offsets: np.ndarray, short: dict[bytes, list[int]]) -> list[tuple[int, int, int]]:
    """(text, item id, 0) of every short item that stands in a text as whole words."""
    data = _LOWER[data]
    word = _WORD[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~(word[1:] & word[:-1])
    edge[offsets] = True
    out = []
    for n in sorted({len(s) for s in short if len(s) <= len(data)}):
        items = np.frombuffer(b"".join(s for s in short if len(s) == n), np.uint8)
        start = np.flatnonzero(edge[:-n] & edge[n:])
        text = np.searchsorted(offsets, start, side="right") - 1
        inside = start + n <= offsets[text + 1]
        start, text = start[inside], text[inside]
        code = _codes(data, start, n)
        hit = np.flatnonzero(np.isin(code, _codes(items, np.arange(0, len(items), n), n)))
        _, once = np.unique(np.stack((text[hit].astype(np.uint64), code[hit])), axis=1, return_index=True)
        for t, s in zip(text[hit[once]].tolist(), start[hit[once]].tolist(), strict=True):
            out += [(t, i, 0) for i in short.get(data[s : s + n].tobytes(), [])]
    return out


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (bit-parallel columns)."""
    if item in text:
        return 0
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    match: dict[int, int] = {}
    for i, c in enumerate(item):
        match[c] = match.get(c, 0) | 1 << i
    up, down, score, best = full, 0, n, n
    for c in text:
        eq = match.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        score += bool(plus & top) - bool(minus & top)
        best = min(best, score)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
    return best


def _windowed(hits: np.ndarray, length: int) -> np.ndarray:
    """Number of hits in the ``length`` positions from every position on."""
    total = np.concatenate((np.zeros(1, np.int32), np.cumsum(hits, dtype=np.int32)))
    ends = total[length:]
    return np.concatenate((ends, np.full(len(hits) - len(ends), total[-1]))) - total[:-1]


def _found(data: np.ndarray, offsets: np.ndarray, bench: Benchmark) -> list[tuple[int, int, int]]:
    """(text, item, edits) of every item found in the texts."""
    data = _LOWER[data]
    hits = np.zeros(len(data), bool)
    cells = _grams(data)
    hits[: len(cells)] = bench.grams[cells]
    dense = np.flatnonzero(_windowed(hits, bench.unit) >= bench.unit_grams)
    if not len(dense):
        return []
    texts = np.unique(np.searchsorted(offsets, dense, side="right") - 1)
    picked = [data[offsets[t] : offsets[t + 1]] for t in texts]  # only these texts go on
    begins = np.cumsum([0, *map(len, picked)])
    some = np.concatenate(picked)
    cells = np.concatenate([cells[offsets[t] : offsets[t + 1]] for t in texts])
    held = np.flatnonzero(bench.grams[cells])  # only these can be grams of a class
    matches = []
    for c in bench.classes:
        table = np.zeros(TABLE, bool)
        table[c.grams] = True
        own = np.zeros(len(cells), bool)
        own[held] = table[cells[held]]
        starts = np.flatnonzero(_windowed(own, c.window) >= c.least_grams)
        starts = starts[starts % STRIDE == 0]
        for i in range(0, len(starts), 4096):
            part = starts[i : i + 4096]
            keys = _keys(some, part, c.steps, c.places).ravel()
            low, high = (np.searchsorted(c.keys, keys, side=s) for s in ("left", "right"))
            hit = np.flatnonzero(high > low)
            count = (high - low)[hit]
            owner = c.owners[np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            matches.append(np.stack((owner, np.repeat(part[hit // (WALKS * SAMPLES)], count)), 1))
    if not matches:
        return []
    out, done = [], {}
    pairs = np.unique(np.concatenate(matches), axis=0)
    owners = np.searchsorted(begins, pairs[:, 1], side="right") - 1
    for (item, start), text in zip(pairs.tolist(), owners.tolist(), strict=True):
        n, limit = len(bench.texts[item]), bench.edits[item]
        if start < done.get((text, item), -1):
            continue  # this part of the text was compared already
        done[text, item] = start + n // 2
        first, last = max(int(begins[text]), start - n // 2), min(int(begins[text + 1]), start + n + n // 2 + limit)
        own, region = bench.cells[item], cells[first:last]
        same = own[np.minimum(np.searchsorted(own, region), len(own) - 1)] == region
        if np.count_nonzero(same) < n - GRAM + 1 - limit * GRAM:
            continue  # too few grams of the item for so few edits
        edits = edit_distance_within(bench.texts[item], some[first:last].tobytes())
        if edits <= limit:
            out.append((int(texts[text]), item, edits))
    return out


def _leak_rows(
    batches: Iterator[pa.RecordBatch], bench: Benchmark | None, short: dict[bytes, list[int]]
) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in chunks(whole, 1):
            data, offsets = utf8(batch.column(1))
            found = [(t, bench.ids[i], edits) for t, i, edits in _found(data, offsets, bench)] if bench else []
            found += _short_found(data, offsets, short) if short else []
            rows = pd.DataFrame(found, columns=["text", "item", "edits"]).groupby(["text", "item"], as_index=False).min()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows["text"].to_numpy(np.int64))),
                    pa.array(rows["item"].to_numpy(np.int64)),
                    pa.array(rows["edits"].to_numpy(np.int64)),
                ],
                names=["id", "item_id", "edits"],
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    edit_percent: int = 6,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """(key, item_id, edits): the benchmark items (item_id, text) that a document holds.

    An item counts as held if a part of the document is within ``edit_percent``
    per cent edits of it, in bytes and without regard to A-Z case.  Items under
    16 bytes must stand there unchanged and as whole words.  Null texts hold
    nothing, and empty items are held by none.  The benchmark meets the documents in blocks of at most about
    ``block_bytes``, so it can be of any size.
    """
    kind = docs.schema[key].dataType.simpleString()
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    out = docs.select(key, F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("edits")).limit(0)
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        rows = [tuple(r) for r in part.collect()]
        bench, short = indexed(rows, edit_percent), short_items(rows)
        if bench is None and not short:
            continue
        found = docs.select(key, text).mapInArrow(
            lambda rows, bench=bench, short=short: _leak_rows(rows, bench, short), f"id {kind}, item_id long, edits long"
        )
        found = found.withColumnRenamed("id", key)
        out = found if blocks == 1 else out.unionByName(stored(found, "leaks"))
    return out
