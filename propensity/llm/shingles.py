"""Sets of hashed word shingles, computed for a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column and the offset of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the number of words before each text; A-Z count as a-z."""
    seen = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = seen & np.concatenate(([True], ~seen[:-1]))[: len(seen)] | seen & edge[:-1]
    ends = seen & np.concatenate((~seen[1:], [True]))[: len(seen)] | seen & edge[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[_LOWER[data]] * _powers(_STEP, len(data)))))
    codes = (total[last] - total[first]) * _powers(_BACK, len(data))[first] if len(first) else np.zeros(0, np.uint64)
    return mixed(codes), np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and the offset of each text's set.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has an empty set.
    """
    codes, before = words(*utf8(column))
    counts = np.diff(before)
    text = np.repeat(np.arange(len(counts)), counts)
    value = np.zeros(len(codes), np.uint64)
    for i in range(min(size, len(codes))):
        value[: len(codes) - i] = mixed(value[: len(codes) - i] * np.uint64(3) + codes[i:])
    place = np.arange(len(codes)) - before[:-1][text]
    keep = place + size <= counts[text]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        h = np.full(1, counts[t], np.uint64)
        for c in codes[before[t] : before[t + 1]]:
            h = mixed(h * np.uint64(5) + c)
        value[before[t]], keep[before[t]] = h[0], True
    text, value = text[keep], value[keep]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[fresh], np.searchsorted(text[fresh], np.arange(len(counts) + 1))


def chunks(batch: pa.RecordBatch, column: int, most_bytes: int = 2_000_000):
    """Slices of a batch whose texts have about ``most_bytes`` together; a longer text is a slice of its own."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end
