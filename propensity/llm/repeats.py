"""Remove passages that an earlier document already holds, byte for byte.

Every window of ``length`` bytes belongs to the smallest hash of the short
grams inside it, its mark.  Equal windows have equal marks, so comparing marks
rules out most text.  Neighbouring windows with one mark form a stretch.

What may be copied is decided by a distributed merge sort, first of whole
stretches and then of the single windows of stretches that share a mark but
differ.  Each block of texts writes sorted front-coded runs: of every string
only the bytes after the prefix that it shares with the one before.  The runs
of a task meet in a loser tree that knows how long a prefix each pair shares and
never compares it again.  Only strings that are equal there are removed.

Texts are written once, in blocks of about a megabyte that are bucketed by block.
Later steps bring packed arrays to the blocks, so no text is shuffled.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.shingles import _BACK, _BYTE, _STEP, _powers, chunks, mixed, utf8
from propensity.llm.tables import stored, stored_buckets

#: Long enough that unrelated texts rarely share one.
GRAM = 24
#: Strings in a run and windows that one task merges, about.
MERGED = 400_000
#: Bytes hashed at a time, so that the arrays stay in the processor's cache.
PIECE = 1 << 17
#: Bytes of text whose marks one group compares, and bytes of text in a bucket, about.
COMPARED, BUCKET = 16_000_000, 32_000_000
#: Leading bytes of a stretch's sort key that hold its mark.
MARK = 4
#: Columns of the sorted runs, as ``_sorted_runs`` describes them.
RUN = "task long, block long, shared binary, suffixes binary, ids binary, counts binary, spans binary, again binary"


def _sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every ``width`` neighbours, by doubling; combining a value twice must not matter."""
    size = 1
    while 2 * size <= width:
        values = combine(values[: len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return combine(values[: len(values) - rest], values[rest:]) if rest else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from every position on."""
    whole, covered = np.zeros(len(data), np.uint64), 0
    part, size, factor = _BYTE[data], 1, int(_STEP)
    while True:
        if GRAM & size:  # the parts of a gram are powers of two, shortest first
            whole = whole[: len(part) - covered] * np.uint64(factor) + part[covered:]
            covered += size
        if covered == GRAM:
            return mixed(whole)
        part = part[: len(part) - size] * np.uint64(factor) + part[size:]
        factor, size = factor * factor % 2**64, 2 * size


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Mark, text, first window and number of windows of every stretch; windows never cross texts.

    Where a gram repeats at once, a stretch could grow without bound; it is cut after as many windows as hold one gram.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    marks = _sliding(gram_hashes(data), length - GRAM + 1, np.minimum)
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - length + 1, -1)
    valid = np.cumsum(inside)[: len(marks)] > 0
    begin = valid.copy()
    begin[1:] &= (marks[1:] != marks[:-1]) | ~valid[:-1]
    begin[offsets[long]] = True
    first = np.flatnonzero(begin)
    windows = np.concatenate((np.zeros(1, np.int64), np.cumsum(valid)))
    count = np.diff(np.append(windows[first], windows[-1]))
    most = length - GRAM + 1
    pieces = -(-count // most)
    skipped = most * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    first, count = np.repeat(first, pieces) + skipped, np.minimum(most, np.repeat(count, pieces) - skipped)
    return marks[first], np.searchsorted(offsets, first, side="right") - 1, first, count


def _spread_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Evenly spread mark, text, first window and number of windows of every stretch of a block."""
    found, a = [], 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + PIECE, side="right")) - 1)
        marks, text, first, n = stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
        found.append((mixed(marks), text + a, first + offsets[a], n))
        a = b
    return tuple(np.concatenate(c) for c in zip(*found))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts put together in blocks with random names; once written, the names stay."""
    for whole in batches:
        for batch in chunks(whole, 1):
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_numpy()
            row = [uuid.uuid4().int >> 65], [ids.tobytes()], [offsets.tobytes()], [data.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0], pa.int64()), *[pa.array(c, pa.binary()) for c in row[1:]]], names=["block", "ids", "offsets", "data"]
            )


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Block, ids, offsets, bytes and any further value of every row."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, offsets, data = (np.frombuffer(batch.column(k)[i].as_buffer(), t) for k, t in ((1, np.int64), (2, np.int64), (3, np.uint8)))
            yield batch.column(0)[i].as_py(), ids, offsets, data, *[c[i].as_py() for c in batch.columns[4:]]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted rows."""
    fresh = np.ones(len(keys[0]), bool)
    fresh[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return fresh


def _distinct(marks: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct marks, whether several texts of the block have them, and the place of every mark among them."""
    order = np.argsort(marks, kind="stable")
    fresh = _starts(marks[order])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(marks)) - 1
    place = np.empty(len(marks), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return marks[order][first], text[order][first] != text[order][last], place


def _parts(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading ``bits`` that occur in sorted marks, and the bounds of their rows."""
    part, first = np.unique(marks >> np.uint64(64 - bits), return_index=True)
    return part.astype(np.int64), np.append(first, len(marks))


def _short(marks: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after the leading ones; a chance match only costs a needless comparison later."""
    return (marks >> np.uint64(32 - bits)).astype(np.uint32)


def _packed_marks(block: int, marks: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted distinct marks of a block, packed by their leading bits."""
    part, bounds = _parts(marks, bits)
    packed = [x.tobytes() for x in np.split(_short(marks, bits), bounds[1:-1])]
    return pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(np.full(len(part), block)), pa.array(packed, pa.binary())], names=["part", "block", "marks"]
    )


def _held_elsewhere(answers: list[dict], marks: np.ndarray, bits: int) -> np.ndarray:
    """Whether another block has each of the sorted distinct marks that this block asked for."""
    _, bounds = _parts(marks, bits)
    answers = [a["answer"] for a in sorted(answers, key=lambda a: a["part"])]
    bit = [np.unpackbits(np.frombuffer(a, np.uint8), count=c) for a, c in zip(answers, np.diff(bounds), strict=True)]
    return np.concatenate(bit).astype(bool)


def _marks(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct marks of every block, packed by their leading bits."""
    for block, _, offsets, data in _opened(batches):
        marks, text, *_ = _spread_stretches(data, offsets, length)
        yield _packed_marks(block, _distinct(marks, text)[0], bits)


def _column(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of a column one after the other, and the bounds between them."""
    rows = table[name].to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.cumsum([len(r) for r in rows])[:-1] // np.dtype(kind).itemsize


def _answer(table: pa.Table, values: list[bytes]) -> pa.Table:
    return pa.table([table["part"], table["block"], pa.array(values, pa.binary())], names=["part", "block", "answer"])


def _shared(table: pa.Table) -> pa.Table:
    """Per block, one bit for each of its marks: whether another block has it."""
    marks, bounds = _column(table, "marks", np.uint32)
    order = np.argsort(marks, kind="stable")
    meets = ~_starts(marks[order])
    found = np.zeros(len(marks), bool)
    found[order] = meets | np.append(meets[1:], False)
    return _answer(table, [np.packbits(x).tobytes() for x in np.split(found, bounds)])


def _united(start: np.ndarray, end: np.ndarray) -> bytes:
    """Packed (start, end) of the spans that the given ones cover together."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    fresh = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[: len(start)])
    return np.stack((start[fresh], reach[np.append(fresh[1:], len(start))[: len(fresh)] - 1]), 1).astype(np.uint32).tobytes()


def front_coded(rows: np.ndarray) -> np.ndarray:
    """Per sorted row, the length of the prefix shared with the row before."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    shared = differs.argmax(1)
    shared[:1] = 0
    return shared.astype(np.uint8)


def _sorted_runs(
    block: int, task: np.ndarray, who: np.ndarray, start: np.ndarray, end: np.ndarray, strings: Callable
) -> Iterator[pa.RecordBatch]:
    """Sorted front-coded runs of the strings from ``start`` to ``end``, one per task and MERGED strings.

    A run has each distinct string once, with its smallest id and the spans of
    that id; ``again`` are the spans that larger ids of the run hold.
    ``strings`` gives the sort keys of chosen strings, all of one width; equal
    ones must have one task.
    """
    for some in np.array_split(np.arange(len(start)), len(start) // MERGED + 1):
        rows = strings(some)
        width = rows.shape[1]
        ends = [x[some].astype(k).view(np.uint8).reshape(len(some), -1) for x, k in ((task, ">u4"), (who, ">u8"))]
        keyed = np.concatenate((ends[0], rows, ends[1], np.ones((len(some), 1), np.uint8)), 1)
        order = np.argsort(keyed.view(f"S{keyed.shape[1]}")[:, 0], kind="stable")
        rows, some = rows[order], some[order]
        to, ids, a, b = task[some], who[some], start[some], end[some]
        shared = front_coded(rows)
        fresh = shared < width
        first, entry = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        again = ids > ids[first][entry]
        gone = _united(a[again], b[again])
        a, b, entry = a[~again], b[~again], entry[~again]
        begin = _starts(entry)
        begin[1:] |= a[1:] >= b[:-1]
        begin = np.flatnonzero(begin)
        spans = np.stack((a[begin], b[np.append(begin[1:], len(a)) - 1]), 1).astype(np.uint32)
        count = np.bincount(entry[begin]).astype(np.uint32)
        to, shared = to[first], shared[first]
        cuts = np.flatnonzero(_starts(to))
        shared[cuts] = 0  # a run begins
        suffixes = rows[first][np.arange(width) >= shared[:, None]]
        suffix_cuts = np.cumsum(width - shared.astype(np.int64))[cuts[1:] - 1]
        packed = [[x.tobytes() for x in np.split(c, cuts[1:])] for c in (shared, ids[first], count)]
        packed.insert(1, [x.tobytes() for x in np.split(suffixes, suffix_cuts)])
        packed += [[x.tobytes() for x in np.split(spans, np.searchsorted(entry[begin], cuts[1:]))], [gone] + [b""] * (len(cuts) - 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(to[cuts]), pa.array(np.full(len(cuts), block)), *[pa.array(c, pa.binary()) for c in packed]],
            names=["task", "block", "shared", "suffixes", "ids", "counts", "spans", "again"],
        )


def _stretch_runs(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Runs of the stretches whose mark another text has too, dealt by mark.

    A sort key is the mark, the bytes, zeros up to the longest stretch, and the number of windows.
    """
    longest = 2 * length - GRAM
    for block, ids, offsets, data, answers in _opened(batches):
        marks, text, first, n = _spread_stretches(data, offsets, length)
        distinct, several, place = _distinct(marks, text)
        held = np.flatnonzero((several | _held_elsewhere(answers, distinct, bits))[place])
        if not len(held):
            continue
        held = held[np.argsort(marks[held], kind="stable")]  # the strings are then almost sorted
        marks, owner, first, n = marks[held], ids[text[held]], first[held], n[held]
        short = _short(marks, bits).astype(">u4").view(np.uint8).reshape(-1, MARK)
        windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(longest, np.uint8)), longest)

        def strings(some: np.ndarray) -> np.ndarray:
            inside = np.arange(longest) < (n[some] + length - 1)[:, None]
            return np.concatenate((short[some], windows[first[some]] * inside, n[some, None].astype(np.uint8)), 1)

        yield from _sorted_runs(block, (marks >> np.uint64(64 - bits)).astype(np.int64), owner, first, first + n + length - 1, strings)


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_STEP, len(data)))))
    return mixed((total[length:] - total[:-length]) * _powers(_BACK, len(data) - length + 1))


def _open_windows(data: np.ndarray, parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every window in the open spans; equal ones come together, in order of place."""
    at, end = np.frombuffer(b"".join(parts), np.uint32).reshape(-1, 2).T.astype(np.int64)
    n = end - at - length + 1
    places = np.unique(np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum()))
    code = _window_hashes(data, length)[places]
    order = np.argsort(code, kind="stable")
    return code[order], places[order]


def _window_marks(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct hashes of the open windows of every block, packed by their leading bits."""
    for block, _, _, data, parts in _opened(batches):
        code, _ = _open_windows(data, parts, length)
        yield _packed_marks(block, code[_starts(code)], bits)


def _window_runs(batches: Iterator[pa.RecordBatch], length: int, bits: int, tasks: int) -> Iterator[pa.RecordBatch]:
    """Runs of the open windows, dealt by a hash of their own bytes.

    A passage that many texts hold in different surroundings thus spreads over
    all tasks.  Windows that occur only once in all texts are left out.
    """
    for block, ids, offsets, data, parts, answers in _opened(batches):
        code, places = _open_windows(data, parts, length)
        fresh = _starts(code)
        several = np.diff(np.append(np.flatnonzero(fresh), len(code))) > 1
        held = (several | _held_elsewhere(answers, code[fresh], bits))[np.cumsum(fresh) - 1]
        if not held.any():
            continue
        code, places = code[held], places[held]
        task = ((code >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        who = ids[np.searchsorted(offsets, places, side="right") - 1]
        yield from _sorted_runs(block, task, who, places, places + length, lambda some: windows[places[some]])


def _decoded(shared: bytes, suffixes: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with its rank behind the one before; see ``merge_runs``."""
    row, at = b"", 0
    for same in shared:
        end = at + width - same
        row = row[:same] + suffixes[at:end]
        yield (same << 8) + 255 - suffixes[at], row
        at = end


def merge_runs(runs: list[tuple[bytes, bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of all front-coded runs in sorted order: their numbers, and the prefix each shares with the one before.

    The strings of one run must differ.  They are numbered through, run after run.  A loser tree holds the next
    string of each run.  Each has a rank behind the string that beat it: the
    length of the prefix they share and, within one length, its next byte,
    smaller bytes ranking higher.  Of two strings that one string beat, the
    higher rank comes first.  Only on equal ranks are bytes compared, and only
    those after the known prefix.
    """
    equal, leaves = (width << 8) + 255, 1 << max(0, (len(runs) - 1).bit_length())
    streams = [_decoded(*r, width) for r in runs] + [iter(())] * (leaves - len(runs))
    number = np.cumsum([0] + [len(r[0]) for r in runs]).tolist()
    over = -1, b""
    ranks, heads = map(list, zip(*[next(r, over) for r in streams]))

    def second_first(a: int, b: int) -> bool:
        """Compare two heads of equal rank; the larger gets its rank behind the smaller."""
        rank = ranks[a]
        if rank < 0 or rank == equal:
            return False
        same = (rank >> 8) + 1
        x, y = int.from_bytes(heads[a][same:]), int.from_bytes(heads[b][same:])
        if x == y:
            ranks[b] = equal
            return False
        same = width - ((x ^ y).bit_length() + 7) // 8
        larger = a if x > y else b
        ranks[larger] = (same << 8) + 255 - heads[larger][same]
        return x > y

    losers = [0] * leaves
    level = list(range(leaves))
    while len(level) > 1:
        half, won = len(level) // 2, []
        for i in range(half):
            a, b = level[2 * i : 2 * i + 2]
            if ranks[a] < ranks[b] or ranks[a] == ranks[b] and second_first(a, b):
                a, b = b, a
            won.append(a)
            losers[half + i] = b
        level = won
    top = level[0]
    rank = ranks[top]
    order, found = array("q"), array("q")
    while rank >= 0:
        order.append(number[top])
        found.append(rank)
        number[top] += 1
        rank, heads[top] = next(streams[top], over)
        ranks[top] = rank
        node = (top + leaves) >> 1
        while node:
            other = losers[node]
            behind = ranks[other]
            if rank < behind or rank == behind and second_first(top, other):
                losers[node] = top
                top, rank = other, behind
            node >>= 1
    return np.frombuffer(order, np.int64), np.frombuffer(found, np.int64) >> 8


def _merged(table: pa.Table, width: int, head: int, length: int) -> pa.Table:
    """Per run, the spans whose string a smaller id has too, and the open ones.

    Open are the other spans whose first ``head`` bytes of the key also begin another string.
    """
    ids, _ = _column(table, "ids", np.int64)
    count, bounds = _column(table, "counts", np.uint32)
    order, shared = merge_runs(list(zip(table["shared"].to_pylist(), table["suffixes"].to_pylist())), width)
    fresh = shared < width
    least = np.minimum.reduceat(ids[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    group = np.cumsum(shared < head)
    verdict = np.empty(len(ids), np.uint8)
    verdict[order] = np.where(ids[order] > least, 1, np.where(np.bincount(group[fresh])[group] > 1, 2, 0))
    covers, left, windows = [], [], []
    again, spans = table["again"].to_pylist(), table["spans"].to_pylist()
    for decided, n, span, more in zip(np.split(verdict, bounds), np.split(count, bounds), spans, again, strict=True):
        decided, span = np.repeat(decided, n), np.frombuffer(span, np.uint32).reshape(-1, 2)
        covers.append(_united(*span[decided == 1].T) + more)
        left.append(span[decided == 2].tobytes())
        windows.append(int((np.diff(span[decided == 2].astype(np.int64)) - length + 1).sum()))
    columns = [pa.array(covers, pa.binary()), pa.array(left, pa.binary()), pa.array(windows, pa.int64())]
    return pa.table([table["block"], *columns], names=["block", "covers", "open", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remaining bytes and removed spans of every text that loses some."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for _, ids, offsets, data, covers in _opened(batches):
        start, end = np.frombuffer(b"".join(covers), np.uint32).reshape(-1, 2).T
        change = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        lost = np.flatnonzero(np.add.reduceat(gone, offsets[:-1], dtype=np.int64))
        kept, spans = [], []
        for a, b in zip(offsets[lost], offsets[lost + 1]):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False])).astype(np.int8)))
            kept.append(data[a:b][~gone[a:b]].tobytes())
            spans.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[lost]), pa.array(kept, pa.binary()), pa.array(spans, span)], names=["id", "kept", "removed"]
        )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """(key, kept, removed) for the documents that lose bytes.

    A byte goes if a ``length``-byte string that covers it also starts in a
    document with a smaller key.  Strings are those of the input, taken from
    the UTF-8 bytes, and never cross documents.  ``kept`` are the other bytes
    in order, and ``removed`` the maximal spans that went.  ``key`` must be a
    whole number from 0 on.  Rows with the same key lose nothing to each other.
    Null texts count as empty.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(6, (size // COMPARED).bit_length())
    blocks = rows.mapInArrow(_blocks, "block long, ids binary, offsets binary, data binary")
    blocks, buckets = stored_buckets(blocks, "text-blocks", "block", size // BUCKET + 1)

    def beside_texts(packed: DataFrame) -> DataFrame:
        """Packed arrays dealt like the blocks, so that the join moves them and not the texts."""
        return packed.repartition(buckets, "block")

    def answered(asked: DataFrame, function) -> DataFrame:
        answers = asked.groupBy("part").applyInArrow(function, "part long, block long, answer binary")
        return beside_texts(answers).groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias("answers")).hint("shuffle_hash")

    def merged(runs: DataFrame, width: int, head: int) -> DataFrame:
        return runs.groupBy("task").applyInArrow(
            lambda t: _merged(t, width, head, length), "block long, covers binary, open binary, windows long"
        )

    marks = blocks.mapInArrow(lambda b: _marks(b, length, bits), "part long, block long, marks binary")
    runs = blocks.join(answered(marks, _shared), "block").mapInArrow(lambda b: _stretch_runs(b, length, bits), RUN)
    settled = stored(merged(runs, MARK + 2 * length - GRAM + 1, MARK), "settled-stretches")
    tasks = (settled.agg(F.sum("windows")).first()[0] or 0) // MERGED + 1
    asked = beside_texts(settled.where("windows > 0").select("block", "open"))
    asked = asked.groupBy("block").agg(F.collect_list("open").alias("open")).hint("shuffle_hash")
    marks = blocks.join(asked, "block").mapInArrow(lambda b: _window_marks(b, length, bits), "part long, block long, marks binary")
    runs = blocks.join(asked, "block").join(answered(marks, _shared), "block").mapInArrow(
        lambda b: _window_runs(b, length, bits, tasks), RUN
    )
    covers = settled.unionByName(merged(runs, length, length)).select("block", "covers").where(F.octet_length("covers") > 0)
    covers = beside_texts(covers).groupBy("block").agg(F.collect_list("covers").alias("covers")).hint("shuffle_hash")
    cut = blocks.join(covers, "block").mapInArrow(_cut, "id long, kept binary, removed array<struct<start:long,end:long>>")
    return cut.withColumnRenamed("id", key)
