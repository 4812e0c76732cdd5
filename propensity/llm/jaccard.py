"""Near-duplicate groups by the Jaccard similarity of word shingles.

Texts with equal shingle sets are joined first.  Signatures of parts of each
set then bring similar texts into common families, and inside a family a sparse
product of the text-by-shingle matrix, a block of texts at a time, counts the
shingles that each pair shares.  Pairs whose sizes alone rule out the wanted
similarity are discarded.  In large families every text first meets its
leader and a block of others; texts that are joined that way need not be
compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.components import connected_components
from propensity.llm.shingles import chunks, mixed, shingle_sets
from propensity.llm.tables import sent_if_small, stored

BANDS, SLOTS = 40, 4
BLOCK = 1024
#: Sets up to this size are brought together by so many of their smallest shingles.
SMALL, TOGETHER = 40, 3


def size_bounds(similarity: int) -> list[int]:
    """Upper ends of size classes: similar sets lie in the same class or in neighbouring ones."""
    ends = [1]
    while ends[-1] < 2**40:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // similarity))
    return ends


@cache
def _choices(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)), np.int64)


def _smallest_together(values: np.ndarray, least: int, similarity: int) -> np.ndarray:
    """Hashes of every few of the smallest shingles; sets from ``least`` shingles on that are similar share one.

    Of the shingles that two similar sets share, the smallest few come after at
    most as many others as the sets may differ in.
    """
    together = min(TOGETHER, -(-least * similarity // 100))
    others = len(values) - -(-len(values) * similarity // 100)
    out = np.uint64(0)
    for column in _choices(others + together, together).T:
        out = mixed(out * np.uint64(3) + values[column])
    return out


def signatures(values: np.ndarray, ends: list[int], similarity: int) -> list[int]:
    """Hashes of parts of one sorted set; similar sets have one in common.

    Small sets have it for certain.  Larger sets of a size class differ in at
    most d shingles, so of more than d parts some are equal.  From about a
    hundred shingles on, that would take too many parts; bands of four minima
    are used instead.  Either misses a pair at the threshold with a chance below
    one in ten million, as equal parts can all be empty.
    """
    out: list[np.ndarray] = []
    own = int(np.searchsorted(ends, len(values)))
    high = values >> np.uint64(32)
    for c in (own, own + 1):
        if ends[c] <= SMALL:
            found = _smallest_together(values, ends[c - 2] + 1 if c > 1 else 1, similarity)
            out.append(mixed(found + np.uint64(c * 64 + 7)))
            continue
        differ = (100 - similarity) * 2 * ends[c] // (100 + similarity)
        parts = 1 if differ == 0 else differ + 6
        if parts > BANDS:
            slot = (high * np.uint64(BANDS * SLOTS) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(slot, prepend=-1))
            least = np.zeros(BANDS * SLOTS, np.uint64)
            least[slot[first]] = values[first]
            bands = np.zeros(BANDS, np.uint64)
            for column in least.reshape(BANDS, SLOTS).T:
                bands = mixed(bands * np.uint64(3) + column)
            used = least.reshape(BANDS, SLOTS).any(1)
            out.append(mixed(bands + np.arange(BANDS, dtype=np.uint64))[used])
            break  # bands don't depend on the size class
        part = (high * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        sums = np.add.reduceat(mixed(values), first)
        out.append(mixed(sums + np.uint64(c * 64 + 7) * mixed(part[first].astype(np.uint64) + np.uint64(1))))
    return np.concatenate(out).view(np.int64).tolist()


def _described(batches: Iterator[pa.RecordBatch], words: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """Key, set size, two hashes of the whole set, and signatures."""
    ends = size_bounds(similarity)
    for whole in batches:
        for batch in chunks(whole, 1):
            values, offsets = shingle_sets(batch.column(1), words)
            a = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(11)))))
            b = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(23)))))
            pairs = list(zip(offsets[:-1], offsets[1:], strict=True))
            marks = [signatures(values[i:j], ends, similarity) if j > i else [] for i, j in pairs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(offsets)),
                    pa.array((a[offsets[1:]] - a[offsets[:-1]]).view(np.int64)),
                    pa.array((b[offsets[1:]] - b[offsets[:-1]]).view(np.int64)),
                    pa.array(marks, pa.list_(pa.int64())),
                ],
                names=["id", "size", "set_a", "set_b", "marks"],
            )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Key and shingle set of every text."""
    for whole in batches:
        for batch in chunks(whole, 1):
            values, offsets = shingle_sets(batch.column(1), words)
            sets = [values[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def linked_pairs(sets: list[np.ndarray], similarity: int, columns: int = 4096) -> np.ndarray:
    """Texts by texts: whether 100 * shared >= similarity * united, from a product of sparse blocks."""
    sizes = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets)), sizes)
    shingle, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = count[column] > 1  # a shingle of one text adds to no pair
    _, column = np.unique(column[held], return_inverse=True)
    row = row[held]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, columns):
        a, b = np.searchsorted(column, [start, start + columns])
        rows, local = np.unique(row[a:b], return_inverse=True)
        block = np.zeros((len(rows), min(columns, width - start)), np.float32)
        block[local, column[a:b] - start] = 1
        shared[np.ix_(rows, rows)] += block @ block.T
    low, high = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    close = 100 * low >= similarity * high
    both = shared.astype(np.int64)
    return close & (100 * both >= similarity * (sizes[:, None] + sizes[None] - both))


def forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (id, smallest id of its component) that join what the matrix joins."""
    label = np.arange(len(ids))
    np.fill_diagonal(linked, True)
    while True:
        new = np.where(linked, label[None], len(ids)).min(1)
        new = new[new]
        if (new == label).all():
            return [(int(ids[i]), int(ids[r])) for i, r in enumerate(label) if i != r]
        label = new


def _links(frame: pd.DataFrame, similarity: int) -> pd.DataFrame:
    found: list[tuple[int, int]] = []
    for _, unit in frame.groupby("unit", sort=False):
        unit = unit.sort_values("id")
        sets = [np.frombuffer(s, np.uint64) for s in unit["shingles"]]
        found += forest(unit["id"].to_numpy(), linked_pairs(sets, similarity))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _leader_units(large: DataFrame) -> DataFrame:
    """(id, unit): every text of a large family in a unit with its leader; a leader's texts are cut into blocks."""
    parts = F.ceil(F.col("texts") / BLOCK)
    cut = large.withColumn("unit", F.xxhash64("leader", F.pmod(F.xxhash64("id"), parts)))
    return cut.select("id", "unit").unionByName(cut.select(F.col("leader").alias("id"), "unit")).distinct()


def _units(sized: DataFrame, joined: DataFrame, similarity: int) -> DataFrame:
    """(id, unit): texts that must be compared share a unit of at most about two blocks.

    ``sized`` holds (id, leader, texts, size), the last two being the texts
    of the family and the shingles of the text, and ``joined`` (id, component)
    for texts that are known to be linked.  A family larger than a block is cut
    by size class, by large groups of linked texts and by hash.  Every block
    then meets the blocks of its own size class and of the next one, but for
    those of its own linked group.
    """
    small_units = sized.where(F.col("texts") <= BLOCK).select("id", F.xxhash64("leader").alias("unit"))
    groups = joined.select("id", F.col("component").alias("linked"))
    sizes = groups.groupBy("linked").count().where(F.col("count") > BLOCK // 4).select("linked")
    groups = groups.join(sizes, "linked")
    ends = size_bounds(similarity)
    band = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e < F.col("size")))
    large = sized.where(F.col("texts") > BLOCK).join(groups, "id", "left").withColumn("band", band)
    large = stored(large.select("id", "leader", "band", "linked"), "large-families")
    counts = large.groupBy("leader", "band", "linked").count()
    counts = counts.withColumn("parts", F.ceil(F.col("count") / BLOCK)).drop("count")
    near = counts.select("leader", F.col("band").alias("other"), F.col("linked").alias("other_linked"), F.col("parts").alias("other_parts"))
    apart = F.coalesce(F.col("linked") != F.col("other_linked"), F.lit(True))  # texts without a large group meet each other
    meets = counts.join(near, "leader").where((F.abs(F.col("band") - F.col("other")) <= 1) & apart)
    same_cell = [F.col(f"l.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("leader", "band", "linked")]
    meets = large.alias("l").join(meets.alias("m"), same_cell).select("l.*", "m.parts", "m.other", "m.other_linked", "m.other_parts")
    meets = meets.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    meets = meets.withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)))
    none = F.lit(-1).cast("long")
    here = F.struct("band", F.coalesce("linked", none).alias("linked"), "part")
    there = F.struct(F.col("other").alias("band"), F.coalesce("other_linked", none).alias("linked"), F.col("other_part").alias("part"))
    pair = F.xxhash64("leader", F.least(here, there), F.greatest(here, there))
    return small_units.unionByName(meets.select("id", pair.alias("unit")).distinct())


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest key that its links reach.

    Words are lower-cased (A-Z) and split at white space.  Two texts link when
    100 * shared >= similarity * united shingles.  Texts that are null or have no
    word have no shingle and no link.  ``key`` must be a unique whole number.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(
        rows.mapInArrow(
            lambda b: _described(b, words, similarity), "id long, size long, set_a long, set_b long, marks array<long>"
        ),
        "shingle-signatures",
    )
    equal = described.where("size > 0").groupBy("set_a", "set_b", "size").agg(F.min("id").alias("first"))
    same = described.select("id", "size", "set_a", "set_b").join(equal, ["set_a", "set_b", "size"])
    copies = stored(same.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")), "equal-sets")
    marks = described.join(sent_if_small(copies.select(F.col("a").alias("id"))), "id", "left_anti")
    marks = marks.select("id", "size", F.explode("marks").alias("mark"))
    leaders = marks.groupBy("mark").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    joined = marks.join(leaders.drop("n"), "mark").where("id != leader")
    # a family is a leader with all that share a signature of which it is the first text, so similar texts have one in common
    joined = joined.select("id", "leader").unionByName(joined.select(F.col("leader").alias("id"), "leader")).distinct()
    joined = stored(joined, "shared-signatures")
    counts = joined.groupBy("leader").agg(F.count("*").alias("texts"))
    families = stored(joined.join(counts, "leader").join(described.select("id", "size"), "id"), "families")
    texts = rows.join(sent_if_small(stored(families.select("id").distinct(), "compared-texts")), "id")
    sets = stored(texts.mapInArrow(lambda b: _sets(b, words), "id long, shingles binary"), "shingle-sets")

    def compared(units: DataFrame) -> DataFrame:
        units = stored(units, "comparison-units")
        tasks = max(1, units.count() // BLOCK)
        work = sets.join(sent_if_small(units), "id").withColumn("task", F.pmod(F.xxhash64("unit"), F.lit(tasks)))
        return stored(work.groupBy("task").applyInPandas(lambda f: _links(f, similarity), "a long, b long"), "linked-texts")

    led = compared(_leader_units(families.where(F.col("texts") > BLOCK)))
    links = compared(_units(families, connected_components(led), similarity)).unionByName(led)
    # copies hang on their first text, which keeps its links
    groups = connected_components(links.unionByName(copies))
    out = described.select("id", "size").join(groups, "id", "left")
    return out.select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
