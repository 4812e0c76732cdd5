"""Hard negatives by a vertical scan of vectors, one dimension after the other.

Vectors lie in blocks of columns, one column per dimension.  An anchor reads a
block's columns in descending order of its own components, so the first few
settle most of a score.  What the columns not read yet can add at least and at
most bounds every score from both sides, and candidates whose bounds reach no
score range that is still wanted are dropped before the next columns are read.

The scan runs twice: first for each anchor's positives, the best rows of its
own label, then for its negatives, the best rows of other labels in the score
range that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.tables import stored
from propensity.llm.topk import quantised

#: Columns read between two rounds of dropping candidates.
STEP = 8
#: A block holds at most so many bytes of components.
BLOCK_BYTES = 8_000_000
BLOCK = "ids binary, labels binary, columns binary, width int"
#: Score ranges without an end; scores must lie between them.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def _blocks(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        width = max(map(len, frame["vector"]), default=0)
        size = max(1, min(rows, BLOCK_BYTES // (8 * max(1, width))))
        for i in range(0, len(frame), size):
            yield _block(frame.iloc[i : i + size], width)


def _block(part: pd.DataFrame, width: int) -> pd.DataFrame:
    columns = np.zeros((width, len(part)), np.int64)  # shorter vectors count as padded with zeros
    for i, v in enumerate(part["vector"]):
        columns[: len(v), i] = v
    ids, labels = part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64)
    data = {"ids": [ids.tobytes()], "labels": [labels.tobytes()], "columns": [columns.tobytes()]}
    return pd.DataFrame(data | {"width": [width]})


def vertical_scan(
    columns: np.ndarray, candidates: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Candidates with their exact scores that may be among the ``k`` best of a score range [low, high].

    Ties with the kth score stay.  Also returns how many components were read.
    """
    least, most = columns.min(1), columns.max(1)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack((anchor * least, anchor * most))[:, order]
    ends.sort(axis=0)
    rest = np.concatenate((ends[:, ::-1].cumsum(1)[:, ::-1], np.zeros((2, 1), np.int64)), axis=1)
    scores, read, floor = np.zeros(len(candidates), np.int64), 0, low.copy()
    for at in range(0, len(order), STEP):
        if not len(candidates):
            break
        dims = order[at : at + STEP]
        scores = scores + anchor[dims] @ columns[np.ix_(dims, candidates)]
        read += len(dims) * len(candidates)
        down, up = scores + rest[0, at + len(dims)], scores + rest[1, at + len(dims)]
        wanted = np.zeros(len(candidates), bool)
        for i in range(len(floor)):
            inside = down[(down >= floor[i]) & (up <= high[i])]  # these surely lie in the range
            if len(inside) >= k:
                floor[i] = max(floor[i], np.partition(inside, len(inside) - k)[len(inside) - k])
            wanted |= (up >= floor[i]) & (down <= high[i])
        candidates, scores = candidates[wanted], scores[wanted]
    return candidates, scores, read


class _Best:
    """The k best rows so far for every anchor of a batch and each of its score ranges."""

    def __init__(self, row, k: int):
        self.k, self.batch = k, row.batch
        self.ids, self.labels = np.frombuffer(row.a_ids, np.int64), np.frombuffer(row.a_labels, np.int64)
        self.vectors = np.frombuffer(row.a_columns, np.int64).reshape(row.a_width, len(self.ids)).T
        ranges = {i: [(LOWEST, HIGHEST)] for i in self.ids.tolist()}
        if row.ranges is not None:
            ranges = {r["anchor_id"]: [(x["low"], x["high"]) for x in r["ranges"]] for r in row.ranges}
        self.ranges = [np.array(ranges.get(i, []), np.int64).reshape(-1, 2) for i in self.ids.tolist()]
        self.floors = [r[:, 0].copy() for r in self.ranges]
        self.found = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(r) for r in self.ranges]

    def meet(self, row, same_label: bool) -> None:
        ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        columns = np.frombuffer(row.columns, np.int64).reshape(row.width, len(ids))
        width = min(row.width, self.vectors.shape[1])
        columns, vectors = columns[:width], self.vectors[:, :width]
        of_label = {label: np.flatnonzero((labels == label) == same_label) for label in np.unique(self.labels).tolist()}
        for a, anchor in enumerate(self.ids.tolist()):
            if not len(self.ranges[a]):
                continue
            candidates = of_label[int(self.labels[a])]
            candidates = candidates[ids[candidates] != anchor]
            held, scores, _ = vertical_scan(columns, candidates, vectors[a], self.floors[a], self.ranges[a][:, 1], self.k)
            for i, high in enumerate(self.ranges[a][:, 1].tolist()):
                inside = (scores >= self.floors[a][i]) & (scores <= high)
                if inside.any():
                    self._keep(a, i, ids[held[inside]], scores[inside])

    def _keep(self, a: int, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.found[a][i][0], ids), np.append(self.found[a][i][1], scores)
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[a][i] = ids[best], scores[best]
        if len(best) == self.k:
            self.floors[a][i] = scores[best[-1]]  # a later row must reach it; ties are settled by id

    def rows(self) -> pd.DataFrame:
        parts = [
            (np.full(len(ids), anchor), np.full(len(ids), high), ids, scores)
            for anchor, ranges, found in zip(self.ids.tolist(), self.ranges, self.found, strict=True)
            for high, (ids, scores) in zip(ranges[:, 1].tolist(), found, strict=True)
        ]
        names = ("anchor_id", "high", "id", "score")
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))) if parts else {n: [] for n in names}, dtype="int64")


def _scanned(frames: Iterator[pd.DataFrame], k: int, same_label: bool) -> Iterator[pd.DataFrame]:
    """Best rows per anchor and range; consecutive rows of one batch of anchors share what they have found."""
    best = None
    for frame in frames:
        for row in frame.itertuples():
            if best is None or best.batch != row.batch:
                if best is not None:
                    yield best.rows()
                best = _Best(row, k)
            best.meet(row, same_label)
    if best is not None:
        yield best.rows()


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    block_rows: int = 4096,
    anchor_rows: int = 256,
    slice_blocks: int = 16,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors.

    Components count as floor(scale * x) and scores are inner products.  An
    anchor's positives are the best other rows of its label.  The negatives of
    a positive are the best rows of other labels that score at most as high as
    it and at least ``least_percent`` per cent of it; a positive with a negative
    score has none.  Ties go to the smaller key.  Rows with a null key or label,
    or a vector that is null or holds null, NaN or infinite values, take no
    part.  Of rows that share a key, the first by label and vector counts.
    Shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.struct(
            F.col(label).cast("long").alias("label"), quantised(F.col(vector), scale).alias("vector"), is_anchor.alias("anchor")
        ).alias("row"),
    )
    rows = rows.where("id is not null and row.label is not null and row.vector is not null")
    whole = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    counts = whole.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()

    blocks = whole.select("id", "label", "vector").mapInPandas(lambda frames: _blocks(frames, block_rows), BLOCK)
    parts = -(-counts["rows"] // block_rows)
    slices = max(1, parts // slice_blocks, min(parts, spark.sparkContext.defaultParallelism))
    blocks = stored(blocks.withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices))), "vector-columns")

    batch = F.pmod(F.xxhash64(F.lit("batch"), "id"), F.lit(counts["anchors"] // anchor_rows + 1)).alias("batch")
    anchors = whole.where("anchor").select(batch, "id", "label", "vector")

    def gathered(frame: pd.DataFrame) -> pd.DataFrame:
        block = _block(frame, max(map(len, frame["vector"]))).add_prefix("a_")
        return block.assign(batch=frame["batch"].iloc[0])

    kinds = ", ".join(f"a_{field}" for field in BLOCK.split(", "))
    batches = stored(anchors.groupBy("batch").applyInPandas(gathered, f"batch long, {kinds}"), "anchor-columns")

    def best(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        # a batch of anchors visits every slice; a merge join hands it all blocks of a slice in turn
        every_slice = F.explode(F.sequence(*[F.lit(x).cast("long") for x in (0, slices - 1)])).alias("slice")
        met = asked.select("*", every_slice).hint("merge").join(blocks, "slice")
        found = met.mapInPandas(lambda frames: _scanned(frames, k, same_label), "anchor_id long, high long, id long, score long")
        order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    no_ranges = F.lit(None).cast("array<struct<anchor_id:long,ranges:array<struct<low:long,high:long>>>>")
    near = stored(best(batches.withColumn("ranges", no_ranges), positives, True), "positives")
    low = F.ceil(F.col("score") * least_percent / 100)
    ranges = near.where("score >= 0").groupBy("anchor_id").agg(
        F.collect_set(F.struct(low.alias("low"), F.col("score").alias("high"))).alias("ranges")
    )
    per_batch = ranges.join(anchors.select("batch", F.col("id").alias("anchor_id")), "anchor_id")
    per_batch = per_batch.groupBy("batch").agg(F.collect_list(F.struct("anchor_id", "ranges")).alias("ranges"))
    far = best(batches.join(per_batch, "batch"), negatives, False).select(
        "anchor_id", F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return pairs.join(far, ["anchor_id", "positive_score"]).select(names)
