"""Exact top-k search by inner product, with pruning a block at a time.

Vectors lie in blocks of neighbouring ids.  Each block keeps the largest and
smallest value of every dimension, which bound the score of any of its vectors
for a query.  A query first scores the blocks with the highest bounds; the kth
score found there rules out every block whose bound is lower, and only the
others are scored as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensity.llm.tables import stored

BLOCK = "block long, ids binary, matrix binary, width int, most binary, least binary"
HITS = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) per component; null for vectors that are null or hold null, NaN or infinite values."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(wide, lambda x: F.floor(x * scale)))


def _blocks(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), rows):
            part = frame.iloc[i : i + rows]
            width = max(map(len, part["vector"]))
            matrix = np.zeros((len(part), width), np.int64)  # shorter vectors count as padded with zeros
            for line, v in zip(matrix, part["vector"], strict=True):
                line[: len(v)] = v
            ids = part["id"].to_numpy(np.int64)
            yield pd.DataFrame(
                {
                    "block": [ids[0]],
                    "ids": [ids.tobytes()],
                    "matrix": [matrix.tobytes()],
                    "width": [width],
                    "most": [matrix.max(axis=0).tobytes()],
                    "least": [matrix.min(axis=0).tobytes()],
                }
            )


def blocked(vectors: DataFrame, rows: int) -> DataFrame:
    """(id, vector) in blocks of at most ``rows`` neighbouring ids."""
    sorted_rows = vectors.repartitionByRange("id").sortWithinPartitions("id")
    return sorted_rows.mapInPandas(lambda frames: _blocks(frames, rows), BLOCK)


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, width) if width else np.zeros((0, 0), np.int64)


def _bounds(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Highest possible score per query: each component meets the better end of the block's range."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return _product(up, most[None])[:, 0] + _product(down, least[None])[:, 0]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T in whole numbers: in floating point while that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


def _bound_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(query, query block, block, bound) of all queries that may find a vector in the block.

    ``floors`` holds (query, kth score) pairs; a query without one is always kept.
    """
    for frame in frames:
        for r in frame.itertuples():
            ids, queries = np.frombuffer(r.q_ids, np.int64), _matrix(r.q_matrix, r.q_width)
            width = max(r.q_width, r.width)
            most, least = (np.pad(np.frombuffer(a, np.int64), (0, width - r.width)) for a in (r.most, r.least))
            bounds = _bounds(np.pad(queries, ((0, 0), (0, width - r.q_width))), most, least)
            floors = {f["query_id"]: f["kth"] for f in r.floors} if r.floors is not None else {}
            held = np.array([i not in floors or b >= floors[i] for i, b in zip(ids.tolist(), bounds.tolist())], bool)
            yield pd.DataFrame({"query_id": ids[held], "q_block": r.q_block, "block": r.block, "bound": bounds[held]})


def _hit_rows(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best candidates of one block for each of its chosen queries."""
    for frame in frames:
        for r in frame.itertuples():
            ids, own = np.frombuffer(r.ids, np.int64), np.frombuffer(r.q_ids, np.int64)
            picked = np.isin(own, np.asarray(r.queries, np.int64))
            scores = _product(_matrix(r.q_matrix, r.q_width)[picked], _matrix(r.matrix, r.width))
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for query, line in zip(own[picked], scores, strict=True):
                others = np.flatnonzero(ids != query)
                if len(others) > k:  # keep every tie with the kth score, then cut by id
                    kth = np.partition(line[others], len(others) - k)[len(others) - k]
                    others = others[line[others] >= kth]
                best = others[np.lexsort((ids[others], -line[others]))][:k]
                found.append((np.full(len(best), query), ids[best], line[best]))
            if found:
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    scale: int = 256,
    block_rows: int = 2048,
    query_rows: int = 512,
    first_blocks: int = 2,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for every row where ``is_query`` holds.

    Ties go to the smaller id.  Vectors that can't be quantised take no part;
    shorter vectors count as padded with zeros.  ``key`` must be unique.
    """
    whole = vectors.select(F.col(key).alias("id"), quantised(F.col(vector), scale).alias("vector"), is_query.alias("q"))
    whole = whole.where("vector is not null")
    blocks = stored(blocked(whole.select("id", "vector"), block_rows), "vector-blocks")
    asked = stored(blocked(whole.where("q").select("id", "vector"), query_rows), "query-blocks")
    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in ("block", "ids", "matrix", "width")])
    summaries = blocks.select("block", "width", "most", "least")

    def bounds(queries: DataFrame) -> DataFrame:
        # the stated query set meets all rows, but as one row per pair of blocks
        pairs = summaries.join(queries, F.lit(True))
        return pairs.mapInPandas(_bound_rows, "query_id long, q_block long, block long, bound long")

    def scored(chosen: DataFrame) -> DataFrame:
        work = chosen.groupBy("q_block", "block").agg(F.collect_list("query_id").alias("queries"))
        rows = work.join(asked, "q_block").join(blocks.select("block", "ids", "matrix", "width"), "block")
        hits = rows.mapInPandas(lambda frames: _hit_rows(frames, k), HITS)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    no_floors = F.lit(None).cast("array<struct<query_id:long,kth:long>>").alias("floors")
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("bound"), "block")
    likely = bounds(asked.select("*", no_floors)).withColumn("place", F.row_number().over(by_bound))
    likely = likely.where(F.col("place") <= first_blocks)
    first = scored(likely).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    in_block = likely.where("place = 1").select("query_id", "q_block").join(first, "query_id")
    floors = stored(
        in_block.groupBy("q_block").agg(F.collect_list(F.struct("query_id", "kth")).alias("floors")), "kth-scores"
    )
    return scored(bounds(asked.join(floors, "q_block", "left"))).select("query_id", "rank", "vec_id", "score")
