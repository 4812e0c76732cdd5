"""Balanced shards on a consistent-hash ring with virtual nodes and bounded loads.

A row's key gives its point on the ring, and the row goes to the next virtual
node clockwise.  A shard takes only its share of rows; rows that overflow it
continue clockwise to the next shard with room.  Shard sizes therefore differ
by one row at most, while most rows keep the shard that the ring alone gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensity.llm.tables import stored

#: The ring has 2**16 arcs.  Row counts per arc are all that the driver sees.
ARC_BITS = 16


def virtual_nodes(shards: int, copies: int) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, clockwise."""
    at = lambda name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=2).digest(), "big")
    return sorted((at(f"{s}/{v}"), s) for s in range(shards) for v in range(copies))


def preferences(arcs: Iterable[int], nodes: list[tuple[int, int]], shards: int) -> dict[int, list[int]]:
    """Per arc, all shards in the order in which a walk clockwise meets them."""
    orders = []
    for i in range(len(nodes)):
        walk = dict.fromkeys(s for _, s in nodes[i:] + nodes[:i])
        orders.append(list(walk))
    out, i = {}, 0
    for arc in sorted(arcs):
        while i < len(nodes) and nodes[i][0] < arc:
            i += 1
        out[arc] = orders[i % len(nodes)]
    return out


def fill_shards(counts: dict[int, int], shards: int, copies: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (arc, first rank, last rank, shard, first slot) that place every row of every arc."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    full, used = room.copy(), dict.fromkeys(counts, 0)
    order = preferences(counts, virtual_nodes(shards, copies), shards)
    runs = []
    for choice in range(shards):
        for arc in sorted(counts):
            shard = order[arc][choice]
            take = min(counts[arc] - used[arc], room[shard])
            if take:
                runs.append((arc, used[arc], used[arc] + take - 1, shard, full[shard] - room[shard]))
                used[arc] += take
                room[shard] -= take
    return runs


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 8, copies: int = 128) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Keys should be unique and not null; rows with equal keys are placed side by
    side.  Existing columns named shard or slot are replaced.  Pass only the
    columns needed: the rows are shuffled once.
    """
    spark = rows.sparkSession
    point = F.xxhash64(F.lit("ring"), key)
    plain = rows.drop("shard", "slot").withColumn("_point", point)
    plain = stored(plain.withColumn("_arc", F.shiftrightunsigned("_point", 64 - ARC_BITS)), "ring-points")
    counts = {r["_arc"]: r["count"] for r in plain.groupBy("_arc").count().collect()}  # at most 65,536 rows
    runs = spark.createDataFrame(
        fill_shards(counts, shards, copies), "_arc long, _first long, _last long, shard int, _slot long"
    )
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_point", key)) - 1
    ranked = plain.withColumn("_rank", rank)
    # the runs are bounded by the arcs: one each, and one more per full shard
    placed = ranked.join(
        F.broadcast(runs), (ranked["_arc"] == runs["_arc"]) & ranked["_rank"].between(runs["_first"], runs["_last"])
    )
    slot = (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")
    return placed.select(*[plain[c] for c in plain.columns if c not in ("_point", "_arc")], "shard", slot)


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard, rows in slot order, in files of at most ``rows_per_file`` rows."""
    part = F.floor(F.col("slot") / rows_per_file)
    spread = placed.repartition("shard", part).sortWithinPartitions("shard", "slot")
    spread.write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
