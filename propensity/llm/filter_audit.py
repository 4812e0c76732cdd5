"""How quality filters interact: what each one removes in every order of all of them.

A document's mask says which filters it fails.  In a given order the filter
that removes it is the failed one that stands first: the minimum, over its
failed filters, of their positions in that order.  For all masks and all orders
this is one min-plus product of the mask matrix with the matrix of positions.
Documents are counted per part and mask first, so the product works on a few
numbers per part, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.tables import stored

BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters that look at it alone, by the filters' names.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more
    than 3 % capital letters A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Masks by orders: the position of the first failed filter, or the number of filters if none fails.

    ``masks`` (masks x filters) holds whether a filter is failed, ``positions``
    (orders x filters) where each filter stands: the inverse of each order.
    """
    cost = np.where(masks, 0, positions.shape[1])
    return np.minimum((cost[:, None] + positions[None]).min(2), positions.shape[1])


def audited(counts: pd.DataFrame, names: Sequence[str]) -> pd.DataFrame:
    """The report of one part from its rows (mask, documents, good, toxic)."""
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1)
    masks = (counts["mask"].to_numpy()[:, None] >> np.arange(n)) & 1 == 1
    steps = removal_steps(masks, positions)
    cell = np.arange(len(orders)) * (n + 1) + steps  # one column per order and step, the last for what is kept

    def scattered(weight: str) -> np.ndarray:
        out = np.zeros(len(orders) * (n + 1), np.int64)
        np.add.at(out, cell, counts[weight].to_numpy(np.int64)[:, None])
        return out.reshape(len(orders), n + 1)

    removed, documents = scattered("documents"), counts["documents"].to_numpy(np.int64)
    fails = documents @ masks
    alone = documents @ (masks & (masks.sum(1) == 1)[:, None])
    by_filter = np.take_along_axis(removed, positions, 1).sum(0)
    shown = np.array(["".join(names[i] for i in order) for order in orders], object)
    columns = {
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(shown, n),
        "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": (documents.sum() - removed[:, :n].cumsum(1)).ravel(),
        "removed": removed[:, :n].ravel(),
        "redundant": (fails[orders] - removed[:, :n]).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": scattered("good")[:, :n].ravel(),
        "toxic_lost": scattered("toxic")[:, :n].ravel(),
        "shapley": by_filter[orders].ravel(),
    }
    return pd.DataFrame(columns)


def repeated_texts(rows: DataFrame) -> DataFrame:
    """Counts of rows (key, text_hash, part, mask, good, toxic) with ``repeats``: whether a smaller key has the same text.

    Rows of one text are combined before they meet, so a text that fills a
    third of the table is no hot key.  A null key has no smaller one and is none.
    """
    same = ["part", "mask", "good", "toxic"]
    per_key = rows.groupBy("key", "text_hash", *same).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("first")
    nameless = F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    per_text = per_key.groupBy("text_hash", *same).agg(F.sum("n").alias("n"), first, nameless)
    least = F.min("first.key").over(Window.partitionBy("text_hash"))
    leading = F.when(F.col("first.key") == least, F.col("first.n")).otherwise(0) + F.col("nameless")
    split = per_text.withColumn("leading", leading)
    counts = F.array(
        F.struct(F.lit(False).alias("repeats"), F.col("leading").alias("documents")),
        F.struct(F.lit(True).alias("repeats"), (F.col("n") - F.col("leading")).alias("documents")),
    )
    return split.select(*same, F.inline(counts)).where("documents > 0")


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """One row per part, order of the filters A to E and step of that order.

    E fails a document whose whole text a smaller key has too, removed or not.
    ``labels`` holds (key, quality, toxic); a document without a label is
    neither good nor toxic, and of repeated labels the largest count.  Null
    texts count as empty and null parts as the empty string.  Columns: kept
    after the step, removed by it, redundant (fails its filter but was removed
    earlier), unique_fails (fails its filter only), good_lost and toxic_lost
    (removed by the step) and shapley (removed by its filter in all orders together).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    failures = text_failures(body)
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
        F.unhex(F.sha2(body, 256)).alias("text_hash"),
    )
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    known = stored(rows, "filter-masks").join(marks, "key", "left").na.fill(False, ["good", "toxic"])
    full = F.col("mask") + F.when(F.col("repeats"), 1 << len(failures)).otherwise(0)
    counts = repeated_texts(known).groupBy("part", full.alias("mask")).agg(
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
    )
    names = [*failures, "E"]
    return counts.groupBy("part").applyInPandas(lambda rows: audited(rows, names), REPORT)
