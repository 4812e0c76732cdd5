"""Exact global ranks and running totals without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead, rows are range-partitioned on the sort key once and written with the
number of their partition, their bucket.  Each bucket is numbered by a window
partitioned on the bucket, and its offset comes from a small table of bucket
totals (at most ``groups x buckets`` rows).  The result never depends on where
the ranges begin, only the balance of the work does.

Ranges are cut on the full sort key (for example score, then id), so a heavily
tied score is split by id range.  Rows whose whole sort key is identical are
first collapsed into one weighted row and expanded again in fixed-size chunks,
so one hot key never lands in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.session import checkpoint_root

ROWS_PER_BUCKET = 1_000_000
EXPAND_CHUNK = 4096


@dataclass(frozen=True)
class SortKey:
    """One sort column: descending keys put nulls last, ascending keys nulls first."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        c = F.col(self.name)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_first()


def desc(name: str) -> SortKey:
    return SortKey(name, True)


def asc(name: str) -> SortKey:
    return SortKey(name, False)


def buckets_for(n_rows: int) -> int:
    """Number of ordered buckets for a table of ``n_rows`` rows."""
    return max(1, math.ceil(n_rows / ROWS_PER_BUCKET))


def assign_buckets(df: DataFrame, keys: Sequence[SortKey], buckets: int) -> DataFrame:
    """Add ``_bucket``: every row of a bucket sorts before every row of the next one.

    The buckets are saved to the checkpoint folder, as a second range sort
    could cut elsewhere.
    """
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    ranged = df.repartitionByRange(buckets, *[k.column() for k in keys])
    checkpoint_root(df.sparkSession)
    return ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)


def running_sums(df: DataFrame, keys: Sequence[SortKey], values: Sequence[str], by: Sequence[str] = (),
                 buckets: int | None = None, n_rows: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` in ``keys`` order within each ``by`` group.

    Adds ``cum_<value>`` for each value and ``total_<value>`` (the group total).
    The order must be total within a group (unique ``by`` + ``keys``) for the
    sums to be deterministic.  A frame that already has ``_bucket`` (from
    :func:`assign_buckets`) keeps it.
    """
    by = list(by)
    base_cols = [c for c in df.columns if c != "_bucket"]
    keep_bucket = ["_bucket"] if "_bucket" in df.columns else []
    if buckets is None:
        buckets = buckets_for(df.count() if n_rows is None else n_rows)
    b = df if keep_bucket else assign_buckets(df, keys, buckets)
    if buckets <= 1:
        # one bucket holds at most a bucket's worth of rows: a plain window per group suffices
        group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
        upto = group.orderBy(*[k.column() for k in keys]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return b.select(*base_cols, *keep_bucket,
                        *[F.sum(v).over(upto).alias(f"cum_{v}") for v in values],
                        *[F.sum(v).over(group).alias(f"total_{v}") for v in values])
    within = Window.partitionBy(*by, "_bucket").orderBy(*[k.column() for k in keys]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = b.select("*", *[F.sum(v).over(within).alias(f"_cum_{v}") for v in values])
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    earlier = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_bucket")
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_bt_{v}").over(earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
          .alias(f"total_{v}") for v in values],
    )
    out = summed.join(offsets, on=[*by, "_bucket"], how="inner")
    return out.select(
        *base_cols, *keep_bucket,
        *[(F.col(f"_cum_{v}") + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"total_{v}") for v in values],
    )


def with_next(df: DataFrame, keys: Sequence[SortKey], cols: Sequence[str], by: Sequence[str] = (),
              single: bool = False) -> DataFrame:
    """Add ``next_<col>``: the value on the following row in ``keys`` order within ``by`` (null on the last).

    ``df`` must carry ``_bucket``.  Inside a bucket this is ``lead``; the last
    row of a bucket takes the first row of the next non-empty bucket from a
    small table of bucket heads.
    """
    by = list(by)
    order = [k.column() for k in keys]
    if single:
        group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
        return df.select("*", *[F.lead(c).over(group.orderBy(*order)).alias(f"next_{c}") for c in cols])
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order)
    led = df.select("*", *[F.lead(c).over(inside).alias(f"_lead_{c}") for c in cols],
                    F.lead(F.lit(1)).over(inside).isNull().alias("_last_in_bucket"))
    first = Window.partitionBy(*by, "_bucket").orderBy(*order)
    heads = (df.select(*by, "_bucket", *cols, F.row_number().over(first).alias("_rn"))
             .where(F.col("_rn") == 1).drop("_rn"))
    following = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_bucket")
    nxt = heads.select(*by, "_bucket", *[F.lead(c).over(following).alias(f"_head_{c}") for c in cols])
    out = led.join(nxt, on=[*by, "_bucket"], how="inner")
    return out.select(
        *df.columns,
        *[F.when(F.col("_last_in_bucket"), F.col(f"_head_{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}")
          for c in cols],
    )


def global_positions(df: DataFrame, keys: Sequence[SortKey], by: Sequence[str] = (), rank_col: str = "rank",
                     buckets: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Number the rows 1..n in ``keys`` order within each ``by`` group, exactly.

    Rows with an identical full row are interchangeable; they are collapsed into
    one weighted row, ranked by weight and expanded again in chunks of at most
    ``EXPAND_CHUNK`` rows spread over tasks, so a hot key costs no single task.
    """
    by = list(by)
    cols = df.columns
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    stats = collapsed.agg(F.count(F.lit(1)).alias("n"), F.max("_copies").alias("m")).first()
    n_rows, max_copies = int(stats["n"]), int(stats["m"] or 0)
    if buckets is None:
        buckets = buckets_for(n_rows)
    if checkpoint and buckets > 1:
        # several passes follow (sample, numbering, bucket totals): cut the lineage once
        checkpoint_root(df.sparkSession)
        collapsed = collapsed.checkpoint(eager=True)
    tie_keys = list(keys) + [asc(c) for c in cols if c not in {k.name for k in keys} and c not in by]
    summed = running_sums(collapsed, tie_keys, ["_copies"], by=by, buckets=buckets, n_rows=n_rows)
    start = F.col("cum__copies") - F.col("_copies") + F.lit(1)
    first = summed.select(*cols, "_copies", start.alias("_start"))
    if max_copies > EXPAND_CHUNK:
        chunks = first.select(
            *cols, "_copies", "_start",
            F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / EXPAND_CHUNK).cast("long"))).alias("_chunk"),
        ).repartition(*[F.col(c) for c in cols], F.col("_chunk"))
        lo = F.col("_chunk") * EXPAND_CHUNK
        hi = F.least(F.col("_copies"), lo + EXPAND_CHUNK) - 1
        expanded = chunks.select(*cols, "_start", F.explode(F.sequence(lo, hi)).alias("_i"))
    else:
        expanded = first.select(*cols, "_start", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                        F.col("_copies") - 1)).alias("_i"))
    return expanded.select(*cols, (F.col("_start") + F.col("_i")).cast("long").alias(rank_col))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], buckets: int | None = None) -> list[float | None]:
    """Exact quantiles of the non-null values of ``col`` with linear interpolation.

    Values are collapsed to (value, copies) and given cumulative counts by
    :func:`running_sums`; only the at most two rows around each wanted
    position reach the driver.  ``percentile`` would instead gather every
    distinct value of the column in one task.
    """
    vals = (df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))
            .groupBy("_v").agg(F.count(F.lit(1)).alias("_copies")))
    stats = vals.agg(F.count(F.lit(1)).alias("d"), F.sum("_copies").alias("n")).first()
    n_distinct, n = int(stats["d"]), int(stats["n"] or 0)
    if n == 0:
        return [None for _ in qs]
    wanted: dict[float, tuple[int, int, float]] = {}
    positions: set[int] = set()
    for q in qs:
        h = (n - 1) * float(q)
        low = int(math.floor(h))
        high = min(low + 1, n - 1)
        wanted[q] = (low + 1, high + 1, h - low)
        positions.update({low + 1, high + 1})
    summed = running_sums(vals, [asc("_v")], ["_copies"], buckets=buckets, n_rows=n_distinct)
    start = F.col("cum__copies") - F.col("_copies") + 1
    hit = None
    for p in sorted(positions):
        cond = (start <= p) & (F.col("cum__copies") >= p)
        hit = cond if hit is None else hit | cond
    rows = summed.where(hit).select("_v", start.alias("s"), F.col("cum__copies").alias("e")).collect()

    def at(pos: int) -> float:
        for r in rows:
            if r["s"] <= pos <= r["e"]:
                return float(r["_v"])
        raise ValueError(f"position {pos} not found")

    out: list[float | None] = []
    for q in qs:
        lo_pos, hi_pos, frac = wanted[q]
        a, b = at(lo_pos), at(hi_pos)
        out.append(a + (b - a) * frac if frac else a)
    return out
