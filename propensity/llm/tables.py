"""Written intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.session import table_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage, survives lost executors and gives the planner the
    table's real size, so it broadcasts a side only when that side is small.
    """
    path = table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, rows: int = 4_000_000) -> DataFrame:
    """A written table of one or two numbers per row, marked for broadcast if it has at most ``rows`` rows.

    Beside whole texts or sets, that is far cheaper than shuffling those.  Longer tables are joined by a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys


def stored_buckets(df: DataFrame, name: str, key: str, buckets: int) -> tuple[DataFrame, int]:
    """Write ``df`` once, bucketed by ``key``; returns the table and its number of buckets.

    A join on ``key`` leaves the table in place if the other side is dealt to
    the same number of partitions.  There are at least as many buckets as the session has cores, and at most
    as many as Spark allows by default.
    """
    spark = df.sparkSession
    path = table_dir(spark, name)
    table = "_".join(path.rsplit("/", 1)[1].split("-"))
    buckets = min(100_000, max(buckets, spark.sparkContext.defaultParallelism))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table), buckets
