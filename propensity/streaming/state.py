"""Batch-addressed state folders shared by the incremental jobs.

Each arriving batch has an id.  Its rows are stored under ``batch=<id>`` with
overwrite semantics, results are written as a new version, and a commit
marker is written last.  A job that stops part-way re-applies only
uncommitted batches, and re-applying a batch overwrites the same folders, so
no batch is ever counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def committed_batches(spark: SparkSession, root: str) -> set[int]:
    """Ids of batches whose results were fully written."""
    try:
        return {int(r["batch"]) for r in spark.read.parquet(f"{root}/commits").select("batch").distinct().collect()}
    except AnalysisException:
        return set()


def commit(spark: SparkSession, root: str, batch: int, version: str) -> None:
    """Record that ``batch`` is applied and its results live in ``version``."""
    (spark.createDataFrame([(version,)], "version string")
     .write.mode("overwrite").parquet(f"{root}/commits/batch={batch}"))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the results of the highest committed batch, if any."""
    try:
        row = spark.read.parquet(f"{root}/commits").orderBy(F.desc("batch")).select("version").first()
    except AnalysisException:
        return None
    return row["version"] if row else None


def store_batch(df: DataFrame, root: str, table: str, batch: int, partition_by: str | None = None) -> None:
    """Store one batch of a table's rows (replacing any earlier copy of the same batch).

    ``partition_by`` adds a directory level so later reads of some keys prune the rest.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root}/raw/{table}/batch={batch}")


def stored_rows(spark: SparkSession, root: str, table: str, schema, upto: int) -> DataFrame:
    """All stored rows of ``table`` from batches up to ``upto`` (an empty frame when none)."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(with_batch).parquet(f"{root}/raw/{table}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") <= upto).drop("batch")
