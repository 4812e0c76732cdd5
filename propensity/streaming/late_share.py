"""The share of submission rows that arrive late, kept current as rows stream in."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.session import table_dir
from propensity.sources.submissions import visible
from propensity.sources.tables import SCHEMAS, read_table

LATE_SHARE = "team string, day date, rows long, late_rows long, late_share double"
MOST_BATCHES = 4


def late_share(rows: DataFrame, files: DataFrame, hours: int = 24) -> DataFrame:
    """Per team and day of the file: rows, late_rows and late_share, for a table or a stream of rows.

    A row belongs to the listed file with its path, which gives its team and
    day; rows of unlisted files and hidden teams are left out.  It is late if it
    came more than ``hours`` after the file.
    """
    listed = files.where(visible(F.col("team"))).select("file_path", F.col("team").alias("folder"), "modified_at")
    met = rows.select("file_path", "ingested_at").join(listed, "file_path")
    late = F.col("ingested_at") > F.col("modified_at") + F.make_dt_interval(hours=F.lit(hours))
    counts = met.groupBy(F.col("folder").alias("team"), F.to_date("modified_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(late).alias("late_rows"))
    return counts.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def stream_late_share(spark: SparkSession, rows_path: str, files: DataFrame, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Take in the rows that arrived at ``rows_path`` since the last call with the same ``root``; returns all shares.

    There is no watermark, so a row counts however late it comes.  The state
    holds one row per team and day.  Every batch writes the whole result under
    its number; a batch that is repeated after a stop writes the same again.

    Each batch visits every partition of the state, so by default a batch takes
    a quarter of the files there: more files make larger batches, not more of them.
    """
    if files_per_trigger is None:
        there = spark.read.schema(SCHEMAS["submission_rows"]).parquet(rows_path).inputFiles()
        files_per_trigger = max(1, -(-len(there) // MOST_BATCHES))
    stream = spark.readStream.schema(SCHEMAS["submission_rows"]).option("maxFilesPerTrigger", files_per_trigger).parquet(rows_path)

    def write(result: DataFrame, batch: int) -> None:
        result.write.mode("overwrite").parquet(f"{root}/results/batch={batch}")

    query = (late_share(stream, files).writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        batches = spark.read.parquet(f"{root}/results").select(F.max("batch")).first()[0]
    except AnalysisException:  # no row has ever arrived
        return spark.createDataFrame([], LATE_SHARE)
    return spark.read.schema(LATE_SHARE).parquet(f"{root}/results/batch={batches}")


def stream_late_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Late rows per team and day, with the submission rows read as a stream."""
    # as a pattern, the path may be a folder or a single file
    return stream_late_share(spark, f"{root}/submission_rows.parque[t]", read_table(spark, root, "submission_files"),
                             table_dir(spark, "late_share"))


STREAM_LATE_SHARE_SQL = """
SELECT f.team, CAST(f.modified_at AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (r.ingested_at > f.modified_at + INTERVAL 24 HOUR) AS late_rows, late_rows / count(*) AS late_share
FROM submission_rows r JOIN submission_files f USING (file_path)
WHERE NOT starts_with(f.team, '.') GROUP BY ALL
"""
