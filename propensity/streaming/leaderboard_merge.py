"""Incremental leaderboard: re-score only changed (team, challenge) files and merge.

The stored state is a long metric table (team, challenge, metric, value) and
a per-file error table.  A merge replaces the rows of the changed pairs only;
missing-file errors and the leaderboard itself are rebuilt from the small
stored tables.  The streaming job feeds the same merge from a Structured
Streaming ``foreachBatch`` sink: arriving submission rows are stored per
micro-batch (idempotent on the batch id), no watermark drops late rows, and
the stream's checkpoint makes a restart resume exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.plans import leaderboard as lb
from propensity.sources.files import checkpointed
from propensity.sources.submissions import CHALLENGES, land, path_of, registered_files, roster
from propensity.sources.tables import SCHEMAS
from propensity.streaming.state import commit, committed_batches, latest_version, store_batch, stored_rows

PAIR = ["team", "challenge"]


def current_files(files_so_far: DataFrame) -> DataFrame:
    """The latest listing of every file path (a replaced file keeps only its newest listing)."""
    w = Window.partitionBy("file_path").orderBy(F.desc("modified_at"), F.desc("batch"))
    return files_so_far.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def paths_of(pairs: DataFrame) -> DataFrame:
    """The ``file_path`` of every (team, challenge)."""
    return pairs.select(path_of(F.col("team"), F.col("challenge")).alias("file_path"))


def rescore(subs: lb.Submissions, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metrics long, pair errors) of the changed pairs only."""
    files = subs.files.join(
        registered_files(subs.files).join(changed, PAIR, "left_semi").select("file_path"), "file_path", "left_semi")
    # one path per changed pair tells its rows, so that the rows are neither searched for their files nor shuffled
    rows = subs.rows.join(F.broadcast(paths_of(changed)), "file_path", "left_semi")
    part = lb.Submissions(files, rows, subs.keys)
    s = lb.prepare(part)
    return lb.metrics_long(lb.challenge_scores(s)), s.validation.unionByName(s.failures)


def leaderboard_from_long(files: DataFrame, long: DataFrame) -> DataFrame:
    """The leaderboard rebuilt from stored long metrics."""
    comp = lb.composite(files, long)
    cells = []
    for c in CHALLENGES:
        for col, label in lb.METRIC_NAMES[c.kind]:
            cond = (F.col("challenge") == c.name) & (F.col("metric") == label)
            cells.append(F.max(F.when(cond, F.col("value"))).alias(f"{c.prefix}_{col}"))
    wide = long.groupBy("team").agg(*cells)
    out = comp.join(wide, "team", "left")
    order = Window.orderBy(F.col("composite").desc_nulls_last(), F.col("team").asc())
    return out.withColumn("rank", F.row_number().over(order).cast("int")).select(*lb.LEADERBOARD_COLUMNS)


def merge(spark: SparkSession, root: str, batch_id: int, files: DataFrame, rows: DataFrame, keys: DataFrame,
          changed: DataFrame) -> str:
    """Merge re-scored ``changed`` pairs into the stored state; writes a new version and commits it.

    The first merge scores every registered pair, so files without any rows
    still get their validation errors.
    """
    previous = latest_version(spark, root)
    if previous is None:
        changed = registered_files(files).select(*PAIR).distinct()
    metrics, errors = rescore(lb.Submissions(files, rows, keys), changed)
    if previous is not None:
        metrics = spark.read.parquet(previous + "/metrics").join(changed, PAIR, "left_anti").unionByName(metrics)
        errors = spark.read.parquet(previous + "/pair_errors").join(changed, PAIR, "left_anti").unionByName(errors)
    version = f"{root}/versions/v={batch_id}"
    metrics.write.mode("overwrite").parquet(version + "/metrics")
    errors.write.mode("overwrite").parquet(version + "/pair_errors")
    stored_metrics = spark.read.parquet(version + "/metrics")
    stored_errors = spark.read.parquet(version + "/pair_errors")
    missing = (roster(files).select("team", F.explode(F.array(*[F.lit(c.name) for c in CHALLENGES])).alias("challenge"))
               .join(registered_files(files).select(*PAIR), PAIR, "left_anti")
               .withColumn("message", F.lit(lb.NO_FILE_MESSAGE)))
    missing.unionByName(stored_errors).orderBy("team", "challenge", "message").write.mode("overwrite").parquet(
        version + "/errors")
    leaderboard_from_long(files, stored_metrics).write.mode("overwrite").parquet(version + "/leaderboard")
    commit(spark, root, batch_id, version)
    return version


def apply_files(spark: SparkSession, root: str, batch_id: int, files_batch: DataFrame, rows_batch: DataFrame,
                keys: DataFrame) -> DataFrame:
    """Merge one batch of new or replaced files (their listing rows and data rows); returns the stored metrics."""
    if batch_id not in committed_batches(spark, root):
        store_batch(files_batch, root, "submission_files", batch_id)
        store_batch(rows_batch, root, "submission_rows", batch_id)
        with_batch = spark.read.parquet(f"{root}/raw/submission_files").where(F.col("batch") <= batch_id)
        latest = checkpointed(current_files(with_batch))
        changed = checkpointed(registered_files(with_batch.where(F.col("batch") == batch_id)).select(*PAIR).distinct())
        needed = latest.select("file_path", "batch")
        if latest_version(spark, root) is not None:
            needed = needed.join(paths_of(changed), "file_path", "left_semi")
        # only the batches that hold the current rows of a changed file are read
        batches = [r["batch"] for r in needed.select("batch").distinct().collect()]
        rows_now = (spark.read.parquet(f"{root}/raw/submission_rows").where(F.col("batch").isin(batches))
                    .join(F.broadcast(needed), ["file_path", "batch"], "left_semi").drop("batch"))
        merge(spark, root, batch_id, latest.select(*SCHEMAS["submission_files"].names), rows_now, keys, changed)
    return spark.read.parquet(latest_version(spark, root) + "/metrics")


def stream_leaderboard(spark: SparkSession, rows_dir: str, files: DataFrame, keys: DataFrame, root: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Keep the leaderboard current while submission rows arrive as Parquet files in ``rows_dir``.

    Runs until every available file is processed (``availableNow``); a rerun
    with the same ``root`` resumes from the stream checkpoint.  Returns the
    latest leaderboard.
    """
    schema = SCHEMAS["submission_rows"]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(rows_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, root):
            return
        # a row counts for the folder of its file, whatever team it names
        in_folder = batch.withColumn("folder", F.split_part("file_path", F.lit("/"), F.lit(2)))
        store_batch(in_folder, root, "submission_rows", batch_id, partition_by="folder")
        changed = checkpointed(land(batch).select(*PAIR).distinct())
        by_folder = T.StructType([*schema.fields, T.StructField("folder", T.StringType())])
        rows_all = stored_rows(spark, root, "submission_rows", by_folder, batch_id)
        if latest_version(spark, root) is not None:
            # only the touched teams' stored rows are read: the folders prune the rest
            teams = [r["team"] for r in changed.select("team").distinct().collect()]
            rows_all = rows_all.where(F.col("folder").isin(teams))
        merge(spark, root, batch_id, files, rows_all.drop("folder"), keys, changed)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/stream-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    version = latest_version(spark, root)
    return spark.read.parquet(version + "/leaderboard")
