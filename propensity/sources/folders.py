"""Reader of submission folders as teams hand them in: ``<root>/<team>/<file>.csv``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.sources.files import CSV_OPTIONS, materialize, typed_field
from propensity.sources.submissions import CHALLENGES
from propensity.sources.tables import SCHEMAS

LISTING = "uri string, file_path string, team string, file_name string, bytes long, modified_at timestamp"
# No registered file needs as many columns; a file that has more is broken.
MOST_COLUMNS = 1000


@dataclass
class SubmissionFolders:
    """``files`` and ``rows`` have the columns of submission_files and submission_rows; ``unreadable`` (file_path, reason)."""

    files: DataFrame
    rows: DataFrame
    unreadable: DataFrame


def list_folders(spark: SparkSession, root: str) -> list[tuple]:
    """Everything in the visible team folders, as rows of ``LISTING``; a folder without files has one row."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(root)
    store = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for folder in store.listStatus(top):
        team = folder.getPath().getName()
        if not folder.isDirectory() or team.startswith("."):
            continue
        files = [f for f in store.listStatus(folder.getPath()) if f.isFile()]
        for f in files:
            name, changed = f.getPath().getName(), datetime.fromtimestamp(f.getModificationTime() / 1000, UTC)
            out.append((f.getPath().toString(), f"submissions/{team}/{name}", team, name, f.getLen(), changed))
        if not files:
            changed = datetime.fromtimestamp(folder.getModificationTime() / 1000, UTC)
            out.append((None, f"submissions/{team}/", team, None, 0, changed))
    return out


def _file_path() -> Column:
    """``submissions/<team>/<file>`` of the row's file; paths in file metadata are percent-encoded."""
    tail = F.substring_index(F.col("_metadata.file_path"), "/", -2)
    return F.concat(F.lit("submissions/"), F.url_decode(F.replace(tail, F.lit("+"), F.lit("%2B"))))


def _literal(paths: Sequence[str]) -> list[str]:
    """Paths in which no character counts as part of a pattern."""
    return ["".join(f"\\{c}" if c in "*?[]{}\\" else c for c in p) for p in paths]


def _widths(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """At least as many columns as each file's header has."""
    lines = spark.read.text(_literal(paths)).where("_metadata.file_block_start = 0")
    lines = lines.select("value", _file_path().alias("file_path"), F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("file_path").agg(F.min_by(F.size(F.split("value", ",")), "place"))
    return dict(map(tuple, first.collect()))


def _records(spark: SparkSession, paths: Sequence[str], width: int) -> tuple[list[DataFrame], list[str]]:
    """Written records (file_path, place, ingested_at, cells) and the paths that can't be read.

    All files are read in one scan.  If that fails at a file, both halves are
    tried apart, so one broken file costs a few scans more and no other file.
    """
    if not paths:
        return [], []
    cells = [f"c{i}" for i in range(width)]
    options = CSV_OPTIONS | {"header": False}
    scan = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**options).csv(_literal(paths))
    scan = scan.select(_file_path().alias("file_path"), F.monotonically_increasing_id().alias("place"),
                       F.col("_metadata.file_modification_time").alias("ingested_at"), F.array(*cells).alias("cells"))
    try:
        return [materialize(scan, "submission-records")], []
    except (PySparkException, Py4JJavaError) as e:
        if "FAILED_READ_FILE" not in str(e):
            raise  # not a matter of one file
    if len(paths) == 1:
        return [], list(paths)
    parts = [_records(spark, half, width) for half in (paths[:len(paths) // 2], paths[len(paths) // 2:])]
    return [r for records, _ in parts for r in records], [p for _, broken in parts for p in broken]


def read_submission_folders(spark: SparkSession, root: str) -> SubmissionFolders:
    """The challenge files ``<root>/<team>/<challenge>.csv``; folders whose name starts with a dot are skipped.

    Columns are bound by each file's own header, whatever its order.  Columns
    that a file lacks, NA tokens and numbers that can't be parsed are null.
    Files of other names are listed but not read.  Files that are empty or
    can't be read are listed as unreadable, without a header, and the others are still read.
    """
    listed = list_folders(spark, root)
    wanted = {r[1]: r[0] for r in listed if r[3] in {f"{c.name}.csv" for c in CHALLENGES}}
    sizes = {r[1]: r[4] for r in listed}
    faults = {path: "empty" for path in wanted if not sizes[path]}
    widths = _widths(spark, [uri for path, uri in wanted.items() if path not in faults]) if len(wanted) > len(faults) else {}
    faults |= {path: f"more than {MOST_COLUMNS} columns" for path, width in widths.items() if width > MOST_COLUMNS}
    readable = {uri: path for path, uri in wanted.items() if path not in faults}
    width = max((w for path, w in widths.items() if path not in faults), default=1)
    parts, broken = _records(spark, list(readable), width)
    faults |= {readable[uri]: "can't be read" for uri in broken}

    records = spark.createDataFrame([], "file_path string, place long, ingested_at timestamp, cells array<string>")
    for part in parts:
        records = records.unionByName(part)
    # places alone are compared, as an aggregate that keeps cells would sort every record of its task
    first = records.groupBy("file_path").agg(F.min("place").alias("place"))
    headers = records.join(F.broadcast(first), ["file_path", "place"]).withColumnRenamed("cells", "header")
    headers = headers.select("file_path", "header", "place")
    headers = materialize(headers.withColumn("header", F.array_compact("header")), "submission-headers")
    files = spark.createDataFrame(listed, LISTING).join(headers.drop("place"), "file_path", "left")

    def column(field) -> Column:
        value = F.try_element_at("cells", F.nullif(F.array_position("header", field.name), F.lit(0)).cast("int"))
        return typed_field(value, field)

    lines = records.join(headers.withColumnRenamed("place", "first"), "file_path").where("place > first")
    fixed = ("team", "file_path", "ingested_at")
    values = [column(f) for f in SCHEMAS["submission_rows"].fields if f.name not in fixed]
    rows = lines.select(F.split_part("file_path", F.lit("/"), F.lit(2)).alias("team"), "file_path", "ingested_at", *values)
    unreadable = spark.createDataFrame(list(faults.items()), "file_path string, reason string")
    return SubmissionFolders(files.select(*SCHEMAS["submission_files"].names), rows, unreadable)
