"""The bank's CSV extracts as typed tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from propensity.sources.files import read_csv, write_table
from propensity.sources.tables import SCHEMAS

# File of each table in an extract folder.
EXTRACT_FILES = {
    "customers": "customers.csv",
    "products": "products.csv",
    "digital_activity": "digital_activity.csv",
    "train_labels": "train.csv",
    "eval_customers": "eval.csv",
}


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)  # only looks the path up
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def load_extracts(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Read the five extracts in ``folder`` and write each as ``<out>/<table>.parquet``; returns the written tables.

    If files are missing, one error names them all and nothing is read.
    Repeated rows stay, dates stay text, and text keeps its case and blanks.
    """
    folder, out = folder.rstrip("/"), out.rstrip("/")
    missing = [name for name in EXTRACT_FILES.values() if not _exists(spark, f"{folder}/{name}")]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    tables = {}
    for table, name in EXTRACT_FILES.items():
        path = write_table(read_csv(spark, f"{folder}/{name}", SCHEMAS[table]), f"{out}/{table}.parquet")
        tables[table] = spark.read.schema(SCHEMAS[table]).parquet(path)
    return tables
