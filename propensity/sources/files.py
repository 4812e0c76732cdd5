"""File sinks and scans: written tables, headered CSV and the two-column submission file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.session import checkpoint_root, table_dir

# Fields that mean "missing" in CSV files, as common data tools write them.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
             "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of this run below the checkpoint root and read it back.

    Reading the written table cuts the lineage: later stages and retries start
    from reliable storage instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = write_table(df, table_dir(spark, name))
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved once to the reliable checkpoint folder, with its lineage cut.

    For small intermediates read several times: cheaper than a written table,
    and a lost executor re-reads the checkpoint instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Quotes inside a field are doubled, and quoted fields may hold commas, line breaks and outer blanks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, missing: str = "") -> str:
    """Headered CSV without an index column; nulls become ``missing``, all other text is kept as it is.

    Each task writes its own part file.  A table of one column needs a
    ``missing`` that isn't empty, as readers skip blank lines.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue=missing, emptyValue="").csv(path)
    return path


def typed_field(value: Column, field: T.StructField) -> Column:
    """A CSV cell as the field's type: NA tokens and values that don't fit are null."""
    return F.when(~value.isin(*NA_TOKENS), value).try_cast(field.dataType).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV with columns bound by name; empty fields and NA tokens are null.

    Columns that the files lack, and fields that don't fit their type, are null
    too.  Records may span lines, so a file is read by one task: hand in large
    tables as folders of many files.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    there = set(raw.columns)
    return raw.select(*[typed_field(F.col(f"`{f.name}`") if f.name in there else F.lit(None).cast("string"), f)
                        for f in schema.fields])
