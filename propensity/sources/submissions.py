"""Submission landing zone: team folders, registered challenge files and their rows.

A submission is ``submissions/<team>/<challenge>.csv``.  Folders whose name
starts with ``.`` are hidden and skipped; only file names of registered
challenges are read.  Rows were bound to columns by header name when they
landed, so a column missing from a file's header is null in all its rows.
The challenge of a row is read from its own path, so landing needs no join
with the file listing.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.columns import nan_to_null


@dataclass(frozen=True)
class Challenge:
    """One scored challenge: its id column, submitted columns and answer key."""

    name: str
    id_col: str
    predictions: tuple[str, ...]
    answers: str
    truth: str
    truth_flag: str | None
    kind: str
    prefix: str

    @property
    def probability(self) -> bool:
        return self.kind in ("ranking", "fraud")

    @property
    def required(self) -> tuple[str, ...]:
        return (self.id_col, *self.predictions)


CHALLENGES: tuple[Challenge, ...] = (
    Challenge("product_recommendation", "customer_id", ("adoption_probability",), "adoption_answers",
              "adopted_new_product", None, "ranking", "pr"),
    Challenge("fraud_detection", "transaction_id", ("fraud_probability",), "fraud_answers", "is_fraud", None,
              "fraud", "fd"),
    Challenge("cashflow_shortfall", "business_id", ("predicted_shortfall_amount", "predicted_shortfall_flag"),
              "cashflow_answers", "cashflow_shortfall_amount", "shortfall_flag", "amount", "cf"),
    Challenge("loan_default", "loan_id", ("predicted_days_to_default", "predicted_default_flag"), "loan_answers",
              "days_to_early_default", "default_flag", "amount", "ld"),
)
BY_NAME = {c.name: c for c in CHALLENGES}


def folder_of(path: Column | str) -> Column:
    """The second part of a path: the team folder of a submission file."""
    return F.substring_index(F.substring_index(path, "/", 2), "/", -1)  # far cheaper than splitting every path


def path_of(team: Column, challenge: Column) -> Column:
    """Where the file of a team's challenge lies: the only path whose rows count for the pair."""
    return F.concat(F.lit("submissions/"), team, F.lit("/"), challenge, F.lit(".csv"))


def visible(team: Column) -> Column:
    return ~team.startswith(".")


def _by_challenge(path: Column, pick, names: Sequence[str]) -> Column:
    """``pick(challenge)`` for the challenge whose file ``path`` names; null for challenges without one."""
    expr = F.lit(None)
    for n in reversed(names):
        value = pick(BY_NAME[n])
        if value is not None:
            expr = F.when(_names_file(path, n), value).otherwise(expr)
    return expr


def _names_file(path: Column, challenge: str) -> Column:
    return path.endswith(f"/{challenge}.csv")


def roster(files: DataFrame) -> DataFrame:
    """Distinct visible team folders, teams without files included."""
    return files.select("team").where(visible(F.col("team"))).distinct()


def registered_files(files: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Listed files named ``<challenge>.csv`` for a registered challenge: team, challenge, file_path, header, modified_at."""
    names = F.regexp_replace(F.col("file_name"), r"\.csv$", "")
    listed = files.where(F.col("file_name").isin([f"{c.name}.csv" for c in CHALLENGES]))
    if not include_hidden:
        listed = listed.where(visible(F.col("team")))
    return listed.select("team", names.alias("challenge"), "file_path", "header", "modified_at")


def land(rows: DataFrame, include_hidden: bool = False, challenges: Sequence[str] | None = None) -> DataFrame:
    """One long typed table: team, challenge, file_path, id, prediction, flag, ingested_at.

    ``prediction`` is the first prediction column of the challenge and ``flag``
    the second (null for probability challenges).  NaN becomes null; repeats stay.
    ``challenges`` limits the landing to some challenges, so that only their
    columns are read and a file-name filter reaches the Parquet scan.
    """
    names = list(challenges) if challenges is not None else [c.name for c in CHALLENGES]
    path = F.col("file_path")
    suffix = functools.reduce(operator.or_, [_names_file(path, n) for n in names])
    # The path must be exactly submissions/<team>/<challenge>.csv for a one-level, non-empty team folder,
    # whatever team the row itself names.
    # String tests (the suffix one reaches the Parquet scan) instead of a regular expression on every row.
    one_level = path == F.concat(F.substring_index(path, "/", 2), F.lit("/"), F.substring_index(path, "/", -1))
    cond = suffix & path.startswith("submissions/") & ~path.startswith("submissions//") & one_level
    if not include_hidden:
        cond = cond & visible(F.col("team")) & ~path.startswith("submissions/.")
    # Each column tests the path itself: a filter on one that tested another column would repeat that one's tests.
    return rows.where(cond).select(
        folder_of(path).alias("team"),  # a row belongs to the folder that holds its file
        _by_challenge(path, lambda c: F.lit(c.name), names).alias("challenge"), "file_path",
        _by_challenge(path, lambda c: F.col(c.id_col), names).cast("string").alias("id"),
        _by_challenge(path, lambda c: nan_to_null(F.col(c.predictions[0]).cast("double")), names).alias("prediction"),
        _by_challenge(path, lambda c: nan_to_null(F.col(c.predictions[1]).cast("double")) if len(c.predictions) > 1
                      else None, names).cast("double").alias("flag"),
        "ingested_at",
    )


def answer_keys(tables: dict[str, DataFrame], challenges: Sequence[str] | None = None) -> DataFrame:
    """The answer keys as one table: challenge, id, truth, truth_flag."""
    parts = []
    for c in CHALLENGES:
        if challenges is not None and c.name not in challenges:
            continue
        df = tables[c.answers]
        parts.append(df.select(
            F.lit(c.name).alias("challenge"), F.col(c.id_col).alias("id"),
            F.col(c.truth).cast("double").alias("truth"),
            (F.col(c.truth_flag) if c.truth_flag else F.lit(None)).cast("int").alias("truth_flag")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
