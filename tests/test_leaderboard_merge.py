"""A merge reads the rows of changed files only; all files and rows are made up for the test."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from propensity.sources.tables import SCHEMAS
from propensity.streaming import leaderboard_merge


def _batch(spark, *arrivals):
    """Listing and rows of fraud files, given as (team, day, id)."""
    named = [(f"submissions/{team}/fraud_detection.csv", team, datetime(2026, 1, day), x) for team, day, x in arrivals]
    files = spark.createDataFrame([(path, team, "fraud_detection.csv", ["transaction_id", "fraud_probability"], at)
                                   for path, team, at, _ in named], SCHEMAS["submission_files"])
    rows = spark.createDataFrame([(path, team, at, x) for path, team, at, x in named],
                                 "file_path string, team string, ingested_at timestamp, transaction_id string")
    return files, rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                                for f in SCHEMAS["submission_rows"].fields])


def test_a_merge_reads_the_batches_of_changed_files_only(spark, tmp_path, monkeypatch, capsys):
    read = []

    def watched(subs, changed):
        capsys.readouterr()
        subs.rows.explain()
        batches = set(re.findall(r"batch#\d+ = (\d+)", capsys.readouterr().out))
        read.append((batches, sorted(r["transaction_id"] for r in subs.rows.collect())))
        return (spark.createDataFrame([], "team string, challenge string, metric string, value double"),
                spark.createDataFrame([], "team string, challenge string, message string"))

    monkeypatch.setattr(leaderboard_merge, "rescore", watched)
    batches = [[("a", 2, "a0"), ("b", 2, "b0")], [("c", 3, "c1")], [("b", 4, "b2")], [("a", 1, "a3")]]
    for i, arrivals in enumerate(batches):
        leaderboard_merge.apply_files(spark, str(tmp_path), i, *_batch(spark, *arrivals), None)
    # the last batch brings an older copy of a file, so the rows of the first one still count
    assert read == [({"0"}, ["a0", "b0"]), ({"1"}, ["c1"]), ({"2"}, ["b2"]), ({"0"}, ["a0"])]
