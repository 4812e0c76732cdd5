"""Partitions follow the number of rows, however well the rows compress; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from propensity.operators import spreading
from propensity.plans import leaderboard, profiles


@pytest.fixture(autouse=True)
def small_share(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)


def _largest_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_pairs_are_joined_in_shares_of_the_rows(spark):
    ids = spark.range(2000).select(F.lit("fraud_detection").alias("challenge"), F.col("id").cast("string").alias("id"))
    landed = ids.withColumn("team", F.lit("a")).unionByName(ids.limit(5).withColumns({"team": F.lit("b"), "id": F.lit(None)}))
    pairs = leaderboard.pairs_of(landed, ids.where("id % 2 = 0"), 2005)
    assert pairs.count() == 1000
    assert _largest_partition(pairs) < 100


def test_repeats_are_counted_in_shares_of_the_rows(spark, monkeypatch):
    seen = []

    def watched(df, cols, n_rows):
        seen.append(_largest_partition(spreading.spread(df, cols, n_rows)))
        return spreading.spread(df, cols, n_rows)

    monkeypatch.setattr(profiles, "spread", watched)
    # 1000 keys, of which 100 come a second time with another value and 50 as exact copies, where -0.0 equals 0.0
    rows = spark.range(1000).selectExpr("id k", "if(id % 2 = 0, 0d, double('NaN')) v")
    copies = rows.where("k < 50").selectExpr("k", "-v v")
    table = rows.unionByName(rows.where("k < 100").selectExpr("k", "1d v")).unionByName(copies)
    got = profiles.duplicate_report({"t": (table, [F.col("k")])}).first()
    assert tuple(got) == ("t", 1150, 1000, 150, 50)
    assert len(seen) == 2 and max(seen) < 150
