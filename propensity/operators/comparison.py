"""Comparisons of every two teams on the customers that both scored.

Inputs are tables with one row per team and id.  Two teams meet in a join on
the id, so the work grows with the pairs of teams; no pair is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.operators.metrics import score_curve
from propensity.operators.ordering import ROWS_PER_BUCKET, asc, buckets_for, running_sums
from propensity.sources.files import checkpointed, materialize


def paired(scores: DataFrame, value: str, *extra: str) -> DataFrame:
    """(team_a, team_b, value_a, value_b, extra...) for every id that both teams have; team_a sorts first."""
    one = scores.select("id", F.col("team").alias("team_a"), F.col(value).alias(f"{value}_a"), *extra)
    two = scores.select("id", F.col("team").alias("team_b"), F.col(value).alias(f"{value}_b"))
    return one.join(two, "id").where("team_a < team_b").drop("id")


def rank_correlation(scores: DataFrame) -> DataFrame:
    """Spearman's correlation of every two teams of (team, id, score): team_a, team_b, shared_customers, rank_correlation.

    Ranks are taken anew among the ids that both have, and tied scores take
    their mean rank.  It is null if either team gives all of them one score.
    """
    teams = checkpointed(scores.select("team").distinct().select(
        "team", F.row_number().over(Window.orderBy("team")).alias("number")))
    # a score's place among its team's scores keeps their order and ties, and is short to move
    scored = scores.join(F.broadcast(teams), "team").select("id", F.col("number").alias("team"), "score")
    values = running_sums(scored.groupBy("team", "score").agg(F.lit(1).alias("one")), [asc("score")], ["one"], by=["team"])
    places = values.select("team", "score", F.col("cum_one").cast("int").alias("place"))
    placed = materialize(scored.join(places, ["team", "score"]).select("id", "team", "place"), "team-places")
    buckets = buckets_for(placed.agg(F.max("place")).first()[0] or 0)

    pair = ["team_a", "team_b"]
    shared = materialize(paired(placed, "place"), "shared-places")
    for side in ("place_a", "place_b"):
        counts = shared.groupBy(*pair, side).agg(F.count("*").alias("n"))
        counts = counts.withColumn("_bucket", F.floor((F.col(side) - 1) / ROWS_PER_BUCKET).cast("int"))
        ranks = running_sums(counts, [asc(side)], ["n"], by=pair, buckets=buckets)
        # distance of the mean rank from the middle of all ranks
        rank = F.col("cum_n") - (F.col("n") - 1) / 2 - (F.col("total_n") + 1) / 2
        shared = shared.join(ranks.select(*pair, side, rank.alias(f"rank_{side[-1]}")), [*pair, side])
    a, b = F.col("rank_a"), F.col("rank_b")
    sums = shared.groupBy(*pair).agg(
        F.count("*").alias("shared_customers"), F.sum(a * b).alias("ab"), F.sum(a * a).alias("aa"), F.sum(b * b).alias("bb"))
    value = F.try_divide("ab", F.sqrt(F.col("aa") * F.col("bb")))
    bounded = F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
    for side in pair:
        sums = sums.withColumnRenamed(side, "number").join(F.broadcast(teams.withColumnRenamed("team", side)), "number").drop("number")
    return sums.select(*pair, "shared_customers", bounded.alias("rank_correlation"))


def auc_differences(pairs: DataFrame) -> DataFrame:
    """DeLong's test of every two teams' ROC areas: team_a, team_b, auc_a, auc_b, std_error, z.

    ``pairs`` holds (team, id, score, label), with the same labelled ids for
    every team.  A positive id counts the share of negative ids below it and a
    negative id the share of positive ids above it, ties as one half; the areas
    are means of these values, and their paired variances give the error.
    ``std_error`` is null with fewer than two ids of either label, and ``z``
    also if the error is 0.
    """
    curve = score_curve(pairs, ["team"])
    below = (F.col("n_total") - F.col("fp") + F.col("neg") / 2) / F.col("n_total")
    above = (F.col("tp") - F.col("pos") / 2) / F.col("p_total")
    values = curve.select("team", "score", below.alias("below"), above.alias("above"))
    placed = pairs.join(values, ["team", "score"]).select(
        "team", "id", "label", F.when(F.col("label") == 1, F.col("below")).otherwise(F.col("above")).alias("value"))
    both = paired(materialize(placed, "placement-values"), "value", "label")
    positive, gap = F.col("label") == 1, F.col("value_a") - F.col("value_b")
    sums = both.groupBy("team_a", "team_b").agg(
        F.avg(F.when(positive, F.col("value_a"))).alias("auc_a"), F.avg(F.when(positive, F.col("value_b"))).alias("auc_b"),
        F.count_if(positive).alias("p"), F.count_if(~positive).alias("n"),
        F.var_pop(F.when(positive, gap)).alias("var_p"), F.var_pop(F.when(~positive, gap)).alias("var_n"))
    # var / count with sample variances
    error = F.sqrt(F.col("var_p") / (F.col("p") - 1) + F.col("var_n") / (F.col("n") - 1))
    sums = sums.withColumn("std_error", F.when((F.col("p") > 1) & (F.col("n") > 1), error))
    z = F.when(F.col("std_error") > 0, (F.col("auc_a") - F.col("auc_b")) / F.col("std_error"))
    return sums.select("team_a", "team_b", "auc_a", "auc_b", "std_error", z.alias("z"))
