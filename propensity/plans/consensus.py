"""One consensus submission from all valid teams' rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.cleaning import known_keys
from propensity.operators.ordering import desc, running_sums
from propensity.plans import leaderboard
from propensity.session import table_dir
from propensity.sources.files import materialize, write_csv
from propensity.sources.tables import read_table


def standings(scores: DataFrame) -> DataFrame:
    """(team, id, standing) from (team, id, score), one row per team and id.

    The standing is the share of the team's ids with a lower score, plus half
    of those with the same one, so it depends only on order and ties.
    """
    tied = scores.groupBy("team", "score").agg(F.count("*").alias("n"))
    summed = running_sums(tied, [desc("score")], ["n"], by=["team"])
    standing = (F.col("total_n") - F.col("cum_n") + F.col("n") / 2) / F.col("total_n")
    return scores.join(summed.select("team", "score", standing.alias("standing")), ["team", "score"]).select(
        "team", "id", "standing")


def blend(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, adoption_probability, n_teams) for every customer: the mean standing over the teams that scored it."""
    mean = standings(scores).groupBy(F.col("id").alias("customer_id")).agg(
        F.avg("standing").alias("adoption_probability"), F.count("*").cast("int").alias("n_teams"))
    return customers.join(mean, "customer_id", "left").fillna(0, ["n_teams"])


def submission_blend_job(spark: SparkSession, root: str) -> DataFrame:
    """Blend all valid product-recommendation files and write the result as a submission file.

    Labels decide only which files are valid.
    """
    scored = leaderboard.prepare(leaderboard.load(spark, root, ["product_recommendation"]))
    customers = known_keys(read_table(spark, root, "eval_customers"), "customer_id")
    rows = scored.landed.where("prediction is not null").join(scored.scorable, ["team", "challenge"], "left_semi")
    rows = rows.join(customers, rows["id"] == customers["customer_id"], "left_semi")
    # a repeated id counts once, with its highest score
    best = materialize(rows.groupBy("team", "id").agg(F.max("prediction").alias("score")), "best_scores")
    blended = materialize(blend(best, customers), "submission_blend")
    write_csv(blended.select("customer_id", "adoption_probability").orderBy(
        F.desc_nulls_last("adoption_probability"), "customer_id"), table_dir(spark, "blend_csv"))
    return blended


# ---------------------------------------------------------------- reference SQL (DuckDB)

SUBMISSION_BLEND_SQL = leaderboard._SCORES_SQL + """, best AS (
  SELECT team, id, max(prediction) AS score FROM landed
  WHERE challenge = 'product_recommendation' AND team IN (SELECT team FROM sr)
    AND id IN (SELECT customer_id FROM eval_customers) GROUP BY team, id),
placed AS (SELECT id, (rank() OVER (PARTITION BY team ORDER BY score) - 1
    + count(*) OVER (PARTITION BY team, score) / 2) / count(*) OVER (PARTITION BY team) AS standing FROM best)
SELECT e.customer_id, avg(standing) AS adoption_probability, CAST(count(standing) AS INTEGER) AS n_teams
FROM eval_customers e LEFT JOIN placed p ON p.id = e.customer_id GROUP BY e.customer_id"""
