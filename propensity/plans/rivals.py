"""How the teams of a contest relate: copied submissions and places that chance alone could swap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.comparison import auc_differences, rank_correlation
from propensity.plans.leaderboard import load, prepare, probability_pairs, scorable_pairs
from propensity.sources.files import materialize
from propensity.sources.submissions import land, visible
from propensity.sources.tables import read_table

RANKING = "product_recommendation"


def team_score_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of every two teams' adoption probabilities; a value near 1 hints at a copy."""
    landed = land(read_table(spark, root, "submission_rows"), include_hidden=True, challenges=[RANKING])
    scored = landed.where(visible(F.col("team")) & F.col("prediction").isNotNull())
    known = read_table(spark, root, "eval_customers").select(F.col("customer_id").alias("id"))
    best = scored.groupBy("team", "id").agg(F.max("prediction").alias("score")).join(known, "id", "left_semi")
    return rank_correlation(materialize(best, "team-scores"))


def leaderboard_significance_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether every two scored teams' ROC areas differ by more than chance."""
    pairs = probability_pairs(scorable_pairs(prepare(load(spark, root, [RANKING])), RANKING), RANKING)
    best = pairs.groupBy("team", "id", "label").agg(F.max("score").alias("score"))
    return auc_differences(materialize(best, "scored-pairs"))


TEAM_SCORE_CORRELATION_SQL = """
WITH best AS (
  SELECT split_part(file_path, '/', 2) AS team, customer_id AS id, max(adoption_probability) AS score
  FROM submission_rows
  WHERE file_path = 'submissions/' || split_part(file_path, '/', 2) || '/product_recommendation.csv'
    AND split_part(file_path, '/', 2) <> '' AND NOT starts_with(split_part(file_path, '/', 2), '.')
    AND adoption_probability IS NOT NULL AND NOT isnan(adoption_probability)
    AND customer_id IN (SELECT customer_id FROM eval_customers WHERE customer_id IS NOT NULL)
  GROUP BY ALL),
shared AS (
  SELECT a.team AS team_a, b.team AS team_b, a.score AS score_a, b.score AS score_b
  FROM best a JOIN best b ON a.id = b.id AND a.team < b.team),
ranked AS (
  SELECT team_a, team_b,
    rank() OVER (PARTITION BY team_a, team_b ORDER BY score_a)
      + (count(*) OVER (PARTITION BY team_a, team_b, score_a) - 1) / 2.0 AS rank_a,
    rank() OVER (PARTITION BY team_a, team_b ORDER BY score_b)
      + (count(*) OVER (PARTITION BY team_a, team_b, score_b) - 1) / 2.0 AS rank_b
  FROM shared)
SELECT team_a, team_b, count(*) AS shared_customers,
  CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS rank_correlation
FROM ranked GROUP BY ALL
"""
