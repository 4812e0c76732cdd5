"""Campaign ranking and its summaries.

One team's product-recommendation scores are kept for eval customers, numbered
1..n by probability (descending, nulls last, ties by customer id) with the
exact bucketed ranking of :mod:`propensity.operators.ordering`, joined to
their master features and written.  Every summary reads the written ranking,
so ranks are global and never renumbered by a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.columns import nan_to_null
from propensity.operators.ordering import asc, desc, exact_quantiles, global_positions
from propensity.plans.master import _CLEAN_SQL, AS_OF, MASTER_COLUMNS, master_from_root
from propensity.sources.files import materialize, write_csv
from propensity.sources.tables import read_table
from propensity.session import table_dir

TEAM = "team_lighthouse"

FILTER_COLUMNS = [
    "campaign_rank", "customer_id", "adoption_probability", "state", "annual_income", "credit_score", "num_products",
    "product_diversity", "avg_monthly_logins", "total_digital_activity", "high_value", "has_checking", "has_savings",
    "has_credit_card", "has_mortgage", "has_investment", "has_auto_loan",
]
FLAG_COLUMNS = ["has_checking", "has_savings", "has_credit_card", "has_mortgage", "has_investment", "has_auto_loan"]


def team_scores(rows: DataFrame, team: str, challenge: str = "product_recommendation") -> DataFrame:
    """(customer_id, adoption_probability) of one team's file; NaN is null, repeats kept."""
    path = f"submissions/{team}/{challenge}.csv"
    return rows.where((F.col("team") == team) & (F.col("file_path") == path)).select(
        "customer_id", nan_to_null("adoption_probability").alias("adoption_probability"))


def rank_campaign(scores: DataFrame, eval_ids: DataFrame, master: DataFrame, buckets: int | None = None) -> DataFrame:
    """Scores of eval customers ranked 1..n and joined to their master row."""
    kept = scores.join(eval_ids.select("customer_id").distinct(), "customer_id", "left_semi")
    ranked = global_positions(kept, [desc("adoption_probability"), asc("customer_id")], rank_col="campaign_rank",
                              buckets=buckets)
    out = ranked.join(master, "customer_id", "left")
    return out.select("campaign_rank", "adoption_probability", *MASTER_COLUMNS)


def campaign_ranking(spark: SparkSession, root: str, team: str = TEAM, as_of: str = AS_OF,
                     buckets: int | None = None) -> DataFrame:
    """Build and write the ranked campaign table of ``team``; returns the written table."""
    scores = team_scores(read_table(spark, root, "submission_rows"), team)
    eval_ids = read_table(spark, root, "eval_customers")
    ranked = rank_campaign(scores, eval_ids, master_from_root(spark, root, as_of, only=eval_ids), buckets)
    return materialize(ranked, "campaign_ranking")


def campaign_filter(ranked: DataFrame, min_prob: float = 0.5, states: Sequence[str] | None = None,
                    high_value_only: bool = False, limit: int | None = 250) -> DataFrame:
    """Targets: probability at least ``min_prob``, optional states and high-value cut, then the best ``limit`` ranks."""
    cond = F.col("adoption_probability") >= min_prob
    if states:
        cond = cond & F.col("state").isin(list(states))
    if high_value_only:
        cond = cond & (F.col("high_value") == 1)
    picked = ranked.where(cond).select(*FILTER_COLUMNS)
    return picked.orderBy("campaign_rank").limit(limit) if limit is not None else picked


def campaign_kpis(ranked: DataFrame, filtered: DataFrame, approximate: bool = False) -> DataFrame:
    """One row of headline numbers; the exact median comes from a distributed rank lookup."""
    prob = F.col("adoption_probability")
    n_filtered = filtered.count()
    if approximate:
        median = F.percentile_approx(prob, 0.5, 10000).cast("double")
    else:
        (m,) = exact_quantiles(ranked, "adoption_probability", [0.5])
        median = F.lit(m).cast("double")
    return ranked.agg(
        F.count(F.lit(1)).alias("eval_customers"),
        F.lit(n_filtered).cast("long").alias("filtered_customers"),
        F.avg(prob).alias("avg_probability"),
        median.alias("median_probability"),
        F.avg("high_value").alias("high_value_share"),
        F.avg(F.when(F.col("campaign_rank") <= 100, prob)).alias("top100_avg_probability"),
        F.avg(F.when(F.col("campaign_rank") <= 500, prob)).alias("top500_avg_probability"),
    )


def segment_summary(filtered: DataFrame, n: int = 15) -> DataFrame:
    """Per-state figures of the filtered rows; the ``n`` states with the best mean probability."""
    grouped = filtered.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("adoption_probability").alias("avg_probability"),
        F.avg("annual_income").alias("avg_income"),
        F.avg("credit_score").alias("avg_credit_score"),
    )
    order = [F.col("avg_probability").desc_nulls_last(), F.col("state").asc_nulls_last()]
    top = grouped.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "*")


def cohort_comparison(ranked: DataFrame, cuts: Sequence[int] = (100, 500)) -> DataFrame:
    """Nested cohorts Top k ... and All Eval on probability, income and high-value share, in one aggregate."""
    segments = [(f"Top {k}", F.col("campaign_rank") <= k) for k in cuts] + [("All Eval", F.lit(True))]
    aggs = []
    for i, (_, cond) in enumerate(segments):
        aggs += [F.avg(F.when(cond, F.col("adoption_probability"))).alias(f"p{i}"),
                 F.avg(F.when(cond, F.col("annual_income"))).alias(f"i{i}"),
                 F.avg(F.when(cond, F.col("high_value"))).alias(f"h{i}")]
    wide = ranked.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(f"p{i}").alias("avg_probability"),
                              F.col(f"i{i}").alias("avg_income"), F.col(f"h{i}").alias("high_value_share"))
                     for i, (name, _) in enumerate(segments)])
    return wide.select(F.inline(rows))


def product_mix(ranked: DataFrame, k: int = 100) -> DataFrame:
    """Share of the top ``k`` holding each product type, ordered by share."""
    top = ranked.where(F.col("campaign_rank") <= k)
    wide = top.agg(*[F.avg(c).alias(c) for c in FLAG_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("product_flag"), F.col(c).cast("double").alias("share_of_top_100"))
                     for c in FLAG_COLUMNS])
    long = wide.select(F.inline(rows))
    order = Window.orderBy(F.col("share_of_top_100").desc_nulls_last(), F.col("product_flag"))
    return long.select("*", F.row_number().over(order).cast("int").alias("position"))


def top_k_by_state(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ranks of each state (null state its own group).

    ``row_number() <= k`` over a state window is planned with a per-partition
    group limit before the shuffle, so a large state ships at most ``k`` rows
    per map task.
    """
    w = Window.partitionBy("state").orderBy("campaign_rank")
    return (ranked.select("state", "campaign_rank", "customer_id", "adoption_probability")
            .withColumn("state_rank", F.row_number().over(w).cast("int"))
            .where(F.col("state_rank") <= k)
            .select("state", "state_rank", "campaign_rank", "customer_id", "adoption_probability"))


def distinct_states(ranked: DataFrame) -> DataFrame:
    """Sorted distinct non-null states with their 1-based position (a category-sized table)."""
    states = ranked.select("state").where(F.col("state").isNotNull()).distinct()
    return states.select("state", F.row_number().over(Window.orderBy("state")).cast("int").alias("ordinal"))


def submission_export(ranked: DataFrame, path: str) -> DataFrame:
    """Write (customer_id, adoption_probability) as headered CSV and return the same rows in rank order.

    The sorted output is range-partitioned, so part files follow rank order;
    reading them back would not keep it.
    """
    out = ranked.orderBy("campaign_rank").select("customer_id", "adoption_probability")
    write_csv(out, path)
    return out


# ---------------------------------------------------------------- jobs (spark, root)

def campaign_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ranking(spark, root)


def campaign_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_filter(campaign_ranking(spark, root))


def campaign_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    ranked = campaign_ranking(spark, root)
    return campaign_kpis(ranked, campaign_filter(ranked))


def approx_campaign_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    ranked = campaign_ranking(spark, root)
    return campaign_kpis(ranked, campaign_filter(ranked), approximate=True)


def segment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_summary(campaign_filter(campaign_ranking(spark, root)))


def cohort_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_comparison(campaign_ranking(spark, root))


def product_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return product_mix(campaign_ranking(spark, root))


def top_k_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k_by_state(campaign_ranking(spark, root))


def distinct_states_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_states(campaign_ranking(spark, root))


def submission_export_job(spark: SparkSession, root: str) -> DataFrame:
    ranked = campaign_ranking(spark, root)
    return submission_export(ranked, table_dir(spark, "submission_csv"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RANKED_SQL = _CLEAN_SQL + """, scores AS (
  SELECT customer_id,
    CASE WHEN isnan(adoption_probability) THEN NULL ELSE adoption_probability END AS adoption_probability
  FROM submission_rows WHERE team = 'team_lighthouse'
    AND file_path = 'submissions/team_lighthouse/product_recommendation.csv'
    AND customer_id IN (SELECT customer_id FROM eval_customers)),
ranked AS (
  SELECT row_number() OVER (ORDER BY s.adoption_probability DESC NULLS LAST, s.customer_id) AS campaign_rank,
    s.adoption_probability, s.customer_id, m.* EXCLUDE (customer_id)
  FROM scores s LEFT JOIN master m USING (customer_id)),
filtered AS (
  SELECT campaign_rank, customer_id, adoption_probability, state, annual_income, credit_score, num_products,
    product_diversity, avg_monthly_logins, total_digital_activity, high_value, has_checking, has_savings,
    has_credit_card, has_mortgage, has_investment, has_auto_loan
  FROM ranked WHERE adoption_probability >= 0.5 ORDER BY campaign_rank LIMIT 250)
"""

CAMPAIGN_RANKING_SQL = _RANKED_SQL + "SELECT * FROM ranked"
CAMPAIGN_FILTER_SQL = _RANKED_SQL + "SELECT * FROM filtered"
CAMPAIGN_KPIS_SQL = _RANKED_SQL + """SELECT count(*) AS eval_customers,
  (SELECT count(*) FROM filtered) AS filtered_customers, avg(adoption_probability) AS avg_probability,
  quantile_cont(adoption_probability, 0.5) AS median_probability, avg(high_value) AS high_value_share,
  avg(adoption_probability) FILTER (WHERE campaign_rank <= 100) AS top100_avg_probability,
  avg(adoption_probability) FILTER (WHERE campaign_rank <= 500) AS top500_avg_probability FROM ranked"""
SEGMENT_SUMMARY_SQL = _RANKED_SQL + """SELECT CAST(row_number() OVER (ORDER BY avg_probability DESC NULLS LAST,
  state ASC NULLS LAST) AS INTEGER) AS position, * FROM (
  SELECT state, count(*) AS customers, avg(adoption_probability) AS avg_probability, avg(annual_income) AS avg_income,
    avg(credit_score) AS avg_credit_score FROM filtered GROUP BY state
  ORDER BY avg_probability DESC NULLS LAST, state ASC NULLS LAST LIMIT 15)"""
COHORT_COMPARISON_SQL = _RANKED_SQL + """SELECT 'Top 100' AS segment, avg(adoption_probability) AS avg_probability,
  avg(annual_income) AS avg_income, avg(high_value) AS high_value_share FROM ranked WHERE campaign_rank <= 100
UNION ALL SELECT 'Top 500', avg(adoption_probability), avg(annual_income), avg(high_value) FROM ranked
  WHERE campaign_rank <= 500
UNION ALL SELECT 'All Eval', avg(adoption_probability), avg(annual_income), avg(high_value) FROM ranked"""
PRODUCT_MIX_SQL = _RANKED_SQL + """, shares AS (
  SELECT 'has_checking' AS product_flag, avg(has_checking)::DOUBLE AS share_of_top_100 FROM ranked WHERE campaign_rank <= 100
  UNION ALL SELECT 'has_savings', avg(has_savings) FROM ranked WHERE campaign_rank <= 100
  UNION ALL SELECT 'has_credit_card', avg(has_credit_card) FROM ranked WHERE campaign_rank <= 100
  UNION ALL SELECT 'has_mortgage', avg(has_mortgage) FROM ranked WHERE campaign_rank <= 100
  UNION ALL SELECT 'has_investment', avg(has_investment) FROM ranked WHERE campaign_rank <= 100
  UNION ALL SELECT 'has_auto_loan', avg(has_auto_loan) FROM ranked WHERE campaign_rank <= 100)
SELECT product_flag, share_of_top_100,
  CAST(row_number() OVER (ORDER BY share_of_top_100 DESC NULLS LAST, product_flag) AS INTEGER) AS position FROM shares"""
TOP_K_BY_STATE_SQL = _RANKED_SQL + """SELECT state, state_rank, campaign_rank, customer_id, adoption_probability FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY campaign_rank) AS INTEGER) AS state_rank FROM ranked)
WHERE state_rank <= 10"""
DISTINCT_STATES_SQL = _RANKED_SQL + """SELECT state, CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT state FROM ranked WHERE state IS NOT NULL)"""
SUBMISSION_EXPORT_SQL = _RANKED_SQL + "SELECT customer_id, adoption_probability FROM ranked"


def campaign_lift(ranked: DataFrame, answers: DataFrame, bands: int = 10) -> DataFrame:
    """Adoption rate of the answered campaign rows per rank band (decile by default), and its lift over the overall rate.

    Bands are cut on the global campaign rank, so band b holds ranks
    (b - 1) * n / bands + 1 .. b * n / bands of the n ranked rows.
    """
    n = ranked.count()
    band = F.ceil(F.col("campaign_rank") * bands / F.lit(max(n, 1))).cast("int")
    scored = ranked.select("campaign_rank", "customer_id").join(answers, "customer_id", "inner")
    overall = scored.agg(F.avg("adopted_new_product")).first()[0]
    per = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("adopted_new_product").alias("adoption_rate"))
    lift = F.col("adoption_rate") / F.lit(overall) if overall else F.lit(None).cast("double")
    return per.withColumn("lift", lift)


def campaign_lift_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_lift(campaign_ranking(spark, root), read_table(spark, root, "adoption_answers"))


CAMPAIGN_LIFT_SQL = _RANKED_SQL + """, scored AS (
  SELECT r.campaign_rank, a.adopted_new_product FROM ranked r JOIN adoption_answers a USING (customer_id)),
n AS (SELECT count(*) AS n FROM ranked)
SELECT CAST(ceil(campaign_rank * 10 / n) AS INTEGER) AS band, count(*) AS customers,
  avg(adopted_new_product) AS adoption_rate,
  avg(adopted_new_product) / (SELECT avg(adopted_new_product) FROM scored) AS lift
FROM scored, n GROUP BY band"""
