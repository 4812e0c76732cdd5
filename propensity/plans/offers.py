"""What to offer customers next, from what similar customers hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.cleaning import known_keys
from propensity.operators.holdings import PRODUCT_TYPES
from propensity.plans.master import _CLEAN_SQL, ownership_flags_job
from propensity.sources.files import materialize
from propensity.sources.tables import read_table

ALL_TYPES = 2 ** len(PRODUCT_TYPES) - 1


def held_sets(customers: DataFrame, flags: DataFrame) -> DataFrame:
    """(customer_id, held): the product types of every distinct customer as bits, 0 without products."""
    bits = sum((F.col(f"has_{t}") * 2**i for i, t in enumerate(PRODUCT_TYPES)), F.lit(0))
    held = flags.select("customer_id", bits.alias("held"))
    return known_keys(customers, "customer_id").join(held, "customer_id", "left").fillna(0, ["held"])


def best_offers(population: DataFrame) -> DataFrame:
    """(held, product_type, share) for every set of types that lacks one.

    ``share`` is the share of customers with the type among those who hold at
    least the set.  Everything after the first count has at most 64 rows per set.
    """
    counts = population.groupBy("held").agg(F.count("*").alias("n"))
    every = F.sequence(F.lit(0), F.lit(ALL_TYPES))
    inside = F.filter(every, lambda s: s.bitwiseAND(F.col("held")) == s)
    holders = counts.select(F.explode(inside).alias("held"), "n").groupBy("held").agg(F.sum("n").alias("holders"))
    types = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(t).alias("product_type")) for i, t in enumerate(PRODUCT_TYPES)])
    sets = population.sparkSession.range(ALL_TYPES).select(F.col("id").cast("int").alias("held"))
    missing = sets.select("held", F.inline(types)).withColumn("more", F.expr("held | shiftleft(1, place)"))
    missing = missing.where("more != held").join(holders, "held", "left")
    richer = holders.select(F.col("held").alias("more"), F.col("holders").alias("with_type"))
    share = F.coalesce(F.try_divide("with_type", "holders"), F.lit(0.0))
    shares = missing.join(richer, "more", "left").withColumn("share", share)
    best = F.max_by(F.struct("product_type", "share"), F.struct("share", -F.col("place"))).alias("best")
    return shares.groupBy("held").agg(best).select("held", "best.product_type", "best.share")


def next_product_offer_job(spark: SparkSession, root: str) -> DataFrame:
    """The product to offer each eval customer: the missing type most common among holders of the same products."""
    customers = read_table(spark, root, "customers")
    population = materialize(held_sets(customers, ownership_flags_job(spark, root)), "held_sets")
    wanted = known_keys(read_table(spark, root, "eval_customers"), "customer_id")
    wanted = wanted.join(population, "customer_id", "left").fillna(0, ["held"])
    offers = wanted.join(best_offers(population), "held").select("customer_id", "product_type", "share")
    return materialize(offers, "next_product_offers")


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEXT_PRODUCT_OFFER_SQL = _CLEAN_SQL + """, types(place, product_type) AS (VALUES (0, 'checking'), (1, 'savings'),
  (2, 'credit_card'), (3, 'mortgage'), (4, 'investment'), (5, 'auto_loan')),
holds AS (SELECT customer_id, unnest([has_checking, has_savings, has_credit_card, has_mortgage, has_investment,
    has_auto_loan]) AS has, unnest(range(6)) AS place FROM holdings_full),
people AS (SELECT c.customer_id, coalesce(list_sort(list(h.place) FILTER (WHERE h.has = 1)), []) AS held
  FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN holds h USING (customer_id) GROUP BY c.customer_id),
wanted AS (SELECT e.customer_id, coalesce(p.held, []) AS held FROM eval_customers e LEFT JOIN people p USING (customer_id)),
shares AS (SELECT w.held, t.place, t.product_type, avg(CASE WHEN list_contains(p.held, t.place) THEN 1.0 ELSE 0.0 END) AS share
  FROM (SELECT DISTINCT held FROM wanted) w JOIN people p ON list_has_all(p.held, w.held)
  JOIN types t ON NOT list_contains(w.held, t.place) GROUP BY ALL)
SELECT customer_id, product_type, share FROM wanted JOIN (
  SELECT *, row_number() OVER (PARTITION BY held ORDER BY share DESC, place) AS best FROM shares) USING (held) WHERE best = 1"""
