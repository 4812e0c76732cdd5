"""Per-customer holdings features in one fused aggregate.

Statistics, recency, active-account figures, the per-type pivot, ownership
flags and product diversity are all conditional aggregates of a single
``groupBy(customer_id)``, which Spark plans as a partial (map-side) and a final
hash aggregate.  Column pruning drops the aggregates a caller does not select.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six expected product types, in the order of the output columns.
PRODUCT_TYPES = ("checking", "savings", "credit_card", "mortgage", "investment", "auto_loan")

STATS_COLUMNS = ["num_products", "avg_balance", "total_balance", "max_balance", "min_balance", "std_balance"]
ACTIVE_COLUMNS = ["num_active", "active_balance", "avg_active_balance"]


def holdings_summary(products: DataFrame, as_of: str, types: Sequence[str] = PRODUCT_TYPES) -> DataFrame:
    """One row per customer with at least one (clean) holdings row.

    Null conventions: a sum of only missing balances is 0; with no active row
    the active figures are null; when every type is null the per-type counts
    are null but the flags are 0; a null status counts as not active.
    """
    balance = F.col("balance")
    ptype = F.col("product_type")
    active = F.col("status") == "active"
    n_active = F.count_if(F.coalesce(active, F.lit(False)))
    any_active = n_active > 0
    any_type = F.count(ptype) > 0
    aggs = [
        F.count(F.lit(1)).alias("num_products"),
        F.avg(balance).alias("avg_balance"),
        F.coalesce(F.sum(balance), F.lit(0.0)).alias("total_balance"),
        F.max(balance).alias("max_balance"),
        F.min(balance).alias("min_balance"),
        F.stddev_samp(balance).alias("std_balance"),
        F.datediff(F.lit(as_of).cast("date"), F.max("open_date")).alias("days_since_last_product"),
        F.when(any_active, n_active).alias("num_active"),
        F.when(any_active, F.coalesce(F.sum(F.when(active, balance)), F.lit(0.0))).alias("active_balance"),
        F.avg(F.when(active, balance)).alias("avg_active_balance"),
    ]
    aggs += [F.when(any_type, F.count_if(F.coalesce(ptype == t, F.lit(False)))).alias(f"cnt_{t}") for t in types]
    aggs += [F.max(F.when(ptype == t, 1).otherwise(0)).cast("int").alias(f"has_{t}") for t in types]
    # Distinct types held: the six known ones from their counts, plus any other spelling; only those other
    # values are gathered, so the per-customer set stays empty on clean data.
    known = sum((F.count_if(F.coalesce(ptype == t, F.lit(False))) > 0).cast("int") for t in types)
    others = F.size(F.collect_set(F.when(~ptype.isin(*types), ptype)))
    aggs.append((known + others).cast("int").alias("product_diversity"))
    summary = products.groupBy("customer_id").agg(*aggs)
    closed = F.lit(1.0) - F.coalesce(F.col("num_active"), F.lit(0)) / F.greatest(F.col("num_products"), F.lit(1))
    return summary.withColumn("closed_ratio", closed)


def holdings_stats(summary: DataFrame) -> DataFrame:
    return summary.select("customer_id", *STATS_COLUMNS)


def holdings_recency(summary: DataFrame) -> DataFrame:
    return summary.select("customer_id", "days_since_last_product")


def active_holdings(summary: DataFrame) -> DataFrame:
    return summary.select("customer_id", *ACTIVE_COLUMNS, "closed_ratio")


def holdings_pivot(summary: DataFrame, types: Sequence[str] = PRODUCT_TYPES) -> DataFrame:
    return summary.select("customer_id", *[f"cnt_{t}" for t in types], "product_diversity")


def ownership_flags(summary: DataFrame, types: Sequence[str] = PRODUCT_TYPES) -> DataFrame:
    return summary.select("customer_id", *[f"has_{t}" for t in types])
