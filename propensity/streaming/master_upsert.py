"""Keep the master table current as extract batches arrive, instead of rebuilding it.

A batch holds any rows of the customer, holdings and activity extracts and of
the training labels.  Only customers the batch touches are recomputed (from
all rows received so far, restricted to those ids); every other master row is
carried over unchanged, except that customers of a state whose training rate
moved get the new rate.  State rates are a per-state aggregate over all
labels, small enough to recompute per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators import cleaning, features
from propensity.plans.master import AS_OF, MASTER_COLUMNS, build_master
from propensity.sources.tables import SCHEMAS, typed
from propensity.streaming.state import commit, committed_batches, latest_version, store_batch, stored_rows

TABLES = ("customers", "products", "digital_activity", "train_labels")


def _touched_ids(batch: dict[str, DataFrame]) -> DataFrame:
    ids = None
    for t in TABLES:
        if t in batch:
            part = batch[t].select("customer_id").where(F.col("customer_id").isNotNull())
            ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def apply_batch(spark: SparkSession, root: str, batch_id: int, batch: dict[str, DataFrame],
                as_of: str = AS_OF) -> DataFrame:
    """Merge one batch into the stored master under ``root``; returns the master after it.

    Re-applying a committed batch does nothing; re-applying an uncommitted one
    (after a stop) overwrites its stored rows and redoes the same merge.
    """
    if batch_id in committed_batches(spark, root):
        return spark.read.parquet(latest_version(spark, root) + "/master")
    for t in TABLES:
        if t in batch:
            store_batch(batch[t], root, t, batch_id)
    raw = {t: stored_rows(spark, root, t, SCHEMAS[t], batch_id) for t in TABLES}
    customers_raw = typed(raw["customers"], "customers")
    customers = cleaning.clean_customers(customers_raw)
    rates = features.state_rates(customers, raw["train_labels"])
    touched = _touched_ids(batch)

    def only(df: DataFrame) -> DataFrame:
        return df.join(touched, "customer_id", "left_semi")

    fresh = build_master(
        only(customers),
        cleaning.clean_products(only(typed(raw["products"], "products")), customers_raw),
        cleaning.clean_digital(only(typed(raw["digital_activity"], "digital_activity")), customers_raw),
        raw["train_labels"], as_of, rates)
    previous = latest_version(spark, root)
    version = f"{root}/versions/v={batch_id}"
    if previous is None:
        merged = fresh
    else:
        old = spark.read.parquet(previous + "/master")
        old_rates = spark.read.parquet(previous + "/rates")
        moved = (old_rates.alias("o").join(rates.alias("n"), "state", "full")
                 .where(~F.col("o.state_adopt_rate").eqNullSafe(F.col("n.state_adopt_rate"))).select("state"))
        kept = old.join(touched, "customer_id", "left_anti")
        refreshed = (kept.join(moved.withColumn("_moved", F.lit(True)), "state", "left")
                     .join(rates.withColumnRenamed("state_adopt_rate", "_new_rate"), "state", "left")
                     .withColumn("state_adopt_rate", F.when(F.col("_moved"), F.col("_new_rate"))
                                 .otherwise(F.col("state_adopt_rate"))))
        merged = refreshed.select(*MASTER_COLUMNS).unionByName(fresh)
    merged.write.mode("overwrite").parquet(version + "/master")
    rates.write.mode("overwrite").parquet(version + "/rates")
    commit(spark, root, batch_id, version)
    return spark.read.parquet(version + "/master")


def run_batches(spark: SparkSession, root: str, batches: list[dict[str, DataFrame]], as_of: str = AS_OF) -> DataFrame:
    """Apply batches in order (skipping committed ones); returns the final master."""
    out = None
    for i, batch in enumerate(batches):
        out = apply_batch(spark, root, i, batch, as_of)
    return out
