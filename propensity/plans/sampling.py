"""Cohort splits, dirty stress copies and the files of a contest round, as jobs over the customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators import defects, splits
from propensity.plans.master import clean_tables
from propensity.session import named_dir, table_dir
from propensity.sources.files import materialize, read_csv, write_csv, write_table
from propensity.sources.tables import SCHEMAS, read_table

LABEL = "adopted_new_product"
SEED = 42


def known_labels(spark: SparkSession, root: str) -> DataFrame:
    """(customer_id, adopted_new_product) from the training labels or else from the answer key."""
    return splits.first_label("customer_id", LABEL, read_table(spark, root, "train_labels"),
                              read_table(spark, root, "adoption_answers"))


def entity_split_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """70/30 split of the distinct customers, labelled where a label is known; returns the cohorts.

    Writes ``train_labels``, ``eval_ids`` (without labels) and ``answer_key`` as
    Parquet tables below ``out``, by default ``named_dir(spark, "entity_split")``.
    """
    out = out or named_dir(spark, "entity_split")
    ids = read_table(spark, root, "customers").select("customer_id").where("customer_id is not null").distinct()
    labelled = materialize(ids.join(known_labels(spark, root), "customer_id", "left"), "labelled_customers")
    result = splits.entity_split(labelled, "customer_id", 0.3, SEED, label=LABEL)
    write_table(result.train, f"{out}/train_labels")
    write_table(result.eval_ids, f"{out}/eval_ids")
    write_table(result.answer_key, f"{out}/answer_key")
    return materialize(result.assignment, "split_assignment")


def three_way_split_job(spark: SparkSession, root: str) -> DataFrame:
    """80/10/10 split of the training labels into train, eval and test."""
    labels = read_table(spark, root, "train_labels").select("customer_id")
    return splits.three_way_split(labels, "customer_id", 0.2, SEED).select("customer_id", "part")


def inject_defects_job(spark: SparkSession, root: str) -> DataFrame:
    """Dirty stress copy of the cleaned customers, written as a new table."""
    customers = materialize(clean_tables(spark, root).customers, "clean_customers_for_defects")
    return materialize(defects.dirty_customers(customers, SEED), "dirty_customers")


def contest_pack_build_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the files of a new contest round below ``out``; returns file_name, rows and orphan_rows of each.

    The three extracts are the cleaned tables with new defects, so they need
    cleaning again.  All labelled customers are split into train.csv, eval.csv
    (ids only) and answer_key.csv.  The report is taken from the written files.
    """
    out = (out or table_dir(spark, "contest_pack")).rstrip("/")
    clean = clean_tables(spark, root)
    labels = splits.entity_split(materialize(known_labels(spark, root), "contest_labels"), "customer_id", 0.3, SEED, label=LABEL)
    files = {
        "customers.csv": ("customers", defects.dirty_customers(materialize(clean.customers, "contest_customers"), SEED)),
        "products.csv": ("products", defects.dirty_products(materialize(clean.products, "contest_products"), SEED)),
        "digital_activity.csv": ("digital_activity", defects.dirty_digital(materialize(clean.digital, "contest_digital"), SEED)),
        "train.csv": ("train_labels", labels.train),
        "eval.csv": ("eval_customers", labels.eval_ids),
        "answer_key.csv": ("adoption_answers", labels.answer_key),
    }
    written = None
    for name, (table, df) in files.items():
        ids = read_csv(spark, write_csv(df, f"{out}/{name}"), SCHEMAS[table]).select(F.lit(name).alias("file_name"), "customer_id")
        written = ids if written is None else written.unionByName(ids)
    counts = written.groupBy("file_name", "customer_id").agg(F.count("*").alias("n"))
    known = counts.where("file_name = 'customers.csv'").select("customer_id", F.lit(True).alias("known"))
    return counts.join(known, "customer_id", "left").groupBy("file_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("n"))).alias("orphan_rows"))
