"""Pseudonymised copies of the customer and holdings extracts, safe to hand to contest teams.

The copies keep every row, every defect (repeats, nulls, case noise, orphan
keys) and every join path, so teams practise on data shaped like the real
extract, but no real id, name, email, phone or exact income leaves the bank:

- ids are replaced through one map built over the customer ids of both
  extracts, so a customer keeps one new id in both tables and an orphan
  holding still points to a customer that does not exist;
- names, email and phone become visibly fake placeholders drawn on the
  original id (a repeated customer gets the same placeholder each time) and
  city becomes blank; a missing value (null, or NaN in a score) stays missing;
- income is re-scaled into its observed range through 1000 equal-width bins
  with a little keyed jitter, and the credit score and satisfaction score into
  their integer ranges, which keeps their order and spread but not the values.

Dates, state, product type, balance and status are kept for the features
built from them.  The id map is a distinct and a bucketed numbering; each copy
then needs one shuffle join per replaced id, which adaptive execution splits
when a hot key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.columns import nan_to_null
from propensity.operators import defects, features, masking
from propensity.sources.files import materialize
from propensity.sources.tables import read_table

# Placeholder kind of each personal column of the customer extract.
CUSTOMER_PLACEHOLDERS = {"first_name": "first_name", "last_name": "last_name", "email": "email",
                         "phone": "phone", "city": "blank"}
# Published ranges of the re-scaled customer scores.
CREDIT_SCORE_RANGE = (300, 850)
SATISFACTION_RANGE = (1, 10)


def customer_id_map(customers: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """``(customer_id, new_customer_id)`` over every customer id seen in either extract."""
    ids = customers.select("customer_id").unionByName(products.select("customer_id"))
    return defects.id_map(ids, "customer_id", "C", "new_customer_id", seed)


def _replace_key(df: DataFrame, mapping: DataFrame, key: str, new: str) -> DataFrame:
    """``df`` with ``key`` replaced by its mapped value, in the original column order."""
    cols = df.columns
    joined = df.join(mapping, key, "left")
    return joined.select(*[F.col(new).alias(key) if c == key else F.col(c) for c in cols])


def shareable_customers(customers: DataFrame, mapping: DataFrame, seed: int = 42) -> DataFrame:
    """The customer extract with new ids, placeholder personal columns and re-scaled scores."""
    scores = ("annual_income", "credit_score", "customer_satisfaction_score")
    customers = customers.withColumns({c: nan_to_null(c) for c in scores})
    masked = masking.placeholder_columns(customers, "customer_id", CUSTOMER_PLACEHOLDERS, seed)
    row = customers.agg(*[f(c) for c in scores for f in (F.min, F.max)]).first()
    income, credit, satisfaction = [(row[2 * i], row[2 * i + 1]) for i in range(len(scores))]
    if income[0] is not None:
        masked = features.bin_to_range(masked, "annual_income", "customer_id", float(income[0]), float(income[1]),
                                       n_bins=1000, decimals=2, seed=seed, bounds=income)
    masked = features.bin_to_int(masked, "credit_score", *CREDIT_SCORE_RANGE, bounds=credit)
    masked = features.bin_to_int(masked, "customer_satisfaction_score", *SATISFACTION_RANGE, bounds=satisfaction)
    masked = masked.withColumns({c: F.col(c).cast("double") for c in scores})
    return _replace_key(masked, mapping, "customer_id", "new_customer_id")


def shareable_products(products: DataFrame, mapping: DataFrame, seed: int = 42) -> DataFrame:
    """The holdings extract with new account ids and the shared customer id map applied."""
    accounts = defects.id_map(products, "account_id", "A", "new_account_id", seed)
    out = _replace_key(products, accounts, "account_id", "new_account_id")
    return _replace_key(out, mapping, "customer_id", "new_customer_id")


def _map(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    customers = read_table(spark, root, "customers")
    products = read_table(spark, root, "products")
    return customers, products, materialize(customer_id_map(customers, products), "shareable_customer_id_map")


def shareable_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Pseudonymised customer extract, written as a table."""
    customers, _, mapping = _map(spark, root)
    return materialize(shareable_customers(customers, mapping), "shareable_customers")


def shareable_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Pseudonymised holdings extract, written as a table; its customer ids match the shareable customers."""
    _, products, mapping = _map(spark, root)
    return materialize(shareable_products(products, mapping), "shareable_products")
