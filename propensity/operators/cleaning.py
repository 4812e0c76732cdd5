"""Cleaning operators: normalise categories, drop orphans, keep one row per key.

De-duplication is a hash aggregate of ``min(struct(other columns))``: it keeps
the row that sorts first by the other columns (nulls first), has a map-side
partial phase, and so never gathers a repeated key's rows in one task the way
a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.columns import normalize_text


def normalize_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip Unicode white space and lower-case the given text columns."""
    return df.withColumns({c: normalize_text(c) for c in cols})


def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (default: the other columns in table order)."""
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys]
    extra = [c for c in rest if c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + extra])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + extra]).select(
        *df.columns)


def known_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null parent keys, the right side of orphan checks."""
    return parent.select(key).where(F.col(key).isNotNull()).distinct()


def drop_orphans(child: DataFrame, parent: DataFrame, key: str = "customer_id") -> DataFrame:
    """Child rows whose key equals some parent key exactly (a left-semi join)."""
    return child.join(known_keys(parent, key), on=key, how="left_semi")


def orphans(child: DataFrame, parent: DataFrame, key: str = "customer_id") -> DataFrame:
    """Child rows whose key matches no parent key (a left-anti join)."""
    return child.join(known_keys(parent, key), on=key, how="left_anti")


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer: state normalised, first row kept by the other columns."""
    return dedupe_first(normalize_columns(customers, ["state"]), ["customer_id"])


def normalize_products(products: DataFrame) -> DataFrame:
    """Normalised holdings, orphans included."""
    return normalize_columns(products, ["product_type", "status"])


def clean_products(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Normalised holdings of known customers; repeated rows and accounts are kept."""
    return drop_orphans(normalize_products(products), customers).select(*products.columns)


def clean_digital(digital: DataFrame, customers: DataFrame) -> DataFrame:
    """One normalised activity row per known customer.

    Rows are combined per customer before they are shuffled for the orphan check.
    """
    first = dedupe_first(normalize_columns(digital, ["preferred_channel"]), ["customer_id"])
    return drop_orphans(first, customers).select(*digital.columns)


def fill_missing(df: DataFrame, numeric: Sequence[str], text: Sequence[str] = (), number: float = 0.0,
                 token: str = "unknown") -> DataFrame:
    """Constant imputation: ``number`` for numeric columns, ``token`` for text columns."""
    fills = {c: F.coalesce(F.col(c), F.lit(number)) for c in numeric}
    fills.update({c: F.coalesce(F.col(c), F.lit(token)) for c in text})
    return df.withColumns(fills)


def project_columns(df: DataFrame, wanted: Sequence[str], rename: dict[str, str] | None = None,
                    prefix: str = "") -> DataFrame:
    """The wanted columns that exist, in the order asked, renamed and then prefixed."""
    rename = rename or {}
    present = [c for c in wanted if c in df.columns]
    return df.select(*[F.col(c).alias(prefix + rename.get(c, c)) for c in present])


def append_tables(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from a table is null there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
