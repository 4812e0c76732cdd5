"""Declared schemas of the bank extracts and typed loaders.

Schemas are declared, never inferred, so a drifting extract fails loudly
instead of silently changing a column's type.  Columns that the source
declares as integers (scores, counts) are doubles: nulls and outliers make them
fractional.  Dates arrive as text and are parsed by :func:`typed_customers` and
friends, turning malformed dates and NaN into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.functions.columns import nan_to_null, parse_iso_date

S, D, I = T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("city", S),
        ("state", S), ("date_of_birth", S), ("account_open_date", S), ("annual_income", D),
        ("credit_score", D), ("customer_satisfaction_score", D),
    ),
    "products": _schema(
        ("account_id", S), ("customer_id", S), ("product_type", S), ("balance", D), ("open_date", S), ("status", S),
    ),
    "digital_activity": _schema(
        ("customer_id", S), ("avg_monthly_logins", D), ("mobile_app_sessions_30d", D),
        ("online_transactions_30d", D), ("preferred_channel", S),
    ),
    "train_labels": _schema(("customer_id", S), ("adopted_new_product", I)),
    "eval_customers": _schema(("customer_id", S)),
    "adoption_answers": _schema(("customer_id", S), ("adopted_new_product", I)),
    "fraud_answers": _schema(("transaction_id", S), ("is_fraud", I)),
    "cashflow_answers": _schema(("business_id", S), ("cashflow_shortfall_amount", D), ("shortfall_flag", I)),
    "loan_answers": _schema(("loan_id", S), ("days_to_early_default", D), ("default_flag", I)),
    "transactions": _schema(
        ("transaction_id", S), ("merchant_category", S), ("entry_mode", S), ("amount", D), ("km_from_home", D),
        ("minutes_since_previous", D), ("declines_24h", D), ("card_age_days", D),
    ),
    "businesses": _schema(
        ("business_id", S), ("industry", S), ("monthly_revenue", D), ("monthly_costs", D), ("overdue_payables", D),
        ("cash_balance", D), ("late_invoice_share", D), ("years_trading", D),
    ),
    "loans": _schema(
        ("loan_id", S), ("purpose", S), ("loan_amount", D), ("interest_rate", D), ("term_months", D),
        ("debt_to_income", D), ("borrower_credit_score", D), ("part_payments_12m", D),
    ),
    "submission_files": _schema(
        ("file_path", S), ("team", S), ("file_name", S), ("header", T.ArrayType(S, True)),
        ("modified_at", T.TimestampType()),
    ),
    "submission_rows": _schema(
        ("team", S), ("file_path", S), ("ingested_at", T.TimestampType()),
        ("customer_id", S), ("adoption_probability", D),
        ("transaction_id", S), ("fraud_probability", D),
        ("business_id", S), ("predicted_shortfall_amount", D), ("predicted_shortfall_flag", D),
        ("loan_id", S), ("predicted_days_to_default", D), ("predicted_default_flag", D),
    ),
}

# Text date columns of each extract, parsed into DateType by the typed loaders.
DATE_COLUMNS = {
    "customers": ("date_of_birth", "account_open_date"),
    "products": ("open_date",),
    "digital_activity": (),
}

RAW_EXTRACTS = ("customers", "products", "digital_activity")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Apply the typing rules of an extract: dates parsed, NaN doubles as null.

    Text columns keep their case and blanks; repeated rows are kept.
    """
    dates = set(DATE_COLUMNS.get(name, ()))
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in dates:
            cols.append(parse_iso_date(field.name).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an extract with its declared schema and apply :func:`typed`."""
    return typed(read_table(spark, root, name), name)
