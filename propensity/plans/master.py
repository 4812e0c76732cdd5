"""The customer master: dirty extracts to one 42-column feature row per customer.

Plan shape: the three extracts are read with declared schemas, typed and
normalised; products and activity are semi-joined to known customers; one
fused holdings aggregate and one activity projection are left-joined to the
de-duplicated customers on ``customer_id`` (all three sides come out of
aggregates hash-partitioned on that key, so the joins add no shuffle); the
state rate is a small per-state aggregate that AQE broadcasts when it is
small.  The job functions at the bottom take ``(spark, root)`` where ``root``
holds ``<table>.parquet`` folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.columns import floored_ratio, high_value
from propensity.operators import cleaning, features, holdings
from propensity.operators.holdings import PRODUCT_TYPES
from propensity.sources.files import materialize
from propensity.sources.tables import read_table, read_typed

AS_OF = "2026-01-01"

MASTER_COLUMNS = [
    "customer_id", "annual_income", "credit_score", "customer_satisfaction_score", "age", "tenure_years",
    "age_bucket", "state",
    "num_products", "avg_balance", "total_balance", "max_balance", "min_balance", "std_balance",
    "days_since_last_product", "num_active", "active_balance", "avg_active_balance",
    *[f"cnt_{t}" for t in PRODUCT_TYPES], *[f"has_{t}" for t in PRODUCT_TYPES], "product_diversity", "closed_ratio",
    "avg_monthly_logins", "mobile_app_sessions_30d", "online_transactions_30d", "total_digital_activity",
    "mobile_ratio", "channel_encoded",
    "income_per_product", "products_per_tenure", "high_value", "state_adopt_rate",
]

# The fifteen inputs of the starter propensity model, in model order.
MODEL_FEATURES = [
    "annual_income", "credit_score", "customer_satisfaction_score", "num_products", "avg_balance", "total_balance",
    "num_active", "has_mortgage", "has_credit_card", "has_investment", "has_auto_loan",
    "avg_monthly_logins", "mobile_app_sessions_30d", "online_transactions_30d", "channel_encoded",
]


@dataclass
class CleanTables:
    customers: DataFrame
    products: DataFrame
    holdings: DataFrame  # like products, with the rows of unknown customers
    digital: DataFrame


def clean_tables(spark: SparkSession, root: str) -> CleanTables:
    """Typed and cleaned customers, holdings and activity (lazy)."""
    customers_raw = read_typed(spark, root, "customers")
    products = read_typed(spark, root, "products")
    return CleanTables(
        customers=cleaning.clean_customers(customers_raw),
        products=cleaning.clean_products(products, customers_raw),
        holdings=cleaning.normalize_products(products),
        digital=cleaning.clean_digital(read_typed(spark, root, "digital_activity"), customers_raw),
    )


def build_master(customers: DataFrame, products: DataFrame, digital: DataFrame, train_labels: DataFrame,
                 as_of: str = AS_OF, rates: DataFrame | None = None) -> DataFrame:
    """The 42-column master from cleaned tables; holdings of unknown customers have no effect.

    Customers without clean holdings get null in every holdings and product-mix
    column; without activity, null in every activity column.  ``rates`` (state,
    state_adopt_rate) may be given when ``customers`` is only a subset.
    """
    demo = features.demographics(customers, as_of)
    summary = holdings.holdings_summary(products, as_of)
    activity = features.digital_features(digital)
    rates = rates if rates is not None else features.state_rates(customers, train_labels)
    base = customers.select("customer_id", "annual_income", "credit_score", "customer_satisfaction_score", "state")
    joined = (base.join(demo, "customer_id", "left")
              .join(summary, "customer_id", "left")
              .join(activity, "customer_id", "left"))
    with_rate = features.attach_state_rate(joined, rates)
    out = with_rate.withColumns({
        "income_per_product": floored_ratio("annual_income", "num_products", 1.0),
        "products_per_tenure": floored_ratio("num_products", "tenure_years", 0.1),
        "high_value": high_value("credit_score", "annual_income"),
    })
    return out.select(*MASTER_COLUMNS)


def master_from_root(spark: SparkSession, root: str, as_of: str = AS_OF, only: DataFrame | None = None) -> DataFrame:
    """The master table; with ``only`` (a frame of customer ids), just those customers' rows.

    A customer's row depends only on its own extract rows, except the state
    rate, which is always taken over all training customers.  Restricting the
    extracts by a semi-join before the aggregates saves the holdings work for
    every other customer, a rewrite Catalyst cannot make through the
    aggregates and outer joins by itself.
    """
    t = clean_tables(spark, root)
    labels = read_table(spark, root, "train_labels")
    if only is None:
        return build_master(t.customers, t.holdings, t.digital, labels, as_of)
    ids = only.select("customer_id").distinct()

    def keep(df: DataFrame) -> DataFrame:
        return df.join(ids, "customer_id", "left_semi")

    rates = features.state_rates(t.customers, labels)
    return build_master(keep(t.customers), keep(t.holdings), keep(t.digital), labels, as_of, rates)


def channel_labels(customers: DataFrame, digital: DataFrame) -> DataFrame:
    """Alphabetical 0-based channel codes fitted on all customers ('unknown' for none).

    Codes come from the distinct channel values, numbered by a window over
    that (category-sized) table and joined back.
    """
    chan = (customers.select("customer_id")
            .join(digital.select("customer_id", "preferred_channel"), "customer_id", "left")
            .select("customer_id", F.coalesce("preferred_channel", F.lit("unknown")).alias("channel")))
    codes = chan.select("channel").distinct().withColumn(
        "channel_code", (F.row_number().over(Window.orderBy("channel")) - 1).cast("int"))
    return chan.join(codes, "channel", "left").select("customer_id", "channel", "channel_code")


def model_features(customers: DataFrame, products: DataFrame, digital: DataFrame) -> DataFrame:
    """The fifteen starter features per customer as doubles, every missing value 0."""
    per_customer = products.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_products"),
        F.avg("balance").alias("avg_balance"),
        F.sum("balance").alias("total_balance"),
        F.count_if(F.coalesce(F.col("status") == "active", F.lit(False))).alias("num_active"),
        *[F.max(F.when(F.col("product_type") == t, 1).otherwise(0)).alias(f"has_{t}")
          for t in ("mortgage", "credit_card", "investment", "auto_loan")],
    )
    labels = channel_labels(customers, digital).select("customer_id", F.col("channel_code").alias("channel_encoded"))
    activity = digital.select("customer_id", *features.ACTIVITY_COUNTS)
    joined = (customers.select("customer_id", "annual_income", "credit_score", "customer_satisfaction_score")
              .join(per_customer, "customer_id", "left")
              .join(activity, "customer_id", "left")
              .join(labels, "customer_id", "left"))
    return joined.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                          for c in MODEL_FEATURES])


def standardize(df: DataFrame, fit_on: DataFrame, cols: list[str]) -> DataFrame:
    """Z-scores of ``cols`` from the mean and population deviation of ``fit_on`` (0 deviation becomes 1).

    The statistics are one aggregate row (two numbers per column) taken to the driver.
    """
    stats = fit_on.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m = stats[f"m_{c}"] or 0.0
        s = stats[f"s_{c}"] or 0.0
        out.append(((F.col(c) - F.lit(m)) / F.lit(s if s != 0 else 1.0)).alias(c))
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *out)


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Starter features of every customer standardised with training-customer statistics."""
    t = clean_tables(spark, root)
    feats = materialize(model_features(t.customers, t.holdings, t.digital), "model_features")
    train = feats.join(read_table(spark, root, "train_labels").select("customer_id"), "customer_id", "left_semi")
    return standardize(feats, train, MODEL_FEATURES)


# ---------------------------------------------------------------- jobs (spark, root)

def raw_table_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed customers, products and activity tables written as Parquet; returns typed customers."""
    written = {name: materialize(read_typed(spark, root, name), f"typed_{name}")
               for name in ("customers", "products", "digital_activity")}
    return written["customers"]


def clean_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return materialize(clean_tables(spark, root).customers, "clean_customers")


def clean_products_job(spark: SparkSession, root: str) -> DataFrame:
    return materialize(clean_tables(spark, root).products, "clean_products")


def clean_digital_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_tables(spark, root).digital


def customer_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    return features.demographics(clean_tables(spark, root).customers, AS_OF)


def digital_features_job(spark: SparkSession, root: str) -> DataFrame:
    return features.digital_features(clean_tables(spark, root).digital)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    """Holdings figures of known customers, combined per customer before the orphan check."""
    t = clean_tables(spark, root)
    return cleaning.drop_orphans(holdings.holdings_summary(t.holdings, AS_OF), read_typed(spark, root, "customers"))


def holdings_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return holdings.holdings_stats(_summary(spark, root))


def holdings_recency_job(spark: SparkSession, root: str) -> DataFrame:
    return holdings.holdings_recency(_summary(spark, root))


def active_holdings_job(spark: SparkSession, root: str) -> DataFrame:
    return holdings.active_holdings(_summary(spark, root))


def holdings_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return holdings.holdings_pivot(_summary(spark, root))


def ownership_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return holdings.ownership_flags(_summary(spark, root))


def state_adopt_rate_job(spark: SparkSession, root: str) -> DataFrame:
    customers = clean_tables(spark, root).customers
    rates = features.state_rates(customers, read_table(spark, root, "train_labels"))
    return features.attach_state_rate(customers.select("customer_id", "state"), rates).select(
        "customer_id", "state", "state_adopt_rate")


def equal_width_bins_job(spark: SparkSession, root: str) -> DataFrame:
    customers = clean_tables(spark, root).customers.select("customer_id", "annual_income")
    return features.equal_width_band(customers, "annual_income", 5, "income_band").select("customer_id", "income_band")


def percentile_flag_job(spark: SparkSession, root: str) -> DataFrame:
    customers = clean_tables(spark, root).customers.select("customer_id", "annual_income")
    return features.above_percentile(customers, "annual_income", 50.0, "income_above_median").select(
        "customer_id", "income_above_median")


def customer_master_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the master table; returns the written table."""
    return materialize(master_from_root(spark, root), "customer_master")


def attach_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    master = master_from_root(spark, root)
    labels = read_table(spark, root, "train_labels")
    return labels.join(master, "customer_id", "inner").select("adopted_new_product", *MASTER_COLUMNS)


def model_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = clean_tables(spark, root)
    return model_features(t.customers, t.holdings, t.digital)


def channel_label_encode_job(spark: SparkSession, root: str) -> DataFrame:
    t = clean_tables(spark, root)
    return channel_labels(t.customers, t.digital)


def standardize_features_job(spark: SparkSession, root: str) -> DataFrame:
    return standardized_features(spark, root).select("customer_id", *MODEL_FEATURES)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Reference statements over views named after the tables, used by the tests to
# check the Spark jobs.  They share one chain of cleaning steps.

_CLEAN_SQL = r"""
WITH cust_typed AS (
  SELECT customer_id, first_name, last_name, email, phone, city,
    lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state,
    CASE WHEN regexp_full_match(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date_of_birth,
    CASE WHEN regexp_full_match(regexp_replace(account_open_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(regexp_replace(account_open_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END
      AS account_open_date,
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
    CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END AS credit_score,
    CASE WHEN isnan(customer_satisfaction_score) THEN NULL ELSE customer_satisfaction_score END
      AS customer_satisfaction_score
  FROM customers),
clean_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
      email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, state NULLS FIRST, date_of_birth NULLS FIRST,
      account_open_date NULLS FIRST, annual_income NULLS FIRST, credit_score NULLS FIRST,
      customer_satisfaction_score NULLS FIRST) AS rn
    FROM cust_typed) WHERE rn = 1),
clean_products AS (
  SELECT account_id, customer_id,
    lower(regexp_replace(product_type, '^\s+|\s+$', '', 'g')) AS product_type,
    CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance,
    CASE WHEN regexp_full_match(regexp_replace(open_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(regexp_replace(open_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS open_date,
    lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
  FROM products WHERE customer_id IN (SELECT customer_id FROM customers)),
dig_typed AS (
  SELECT customer_id,
    CASE WHEN isnan(avg_monthly_logins) THEN NULL ELSE avg_monthly_logins END AS avg_monthly_logins,
    CASE WHEN isnan(mobile_app_sessions_30d) THEN NULL ELSE mobile_app_sessions_30d END AS mobile_app_sessions_30d,
    CASE WHEN isnan(online_transactions_30d) THEN NULL ELSE online_transactions_30d END AS online_transactions_30d,
    lower(regexp_replace(preferred_channel, '^\s+|\s+$', '', 'g')) AS preferred_channel
  FROM digital_activity WHERE customer_id IN (SELECT customer_id FROM customers)),
clean_digital AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY avg_monthly_logins NULLS FIRST,
      mobile_app_sessions_30d NULLS FIRST, online_transactions_30d NULLS FIRST, preferred_channel NULLS FIRST) AS rn
    FROM dig_typed) WHERE rn = 1),
holdings AS (
  SELECT customer_id, count(*) AS num_products, avg(balance) AS avg_balance,
    coalesce(sum(balance), 0) AS total_balance, max(balance) AS max_balance, min(balance) AS min_balance,
    stddev_samp(balance) AS std_balance,
    CAST(date_diff('day', max(open_date), DATE '2026-01-01') AS INTEGER) AS days_since_last_product,
    CASE WHEN count(*) FILTER (WHERE status = 'active') > 0 THEN count(*) FILTER (WHERE status = 'active') END
      AS num_active,
    CASE WHEN count(*) FILTER (WHERE status = 'active') > 0
      THEN coalesce(sum(balance) FILTER (WHERE status = 'active'), 0) END AS active_balance,
    avg(balance) FILTER (WHERE status = 'active') AS avg_active_balance,
    CASE WHEN count(product_type) > 0 THEN count(*) FILTER (WHERE product_type = 'checking') END AS cnt_checking,
    CASE WHEN count(product_type) > 0 THEN count(*) FILTER (WHERE product_type = 'savings') END AS cnt_savings,
    CASE WHEN count(product_type) > 0 THEN count(*) FILTER (WHERE product_type = 'credit_card') END AS cnt_credit_card,
    CASE WHEN count(product_type) > 0 THEN count(*) FILTER (WHERE product_type = 'mortgage') END AS cnt_mortgage,
    CASE WHEN count(product_type) > 0 THEN count(*) FILTER (WHERE product_type = 'investment') END AS cnt_investment,
    CASE WHEN count(product_type) > 0 THEN count(*) FILTER (WHERE product_type = 'auto_loan') END AS cnt_auto_loan,
    max(CASE WHEN product_type = 'checking' THEN 1 ELSE 0 END) AS has_checking,
    max(CASE WHEN product_type = 'savings' THEN 1 ELSE 0 END) AS has_savings,
    max(CASE WHEN product_type = 'credit_card' THEN 1 ELSE 0 END) AS has_credit_card,
    max(CASE WHEN product_type = 'mortgage' THEN 1 ELSE 0 END) AS has_mortgage,
    max(CASE WHEN product_type = 'investment' THEN 1 ELSE 0 END) AS has_investment,
    max(CASE WHEN product_type = 'auto_loan' THEN 1 ELSE 0 END) AS has_auto_loan,
    CAST(count(DISTINCT product_type) AS INTEGER) AS product_diversity
  FROM clean_products GROUP BY customer_id),
holdings_full AS (
  SELECT *, 1 - coalesce(num_active, 0) / greatest(num_products, 1) AS closed_ratio FROM holdings),
demo AS (
  SELECT customer_id, date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25 AS age,
    date_diff('day', account_open_date, DATE '2026-01-01') / 365.25 AS tenure_years FROM clean_customers),
demo_full AS (
  SELECT *, CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 40 THEN '26-40'
    WHEN age > 40 AND age <= 60 THEN '41-60' WHEN age > 60 AND age <= 999 THEN '60+' END AS age_bucket FROM demo),
activity AS (
  SELECT customer_id, avg_monthly_logins, mobile_app_sessions_30d, online_transactions_30d,
    coalesce(avg_monthly_logins, 0) + coalesce(mobile_app_sessions_30d, 0) + coalesce(online_transactions_30d, 0)
      AS total_digital_activity,
    CASE WHEN coalesce(avg_monthly_logins, 0) + coalesce(mobile_app_sessions_30d, 0)
      + coalesce(online_transactions_30d, 0) <> 0 THEN coalesce(mobile_app_sessions_30d, 0)
      / (coalesce(avg_monthly_logins, 0) + coalesce(mobile_app_sessions_30d, 0) + coalesce(online_transactions_30d, 0))
      END AS mobile_ratio,
    CAST(CASE preferred_channel WHEN 'branch' THEN 0 WHEN 'phone' THEN 1 WHEN 'online' THEN 2 WHEN 'mobile' THEN 3
      ELSE -1 END AS INTEGER) AS channel_encoded
  FROM clean_digital),
rates AS (
  SELECT c.state, avg(t.adopted_new_product) AS state_adopt_rate
  FROM clean_customers c JOIN train_labels t USING (customer_id) WHERE c.state IS NOT NULL GROUP BY c.state),
master AS (
  SELECT c.customer_id, c.annual_income, c.credit_score, c.customer_satisfaction_score, d.age, d.tenure_years,
    d.age_bucket, c.state, h.num_products, h.avg_balance, h.total_balance, h.max_balance, h.min_balance,
    h.std_balance, h.days_since_last_product, h.num_active, h.active_balance, h.avg_active_balance,
    h.cnt_checking, h.cnt_savings, h.cnt_credit_card, h.cnt_mortgage, h.cnt_investment, h.cnt_auto_loan,
    h.has_checking, h.has_savings, h.has_credit_card, h.has_mortgage, h.has_investment, h.has_auto_loan,
    h.product_diversity, h.closed_ratio, a.avg_monthly_logins, a.mobile_app_sessions_30d,
    a.online_transactions_30d, a.total_digital_activity, a.mobile_ratio, a.channel_encoded,
    c.annual_income / CASE WHEN h.num_products < 1 THEN 1 ELSE h.num_products END AS income_per_product,
    h.num_products / CASE WHEN d.tenure_years < 0.1 THEN 0.1 ELSE d.tenure_years END AS products_per_tenure,
    CASE WHEN c.credit_score > 700 AND c.annual_income > 75000 THEN 1 ELSE 0 END AS high_value,
    r.state_adopt_rate
  FROM clean_customers c LEFT JOIN demo_full d USING (customer_id) LEFT JOIN holdings_full h USING (customer_id)
    LEFT JOIN activity a USING (customer_id) LEFT JOIN rates r ON c.state = r.state)
"""

CLEAN_CUSTOMERS_SQL = _CLEAN_SQL + "SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = _CLEAN_SQL + "SELECT * FROM clean_products"
CLEAN_DIGITAL_SQL = _CLEAN_SQL + "SELECT * FROM clean_digital"
CUSTOMER_DEMOGRAPHICS_SQL = _CLEAN_SQL + "SELECT customer_id, age, tenure_years, age_bucket FROM demo_full"
DIGITAL_FEATURES_SQL = _CLEAN_SQL + "SELECT * FROM activity"
HOLDINGS_STATS_SQL = _CLEAN_SQL + (
    "SELECT customer_id, num_products, avg_balance, total_balance, max_balance, min_balance, std_balance "
    "FROM holdings_full")
HOLDINGS_RECENCY_SQL = _CLEAN_SQL + "SELECT customer_id, days_since_last_product FROM holdings_full"
ACTIVE_HOLDINGS_SQL = _CLEAN_SQL + (
    "SELECT customer_id, num_active, active_balance, avg_active_balance, closed_ratio FROM holdings_full")
HOLDINGS_PIVOT_SQL = _CLEAN_SQL + (
    "SELECT customer_id, cnt_checking, cnt_savings, cnt_credit_card, cnt_mortgage, cnt_investment, cnt_auto_loan, "
    "product_diversity FROM holdings_full")
OWNERSHIP_FLAGS_SQL = _CLEAN_SQL + (
    "SELECT customer_id, has_checking, has_savings, has_credit_card, has_mortgage, has_investment, has_auto_loan "
    "FROM holdings_full")
STATE_ADOPT_RATE_SQL = _CLEAN_SQL + (
    "SELECT c.customer_id, c.state, r.state_adopt_rate FROM clean_customers c LEFT JOIN rates r ON c.state = r.state")
CUSTOMER_MASTER_SQL = _CLEAN_SQL + "SELECT * FROM master"
ATTACH_COHORT_SQL = _CLEAN_SQL + (
    "SELECT t.adopted_new_product, m.* FROM train_labels t JOIN master m USING (customer_id)")
RAW_CUSTOMERS_SQL = _CLEAN_SQL.replace(
    "lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS state", "state", 1) + "SELECT * FROM cust_typed"
EQUAL_WIDTH_BINS_SQL = _CLEAN_SQL + """, rng AS (SELECT min(annual_income) lo, max(annual_income) hi FROM clean_customers)
SELECT customer_id, CAST(CASE WHEN annual_income IS NULL THEN NULL WHEN hi = lo THEN 3
  ELSE 1 + least(greatest(ceil((annual_income - lo) / (hi - lo) * 5) - 1, 0), 4) END AS INTEGER) AS income_band
FROM clean_customers, rng"""
PERCENTILE_FLAG_SQL = _CLEAN_SQL + """, p AS (SELECT quantile_cont(annual_income, 0.5) AS p FROM clean_customers)
SELECT customer_id, CASE WHEN annual_income > p THEN 1 ELSE 0 END AS income_above_median FROM clean_customers, p"""
MODEL_FEATURES_SQL = _CLEAN_SQL + """, chan AS (
  SELECT c.customer_id, coalesce(d.preferred_channel, 'unknown') AS channel
  FROM clean_customers c LEFT JOIN clean_digital d USING (customer_id)),
codes AS (SELECT channel, CAST(row_number() OVER (ORDER BY channel) - 1 AS INTEGER) AS channel_code
  FROM (SELECT DISTINCT channel FROM chan)),
per AS (SELECT customer_id, count(*) AS num_products, avg(balance) AS avg_balance, sum(balance) AS total_balance,
  count(*) FILTER (WHERE status = 'active') AS num_active,
  max(CASE WHEN product_type = 'mortgage' THEN 1 ELSE 0 END) AS has_mortgage,
  max(CASE WHEN product_type = 'credit_card' THEN 1 ELSE 0 END) AS has_credit_card,
  max(CASE WHEN product_type = 'investment' THEN 1 ELSE 0 END) AS has_investment,
  max(CASE WHEN product_type = 'auto_loan' THEN 1 ELSE 0 END) AS has_auto_loan
  FROM clean_products GROUP BY customer_id)
SELECT c.customer_id, coalesce(c.annual_income, 0)::DOUBLE AS annual_income,
  coalesce(c.credit_score, 0)::DOUBLE AS credit_score,
  coalesce(c.customer_satisfaction_score, 0)::DOUBLE AS customer_satisfaction_score,
  coalesce(p.num_products, 0)::DOUBLE AS num_products, coalesce(p.avg_balance, 0)::DOUBLE AS avg_balance,
  coalesce(p.total_balance, 0)::DOUBLE AS total_balance, coalesce(p.num_active, 0)::DOUBLE AS num_active,
  coalesce(p.has_mortgage, 0)::DOUBLE AS has_mortgage, coalesce(p.has_credit_card, 0)::DOUBLE AS has_credit_card,
  coalesce(p.has_investment, 0)::DOUBLE AS has_investment, coalesce(p.has_auto_loan, 0)::DOUBLE AS has_auto_loan,
  coalesce(d.avg_monthly_logins, 0)::DOUBLE AS avg_monthly_logins,
  coalesce(d.mobile_app_sessions_30d, 0)::DOUBLE AS mobile_app_sessions_30d,
  coalesce(d.online_transactions_30d, 0)::DOUBLE AS online_transactions_30d,
  coalesce(k.channel_code, 0)::DOUBLE AS channel_encoded
FROM clean_customers c LEFT JOIN per p USING (customer_id) LEFT JOIN clean_digital d USING (customer_id)
  LEFT JOIN chan h USING (customer_id) LEFT JOIN codes k ON h.channel = k.channel"""
CHANNEL_LABEL_ENCODE_SQL = _CLEAN_SQL + """, chan AS (
  SELECT c.customer_id, coalesce(d.preferred_channel, 'unknown') AS channel
  FROM clean_customers c LEFT JOIN clean_digital d USING (customer_id)),
codes AS (SELECT channel, CAST(row_number() OVER (ORDER BY channel) - 1 AS INTEGER) AS channel_code
  FROM (SELECT DISTINCT channel FROM chan))
SELECT customer_id, channel, channel_code FROM chan JOIN codes USING (channel)"""
STANDARDIZE_FEATURES_SQL = f"""WITH mf AS ({MODEL_FEATURES_SQL}),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_FEATURES)}
  FROM mf WHERE customer_id IN (SELECT customer_id FROM train_labels))
SELECT customer_id, {", ".join(f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}"
                               for c in MODEL_FEATURES)}
FROM mf, st"""
