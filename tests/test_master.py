import pytest

from propensity.plans import master
from tests.helpers import assert_same_rows

CASES = [
    ("clean_customers_job", "CLEAN_CUSTOMERS_SQL", ["customer_id"]),
    ("clean_products_job", "CLEAN_PRODUCTS_SQL", ["account_id"]),
    ("clean_digital_job", "CLEAN_DIGITAL_SQL", ["customer_id"]),
    ("customer_demographics_job", "CUSTOMER_DEMOGRAPHICS_SQL", ["customer_id"]),
    ("digital_features_job", "DIGITAL_FEATURES_SQL", ["customer_id"]),
    ("holdings_stats_job", "HOLDINGS_STATS_SQL", ["customer_id"]),
    ("holdings_recency_job", "HOLDINGS_RECENCY_SQL", ["customer_id"]),
    ("active_holdings_job", "ACTIVE_HOLDINGS_SQL", ["customer_id"]),
    ("holdings_pivot_job", "HOLDINGS_PIVOT_SQL", ["customer_id"]),
    ("ownership_flags_job", "OWNERSHIP_FLAGS_SQL", ["customer_id"]),
    ("state_adopt_rate_job", "STATE_ADOPT_RATE_SQL", ["customer_id"]),
    ("customer_master_build_job", "CUSTOMER_MASTER_SQL", ["customer_id"]),
    ("attach_cohort_job", "ATTACH_COHORT_SQL", ["customer_id"]),
    ("raw_table_load_job", "RAW_CUSTOMERS_SQL", ["customer_id"]),
    ("equal_width_bins_job", "EQUAL_WIDTH_BINS_SQL", ["customer_id"]),
    ("percentile_flag_job", "PERCENTILE_FLAG_SQL", ["customer_id"]),
    ("model_features_job", "MODEL_FEATURES_SQL", ["customer_id"]),
    ("channel_label_encode_job", "CHANNEL_LABEL_ENCODE_SQL", ["customer_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql, key):
    df = getattr(master, job)(spark, odd)
    assert_same_rows(df, odd, getattr(master, sql), key)


def test_master_one_row_per_customer(spark, sf001):
    df = master.master_from_root(spark, sf001)
    assert df.count() == df.select("customer_id").distinct().count()
    assert df.columns == master.MASTER_COLUMNS


def test_standardized_features_match_reference_sql(spark, odd):
    assert_same_rows(master.standardize_features_job(spark, odd), odd, master.STANDARDIZE_FEATURES_SQL, ["customer_id"])


def test_product_diversity_counts_unknown_types_against_brute_force(spark):
    from propensity.operators.holdings import holdings_summary

    rows = [("a", "checking"), ("a", "checking"), ("a", "brokerage"), ("a", "brokerage"), ("a", "savings"),
            ("b", None), ("b", None), ("c", "crypto"), ("c", "gold"), ("c", None), ("d", "mortgage")]
    df = spark.createDataFrame([(f"x{i}", c, t, 1.0, None, "active") for i, (c, t) in enumerate(rows)],
                               "account_id string, customer_id string, product_type string, balance double, "
                               "open_date date, status string")
    got = {r["customer_id"]: r["product_diversity"] for r in holdings_summary(df, "2026-01-01").collect()}
    want = {c: len({t for cc, t in rows if cc == c and t is not None}) for c, _ in rows}
    assert got == want
