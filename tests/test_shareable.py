import math
import re

from pyspark.sql import functions as F

from propensity.operators import features, masking
from propensity.plans import shareable
from propensity.sources.tables import SCHEMAS

NAN = float("nan")


def _customers(spark):
    # Made-up people for the test: a repeated customer, a null id, missing names, NaN and outlier scores.
    rows = [
        ("C1-1", "Ann", "Lee", "ann@x.io", "555", "Springfield", "CA", "1980-01-02", "2015-03-04", 50000.0, 700.0, 7.0),
        ("C1-1", "Ann", "Lee", "ann@x.io", "555", "Springfield", "CA", "1980-01-02", "2015-03-04", 50000.0, 700.0, 7.0),
        ("C2-2", None, "Ng", None, None, None, " ca", "1990-05-06", "2019-02-30", 20000.0, 300.0, 1.0),
        ("C3-3", "Bo", None, "bo@x.io", "556", "Shelbyville", "NY", None, None, NAN, None, NAN),
        ("C4-4", "Cy", "Oh", "cy@x.io", "557", "Ogdenville", "TX", "1975-07-08", "2011-09-10", 1e6, 850.0, 10.0),
        (None, "Di", "Uz", "di@x.io", "558", "Capital", "WA", "1960-11-12", "2012-12-13", -3e5, 575.0, 5.0),
    ]
    return spark.createDataFrame(rows, SCHEMAS["customers"])


def _products(spark):
    hot = [(f"A{i}", "C1-1", "savings", 10.0 * i, "2020-01-01", "active") for i in range(60)]
    rows = hot + [("B1", "C2-2", "checking", 5.0, None, "closed"),
                  ("B1", "C2-2", "checking", 5.0, None, "closed"),
                  ("B2", "ORPHAN-1", "mortgage", 1.0, "2021-02-02", "active"),
                  ("B3", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMAS["products"])


def test_copies_keep_rows_and_share_one_id_map(spark):
    customers, products = _customers(spark), _products(spark)
    mapping = shareable.customer_id_map(customers, products)
    cust = shareable.shareable_customers(customers, mapping).collect()
    prod = shareable.shareable_products(products, mapping).collect()
    assert len(cust) == customers.count() and len(prod) == products.count()
    assert [f.name for f in shareable.shareable_customers(customers, mapping).schema] == customers.columns

    pairs = {(r["customer_id"], r["new_customer_id"]) for r in mapping.collect()}
    originals = {o for o, _ in pairs}
    assert originals == {"C1-1", "C2-2", "C3-3", "C4-4", "ORPHAN-1"}
    assert len({n for _, n in pairs}) == len(pairs)
    by_original = dict(pairs)

    # Rows are matched back through the order-free content kept in the copy.
    assert sorted(r["customer_id"] for r in cust if r["customer_id"] is not None) == sorted(
        [by_original["C1-1"]] * 2 + [by_original[k] for k in ("C2-2", "C3-3", "C4-4")])
    assert sum(r["customer_id"] is None for r in cust) == 1
    hot_new = {r["customer_id"] for r in prod if r["product_type"] == "savings"}
    assert hot_new == {by_original["C1-1"]}
    orphan = [r for r in prod if r["product_type"] == "mortgage"][0]
    assert orphan["customer_id"] == by_original["ORPHAN-1"] and orphan["customer_id"] not in {
        r["customer_id"] for r in cust}
    assert sum(r["customer_id"] is None for r in prod) == 1
    accounts = [r["account_id"] for r in prod]
    assert len(set(accounts)) == 63 and all(re.fullmatch(r"A\d+-\d+", a) for a in accounts)


def test_personal_columns_are_placeholders_and_nulls_stay(spark):
    customers = _customers(spark)
    mapping = shareable.customer_id_map(customers, _products(spark))
    rows = shareable.shareable_customers(customers, mapping).collect()
    for r in rows:
        assert r["first_name"] is None or r["first_name"].startswith("fake_")
        assert r["email"] is None or re.fullmatch(r"fake_[a-z]+\.[a-z]+@example\.(com|net|org)", r["email"])
        assert r["phone"] is None or re.fullmatch(r"\(555\)\d{3}-\d{4}", r["phone"])
        assert r["city"] in ("", None)
    nulls = sorted((r["first_name"] is None, r["last_name"] is None, r["email"] is None) for r in rows)
    assert nulls.count((True, False, True)) == 1 and nulls.count((False, True, False)) == 1
    repeated = [r for r in rows if r["state"] == "CA"]
    assert len(repeated) == 2 and repeated[0].asDict() == repeated[1].asDict()


def test_scores_keep_their_order_within_range(spark):
    customers = _customers(spark)
    mapping = shareable.customer_id_map(customers, _products(spark))
    rows = shareable.shareable_customers(customers, mapping).collect()
    src = {r["state"]: r for r in customers.collect()}
    out = {r["state"]: r for r in rows}
    assert out["NY"]["annual_income"] is None and out["NY"]["customer_satisfaction_score"] is None
    credit = sorted((src[s]["credit_score"], out[s]["credit_score"]) for s in src if src[s]["credit_score"] is not None)
    assert [o for _, o in credit] == sorted(o for _, o in credit)
    assert credit[0][1] == 300 and credit[-1][1] == 850
    incomes = [(src[s]["annual_income"], out[s]["annual_income"]) for s in src
               if src[s]["annual_income"] is not None and not math.isnan(src[s]["annual_income"])]
    assert all(-3e5 <= o <= 1e6 for _, o in incomes)
    ordered = [o for _, o in sorted(incomes)]
    assert ordered == sorted(ordered)


def test_bin_to_int_matches_brute_force(spark):
    values = [0.0, 0.5, 1.0, 2.5, 3.0, 7.49, 7.5, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["b"] for r in features.bin_to_int(df, "x", 1, 4, "b").collect()]
    lo, hi, n = 0.0, 10.0, 4
    width = (hi - lo) / n
    want = [None if v is None else 1 + max(0, min(n - 1, math.ceil((v - lo) / width) - 1)) for v in values]
    assert got == want
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert {r["b"] for r in features.bin_to_int(same, "x", 1, 5, "b").collect()} == {3}


def test_pool_and_weighted_draws(spark):
    df = spark.range(4000).select(F.col("id").cast("string").alias("k"))
    pool = ["a", "b", "c", "d"]
    drawn = masking.pool_sample(df, "k", pool, "v").groupBy("v").count().collect()
    counts = {r["v"]: r["count"] for r in drawn}
    assert set(counts) == set(pool) and all(abs(c - 1000) < 150 for c in counts.values())

    out = masking.draw_columns(df, "k", dates={"d": ("2020-02-27", "2020-03-01")},
                               categories={"s": [("active", 0.85), ("closed", 0.15)]}).collect()
    days = {str(r["d"]) for r in out}
    assert days == {"2020-02-27", "2020-02-28", "2020-02-29", "2020-03-01"}
    active = sum(r["s"] == "active" for r in out)
    assert abs(active / 4000 - 0.85) < 0.03
    again = masking.draw_columns(df.repartition(5), "k", categories={"s": [("active", 0.85), ("closed", 0.15)]})
    assert {r["k"]: r["s"] for r in again.collect()} == {r["k"]: r["s"] for r in out}


def test_placeholder_kinds(spark):
    df = spark.createDataFrame([("k1",), ("k2",)], "k string")
    kinds = {k: k for k in masking.PLACEHOLDER_KINDS}
    rows = masking.placeholder_columns(df, "k", kinds).collect()
    for r in rows:
        assert r["name"].startswith("fake_") and " " in r["name"]
        assert r["address"].endswith(" Fake St.")
        assert re.fullmatch(r"\d+-\d+", r["fake_id"]) and 10 <= int(r["fake_id"].split("-")[0]) <= 900
        assert r["blank"] == "" and r["company"]
