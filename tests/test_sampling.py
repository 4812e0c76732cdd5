import math

import pytest
from pyspark.sql import functions as F

from propensity.operators import defects
from propensity.plans import master, sampling


def test_entity_split_is_exact_and_reproducible(spark, odd):
    a = sampling.entity_split_job(spark, odd)
    n = spark.read.parquet(f"{odd}/customers.parquet").select("customer_id").distinct().count()
    rows = a.collect()
    assert len(rows) == n == len({r["customer_id"] for r in rows})
    assert sum(r["cohort"] == "train" for r in rows) == int(n * 0.7)
    again = {(r["customer_id"], r["cohort"]) for r in sampling.entity_split_job(spark, odd).collect()}
    assert again == {(r["customer_id"], r["cohort"]) for r in rows}


def test_split_tables_are_found_by_name(spark, odd, tmp_path):
    cohorts = dict(map(tuple, sampling.entity_split_job(spark, odd, str(tmp_path)).collect()))
    read = {t: spark.read.parquet(f"{tmp_path}/{t}") for t in ("train_labels", "eval_ids", "answer_key")}
    assert [df.columns for df in read.values()] == [["customer_id", "adopted_new_product"], ["customer_id"], ["customer_id", "adopted_new_product"]]
    rows = {t: sorted(map(tuple, df.collect())) for t, df in read.items()}
    assert {r[0] for r in rows["train_labels"]} == {i for i, c in cohorts.items() if c == "train"}
    assert [r[0] for r in rows["answer_key"]] == [r[0] for r in rows["eval_ids"]] == sorted(i for i, c in cohorts.items() if c == "eval")
    labels = {}
    for t in ("adoption_answers", "train_labels"):
        labels |= {r["customer_id"]: r["adopted_new_product"] for r in spark.read.parquet(f"{odd}/{t}.parquet").collect()}
    assert all(y == labels.get(i) for i, y in rows["train_labels"] + rows["answer_key"])


def test_contest_pack(spark, sf0001, tmp_path):
    clean = master.clean_tables(spark, sf0001)
    report = {r["file_name"]: r for r in sampling.contest_pack_build_job(spark, sf0001, str(tmp_path / "a")).collect()}
    sizes = {"customers.csv": clean.customers.count(), "products.csv": clean.products.count(), "digital_activity.csv": clean.digital.count()}
    for name, n in sizes.items():
        rows, orphans = report[name]["rows"], report[name]["orphan_rows"]
        assert rows == n + int(0.01 * n)
        assert abs(orphans - 0.005 * rows) <= 4 * math.sqrt(0.005 * 0.995 * rows) if name != "customers.csv" else orphans == 0
    n = sampling.known_labels(spark, sf0001).count()
    assert (report["train.csv"]["rows"], report["eval.csv"]["rows"], report["answer_key.csv"]["rows"]) == (int(n * 0.7), n - int(n * 0.7), n - int(n * 0.7))
    sampling.contest_pack_build_job(spark, sf0001, str(tmp_path / "b"))
    a, b = ({name: sorted(line for f in (tmp_path / run / name).glob("part-*") for line in f.read_text().splitlines())
             for name in report} for run in "ab")
    assert a == b and len(a) == 6
    assert a["eval.csv"][-1] == "customer_id"
    states = {line.split(",")[6] for line in a["customers.csv"]}
    assert any(s != s.strip() for s in states) and any(s.isupper() for s in states)


def test_inject_defects_rates(spark, sf001):
    clean = master.clean_tables(spark, sf001).customers
    n = clean.count()
    dirty = defects.dirty_customers(clean, 42)
    assert dirty.count() == n + int(0.01 * n)
    base = dirty.limit(n * 2)
    p = 1 - math.exp(-0.12 / 11)
    cells = 11 * n
    added_nulls = sum(base.agg(*[F.count_if(F.col(c).isNull()) for c in clean.columns if c != "customer_id"]).first())
    before = sum(clean.agg(*[F.count_if(F.col(c).isNull()) for c in clean.columns if c != "customer_id"]).first())
    assert added_nulls > before
    expected = cells * p
    sd = math.sqrt(cells * p * (1 - p))
    # copies add about one percent more nulls; allow three deviations around the expectation plus that share
    assert abs((added_nulls - before * 1.01) - expected * 1.01) <= 3 * sd + 0.02 * expected
    pairs = dirty.distinct().alias("d").join(clean.alias("c"), "customer_id")
    padded = pairs.where(F.col("d.first_name") == F.concat(F.lit(" "), F.col("c.first_name"), F.lit(" "))).count()
    present = clean.where(F.col("first_name").isNotNull()).count()
    assert abs(padded - 0.05 * present * (1 - p)) <= 3 * math.sqrt(present * 0.05) + 2
    again = defects.dirty_customers(clean, 42)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, dirty.collect()), key=str)
