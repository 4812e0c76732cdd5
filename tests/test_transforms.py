import pytest
from pyspark.sql import functions as F

from propensity.operators import cleaning, defects, features


def test_unique_ids_are_distinct_and_shaped(spark):
    df = spark.createDataFrame([(f"k{i % 300}",) for i in range(400)], "k string")
    out = defects.unique_ids(df, "k", "C").collect()
    ids = {r["k"]: r["new_id"] for r in out}
    assert len(out) == 400 and len(set(ids.values())) == 300
    for v in ids.values():
        first, second = v[1:].split("-")
        assert 100 <= int(first) <= 99998 and 10000 <= int(second) <= 999998 and v.startswith("C")
    again = {r["k"]: r["new_id"] for r in defects.unique_ids(df.repartition(7), "k", "C").collect()}
    assert again == ids


def test_row_nulls_take_exactly_one_column(spark):
    df = spark.createDataFrame([(f"r{i}", 1.0, "x", 2) for i in range(2000)], "k string, a double, b string, c int")
    out = defects.inject_row_nulls(df, "k", 0.1).collect()
    lost = [sum(v is None for v in (r["a"], r["b"], r["c"])) for r in out]
    assert set(lost) <= {0, 1} and abs(sum(lost) - 200) < 3 * (2000 * 0.1 * 0.9) ** 0.5


def test_expand_holdings_takes_the_first_types(spark):
    df = spark.createDataFrame([("a", 2, 1000.0), ("b", 0, 50.0), ("c", 3, 0.0)], "k string, n int, s double")
    rows = defects.expand_holdings(df, "k", "n", ["checking", "savings", "credit_card"], "s").collect()
    got = sorted((r["k"], r["position"], r["product_type"]) for r in rows)
    assert got == [("a", 0, "checking"), ("a", 1, "savings"), ("c", 0, "checking"), ("c", 1, "savings"),
                   ("c", 2, "credit_card")]
    assert all(r["balance"] >= 0 and round(r["balance"], 2) == r["balance"] for r in rows)


def test_bins_match_the_worked_example(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.5,), (10.0,), (None,)], "x double")
    got = [r["b"] for r in features.equal_width_band(df, "x", 5, "b").collect()]
    assert got == [1, 1, 2, 5, None]
    cats = [r["c"] for r in features.bin_to_category(df, "x", ["v", "w", "x", "y", "z"], "c").collect()]
    assert cats == ["v", "v", "w", "z", None]


def test_bin_to_range_stays_in_range(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"), (F.col("id") * 3.7).alias("x"))
    rows = features.bin_to_range(df, "x", "k", 300, 850, n_bins=100, decimals=0, out="score").collect()
    vals = [r["score"] for r in rows]
    assert all(300 <= v <= 850 and v == round(v) for v in vals)
    assert min(vals) == pytest.approx(300, abs=2) and max(vals) == pytest.approx(850, abs=2)


def test_projection_and_append(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2,)], "id int")
    p = cleaning.project_columns(a, ["name", "missing", "id"], {"name": "label"}, "c_")
    assert p.columns == ["c_label", "c_id"]
    rows = sorted(cleaning.append_tables(a, b).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["name"]) for r in rows] == [(1, "x"), (2, None)]


def test_unique_ids_stay_distinct_past_long_range(spark):
    # Numbers near the top of the id space make number * multiplier exceed a long.
    numbers = [1, 2, 3, defects.ID_SPACE // 2, defects.ID_SPACE - 2, defects.ID_SPACE - 1]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    got = [r["i"] for r in df.select(defects.id_index(F.col("n"), 17).alias("i")).collect()]
    assert got == [(n * defects.ID_MULTIPLIER + 17) % defects.ID_SPACE for n in numbers]
    assert len(set(got)) == len(numbers)


def test_csv_columns_bind_by_name_and_na_tokens_are_null(spark, tmp_path):
    from pyspark.sql import types as T

    from propensity.sources.files import read_csv

    (tmp_path / "t.csv").write_text("score,extra,id\n0.5,x,a\nNA,y,null\nbad,z, b \n")
    schema = T.StructType().add("id", "string").add("score", "double").add("absent", T.IntegerType())
    rows = {tuple(r) for r in read_csv(spark, str(tmp_path / "t.csv"), schema).collect()}
    assert rows == {("a", 0.5, None), (None, None, None), (" b ", None, None)}


def test_title_case_reaches_every_word(spark):
    from propensity.operators.defects import title_case

    row = spark.createDataFrame([("credit_card x",)], "v string").select(title_case("v").alias("v")).first()
    assert row["v"] == "Credit_Card X"


def test_holdings_are_combined_before_the_orphan_check(spark, sf0001):
    """A customer with very many holdings must not be shuffled row by row."""
    import re

    from propensity.plans import master

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (master.holdings_stats_job, master.clean_digital_job):
            plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            table = "balance" if job is master.holdings_stats_job else "preferred_channel"
            branch = plan.split("\n")
            scan = next(i for i, line in enumerate(branch) if "Scan parquet" in line and table in line)
            above = [line for line in branch[:scan] if re.search("Exchange|Aggregate", line)]
            assert "Aggregate" in above[-1] and "partial_" in above[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
