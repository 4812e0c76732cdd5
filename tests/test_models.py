import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from propensity.plans import models


def newton_logistic(X, y, iters=50):
    """Minimise summed log-loss + |w|^2 / 2 with a free intercept by Newton's method."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) + reg @ w
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_exact_optimum(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(300, 4))
    y = (X @ np.array([1.5, -2.0, 0.5, 0.0]) + rng.normal(size=300) > 0).astype(float)
    df = spark.createDataFrame([(f"r{i}", *map(float, X[i]), float(y[i])) for i in range(300)],
                               "id string, a double, b double, c double, d double, y double")
    data = models._assemble(df, ["a", "b", "c", "d"])
    fitted = models.logistic(data, "y").fit(data)
    got = {r["id"]: r["probability"] for r in models._probability(fitted.transform(data)).collect()}
    w = newton_logistic(X, y)
    exact = 1 / (1 + np.exp(-(np.hstack([X, np.ones((300, 1))]) @ w)))
    assert max(abs(got[f"r{i}"] - exact[i]) for i in range(300)) < 1e-3


def test_sampled_shapley_is_exact_for_a_linear_model(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(60, 3))
    y = X @ np.array([2.0, -1.0, 0.5]) + 1.0
    df = spark.createDataFrame([(f"r{i}", *map(float, X[i]), float(y[i]), "test" if i < 10 else "train")
                                for i in range(60)], "id string, a double, b double, c double, y double, part string")
    model = LinearRegression(labelCol="y", regParam=0.0, solver="normal").fit(models._assemble(df, ["a", "b", "c"]))
    test, train = df.where(F.col("part") == "test"), df.where(F.col("part") == "train")
    phi = models.sampled_shapley(model, test, train, ["a", "b", "c"], "id", permutations=1, output="prediction")
    rows = phi.collect()
    assert len(rows) == 10 * 3
    coef = model.coefficients.toArray()
    by_row = {}
    for r in rows:
        by_row.setdefault(r["id"], {})[r["feature_index"]] = r["phi"]
    x = {r["id"]: np.array([r["a"], r["b"], r["c"]]) for r in test.collect()}
    bgs = np.array([[r["a"], r["b"], r["c"]] for r in train.collect()])
    for rid, contrib in by_row.items():
        # for a linear model every order credits coef * (x - background): the implied background is one training row
        implied = x[rid] - np.array([contrib[j] / coef[j] for j in range(3)])
        assert np.min(np.max(np.abs(bgs - implied), axis=1)) < 1e-6


def test_repeated_rows_share_their_keys_values(spark):
    """A key's value is the mean over its rows, so copies change nothing."""
    rng = np.random.default_rng(6)
    rows = [(f"r{i}", *map(float, rng.normal(size=2))) for i in range(30)]
    df = spark.createDataFrame([(*r, 3 * r[1] - r[2]) for r in rows], "id string, a double, b double, y double")
    model = LinearRegression(labelCol="y", regParam=0.0, solver="normal").fit(models._assemble(df, ["a", "b"]))
    test = df.where("id < 'r2'")

    def values(rows):
        phi = models.sampled_shapley(model, rows, df, ["a", "b"], "id", permutations=3, output="prediction")
        return {(r["id"], r["feature_index"]): r["phi"] for r in phi.collect()}

    once, twice = values(test), values(test.unionAll(test))
    assert once.keys() == twice.keys() and all(abs(once[k] - twice[k]) < 1e-9 for k in once)


def test_attribution_is_right_within_its_error(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(200, 4))
    y = X @ np.array([2.0, -1.0, 0.5, 0.0]) + rng.normal(size=200) * 0.01
    df = spark.createDataFrame([(f"r{i}", *map(float, X[i]), float(y[i])) for i in range(200)],
                               "id string, a double, b double, c double, useless double, y double")
    cols = ["a", "b", "c", "useless"]
    model = LinearRegression(labelCol="y", regParam=0.0, solver="normal").fit(models._assemble(df, cols))
    rows = models.attribution(model, df.where("id < 'r15'"), df, cols, "id", tolerance=0.05, output="prediction").collect()
    got = {r["feature"]: r for r in rows}
    chosen = np.array([f"r{i}" < "r15" for i in range(200)])
    exact = np.abs((X[chosen] - X.mean(0)) * model.coefficients.toArray()).mean(0)
    values = [got[c]["mean_abs_shap"] for c in cols]
    assert all(0 <= r["error"] <= 0.05 * max(values) for r in rows)
    assert np.allclose(values, exact, rtol=0.1, atol=0.01), (values, exact)


def test_forest_rows_have_the_same_places_in_every_run(spark):
    n = 300_000
    rows = spark.range(0, n, 1, 1).select(F.concat(F.lit("c"), "id").alias("customer_id"))

    def places(df):
        placed = models.forest_rows(df, n).withColumn("place", F.monotonically_increasing_id())
        sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
        return max(sizes), placed.agg(F.sum(F.crc32(F.concat_ws(":", "customer_id", "place").cast("binary")))).first()[0]

    once, again = places(rows), places(rows.repartition(7))
    assert once == again and once[0] < 250_000


def test_kept_nodes_leave_the_forest_as_it_is(spark):
    rng = np.random.default_rng(8)
    X = rng.normal(size=(400, 4))
    df = spark.createDataFrame([(*map(float, x), float(x[0] * x[1] > 0)) for x in X], "a double, b double, c double, d double, y double")
    data = models._assemble(df, ["a", "b", "c", "d"]).coalesce(1)
    forest = models.forest_classifier("y", depth=4)
    assert forest.getCacheNodeIds()
    plain = forest.copy({forest.cacheNodeIds: False})
    assert forest.fit(data).toDebugString == plain.fit(data).toDebugString


def _auc(spark, scored, sf001, col):
    from propensity.operators import metrics
    answers = spark.read.parquet(f"{sf001}/adoption_answers.parquet")
    pairs = scored.join(answers, "customer_id").select(
        F.lit("m").alias("model"), F.col("customer_id").alias("id"), F.col(col).alias("score"),
        F.col("adopted_new_product").alias("label"))
    return metrics.auc_from_curve(metrics.score_curve(pairs, ["model"]), ["model"]).first()["auc_roc"]


def test_propensity_models_meet_quality_laws(spark, sf001):
    lr = models.logistic_propensity_job(spark, sf001)
    rf = models.forest_propensity_job(spark, sf001)
    n_eval = spark.read.parquet(f"{sf001}/eval_customers.parquet").count()
    for df in (lr, rf):
        rows = df.collect()
        assert len(rows) == n_eval == len({r["customer_id"] for r in rows})
        assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["predicted_class"] == int(r["probability"] >= 0.5) for r in lr.collect())
    assert _auc(spark, lr, sf001, "probability") >= 0.70
    assert _auc(spark, rf, sf001, "probability") >= 0.70
    again = {r["customer_id"]: r["probability"] for r in models.forest_propensity_job(spark, sf001).collect()}
    assert again == {r["customer_id"]: r["probability"] for r in rf.collect()}


def test_baseline_report_laws(spark, sf001):
    rows = models.baseline_recommendation_job(spark, sf001).collect()
    got = {(r["model"], r["metric"]): r["value"] for r in rows}
    assert set(got) == {(m, k) for m in ("logistic", "random_forest")
                        for k in ("auc_roc", "prec_at_100", "prec_at_500", "prec_at_1000", "ap_at_1000")}
    assert all(0.0 <= v <= 1.0 for v in got.values())
    assert got[("logistic", "auc_roc")] >= 0.70 and got[("random_forest", "auc_roc")] >= 0.70
    n = spark.read.parquet(f"{sf001}/eval_customers.parquet").count()
    for m in ("logistic", "random_forest"):
        for k in (100, 500, 1000):
            v = got[(m, f"prec_at_{k}")] * min(k, n)
            assert abs(v - round(v)) < 0.01 * min(k, n)


def test_starter_submission_quality(spark, sf001):
    sub = models.starter_submission_job(spark, sf001)
    assert _auc(spark, sub, sf001, "adoption_probability") >= 0.70
