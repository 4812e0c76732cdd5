import math

import pytest
from pyspark.sql import functions as F

from propensity.operators import metrics

# Scores with ties, worked by hand: (id, score, label).
TIED = [("a", 0.9, 1), ("b", 0.9, 0), ("c", 0.7, 1), ("d", 0.4, 0), ("e", 0.4, 1), ("f", 0.1, 0)]


@pytest.fixture
def tied(spark):
    return spark.createDataFrame([("t",) + r for r in TIED], "team string, id string, score double, label int")


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


@pytest.mark.parametrize("buckets", [1, 3])
def test_auc_roc_counts_ties_half(tied, buckets):
    curve = metrics.score_curve(tied, ["team"], buckets)
    assert one(metrics.auc_from_curve(curve, ["team"]), "auc_roc") == pytest.approx(2 / 3)


@pytest.mark.parametrize("buckets", [1, 2])
def test_auc_pr_trapezoids(tied, buckets):
    curve = metrics.score_curve(tied, ["team"], buckets)
    assert one(metrics.auc_pr_from_curve(curve, ["team"]), "auc_pr") == pytest.approx(59 / 90)


def test_precision_and_average_precision(tied):
    prec = {r["k"]: r["precision"] for r in metrics.precision_at_k(tied, ["team"], (3, 100)).collect()}
    assert prec[3] == pytest.approx(2 / 3) and prec[100] == pytest.approx(1 / 2)
    ap = metrics.average_precision(tied, ["team"], 3).collect()[0]
    assert ap["map_at_k"] == pytest.approx(5 / 9) and ap["ap_at_k"] == pytest.approx(5 / 6)


def test_f1_and_recall_at_fpr(tied):
    assert one(metrics.f1_counts(tied, ["team"], 0.5), "f1") == pytest.approx(2 / 3)
    points = metrics.roc_points(metrics.score_curve(tied, ["team"], 1), ["team"], 1)
    assert one(metrics.recall_at_fpr(points, ["team"], 0.05), "recall") == 0.0
    assert one(metrics.recall_at_fpr(points, ["team"], 0.4), "recall") == pytest.approx(2 / 3)


@pytest.mark.parametrize("buckets", [1, 2, 4])
def test_thinned_curve_drops_collinear_points(spark, buckets):
    rows = [("t", f"{s}{i}", s, i) for s in (0.9, 0.8, 0.7, 0.6) for i in (0, 1)]
    df = spark.createDataFrame(rows, "team string, id string, score double, label int")
    points = metrics.roc_points(metrics.score_curve(df, ["team"], buckets), ["team"], buckets)
    got = sorted((r["point"], r["fpr"], r["tpr"]) for r in points.collect())
    assert got == [(0, 0.0, 0.0), (1, 0.25, 0.25), (2, 1.0, 1.0)]
    assert one(metrics.recall_at_fpr(points, ["team"], 0.5), "recall") == pytest.approx(0.25)
    start = [r for r in points.collect() if r["point"] == 0][0]
    assert math.isinf(start["threshold"])


def test_regression_errors(spark):
    df = spark.createDataFrame([("t", 10.0, 12.0), ("t", 20.0, 18.0), ("t", 30.0, 33.0), ("t", 40.0, 40.0)],
                               "team string, truth double, prediction double")
    r = metrics.regression_errors(df, ["team"]).collect()[0]
    assert round(r["rmse"], 2) == 2.06 and r["mae"] == pytest.approx(1.75) and round(r["r2"], 3) == 0.966


def test_constant_truth_r2(spark):
    df = spark.createDataFrame([("t", 5.0, 5.0), ("t", 5.0, 5.0), ("u", 5.0, 5.0), ("u", 5.0, 6.0)],
                               "team string, truth double, prediction double")
    got = {r["team"]: r["r2"] for r in metrics.regression_errors(df, ["team"]).collect()}
    assert got == {"t": 1.0, "u": 0.0}


def test_flag_auc_is_balanced_accuracy(spark):
    rows = [("t", "a", 1.0, 1), ("t", "b", 0.0, 1), ("t", "c", 0.0, 0), ("t", "d", 0.0, 0), ("u", "e", 1.0, 1)]
    df = spark.createDataFrame(rows, "team string, id string, score double, label int")
    got = {r["team"]: r["flag_auc"] for r in metrics.flag_auc(df, ["team"]).collect()}
    assert got["t"] == pytest.approx((0.5 + 1.0) / 2) and got["u"] == 0.0


def test_curve_matches_brute_force_pairs(spark):
    import random
    rng = random.Random(5)
    rows = [("t", str(i), float(rng.randint(0, 30)) / 10, rng.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "team string, id string, score double, label int")
    pos = [s for _, _, s, y in rows if y == 1]
    neg = [s for _, _, s, y in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    for b in (1, 5):
        got = one(metrics.auc_from_curve(metrics.score_curve(df, ["team"], b), ["team"]), "auc_roc")
        assert got == pytest.approx(brute)
    curve = metrics.score_curve(df, ["team"], 5).orderBy(F.desc("score")).collect()
    tp = 0
    for r in curve:
        tp += r["pos"]
        assert r["tp"] == tp


def test_relative_bins_are_monotone(spark):
    values = [-3.5, -1.0, -0.26, 0.0, 1e-9, 0.1, 0.25, 0.2500001, 0.5, 0.99, 1.0, 1.5, 2.0, 1024.0, 1e6]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(metrics.relative_bin(F.col("s"), 4)).collect()]
    assert got == sorted(got)
    assert all(abs(b) <= abs(v) for b, v in zip(got, values))


def test_approx_auc_within_tolerance(spark):
    import random
    rng = random.Random(11)
    rows = []
    for team, spread in (("wide", 1.0), ("narrow", 1e-6), ("tied", None)):
        for i in range(400):
            y = rng.randint(0, 1)
            s = round(rng.random(), 2) if spread is None else 0.5 + spread * (rng.random() + 0.3 * y)
            rows.append((team, f"{team}{i}", s, y))
    df = spark.createDataFrame(rows, "team string, id string, score double, label int")
    exact = {r["team"]: r["auc_roc"] for r in metrics.auc_from_curve(metrics.score_curve(df, ["team"], 1),
                                                                     ["team"]).collect()}
    approx = {r["team"]: r["auc_roc"] for r in metrics.approx_auc(df, ["team"]).collect()}
    assert approx.keys() == exact.keys()
    for team in exact:
        assert abs(approx[team] - exact[team]) <= 0.002
