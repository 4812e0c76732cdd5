import pytest

from propensity.plans import leaderboard as lb
from tests.helpers import assert_same_rows

CASES = [
    ("score_curve_job", "SCORE_CURVE_SQL", ["team", "score"]),
    ("auc_roc_job", "AUC_ROC_SQL", ["team"]),
    ("auc_pr_job", "AUC_PR_SQL", ["team"]),
    ("roc_points_job", "ROC_POINTS_SQL", ["team", "point"]),
    ("recall_at_fpr_job", "RECALL_AT_FPR_SQL", ["team"]),
    ("threshold_table_job", "THRESHOLD_TABLE_SQL", ["team", "fpr"]),
    ("precision_at_k_job", "PRECISION_AT_K_SQL", ["team", "k"]),
    ("map_at_k_job", "MAP_AT_K_SQL", ["team"]),
    ("ap_at_k_job", "AP_AT_K_SQL", ["team"]),
    ("f1_at_threshold_job", "F1_AT_THRESHOLD_SQL", ["team"]),
    ("regression_metrics_job", "REGRESSION_METRICS_SQL", ["team", "challenge"]),
    ("flag_auc_job", "FLAG_AUC_SQL", ["team", "challenge"]),
    ("attach_truth_job", "ATTACH_TRUTH_SQL", None),
    ("submission_landing_job", "SUBMISSION_LANDING_SQL", None),
    ("validate_submissions_job", "VALIDATE_SUBMISSIONS_SQL", ["team", "challenge", "message"]),
    ("missing_ids_job", "MISSING_IDS_SQL", ["team", "challenge", "id"]),
    ("score_ranking_job", "SCORE_RANKING_SQL", ["team"]),
    ("score_fraud_job", "SCORE_FRAUD_SQL", ["team"]),
    ("score_cashflow_job", "SCORE_CASHFLOW_SQL", ["team"]),
    ("score_loan_job", "SCORE_LOAN_SQL", ["team"]),
    ("team_metrics_long_job", "TEAM_METRICS_LONG_SQL", ["team", "challenge", "metric"]),
    ("composite_score_job", "COMPOSITE_SCORE_SQL", ["team"]),
    ("submission_error_report_job", "SUBMISSION_ERROR_REPORT_SQL", ["team", "challenge", "message"]),
    ("leaderboard_build_job", "LEADERBOARD_BUILD_SQL", ["team"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql, key):
    df = getattr(lb, job)(spark, odd)
    assert_same_rows(df, odd, getattr(lb, sql), key)


def test_landing_keeps_every_row_of_challenge_files(spark):
    import re

    from propensity.sources.submissions import land
    from propensity.sources.tables import SCHEMAS

    paths = [("t1", "submissions/t1/fraud_detection.csv"), ("t1", "submissions/t2/fraud_detection.csv"),
             ("t1/x", "submissions/t1/x/fraud_detection.csv"), ("", "submissions//fraud_detection.csv"),
             (".hidden", "submissions/.hidden/fraud_detection.csv"), ("t1", "submissions/t1/fraud.csv"),
             ("t1", "other/t1/fraud_detection.csv"), ("t1", "submissions/t1/loan_default.csv"),
             ("t1", "submissions/t1/loan_default.csv.bak"), ("t3", "xsubmissions/t3/loan_default.csv")]
    names = {"fraud_detection", "loan_default", "product_recommendation", "cashflow_shortfall"}
    width = len(SCHEMAS["submission_rows"].fields)
    rows = [(team, path, None, None, None, "x1", 0.5, None, None, None, "l1", 3.0, 1.0)[:width] for team, path in paths]
    df = spark.createDataFrame(rows, SCHEMAS["submission_rows"])
    got = sorted((r["team"], r["file_path"], r["challenge"]) for r in land(df).collect())
    want = []
    for team, path in paths:
        m = re.fullmatch(r"submissions/([^/]+)/([^/]+)\.csv", path)
        if m and m.group(2) in names and not team.startswith(".") and not m.group(1).startswith("."):
            want.append((m.group(1), path, m.group(2)))  # the folder counts, not the team that the row names
    assert got == sorted(want)


def test_landing_counts_every_row_of_challenge_files(spark, odd):
    rows = spark.read.parquet(f"{odd}/submission_rows.parquet")
    names = "product_recommendation|fraud_detection|cashflow_shortfall|loan_default"
    expected = rows.where(rows.file_path.rlike(f"^submissions/[^./][^/]*/({names})[.]csv$")).count()
    assert lb.submission_landing_job(spark, odd).count() == expected


def test_precision_recall_area_without_positives_is_null(spark):
    from propensity.operators.metrics import auc_pr_from_curve, score_curve

    rows = [("a", "1", 0.5, 0), ("a", "2", 0.1, 0), ("b", "1", 0.5, 1), ("b", "2", 0.1, 0)]
    curve = score_curve(spark.createDataFrame(rows, "team string, id string, score double, label int"), ["team"])
    assert {r["team"]: r["auc_pr"] for r in auc_pr_from_curve(curve, ["team"]).collect()} == {"a": None, "b": 1.0}


def test_folders_are_told_without_splitting_every_path(spark, capsys):
    from pyspark.sql import functions as F

    from propensity.sources.submissions import land
    from propensity.sources.tables import SCHEMAS

    # paths made up for the test; only the first has the form submissions/<team>/<challenge>.csv
    paths = ["submissions/a b/loan_default.csv", "submissions//loan_default.csv", "submissions/a/b/loan_default.csv",
             "other/a/loan_default.csv", "submissions/loan_default.csv", "submissions/.a/loan_default.csv"]
    rows = spark.createDataFrame([("t", path) for path in paths], "team string, file_path string")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["submission_rows"].fields if f.name not in rows.columns}
    landed = land(rows.withColumns(absent))
    assert [tuple(r) for r in landed.select("team", "challenge").collect()] == [("a b", "loan_default")]
    capsys.readouterr()
    landed.explain()
    assert "split" not in capsys.readouterr().out.lower()
