"""Challenge models beat a constant forecast on ids they haven't learned from."""

import pytest
from pyspark.sql import functions as F

from propensity.operators import metrics
from propensity.plans import challenges
from propensity.sources.submissions import CHALLENGES, answer_keys
from propensity.sources.tables import SCHEMAS, read_table


def test_baselines_learn_from_the_features(spark, sf001):
    rows = challenges.baseline_amount_flag_job(spark, sf001).collect()
    got = {(r["challenge"], r["model"], r["metric"]): r["value"] for r in rows}
    assert len(got) == len(rows) == 20
    for c in challenges.AMOUNTS:
        assert all(got[c, m, "r2"] >= 0.3 for m in ("linear", "forest"))  # a constant has 0 at most
        assert all(got[c, m, "auc_roc"] >= 0.75 and got[c, m, "f1"] > 0.3 for m in ("logistic", "forest"))
        assert all(got[c, m, "mae"] <= got[c, m, "rmse"] for m in ("linear", "forest"))
    fraud = {(r["model"], r["metric"]): r["value"] for r in challenges.baseline_fraud_job(spark, sf001).collect()}
    assert len(fraud) == 6 and all(fraud[m, "auc_pr"] >= 0.2 for m in ("logistic", "forest"))  # a constant has 0.03


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_every_id_is_forecast(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    found = challenges.challenge_forecasts_job(spark, root, str(tmp_path))
    keys = answer_keys({c.answers: read_table(spark, root, c.answers) for c in CHALLENGES}).where("challenge != 'product_recommendation'")
    pairs = found.join(keys, ["challenge", "id"]).cache()
    assert pairs.count() == keys.count() == found.count() and found.where("prediction is null").count() == 0
    chances = pairs.where("challenge = 'fraud_detection'").select("challenge", "id", F.col("prediction").alias("score"), F.col("truth").alias("label"))
    curve = metrics.score_curve(chances, ["challenge"])
    assert metrics.auc_pr_from_curve(curve, ["challenge"]).first()["auc_pr"] >= 0.4
    amounts = pairs.where("challenge != 'fraud_detection'")
    errors = metrics.regression_errors(amounts, ["challenge"]).collect()
    flags = metrics.flag_auc(amounts.select("challenge", "id", F.col("flag").alias("score"), F.col("truth_flag").alias("label")), ["challenge"]).collect()
    print(errors, flags)
    assert all(r["r2"] >= 0.3 for r in errors) and all(r["flag_auc"] >= 0.65 for r in flags)
    header = spark.read.text(f"{tmp_path}/loan_default.csv").where("value like 'loan_id%'").first()[0]
    assert header == "loan_id,predicted_days_to_default,predicted_default_flag"


def test_no_ids(spark, tmp_path):
    for t in ("transactions", "businesses", "loans", "fraud_answers", "cashflow_answers", "loan_answers"):
        spark.createDataFrame([], SCHEMAS[t]).write.parquet(f"{tmp_path}/{t}.parquet")
    assert challenges.challenge_forecasts_job(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
