"""Hand-worked examples: the master's null pattern and a small leaderboard with broken files."""

import tempfile

import pytest

from propensity.plans import leaderboard as lb
from propensity.plans import master
from propensity.sources.tables import SCHEMAS


def write_tables(spark, tables):
    root = tempfile.mkdtemp(prefix="propensity-example-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def customer(cid, state, born, opened, income, credit):
    return (cid, None, None, None, None, None, state, born, opened, income, credit, None)


@pytest.fixture(scope="module")
def example_master(spark):
    # made-up customers for the test; C1 is listed twice, A1 held twice, A4 belongs to no customer
    root = write_tables(spark, {
        "customers": [customer("C1", " CA", "2000-01-01", "2020-01-01", 90000.0, 720.0),
                      customer("C1", " CA", "2000-01-01", "2020-01-01", 90000.0, 720.0),
                      customer("C2", "ca", None, None, 60000.0, None),
                      customer("C3", None, "1960-01-01", "2024-12-31", 80000.0, 701.0)],
        "products": [("A1", "C1", "Checking ", 100.0, "2024-12-01", "ACTIVE"),
                     ("A1", "C1", "Checking ", 100.0, "2024-12-01", "ACTIVE"),
                     ("A2", "C1", "mortgage", 400.0, "2023-01-01", None),
                     ("A3", "C2", None, None, None, "closed"),
                     ("A4", "ORPHAN-1", "savings", 50.0, "2024-01-01", "active")],
        "digital_activity": [("C1", 10.0, 30.0, None, " Mobile"), ("C2", 0.0, 0.0, 0.0, None)],
        "train_labels": [("C1", 1), ("C2", 0)],
    })
    rows = master.master_from_root(spark, root, as_of="2025-01-01").collect()
    return {r["customer_id"]: r for r in rows}


def test_master_null_pattern(example_master):
    c1, c2, c3 = example_master["C1"], example_master["C2"], example_master["C3"]
    assert len(example_master) == 3
    assert (c1["age_bucket"], c2["age_bucket"], c3["age_bucket"]) == ("26-40", None, "60+")
    assert (c1["num_products"], c1["total_balance"], c1["avg_balance"]) == (3, 600.0, 200.0)
    assert (c2["num_products"], c2["total_balance"], c2["avg_balance"]) == (1, 0.0, None)
    assert c1["std_balance"] == pytest.approx(173.2051, abs=1e-4) and c1["days_since_last_product"] == 31
    assert c2["std_balance"] is None and c2["days_since_last_product"] is None
    assert (c1["num_active"], c1["active_balance"]) == (2, 200.0)
    assert (c2["num_active"], c2["active_balance"]) == (None, None)
    assert (c1["cnt_checking"], c1["has_checking"], c1["product_diversity"]) == (2, 1, 2)
    assert (c2["cnt_checking"], c2["has_checking"], c2["product_diversity"]) == (None, 0, 0)
    assert c1["closed_ratio"] == pytest.approx(1 / 3) and c2["closed_ratio"] == 1.0 and c3["closed_ratio"] is None
    assert (c1["total_digital_activity"], c1["mobile_ratio"], c1["channel_encoded"]) == (40.0, 0.75, 3)
    assert (c2["total_digital_activity"], c2["mobile_ratio"], c2["channel_encoded"]) == (0.0, None, -1)
    assert c1["income_per_product"] == 30000.0 and c1["products_per_tenure"] == pytest.approx(0.5998, abs=1e-4)
    assert c2["income_per_product"] == 60000.0 and c2["products_per_tenure"] is None
    assert (c1["high_value"], c2["high_value"], c3["high_value"]) == (1, 0, 1)
    assert (c1["state_adopt_rate"], c2["state_adopt_rate"], c3["state_adopt_rate"]) == (0.5, 0.5, None)
    for col in ("num_products", "cnt_checking", "has_checking", "avg_monthly_logins", "income_per_product"):
        assert c3[col] is None


def sub_row(team, challenge, **values):
    row = dict.fromkeys(SCHEMAS["submission_rows"].names)
    row.update(team=team, file_path=f"submissions/{team}/{challenge}.csv", ingested_at=None, **values)
    return tuple(row[n] for n in SCHEMAS["submission_rows"].names)


def file_row(team, name, header):
    path = f"submissions/{team}/{name}" if name else f"submissions/{team}/"
    return (path, team, name, header, None)


@pytest.fixture(scope="module")
def board(spark):
    import datetime
    now = datetime.datetime(2026, 1, 1)
    labels = [1, 1, 0, 0, 1, 0]
    fraud = [1, 0, 0, 0, 1, 0]
    cash = [(100.0, 1), (0.0, 0), (50.0, 1)]
    loan = [(10.0, 1), (0.0, 0), (30.0, 1)]
    rows = []
    # made-up scores for the test
    for i, s in enumerate([0.9, 0.8, 0.3, 0.2, 0.7, 0.1]):
        rows.append(sub_row("alpha", "product_recommendation", customer_id=f"c{i}", adoption_probability=s))
        rows.append(sub_row("beta", "product_recommendation", customer_id=f"c{i}", adoption_probability=1 - s))
        rows.append(sub_row(".hidden", "product_recommendation", customer_id=f"c{i}", adoption_probability=s))
    for i, s in enumerate([0.6, 0.4, 0.5, 0.1, 0.9, 0.2]):
        rows.append(sub_row("alpha", "fraud_detection", transaction_id=f"t{i}", fraud_probability=s))
        if i >= 2:
            rows.append(sub_row("beta", "fraud_detection", transaction_id=f"t{i}", fraud_probability=s))
    for i, (amount, flag) in enumerate([(90.0, 1.0), (5.0, 0.0), (40.0, 1.0)]):
        rows.append(sub_row("alpha", "cashflow_shortfall", business_id=f"b{i}", predicted_shortfall_amount=amount,
                            predicted_shortfall_flag=flag))
    for i, (days, flag) in enumerate([(30.0, 1.0), (0.0, 0.0), (10.0, 0.7)]):
        rows.append(sub_row("alpha", "loan_default", loan_id=f"l{i}", predicted_days_to_default=days,
                            predicted_default_flag=flag))
    rows = [r[:2] + (now,) + r[3:] for r in rows]
    files = [file_row("alpha", f"{c}.csv", list(h)) for c, h in (
        ("product_recommendation", ("customer_id", "adoption_probability")),
        ("fraud_detection", ("transaction_id", "fraud_probability")),
        ("cashflow_shortfall", ("business_id", "predicted_shortfall_amount", "predicted_shortfall_flag")),
        ("loan_default", ("loan_id", "predicted_days_to_default", "predicted_default_flag")))]
    files += [file_row("beta", "product_recommendation.csv", ["customer_id", "adoption_probability"]),
              file_row("beta", "fraud_detection.csv", ["transaction_id", "fraud_probability"]),
              file_row("gamma", None, None),
              file_row(".hidden", "product_recommendation.csv", ["customer_id", "adoption_probability"])]
    files = [f[:4] + (now,) for f in files]
    root = write_tables(spark, {
        "submission_files": files, "submission_rows": rows,
        "adoption_answers": [(f"c{i}", y) for i, y in enumerate(labels)],
        "fraud_answers": [(f"t{i}", y) for i, y in enumerate(fraud)],
        "cashflow_answers": [(f"b{i}", a, f) for i, (a, f) in enumerate(cash)],
        "loan_answers": [(f"l{i}", d, f) for i, (d, f) in enumerate(loan)],
    })
    subs = lb.load(spark, root)
    s = lb.prepare(subs)
    return (lb.leaderboard(subs.files, lb.challenge_scores(s)).collect(), lb.error_report(subs, s).collect(),
            lb.metrics_long(lb.challenge_scores(s)).collect())


def test_broken_files_only_harm_their_pair(board):
    rows, errors, long = board
    teams = [r["team"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert ".hidden" not in teams and set(teams) == {"alpha", "beta", "gamma"}
    by_team = {r["team"]: r for r in rows}
    msgs = {(e["team"], e["challenge"], e["message"]) for e in errors}
    assert ("beta", "fraud_detection", "2 IDs in answer key not found in submission") in msgs
    assert {m for t, c, m in msgs if t == "gamma"} == {"no submission file found"}
    assert sum(1 for t, _, _ in msgs if t == "gamma") == 4
    # the loan flag 0.7 truncates to 0, a valid flag
    assert by_team["alpha"]["ld_r2"] is not None
    assert by_team["beta"]["fd_auc_pr"] is None and by_team["beta"]["pr_auc_roc"] is not None
    assert by_team["gamma"]["composite"] is None and teams[-1] == "gamma"
    primaries = [m["value"] for m in long if m["team"] == "alpha" and (m["challenge"], m["metric"]) in {
        ("product_recommendation", "AUC-ROC"), ("fraud_detection", "AUC-PR"),
        ("cashflow_shortfall", "R²"), ("loan_default", "R²")}]
    assert len(primaries) == 4
    assert by_team["alpha"]["composite"] == pytest.approx(round(sum(primaries) / 4, 4), abs=1e-4)
    assert by_team["beta"]["composite"] == by_team["beta"]["pr_auc_roc"]


def test_plans_have_no_python_udf_and_bucketed_windows(spark, odd):
    from propensity.operators.ordering import asc, desc, global_positions
    from propensity.plans import campaign

    scores = campaign.team_scores(spark.read.parquet(f"{odd}/submission_rows.parquet"), campaign.TEAM)
    ranked = global_positions(scores, [desc("adoption_probability"), asc("customer_id")], buckets=4)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    master_plan = master.master_from_root(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in master_plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows if "sum(_copies" in line)
