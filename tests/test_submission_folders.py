"""Reading team folders of CSV files; the submissions are made up for the tests."""

import pytest

from propensity.sources import folders
from propensity.sources.folders import read_submission_folders
from propensity.sources.submissions import land, registered_files, roster


def _write(root, team, name, text):
    (root / team).mkdir(exist_ok=True)
    (root / team / name).write_text(text)


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("submissions")
    _write(root, "team a+b", "fraud_detection.csv", "fraud_probability,note,transaction_id\n0.5,x,T1\nNA,y,T2\nhigh,z,T2\n")
    _write(root, "team_c", "fraud_detection.csv", '"transaction_id","fraud_probability"\n" T""1,\n",0.25\n')
    _write(root, "team_c", "loan_default.csv", "loan_id\nL1\n")
    _write(root, "team_c", "notes.csv", "anything\n1\n")
    _write(root, "team_c", "read me.txt", "fraud_probability\n")
    _write(root, "team_d", "fraud_detection.csv", "")
    _write(root, "team [e]", "fraud_detection.csv", "transaction_id,fraud_probability\nT1,1\n" + "x," * 30000 + "\n")
    _write(root, "team [e]", "loan_default.csv", "loan_id,predicted_days_to_default\nL2,7\n")
    _write(root, ".hidden", "fraud_detection.csv", "transaction_id,fraud_probability\nT1,1\n")
    (root / "team_f").mkdir()
    return read_submission_folders(spark, str(root))


def test_columns_are_bound_by_each_files_header(found):
    headers = {(r["team"], r["challenge"]): r["header"] for r in registered_files(found.files).collect() if r["header"]}
    assert headers == {
        ("team a+b", "fraud_detection"): ["fraud_probability", "note", "transaction_id"],
        ("team_c", "fraud_detection"): ["transaction_id", "fraud_probability"],
        ("team_c", "loan_default"): ["loan_id"],
        ("team [e]", "loan_default"): ["loan_id", "predicted_days_to_default"],
    }
    landed = sorted((r["team"], r["challenge"], r["id"], r["prediction"] or 0) for r in land(found.rows).collect())
    assert landed == [
        ("team [e]", "loan_default", "L2", 7),
        ("team a+b", "fraud_detection", "T1", 0.5),
        ("team a+b", "fraud_detection", "T2", 0),
        ("team a+b", "fraud_detection", "T2", 0),
        ("team_c", "fraud_detection", ' T"1,\n', 0.25),
        ("team_c", "loan_default", "L1", 0),
    ]


def test_broken_files_are_listed_and_stop_no_other(found):
    assert {r["file_path"]: r["reason"] for r in found.unreadable.collect()} == {
        "submissions/team_d/fraud_detection.csv": "empty",
        "submissions/team [e]/fraud_detection.csv": "can't be read",
    }


def test_teams_without_files_are_known_and_hidden_ones_are_not(found):
    assert {r["team"] for r in roster(found.files).collect()} == {"team a+b", "team_c", "team_d", "team [e]", "team_f"}


def test_headers_are_found_without_sorting_the_records(spark, tmp_path, monkeypatch, capsys):
    _write(tmp_path, "team_a", "fraud_detection.csv", "transaction_id,fraud_probability\nT1,0.5\nT2,1\n")
    plans = {}

    def explained(df, name, write=folders.materialize):
        capsys.readouterr()
        df.explain()
        plans[name] = capsys.readouterr().out
        return write(df, name)

    monkeypatch.setattr(folders, "materialize", explained)
    assert read_submission_folders(spark, str(tmp_path)).rows.count() == 2
    assert "HashAggregate" in plans["submission-headers"] and "Sort" not in plans["submission-headers"]
