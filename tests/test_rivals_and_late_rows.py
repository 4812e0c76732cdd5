"""Comparisons of teams and the stream of late rows, on small made-up submissions and on the tables."""

import random
import shutil
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from propensity.operators import comparison
from propensity.operators.comparison import auc_differences, rank_correlation
from propensity.plans import rivals
from propensity.sources.files import materialize
from propensity.sources.tables import SCHEMAS
from propensity.streaming import late_share as late
from tests.helpers import assert_same_rows


def test_correlation_of_copies_and_constants(spark):
    draw = random.Random(1)
    scores = {f"c{i}": round(draw.random(), 1) for i in range(60)}
    rows = [("a", i, s) for i, s in scores.items()]
    rows += [("copy", i, s**3 - 5) for i, s in scores.items()] + [("upside", i, -s) for i, s in scores.items()]
    rows += [("flat", i, 0.5) for i in scores] + [("few", "c1", 0.1), ("alone", "x", 0.1)]
    found = rank_correlation(spark.createDataFrame(rows, "team string, id string, score double")).collect()
    got = {(r["team_a"], r["team_b"]): (r["shared_customers"], r["rank_correlation"]) for r in found}
    assert got["a", "copy"] == (60, 1.0) and got["a", "upside"] == (60, -1.0)
    assert got["a", "flat"] == (60, None) and got["a", "few"] == (1, None) and ("a", "alone") not in got


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_correlation_equals_plain_ranks(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(rivals.team_score_correlation_job(spark, root), root, rivals.TEAM_SCORE_CORRELATION_SQL, ["team_a", "team_b"])


def _plain_test(labels, a, b):
    pos, neg = [i for i in labels if labels[i]], [i for i in labels if not labels[i]]
    kernel = lambda s, i, j: (s[i] > s[j]) + (s[i] == s[j]) / 2
    up = {t: [sum(kernel(s, i, j) for j in neg) / len(neg) for i in pos] for t, s in (("a", a), ("b", b))}
    down = {t: [sum(kernel(s, i, j) for i in pos) / len(pos) for j in neg] for t, s in (("a", a), ("b", b))}
    auc_a, auc_b = (sum(up[t]) / len(pos) for t in "ab")
    if min(len(pos), len(neg)) < 2:
        return auc_a, auc_b, None, None

    def variance(x, y):
        d = [p - q for p, q in zip(x, y)]
        return sum((v - sum(d) / len(d)) ** 2 for v in d) / (len(d) - 1)

    error = (variance(up["a"], up["b"]) / len(pos) + variance(down["a"], down["b"]) / len(neg)) ** 0.5
    return auc_a, auc_b, error, (auc_a - auc_b) / error if error else None


@pytest.mark.parametrize("positives", [1, 20])
def test_areas_are_tested_as_by_hand(spark, positives):
    draw = random.Random(6)
    labels = {f"c{i}": int(i < positives) for i in range(50)}
    teams = {t: {i: round(draw.random() + noise * y, 1) for i, y in labels.items()} for t, noise in (("a", 0.3), ("b", 0.5), ("c", 0))}
    teams["d"] = dict(teams["a"])
    rows = [(t, i, s, labels[i]) for t, scores in teams.items() for i, s in scores.items()]
    got = {r[:2]: r[2:] for r in map(tuple, auc_differences(spark.createDataFrame(rows, "team string, id string, score double, label int")).collect())}
    assert set(got) == set(combinations("abcd", 2))
    for (a, b), values in got.items():
        assert values == pytest.approx(_plain_test(labels, teams[a], teams[b]), abs=1e-12)


def test_significance_job_agrees_with_the_scores(spark, sf0001):
    from propensity.plans.leaderboard import score_ranking_job

    teams = {r["team"] for r in score_ranking_job(spark, sf0001).collect()}
    rows = rivals.leaderboard_significance_job(spark, sf0001).collect()
    assert {(r["team_a"], r["team_b"]) for r in rows} == set(combinations(sorted(teams), 2))
    assert all(0 <= r["auc_a"] <= 1 and r["std_error"] >= 0 for r in rows)


def test_pairs_of_teams_are_compared_by_short_rows_in_several_ranges(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(t, f"c{i}", round(draw.random(), 2)) for t in ("first team", "second team") for i in range(90)]
    scores = spark.createDataFrame(rows, "team string, id string, score double")
    whole = rank_correlation(scores).first()
    written = {}

    def keep(df, name):
        written[name] = {kind for _, kind in df.dtypes}
        return materialize(df, name)

    monkeypatch.setattr(comparison, "materialize", keep)
    monkeypatch.setattr(comparison, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(comparison, "buckets_for", lambda n: -(-n // 10))
    cut = rank_correlation(scores).first()
    assert tuple(cut[:3]) == ("first team", "second team", 90) and cut[3] == pytest.approx(whole[3])
    assert {"int"} in written.values()  # the table of every pair's customers holds neither names nor scores


def test_late_rows_equal_one_pass_however_the_stream_is_cut(spark, tmp_path):
    at = datetime(2026, 3, 1, 23, 30)
    names = SCHEMAS["submission_files"].names
    files = [dict(file_path=f"submissions/{t}/{n}", team=t, file_name=n, header=None, modified_at=at + timedelta(hours=k))
             for k, (t, n) in enumerate([("a", "x.csv"), ("a", "y.txt"), ("b", "x.csv"), (".c", "x.csv")])]
    files = spark.createDataFrame([tuple(f[n] for n in names) for f in files], SCHEMAS["submission_files"])
    draw, rows = random.Random(2), []
    for k, path in enumerate(["a/x.csv", "a/y.txt", "b/x.csv", ".c/x.csv", "d/x.csv"]):
        for delay in [timedelta(hours=24), timedelta(hours=24, seconds=1), timedelta(days=400), -timedelta(days=3)] * 5:
            rows.append(("other", f"submissions/{path}", at + timedelta(hours=k) + delay, *[None] * 10))
    draw.shuffle(rows)
    landing, state = tmp_path / "rows", str(tmp_path / "state")
    landing.mkdir()
    assert late.stream_late_share(spark, str(landing), files, state).count() == 0
    for k, part in enumerate([rows[:7], rows[7:60], rows[60:]]):
        spark.createDataFrame(part, SCHEMAS["submission_rows"]).coalesce(2).write.parquet(str(tmp_path / f"part{k}"))
        for f in (tmp_path / f"part{k}").glob("*.parquet"):
            shutil.copy(f, landing / f"{k}-{f.name}")
        got = late.stream_late_share(spark, str(landing), files, state)  # each call resumes where the last one stopped
    want = [("a", at.date(), 20, 10, 0.5), ("a", (at + timedelta(hours=1)).date(), 20, 10, 0.5), ("b", (at + timedelta(hours=2)).date(), 20, 10, 0.5)]
    assert sorted(map(tuple, got.collect())) == want


def test_more_files_make_no_more_batches(spark, tmp_path):
    at = datetime(2026, 3, 1)
    files = spark.createDataFrame([("submissions/a/x.csv", "a", "x.csv", None, at)], SCHEMAS["submission_files"])
    row = ("a", "submissions/a/x.csv", at, *[None] * 10)
    rows = spark.createDataFrame([row] * 18, SCHEMAS["submission_rows"])
    rows.repartition(9).write.parquet(str(tmp_path / "rows"))
    got = late.stream_late_share(spark, str(tmp_path / "rows"), files, str(tmp_path / "state"))
    assert [tuple(r) for r in got.collect()] == [("a", at.date(), 18, 0, 0.0)]
    assert len(list((tmp_path / "state/results").glob("batch=*"))) <= late.MOST_BATCHES


def test_late_share_job(spark, odd):
    assert_same_rows(late.stream_late_share_job(spark, odd), odd, late.STREAM_LATE_SHARE_SQL, ["team", "day"])
