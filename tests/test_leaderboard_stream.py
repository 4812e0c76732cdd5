"""The streamed leaderboard counts rows for the folder of their file, also after a restart and a late batch."""

from pyspark.sql import functions as F

from propensity.plans import leaderboard as lb
from propensity.streaming.leaderboard_merge import stream_leaderboard
from tests.helpers import _close


def test_rows_that_name_another_team_survive_a_restart(spark, sf0001, tmp_path):
    subs = lb.load(spark, sf0001)
    renamed = F.when(F.crc32(F.coalesce("transaction_id", F.lit("")).cast("binary")) % 10 == 0, "team_elsewhere").otherwise(F.col("team"))
    fraud = subs.rows.where(F.col("file_path").endswith("fraud_detection.csv")).withColumn("team", renamed)
    want = lb.leaderboard(subs.files, lb.challenge_scores(lb.prepare(lb.Submissions(subs.files, fraud, subs.keys))))
    landing, state = str(tmp_path / "rows"), str(tmp_path / "state")
    half = F.crc32(F.coalesce("transaction_id", F.lit("x")).cast("binary")) % 2 == 0
    for part in (half, ~half):
        fraud.where(part).coalesce(1).write.mode("append").parquet(landing)
        got = stream_leaderboard(spark, landing, subs.files, subs.keys, state)  # resumes from its checkpoint
    want, got = ({r["team"]: r for r in df.collect()} for df in (want, got))
    assert want.keys() == got.keys() and any(r["fd_auc_pr"] is not None for r in want.values())
    for team in want:
        assert all(_close(want[team][c], got[team][c]) for c in lb.LEADERBOARD_COLUMNS), team
