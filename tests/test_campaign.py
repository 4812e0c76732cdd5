import pytest
from pyspark.sql import functions as F

from propensity.operators.ordering import asc, desc, global_positions
from propensity.plans import campaign
from tests.helpers import assert_same_rows

CASES = [
    ("campaign_filter", "CAMPAIGN_FILTER_SQL", ["campaign_rank"]),
    ("campaign_kpis", "CAMPAIGN_KPIS_SQL", None),
    ("segment_summary", "SEGMENT_SUMMARY_SQL", ["position"]),
    ("cohort_comparison", "COHORT_COMPARISON_SQL", ["segment"]),
    ("product_mix", "PRODUCT_MIX_SQL", ["product_flag"]),
    ("top_k_by_state", "TOP_K_BY_STATE_SQL", ["campaign_rank"]),
    ("distinct_states", "DISTINCT_STATES_SQL", ["state"]),
]


@pytest.fixture(scope="module")
def ranked(spark, odd):
    return campaign.campaign_ranking(spark, odd)


def test_ranking_matches_reference_sql(ranked, odd):
    assert_same_rows(ranked, odd, campaign.CAMPAIGN_RANKING_SQL, ["campaign_rank"])


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_summaries_match_reference_sql(ranked, odd, name, sql, key):
    if name == "campaign_kpis":
        df = campaign.campaign_kpis(ranked, campaign.campaign_filter(ranked))
    elif name == "segment_summary":
        df = campaign.segment_summary(campaign.campaign_filter(ranked))
    else:
        df = getattr(campaign, name)(ranked)
    assert_same_rows(df, odd, getattr(campaign, sql), key)


@pytest.mark.parametrize("buckets", [1, 4, 17])
def test_ranks_do_not_depend_on_buckets_or_partitions(spark, odd, buckets):
    scores = campaign.team_scores(spark.read.parquet(f"{odd}/submission_rows.parquet"), campaign.TEAM)
    scores = scores.repartition(buckets + 2)
    ranked = global_positions(scores, [desc("adoption_probability"), asc("customer_id")], buckets=buckets)
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    expected = sorted(scores.collect(), key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0] is not None, r[0] or ""))
    assert [(r[0], r[1]) for r in rows] == [(r[0], r[1]) for r in expected]


def test_hot_repeated_key_is_expanded_in_chunks(spark, monkeypatch):
    from propensity.operators import ordering
    monkeypatch.setattr(ordering, "EXPAND_CHUNK", 7)
    df = spark.range(100).select(F.lit("hot").alias("k"), F.lit(0.5).alias("s")).unionByName(
        spark.createDataFrame([("a", 0.9), ("z", 0.1), ("b", None)], "k string, s double"))
    ranked = global_positions(df, [desc("s"), asc("k")], buckets=3).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 104))
    assert ranked[0]["k"] == "a" and ranked[101]["k"] == "z" and ranked[102]["k"] == "b"
    assert all(r["k"] == "hot" for r in ranked[1:101])


def test_export_keeps_rank_order(ranked, spark):
    from propensity.session import table_dir
    out = campaign.submission_export(ranked, table_dir(spark, "test_export"))
    got = [(r[0], r[1]) for r in out.collect()]
    want = [(r[0], r[1]) for r in ranked.orderBy("campaign_rank").select("customer_id", "adoption_probability").collect()]
    assert got == want


def test_lift_matches_reference_sql(ranked, spark, odd):
    answers = spark.read.parquet(f"{odd}/adoption_answers.parquet")
    assert_same_rows(campaign.campaign_lift(ranked, answers), odd, campaign.CAMPAIGN_LIFT_SQL, ["band"])
