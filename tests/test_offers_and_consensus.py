"""Next offers and the consensus submission against reference SQL and small made-up tables."""

import pytest

from propensity.operators import ordering
from propensity.plans import campaign, consensus, leaderboard, offers
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (offers.next_product_offer_job, offers.NEXT_PRODUCT_OFFER_SQL),
    (consensus.submission_blend_job, consensus.SUBMISSION_BLEND_SQL),
], ids=["offer", "blend"])
@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_jobs_match_reference_sql(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), root, sql, ["customer_id"])


def test_offer_ties_go_to_the_earlier_type(spark):
    people = spark.createDataFrame([(0,), (1,), (1 + 4,), (1 + 2,)], "held int")
    best = {r["held"]: (r["product_type"], r["share"]) for r in offers.best_offers(people).collect()}
    assert best[0] == ("checking", 0.75)
    assert best[1] == ("savings", 1 / 3)  # as common as a credit card
    assert best[32] == ("checking", 0.0)  # nobody holds a loan
    assert len(best) == 63


@pytest.mark.parametrize("job, sql, key", [
    (campaign.campaign_ranking_job, campaign.CAMPAIGN_RANKING_SQL, ["customer_id"]),
    (leaderboard.roc_points_job, leaderboard.ROC_POINTS_SQL, ["team", "point"]),
], ids=["ranking", "curve"])
def test_many_ordered_buckets_give_the_same_result(spark, monkeypatch, odd, job, sql, key):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 40)
    assert_same_rows(job(spark, odd), odd, sql, key)
