import pytest

from propensity.plans import profiles
from tests.helpers import assert_same_rows

CASES = [
    ("table_shapes_job", "TABLE_SHAPES_SQL", ["table_name"]),
    ("null_counts_job", "NULL_COUNTS_SQL", ["table_name", "column_name"]),
    ("column_profile_job", "COLUMN_PROFILE_SQL", ["table_name", "column_name"]),
    ("quality_gates_job", "QUALITY_GATES_SQL", ["table_name", "column_name"]),
    ("value_counts_job", "VALUE_COUNTS_SQL", ["table_name", "column_name", "rank"]),
    ("category_variants_job", "CATEGORY_VARIANTS_SQL", ["table_name", "column_name", "raw_value"]),
    ("label_rate_job", "LABEL_RATE_SQL", ["source"]),
    ("orphan_report_job", "ORPHAN_REPORT_SQL", ["child_table"]),
    ("duplicate_report_job", "DUPLICATE_REPORT_SQL", ["table_name"]),
    ("extract_health_summary_job", "EXTRACT_HEALTH_SUMMARY_SQL", ["table_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql, key):
    assert_same_rows(getattr(profiles, job)(spark, odd), odd, getattr(profiles, sql), key)


def test_approximate_profile_is_close(spark, odd):
    exact = {(r["table_name"], r["column_name"]): r for r in profiles.column_profile_job(spark, odd).collect()}
    approx = profiles.approx_column_profile_job(spark, odd).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["table_name"], r["column_name"])]
        assert (r["count"], r["null"], r["dtype"]) == (e["count"], e["null"], e["dtype"])
        if e["nunique"] <= 1:
            assert r["nunique"] == e["nunique"]
        else:
            assert abs(r["nunique"] - e["nunique"]) <= 0.05 * e["nunique"]


def test_submission_profile_counts(spark, odd):
    rows = {r["file_path"]: r for r in profiles.submission_profile_job(spark, odd).collect()}
    assert any(r["hidden"] for r in rows.values())
    for r in rows.values():
        assert r["repeated_id_rows"] >= 0 and r["unknown_ids"] >= 0 and r["missing_answer_ids"] >= 0
        assert r["rows"] >= r["null_predictions"] and r["rows"] >= r["late_rows"]


def test_submission_profile_matches_reference_sql(spark, odd):
    assert_same_rows(profiles.submission_profile_job(spark, odd), odd, profiles.SUBMISSION_PROFILE_SQL, ["file_path"])


def test_reports_on_empty_tables(spark):
    from propensity.plans import profiles

    empty = spark.createDataFrame([], "customer_id string, adopted_new_product int")
    assert {r["null_pct"] for r in profiles.column_profile("t", empty).collect()} == {None}
    assert profiles.label_rates([("t", empty, "adopted_new_product")]).first()["rate"] is None
    assert profiles.orphan_report(empty, {"t": empty}).first()["orphan_share"] is None
