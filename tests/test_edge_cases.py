"""Hand-worked expectations on a tiny program: rates, quirks and their corrected forms."""

from __future__ import annotations

import tempfile

import pytest

from carelens import queries
from rows import edge_case_tables, write_tables


@pytest.fixture(scope="module")
def edge_dir(spark):
    return write_tables(edge_case_tables(spark), tempfile.mkdtemp(prefix="edge-"))


def by_employer(df):
    return {r["employer_id"]: r for r in df.collect()}


def test_stage_members_calendar_age(spark, edge_dir):
    ages = {r["member_id"]: r["age"] for r in queries.stage_members(spark, edge_dir).collect()}
    assert ages == {"A": 40, "B": 65, "C": 39, "D": 50, "X": 64}


def test_dim_member_age_groups(spark, edge_dir):
    groups = {r["member_id"]: r["age_group"] for r in queries.dim_member(spark, edge_dir).collect()}
    assert groups == {"A": "40-49", "B": "65+", "C": "Under 40", "D": "50-64", "X": "50-64"}


def test_program_health(spark, edge_dir):
    ph = by_employer(queries.mart_program_health(spark, edge_dir))
    fixed = by_employer(queries.mart_program_health_corrected(spark, edge_dir))
    e1, e2, e3 = ph["E1"], ph["E2"], ph["E3"]
    assert (e1["enrollment_rate_pct"], e2["enrollment_rate_pct"], e3["enrollment_rate_pct"]) == (
        30.0, 25.0, None)
    assert (e1["participation_rate_pct"], e2["participation_rate_pct"]) == (66.67, 100.0)
    assert (e1["total_screenings"], e2["total_screenings"], e3["total_screenings"]) == (3, 1, 0)
    assert (e1["avg_days_to_first_screening"], e1["median_days_to_first_screening"],
            e1["p90_days_to_first_screening"]) == (10.5, 10.0, 11.0)
    assert (e2["avg_days_to_first_screening"], e2["median_days_to_first_screening"],
            e2["p90_days_to_first_screening"]) == (-5.0, -5.0, -5.0)
    assert e3["avg_days_to_first_screening"] is None
    assert (e1["cost_per_completed_screening"], e2["cost_per_completed_screening"]) == (1050.0, 0.0)
    assert e3["cost_per_completed_screening"] is None
    assert (e1["program_health_score"], e2["program_health_score"], e3["program_health_score"]) == (
        65.0, 45.0, 0.0)
    assert fixed["E1"]["program_health_score"] == 70.0
    assert fixed["E2"]["program_health_score"] == 45.0


def test_outcomes_summary(spark, edge_dir):
    oc = by_employer(queries.mart_outcomes_summary(spark, edge_dir))
    fixed = by_employer(queries.mart_outcomes_summary_corrected(spark, edge_dir))
    assert [oc[e]["total_screenings"] for e in ("E1", "E2", "E3")] == [3, 2, 0]
    assert [oc[e]["unique_members_screened"] for e in ("E1", "E2", "E3")] == [1, 1, 0]
    assert [fixed[e]["unique_members_screened"] for e in ("E1", "E2", "E3")] == [2, 2, 0]
    assert (oc["E1"]["avg_days_to_result"], fixed["E1"]["avg_days_to_result"]) == (15.0, 12.7)
    assert oc["E2"]["avg_days_to_result"] == 14.0 and oc["E3"]["avg_days_to_result"] is None
    assert (oc["E1"]["avg_cost_per_screening"], fixed["E1"]["avg_cost_per_screening"]) == (
        825.0, 700.0)
    assert oc["E2"]["avg_cost_per_screening"] == 100.0
    e1, e2, e3 = oc["E1"], oc["E2"], oc["E3"]
    assert (e1["follow_ups_needed"], e1["follow_ups_completed"], e1["follow_ups_missing"]) == (1, 1, 0)
    assert (e2["follow_ups_needed"], e2["follow_ups_completed"], e2["follow_ups_missing"]) == (2, 0, 1)
    assert (e3["follow_ups_needed"], e3["follow_ups_completed"], e3["follow_ups_missing"]) == (0, 0, 0)
    assert [oc[e]["outcomes_quality_score"] for e in ("E1", "E2", "E3")] == [75.0, 25.0, 0.0]
    assert fixed["E1"]["outcomes_quality_score"] == 100.0


def test_followup_tables(spark, edge_dir):
    prep = queries.prep_followup_analysis(spark, edge_dir)
    assert sorted(r["screening_id"] for r in prep.collect()) == ["S3", "S4", "S5"]
    desc = {(r["segment_type"], r["segment_value"]): r
            for r in queries.analysis_followup_descriptive(spark, edge_dir).collect()}
    overall = desc[("Overall", "All Records")]
    assert (overall["total_records"], overall["completed"], overall["completion_rate_pct"]) == (
        3, 1, 33.3)
    slow = desc[("Days to Result", ">21 days")]
    assert (slow["total_records"], slow["completed"], slow["completion_rate_pct"]) == (2, 1, 50.0)
    assert ("Day of Week", None) in desc


def test_internal_checks_flag_missing_weekday(spark, edge_dir):
    report = {(r["table_name"], r["check_name"]): r
              for r in queries.quality_internal_ops(spark, edge_dir).collect()}
    row = report[("analysis_followup_descriptive", "not_null:segment_value")]
    assert (row["failures"], row["status"]) == (1, "error")


def test_risk_tiers_at_boundaries(spark, edge_dir):
    risk = {r["screening_id"]: r for r in queries.mart_followup_risk_prediction(
        spark, edge_dir).collect()}
    assert risk["S3"]["risk_category"].startswith("High Risk")
    assert risk["S3"]["outreach_priority"] == "Tier 2 - Standard Outreach"
    assert risk["S4"]["risk_category"].startswith("Medium Risk")
    assert risk["S4"]["outreach_priority"] == "Tier 3 - Monitor Only"
    assert risk["S5"]["risk_category"] is None
    assert risk["S5"]["outreach_priority"] == "Tier 3 - Monitor Only"
    assert risk["S5"]["predicted_completed"] is None


def test_empty_feature_table_keeps_overall_row(spark):
    from carelens.plans import followup
    base = spark.createDataFrame([], "screening_id string, outcome_binary bigint, age_group string,"
                                     " gender string, screening_type string,"
                                     " day_of_week_result_delivered string, days_to_result bigint")
    rows = followup.analysis_followup_descriptive(base).collect()
    assert [(r["segment_type"], r["total_records"], r["completed"], r["completion_rate_pct"])
            for r in rows] == [("Overall", 0, 0, None)]
