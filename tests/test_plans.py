"""Physical plans stay JVM-side, avoid Cartesian products and push work to the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from carelens import params, queries
from carelens.functions import timestamp_literal
from carelens.operators.upsert import incremental_candidates
from carelens.plans.build import Build

LAZY_QUERIES = [
    "stage_screenings", "mart_population_insights", "analysis_followup_descriptive",
    "analysis_followup_risk_summary", "outreach_tiers_by_employer", "care_gap_outreach_list",
    "supplied_score_classification_report", "supplied_score_roc_auc",
    "supplied_score_calibration", "followup_null_profile", "days_to_result_summary",
    "rule_based_completion_score", "eligible_unscreened_members", "check_orphan_references",
    "check_unknown_categories", "screening_profile", "late_arrival_profile",
    "days_to_first_screening_quantiles", "approx_members_screened_by_employer",
    "employer_scorecard", "fact_as_of_ingestion_time", "append_screenings_with_ids",
]
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_udf_or_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(queries, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_incremental_candidate_bounds_reach_the_scan(spark, small_dir):
    b = Build(spark, small_dir)
    cands = incremental_candidates(b.stg_screenings, (params.CUTOFF, params.AS_OF))
    text = plan_text(cands)
    assert "PushedFilters" in text and "ingested_at" in text.split("PushedFilters")[1][:400]


def test_point_in_time_filter_reaches_the_scan(spark, small_dir):
    b = Build(spark, small_dir)
    text = plan_text(b.stg_screenings.where(F.col("loaded_at") <= timestamp_literal(
        params.CUTOFF)))
    assert "LessThanOrEqual(ingested_at" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(queries.late_arrival_profile(spark, small_dir))
    schema = text.split("ReadSchema: ")[1].splitlines()[0]
    assert schema == "struct<screening_id:string,screening_date:date,ingested_at:timestamp>"


def test_narrow_fact_result_reads_only_its_inputs(spark, small_dir):
    text = plan_text(queries.approx_members_screened_by_employer(spark, small_dir))
    schema = text.split("ReadSchema: ")[1].splitlines()[0]
    assert set(schema[len("struct<"):-1].split(",")) == {
        "screening_id:string", "member_id:string", "employer_id:string", "ingested_at:timestamp"}


def test_members_are_joined_on_their_id(spark, small_dir):
    text = plan_text(Build(spark, small_dir).mart_population_insights())
    assert "hashpartitioning(member_key" not in text


def test_distinct_member_counts_avoid_expand(spark, small_dir):
    text = plan_text(Build(spark, small_dir).mart_program_health())
    assert "Expand" not in text
