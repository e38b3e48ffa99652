"""Client marts: program health, population insights, outcomes, and the employer scorecard.

Distinct-member counts are computed by first reducing to one row per (group, member) and then
summing 0/1 flags. Several ``count(DISTINCT ...)`` in one aggregate would make Spark replicate
every input row once per distinct expression; the two-step form shuffles each row once and
aggregates partially on the map side at both steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import (
    engagement_segment,
    flag,
    pct,
    per1k,
    ratio,
    round_half_up,
    safe_divide,
    scaled_rate,
    score_points,
    timestamp_literal,
)


def _exact_quantile(col: str, p: float) -> Column:
    """Observed value at rank ceil(p * n) in ascending order (NULL ignored), as DOUBLE.

    ``percentile_disc`` keeps a value-to-count map per group, so memory is bounded by the
    number of distinct values (days here), not by the number of rows.
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})").cast("double")


def speed_points(mean_days: Column, corrected: bool = False) -> Column:
    """Points for speed to first screening.

    Default: 10 if the mean is at most 10, 5 if it lies between 11 and 20 inclusive, else 0
    (a mean strictly between 10 and 11 earns nothing). Corrected: 5 for any mean above 10 and
    at most 20.
    """
    mid = (mean_days > 10) & (mean_days <= 20) if corrected else mean_days.between(11, 20)
    return F.when(mean_days <= 10, 10).when(mid, 5).otherwise(0)


def program_health_metrics(summary: DataFrame) -> DataFrame:
    """Per-employer enrollment metrics from the enrollment summary, before the employer join."""
    members = (
        summary.where(F.col("member_id").isNotNull())
        .groupBy("employer_id", "member_id")
        .agg(
            F.max(flag(F.col("enrollment_status") == "Active")).alias("is_active"),
            F.max(flag(F.col("enrollment_status") == "Completed")).alias("is_completed"),
            F.max(flag(F.col("enrollment_status") == "Inactive")).alias("is_inactive"),
            F.max(flag(F.col("has_completed_screening") == 1)).alias("is_screened"),
            F.max(flag(F.col("multiple_screenings_flag") == 1)).alias("is_repeat"),
        )
        .groupBy("employer_id")
        .agg(
            F.count(F.lit(1)).alias("total_enrolled_members"),
            F.sum("is_active").alias("active_members"),
            F.sum("is_completed").alias("completed_members"),
            F.sum("is_inactive").alias("inactive_members"),
            F.sum("is_screened").alias("members_completed_screening"),
            F.sum("is_repeat").alias("members_with_multiple_screenings"),
        )
    )
    rows = summary.groupBy("employer_id").agg(
        F.sum("total_screenings").alias("total_screenings"),
        F.avg("days_to_first_screening").alias("avg_days_to_first_screening"),
        _exact_quantile("days_to_first_screening", 0.5).alias("median_days_to_first_screening"),
        _exact_quantile("days_to_first_screening", 0.9).alias("p90_days_to_first_screening"),
        F.sum("follow_ups_needed").alias("total_follow_ups_needed"),
        F.sum("follow_ups_completed").alias("total_follow_ups_completed"),
        F.sum("total_screening_cost").alias("total_program_cost"),
        F.avg("total_screening_cost").alias("avg_cost_per_member"),
        F.sum("cancer_detections").alias("total_cancer_detections"),
    )
    # Enrollments that all lack a member are still enrollments: of nobody, so the rate is 0.
    return rows.join(members, "employer_id", "left").fillna(0, ["total_enrolled_members"])


def program_health_score(corrected: bool = False) -> Column:
    """0-100 score from an employer's active and screened members, follow-ups and mean wait."""
    score = (
        score_points("active_members", "total_enrolled_members", 20)
        + score_points("members_completed_screening", "total_enrolled_members", 35)
        + score_points("total_follow_ups_completed", "total_follow_ups_needed", 35)
        + speed_points(F.col("avg_days_to_first_screening"), corrected)
    )
    return F.round(score.cast("double"), 0)


def mart_program_health(dim_employer: DataFrame, summary: DataFrame,
                        run_ts: dt.datetime = params.RUN_TS,
                        corrected: bool = False) -> DataFrame:
    """One row per employer: enrollment, participation, speed, compliance, cost and a 0-100
    program health score. Enrollments are credited to the enrollment's employer."""
    m = program_health_metrics(summary)
    j = dim_employer.join(m, "employer_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(
        "employer_id", "employer_name", "industry", "employee_count", "state",
        "contract_start_date",
        zero("total_enrolled_members"), zero("active_members"), zero("completed_members"),
        zero("inactive_members"),
        pct("total_enrolled_members", "employee_count").alias("enrollment_rate_pct"),
        zero("members_completed_screening"), zero("total_screenings"),
        pct("members_completed_screening", "total_enrolled_members").alias(
            "participation_rate_pct"),
        ratio("total_screenings", "members_completed_screening").alias(
            "avg_screenings_per_participating_member"),
        round_half_up("avg_days_to_first_screening", 1).alias("avg_days_to_first_screening"),
        round_half_up("median_days_to_first_screening", 1).alias(
            "median_days_to_first_screening"),
        round_half_up("p90_days_to_first_screening", 1).alias("p90_days_to_first_screening"),
        zero("total_follow_ups_needed"), zero("total_follow_ups_completed"),
        pct("total_follow_ups_completed", "total_follow_ups_needed").alias(
            "follow_up_compliance_rate_pct"),
        zero("total_program_cost"),
        round_half_up("avg_cost_per_member", 2).alias("avg_cost_per_member"),
        ratio("total_program_cost", "members_completed_screening").alias(
            "cost_per_completed_screening"),
        zero("members_with_multiple_screenings"),
        pct("members_with_multiple_screenings", "members_completed_screening").alias(
            "repeat_screening_rate_pct"),
        zero("total_cancer_detections"),
        per1k("total_cancer_detections", "total_screenings").alias(
            "cancers_detected_per_1000_screenings"),
        program_health_score(corrected).alias("program_health_score"),
        timestamp_literal(run_ts).alias("calculated_at"),
    )


POPULATION_CELL = ("employer_id", "age_group", "gender", "state", "high_risk_flag")


def mart_population_insights(dim_member: DataFrame, summary: DataFrame,
                             run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Screening rate, engagement segment and care gap per employer and demographic cell.

    Enrollment rows join the member dimension on ``member_id`` (unknown members drop); the
    employer is the enrollment's, the demographics the member's. NULLs form their own cells.
    """
    members = dim_member.select("member_id", "age_group", "gender", "state", "high_risk_flag")
    rows = summary.select(
        "employer_id", "member_id", "has_completed_screening",
        "multiple_screenings_flag", "total_screenings", "follow_ups_needed",
        "follow_ups_completed", "cancer_detections", "abnormal_results",
        "days_to_first_screening",
    ).join(members, "member_id", "inner")
    per_member = rows.groupBy(*POPULATION_CELL, "member_id").agg(
        F.max(flag(F.col("has_completed_screening") == 1)).alias("screened"),
        F.max(flag(F.col("has_completed_screening") == 0)).alias("not_screened"),
        F.max(flag(F.col("multiple_screenings_flag") == 1)).alias("repeat"),
        F.count(F.lit(1)).alias("enrollment_rows"),
        F.sum("total_screenings").alias("total_screenings"),
        F.sum("follow_ups_needed").alias("follow_ups_needed"),
        F.sum("follow_ups_completed").alias("follow_ups_completed"),
        F.sum("cancer_detections").alias("cancer_detections"),
        F.sum("abnormal_results").alias("abnormal_results"),
        F.sum("days_to_first_screening").alias("days_sum"),
        F.count("days_to_first_screening").alias("days_n"),
    )
    cells = per_member.groupBy(*POPULATION_CELL).agg(
        F.count("member_id").alias("total_members"),
        F.sum("screened").alias("members_screened"),
        F.sum("not_screened").alias("members_not_screened"),
        F.sum("enrollment_rows").alias("enrollment_rows"),
        F.sum("total_screenings").alias("total_screenings"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        F.sum("repeat").alias("members_with_multiple_screenings"),
        F.sum("follow_ups_needed").alias("follow_ups_needed"),
        F.sum("follow_ups_completed").alias("follow_ups_completed"),
        F.sum("cancer_detections").alias("cancer_detections"),
        F.sum("abnormal_results").alias("abnormal_results"),
    )
    rate = scaled_rate("members_screened", "total_members", 100)
    return cells.select(
        *POPULATION_CELL,
        "total_members", "members_screened", "members_not_screened",
        pct("members_screened", "total_members").alias("screening_rate_pct"),
        "total_screenings",
        ratio("total_screenings", "enrollment_rows").alias("avg_screenings_per_member"),
        F.round(safe_divide("days_sum", "days_n"), 1).alias("avg_days_to_first_screening"),
        "members_with_multiple_screenings",
        pct("members_with_multiple_screenings", "members_screened").alias(
            "repeat_screening_rate_pct"),
        "follow_ups_needed", "follow_ups_completed",
        pct("follow_ups_completed", "follow_ups_needed").alias("follow_up_compliance_rate_pct"),
        "cancer_detections", "abnormal_results",
        per1k("cancer_detections", "total_screenings").alias("cancer_detection_rate_per_1000"),
        engagement_segment(rate).alias("engagement_risk_segment"),
        flag(F.col("members_not_screened") > 0).alias("has_care_gap"),
        timestamp_literal(run_ts).alias("calculated_at"),
    )


def _outcome_sums() -> list[Column]:
    return [
        F.count_if(F.col("normal_flag") == 1).alias("normal_results"),
        F.count_if(F.col("abnormal_flag") == 1).alias("abnormal_results"),
        F.count_if(F.col("cancer_detected_flag") == 1).alias("cancer_detections"),
        F.count_if(F.col("follow_up_needed")).alias("follow_ups_needed"),
        F.count_if(F.col("follow_up_completed_flag") == 1).alias("follow_ups_completed"),
        F.count_if(F.col("follow_up_missing_flag") == 1).alias("follow_ups_missing"),
    ]


OUTCOME_COUNTS = ("normal_results", "abnormal_results", "cancer_detections",
                  "follow_ups_needed", "follow_ups_completed", "follow_ups_missing")


def outcomes_by_employer(fct: DataFrame, corrected: bool = False,
                         by: tuple[str, ...] = ("employer_id",)) -> DataFrame:
    """Per-employer outcome aggregates, credited to the screening's own employer.

    Default mode reproduces the two-level rollup: groups of (employer, type, result) first, then
    the employer's ``unique_members_screened`` is the number of distinct per-group member counts
    and turnaround and cost are unweighted means of group means. Corrected mode counts members
    and averages over screenings, and may group ``by`` more columns.
    """
    if corrected:
        return fct.groupBy(*by).agg(
            F.count(F.lit(1)).alias("total_screenings"),
            F.count_distinct("member_id").alias("unique_members_screened"),
            *_outcome_sums(),
            F.avg("days_to_result").alias("avg_days_to_result"),
            F.sum("cost").alias("total_program_cost"),
            F.avg("cost").alias("avg_cost_per_screening"),
        )
    group = ("employer_id", "screening_type", "result")
    figures = fct.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_screenings"),
        *_outcome_sums(),
        F.avg("days_to_result").alias("avg_days_to_result"),
        F.sum("cost").alias("total_cost"),
        F.avg("cost").alias("avg_cost_per_screening"),
    )
    # counted apart, because one aggregate for both would shuffle every figure once per member
    members = fct.groupBy(*group).agg(
        F.count_distinct("member_id").alias("unique_members_screened"))
    both = figures.unionByName(members, allowMissingColumns=True)
    groups = both.groupBy(*group).agg(*[F.max(c).alias(c) for c in both.columns if c not in group])
    return groups.groupBy("employer_id").agg(
        F.sum("total_screenings").alias("total_screenings"),
        F.count_distinct("unique_members_screened").alias("unique_members_screened"),
        *[F.sum(c).alias(c) for c in OUTCOME_COUNTS],
        F.avg("avg_days_to_result").alias("avg_days_to_result"),
        F.sum("total_cost").alias("total_program_cost"),
        F.avg("avg_cost_per_screening").alias("avg_cost_per_screening"),
    )


def outcomes_quality_score() -> Column:
    """0-100 score from completed follow-ups, mean turnaround and cancers found per thousand."""
    score = (
        score_points("follow_ups_completed", "follow_ups_needed", 50)
        + F.when(F.col("avg_days_to_result") <= 14, 25).otherwise(0)
        + F.when(scaled_rate("cancer_detections", "total_screenings", 1000) >= 4, 25).otherwise(0)
    )
    return F.round(score.cast("double"), 0)


def mart_outcomes_summary(dim_employer: DataFrame, fct: DataFrame,
                          run_ts: dt.datetime = params.RUN_TS,
                          corrected: bool = False) -> DataFrame:
    """One row per employer: result mix, detection rate, care gaps, turnaround, cost and a
    0-100 outcomes quality score."""
    o = outcomes_by_employer(fct, corrected)
    j = dim_employer.select("employer_id", "employer_name", "industry", "state").join(
        o, "employer_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "employer_id", "employer_name", "industry", "state",
        zero("total_screenings").alias("total_screenings"),
        zero("unique_members_screened").alias("unique_members_screened"),
        zero("normal_results").alias("normal_results"),
        zero("abnormal_results").alias("abnormal_results"),
        zero("cancer_detections").alias("cancer_detections"),
        pct("normal_results", "total_screenings").alias("normal_rate_pct"),
        pct("abnormal_results", "total_screenings").alias("abnormal_rate_pct"),
        pct("cancer_detections", "total_screenings").alias("cancer_detection_rate_pct"),
        per1k("cancer_detections", "total_screenings").alias(
            "cancers_detected_per_1000_screenings"),
        zero("follow_ups_needed").alias("follow_ups_needed"),
        zero("follow_ups_completed").alias("follow_ups_completed"),
        zero("follow_ups_missing").alias("follow_ups_missing"),
        pct("follow_ups_completed", "follow_ups_needed").alias("follow_up_completion_rate_pct"),
        (zero("abnormal_results") + zero("cancer_detections")).alias(
            "total_care_gaps_identified"),
        zero("follow_ups_completed").alias("care_gaps_addressed"),
        zero("follow_ups_missing").alias("care_gaps_remaining"),
        round_half_up("avg_days_to_result", 1).alias("avg_days_to_result"),
        zero("total_program_cost").alias("total_program_cost"),
        round_half_up("avg_cost_per_screening", 2).alias("avg_cost_per_screening"),
        F.round(safe_divide("total_program_cost", "cancer_detections"), 0).alias(
            "cost_per_cancer_detected"),
        outcomes_quality_score().alias("outcomes_quality_score"),
        timestamp_literal(run_ts).alias("calculated_at"),
    )


def employer_scorecard(program_health: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One client-facing row per employer combining the program health and outcomes scores."""
    ph = program_health.select(
        "employer_id", "employer_name", "program_health_score", "participation_rate_pct",
        "follow_up_compliance_rate_pct")
    oc = outcomes.select(
        "employer_id", "outcomes_quality_score", "total_screenings",
        "cancers_detected_per_1000_screenings")
    return ph.join(oc, "employer_id", "inner").select(
        "employer_id", "employer_name", "program_health_score", "participation_rate_pct",
        "follow_up_compliance_rate_pct", "outcomes_quality_score", "total_screenings",
        "cancers_detected_per_1000_screenings")
