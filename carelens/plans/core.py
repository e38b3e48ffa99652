"""Core models: dimensions, the screening fact and the per-enrollment screening summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import (
    age_group,
    days_between,
    flag,
    follow_up_completed_flag,
    follow_up_missing_flag,
    ratio,
    surrogate_key,
)
from carelens.operators.latest import latest_per_key

FACT_COLUMNS = (
    "screening_key", "screening_id", "member_key", "employer_key", "provider_key", "member_id",
    "employer_id", "provider_id", "screening_date", "result_date", "screening_type", "result",
    "follow_up_needed", "follow_up_completed", "cost", "days_to_result", "cancer_detected_flag",
    "abnormal_flag", "normal_flag", "follow_up_completed_flag", "follow_up_missing_flag",
    "loaded_at",
)

#: What a fact row is made from; its keys and flags follow from these columns.
DELIVERED_COLUMNS = (
    "screening_id", "member_id", "employer_id", "provider_id", "screening_type", "screening_date",
    "result", "result_date", "follow_up_needed", "follow_up_completed", "cost", "days_to_result",
    "loaded_at",
)


def dim_employer(stg: DataFrame) -> DataFrame:
    """Employer dimension: hashed ``employer_key`` first, then the staged columns."""
    return stg.select(surrogate_key("employer_id").alias("employer_key"), *stg.columns)


def dim_provider(stg: DataFrame) -> DataFrame:
    """Provider dimension: hashed ``provider_key`` first, then the staged columns."""
    return stg.select(surrogate_key("provider_id").alias("provider_key"), *stg.columns)


def dim_member(stg: DataFrame) -> DataFrame:
    """Member dimension, one row per ``member_id``.

    Repeated member records are exact copies, so one is kept per id; the de-duplication is a
    hash aggregate with map-side combine, so heavily repeated ids do not pile up in one task.
    ``age_group`` follows ``high_risk_flag``.
    """
    one_per_member = stg.dropDuplicates(["member_id"])
    cols = [surrogate_key("member_id").alias("member_key")]
    for c in stg.columns:
        cols.append(F.col(c))
        if c == "high_risk_flag":
            cols.append(age_group("age").alias("age_group"))
    return one_per_member.select(*cols)


def fact_from_deliveries(stg_screenings: DataFrame, *others: str) -> DataFrame:
    """Shape staged deliveries (already one per screening) into fact rows: keys and flags. Columns
    named in ``others`` are kept at the end."""
    s = stg_screenings
    return s.select(
        surrogate_key("screening_id").alias("screening_key"),
        "screening_id",
        surrogate_key("member_id").alias("member_key"),
        surrogate_key("employer_id").alias("employer_key"),
        surrogate_key("provider_id").alias("provider_key"),
        "member_id", "employer_id", "provider_id", "screening_date", "result_date",
        "screening_type", "result", "follow_up_needed", "follow_up_completed", "cost",
        "days_to_result",
        flag(F.col("result") == "Cancer Detected").alias("cancer_detected_flag"),
        flag(F.col("result") == "Abnormal - Benign").alias("abnormal_flag"),
        flag(F.col("result") == "Normal").alias("normal_flag"),
        follow_up_completed_flag("follow_up_needed", "follow_up_completed").alias(
            "follow_up_completed_flag"),
        follow_up_missing_flag("follow_up_needed", "follow_up_completed").alias(
            "follow_up_missing_flag"),
        "loaded_at",
        *others,
    )


def latest_deliveries(stg_screenings: DataFrame) -> DataFrame:
    """The latest staged delivery of each screening (greatest ``loaded_at``)."""
    return latest_per_key(stg_screenings, "screening_id", "loaded_at")


def fct_screenings(stg_screenings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Screening fact rebuilt from all deliveries: one row per screening from its latest
    delivery, four hashed keys and five 0/1 flags. No dimension lookup, so no join.

    With ``columns``, only those fact columns are made: the rest is neither read nor shuffled.
    """
    if columns is None:
        return fact_from_deliveries(latest_deliveries(stg_screenings))
    rows = fact_from_deliveries(stg_screenings).select(
        *dict.fromkeys(["screening_id", "loaded_at", *columns]))
    return latest_per_key(rows, "screening_id", "loaded_at").select(*columns)


def member_screening_history(fct: DataFrame) -> DataFrame:
    """Screening history per member, aggregated before any join (one row per member)."""
    return fct.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_screenings"),
        F.count_if(F.col("cancer_detected_flag") == 1).alias("cancer_detections"),
        F.count_if(F.col("abnormal_flag") == 1).alias("abnormal_results"),
        F.count_if(F.col("normal_flag") == 1).alias("normal_results"),
        F.count_if(F.col("follow_up_needed")).alias("follow_ups_needed"),
        F.count_if(F.col("follow_up_completed_flag") == 1).alias("follow_ups_completed"),
        F.min("screening_date").alias("first_screening_date"),
        F.max("screening_date").alias("most_recent_screening_date"),
        F.sum("cost").alias("total_screening_cost"),
        F.avg("days_to_result").alias("avg_days_to_result"),
    )


SUMMARY_COLUMNS = (
    "member_key", "employer_key", "member_id", "employer_id", "enrollment_id", "enrollment_date",
    "enrollment_channel", "enrollment_status", "total_screenings", "cancer_detections",
    "abnormal_results", "normal_results", "follow_ups_needed", "follow_ups_completed",
    "first_screening_date", "most_recent_screening_date", "total_screening_cost",
    "avg_days_to_result", "has_completed_screening", "days_to_first_screening",
    "follow_up_completion_rate", "multiple_screenings_flag", "cancer_detected_flag", "loaded_at",
)


def summarize_enrollments(stg_enrollments: DataFrame, history: DataFrame) -> DataFrame:
    """Attach per-member screening history to enrollment rows (left join on ``member_id``)."""
    e = stg_enrollments.alias("e")
    h = history.alias("h")
    joined = e.join(h, F.col("e.member_id") == F.col("h.member_id"), "left")
    counts = ["total_screenings", "cancer_detections", "abnormal_results", "normal_results",
              "follow_ups_needed", "follow_ups_completed"]
    total = F.coalesce(F.col("h.total_screenings"), F.lit(0))
    return joined.select(
        surrogate_key(F.col("e.member_id")).alias("member_key"),
        surrogate_key(F.col("e.employer_id")).alias("employer_key"),
        F.col("e.member_id").alias("member_id"),
        F.col("e.employer_id").alias("employer_id"),
        "e.enrollment_id", "e.enrollment_date", "e.enrollment_channel",
        F.col("e.status").alias("enrollment_status"),
        *[F.coalesce(F.col(f"h.{c}"), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "h.first_screening_date", "h.most_recent_screening_date",
        F.coalesce(F.col("h.total_screening_cost"), F.lit(0)).cast("bigint").alias(
            "total_screening_cost"),
        "h.avg_days_to_result",
        flag(total > 0).alias("has_completed_screening"),
        days_between("h.first_screening_date", "e.enrollment_date").alias(
            "days_to_first_screening"),
        F.when(F.col("h.follow_ups_needed") > 0,
               ratio("h.follow_ups_completed", "h.follow_ups_needed")).alias(
            "follow_up_completion_rate"),
        flag(total >= 2).alias("multiple_screenings_flag"),
        flag(F.col("h.cancer_detections") > 0).alias("cancer_detected_flag"),
        F.col("e.loaded_at").alias("loaded_at"),
    )


def member_enrollment_summary(stg_enrollments: DataFrame, fct: DataFrame) -> DataFrame:
    """Screening history per enrollment, keeping enrollments never screened.

    The fact is reduced to one row per member first, so the join moves one row per member
    rather than one per screening. A member's history follows every enrollment of that member,
    whatever employer the screenings were credited to.
    """
    return summarize_enrollments(stg_enrollments, member_screening_history(fct))
