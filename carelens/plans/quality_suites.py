"""The declared quality suites of the raw tables, core models and marts, and ad-hoc checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import AGE_GROUPS, ENGAGEMENT_SEGMENTS
from carelens.operators.quality import Check, flags, keys_present_and_unique, run_checks
from carelens.sources.schemas import (
    ENROLLMENT_CHANNELS,
    ENROLLMENT_STATUSES,
    GENDERS,
    RESULTS,
    SCREENING_TYPES,
    SPECIALTIES,
)

SEGMENT_TYPES = ("Overall", "Age Group", "Gender", "Screening Type", "Day of Week",
                 "Days to Result")


def raw_source_checks() -> list[Check]:
    m, e, n, s, p = ("raw_members", "raw_employers", "raw_enrollments", "raw_screenings",
                     "raw_providers")
    return [
        *keys_present_and_unique(m, "member_id"),
        Check(m, "not_null", "employer_id"),
        Check(m, "not_null", "date_of_birth"),
        Check(m, "accepted_values", "gender", values=GENDERS),
        *keys_present_and_unique(e, "employer_id"),
        *keys_present_and_unique(n, "enrollment_id"),
        Check(n, "not_null", "member_id"),
        Check(n, "relationship", "member_id", parent=m, parent_column="member_id"),
        Check(n, "accepted_values", "enrollment_channel", values=ENROLLMENT_CHANNELS),
        Check(n, "accepted_values", "status", values=ENROLLMENT_STATUSES),
        *keys_present_and_unique(s, "screening_id"),
        Check(s, "not_null", "member_id"),
        Check(s, "relationship", "member_id", parent=m, parent_column="member_id"),
        Check(s, "accepted_values", "screening_type", values=SCREENING_TYPES),
        Check(s, "accepted_values", "result", values=RESULTS),
        *keys_present_and_unique(p, "provider_id"),
        Check(p, "accepted_values", "specialty", values=SPECIALTIES),
    ]


FACT_FLAGS = ("cancer_detected_flag", "abnormal_flag", "normal_flag", "follow_up_completed_flag",
              "follow_up_missing_flag")


def fact_checks(table: str = "fct_screenings") -> list[Check]:
    return [
        *keys_present_and_unique(table, "screening_key"),
        *keys_present_and_unique(table, "screening_id"),
        Check(table, "not_null", "member_key"),
        Check(table, "relationship", "member_key", parent="dim_member", parent_column="member_key"),
        Check(table, "not_null", "employer_key"),
        Check(table, "relationship", "employer_key", parent="dim_employer",
              parent_column="employer_key"),
        Check(table, "not_null", "provider_key"),
        Check(table, "relationship", "provider_key", parent="dim_provider",
              parent_column="provider_key"),
        Check(table, "not_null", "screening_type"),
        Check(table, "accepted_values", "screening_type", values=SCREENING_TYPES),
        Check(table, "not_null", "result"),
        Check(table, "accepted_values", "result", values=RESULTS),
        *flags(table, FACT_FLAGS),
        Check(table, "not_null", "screening_date"),
        Check(table, "not_null", "cost"),
        Check(table, "custom", predicate="cost < 0", name="cost_non_negative"),
        Check(table, "custom", predicate="result_date < screening_date", name="date_sequence"),
    ]


def core_model_checks() -> list[Check]:
    su = "member_enrollment_summary"
    return [
        *keys_present_and_unique("dim_employer", "employer_key"),
        *keys_present_and_unique("dim_employer", "employer_id"),
        *keys_present_and_unique("dim_member", "member_key"),
        *keys_present_and_unique("dim_member", "member_id"),
        *keys_present_and_unique("dim_provider", "provider_key"),
        *keys_present_and_unique("dim_provider", "provider_id"),
        *fact_checks(),
        *keys_present_and_unique(su, "member_key"),
        *keys_present_and_unique(su, "member_id"),
        *keys_present_and_unique(su, "enrollment_id"),
        Check(su, "not_null", "employer_key"),
        Check(su, "relationship", "employer_key", parent="dim_employer",
              parent_column="employer_key"),
        Check(su, "not_null", "employer_id"),
        Check(su, "not_null", "enrollment_date"),
        Check(su, "not_null", "enrollment_channel"),
        Check(su, "accepted_values", "enrollment_channel", values=ENROLLMENT_CHANNELS),
        Check(su, "not_null", "enrollment_status"),
        Check(su, "accepted_values", "enrollment_status", values=ENROLLMENT_STATUSES),
        *flags(su, ("has_completed_screening", "multiple_screenings_flag",
                    "cancer_detected_flag")),
    ]


def client_mart_checks() -> list[Check]:
    ph, pi, oc = "mart_program_health", "mart_population_insights", "mart_outcomes_summary"
    return [
        *keys_present_and_unique(ph, "employer_id"),
        Check(ph, "relationship", "employer_id", parent="dim_employer", parent_column="employer_id"),
        Check(ph, "not_null", "employer_name"),
        Check(ph, "not_null", "total_enrolled_members"),
        Check(ph, "range", "total_enrolled_members", lo=0),
        Check(ph, "range", "enrollment_rate_pct", lo=0, hi=100),
        Check(ph, "range", "participation_rate_pct", lo=0, hi=100),
        Check(ph, "range", "follow_up_compliance_rate_pct", lo=0, hi=100),
        Check(ph, "not_null", "program_health_score"),
        Check(ph, "range", "program_health_score", lo=0, hi=100),
        Check(ph, "expression", "cancers_detected_per_1000_screenings",
              predicate="cancers_detected_per_1000_screenings >= 0"),
        Check(pi, "not_null", "employer_id"),
        Check(pi, "relationship", "employer_id", parent="dim_employer", parent_column="employer_id"),
        Check(pi, "not_null", "age_group"),
        Check(pi, "accepted_values", "age_group", values=AGE_GROUPS),
        Check(pi, "not_null", "gender"),
        Check(pi, "accepted_values", "gender", values=GENDERS),
        Check(pi, "not_null", "has_care_gap"),
        Check(pi, "accepted_values", "has_care_gap", values=(0, 1)),
        Check(pi, "not_null", "total_members"),
        Check(pi, "expression", "total_members", predicate="total_members > 0"),
        Check(pi, "range", "screening_rate_pct", lo=0, hi=100),
        Check(pi, "accepted_values", "engagement_risk_segment", values=ENGAGEMENT_SEGMENTS),
        *keys_present_and_unique(oc, "employer_id"),
        Check(oc, "relationship", "employer_id", parent="dim_employer", parent_column="employer_id"),
        Check(oc, "not_null", "employer_name"),
        Check(oc, "not_null", "total_screenings"),
        Check(oc, "range", "total_screenings", lo=0),
        Check(oc, "not_null", "cancer_detections"),
        Check(oc, "range", "cancer_detections", lo=0),
        Check(oc, "range", "follow_up_completion_rate_pct", lo=0, hi=100),
        Check(oc, "not_null", "outcomes_quality_score"),
        Check(oc, "range", "outcomes_quality_score", lo=0, hi=100),
    ]


def internal_ops_checks() -> list[Check]:
    pf, de, rk = ("prep_followup_analysis", "analysis_followup_descriptive",
                  "mart_followup_risk_prediction")
    return [
        *keys_present_and_unique(pf, "screening_id"),
        *[Check(de, "not_null", c) for c in ("segment_type", "segment_value", "total_records",
                                             "completed", "completion_rate_pct",
                                             "calculated_at")],
        Check(de, "accepted_values", "segment_type", values=SEGMENT_TYPES),
        Check(de, "expression", "total_records", predicate="total_records > 0"),
        Check(de, "expression", "completed", predicate="completed >= 0"),
        Check(de, "expression", "completed", predicate="completed <= total_records",
              name="expression:completed_le_total_records"),
        Check(de, "range", "completion_rate_pct", lo=0, hi=100),
        *keys_present_and_unique(rk, "screening_id"),
    ]


def suite_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    return run_checks(tables, checks)


def screening_fact_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact's checks without the table column."""
    return run_checks(tables, fact_checks()).select("check_name", "failures", "status")


def members_missing_required(raw_members: DataFrame) -> DataFrame:
    """Stored member records missing employer_id or date_of_birth, with which is missing."""
    emp, dob = F.col("employer_id").isNull(), F.col("date_of_birth").isNull()
    return raw_members.where(emp | dob).select(
        "member_id", "employer_id", "date_of_birth",
        F.when(emp & dob, "both").when(emp, "employer_id").otherwise("date_of_birth").alias(
            "missing"))


CATEGORY_LISTS = (
    ("raw_members", "gender", GENDERS),
    ("raw_enrollments", "enrollment_channel", ENROLLMENT_CHANNELS),
    ("raw_enrollments", "status", ENROLLMENT_STATUSES),
    ("raw_screenings", "screening_type", SCREENING_TYPES),
    ("raw_screenings", "result", RESULTS),
    ("raw_providers", "specialty", SPECIALTIES),
)


def unknown_categories(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, value, rows) for every stored value outside its documented list."""
    parts = []
    for table, column, values in CATEGORY_LISTS:
        c = F.col(column)
        parts.append(
            tables[table].where(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENCES = (
    ("raw_enrollments", "member_id", "raw_members", "member_id"),
    ("raw_screenings", "member_id", "raw_members", "member_id"),
    ("raw_screenings", "employer_id", "raw_employers", "employer_id"),
    ("raw_screenings", "provider_id", "raw_providers", "provider_id"),
    ("raw_followup_predictions", "screening_id", "raw_screenings", "screening_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(child, key_value, rows) for every non-NULL reference with no parent.

    Child keys are counted per value first (partial aggregation), so the anti join moves one
    row per distinct key, and the parent side is reduced to its distinct keys.
    """
    parts = []
    for child, col, parent, pcol in REFERENCES:
        keys = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(F.col(pcol).alias("key_value")).distinct()
        parts.append(keys.join(parents, "key_value", "left_anti").select(
            F.lit(f"{child}.{col}").alias("child"), "key_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RANGE_COLUMNS = (
    ("enrollment_rate_pct", 0, 100),
    ("participation_rate_pct", 0, 100),
    ("follow_up_compliance_rate_pct", 0, 100),
    ("program_health_score", 0, 100),
    ("cancers_detected_per_1000_screenings", 0, None),
    ("total_enrolled_members", 0, None),
)


def program_health_range_failures(mart: DataFrame) -> DataFrame:
    """(employer_id, column_name, value) for every rate or score outside its range."""
    items = []
    for col, lo, hi in RANGE_COLUMNS:
        c = F.col(col)
        bad = c < lo
        if hi is not None:
            bad = bad | (c > hi)
        items.append(F.when(F.coalesce(bad, F.lit(False)), F.struct(
            F.lit(col).alias("column_name"), c.cast("double").alias("value"))))
    return mart.select("employer_id", F.explode(F.array(*items)).alias("f")).where(
        F.col("f").isNotNull()).select("employer_id", "f.column_name", "f.value")


def all_checks() -> list[Check]:
    """Every declared check: raw sources, core models, client marts and internal tables."""
    return [*raw_source_checks(), *core_model_checks(), *client_mart_checks(),
            *internal_ops_checks()]
