"""Internal follow-up models: features, descriptive rates, risk tiers and their monitoring report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import (
    AGE_GROUPS,
    WEEKDAYS,
    flag,
    format_number,
    outreach_priority,
    risk_category,
    scaled_rate,
    surrogate_key,
    timestamp_literal,
    turnaround_band,
    weekday_name,
)

# Screening types with their own indicator column; any other non-NULL type is "other".
NAMED_TYPES = (
    ("screening_mammogram", "Mammogram"),
    ("screening_colonoscopy", "Colonoscopy"),
    ("screening_prostate", "Prostate Screening"),
    ("screening_cervical", "Cervical Screening"),
)
AGE_INDICATORS = (("age_under_40", AGE_GROUPS[0]), ("age_40_49", AGE_GROUPS[1]),
                  ("age_50_64", AGE_GROUPS[2]), ("age_65_plus", AGE_GROUPS[3]))
GENDER_INDICATORS = (("gender_male", "M"), ("gender_female", "F"), ("gender_other", "Other"))
DAY_INDICATORS = tuple((f"day_{d.lower()}", d) for d in WEEKDAYS[1:] + WEEKDAYS[:1])

FEATURE_COLUMNS = (
    "screening_id", "screening_key", "member_id", "member_key", "outcome", "outcome_binary",
    "age_group", *[c for c, _ in AGE_INDICATORS], "gender", *[c for c, _ in GENDER_INDICATORS],
    "screening_type", *[c for c, _ in NAMED_TYPES], "screening_other", "days_to_result",
    "day_of_week_result_delivered", *[c for c, _ in DAY_INDICATORS], "screening_date",
    "result_date", "result", "cost", "high_risk_flag", "analysis_timestamp",
)


def followup_features(fct: DataFrame, dim_member: DataFrame,
                      run_ts: dt.datetime = params.RUN_TS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label and indicator features for every screening needing follow-up with a known member.

    The filter runs before the join, the member side carries only the four columns used, and
    the hashed keys are made after it, so that they are not shuffled.
    ``keep`` adds fact columns (such as ``employer_id``) after the feature columns.
    """
    needed = fct.where(F.col("follow_up_needed"))
    members = dim_member.select("member_id", "age_group", "gender", "high_risk_flag")
    j = needed.join(members, "member_id", "inner").withColumn(
        "day_of_week_result_delivered", weekday_name("result_date"))
    label = F.col("follow_up_completed_flag") == 1
    stype = F.col("screening_type")
    day = F.col("day_of_week_result_delivered")
    return j.select(
        "screening_id", surrogate_key("screening_id").alias("screening_key"),
        "member_id", surrogate_key("member_id").alias("member_key"),
        label.alias("outcome"), flag(label).alias("outcome_binary"),
        "age_group", *[flag(F.col("age_group") == v).alias(c) for c, v in AGE_INDICATORS],
        "gender", *[flag(F.col("gender") == v).alias(c) for c, v in GENDER_INDICATORS],
        "screening_type", *[flag(stype == v).alias(c) for c, v in NAMED_TYPES],
        flag(stype.isNotNull() & ~stype.isin(*[v for _, v in NAMED_TYPES])).alias(
            "screening_other"),
        "days_to_result", "day_of_week_result_delivered",
        *[flag(day == v).alias(c) for c, v in DAY_INDICATORS],
        "screening_date", "result_date", "result", "cost", "high_risk_flag",
        timestamp_literal(run_ts).alias("analysis_timestamp"),
        *keep,
    )


SEGMENT_DIMENSIONS = (
    ("Age Group", "age_group"),
    ("Gender", "gender"),
    ("Screening Type", "screening_type"),
    ("Day of Week", "day_of_week_result_delivered"),
)


def analysis_followup_descriptive(features: DataFrame,
                                  run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Completion rate overall and per value of five dimensions, in one scan of the features.

    Each row is expanded into its five (segment_type, segment_value) pairs and aggregated once,
    which is what grouping sets do, with partial aggregation before the shuffle. The overall row
    comes from an ungrouped aggregate so it exists even on empty input.
    """
    pairs = [F.struct(F.lit(t).alias("segment_type"), F.col(c).alias("segment_value"))
             for t, c in SEGMENT_DIMENSIONS]
    pairs.append(F.struct(F.lit("Days to Result").alias("segment_type"),
                          turnaround_band("days_to_result").alias("segment_value")))
    segments = (
        features.select(F.inline(F.array(*pairs)), "outcome_binary")
        .groupBy("segment_type", "segment_value")
        .agg(F.count(F.lit(1)).alias("total_records"),
             F.sum("outcome_binary").alias("completed"))
    )
    overall = features.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum("outcome_binary"), F.lit(0)).cast("bigint").alias("completed"),
    ).select(F.lit("Overall").alias("segment_type"), F.lit("All Records").alias("segment_value"),
             "total_records", "completed")
    both = overall.unionByName(segments)
    return both.select(
        "segment_type", "segment_value", "total_records", F.col("completed").cast("bigint"),
        F.round(scaled_rate("completed", "total_records", 100), 1).alias("completion_rate_pct"),
        timestamp_literal(run_ts).alias("calculated_at"),
    ).orderBy(F.col("segment_type").asc(), F.col("completion_rate_pct").desc(),
              F.col("segment_value").asc())


RISK_COLUMNS = (
    "screening_id", "member_id", "actual_completed", "actual_completed_binary",
    "predicted_completion_probability", "predicted_completed", "risk_category",
    "non_completion_risk_score", "outreach_priority", "age_group", "gender", "screening_type",
    "days_to_result", "day_of_week_result_delivered", "result_date", "prediction_generated_at",
)


def predicted_class(p: Column) -> Column:
    """1 when the probability exceeds 0.5, 0 otherwise, NULL for NULL; BIGINT."""
    return F.when(p > 0.5, 1).when(p <= 0.5, 0).cast("bigint")


def mart_followup_risk_prediction(features: DataFrame, predictions: DataFrame,
                                  run_ts: dt.datetime = params.RUN_TS,
                                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Per scored follow-up screening: actual outcome, probability, category, score and tier.

    ``predictions`` needs ``screening_id`` and ``predicted_completion_probability``; supplied
    scores and the model's own scores both fit.
    """
    preds = predictions.select("screening_id", "predicted_completion_probability")
    j = features.join(preds, "screening_id", "inner")
    p = F.col("predicted_completion_probability")
    return j.select(
        "screening_id", "member_id",
        F.col("outcome").alias("actual_completed"),
        F.col("outcome_binary").alias("actual_completed_binary"),
        p.alias("predicted_completion_probability"),
        predicted_class(p).alias("predicted_completed"),
        risk_category(p).alias("risk_category"),
        F.round((F.lit(1.0) - p) * 100, 0).alias("non_completion_risk_score"),
        outreach_priority(p).alias("outreach_priority"),
        "age_group", "gender", "screening_type", "days_to_result",
        "day_of_week_result_delivered", "result_date",
        timestamp_literal(run_ts).alias("prediction_generated_at"),
        *keep,
    )


def _percent_text(total: str, rows: str, suffix: str) -> Column:
    """``100 * total / rows`` as text; dividing once keeps exact halves, which round up."""
    return F.concat(format_number(F.round(scaled_rate(total, rows, 100), 1)), F.lit(suffix))


def analysis_followup_risk_summary(risk: DataFrame,
                                   run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Monitoring report of scores as (category, name, text value) rows.

    Tier counts, the Tier 1 profile and calibration come from one expansion of each row into
    tagged items and a single grouped aggregate; the overall rows from one ungrouped aggregate.
    """
    tier1 = F.col("outreach_priority") == "Tier 1 - Critical Outreach"
    item = ("struct(cast(null as string) as c, cast(null as string) as k, "
            "cast(null as string) as n, cast(null as bigint) as v)")

    def tag(category: str, kind: str, name: Column, value: Column | None = None) -> Column:
        # ``k`` keeps items of one category apart when their names are both NULL.
        return F.struct(F.lit(category).alias("c"), F.lit(kind).alias("k"),
                        name.cast("string").alias("n"),
                        (value if value is not None else F.lit(None)).cast("bigint").alias("v"))

    items = F.array(
        tag("Risk Distribution", "tier", F.col("outreach_priority")),
        F.when(tier1, tag("High Risk Profile (Tier 1)", "type", F.col("screening_type")))
        .otherwise(F.expr(item)),
        F.when(tier1, tag("High Risk Profile (Tier 1)", "weekday",
                          F.concat(F.lit("Results on "), F.col("day_of_week_result_delivered")))
               ).otherwise(F.expr(item)),
        tag("Model Calibration", "category", F.col("risk_category"),
            F.col("actual_completed_binary")),
    )
    grouped = (
        risk.select(F.inline(items))
        .where(F.col("c").isNotNull())
        .groupBy("c", "k", "n")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("v").alias("total"), F.count("v").alias("known"))
    )
    tagged = grouped.select(
        F.col("c").alias("metric_category"), F.col("n").alias("metric_name"),
        F.when(F.col("c") == "Model Calibration",
               _percent_text("total", "known", "% actual completion rate"))
        .otherwise(F.col("rows").cast("string")).alias("metric_value"),
    )
    correct = F.col("predicted_completed") == F.col("actual_completed_binary")
    overall = risk.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(correct).alias("correct"),
        F.sum("predicted_completion_probability").alias("sum_p"),
        F.count("predicted_completion_probability").alias("scored"),
    ).select(F.inline(F.array(
        F.struct(F.lit("Total Predictions").alias("metric_name"),
                 F.col("total").cast("string").alias("metric_value")),
        F.struct(F.lit("Model Accuracy").alias("metric_name"),
                 _percent_text("correct", "total", "%").alias("metric_value")),
        F.struct(F.lit("Average Predicted Completion Probability").alias("metric_name"),
                 _percent_text("sum_p", "scored", "%").alias("metric_value")),
    ))).select(F.lit("Overall Model Performance").alias("metric_category"), "metric_name",
               "metric_value")
    return overall.unionByName(tagged).select(
        "metric_category", "metric_name", "metric_value",
        timestamp_literal(run_ts).alias("calculated_at"),
    ).orderBy("metric_category", "metric_name")


def outreach_tiers_by_employer(risk_with_employer: DataFrame) -> DataFrame:
    """Outreach workload per (screening employer, tier): screenings, members, completion."""
    return risk_with_employer.groupBy("employer_id", "outreach_priority").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.count_distinct("member_id").alias("members"),
        F.sum("actual_completed_binary").cast("bigint").alias("completed"),
        F.avg("predicted_completion_probability").alias("mean_probability"),
    ).select(
        "employer_id", "outreach_priority", "screenings", "members", "completed",
        F.round(scaled_rate("completed", "screenings", 100), 2).alias("completion_rate_pct"),
        "mean_probability",
    )


def care_gap_outreach_list(fct: DataFrame, dim_member: DataFrame, predictions: DataFrame,
                           as_of: dt.date = params.AS_OF) -> DataFrame:
    """Open follow-ups (needed and known not completed) with contact details and outreach tier."""
    gaps = fct.where(F.col("follow_up_missing_flag") == 1).select(
        "screening_id", "member_id", "employer_id", "screening_type", "result", "result_date")
    contacts = dim_member.select("member_id", "email", "phone")
    preds = predictions.select(
        "screening_id", "predicted_completion_probability", F.lit(True).alias("_scored"))
    j = gaps.join(contacts, "member_id", "left").join(preds, "screening_id", "left")
    p = F.col("predicted_completion_probability")
    return j.select(
        "screening_id", "member_id", "employer_id", "screening_type", "result", "result_date",
        F.datediff(F.lit(as_of), F.col("result_date")).cast("bigint").alias("days_since_result"),
        "email", "phone", p.alias("predicted_completion_probability"),
        F.when(F.col("_scored"), outreach_priority(p)).alias("outreach_priority"),
    )
