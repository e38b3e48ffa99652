"""Follow-ups dated by medical claims, and the members to reach before their window closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import outreach_priority
from carelens.plans import model as followup_model
from carelens.plans.corrections import FOLLOW_UP_DAYS
from carelens.sources.tables import stash


def claims_with_followup(claims: DataFrame, fct: DataFrame) -> DataFrame:
    """Each claim once, with the ``screening_id`` of the follow-up it belongs to, else NULL.

    That is the member's needed follow-up with the latest ``result_date`` up to the claim's
    ``service_date``; of several on one date, the smallest id. Follow-ups and claims are put on one
    timeline per member and the last follow-up seen is carried forward, so no claim ever meets all
    of its member's follow-ups.
    """
    once = claims.dropDuplicates(["claim_id"])
    datable = F.col("member_id").isNotNull() & F.col("service_date").isNotNull()
    results = (fct.where(F.col("follow_up_needed") & F.col("result_date").isNotNull()
                         & F.col("member_id").isNotNull())
               .groupBy("member_id", F.col("result_date").alias("_day"))
               .agg(F.min("screening_id").alias("_followup")))
    timeline = once.where(datable).withColumns(
        {"_day": F.col("service_date"), "_claim": F.lit(True)}).unionByName(
        results.withColumn("_claim", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("member_id").orderBy("_day", "_claim").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = timeline.withColumn(
        "screening_id", F.last("_followup", ignorenulls=True).over(so_far)).where("_claim")
    undated = once.where(~datable).withColumn("screening_id", F.lit(None).cast("string"))
    return matched.select(*once.columns, "screening_id").unionByName(undated)


def followup_claims_reconciliation(fct: DataFrame, matched_claims: DataFrame,
                                   as_of: dt.date = params.AS_OF,
                                   days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Every needed follow-up with its claims from ``claims_with_followup``.

    ``care_within_60_days`` goes by claims alone: NULL while no claim shows care in time and the
    window of ``days`` is still open or has no start.
    """
    care = matched_claims.where(F.col("screening_id").isNotNull()).groupBy("screening_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("paid_amount").alias("paid_amount"),
        F.min("service_date").alias("first_service_date"))
    window_end = F.date_add("result_date", days)
    return fct.where(F.col("follow_up_needed")).join(care, "screening_id", "left").select(
        "screening_id", "member_id", "result_date",
        (F.col("follow_up_completed_flag") == 1).alias("marked_completed"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("paid_amount", F.lit(0)).cast("bigint").alias("paid_amount"),
        "first_service_date",
        F.when(F.col("first_service_date") <= window_end, True)
        .when(F.col("result_date").isNull() | (window_end >= F.lit(as_of)), None)
        .otherwise(False).alias("care_within_60_days"))


def open_window_outreach(features: DataFrame, reconciled: DataFrame, as_of: dt.date = params.AS_OF,
                         days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Follow-ups whose window is open and without care so far, with the model's probability that
    care comes in time.

    The model learns from all follow-ups whose window has closed, labelled by
    ``care_within_60_days``. If those hold one class only, there is no model: the probability is
    NULL and so the tier the lowest.
    """
    spark = features.sparkSession
    dated = features.where(F.col("result_date").isNotNull())
    rows = stash(spark, followup_model.feature_matrix(dated, keep=(
        "member_id", "outcome", "result_date")).join(
        reconciled.select("screening_id", "care_within_60_days"), "screening_id").select(
        "screening_id", "member_id", "outcome", "features", "result_date",
        F.date_add("result_date", days).alias("window_end"),
        F.coalesce("care_within_60_days", F.lit(False)).alias("in_time")), "open_windows")
    closed = rows.where(F.col("window_end") < F.lit(as_of)).select(
        "features", F.col("in_time").cast("bigint").alias("label"), F.lit("train").alias("split"))
    waiting = rows.where((F.col("result_date") <= F.lit(as_of)) & (F.col("window_end") >= F.lit(as_of))
                         & ~F.col("outcome") & ~F.col("in_time"))
    probability = F.lit(None).cast("double")
    if closed.select("label").distinct().count() == 2:
        scaling = followup_model.scaling_stats(closed)
        fitted = followup_model.fit_followup_model(
            followup_model.standardize(closed, scaling), scaling)
        waiting = followup_model.standardize(waiting, scaling)
        probability = fitted.probability(F.col("features"))
    return waiting.select(
        "screening_id", "member_id", "window_end",
        F.datediff("window_end", F.lit(as_of)).cast("bigint").alias("days_left"),
        probability.alias("on_time_probability")).withColumn(
        "outreach_priority", outreach_priority("on_time_probability"))
