"""What happened after an event of the same member: cancers after normal results, and first
screenings after enrolling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import scaled_rate

REREAD_DAYS = 365


def cancers_after_normal(fct: DataFrame, as_of: dt.date = params.AS_OF, days: int = REREAD_DAYS
                         ) -> DataFrame:
    """Normal screenings whose window of ``days`` is complete, with ``cancer_date``: when the same
    member's next cancer was found by the same type of screening within the window, else NULL.

    One pass over each member's screenings from the latest to the earliest finds the next cancer, so
    screenings are never paired up.
    """
    cancer = F.col("cancer_detected_flag") == 1
    later = Window.partitionBy("member_id", "screening_type").orderBy(
        F.col("_day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    dated = fct.where(cancer | (F.col("normal_flag") == 1)).select(
        "screening_id", "member_id", "provider_id", "screening_type", "screening_date", "normal_flag",
        F.unix_date("screening_date").alias("_day"), F.when(cancer, F.col("screening_date")).alias("_cancer"))
    following = F.min("_cancer").over(later)
    return dated.withColumn("_next", following).where(
        (F.col("normal_flag") == 1)
        & (F.col("screening_date") <= F.date_sub(F.lit(as_of), days))).select(
        "screening_id", "member_id", "provider_id", "screening_type", "screening_date",
        F.when(F.datediff("_next", "screening_date") <= days, F.col("_next")).alias("cancer_date"))


def cancers_after_normal_result(followed: DataFrame) -> DataFrame:
    """Per provider and screening type, how many normal results a cancer followed."""
    return followed.groupBy("provider_id", "screening_type").agg(
        F.count(F.lit(1)).alias("normal_screenings"),
        F.count("cancer_date").alias("followed_by_cancer")).withColumn(
        "per_1000", F.round(scaled_rate("followed_by_cancer", "normal_screenings", 1000), 2))


def time_to_first_screening_by_channel(enrollments: DataFrame, fct: DataFrame,
                                       as_of: dt.date = params.AS_OF) -> DataFrame:
    """Share of a channel's enrollments that are screened by each day after enrolling.

    Members not screened by ``as_of`` count as at risk up to then (the Kaplan-Meier estimate).
    Enrollments and screenings share one timeline per member, read from the latest day back; then
    only counts per channel and day remain.
    """
    timeline = enrollments.where(F.col("enrollment_date") <= F.lit(as_of)).select(
        "member_id", "enrollment_channel", F.col("enrollment_date").alias("_date"),
        F.lit(True).alias("_enrolled"), F.lit(None).cast("date").alias("_screened"),
        # enrollments of unknown members have no screenings and need not meet
        F.when(F.col("member_id").isNull(), F.col("enrollment_id")).alias("_unknown")
    ).unionByName(fct.where(
        F.col("member_id").isNotNull() & (F.col("screening_date") <= F.lit(as_of))).select(
        "member_id", F.col("screening_date").alias("_date"), F.lit(False).alias("_enrolled"),
        F.col("screening_date").alias("_screened")), allowMissingColumns=True)
    from_then = Window.partitionBy("member_id", "_unknown").orderBy(
        F.col("_date").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_days = timeline.withColumn("_first", F.min("_screened").over(from_then)).where(
        "_enrolled").select("enrollment_channel", F.col("_first").isNotNull().alias("_done"), F.datediff(
            F.coalesce("_first", F.lit(as_of)), F.col("_date")).cast("bigint").alias("day"))
    # from here on a row per channel and day
    counts = last_days.groupBy("enrollment_channel", "day").agg(
        F.count(F.lit(1)).alias("_ending"), F.count_if("_done").alias("screened"))
    channel = Window.partitionBy("enrollment_channel")
    at_risk = F.sum("_ending").over(channel.orderBy(F.col("day").desc()))
    unscreened = F.product(1 - F.col("screened") / F.col("at_risk")).over(channel.orderBy("day"))
    return (counts.withColumn("at_risk", at_risk).where("screened > 0")
            .withColumn("share_screened", 1 - unscreened)
            .select("enrollment_channel", "day", "at_risk", "screened", "share_screened"))
