"""Profiles of tables: class balance, missing values, numeric summaries, delivery lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import scaled_rate, timestamp_literal, utc_date


def outcome_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and its unrounded share of all rows.

    The total is a window over the grouped counts, which hold one row per label value.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).cast("bigint").alias(label), "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"))


def null_profile(df: DataFrame) -> DataFrame:
    """column_name and null_rows for every column with at least one NULL, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
        for c in df.columns
    ])))
    return long.where(F.col("null_rows") > 0)


def numeric_summary(df: DataFrame, col: str) -> DataFrame:
    """rows, mean, interpolated median, min and max of the non-NULL values of ``col``."""
    values = df.where(F.col(col).isNotNull())
    return values.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(col).alias("mean_days"),
        F.median(col).cast("double").alias("median_days"),
        F.min(col).cast("bigint").alias("min_days"),
        F.max(col).cast("bigint").alias("max_days"),
    )


def screening_profile(fct: DataFrame, first_delivery: DataFrame,
                      cutoff: dt.datetime = params.CUTOFF) -> DataFrame:
    """Counts and shares by result, by type, and of follow-up need and completion, for the
    screenings first delivered on or after ``cutoff`` ('new') and for all ('all').

    ``first_delivery`` has ``screening_id`` and ``first_ingested_at``. Each fact row expands
    into its scopes and dimension values and one grouped aggregate counts them all.
    """
    is_new = F.col("first_ingested_at") >= timestamp_literal(cutoff)
    rows = fct.select("screening_id", "result", "screening_type", "follow_up_needed",
                      "follow_up_completed_flag").join(first_delivery, "screening_id", "left")
    scopes = F.array(F.lit("all"), F.when(is_new, F.lit("new")))
    items = F.array(
        F.struct(F.lit("result").alias("dimension"), F.col("result").alias("value"),
                 F.lit("rows").alias("base")),
        F.struct(F.lit("screening_type").alias("dimension"),
                 F.col("screening_type").alias("value"), F.lit("rows").alias("base")),
        F.when(F.col("follow_up_needed"),
               F.struct(F.lit("follow_up").alias("dimension"), F.lit("needed").alias("value"),
                        F.lit("rows").alias("base"))),
        F.when(F.col("follow_up_completed_flag") == 1,
               F.struct(F.lit("follow_up").alias("dimension"),
                        F.lit("completed").alias("value"), F.lit("needed").alias("base"))),
        F.struct(F.lit("_total").alias("dimension"), F.lit("rows").alias("value"),
                 F.lit(None).cast("string").alias("base")),
        F.when(F.col("follow_up_needed"),
               F.struct(F.lit("_total").alias("dimension"), F.lit("needed").alias("value"),
                        F.lit(None).cast("string").alias("base"))),
    )
    exploded = (rows.select(F.explode(scopes).alias("scope"), F.explode(items).alias("i"))
                .where(F.col("scope").isNotNull() & F.col("i").isNotNull())
                .select("scope", "i.dimension", "i.value", "i.base"))
    counts = exploded.groupBy("scope", "dimension", "value", "base").agg(
        F.count(F.lit(1)).alias("screenings"))
    totals = counts.where(F.col("dimension") == "_total").select(
        "scope", F.col("value").alias("base"), F.col("screenings").alias("_den"))
    # totals: at most two scopes x two bases, so broadcasting it is bounded.
    scopes_present = counts.where(F.col("dimension") != "_total")
    out = scopes_present.join(F.broadcast(totals), ["scope", "base"], "left")
    result = out.select(
        "scope", "dimension", "value", "screenings",
        F.round(scaled_rate("screenings", "_den", 100), 1).alias("share_pct"))
    # Both follow-up values are listed for every scope; without a need there is no share completed.
    needs = totals.where(F.col("base") == "needed").select("scope", F.lit(True).alias("any"))
    zeros = totals.where(F.col("base") == "rows").join(F.broadcast(needs), "scope", "left").select(
        "scope", F.lit("follow_up").alias("dimension"), "any",
        F.explode(F.array(F.lit("needed"), F.lit("completed"))).alias("value")).select(
        "scope", "dimension", "value", F.lit(0).cast("bigint").alias("screenings"),
        F.when((F.col("value") == "needed") | F.col("any"), 0.0).alias("share_pct"))
    return result.unionByName(zeros.join(
        result.select("scope", "dimension", "value"), ["scope", "dimension", "value"],
        "left_anti"))


def late_arrival_profile(deliveries: DataFrame) -> DataFrame:
    """Per month of arrival (UTC): deliveries, redeliveries, deliveries over 7 days late, and
    the greatest and median lag in days (median at rank ceil(n/2)).

    The earliest delivery of each screening comes from a grouped aggregate (partial on the
    map side) joined back on the id, rather than a window over each id's deliveries.
    """
    first = deliveries.groupBy("screening_id").agg(F.min("ingested_at").alias("_first"))
    d = deliveries.select("screening_id", "screening_date", "ingested_at").join(
        first, "screening_id", "inner")
    lag = F.datediff(utc_date("ingested_at"), F.col("screening_date")).cast("bigint")
    return (
        d.select(F.trunc(utc_date("ingested_at"), "month").alias("ingest_month"),
                 lag.alias("lag"), (F.col("ingested_at") > F.col("_first")).alias("redelivered"))
        .groupBy("ingest_month")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if("redelivered").alias("redeliveries"),
            F.count_if(F.col("lag") > 7).alias("late_over_7_days"),
            F.max("lag").alias("max_lag_days"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias(
                "median_lag_days"),
        )
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Screening ids delivered more than once: deliveries, distinct versions, first and last
    ingestion times. Versions are counted on (id, ingested_at) pairs reduced first."""
    versions = deliveries.groupBy("screening_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy("screening_id")
        .agg(F.sum("_rows").cast("bigint").alias("deliveries"),
             F.count(F.lit(1)).alias("versions"),
             F.min("ingested_at").alias("first_ingested_at"),
             F.max("ingested_at").alias("last_ingested_at"))
        .where(F.col("deliveries") >= 2)
    )


