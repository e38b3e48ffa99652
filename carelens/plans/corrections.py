"""What the delivery history of a screening tells: corrected values and late follow-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import utc_date
from carelens.operators.ranking import previous_row
from carelens.plans import core

FOLLOW_UP_DAYS = 60
#: Outcomes of a needed follow-up, in the order in which they are decided.
NO_RESULT_DATE = "No result date"
IN_WINDOW = "Completed in window"
LATE = "Completed late"
OPEN = "Window open"
NOT_COMPLETED = "Not completed"


def screening_correction_log(deliveries: DataFrame) -> DataFrame:
    """One row per value that a delivery changed: ``screening_id``, ``ingested_at`` of the
    delivery, ``column_name``, and ``old_value`` and ``new_value`` as text.

    Every delivery is compared with the screening's previous one on all other columns, NULL being
    equal to NULL. Copies (same screening and time) count once; first deliveries and unchanged
    repeats give no row. Deliveries are compared within ranges of (screening, time), so that a
    screening delivered very often spreads over many tasks.
    """
    keys = ("screening_id", "ingested_at")
    values = [c for c in deliveries.columns if c not in keys]
    once = deliveries.dropDuplicates(list(keys))
    compared = previous_row(once, ("screening_id",), ("ingested_at",), "_before")
    changes = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_before.{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 (~F.col(c).eqNullSafe(F.col(f"_before.{c}"))).alias("changed"))
        for c in values]), lambda change: change["changed"])
    return (compared.where(F.col("_before").isNotNull())
            .select(*keys, F.inline(changes))
            .select(*keys, "column_name", "old_value", "new_value"))


def followup_outcome_within_window(stg_screenings: DataFrame, as_of: dt.date = params.AS_OF,
                                   days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """The outcome of every needed follow-up: completed within ``days`` of the result or not.

    The feed has no completion date, so the UTC day of the first delivery that reports the needed
    follow-up as completed stands in for it, provided the newest delivery still says so.
    ``outcome_binary`` is NULL while the window is open and without a result date.
    """
    done = F.col("follow_up_needed") & F.col("follow_up_completed")
    first_report = (stg_screenings.where(done).groupBy("screening_id")
                    .agg(F.min("loaded_at").alias("_reported_at")))
    needed = core.fct_screenings(stg_screenings, (
        "screening_id", "member_id", "result_date", "follow_up_needed",
        "follow_up_completed_flag")).where(F.col("follow_up_needed"))
    window_end = F.date_add("result_date", days)
    reported = F.when(F.col("follow_up_completed_flag") == 1, utc_date("_reported_at"))
    rows = needed.join(first_report, "screening_id", "left").select(
        "screening_id", "member_id", "result_date", window_end.alias("window_end"),
        reported.alias("completion_reported"))
    outcome = (F.when(F.col("result_date").isNull(), NO_RESULT_DATE)
               .when(F.col("completion_reported") <= F.col("window_end"), IN_WINDOW)
               .when(F.col("completion_reported").isNotNull(), LATE)
               .when(F.col("window_end") >= F.lit(as_of), OPEN)
               .otherwise(NOT_COMPLETED))
    return rows.withColumn("outcome", outcome).withColumn(
        "outcome_binary", F.when(F.col("outcome") == IN_WINDOW, 1)
        .when(F.col("outcome").isin(LATE, NOT_COMPLETED), 0).cast("bigint"))


def provider_turnaround_review(providers: DataFrame, fct: DataFrame, late_after: int = 14
                               ) -> DataFrame:
    """Per provider: ``results``, their mean turnaround, the mean expected from the kinds of
    screening it performs, and how many took more than ``late_after`` days.

    Results are reduced to one row per (provider, screening type) first; the averages by type and
    by provider then come from that small table. Providers without results have NULL means.
    """
    cells = fct.where(F.col("days_to_result").isNotNull()).groupBy(
        "provider_id", "screening_type").agg(
        F.count(F.lit(1)).alias("results"), F.sum("days_to_result").alias("days"),
        F.count_if(F.col("days_to_result") > late_after).alias("late"))
    of_type = Window.partitionBy("screening_type")
    expected = F.sum("days").over(of_type) / F.sum("results").over(of_type)
    by_provider = cells.withColumn("expected", F.col("results") * expected).groupBy(
        "provider_id").agg(*[F.sum(c).alias(c) for c in ("results", "days", "late", "expected")])
    return providers.join(by_provider, "provider_id", "left").select(
        "provider_id", "provider_name", "specialty",
        F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
        (F.col("days") / F.col("results")).alias("avg_days_to_result"),
        (F.col("expected") / F.col("results")).alias("expected_days_to_result"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late_results"))
