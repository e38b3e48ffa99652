"""Program health and outcomes per employer and calendar quarter.

Program health as at a quarter's end counts everybody who enrolled or was screened so far. Instead
of building the mart once per quarter, each enrollment and screening is dated by the quarter in
which it starts to count, and running sums over the quarters give every quarter's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import days_between, flag, pct, per1k, round_half_up, safe_divide
from carelens.plans import marts

#: Running figures of the program, in the mart's names.
RUNNING = ("total_enrolled_members", "active_members", "members_completed_screening", "days",
           "days_known", "total_follow_ups_needed", "total_follow_ups_completed")

#: What the trend needs of the fact.
FACT_COLUMNS = ("employer_id", "member_id", "screening_date", "follow_up_needed",
                "follow_up_completed_flag", "follow_up_missing_flag", "normal_flag",
                "abnormal_flag", "cancer_detected_flag", "days_to_result", "cost")


def quarter(date: str) -> Column:
    return F.trunc(F.col(date), "quarter")


def _event(rows: DataFrame, **figures: Column) -> DataFrame:
    """Rows ``employer_id``, ``quarter_start`` and every running figure, zero unless given."""
    return rows.select("employer_id", "quarter_start", *[
        figures.get(name, F.lit(0)).cast("bigint").alias(name) for name in RUNNING])


def health_events(enrollments: DataFrame, fct: DataFrame) -> DataFrame:
    """What is added to each employer's running figures in each quarter.

    A member counts once per employer: from the first enrollment there, as active from the first
    active one, as screened once both enrolled and screened. Days to the first screening and
    follow-ups count per enrollment, as in the enrollment summary.
    """
    first = fct.where(F.col("screening_date").isNotNull()).groupBy("member_id").agg(
        F.min("screening_date").alias("first_screening"))
    rows = enrollments.where(F.col("member_id").isNotNull()).select(
        "employer_id", "member_id", "enrollment_date", "status", quarter("enrollment_date").alias("since"))
    known = rows.join(first, "member_id", "left")
    members = known.groupBy("employer_id", "member_id").agg(
        F.min("since").alias("since"),
        F.min(F.when(F.col("status") == "Active", F.col("since"))).alias("active_since"),
        F.min("first_screening").alias("first_screening"))
    screened_since = F.greatest("since", quarter("first_screening"))
    one = F.lit(1)
    enrolled = _event(members.withColumn("quarter_start", F.col("since")),
                      total_enrolled_members=one)
    active = _event(members.where(F.col("active_since").isNotNull())
                    .withColumn("quarter_start", F.col("active_since")), active_members=one)
    screened = members.where(F.col("first_screening").isNotNull()).withColumn(
        "quarter_start", screened_since)
    waits = known.where(F.col("first_screening").isNotNull()).withColumn(
        "quarter_start", screened_since)
    needed = fct.where(F.col("follow_up_needed")).groupBy(
        "member_id", quarter("screening_date").alias("screened")).agg(
        F.count(one).alias("needed"), F.sum("follow_up_completed_flag").alias("completed"))
    followed = rows.join(needed, "member_id").withColumn(
        "quarter_start", F.greatest("since", "screened"))
    events = [
        enrolled, active, _event(screened, members_completed_screening=one),
        _event(waits, days=days_between("first_screening", "enrollment_date"), days_known=one),
        _event(followed, total_follow_ups_needed=F.col("needed"),
               total_follow_ups_completed=F.col("completed")),
    ]
    every = events[0]
    for more in events[1:]:
        every = every.unionByName(more)
    return every.groupBy("employer_id", "quarter_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in RUNNING])


def employer_trend_by_quarter(employers: DataFrame, enrollments: DataFrame, fct: DataFrame
                              ) -> DataFrame:
    """One row per employer and quarter with any screening, whoever's it is.

    Program health covers all enrollments and screenings up to the quarter's end; outcomes are those
    of the quarter's own screenings.
    """
    names = employers.select("employer_id", "employer_name")
    dated = fct.where(F.col("screening_date").isNotNull()).withColumn(
        "quarter_start", quarter("screening_date"))
    quarters = dated.select("quarter_start").distinct().agg(
        F.sort_array(F.collect_list("quarter_start")).alias("quarters")).first()["quarters"]
    shown = F.array(*[F.lit(q) for q in quarters]).cast("array<date>")
    grid = names.select("employer_id", F.explode(shown).alias("quarter_start"))
    # Quarters in which somebody enrolled but nobody was screened add to the sums without a row.
    so_far = Window.partitionBy("employer_id").orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, 0)
    health = (_event(grid).withColumn("shown", F.lit(1))
              .unionByName(health_events(enrollments, fct).withColumn("shown", F.lit(0)))
              .groupBy("employer_id", "quarter_start")
              .agg(*[F.sum(c).alias(c) for c in (*RUNNING, "shown")])
              .select("employer_id", "quarter_start", flag(F.col("shown") > 0).alias("shown"),
                      *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in RUNNING])
              .where(F.col("shown") == 1)
              .withColumn("avg_days_to_first_screening", safe_divide("days", "days_known")))
    outcomes = marts.outcomes_by_employer(dated, corrected=True, by=("employer_id", "quarter_start"))
    together = names.join(health, "employer_id").join(
        outcomes, ["employer_id", "quarter_start"], "left")

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return together.select(
        "employer_id", "employer_name", "quarter_start", "total_enrolled_members",
        "members_completed_screening",
        pct("members_completed_screening", "total_enrolled_members").alias("participation_rate_pct"),
        round_half_up("avg_days_to_first_screening", 1).alias("avg_days_to_first_screening"),
        pct("total_follow_ups_completed", "total_follow_ups_needed").alias(
            "follow_up_compliance_rate_pct"),
        marts.program_health_score().alias("program_health_score"),
        count("total_screenings"), count("unique_members_screened"), count("cancer_detections"),
        per1k("cancer_detections", "total_screenings").alias("cancers_detected_per_1000_screenings"),
        count("follow_ups_needed"), count("follow_ups_completed"), count("follow_ups_missing"),
        pct("follow_ups_completed", "follow_ups_needed").alias("follow_up_completion_rate_pct"),
        round_half_up("avg_days_to_result", 1).alias("avg_days_to_result"),
        count("total_program_cost"), marts.outcomes_quality_score().alias("outcomes_quality_score"))
