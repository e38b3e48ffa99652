"""Replay of the incremental fact load, with figures for each ingestion day.

The report for each ingestion day (deliveries landed, candidates the incremental rule would
select, fact rows after the day) is computed exactly with set operations, and the fact itself
takes the deliveries in order, some whole days per merge. That equals one merge for each day,
because a merge keeps the newest delivery per screening. Every merge is committed by itself, so a
run that stops goes on after the last completed one.

Everything per day is bounded by the calendar (days with deliveries x distinct screening
dates), not by the number of deliveries:

- the fact's greatest ``loaded_at`` after a day is the running maximum of ingestion times;
- the fact's greatest ``screening_date`` after a day is the greatest date held by a *current*
  version: each (screening, day) version is current from its day until the screening's next
  delivery day, so +1/-1 events per (date, day) and a running sum per date give, for every
  day, which dates are held;
- older deliveries re-selected by the seven-day lookback are counted from running totals of
  deliveries per (date, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import utc_date
from carelens.plans import core
from carelens.plans.incremental import fact_table, merge_into_fact
from carelens.sources.tables import VersionedTable, cut_lineage


def ingest_days(stg_screenings: DataFrame) -> list[dt.date]:
    """Distinct UTC ingestion days, ascending (bounded by the calendar)."""
    rows = stg_screenings.select(utc_date("loaded_at").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def daily_report(stg_screenings: DataFrame, days: list[dt.date],
                 lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """ingest_day, delivered_rows, candidate_rows, fact_rows for every ingestion day."""
    s = stg_screenings.select("screening_id", "screening_date", "loaded_at",
                              utc_date("loaded_at").alias("day"))
    day_list = F.array(*[F.lit(d) for d in days])
    order = Window.orderBy("day")  # over the days table only: one row per ingestion day

    # versions current at the end of each day, and the day each is superseded
    versions = s.groupBy("screening_id", "day").agg(
        F.max(F.struct("loaded_at", "screening_date")).alias("v")).select(
        "screening_id", "day", F.col("v.screening_date").alias("sdate"))
    by_id = Window.partitionBy("screening_id").orderBy("day")  # rows per id <= ingestion days
    spans = versions.withColumn("until", F.lead("day").over(by_id)).withColumn(
        "new", F.lag("day").over(by_id).isNull().cast("int"))
    # start and end of a span leave together, so that the deliveries are moved once; each of the
    # two tables has at most a row for each date and day, and is read several times
    events = cut_lineage(spans.select("sdate", F.explode(F.array(
        F.struct("day", F.lit(1).alias("e"), "new"),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("e"), F.lit(0).alias("new")))).alias("at"))
        .where(F.col("at.day").isNotNull()).groupBy("sdate", "at.day").agg(
            F.sum("at.e").alias("e"), F.sum("at.new").alias("new_ids")))
    landed = cut_lineage(s.groupBy(F.col("screening_date").alias("sdate"), "day").agg(
        F.count(F.lit(1)).alias("n")))
    delivered = landed.groupBy("day").agg(F.sum("n").alias("delivered_rows"))
    first_day = events.groupBy("day").agg(F.sum("new_ids").alias("new_ids"))

    # dense grid: every held screening date x every ingestion day
    grid = (landed.select("sdate").where(F.col("sdate").isNotNull())
            .distinct().select("sdate", F.explode(day_list).alias("day"))
            .join(events.drop("new_ids"), ["sdate", "day"], "left").join(landed, ["sdate", "day"], "left"))
    by_date = Window.partitionBy("sdate").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    by_day_desc = Window.partitionBy("day").orderBy(F.col("sdate").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    state = (grid.withColumn("alive", F.sum(F.coalesce("e", F.lit(0))).over(by_date))
             .withColumn("landed_to_day", F.sum(F.coalesce("n", F.lit(0))).over(by_date))
             .withColumn("landed_from_date", F.sum("landed_to_day").over(by_day_desc)))
    max_held = state.where(F.col("alive") > 0).groupBy("day").agg(
        F.max("sdate").alias("max_sdate"))

    report = (delivered.join(first_day, "day", "left").join(max_held, "day", "left")
              .withColumn("fact_rows", F.sum(F.coalesce("new_ids", F.lit(0))).over(
                  order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("prev_day", F.lag("day").over(order))
              .withColumn("prev_max_sdate", F.lag("max_sdate").over(order))
              .withColumn("threshold", F.date_sub("prev_max_sdate", lookback_days)))
    # older deliveries (landed by the previous day) dated on or after the threshold
    lookup = state.select(F.col("day").alias("prev_day"), "sdate", "landed_from_date")
    with_old = report.join(lookup, (report["prev_day"] == lookup["prev_day"])
                           & (lookup["sdate"] >= report["threshold"]), "left")
    older = with_old.groupBy(report["day"]).agg(
        F.max("landed_from_date").alias("older_candidates"))
    return report.join(older, "day", "left").select(
        F.col("day").alias("ingest_day"),
        F.col("delivered_rows").cast("bigint"),
        (F.col("delivered_rows") + F.when(F.col("prev_day").isNull(), 0)
         .otherwise(F.coalesce("older_candidates", F.lit(0)))).cast("bigint").alias(
            "candidate_rows"),
        F.col("fact_rows").cast("bigint"),
    )


#: Days with deliveries that one merge takes when a long history is replayed.
DAYS_AT_ONCE = 365


def replay_by_ingestion_day(spark: SparkSession, stg_screenings: DataFrame, root: str,
                            days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Bring the fact at ``root/fct_screenings`` up to date and report every ingestion day.

    The newest delivery applied so far is the greatest ``loaded_at`` in the fact, committed with
    it. A run applies all later deliveries, and those of that very time whose screening the fact does
    not hold as of then: ``days_at_once`` days after the other, each group as one new version. A
    daily run so applies its one day. Returns the report over all days.
    """
    facts = fact_table(spark, f"{root}/fct_screenings")
    stored = facts.read()
    last = stored.agg(F.max("loaded_at")).first()[0] if stored is not None else None
    batch = stg_screenings
    if last is not None:
        held = stored.where(F.col("loaded_at") == last).select(F.col("screening_id").alias("held_id"))
        same_time = stg_screenings.where(F.col("loaded_at") == last).join(
            held, F.col("screening_id").eqNullSafe(F.col("held_id")), "left_anti")
        batch = stg_screenings.where(F.col("loaded_at") > last).unionByName(same_time)
    days, day = ingest_days(batch), utc_date("loaded_at")
    for at in range(0, len(days), days_at_once):
        group = days[at:at + days_at_once]
        part = batch.where(day.between(F.lit(group[0]), F.lit(group[-1])))
        merge_into_fact(facts, core.fact_from_deliveries(part), version=facts.next_version())
    reports = VersionedTable(spark, f"{root}/daily_report")
    every_day = ingest_days(stg_screenings)
    # a run that stopped between the last merge and its report leaves days out
    if days or reports.current_version() is None or reports.read().count() < len(every_day):
        reports.write(daily_report(stg_screenings, every_day))
    return reports.read()
