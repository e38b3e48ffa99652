"""Incremental fact loads, point-in-time reconstruction and partial summary refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import month_start, timestamp_literal
from carelens.operators.ranking import running_sum_before
from carelens.operators.upsert import (incremental_candidates, met_keys, target_high_water,
                                       upsert_by_key)
from carelens.plans import core
from carelens.operators.latest import latest_per_key
from carelens.sources.tables import PartitionedVersionedTable, cut_lineage, stash


MONTH = "screening_month"
#: Ids of corrected screenings go to every task up to this number (about 150 MB).
BROADCAST_KEYS = 2_000_000


def fact_table(spark: SparkSession, root: str) -> PartitionedVersionedTable:
    """The stored fact: versions partitioned by screening month."""
    return PartitionedVersionedTable(spark, root, MONTH, month_start("screening_date"),
                                     core.DELIVERED_COLUMNS,
                                     lambda rows: core.fact_from_deliveries(rows, MONTH))


def read_fact(table: PartitionedVersionedTable, upto: int | None = None) -> DataFrame | None:
    """The current fact rows (fact columns only), or None for a missing or empty table."""
    stored = table.read(upto)
    return None if stored is None else stored.select(*core.FACT_COLUMNS)


def merge_into_fact(table: PartitionedVersionedTable, batch: DataFrame, version: int,
                    base: int | None = None, one_per_key: bool = False) -> int:
    """Upsert fact rows ``batch`` into the fact as ``version``, rewriting only touched months.

    The batch is reduced to its newest row per screening. Touched months are those the batch
    rows fall in plus those holding the current copies they replace (found with a join of the
    fact's ids with the batch's). Only those months are read (partition pruning on
    literal values), merged newest-wins and written; a month left without rows is written
    empty. Rows are moved without their hashed keys and flags, which are made again on writing. The month list is bounded by the calendar. ``base`` pins the version the
    merge starts from (default: the newest committed one). ``one_per_key`` says the batch
    already holds one row per screening (a full rebuild), which skips the reduction.
    """
    rows = batch.select(*core.DELIVERED_COLUMNS)
    latest = rows if one_per_key else latest_per_key(rows, "screening_id", "loaded_at")
    stored = table.read(base)
    if stored is not None:
        # the reduced batch is used twice (touched months, then the merge)
        latest = stash(table.spark, latest, "fact_batch")
    if stored is None:
        table.write(latest, version, full=True)
        return version
    month = month_start("screening_date")
    met = stash(table.spark, met_keys(stored, latest, "screening_id", MONTH), "met_keys")
    old_months = met.select(F.col(MONTH).alias("m"))
    new_months = latest.select(month.alias("m"))
    touched = [r["m"] for r in old_months.union(new_months).distinct().collect()]
    present = [m for m in touched if m is not None]
    cond = F.col(MONTH).isin(*present) if present else F.lit(False)
    if len(present) < len(touched):
        cond = cond | F.col(MONTH).isNull()
    affected = stored.where(cond).select(*core.DELIVERED_COLUMNS)
    few = met.count() <= BROADCAST_KEYS
    merged = upsert_by_key(affected, latest, "screening_id", one_per_key=True,
                           met=F.broadcast(met) if few else None)
    table.write(merged, version, touched=touched)
    return version


def load_fact_incremental(spark: SparkSession, stg_screenings: DataFrame, fact_root: str,
                          lookback_days: int = params.LOOKBACK_DAYS) -> tuple[int, int]:
    """Bring the stored fact at ``fact_root`` up to date with the staged deliveries.

    Reads the current fact's high-water marks, selects candidate deliveries (the bounds are
    literals, so the filter reaches the deliveries scan), and merges them by ``screening_key``
    as a new version that rewrites only the months it touches; the previous version stays
    readable until the new one is committed. A missing or empty fact is a first run. Returns
    (version written, candidate rows).
    """
    table = fact_table(spark, fact_root)
    target = read_fact(table)
    high_water = target_high_water(target)
    candidates = incremental_candidates(stg_screenings, high_water, lookback_days)
    counted = Observation("candidates")  # counted while they are merged, not by another read
    batch = candidates.observe(counted, F.count(F.lit(1)).alias("rows"))
    version = merge_into_fact(table, core.fact_from_deliveries(batch), table.next_version())
    return version, counted.get["rows"]


def deliveries_until(stg_screenings: DataFrame, until: dt.datetime,
                     inclusive: bool = True) -> DataFrame:
    """Staged deliveries ingested at (or strictly before) ``until``; pushed to the scan."""
    bound = timestamp_literal(until)
    cond = F.col("loaded_at") <= bound if inclusive else F.col("loaded_at") < bound
    return stg_screenings.where(cond)


def fact_as_of(stg_screenings: DataFrame, as_of_ts: dt.datetime) -> DataFrame:
    """The fact as it stood at ``as_of_ts``: a full rebuild over deliveries visible then."""
    return core.fct_screenings(deliveries_until(stg_screenings, as_of_ts))


NUMBERING_ORDER = ("screening_date", "member_id", "screening_id")


def range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_b``, a bucket number that follows ``order``. All order columns take part in the
    bounds, so that one busy day is spread over many buckets."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, because another evaluation would sample other bounds
    return cut_lineage(df.repartitionByRange(buckets, *order)
                       .withColumn("_b", F.spark_partition_id()))


def append_with_ids(stg_screenings: DataFrame, cutoff: dt.datetime = params.CUTOFF,
                    prefix: str = "SCR", width: int = 11) -> DataFrame:
    """Number screenings first delivered on or after ``cutoff`` after the highest existing
    number and append them to the existing set.

    Existing: newest delivery per id among deliveries before ``cutoff``. New: newest delivery per
    id of ids first seen at or after ``cutoff``. New rows are numbered in order of
    (screening_date, member_id, original id) with an exact distributed rank; the highest
    existing number is one aggregate. Ids are the prefix plus the number zero-padded to at
    least ``width`` digits (never truncated).
    """
    bound = timestamp_literal(cutoff)
    latest = core.latest_deliveries(stg_screenings)
    first_seen = stg_screenings.groupBy("screening_id").agg(
        F.min("loaded_at").alias("_first_seen"))
    tagged = latest.join(first_seen, "screening_id", "inner")
    existing = core.latest_deliveries(stg_screenings.where(F.col("loaded_at") < bound)).select(
        "screening_id", "member_id", "screening_date")
    # the new rows feed two actions (range bounds, then numbering)
    new = cut_lineage(tagged.where(F.col("_first_seen") >= bound).select(
        "screening_id", "member_id", "screening_date"))
    number = F.expr(f"try_cast(substr(screening_id, {len(prefix) + 1}) as decimal(38,0))")
    # the highest existing number is one value; it is read once and used as a literal
    top = existing.where(F.col("screening_id").startswith(prefix)).agg(
        F.coalesce(F.max(number), F.lit(0)).cast("long").alias("_top")).first()["_top"]
    ranked = running_sum_before(range_buckets(new, NUMBERING_ORDER), NUMBERING_ORDER, F.lit(1),
                                "_b", "_rank")
    numbered = ranked.select(
        F.format_string(f"{prefix}%0{width}d",
                        (F.lit(top) + F.col("_rank").cast("long") + 1)).alias("screening_id"),
        F.col("screening_id").alias("previous_screening_id"),
        "member_id", "screening_date", F.lit(True).alias("is_new"))
    kept = existing.select("screening_id", F.col("screening_id").alias("previous_screening_id"),
                           "member_id", "screening_date", F.lit(False).alias("is_new"))
    return kept.unionByName(numbered)


def publish_fact_by_month(spark: SparkSession, fact: DataFrame, root: str,
                          previous: DataFrame | None = None) -> DataFrame:
    """Publish the fact partitioned by ``screening_month`` and report each partition.

    The first publication writes every month. With ``previous`` (the fact as last published),
    only months holding a changed row, or that a changed row left, are written as a new version
    (a month left without rows becomes an empty partition); the other months keep their
    published copy. Readers of the table see the newest copy of each month.
    """
    table = fact_table(spark, root)
    rows = fact.select(*core.FACT_COLUMNS)
    if previous is None or table.current_version() is None:
        table.write(rows, table.next_version(), full=True)
    else:
        month = month_start("screening_date")
        prev = previous.select("screening_key", F.col("loaded_at").alias("_old_loaded_at"),
                               month.alias("_old_month"))
        changed = rows.join(prev, "screening_key", "full_outer").where(
            F.col("_old_month").isNull() | F.col("screening_date").isNull()
            | (F.col("loaded_at") != F.col("_old_loaded_at")))
        months = [r["m"] for r in changed.select(month.alias("m")).union(
            changed.select(F.col("_old_month").alias("m"))).distinct().collect()]
        present = [m for m in months if m is not None]
        if present:
            table.write(rows.where(month.isin(*present)), table.next_version(), touched=present)
    return table.read().groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("screening_date").alias("first_date"),
        F.max("screening_date").alias("last_date"),
    )


#: Summary columns copied from an enrollment, and their names there.
ENROLLMENT_VALUES = {"enrollment_id": "enrollment_id", "member_id": "member_id",
                     "employer_id": "employer_id", "enrollment_date": "enrollment_date",
                     "enrollment_channel": "enrollment_channel", "enrollment_status": "status"}


def refresh_summary(spark: SparkSession, old_summary: DataFrame, stg_enrollments: DataFrame,
                    new_fact: DataFrame, old_fact: DataFrame, since: dt.datetime) -> DataFrame:
    """Recompute only new and changed enrollments and those of members whose fact rows changed.

    Touched members: those of fact rows loaded after ``since``, plus the members those
    screenings belonged to before (a corrected member id moves a screening between members).
    Their enrollment rows, and rows that the old summary lacks or holds with other values, are
    rebuilt from the new fact; every other row is kept as it was.
    """
    changed = new_fact.where(F.col("loaded_at") > timestamp_literal(since)).select(
        "screening_id", "member_id")
    before = old_fact.select("screening_id", F.col("member_id").alias("_old_member")).join(
        changed.select("screening_id"), "screening_id", "left_semi")
    touched = changed.select("member_id").union(
        before.select(F.col("_old_member").alias("member_id"))).where(
        F.col("member_id").isNotNull()).distinct()
    known = old_summary.select(*[F.col(c).alias(f"_{c}") for c in ENROLLMENT_VALUES])
    same = [F.col("enrollment_id") == F.col("_enrollment_id")] + [
        F.col(now).eqNullSafe(F.col(f"_{c}")) for c, now in ENROLLMENT_VALUES.items()]
    stale = cut_lineage(
        stg_enrollments.join(known, same, "left_anti").select("enrollment_id", "member_id").union(
            stg_enrollments.join(touched, "member_id", "left_semi")
            .select("enrollment_id", "member_id")).distinct())
    enrollments = stg_enrollments.join(stale, "enrollment_id", "left_semi")
    history = core.member_screening_history(new_fact.join(stale, "member_id", "left_semi"))
    rebuilt = core.summarize_enrollments(enrollments, history)
    kept = old_summary.join(stale, "enrollment_id", "left_anti").select(*old_summary.columns)
    return kept.unionByName(rebuilt.select(*old_summary.columns))

