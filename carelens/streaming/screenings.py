"""Structured Streaming jobs over the screening delivery feed.

Each job reads the feed as a file stream with the declared raw schema and handles every
micro-batch in ``foreachBatch``: the batch is staged, reduced to the newest delivery per
screening and merged into versioned tables. Version ``e + 1`` is written by batch ``e`` from
the newest version at or below ``e``, so a batch replayed after a failure recomputes and
rewrites the same version instead of applying twice, and the checkpoint makes a restarted
query resume after the last committed batch. No watermark is used: late deliveries are never
dropped, and the newest-wins merge keeps an older delivery from replacing a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import pct
from carelens.plans import core, staging
from carelens.plans.incremental import fact_table, merge_into_fact, read_fact
from carelens.sources.schemas import RESULTS, SCREENING_TYPES, raw_schema
from carelens.sources.tables import PartitionedVersionedTable, VersionedTable, stash


def read_feed(spark: SparkSession, source: str, base_path: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw screening feed as a stream; ``source`` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(raw_schema("raw_screenings"))
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _version_before(table: VersionedTable, epoch_id: int) -> DataFrame | None:
    versions = [v for v in table.committed_versions() if v <= epoch_id]
    return table.read(versions[-1]) if versions else None


def _fact_base(table: PartitionedVersionedTable, epoch_id: int) -> tuple[bool, int | None]:
    """(already applied, version to merge from) for batch ``epoch_id``."""
    versions = [v for v, _ in table.committed_versions()]
    if epoch_id + 1 in versions:
        return True, None
    earlier = [v for v in versions if v <= epoch_id]
    return False, (earlier[-1] if earlier else None)


def _merge_batch(table: PartitionedVersionedTable, fact_rows: DataFrame, epoch_id: int) -> None:
    done, base = _fact_base(table, epoch_id)
    if done:
        return
    merge_into_fact(table, fact_rows, version=epoch_id + 1, base=base)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Start ``handler`` as a foreachBatch sink with a checkpoint; with ``available_now`` it
    processes everything available and returns once done."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def fact_batch_handler(spark: SparkSession, fact_root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that upserts a batch of raw deliveries into the versioned fact."""
    table = fact_table(spark, fact_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _merge_batch(table, core.fact_from_deliveries(staging.stage_screenings(batch)), epoch_id)

    return handle


def stream_fact(spark: SparkSession, stream: DataFrame, fact_root: str,
                checkpoint: str) -> DataFrame | None:
    """Keep the fact at ``fact_root`` current from the feed; returns the newest version."""
    run_stream(stream, fact_batch_handler(spark, fact_root), checkpoint)
    return read_fact(fact_table(spark, fact_root))


#: Unknown member ids go to every task up to this number; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def unknown_members(batch: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct member ids of the batch that ``members`` lacks, stored, as ``_unknown``."""
    ids = batch.select(F.col("member_id").alias("_unknown")).where("_unknown is not null").distinct()
    unknown = stash(batch.sparkSession, ids.join(
        members, ids["_unknown"] == members["member_id"], "left_anti"), "unknown_members")
    return F.broadcast(unknown) if unknown.count() <= BROADCAST_IDS else unknown


def quarantine_reason(members: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Adds ``reason``: the first failing validation of each delivery, NULL when it passes.

    Only member ids meet the members; whole deliveries stay where they are read."""
    known = members.select("member_id")

    def tag(batch: DataFrame) -> DataFrame:
        unknown = unknown_members(batch, known)
        j = batch.join(unknown, batch["member_id"] == unknown["_unknown"], "left")
        stype, result = F.col("screening_type"), F.col("result")
        reason = (
            F.when(F.col("member_id").isNull() | F.col("_unknown").isNotNull(), "unknown_member")
            .when(stype.isNull() | ~stype.isin(*SCREENING_TYPES), "unknown_type")
            .when(result.isNotNull() & ~result.isin(*RESULTS), "unknown_result")
            .when(F.col("cost") < 0, "negative_cost")
            .when(F.col("result_date") < F.col("screening_date"), "result_before_screening")
        )
        return j.withColumn("reason", reason).drop("_unknown")

    return tag


def stream_with_quarantine(spark: SparkSession, stream: DataFrame, members: DataFrame,
                           fact_root: str, quarantine_root: str,
                           checkpoint: str) -> DataFrame:
    """Validate deliveries as they stream in: failing rows go to the quarantine (one version per
    batch, kept as it is on replay), passing rows are upserted into the fact."""
    tag = quarantine_reason(members)
    table = fact_table(spark, fact_root)
    quarantine = VersionedTable(spark, quarantine_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        tagged = tag(batch)  # read twice: the quarantine needs only a few of its columns
        bad = tagged.where(F.col("reason").isNotNull()).select(
            "screening_id", "ingested_at", "reason")
        quarantine.write(bad, version=epoch_id)
        good = tagged.where(F.col("reason").isNull()).drop("reason")
        _merge_batch(table, core.fact_from_deliveries(staging.stage_screenings(good)), epoch_id)

    run_stream(stream, handle, checkpoint)
    stored = quarantine.read_all()
    if stored is None:
        return spark.createDataFrame([], "screening_id string, ingested_at timestamp, "
                                         "reason string")
    return stored.select("screening_id", "ingested_at", "reason")


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        "employer_id",
        F.lit(sign).cast("bigint").alias("screenings"),
        (F.lit(sign) * F.when(F.col("follow_up_needed"), 1).otherwise(0)).cast("bigint").alias(
            "follow_ups_needed"),
        (F.lit(sign) * F.col("follow_up_completed_flag")).cast("bigint").alias(
            "follow_ups_completed"),
        (F.lit(sign) * F.col("follow_up_missing_flag")).cast("bigint").alias("follow_ups_missing"),
    )


COUNTS = ("screenings", "follow_ups_needed", "follow_ups_completed", "follow_ups_missing")



def stream_completion_by_employer(spark: SparkSession, stream: DataFrame, state_root: str,
                                  checkpoint: str) -> DataFrame:
    """Follow-up need, completion and open gaps per employer, maintained across batches.

    State is the current version of each screening (the fact) and the per-employer counts.
    Each batch adds the contribution of every screening's new version and subtracts that of
    the version it replaces, so a correction moves a screening between counts instead of
    counting it twice. Only the changed screenings and the per-employer table are touched.
    """
    facts = fact_table(spark, f"{state_root}/fact")
    counts = VersionedTable(spark, f"{state_root}/by_employer")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # counts are written before the fact, so a committed fact version means both are done
        done, base = _fact_base(facts, epoch_id)
        if done:
            return
        new_rows = core.fact_from_deliveries(core.latest_deliveries(
            staging.stage_screenings(batch))).persist()
        try:
            old_fact = read_fact(facts, base) if base is not None else None
            if old_fact is None:
                replaced = new_rows.limit(0)
                winners = new_rows
            else:
                prev = old_fact.join(new_rows.select("screening_key"), "screening_key",
                                     "left_semi").alias("p")
                joined = new_rows.alias("n").join(prev, "screening_key", "left")
                newer = F.col("p.loaded_at").isNull() | (
                    F.col("n.loaded_at") >= F.col("p.loaded_at"))
                winners = joined.where(newer).select("n.*")
                replaced = joined.where(newer & F.col("p.screening_id").isNotNull()).select(
                    "p.*")
            delta = _contribution(winners, 1).unionByName(_contribution(replaced, -1))
            old_counts = _version_before(counts, epoch_id)
            if old_counts is not None:
                delta = delta.unionByName(old_counts.select("employer_id", *COUNTS))
            counts.write(delta.groupBy("employer_id").agg(
                *[F.sum(c).cast("bigint").alias(c) for c in COUNTS]), version=epoch_id + 1)
            _merge_batch(facts, new_rows, epoch_id)
        finally:
            new_rows.unpersist()

    run_stream(stream, handle, checkpoint)
    current = counts.read()
    return current.where(F.col("screenings") > 0).select(
        "employer_id", "follow_ups_needed", "follow_ups_completed", "follow_ups_missing",
        pct("follow_ups_completed", "follow_ups_needed").alias("completion_rate_pct"))
