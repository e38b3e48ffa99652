"""Removal of members who withdrew their consent, from the raw tables and every model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import params
from carelens.plans.refresh import nightly_refresh
from carelens.sources.raw import read_raw, table_path
from carelens.sources.schemas import RAW_TABLES
from carelens.sources.tables import delete_folder, new_run_dir, publish_table

STORED_RAW = (*RAW_TABLES, "raw_claims")


def withdrawn_members(enrollments: DataFrame) -> DataFrame:
    """``member_id`` of everyone with a refusal among their enrollments of the latest date."""
    refused = F.coalesce(~F.col("consent_given"), F.lit(False)).alias("refused")
    return (enrollments.where("member_id is not null and enrollment_date is not null")
            .groupBy("member_id").agg(F.max(F.struct("enrollment_date", refused)).alias("latest"))
            .where("latest.refused").select("member_id"))


def without_members(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without the rows of the members ``gone`` and the scores of their screenings."""
    kept = dict(tables)
    for name in ("raw_members", "raw_enrollments", "raw_screenings", "raw_claims"):
        kept[name] = tables[name].join(gone, "member_id", "left_anti")
    screenings = tables["raw_screenings"].join(gone, "member_id", "left_semi")
    kept["raw_followup_predictions"] = tables["raw_followup_predictions"].join(
        screenings.select("screening_id"), "screening_id", "left_anti")
    return {name: kept[name].select(tables[name].columns) for name in tables}


def _store_and_build(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                     as_of: dt.date, run_ts: dt.datetime) -> dict[str, int]:
    """Write the raw tables and all models to a new folder; returns the rows of each table."""
    for name, rows in tables.items():
        publish_table(rows, table_path(folder, name))
    built = nightly_refresh(spark, folder, folder, as_of, run_ts, full=True)
    return {name: read_raw(spark, folder, name).count() for name in tables} | {
        r["table_name"]: r["row_count"] for r in built.collect()}


def erase_withdrawn(spark: SparkSession, raw_dir: str, as_of: dt.date = params.AS_OF,
                    run_ts: dt.datetime = params.RUN_TS) -> tuple[str, DataFrame]:
    """Store and build the tables of ``raw_dir``, then replace them by ones without withdrawn members.

    Models are built anew from the remaining rows, since averages and ranks of a mart cannot be
    corrected by taking rows away. The first copy is deleted only once the second is complete, so
    a stopped run never leaves less than one whole set. ``raw_dir`` itself is not changed. Returns
    the folder of the remaining tables and a report of ``table_name``, ``rows_before`` and
    ``rows_after``.
    """
    first, second = new_run_dir(spark, "all_members"), new_run_dir(spark, "consenting")
    before = _store_and_build(spark, {name: read_raw(spark, raw_dir, name) for name in STORED_RAW},
                              first, as_of, run_ts)
    stored = {name: read_raw(spark, first, name) for name in STORED_RAW}
    after = _store_and_build(
        spark, without_members(stored, withdrawn_members(stored["raw_enrollments"])), second,
        as_of, run_ts)
    delete_folder(spark, first)
    return second, spark.createDataFrame(
        [(name, rows, after[name]) for name, rows in before.items()],
        "table_name string, rows_before bigint, rows_after bigint")
