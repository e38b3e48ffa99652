"""Staging models: the raw feeds unchanged, plus derived columns and a load time.

Staging never trims, casts, filters or deduplicates; it only adds columns. Each model is a lazy
projection, so Catalyst inlines it into whatever reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens import params
from carelens.functions import calendar_age, days_between, timestamp_literal


def _with_load_time(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return df.select(*df.columns, timestamp_literal(run_ts).alias("loaded_at"))


def stage_employers(raw: DataFrame, run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Employers as delivered, plus ``loaded_at``."""
    return _with_load_time(raw, run_ts)


def stage_members(raw: DataFrame, as_of: dt.date = params.AS_OF,
                  run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Members as delivered, plus a calendar ``age`` after ``date_of_birth`` and ``loaded_at``."""
    cols = []
    for c in raw.columns:
        cols.append(F.col(c))
        if c == "date_of_birth":
            cols.append(calendar_age("date_of_birth", as_of).alias("age"))
    return raw.select(*cols, timestamp_literal(run_ts).alias("loaded_at"))


def stage_enrollments(raw: DataFrame, run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Enrollments as delivered (no consent filter), plus ``loaded_at``."""
    return _with_load_time(raw, run_ts)


def stage_providers(raw: DataFrame, run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Providers as delivered, plus ``loaded_at``."""
    return _with_load_time(raw, run_ts)


def stage_screenings(raw: DataFrame) -> DataFrame:
    """Screening deliveries with ``days_to_result`` after ``cost``; ``loaded_at`` is the stored
    ingestion time, so the incremental fact load can tell new deliveries from old ones."""
    cols = []
    for c in raw.columns:
        if c == "ingested_at":
            continue
        cols.append(F.col(c))
        if c == "cost":
            cols.append(days_between("result_date", "screening_date").alias("days_to_result"))
    return raw.select(*cols, F.col("ingested_at").alias("loaded_at"))
