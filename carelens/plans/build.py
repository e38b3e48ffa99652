"""The model graph for one build: raw tables in, every model available as a lazy DataFrame.

Function calls express the lineage (staging, then dimensions and fact, then summary and marts),
so Catalyst sees whole plans and prunes columns and pushes filters down to the Parquet scans.
One ``as_of`` and one ``run_ts`` are shared by every model of the build.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelens import params
from carelens.plans import core, marts, staging
from carelens.sources.raw import RawTables


class Build:
    """Models of one build over the raw tables stored under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                 run_ts: dt.datetime = params.RUN_TS, fact: DataFrame | None = None,
                 raw: RawTables | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.run_ts = run_ts
        self.raw = raw or RawTables(spark, data_dir)
        self._fact = fact

    # staging
    @cached_property
    def stg_employers(self) -> DataFrame:
        return staging.stage_employers(self.raw.raw_employers, self.run_ts)

    @cached_property
    def stg_members(self) -> DataFrame:
        return staging.stage_members(self.raw.raw_members, self.as_of, self.run_ts)

    @cached_property
    def stg_enrollments(self) -> DataFrame:
        return staging.stage_enrollments(self.raw.raw_enrollments, self.run_ts)

    @cached_property
    def stg_providers(self) -> DataFrame:
        return staging.stage_providers(self.raw.raw_providers, self.run_ts)

    @cached_property
    def stg_screenings(self) -> DataFrame:
        return staging.stage_screenings(self.raw.raw_screenings)

    # core
    @cached_property
    def dim_employer(self) -> DataFrame:
        return core.dim_employer(self.stg_employers)

    @cached_property
    def dim_member(self) -> DataFrame:
        return core.dim_member(self.stg_members)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return core.dim_provider(self.stg_providers)

    @property
    def fct(self) -> DataFrame:
        """The screening fact: a supplied (e.g. stored) fact, else a full rebuild."""
        if self._fact is None:
            self._fact = core.fct_screenings(self.stg_screenings)
        return self._fact

    def fact(self, *columns: str) -> DataFrame:
        """A few columns of the screening fact, for results that need no others."""
        if self._fact is None:
            return core.fct_screenings(self.stg_screenings, columns)
        return self._fact.select(*columns)

    @cached_property
    def summary(self) -> DataFrame:
        return core.member_enrollment_summary(self.stg_enrollments, self.fct)

    # client marts
    def mart_program_health(self, corrected: bool = False) -> DataFrame:
        return marts.mart_program_health(self.dim_employer, self.summary, self.run_ts, corrected)

    def mart_population_insights(self) -> DataFrame:
        return marts.mart_population_insights(self.dim_member, self.summary, self.run_ts)

    def mart_outcomes_summary(self, corrected: bool = False) -> DataFrame:
        return marts.mart_outcomes_summary(self.dim_employer, self.fct, self.run_ts, corrected)

    # follow-up models
    @cached_property
    def followup_features(self) -> DataFrame:
        from carelens.plans import followup
        return followup.followup_features(self.fct, self.dim_member, self.run_ts)

    @cached_property
    def supplied_predictions(self) -> DataFrame:
        return self.raw.raw_followup_predictions

    def risk_prediction(self, predictions: DataFrame | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
        from carelens.plans import followup
        features = self.followup_features
        if keep:
            features = followup.followup_features(self.fct, self.dim_member, self.run_ts,
                                                  keep=keep)
        preds = self.supplied_predictions if predictions is None else predictions
        return followup.mart_followup_risk_prediction(features, preds, self.run_ts, keep=keep)
