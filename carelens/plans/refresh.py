"""The daily build: every model in dependency order, written as tables, then the quality suite.

Each model is written and read back before its dependents use it, so downstream models read
stored tables instead of recomputing the fact and summary, and a lost executor costs only the
current step. Models that do not depend on each other are built at the same time, so that the
last tasks of one do not leave the cluster idle. A model that fails stops the models that depend on
it; the others still run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import params
from carelens.operators.changes import row_changes
from carelens.plans import followup, marts, quality_suites
from carelens.plans.build import Build
from carelens.plans.incremental import (fact_table, load_fact_incremental, merge_into_fact,
                                         read_fact)
from carelens.plans import core
from carelens.sources.files import load_csv
from carelens.sources.raw import RawTables
from carelens.sources.schemas import RAW_TABLES
from carelens.sources.tables import VersionedTable, publish_view

log = logging.getLogger(__name__)

MODEL_TABLES = (
    "dim_employer", "dim_member", "dim_provider", "fct_screenings", "member_enrollment_summary",
    "mart_program_health", "mart_population_insights", "mart_outcomes_summary",
    "prep_followup_analysis", "analysis_followup_descriptive",
    "mart_followup_risk_prediction", "analysis_followup_risk_summary",
)


class Refresh:
    """Builds and stores the models of one day under ``out_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, out_dir: str,
                 as_of: dt.date = params.AS_OF, run_ts: dt.datetime = params.RUN_TS,
                 raw: RawTables | None = None, full: bool = False):
        self.spark = spark
        self.full = full
        self.out_dir = out_dir.rstrip("/")
        self.build = Build(spark, raw_dir, as_of, run_ts, raw=raw)
        self.tables: dict[str, DataFrame] = {}
        self.failed: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a full rebuild of ``name`` as its newest version and read it back."""
        table = VersionedTable(self.spark, self.path(name))
        version = table.write(df)
        stored = publish_view(table.read(version), name)
        self.tables[name] = stored
        return stored

    def _fact(self) -> DataFrame:
        root = self.path("fct_screenings")
        table = fact_table(self.spark, root)
        if self.full:
            table.write(core.fct_screenings(self.build.stg_screenings), table.next_version(),
                        full=True)
        elif table.current_version() is None:
            merge_into_fact(table, core.fct_screenings(self.build.stg_screenings),
                            table.next_version(), one_per_key=True)
        else:
            load_fact_incremental(self.spark, self.build.stg_screenings, root)
        stored = publish_view(read_fact(table), "fct_screenings")
        self.tables["fct_screenings"] = stored
        return stored

    def steps(self) -> list[tuple[str, tuple[str, ...], Callable[[], DataFrame]]]:
        b, t = self.build, self.tables
        run_ts = b.run_ts
        return [
            ("dim_employer", (), lambda: self._store("dim_employer", b.dim_employer)),
            ("dim_member", (), lambda: self._store("dim_member", b.dim_member)),
            ("dim_provider", (), lambda: self._store("dim_provider", b.dim_provider)),
            ("fct_screenings", (), self._fact),
            ("member_enrollment_summary", ("fct_screenings",),
             lambda: self._store("member_enrollment_summary", core.member_enrollment_summary(
                 b.stg_enrollments, t["fct_screenings"]))),
            ("mart_program_health", ("dim_employer", "member_enrollment_summary"),
             lambda: self._store("mart_program_health", marts.mart_program_health(
                 t["dim_employer"], t["member_enrollment_summary"], run_ts))),
            ("mart_population_insights", ("dim_member", "member_enrollment_summary"),
             lambda: self._store("mart_population_insights", marts.mart_population_insights(
                 t["dim_member"], t["member_enrollment_summary"], run_ts))),
            ("mart_outcomes_summary", ("dim_employer", "fct_screenings"),
             lambda: self._store("mart_outcomes_summary", marts.mart_outcomes_summary(
                 t["dim_employer"], t["fct_screenings"], run_ts))),
            ("prep_followup_analysis", ("fct_screenings", "dim_member"),
             lambda: self._store("prep_followup_analysis", followup.followup_features(
                 t["fct_screenings"], t["dim_member"], run_ts))),
            ("analysis_followup_descriptive", ("prep_followup_analysis",),
             lambda: self._store("analysis_followup_descriptive",
                                 followup.analysis_followup_descriptive(
                                     t["prep_followup_analysis"], run_ts))),
            ("mart_followup_risk_prediction", ("prep_followup_analysis",),
             lambda: self._store("mart_followup_risk_prediction",
                                 followup.mart_followup_risk_prediction(
                                     t["prep_followup_analysis"], b.supplied_predictions,
                                     run_ts))),
            ("analysis_followup_risk_summary", ("mart_followup_risk_prediction",),
             lambda: self._store("analysis_followup_risk_summary",
                                 followup.analysis_followup_risk_summary(
                                     t["mart_followup_risk_prediction"], run_ts))),
        ]

    def _build(self, name: str, deps: tuple[str, ...], step: Callable[[], DataFrame],
               earlier: list[Future]) -> None:
        """Build a model once the models before it have ended."""
        wait(earlier)
        blocked = [d for d in deps if d not in self.tables]
        if blocked:
            self.failed[name] = f"skipped: {', '.join(blocked)} not built"
            log.error("%s skipped; missing %s", name, blocked)
            return
        try:
            step()
        except Exception as exc:  # a failed model stops only its dependents
            self.failed[name] = repr(exc)
            log.exception("model %s failed", name)

    def run(self) -> DataFrame:
        """Build every model; returns (table_name, row_count) for each table written."""
        steps, started = self.steps(), {}
        in_session = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            for name, deps, step in steps:
                started[name] = pool.submit(in_session(self._build), name, deps, step,
                                            [started[d] for d in deps if d in started])
            wait(started.values())
            built = [name for name in MODEL_TABLES if name in self.tables]
            counts = list(zip(built, pool.map(
                in_session(lambda name: self.tables[name].count()), built), strict=True))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def quality(self) -> DataFrame:
        """Run the full declared suite on the stored tables and store its report."""
        tables = {**self.tables, **{n: self.build.raw.get(n) for n in (
            "raw_employers", "raw_members", "raw_enrollments", "raw_providers",
            "raw_screenings")}}
        checks = [c for c in quality_suites.all_checks()
                  if c.table in tables and (c.parent is None or c.parent in tables)]
        return self._store("quality_test_suite", quality_suites.run_checks(tables, checks))


def nightly_refresh(spark: SparkSession, raw_dir: str, out_dir: str,
                    as_of: dt.date = params.AS_OF, run_ts: dt.datetime = params.RUN_TS,
                    raw: RawTables | None = None, full: bool = False) -> DataFrame:
    """Build and write all models, then the quality report; returns written table counts.

    Tables that an earlier night left under ``out_dir`` are found there: the fact is then loaded
    incrementally and every other table gets a new version. ``raw`` replaces the tables of
    ``raw_dir``, and ``full`` rebuilds the fact from all deliveries.
    """
    job = Refresh(spark, raw_dir, out_dir, as_of, run_ts, raw, full)
    counts = job.run()
    report = job.quality()
    failures = report.where("status <> 'pass'").count()
    if failures:
        log.warning("quality suite: %d checks not passing, see %s", failures,
                    job.path("quality_test_suite"))
    if job.failed:
        raise RuntimeError("not built: " + "; ".join(f"{n} ({why})"
                                                     for n, why in job.failed.items()))
    return counts


def build_from_feeds(spark: SparkSession, feeds_dir: str, out_dir: str,
                     as_of: dt.date = params.AS_OF, run_ts: dt.datetime = params.RUN_TS) -> DataFrame:
    """Load the six CSV feeds ``feeds_dir/<table>``, store them as typed tables under ``out_dir``
    and build every model from them; returns the row count of each stored table.

    All headers are checked first and all feeds loaded before any model is built, so a missing
    column or a malformed record stops the run with last time's models in place.
    """
    loaded = {name: load_csv(spark, f"{feeds_dir.rstrip('/')}/{name}", name, multi_line=True)
              for name in RAW_TABLES}
    stored = {}
    for name, rows in loaded.items():
        table = VersionedTable(spark, f"{out_dir.rstrip('/')}/{name}")
        stored[name] = table.read(table.write(rows))
    models = nightly_refresh(spark, feeds_dir, out_dir, as_of, run_ts,
                             RawTables(spark, feeds_dir, tables=stored), full=True)
    counts = [(name, rows.count()) for name, rows in stored.items()]
    return spark.createDataFrame(counts, models.schema).unionByName(models)


def stored_versions(spark: SparkSession, out_dir: str) -> dict[str, int | None]:
    """The newest version of every model table under ``out_dir``; None where there is none."""
    out = out_dir.rstrip("/")
    return {name: (fact_table(spark, f"{out}/{name}") if name == "fct_screenings"
                   else VersionedTable(spark, f"{out}/{name}")).current_version()
            for name in MODEL_TABLES}


def changes_since(spark: SparkSession, out_dir: str, before: dict[str, int | None]) -> DataFrame:
    """What each model table gained and lost since the versions ``before``.

    Months of the fact that no load rewrote since are the same in both, so they are only counted.
    """
    reports = []
    for name in MODEL_TABLES:
        root, old_version = f"{out_dir.rstrip('/')}/{name}", before[name]
        if name == "fct_screenings":
            table = fact_table(spark, root)
            old, new, same = table.differing(old_version)
        else:
            table, same = VersionedTable(spark, root), None
            new = table.read()
            old = None if old_version is None else table.read(old_version)
        unchanged = 0 if same is None else same.count()
        reports.append(row_changes(new.limit(0) if old is None else old, new).select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) + F.lit(unchanged)).alias(c) for c in ("previous_rows", "current_rows")],
            "rows_new", "rows_gone"))
    return reduce(DataFrame.unionByName, reports)
