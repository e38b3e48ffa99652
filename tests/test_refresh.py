"""The nightly build writes every model and a second run over the same input gives the same
tables (the second run takes the incremental fact path and writes new versions)."""

from __future__ import annotations

import tempfile
from collections import Counter
from threading import Barrier

from carelens.plans.incremental import fact_table, read_fact
from carelens.plans.refresh import MODEL_TABLES, Refresh, nightly_refresh
from carelens.sources.tables import VersionedTable
from rows import edge_case_tables, write_tables


def test_second_run_writes_the_same_tables(spark):
    raw = write_tables(edge_case_tables(spark), tempfile.mkdtemp(prefix="raw-"))
    out = tempfile.mkdtemp(prefix="warehouse-")
    first = {r["table_name"]: r["row_count"] for r in nightly_refresh(spark, raw, out).collect()}
    assert set(first) == set(MODEL_TABLES)
    job = Refresh(spark, raw, out)
    second = {r["table_name"]: r["row_count"] for r in job.run().collect()}
    assert second == first
    for name in MODEL_TABLES:
        if name == "fct_screenings":
            stored = read_fact(fact_table(spark, f"{out}/{name}"), 0)
        else:
            stored = VersionedTable(spark, f"{out}/{name}").read(0)
        assert Counter(map(tuple, job.tables[name].collect())) == Counter(
            map(tuple, stored.collect())), name
    report = {(r["table_name"], r["check_name"]): r["status"]
              for r in job.quality().collect()}
    assert report[("fct_screenings", "unique:screening_id")] == "pass"
    assert len(report) > 100


def test_independent_models_are_built_at_the_same_time(spark):
    meeting = Barrier(2, timeout=20)

    class Meeting(Refresh):
        def steps(self):
            def store(name):
                meeting.wait()  # broken unless the other model is being built, too
                self.tables[name] = self.spark.range(3)

            def fail():
                raise ValueError("made up for the test")

            return [("dim_employer", (), lambda: store("dim_employer")),
                    ("dim_member", (), lambda: store("dim_member")),
                    ("fct_screenings", ("dim_member",), fail),
                    ("member_enrollment_summary", ("fct_screenings",), lambda: None)]

    job = Meeting(spark, "unused", tempfile.mkdtemp(prefix="warehouse-"))
    assert {tuple(r) for r in job.run().collect()} == {("dim_employer", 3), ("dim_member", 3)}
    assert set(job.failed) == {"fct_screenings", "member_enrollment_summary"}
    assert job.failed["member_enrollment_summary"].startswith("skipped")
