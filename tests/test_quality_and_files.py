"""Quality checks count planted faults; CSV hand-off round-trips odd values."""

from __future__ import annotations

import tempfile

from carelens.operators.quality import Check, run_checks, violations
from carelens.plans import quality_suites
from carelens.sources import files
from rows import D, edge_case_tables, frame, ts


def test_planted_faults_are_counted(spark):
    members = frame(spark, "raw_members", [
        ("M1", "E1", "A", "B", D(1980, 1, 1), "F", None, None, None, None, None, None),
        ("M1", "E1", "A", "B", D(1980, 1, 1), "F", None, None, None, None, None, None),  # dup key
        (None, "E1", "A", "B", D(1980, 1, 1), "f", None, None, None, None, None, None),  # NULL key
        ("M3", None, "A", "B", None, "U", None, None, None, None, None, None),
    ])
    screenings = frame(spark, "raw_screenings", [
        ("S1", "M1", "E1", "P1", "Mammogram", D(2024, 1, 2), "Normal", D(2024, 1, 1), False, None,
         -1, ts(2024, 1, 3)),
        ("S2", "ghost", "E1", "P1", "Lung CT", D(2024, 1, 2), "Normal", D(2024, 1, 3), False, None,
         0, ts(2024, 1, 3)),
    ])
    tables = {"raw_members": members, "raw_screenings": screenings,
              "mart": spark.createDataFrame([(101.0,), (100.0,), (None,)], "rate double")}
    checks = [
        Check("raw_members", "unique", "member_id"),
        Check("raw_members", "not_null", "member_id"),
        Check("raw_members", "not_null", "date_of_birth"),
        Check("raw_members", "accepted_values", "gender", values=("M", "F", "Other")),
        Check("raw_screenings", "relationship", "member_id", parent="raw_members",
              parent_column="member_id"),
        Check("raw_screenings", "custom", predicate="cost < 0", name="cost_non_negative"),
        Check("raw_screenings", "custom", predicate="result_date < screening_date",
              name="date_sequence"),
        Check("mart", "range", "rate", lo=0, hi=100),
        Check("mart", "expression", "rate", predicate="rate <= 100", warn_above=0,
              error_above=5, name="warn_rate"),
    ]
    got = {(r["table_name"], r["check_name"]): (r["failures"], r["status"])
           for r in run_checks(tables, checks).collect()}
    assert got == {
        ("raw_members", "unique:member_id"): (1, "error"),
        ("raw_members", "not_null:member_id"): (1, "error"),
        ("raw_members", "not_null:date_of_birth"): (1, "error"),
        ("raw_members", "accepted_values:gender"): (2, "error"),
        ("raw_screenings", "relationship:member_id"): (1, "error"),
        ("raw_screenings", "cost_non_negative"): (1, "error"),
        ("raw_screenings", "date_sequence"): (1, "error"),
        ("mart", "range:rate"): (1, "error"),
        ("mart", "warn_rate"): (1, "warn"),
    }
    bad = violations(tables, checks[3]).collect()
    assert sorted(r["gender"] for r in bad) == ["U", "f"]


def test_suites_pass_on_clean_edge_tables_except_known_gaps(spark):
    t = edge_case_tables(spark)
    report = run_checks(t, quality_suites.raw_source_checks()).where("status <> 'pass'")
    assert report.count() == 0


def test_missing_required_and_ranges(spark):
    t = edge_case_tables(spark)
    members = t["raw_members"].union(frame(spark, "raw_members", [
        ("Z", None, "Z", "Z", None, "M", None, None, None, None, None, None)]))
    got = [tuple(r) for r in quality_suites.members_missing_required(members).collect()]
    assert got == [("Z", None, None, "both")]
    mart = spark.createDataFrame([("E1", 101.0, 50.0, None, 10.0, -1.0, 3)],
                                 "employer_id string, enrollment_rate_pct double, "
                                 "participation_rate_pct double, follow_up_compliance_rate_pct "
                                 "double, program_health_score double, "
                                 "cancers_detected_per_1000_screenings double, "
                                 "total_enrolled_members bigint")
    got = sorted(tuple(r) for r in quality_suites.program_health_range_failures(mart).collect())
    assert got == [("E1", "cancers_detected_per_1000_screenings", -1.0),
                   ("E1", "enrollment_rate_pct", 101.0)]


def test_csv_round_trip_keeps_odd_values(spark):
    # made-up rows: leading-zero text, quotes and commas, trailing spaces, NULLs
    rows = [("S1", "M1", None, "P1", "Colonoscopy ", D(2024, 1, 2), 'Say "hi", ok', None, True,
             None, 0, ts(2024, 1, 3, 4, 5, 6)),
            ("S2", "M2", "E1", "P1", "", D(2024, 1, 2), None, D(2024, 1, 9), False, False, None,
             ts(2024, 1, 3))]
    df = frame(spark, "raw_screenings", rows)
    path = files.export_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out")
    back = files.load_csv(spark, path, "raw_screenings")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_load_csv_reads_mixed_case_booleans(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ("screening_id,member_id,employer_id,provider_id,screening_type,screening_date,"
              "result,result_date,follow_up_needed,follow_up_completed,cost,ingested_at\n")
    body = ("S1,M1,,P1,Mammogram,2024-01-02,Normal,,TRUE,False,12,2024-01-03T00:00:00Z\n"
            "S2,M2,E1,P1,Mammogram,2024-01-02,Normal,2024-01-05,true,FALSE,,"
            "2024-01-03T10:00:00.000001Z\n")
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write(header + body)
    got = files.load_csv(spark, folder, "raw_screenings").orderBy("screening_id").collect()
    assert [(r["follow_up_needed"], r["follow_up_completed"], r["employer_id"], r["cost"])
            for r in got] == [(True, False, None, 12), (True, False, "E1", None)]
    assert got[1]["ingested_at"].microsecond == 1


def test_ingest_counts_rejects(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    spark.createDataFrame([("E1", "A", "x", "12", "TX", "2020-01-01"),
                           ("E2", "B", "y", "twelve", "TX", "2020-13-01")],
                          "employer_id string, employer_name string, industry string, "
                          "employee_count string, state string, contract_start_date string"
                          ).write.parquet(f"{folder}/raw_employers.parquet")
    out = files.ingest_table(spark, f"{folder}/raw_employers.parquet", "raw_employers",
                             f"{folder}/typed", f"{folder}/rejected").first()
    assert (out["rows_read"], out["rows_rejected"], out["columns"]) == (2, 1, 6)
    typed = spark.read.parquet(f"{folder}/typed").collect()
    assert [(r["employer_id"], r["employee_count"]) for r in typed] == [("E1", 12)]
