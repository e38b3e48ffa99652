"""Small hand-built raw tables for tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import raw_schema

D = dt.date
UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, raw_schema(table))


def edge_case_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Three employers (10, 4 and 0 employees), five members, five screenings."""
    employers = [
        ("E1", "Employer One", "Retail", 10, "TX", D(2020, 1, 1)),
        ("E2", "Employer Two", "Energy", 4, "CA", D(2021, 1, 1)),
        ("E3", "Employer Three", None, 0, "NY", D(2022, 1, 1)),
    ]
    members = [
        ("A", "E1", "Ann", "Alpha", D(1985, 12, 31), "F", "TX", "01234", None, None, False, None),
        ("B", "E1", "Bob", "Beta", D(1960, 7, 1), "M", "TX", "01235", None, None, True, None),
        ("C", "E1", "Cy", "Gamma", D(1986, 1, 1), "Other", "TX", "01236", None, None, False, None),
        ("D", "E2", "Di", "Delta", D(1975, 1, 1), "F", "CA", "90001", None, None, False, None),
        ("X", "E2", "Xo", "Chi", D(1961, 1, 1), "M", "CA", "90002", None, None, None, None),
    ]
    enrollments = [
        ("N1", "A", "E1", D(2024, 1, 1), "Email", "Active", True),
        ("N2", "B", "E1", D(2024, 1, 1), "Portal", "Completed", True),
        ("N3", "C", "E1", D(2024, 1, 1), "Phone", "Inactive", True),
        ("N4", "D", "E2", D(2024, 3, 1), "Email", "Completed", True),
    ]
    t0 = ts(2024, 7, 1)
    screenings = [
        ("S1", "A", "E1", "P1", "Mammogram", D(2024, 1, 11), "Normal", D(2024, 1, 18), False, None,
         400, t0),
        ("S2", "A", "E1", "P1", "Mammogram", D(2024, 6, 3), "Normal", D(2024, 6, 12), False, None,
         500, t0),
        ("S3", "B", "E1", "P1", "Colonoscopy", D(2024, 1, 12), "Cancer Detected", D(2024, 2, 3),
         True, True, 1200, t0),
        ("S4", "D", "E2", "P1", "Cervical Screening", D(2024, 2, 25), "Abnormal - Benign",
         D(2024, 3, 10), True, None, 0, t0),
        ("S5", "X", "E2", "P1", "General Health Screening", D(2024, 4, 1), "Abnormal - Benign",
         None, True, False, 200, t0),
    ]
    providers = [("P1", "Clinic One", "Radiology", "TX", "NPI0000000001")]
    predictions = [("S3", 0.4, "v1", t0), ("S4", 0.7, "v1", t0), ("S5", None, "v1", t0)]
    return {
        "raw_employers": frame(spark, "raw_employers", employers),
        "raw_members": frame(spark, "raw_members", members),
        "raw_enrollments": frame(spark, "raw_enrollments", enrollments),
        "raw_screenings": frame(spark, "raw_screenings", screenings),
        "raw_providers": frame(spark, "raw_providers", providers),
        "raw_followup_predictions": frame(spark, "raw_followup_predictions", predictions),
    }


def write_tables(tables: dict[str, DataFrame], folder: str) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
