"""Comparing table versions, and what one night's build changes. All rows are made up."""

from __future__ import annotations

import tempfile

import pytest

from carelens import params
from carelens.operators.changes import row_changes
from carelens.plans import refresh
from carelens.sources import files
from carelens.sources.raw import RawTables
from carelens.sources.schemas import RAW_TABLES
from rows import D, edge_case_tables, frame, ts, write_tables


def test_changes_count_repeats_and_nulls(spark):
    schema = "a int, b string"
    old = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (3, None), (4, "z")], schema)
    new = spark.createDataFrame([(1, "x"), (None, "y"), (None, None), (4, "Z"), (4, "z"), (4, "z")],
                                schema)
    # gone: one (1, x) and (3, null); new: (null, null), (4, Z) and another (4, z)
    assert tuple(row_changes(old, new).first()) == (5, 6, 3, 2)
    assert tuple(row_changes(new, new).first()) == (6, 6, 0, 0)
    assert tuple(row_changes(old.limit(0), old.limit(0)).first()) == (0, 0, 0, 0)


def test_three_nights(spark):
    tables = edge_case_tables(spark)
    later = ts(2025, 2, 1)
    tables["raw_screenings"] = tables["raw_screenings"].union(frame(spark, "raw_screenings", [
        ("S5", "X", "E2", "P1", "General Health Screening", D(2024, 4, 1), "Abnormal - Benign",
         D(2024, 4, 9), True, True, 200, later),
        ("S6", "C", "E1", "P1", "Mammogram", D(2025, 1, 20), "Normal", D(2025, 1, 28), False, None,
         300, later)]))
    raw, out = write_tables(tables, tempfile.mkdtemp(prefix="raw-")), tempfile.mkdtemp(prefix="out-")

    def night(**options) -> dict:
        before = refresh.stored_versions(spark, out)
        refresh.nightly_refresh(spark, raw, out, **options)
        return {r["table_name"]: tuple(r)[1:]
                for r in refresh.changes_since(spark, out, before).collect()}

    first = night(raw=RawTables(spark, raw, delivered_before=params.CUTOFF))
    assert first["fct_screenings"] == (0, 5, 5, 0)
    second = night()
    assert second["fct_screenings"] == (5, 6, 2, 1)  # S5 corrected, S6 new
    assert second["dim_member"] == (5, 5, 0, 0)
    assert second["member_enrollment_summary"] == (4, 4, 1, 1)  # X never enrolled, C did
    assert second["prep_followup_analysis"] == (3, 3, 1, 1)
    third = night()
    assert set(third) == set(refresh.MODEL_TABLES)
    assert {(new, gone) for _, _, new, gone in third.values()} == {(0, 0)}


@pytest.fixture
def feeds(spark):
    """CSV feeds with one feed's columns turned round and a line break in a name."""
    tables = edge_case_tables(spark)
    tables["raw_employers"] = tables["raw_employers"].union(frame(spark, "raw_employers", [
        ("E4", 'Two "lines",\nand a comma ', "Retail", 7, "TX", D(2020, 1, 1))]))
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name in RAW_TABLES:
        columns = tables[name].columns
        files.export_csv(tables[name].select(*(columns[::-1] if name == "raw_members" else columns)),
                         f"{folder}/{name}")
    return folder, tables


def test_feeds_load_by_column_name(spark, feeds):
    folder, tables = feeds
    for name in RAW_TABLES:
        loaded = files.load_csv(spark, f"{folder}/{name}", name, multi_line=True)
        assert loaded.schema == tables[name].schema
        assert tuple(row_changes(tables[name], loaded).first())[2:] == (0, 0), name


def test_a_faulty_feed_stops_the_build(spark, feeds):
    folder, tables = feeds
    out = tempfile.mkdtemp(prefix="out-")
    files.export_csv(tables["raw_members"].drop("zip_code"), f"{folder}-short/raw_members")
    with pytest.raises(ValueError, match="zip_code"):
        files.load_csv(spark, f"{folder}-short/raw_members", "raw_members")
    with open(f"{folder}/raw_screenings/part-extra.csv", "w") as file:
        file.write(",".join(tables["raw_screenings"].columns) + "\nS9,M1,E1,P1,Mammogram,soon\n")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        refresh.build_from_feeds(spark, folder, out)
    assert set(refresh.stored_versions(spark, out).values()) == {None}


def test_feeds_build_the_same_models(spark, feeds):
    folder, tables = feeds
    built = refresh.build_from_feeds(spark, folder, tempfile.mkdtemp(prefix="out-"))
    counts = {r["table_name"]: r["row_count"] for r in built.collect()}
    assert set(counts) == {*RAW_TABLES, *refresh.MODEL_TABLES}
    assert (counts["raw_employers"], counts["dim_employer"], counts["fct_screenings"]) == (4, 4, 5)
