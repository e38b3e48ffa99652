"""Removing members who withdrew their consent. All rows are made up."""

from __future__ import annotations

import os
import tempfile

from carelens.plans.erasure import STORED_RAW, erase_withdrawn, withdrawn_members
from carelens.plans.refresh import MODEL_TABLES
from carelens.sources.raw import read_raw
from carelens.sources.schemas import raw_schema
from carelens.sources.tables import shared_dir
from rows import D, edge_case_tables, frame, write_tables


def test_the_latest_enrollments_decide(spark):
    rows = [("1", "A", "E1", D(2024, 1, 1), "Email", "Active", False),
            ("2", "A", "E1", D(2024, 2, 1), "Email", "Active", True),
            ("3", "B", "E1", D(2024, 1, 1), "Email", "Active", True),
            ("4", "B", "E1", D(2024, 1, 1), "Email", "Active", False),
            ("5", "C", "E1", D(2024, 1, 1), "Email", "Active", None),
            ("6", None, "E1", D(2024, 1, 1), "Email", "Active", False),
            ("7", "D", "E1", D(2024, 1, 1), "Email", "Active", False),
            ("8", "D", "E1", None, "Email", "Active", True)]
    found = withdrawn_members(frame(spark, "raw_enrollments", rows)).collect()
    assert sorted(r["member_id"] for r in found) == ["B", "D"]


def test_no_stored_table_keeps_a_withdrawn_member(spark):
    tables = edge_case_tables(spark)
    tables["raw_enrollments"] = tables["raw_enrollments"].union(frame(spark, "raw_enrollments", [
        ("N5", "B", "E1", D(2024, 5, 1), "Portal", "Completed", False)]))
    columns = raw_schema("raw_claims").names
    tables["raw_claims"] = frame(spark, "raw_claims", [
        tuple(m if c == "member_id" else None for c in columns) for m in ("A", "B", "B", None)])
    raw = write_tables(tables, tempfile.mkdtemp(prefix="raw-"))
    folder, report = erase_withdrawn(spark, raw)
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in report.collect()}
    assert rows.keys() == {*STORED_RAW, *MODEL_TABLES}
    assert {n: rows[n] for n in STORED_RAW} == {
        "raw_employers": (3, 3), "raw_members": (5, 4), "raw_enrollments": (5, 3),
        "raw_providers": (1, 1), "raw_screenings": (5, 4), "raw_followup_predictions": (3, 2),
        "raw_claims": (4, 2)}
    assert rows["dim_member"] == (5, 4) and rows["fct_screenings"] == (5, 4)
    assert read_raw(spark, folder, "raw_screenings").where("member_id = 'B'").isEmpty()
    assert not [n for n in os.listdir(f"{shared_dir(spark).removeprefix('file:')}/carelens")
                if n.startswith("all_members")]
