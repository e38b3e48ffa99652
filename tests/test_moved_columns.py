"""What the large joins and counts shuffle: ids and figures, not what follows from them."""

from __future__ import annotations

import contextlib
import io
import re

from carelens.operators.quality import Check, run_checks
from carelens.plans import core, followup, marts, staging
from rows import edge_case_tables


def shuffled_columns(df) -> list[str]:
    """The columns that each shuffle of ``df`` moves, as its plan lists them."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return re.findall(r"\) Exchange *\nInput \[\d+\]: \[(.*)\]", text.getvalue())


def test_features_are_joined_without_hashed_keys(spark, tmp_path):
    raw = edge_case_tables(spark)
    core.fct_screenings(staging.stage_screenings(raw["raw_screenings"])).write.parquet(f"{tmp_path}/f")
    members = core.dim_member(staging.stage_members(raw["raw_members"]))
    features = followup.followup_features(spark.read.parquet(f"{tmp_path}/f"),
                                          members.hint("merge"))
    moved = shuffled_columns(features)
    assert moved and not any("_key" in columns for columns in moved)
    assert features.columns == list(followup.FEATURE_COLUMNS)


def test_members_are_counted_without_moving_other_figures(spark):
    fact = core.fct_screenings(staging.stage_screenings(edge_case_tables(spark)["raw_screenings"]))
    moved = shuffled_columns(marts.outcomes_by_employer(fact))
    per_member = [c for c in moved if "member_id" in c and "loaded_at" not in c and "max" not in c]
    assert per_member and not any("sum" in columns for columns in per_member)


def test_repeated_long_texts_are_counted(spark):
    long = "a text of more than sixteen letters"  # made up for the test
    rows = spark.createDataFrame([(long,), (long,), (long + "!",), ("short",), ("short",), (None,)],
                                 "name string")
    report = run_checks({"t": rows}, [Check("t", "unique", "name"),
                                      Check("t", "accepted_values", "name", values=("short",))])
    assert sorted(r["failures"] for r in report.collect()) == [2, 2]
