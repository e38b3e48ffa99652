"""Incremental loads, replay, point-in-time, id allocation and streaming versus full rebuilds.

Deliveries are made up for the tests: repeats, corrections, a re-dated screening, same-day
versions and deliveries arriving months late.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.operators.upsert import (incremental_candidates, met_keys, target_high_water,
                                       upsert_by_key)
from carelens.plans import core, incremental, replay, staging
from carelens.plans.incremental import fact_table, merge_into_fact, read_fact
from carelens.streaming import screenings as streams
from rows import D, frame, ts


def delivery(sid, member, day, sdate, completed, cost, hour=9, employer="E1", needed=True,
             result="Abnormal - Benign", stype="Mammogram"):
    return (sid, member, employer, "P1", stype, sdate, result, sdate, needed, completed, cost,
            ts(2024, 1, day, hour))


DELIVERIES = [
    delivery("S1", "M1", 1, D(2023, 12, 20), None, 100),
    delivery("S2", "M2", 1, D(2023, 12, 28), False, 200),
    delivery("S2", "M2", 1, D(2023, 12, 28), False, 200),          # exact repeat
    delivery("S3", "M1", 2, D(2023, 12, 30), True, 300),
    delivery("S2", "M2", 3, D(2023, 12, 28), True, 210, employer="E2"),  # correction
    delivery("S4", "M3", 3, D(2023, 6, 1), False, 50),             # months late
    delivery("S5", "M2", 4, D(2024, 1, 3), None, 70, hour=8),
    delivery("S5", "M2", 4, D(2024, 1, 2), True, 75, hour=17),     # same-day re-dated
    delivery("S1", "M1", 6, D(2023, 11, 1), True, 100),           # re-dated into an old month
    delivery("S6", "M4", 6, D(2024, 1, 5), None, 90, needed=False, result="Normal"),
    delivery("S3", "M1", 8, D(2023, 12, 30), True, 300),           # late repeat of old version
]


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stage_screenings(frame(spark, "raw_screenings", DELIVERIES))


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*core.FACT_COLUMNS).collect())


def test_batches_equal_full_refresh_and_replay_changes_nothing(spark, staged):
    root = tempfile.mkdtemp(prefix="inc-") + "/fct"
    full = rows_of(core.fct_screenings(staged))
    for day in (1, 3, 5, 8):
        upto = staged.where(F.col("loaded_at") < F.lit(ts(2024, 1, day + 1)))
        incremental.load_fact_incremental(spark, upto, root)
    table = fact_table(spark, root)
    assert rows_of(read_fact(table)) == full
    before = table.current_version()
    incremental.load_fact_incremental(spark, staged, root)
    assert table.current_version() == before + 1
    assert rows_of(read_fact(table)) == full
    # every earlier version stays readable as it was
    assert rows_of(read_fact(table, before)) == full


def test_empty_target_is_a_first_run(spark, staged):
    root = tempfile.mkdtemp(prefix="inc-") + "/fct"
    table = fact_table(spark, root)
    table.write(core.fct_screenings(staged).limit(0), 0, full=True)
    assert read_fact(table) is None
    _, candidates = incremental.load_fact_incremental(spark, staged, root)
    assert candidates == len(DELIVERIES)
    assert rows_of(read_fact(table)) == rows_of(core.fct_screenings(staged))


def test_month_merge_rewrites_only_touched_months(spark, staged):
    root = tempfile.mkdtemp(prefix="inc-") + "/fct"
    table = fact_table(spark, root)
    early = incremental.fact_as_of(staged, ts(2024, 1, 5))
    merge_into_fact(table, early, 0)
    late = core.fact_from_deliveries(staged.where(F.col("loaded_at") >= F.lit(ts(2024, 1, 6))))
    merge_into_fact(table, late, 1)
    layout = table.layout()
    # S1 moved from 2023-12 to 2023-11, S6 is new in 2024-01, S3 is re-sent unchanged in 2023-12
    assert {p for p, v in layout.items() if v == 1} == {
        "screening_month=2023-11-01", "screening_month=2023-12-01", "screening_month=2024-01-01"}
    assert layout["screening_month=2023-06-01"] == 0
    assert rows_of(read_fact(table)) == rows_of(core.fct_screenings(staged))


def test_upsert_never_replaces_with_older_delivery(spark, staged):
    fact = core.fct_screenings(staged)
    old = core.fact_from_deliveries(staged.where(F.col("screening_id") == "S2").where(
        F.col("loaded_at") < F.lit(ts(2024, 1, 2))))
    merged = upsert_by_key(fact, old, "screening_key")
    assert rows_of(merged) == rows_of(fact)


def brute_force_replay(spark, staged):
    """The literal procedure: one incremental load per ingestion day, in order."""
    out, target = [], None
    days = replay.ingest_days(staged)
    stamped = staged.withColumn("_d", F.to_date("loaded_at"))
    for i, d in enumerate(days):
        upto = stamped.where(F.col("_d") <= F.lit(d)).drop("_d")
        delivered = stamped.where(F.col("_d") == F.lit(d)).count()
        hw = target_high_water(target)
        cand = incremental_candidates(upto, hw)
        n_cand = cand.count()
        target = upsert_by_key(target, core.fact_from_deliveries(cand), "screening_key")
        target = spark.createDataFrame(target.collect(), target.schema)
        out.append((d, delivered, n_cand, target.count()))
    return out


def test_daily_report_matches_literal_replay(spark, staged):
    days = replay.ingest_days(staged)
    got = sorted(tuple(r) for r in replay.daily_report(staged, days).collect())
    assert got == brute_force_replay(spark, staged)


def test_replay_applies_later_deliveries_and_resumes(spark, staged):
    root = tempfile.mkdtemp(prefix="replay-")
    days = replay.ingest_days(staged)
    early = staged.where(F.to_date("loaded_at") <= F.lit(days[len(days) // 2]))
    assert replay.replay_by_ingestion_day(spark, early, root).count() < len(days)
    report = replay.replay_by_ingestion_day(spark, staged, root)
    assert report.count() == len(days)
    assert [r["fact_rows"] for r in report.orderBy("ingest_day").collect()] == sorted(
        r["fact_rows"] for r in report.collect())
    facts = fact_table(spark, f"{root}/fct_screenings")
    assert rows_of(read_fact(facts)) == rows_of(core.fct_screenings(staged))
    version = facts.current_version()
    again = replay.replay_by_ingestion_day(spark, staged, root)
    assert facts.current_version() == version and again.count() == report.count()


def test_a_stopped_replay_goes_on_after_the_last_completed_day(spark, staged, monkeypatch):
    root, days, merge, applied = tempfile.mkdtemp(prefix="replay-"), replay.ingest_days(staged), \
        replay.merge_into_fact, []

    def stopping_merge(facts, rows, version):
        if len(applied) == 2:
            raise InterruptedError
        applied.append({r["d"] for r in rows.select(F.to_date("loaded_at").alias("d")).collect()})
        return merge(facts, rows, version=version)

    monkeypatch.setattr(replay, "merge_into_fact", stopping_merge)
    with pytest.raises(InterruptedError):
        replay.replay_by_ingestion_day(spark, staged, root, days_at_once=1)
    assert applied == [{days[0]}, {days[1]}]
    monkeypatch.setattr(replay, "merge_into_fact", merge)
    facts = fact_table(spark, f"{root}/fct_screenings")
    done = facts.current_version()
    assert replay.replay_by_ingestion_day(spark, staged, root, days_at_once=1).count() == len(days)
    assert facts.current_version() == done + len(days) - 2
    assert rows_of(read_fact(facts)) == rows_of(core.fct_screenings(staged))


def test_replay_takes_late_deliveries_of_the_newest_time(spark, staged):
    root = tempfile.mkdtemp(prefix="replay-")
    newest = ts(2024, 1, 6, 9)
    upto = staged.where(F.col("loaded_at") <= F.lit(newest))
    replay.replay_by_ingestion_day(spark, upto.where("screening_id <> 'S6'"), root)
    replay.replay_by_ingestion_day(spark, upto, root)
    facts = fact_table(spark, f"{root}/fct_screenings")
    assert rows_of(read_fact(facts)) == rows_of(core.fct_screenings(upto))


def test_fact_as_of_sees_only_earlier_deliveries(spark, staged):
    got = {r["screening_id"]: r["cost"] for r in incremental.fact_as_of(
        staged, ts(2024, 1, 3, 12)).collect()}
    assert got == {"S1": 100, "S2": 210, "S3": 300, "S4": 50}


def test_append_with_ids_numbers_after_highest(spark):
    rows = [
        delivery("SCR00000000007", "M1", 1, D(2023, 12, 1), None, 1),
        delivery("SCR00000000002", "M2", 1, D(2023, 12, 2), None, 1),
        delivery("X99", "M9", 1, D(2023, 12, 2), None, 1),
        delivery("N-b", "M2", 5, D(2024, 1, 2), None, 1),
        delivery("N-a", "M1", 5, D(2024, 1, 2), None, 1),
        delivery("N-c", "M1", 6, D(2024, 1, 1), None, 1),
        delivery("SCR00000000007", "M1", 6, D(2023, 12, 1), True, 2),   # an existing one again
    ]
    staged = staging.stage_screenings(frame(spark, "raw_screenings", rows))
    out = {r["previous_screening_id"]: r for r in incremental.append_with_ids(
        staged, ts(2024, 1, 3)).collect()}
    assert {k: (v["screening_id"], v["is_new"]) for k, v in out.items()} == {
        "SCR00000000007": ("SCR00000000007", False),
        "SCR00000000002": ("SCR00000000002", False),
        "X99": ("X99", False),
        "N-c": ("SCR00000000008", True),
        "N-a": ("SCR00000000009", True),
        "N-b": ("SCR00000000010", True),
    }


def test_refresh_summary_equals_rebuild(spark, staged):
    enrollments = staging.stage_enrollments(frame(spark, "raw_enrollments", [
        ("N1", "M1", "E1", D(2023, 1, 1), "Email", "Active", True),
        ("N2", "M2", "E1", D(2023, 1, 1), "Email", "Active", True),
        ("N3", "M2", "E2", D(2023, 6, 1), "Phone", "Completed", True),
        ("N4", None, "E1", D(2023, 1, 1), "Email", "Active", True),
        ("N5", "M9", "E1", D(2023, 1, 1), "Email", "Active", True),
    ]))
    cut = ts(2024, 1, 3, 12)
    old_fact = incremental.fact_as_of(staged, cut)
    old = core.member_enrollment_summary(enrollments, old_fact)
    new_fact = core.fct_screenings(staged)
    refreshed = incremental.refresh_summary(spark, old, enrollments, new_fact, old_fact, cut)
    assert sorted(tuple(r) for r in refreshed.collect()) == sorted(
        tuple(r) for r in core.member_enrollment_summary(enrollments, new_fact).collect())


def test_refresh_summary_takes_new_and_changed_enrollments(spark, staged):
    before = [("N1", "M1", "E1", D(2023, 1, 1), "Email", "Active", True),
              ("N2", "M2", "E1", D(2023, 1, 1), "Email", "Active", True)]
    after = [before[0], (*before[1][:5], "Completed", True),
             ("N3", "M1", "E2", D(2023, 2, 1), "Phone", "Active", True),
             ("N4", None, "E2", D(2023, 2, 1), "Phone", "Active", True)]
    old, new = (staging.stage_enrollments(frame(spark, "raw_enrollments", rows))
                for rows in (before, after))
    fact = core.fct_screenings(staged)
    refreshed = incremental.refresh_summary(
        spark, core.member_enrollment_summary(old, fact), new, fact, fact, ts(2030, 1, 1))
    assert sorted(map(str, refreshed.collect())) == sorted(
        map(str, core.member_enrollment_summary(new, fact).collect()))


def test_one_busy_day_is_numbered_in_many_buckets(spark):
    rows = [delivery(f"N{i:03d}", f"M{i * 37 % 100:03d}", 5, D(2024, 1, 2), None, 1)
            for i in range(100)]
    staged = staging.stage_screenings(frame(spark, "raw_screenings", rows))
    bucketed = incremental.range_buckets(staged, incremental.NUMBERING_ORDER)
    assert bucketed.select("_b").distinct().count() > 4
    out = incremental.append_with_ids(staged, ts(2024, 1, 3)).orderBy("screening_id").collect()
    assert [r["screening_id"] for r in out] == [f"SCR{i:011d}" for i in range(1, 101)]
    assert [r["member_id"] for r in out] == sorted(r["member_id"] for r in out)


def test_publish_by_month_moves_redated_rows(spark, staged):
    path = tempfile.mkdtemp(prefix="bymonth-") + "/fct"
    early = incremental.fact_as_of(staged, ts(2024, 1, 5))
    incremental.publish_fact_by_month(spark, early, path)
    full = core.fct_screenings(staged)
    report = incremental.publish_fact_by_month(spark, full, path, previous=early)
    table = fact_table(spark, path)
    assert rows_of(read_fact(table)) == rows_of(full)
    assert sum(r["rows"] for r in report.collect()) == full.count()
    # the republication wrote only the months that changed (S1 moved out of 2023-12)
    assert {p for p, v in table.layout().items() if v == 1} == {
        "screening_month=2023-11-01", "screening_month=2023-12-01", "screening_month=2024-01-01"}


def write_feed(spark, folder, rows, day_groups):
    for i, days in enumerate(day_groups):
        part = [r for r in rows if r[-1].day in days]
        frame(spark, "raw_screenings", part).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i:02d}")


def test_stream_restarts_and_replayed_batches(spark, staged):
    base = tempfile.mkdtemp(prefix="feed-")
    groups = [(1, 2), (3,), (4, 5, 6), (7, 8)]
    write_feed(spark, base, DELIVERIES, groups[:2])
    fact_root, ckpt = f"{base}/out/fct", f"{base}/out/_ckpt"

    def run():
        feed = streams.read_feed(spark, f"{base}/part*", base_path=base, max_files_per_trigger=1)
        return streams.stream_fact(spark, feed, fact_root, ckpt)

    run()
    for i, days in enumerate(groups[2:], start=2):
        part = [r for r in DELIVERIES if r[-1].day in days]
        frame(spark, "raw_screenings", part).coalesce(1).write.parquet(f"{base}/part{i:02d}")
    final = run()
    assert rows_of(final) == rows_of(core.fct_screenings(staged))
    # a batch processed twice rewrites the same version with the same rows
    handler = streams.fact_batch_handler(spark, fact_root)
    table = fact_table(spark, fact_root)
    last = table.current_version()
    handler(frame(spark, "raw_screenings", [r for r in DELIVERIES if r[-1].day in (7, 8)]),
            last - 1)
    assert table.current_version() == last
    assert rows_of(read_fact(table)) == rows_of(core.fct_screenings(staged))


def test_stream_completion_by_employer_matches_batch(spark, staged):
    base = tempfile.mkdtemp(prefix="feed-")
    for i, days in enumerate([(1, 2), (3,), (4, 5, 6), (7, 8)]):
        part = [r for r in DELIVERIES if r[-1].day in days]
        frame(spark, "raw_screenings", part).coalesce(1).write.parquet(f"{base}/part{i:02d}")
    feed = streams.read_feed(spark, f"{base}/part*", base_path=base, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in streams.stream_completion_by_employer(
        spark, feed, f"{base}/state", f"{base}/_ckpt").collect())
    fact = core.fct_screenings(staged)
    expected = fact.groupBy("employer_id").agg(
        F.count_if("follow_up_needed").alias("n"), F.sum("follow_up_completed_flag").alias("c"),
        F.sum("follow_up_missing_flag").alias("m")).collect()
    exp = sorted((r["employer_id"], r["n"], r["c"], r["m"],
                  round(100.0 * r["c"] / r["n"], 2) if r["n"] else None) for r in expected)
    assert got == exp


def test_quarantine_reasons(spark):
    rows = [
        delivery("Q1", "ghost", 1, D(2024, 1, 1), None, 10),
        delivery("Q2", "M1", 1, D(2024, 1, 1), None, 10, stype="Lung CT"),
        delivery("Q3", "M1", 1, D(2024, 1, 1), None, 10, result="Inconclusive"),
        delivery("Q4", "M1", 1, D(2024, 1, 1), None, -1),
        ("Q5", "M1", "E1", "P1", "Mammogram", D(2024, 1, 5), "Normal", D(2024, 1, 4), False, None,
         10, ts(2024, 1, 6)),
        delivery("Q6", "M1", 1, D(2024, 1, 1), None, 10),
    ]
    base = tempfile.mkdtemp(prefix="feed-")
    frame(spark, "raw_screenings", rows).coalesce(1).write.parquet(f"{base}/part00")
    members = frame(spark, "raw_members", [("M1", "E1", "A", "B", None, None, None, None, None,
                                            None, None, None)])
    feed = streams.read_feed(spark, f"{base}/part*", base_path=base)
    out = streams.stream_with_quarantine(spark, feed, members, f"{base}/fct", f"{base}/q",
                                         f"{base}/_ckpt")
    assert {r["screening_id"]: r["reason"] for r in out.collect()} == {
        "Q1": "unknown_member", "Q2": "unknown_type", "Q3": "unknown_result",
        "Q4": "negative_cost", "Q5": "result_before_screening"}
    assert [r["screening_id"] for r in read_fact(fact_table(spark, f"{base}/fct")).collect()] == [
        "Q6"]


def test_whole_deliveries_are_not_moved_to_check_their_members(spark):
    rows = [delivery("Q1", "ghost", 1, D(2024, 1, 1), None, 10),
            delivery("Q2", None, 1, D(2024, 1, 1), None, 10),
            delivery("Q3", "M1", 1, D(2024, 1, 1), None, 10)]
    members = spark.createDataFrame([("M1",), ("M1",), (None,)], "member_id string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = streams.quarantine_reason(members)(frame(spark, "raw_screenings", rows))
        plan = tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "hashpartitioning" not in plan
    assert {r["screening_id"]: r["reason"] for r in tagged.collect()} == {
        "Q1": "unknown_member", "Q2": "unknown_member", "Q3": None}


def test_fact_is_written_from_delivered_columns_alone(spark, staged):
    table = fact_table(spark, tempfile.mkdtemp(prefix="inc-") + "/fct")
    fact = core.fct_screenings(staged)
    table.write(fact.select(*core.DELIVERED_COLUMNS), 0, full=True)
    assert rows_of(read_fact(table)) == rows_of(fact)
    assert all(".zstd." in name for name in table.read().inputFiles())


def test_rows_without_an_id_are_merged_like_any_other(spark, staged):
    nameless = staged.withColumn("screening_id", F.when(F.col("screening_id") != "S2",
                                                        F.col("screening_id")))
    table = fact_table(spark, tempfile.mkdtemp(prefix="inc-") + "/fct")
    merge_into_fact(table, incremental.fact_as_of(nameless, ts(2024, 1, 5)), 0)
    merge_into_fact(table, core.fact_from_deliveries(nameless), 1)
    assert rows_of(read_fact(table)) == rows_of(core.fct_screenings(nameless))


def test_upsert_by_met_keys_equals_the_joined_one(spark):
    columns = "id string, loaded_at int, value string"
    target = spark.createDataFrame([("a", 1, "old"), ("b", 5, "old"), ("c", 3, "old"), (None, 1, "old"),
                                    ("d", 1, "old"), ("e", None, "old")], columns)
    batch = spark.createDataFrame([("a", 2, "new"), ("b", 4, "new"), ("c", 3, "new"), (None, 2, "new"),
                                   ("f", 1, "new"), ("e", 1, "new")], columns)
    met = met_keys(target, batch, "id", "value")
    assert {(r["_key"], r["_replaced"]) for r in met.collect()} == {
        ("a", True), ("b", False), ("c", True), (None, True), ("e", False)}
    merged = upsert_by_key(target, batch, "id", one_per_key=True, met=met)
    expected = upsert_by_key(target, batch, "id", one_per_key=True)
    assert sorted(merged.collect(), key=str) == sorted(expected.collect(), key=str)
    assert merged.count() == 7


def test_daily_report_no_longer_reads_the_deliveries_it_has_counted(spark, staged, tmp_path):
    path = str(tmp_path / "staged")
    staged.write.parquet(path)
    stored = spark.read.parquet(path)
    days = replay.ingest_days(stored)
    report = replay.daily_report(stored, days)
    assert report.inputFiles() == []
    assert report.count() == len(days)
