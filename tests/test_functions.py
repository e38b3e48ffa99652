"""Band edges, tiers, flags and text formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelens import functions as cf


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_age_group_edges(spark):
    got = one_column(spark, [None, 39, 40, 49, 50, 64, 65], "bigint", cf.age_group)
    assert got == [None, "Under 40", "40-49", "40-49", "50-64", "50-64", "65+"]


def test_engagement_segment_edges(spark):
    got = one_column(spark, [49.99, 50.0, 75.0, 75.01, None], "double", cf.engagement_segment)
    assert got == ["High Risk - Low Engagement", "Medium Risk - Moderate Engagement",
                   "Medium Risk - Moderate Engagement", "Low Risk - High Engagement", "Unknown"]


def test_turnaround_band_edges(spark):
    got = one_column(spark, [7, 8, 14, 15, 21, 22, None, -3], "bigint", cf.turnaround_band)
    assert got == ["≤7 days", "8-14 days", "8-14 days", "15-21 days", "15-21 days", ">21 days",
                   ">21 days", "≤7 days"]


def test_probability_categories_and_tiers(spark):
    values = [None, 0.0, 0.4, 0.5, 0.7, 1.0]
    cats = one_column(spark, values, "double", cf.risk_category)
    tiers = one_column(spark, values, "double", cf.outreach_priority)
    high, mid, low = cf.RISK_CATEGORIES
    assert cats == [None, None, high, mid, mid, low]
    t1, t2, t3 = cf.OUTREACH_TIERS
    assert tiers == [t3, t1, t2, t2, t3, t3]


def test_number_text_drops_trailing_zero(spark):
    got = one_column(spark, [0.0, 86.0, 60.7, None], "double", cf.format_number)
    assert got == ["0", "86", "60.7", None]


def test_rates_null_on_zero_divisor_and_round_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (None, 3), (2, 3)], "a bigint, b bigint")
    got = [tuple(r) for r in df.select(cf.pct("a", "b"), cf.ratio("a", "b"),
                                       cf.per1k("a", "b")).collect()]
    assert got == [(12.5, 0.13, 125.0), (None, None, None), (None, None, None),
                   (66.67, 0.67, 666.67)]


def test_surrogate_key_hashes_null_text(spark):
    import hashlib
    df = spark.createDataFrame([("MEM1",), (None,)], "k string")
    got = [r[0] for r in df.select(cf.surrogate_key("k")).collect()]
    assert got == [hashlib.md5(b"MEM1").hexdigest(),
                   hashlib.md5(cf.NULL_KEY_TEXT.encode()).hexdigest()]


def test_weekday_and_utc_date(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 30),), (None,)], "d date")
    assert [r[0] for r in df.select(cf.weekday_name("d")).collect()] == ["Monday", None]
    t = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                              "t timestamp")
    assert t.select(cf.utc_date("t")).first()[0] == dt.date(2025, 1, 1)


def test_flags_never_null(spark):
    df = spark.createDataFrame([(True, True), (True, False), (True, None), (None, None),
                                (False, None)], "n boolean, c boolean")
    got = [tuple(r) for r in df.select(cf.follow_up_completed_flag("n", "c"),
                                       cf.follow_up_missing_flag("n", "c")).collect()]
    assert got == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_rates_and_points_keep_exact_halves(spark):
    row = spark.range(1).select(
        cf.pct(F.lit(23), F.lit(160)).alias("a"), cf.pct(F.lit(23), F.lit(80), 1).alias("b"),
        cf.pct(F.lit(1), F.lit(0)).alias("none"),
        F.round(cf.score_points(F.lit(29), F.lit(100), 50).cast("double"), 0).alias("c"),
        F.round((cf.score_points(F.lit(4), F.lit(100), 20) + cf.score_points(F.lit(97), F.lit(100), 35)
                 + cf.score_points(F.lit(9), F.lit(20), 35)).cast("double"), 0).alias("d")).first()
    assert tuple(row) == (14.38, 28.8, None, 15.0, 51.0)
