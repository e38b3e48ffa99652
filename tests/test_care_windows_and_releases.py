"""Claims matched to follow-ups, open windows, odds ratio intervals, statements and releases.
All members, claims and costs are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens import queries
from carelens.functions import outreach_priority
from carelens.plans import claims, followed_in_time, model, statement
from carelens.sources.tables import VersionedTable, read_table, table_root
from rows import D, ts
from test_ranking_and_model import newton_logistic

FACT = ("screening_id string, member_id string, result_date date, follow_up_needed boolean, "
        "follow_up_completed_flag bigint")
CLAIMS = "claim_id bigint, member_id string, service_date date, paid_amount bigint"


def test_claims_belong_to_the_latest_result(spark):
    fct = spark.createDataFrame([
        ("S1", "A", D(2025, 1, 1), True, 1), ("S3", "A", D(2025, 3, 1), True, 0),
        ("S2", "A", D(2025, 3, 1), True, 0), ("S4", "A", D(2025, 2, 1), False, 0),
        ("S5", "B", None, True, 0), ("S6", "B", D(2025, 6, 1), True, 0),
        ("S7", "C", D(2025, 1, 1), True, 0)], FACT)
    rows = [(1, "A", D(2025, 1, 1), 10), (2, "A", D(2025, 2, 20), None), (3, "A", D(2025, 3, 1), 5),
            (3, "A", D(2025, 3, 1), 5), (4, "A", D(2024, 12, 31), 7), (5, None, D(2025, 4, 1), 7),
            (6, "B", None, 7), (7, "C", D(2025, 3, 3), 7)]
    matched = claims.claims_with_followup(spark.createDataFrame(rows, CLAIMS), fct)
    assert {r["claim_id"]: r["screening_id"] for r in matched.collect()} == {
        1: "S1", 2: "S1", 3: "S2", 4: None, 5: None, 6: None, 7: "S7"}
    found = {r["screening_id"]: tuple(r)[3:] for r in
             claims.followup_claims_reconciliation(fct, matched).collect()}
    assert found == {"S1": (True, 2, 10, D(2025, 1, 1), True), "S2": (False, 1, 5, D(2025, 3, 1), True),
                     "S3": (False, 0, 0, None, False), "S5": (False, 0, 0, None, None),
                     "S6": (False, 0, 0, None, None), "S7": (False, 1, 7, D(2025, 3, 3), False)}


def test_claims_of_no_followup_are_kept_apart(spark, small_dir):
    matched = queries.followup_claims_reconciliation(spark, small_dir).agg(F.sum("claims")).first()[0]
    apart = VersionedTable(spark, table_root(spark, small_dir, "claims_without_followup")).read()
    assert apart.count() > 0
    assert matched + apart.count() == read_table(
        spark, f"{small_dir}/raw_claims.parquet").select("claim_id").distinct().count()


@pytest.fixture(scope="module")
def features(spark):
    """300 follow-ups, one a day up to 2025-06-30; care in time depends on the first predictor."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(300):
        x = [int(v) for v in draw.integers(0, 2, len(model.PREDICTORS))]
        x[1] = 0
        x[model.PREDICTORS.index(model.SCALED)] = int(draw.integers(0, 30))
        care = bool(draw.random() < (0.8 if x[0] else 0.3))
        rows.append((f"S{i:03d}", f"M{i}", i % 5 == 0, int(care), D(2025, 6, 30) - dt.timedelta(days=i),
                     care, *x))
    columns = ", ".join(f"{c} bigint" for c in model.PREDICTORS)
    return spark.createDataFrame(
        rows, "screening_id string, member_id string, outcome boolean, outcome_binary bigint, "
              f"result_date date, care_within_60_days boolean, {columns}").persist()


def predictors(rows, scale_by):
    x, days = (np.array([[r[c] for c in model.PREDICTORS] for r in part], float)
               for part in (rows, scale_by))
    at = model.PREDICTORS.index(model.SCALED)
    x[:, at] = (x[:, at] - days[:, at].mean()) / days[:, at].std()
    return x


def test_open_windows_are_scored_by_closed_ones(features):
    rows = features.collect()
    closed = [r for r in rows if r["result_date"] + dt.timedelta(days=60) < D(2025, 6, 30)]
    waiting = [r for r in rows if r["result_date"] + dt.timedelta(days=60) >= D(2025, 6, 30)
               and not r["outcome"] and not r["care_within_60_days"]]
    weights, intercept = newton_logistic(
        predictors(closed, closed), np.array([r["care_within_60_days"] for r in closed], float))
    p = 1 / (1 + np.exp(-(predictors(waiting, closed) @ weights + intercept)))
    found = {r["screening_id"]: r for r in claims.open_window_outreach(features, features).collect()}
    assert {k: r["on_time_probability"] for k, r in found.items()} == pytest.approx(
        {r["screening_id"]: v for r, v in zip(waiting, p)}, abs=1e-4)
    newest = min(found)
    assert found[newest]["days_left"] == 60 - int(newest[1:])
    assert all(r["window_end"] == D(2025, 6, 30) + dt.timedelta(days=r["days_left"]) for r in found.values())


def test_open_windows_without_a_model(features):
    never = features.withColumn("care_within_60_days", F.lit(False))
    rows = claims.open_window_outreach(features, never)
    assert rows.where("on_time_probability is not null").count() == 0
    assert rows.where(F.col("outreach_priority") == outreach_priority(
        F.lit(None).cast("double"))).count() == rows.count() > 0


def test_odds_ratio_intervals(features):
    rows = features.collect()
    x = predictors(rows, rows)
    weights, intercept = newton_logistic(x, np.array([r["outcome_binary"] for r in rows], float))
    p = 1 / (1 + np.exp(-(x @ weights + intercept)))
    full = np.hstack([x, np.ones((len(x), 1))])
    curvature = full.T @ (full * (p * (1 - p))[:, None]) + np.diag([1.0] * len(weights) + [0.0])
    errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
    matrix = model.feature_matrix(features)
    found = {r["feature"]: r for r in model.odds_ratio_intervals(matrix).collect()}
    for name, weight, error in zip(model.PREDICTORS, weights, errors):
        assert tuple(found[name])[1:] == pytest.approx(
            (weight, np.exp(weight), error, np.exp(weight - 1.96 * error), np.exp(weight + 1.96 * error)),
            rel=1e-4, abs=1e-6)
    always_zero = found[model.PREDICTORS[1]]
    assert (always_zero["coefficient"], always_zero["std_error"]) == pytest.approx((0, 1))
    assert model.odds_ratio_intervals(matrix.where("label = 1")).count() == 0


def test_cancer_dates_after_normal_results(spark):
    day = D(2024, 1, 1)
    rows = [("S1", "A", "P", "Mammogram", day, 1, 0), ("S2", "A", "P", "Mammogram", day, 0, 1),
            ("S3", "A", "P", "Mammogram", day + dt.timedelta(days=365), 0, 1),
            ("S4", "A", "P", "mammogram", day, 1, 0), ("S5", "A", None, None, day, 1, 0),
            ("S6", "A", None, None, day + dt.timedelta(days=366), 0, 1),
            ("S7", "A", "P", "Mammogram", D(2024, 7, 1), 1, 0)]
    fct = spark.createDataFrame(rows, "screening_id string, member_id string, provider_id string, "
                                      "screening_type string, screening_date date, normal_flag int, "
                                      "cancer_detected_flag int")
    followed = followed_in_time.cancers_after_normal(fct)
    assert {r["screening_id"]: r["cancer_date"] for r in followed.collect()} == {
        "S1": D(2024, 12, 31), "S4": None, "S5": None}


def test_statements_adjust_later_and_closed_months_stay(spark):
    rows = [("S1", "E1", 100, ts(2025, 1, 5)), ("S2", "E1", 50, ts(2025, 1, 20)),
            ("S1", "E1", 80, ts(2025, 3, 2)), ("S2", "E2", 60, ts(2025, 3, 9)),
            ("S3", None, None, ts(2025, 3, 31, 23))]
    schema = "screening_id string, employer_id string, cost bigint, loaded_at timestamp"
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="statements-"))
    early = statement.employer_monthly_statement(spark.createDataFrame(rows[:2], schema))
    statement.issue_statements(table, early.withColumn("balance", F.lit(-1).cast("bigint")))
    complete = statement.employer_monthly_statement(spark.createDataFrame(rows, schema))
    issued = statement.issue_statements(table, complete)
    expected = {("E1", D(2025, 1, 1), 2, 150, 0, 150), ("E1", D(2025, 2, 1), 0, 0, 0, 150),
                ("E1", D(2025, 3, 1), 0, 0, -70, 80), ("E2", D(2025, 3, 1), 0, 0, 60, 60),
                (None, D(2025, 3, 1), 1, 0, 0, 0)}
    assert {tuple(r) for r in issued.collect()} == expected
    again = statement.issue_statements(table, complete.withColumn("balance", F.lit(0).cast("bigint")))
    assert {r["balance"] for r in again.where("statement_month < '2025-03-01'").collect()} == {150}


CELLS = ("employer_id string, age_group string, gender string, state string, high_risk_flag boolean, "
         "total_members bigint")
