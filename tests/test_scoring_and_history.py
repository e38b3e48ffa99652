"""The stored follow-up model, its backtest, tier agreement, and rows compared with the previous one.
All screenings are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.functions.bands import OUTREACH_TIERS
from carelens.operators.ranking import previous_row
from carelens.plans import corrections, model, scoring
from rows import D, frame, ts
from test_ranking_and_model import brute_auc, newton_logistic

QUARTERS = (D(2024, 1, 1), D(2024, 4, 1), D(2024, 7, 1))


@pytest.fixture(scope="module")
def features(spark):
    """240 follow-ups over three quarters; the last 40 were delivered later than the others."""
    draw = np.random.default_rng(8)
    rows = []
    for i in range(240):
        x = [int(v) for v in draw.integers(0, 2, len(model.PREDICTORS))]
        x[model.PREDICTORS.index(model.SCALED)] = int(draw.integers(0, 30))
        label = int(draw.random() < (0.8 if x[0] else 0.3))
        rows.append((f"S{i:03d}", label, QUARTERS[i // 80] + dt.timedelta(days=i % 80),
                     ts(2025, 1, 1 if i < 200 else 2), *x))
    columns = ", ".join(f"{c} bigint" for c in model.PREDICTORS)
    return spark.createDataFrame(rows, "screening_id string, outcome_binary bigint, "
                                 f"result_date date, loaded_at timestamp, {columns}").persist()


def plain_model(rows):
    """Probabilities by a fit to ``rows``, as a function of other rows."""
    x = np.array([[r[c] for c in model.PREDICTORS] for r in rows], float)
    at = model.PREDICTORS.index(model.SCALED)
    mean, std = x[:, at].mean(), x[:, at].std()
    x[:, at] = (x[:, at] - mean) / std
    weights, intercept = newton_logistic(x, np.array([r["outcome_binary"] for r in rows], float))

    def probabilities(others):
        z = np.array([[r[c] for c in model.PREDICTORS] for r in others], float)
        z[:, at] = (z[:, at] - mean) / std
        return 1 / (1 + np.exp(-(z @ weights + intercept)))

    return probabilities


def test_a_stored_model_scores_what_arrived_since(spark, features, monkeypatch):
    root = tempfile.mkdtemp(prefix="scores-")
    until = ts(2025, 1, 1)
    known = features.where("screening_id < 'S210'")  # ten of the later ones were known before
    scoring.StoredScores(spark, root).fit(known, until)
    monkeypatch.setattr(model, "fit_followup_model", None)  # a scoring run never fits
    later = scoring.StoredScores(spark, root)
    found = {r["screening_id"]: r for r in later.score_new(features).collect()}
    rows = sorted(features.collect(), key=lambda r: r["screening_id"])
    expected = plain_model(rows[:210])(rows[200:])
    assert sorted(found) == [f"S{i}" for i in range(200, 240)]
    for row, p in zip(rows[200:], expected, strict=True):
        got = found[row["screening_id"]]
        assert got["predicted_completion_probability"] == pytest.approx(p, abs=1e-4)
        assert got["previously_known"] == (row["screening_id"] < "S210")
    merged = later.predictions.read()
    assert merged.count() == merged.select("screening_id").distinct().count() == 240
    assert later.score_new(features.where(F.col("loaded_at") <= F.lit(until))).count() == 0


def test_backtest_fits_earlier_quarters_only(spark, features):
    found = sorted(scoring.followup_model_backtest(features).collect())
    rows = features.collect()
    assert [r["quarter_start"] for r in found] == list(QUARTERS[1:])
    for got in found:
        start = got["quarter_start"]
        train = [r for r in rows if r["result_date"] < start]
        test = [r for r in rows if 0 <= (r["result_date"] - start).days < 80]
        p, y = plain_model(train)(test), np.array([r["outcome_binary"] for r in test])
        assert (got["train_rows"], got["test_rows"]) == (len(train), len(test))
        assert got["completion_rate"] == pytest.approx(y.mean())
        assert got["mean_probability"] == pytest.approx(p.mean(), abs=1e-4)
        assert got["log_loss"] == pytest.approx(-np.log(np.where(y == 1, p, 1 - p)).mean(), abs=1e-4)
        assert got["roc_auc"] == pytest.approx(brute_auc(list(zip(p, y, strict=True))), abs=1e-3)


def test_backtest_without_both_classes(features):
    one_class = features.withColumn("outcome_binary", F.when(
        F.col("result_date") < F.lit(QUARTERS[1]), 1).otherwise(F.col("outcome_binary")))
    first = sorted(scoring.followup_model_backtest(
        one_class.where(F.col("result_date") < F.lit(QUARTERS[2]))).collect())[0]
    assert (first["train_rows"], first["test_rows"]) == (80, 80)
    assert first["mean_probability"] is first["log_loss"] is first["roc_auc"] is None


def test_tier_agreement_lists_every_tier(spark):
    one, two, three = OUTREACH_TIERS
    schema = "screening_id string, outreach_priority string"
    supplied = spark.createDataFrame([("a", one), ("b", one), ("c", one), ("d", two)], schema)
    modelled = spark.createDataFrame([("a", one), ("b", two), ("c", one), ("d", one), ("e", one)],
                                     schema)
    found = scoring.tier_agreement(supplied, modelled, OUTREACH_TIERS).collect()
    assert {tuple(r) for r in found} == {(one, 3, 3, 2, 66.67), (two, 1, 1, 0, 0.0),
                                         (three, 0, 0, 0, None)}


def test_previous_row_of_a_key_with_most_rows(spark):
    rows = [("busy", i, i * i) for i in range(900)] + [(f"k{i % 40}", i, -i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(6)
    expected, last = set(), {}
    for k, t, v in sorted(rows):
        expected.add((k, t, last.get(k)))
        last[k] = v
    found = previous_row(df, ("k",), ("t",), "before").select("k", "t", "before.v").collect()
    assert len(found) == 1000 and {tuple(r) for r in found} == expected


def test_corrections_and_outcomes(spark):
    def delivery(sid, day, done, cost, result_date=D(2025, 1, 10), needed=True):
        return (sid, "M1", "E1", "P1", "Mammogram", D(2025, 1, 2), "Abnormal - Benign", result_date,
                needed, done, cost, day)

    rows = frame(spark, "raw_screenings", [
        delivery("A", ts(2025, 1, 11), None, 10), delivery("A", ts(2025, 1, 11), None, 10),
        delivery("A", ts(2025, 3, 11, 23), True, 12), delivery("A", ts(2025, 4, 1), True, 10),
        delivery("B", ts(2025, 3, 12), True, 10), delivery("C", ts(2025, 2, 1), True, 10),
        delivery("C", ts(2025, 2, 2), False, 10), delivery("D", ts(2025, 6, 1), None, 5, D(2025, 5, 1)),
        delivery("E", ts(2025, 6, 1), True, 5, None), delivery("F", ts(2025, 6, 1), None, 5, None, False),
    ])
    log = corrections.screening_correction_log(rows).collect()
    assert {(r["screening_id"], r["column_name"], r["old_value"], r["new_value"]) for r in log} == {
        ("A", "follow_up_completed", None, "true"), ("A", "cost", "10", "12"),
        ("A", "cost", "12", "10"), ("C", "follow_up_completed", "true", "false")}
    from carelens.plans import staging
    found = corrections.followup_outcome_within_window(staging.stage_screenings(rows)).collect()
    assert {r["screening_id"]: (r["outcome"], r["outcome_binary"]) for r in found} == {
        "A": ("Completed in window", 1), "B": ("Completed late", 0), "C": ("Not completed", 0),
        "D": ("Window open", None), "E": ("No result date", None)}
