"""Distributed ranks, ROC-AUC and the split against brute force; the fit against Newton's method."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators.ranking import roc_auc, running_sum_before
from carelens.operators.split import class_quotas, stratified_split
from carelens.plans import model


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roc_auc_matches_all_pairs(spark, seed):
    rnd = random.Random(seed)
    rows = [(round(rnd.random(), 2) if rnd.random() > 0.05 else None,
             1 if rnd.random() < 0.6 else 0) for _ in range(400)]
    df = spark.createDataFrame(rows, "s double, y bigint")
    got = roc_auc(df, "s", "y", buckets=16).first()
    expected = brute_auc([(s, y) for s, y in rows if s is not None])
    assert got["roc_auc"] == pytest.approx(expected, abs=1e-12)
    assert got["positives"] == sum(1 for s, y in rows if s is not None and y == 1)


def test_roc_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.9, 1)], "s double, y bigint")
    assert roc_auc(df, "s", "y").first()["roc_auc"] is None


def test_running_sum_matches_sequential(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.randint(0, 3), rnd.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, g int, v int").withColumn(
        "b", F.substring("k", 2, 2))
    got = {r["k"]: r["before"] for r in running_sum_before(
        df, ["k"], F.col("v"), "b", "before", ["g"]).collect()}
    for g in range(4):
        acc = 0.0
        for k, gg, v in sorted(r for r in rows if r[1] == g):
            assert got[k] == acc
            acc += v


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 3, 1: 7}, 0.25) == {0: 1, 1: 2}
    q = class_quotas({0: 220, 1: 487}, 0.25)
    assert sum(q.values()) == math.ceil(0.25 * 707)


def test_split_is_exact_and_repeatable(spark):
    rows = [(f"S{i:05d}", 1 if i % 3 else 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "screening_id string, label bigint")
    a = {r["screening_id"]: r["split"] for r in stratified_split(
        df, "screening_id", "label").collect()}
    b = {r["screening_id"]: r["split"] for r in stratified_split(
        df, "screening_id", "label").collect()}
    assert a == b and len(a) == 1001
    test = [k for k, v in a.items() if v == "test"]
    assert len(test) == math.ceil(0.25 * 1001)
    quotas = class_quotas({0: 334, 1: 667}, 0.25)
    labels = dict(rows)
    assert sum(1 for k in test if labels[k] == 0) == quotas[0]


def newton_logistic(x, y, iters=50):
    """Minimise summed log-loss + 1/2 ||w||^2 (intercept unpenalised) by Newton's method."""
    n, p = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(p + 1)
    pen = np.eye(p + 1)
    pen[p, p] = 0.0
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (prob - y) + pen @ beta
        hess = xa.T @ (xa * (prob * (1 - prob))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta[:p], beta[p]


def test_fit_matches_newton_solution(spark):
    rnd = np.random.default_rng(3)
    n = 600
    x = np.zeros((n, len(model.PREDICTORS)))
    x[:, :9] = rnd.integers(0, 2, size=(n, 9))
    x[:, 9] = rnd.normal(size=n)
    x[:, 10:] = rnd.integers(0, 2, size=(n, 6))
    logits = 0.4 + x @ rnd.normal(scale=0.6, size=x.shape[1])
    y = (rnd.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
    rows = [(f"S{i}", int(y[i]), [float(v) for v in x[i]], "train") for i in range(n)]
    df = spark.createDataFrame(rows, "screening_id string, label bigint, features array<double>,"
                                     " split string")
    fitted = model.fit_followup_model(df, model.Scaling(0.0, 1.0))
    w, b = newton_logistic(x, y)
    assert np.allclose(fitted.coefficients, w, rtol=1e-4, atol=1e-6)
    assert fitted.intercept == pytest.approx(b, rel=1e-4, abs=1e-6)
