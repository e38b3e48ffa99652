"""Deterministic program rules: screening eligibility and the rule-based completion scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import risk_category

# Eligibility rules, first match wins: (gender or None for anyone, minimum age or None for
# anyone, [(screening type, expected share), ...]). The last rule catches everyone else,
# including NULL ages.
BASE_ELIGIBILITY = (
    ("F", 40, (("Mammogram", 0.7), ("Colonoscopy", 0.3))),
    ("M", 50, (("Colonoscopy", 0.6), ("Prostate Screening", 0.4))),
    (None, 50, (("Colonoscopy", 1.0),)),
    (None, None, (("Cervical Screening", 0.5), ("General Health Screening", 0.5))),
)
EXPANDED_ELIGIBILITY = (
    ("F", 40, (("Mammogram", 0.6), ("Colonoscopy", 0.3), ("Cervical Screening", 0.1))),
    ("M", 50, (("Colonoscopy", 0.65), ("Prostate Screening", 0.35))),
    (None, 50, (("Colonoscopy", 1.0),)),
    (None, None, (("Cervical Screening", 0.7), ("General Health Screening", 0.3))),
)


def _types_array(shares) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("screening_type"),
                              F.lit(s).cast("double").alias("expected_share"))
                     for t, s in shares])


def screening_eligibility(members: DataFrame, rules=EXPANDED_ELIGIBILITY,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (member, eligible screening type) with its expected share.

    The rules become one ``CASE`` producing an array of (type, share) structs, expanded with
    ``inline``: a narrow, map-only transformation with no shuffle.
    """
    chain = None
    for gender, min_age, shares in rules:
        cond = F.lit(True)
        if gender is not None:
            cond = cond & (F.col("gender") == gender)
        if min_age is not None:
            cond = cond & (F.col("age") >= min_age)
        arr = _types_array(shares)
        if gender is None and min_age is None:
            chain = arr if chain is None else chain.otherwise(arr)
            break
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, arr) if chain is None else chain.when(cond, arr)
    return members.select("member_id", *keep, F.inline(chain))


# Scorecard terms: start value, additive terms per value, and the clamp range.
SCORE_START = "0.75"
SCORE_TERMS = {
    "age_group": (("Under 40", "-0.15"), ("40-49", "-0.05"), ("50-64", "0.05"), ("65+", "0.10")),
    "gender": (("F", "0.05"), ("M", "-0.03")),
    "screening_type": (("Mammogram", "0.08"), ("Colonoscopy", "0.05"),
                       ("Cervical Screening", "0.03")),
}
SCORE_MIN, SCORE_MAX = "0.20", "0.95"
DECIMAL = "decimal(6,2)"


def _dec(x: str) -> Column:
    return F.lit(x).cast(DECIMAL)


def rule_based_completion_score(features: DataFrame) -> DataFrame:
    """Additive scorecard estimate of follow-up completion, clamped to [0.20, 0.95].

    Terms are added in exact decimal arithmetic, so 0.75 - 0.15 is exactly 0.60. Every term has
    an explicit 0 otherwise-branch, so a NULL input adds nothing instead of nulling the sum.
    """
    total = _dec(SCORE_START)
    for col, values in SCORE_TERMS.items():
        term = None
        for v, delta in values:
            term = (F.when(F.col(col) == v, _dec(delta)) if term is None
                    else term.when(F.col(col) == v, _dec(delta)))
        total = total + term.otherwise(_dec("0"))
    days = F.col("days_to_result")
    total = total + (F.when(days <= 7, _dec("0.15")).when(days.between(8, 14), _dec("0.05"))
                     .when(days > 21, _dec("-0.10")).otherwise(_dec("0")))
    day = F.col("day_of_week_result_delivered")
    total = total + (F.when(day.isin("Monday", "Tuesday", "Wednesday", "Thursday"), _dec("0.05"))
                     .when(day == "Friday", _dec("0")).otherwise(_dec("-0.08")))
    clamped = F.least(F.greatest(total.cast(DECIMAL), _dec(SCORE_MIN)), _dec(SCORE_MAX))
    return features.select("screening_id", "outcome_binary",
                           clamped.cast("double").alias("score"))


def rule_score_calibration(scores: DataFrame) -> DataFrame:
    """Rows, mean score and actual completion rate per risk category of the rule score."""
    return scores.groupBy(risk_category("score").alias("risk_category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg("outcome_binary").alias("actual_completion_rate"),
    )
