"""Categorical bands, tiers and 0/1 flags.

Label texts appear verbatim in the marts and reports and are stated here once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups, youngest first.
AGE_GROUPS = ("Under 40", "40-49", "50-64", "65+")
# Engagement segments by screening rate: below 50, 50 to 75, above 75.
ENGAGEMENT_SEGMENTS = (
    "High Risk - Low Engagement",
    "Medium Risk - Moderate Engagement",
    "Low Risk - High Engagement",
)
# Turnaround bands in days: up to 7, 8-14, 15-21, above 21 (NULL lands in the last).
TURNAROUND_BANDS = ("≤7 days", "8-14 days", "15-21 days", ">21 days")
# Risk categories of a completion probability: (0, 0.4], (0.4, 0.7], (0.7, 1].
RISK_CATEGORIES = (
    "High Risk (Low Completion Likelihood)",
    "Medium Risk (Moderate Completion Likelihood)",
    "Low Risk (High Completion Likelihood)",
)
# Outreach tiers of a completion probability: below 0.40, below 0.70, otherwise.
OUTREACH_TIERS = (
    "Tier 1 - Critical Outreach",
    "Tier 2 - Standard Outreach",
    "Tier 3 - Monitor Only",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 where the condition is TRUE, else 0 (NULL counts as not met); BIGINT."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def age_group(age: str | Column) -> Column:
    """Age band of an age in years; NULL stays NULL."""
    a = _col(age)
    return (
        F.when(a < 40, AGE_GROUPS[0])
        .when(a.between(40, 49), AGE_GROUPS[1])
        .when(a.between(50, 64), AGE_GROUPS[2])
        .when(a >= 65, AGE_GROUPS[3])
    )


def engagement_segment(rate_pct: str | Column) -> Column:
    """Engagement segment of an unrounded screening rate in percent; NULL gives 'Unknown'."""
    r = _col(rate_pct)
    return (
        F.when(r < 50, ENGAGEMENT_SEGMENTS[0])
        .when(r.between(50, 75), ENGAGEMENT_SEGMENTS[1])
        .when(r > 75, ENGAGEMENT_SEGMENTS[2])
        .otherwise("Unknown")
    )


def turnaround_band(days: str | Column) -> Column:
    """Turnaround band of result days; above 21 and NULL share the last band."""
    d = _col(days)
    return (
        F.when(d <= 7, TURNAROUND_BANDS[0])
        .when(d.between(8, 14), TURNAROUND_BANDS[1])
        .when(d.between(15, 21), TURNAROUND_BANDS[2])
        .otherwise(TURNAROUND_BANDS[3])
    )


def risk_category(p: str | Column) -> Column:
    """Risk category of a completion probability, intervals closed on the right; else NULL."""
    x = _col(p)
    return (
        F.when((x > 0) & (x <= 0.4), RISK_CATEGORIES[0])
        .when((x > 0.4) & (x <= 0.7), RISK_CATEGORIES[1])
        .when((x > 0.7) & (x <= 1), RISK_CATEGORIES[2])
    )


def outreach_priority(p: str | Column) -> Column:
    """Outreach tier of a completion probability, bounds closed on the left; NULL is Tier 3."""
    x = _col(p)
    return (
        F.when(x < 0.40, OUTREACH_TIERS[0])
        .when(x < 0.70, OUTREACH_TIERS[1])
        .otherwise(OUTREACH_TIERS[2])
    )


def follow_up_completed_flag(needed: str | Column, completed: str | Column) -> Column:
    """1 when a follow-up was needed and completed, else 0."""
    return flag((_col(needed) == F.lit(True)) & (_col(completed) == F.lit(True)))


def follow_up_missing_flag(needed: str | Column, completed: str | Column) -> Column:
    """1 when a follow-up was needed and is known not completed; unknown completion gives 0."""
    return flag((_col(needed) == F.lit(True)) & (_col(completed) == F.lit(False)))
