"""Column expressions used by the models: keys, dates, rates, bands, flags, scores and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from carelens.functions.keys import NULL_KEY_TEXT, surrogate_key
from carelens.functions.dates import (
    calendar_age,
    days_between,
    month_start,
    timestamp_literal,
    utc_date,
    weekday_name,
    WEEKDAYS,
)
from carelens.functions.rates import (
    pct,
    per1k,
    ratio,
    round_half_up,
    safe_divide,
    scaled_rate,
    score_points,
)
from carelens.functions.bands import (
    AGE_GROUPS,
    RISK_CATEGORIES,
    OUTREACH_TIERS,
    TURNAROUND_BANDS,
    ENGAGEMENT_SEGMENTS,
    age_group,
    engagement_segment,
    flag,
    follow_up_completed_flag,
    follow_up_missing_flag,
    outreach_priority,
    risk_category,
    turnaround_band,
)
from carelens.functions.text import format_number

__all__ = [
    "NULL_KEY_TEXT", "surrogate_key", "calendar_age", "days_between", "month_start",
    "timestamp_literal", "utc_date", "weekday_name", "WEEKDAYS", "pct", "per1k", "ratio", "scaled_rate",
    "score_points",
    "round_half_up", "safe_divide", "AGE_GROUPS", "RISK_CATEGORIES", "OUTREACH_TIERS",
    "TURNAROUND_BANDS", "ENGAGEMENT_SEGMENTS", "age_group", "engagement_segment", "flag",
    "follow_up_completed_flag", "follow_up_missing_flag", "outreach_priority", "risk_category",
    "turnaround_band", "format_number",
]
