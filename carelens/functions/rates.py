"""Ratios, percentages and rounding that match the reporting rules.

Division goes through ``try_divide`` so a zero or NULL divisor yields NULL instead of an error
under ANSI mode. The order is scale, divide, round: one division keeps exact halves exact, and
``round`` rounds them away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as DOUBLE, NULL when the divisor is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def scaled_rate(num: str | Column, den: str | Column, scale: int) -> Column:
    """``scale * num / den`` with a single division; NULL on a zero divisor."""
    return F.try_divide(_col(num).cast("double") * F.lit(float(scale)), _col(den).cast("double"))


def score_points(num: str | Column, den: str | Column, points: int) -> Column:
    """Share of ``points`` as a decimal, so that summed terms keep exact halves; 0 without one."""
    return F.coalesce(scaled_rate(num, den, points), F.lit(0.0)).cast("decimal(38,12)")


def round_half_up(x: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, as DOUBLE."""
    return F.round(_col(x).cast("double"), digits)


def pct(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded to ``digits`` places; NULL on a zero divisor."""
    return F.round(scaled_rate(num, den, 100), digits)


def per1k(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """Rate per thousand ``1000 * num / den`` rounded to ``digits`` places."""
    return F.round(scaled_rate(num, den, 1000), digits)


def ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """Plain ratio ``num / den`` rounded to ``digits`` places."""
    return F.round(safe_divide(num, den), digits)
