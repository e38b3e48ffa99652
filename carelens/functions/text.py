"""Number-to-text formatting for text metric reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_number(x: str | Column) -> Column:
    """Render a number as text without a trailing ``.0`` (86.0 prints as 86, 60.7 as 60.7)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.regexp_replace(c.cast("string"), r"\.0$", "")
