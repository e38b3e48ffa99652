"""Hashed surrogate keys for dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part, so NULL keys still get a stable key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the key parts as text, joined by ``-``; NULL parts hash a fixed text.

    Foreign keys are hashed in place, so the fact needs no dimension lookup (no join) to get them.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TEXT))
        for c in cols
    ]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
