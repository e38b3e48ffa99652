"""Keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Implemented as a grouped ``max`` over a struct led by ``order_col``, so Spark aggregates
    partially on the map side before the shuffle: a key delivered many times (even one holding
    a large share of all rows) collapses to one row per task before any data moves. Rows that tie
    on ``order_col`` are resolved by the remaining columns, so the result is deterministic.
    Rows with a NULL key form one group, like any other key.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = df.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("_latest"))
    return packed.select(key, "_latest.*").select(*df.columns)
