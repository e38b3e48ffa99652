"""Incremental maintenance of a keyed table: candidate selection and newest-wins upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.latest import latest_per_key


def target_high_water(target: DataFrame | None, time_col: str = "loaded_at",
                      date_col: str = "screening_date") -> tuple[dt.datetime | None, dt.date | None]:
    """Greatest load time and greatest business date in the target, in one aggregate.

    Returns (None, None) for a missing or empty target, which callers treat as a first run.
    """
    if target is None:
        return None, None
    row = target.agg(F.max(time_col).alias("t"), F.max(date_col).alias("d")).first()
    return row["t"], row["d"]


def incremental_candidates(staged: DataFrame, high_water: tuple, lookback_days: int = 7,
                           time_col: str = "loaded_at",
                           date_col: str = "screening_date") -> DataFrame:
    """Rows newer than the target's greatest load time, or dated within ``lookback_days`` of
    the target's greatest date. A first run (no high-water mark) keeps everything.

    The bounds are literals, so the filter reaches the Parquet scan of the deliveries.
    """
    max_time, max_date = high_water
    if max_time is None and max_date is None:
        return staged
    cond = F.lit(False)
    if max_time is not None:
        cond = cond | (F.col(time_col) > F.lit(max_time))
    if max_date is not None:
        cond = cond | (F.col(date_col) >= F.date_sub(F.lit(max_date), lookback_days))
    return staged.where(cond)


def met_keys(target: DataFrame, latest: DataFrame, key: str, *others: str,
             order_col: str = "loaded_at") -> DataFrame:
    """Keys that both tables hold: ``_key``, whether the row of ``latest`` replaces the target's
    (``_replaced``), and the ``others`` columns of the target. Only these columns are moved."""
    came = latest.select(F.col(key).alias("_key"), F.col(order_col).alias("_came"))
    return target.select(key, order_col, *others).join(
        came, F.col(key).eqNullSafe(F.col("_key"))).select(
        "_key", F.coalesce(F.col("_came") >= F.col(order_col), F.lit(False)).alias("_replaced"), *others)


def upsert_by_key(target: DataFrame | None, batch: DataFrame, key: str,
                  order_col: str = "loaded_at", one_per_key: bool = False,
                  met: DataFrame | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``: the batch is reduced to its newest row per
    key, a target row is replaced only by a row at least as new, other rows are inserted, and
    nothing is deleted. With no target the reduced batch is the result. ``one_per_key`` says
    that the batch is reduced already. A NULL key is a key like any other.

    One full outer join on the key. With ``met`` (the ``met_keys`` of both tables, stored) no row of
    either table is joined with another: those that lose are left out by their keys. The target
    must then hold one row per key.
    """
    latest = batch if one_per_key else latest_per_key(batch, key, order_col)
    if target is None:
        return latest
    cols = target.columns
    if met is not None:
        def without(rows: DataFrame, losers: DataFrame) -> DataFrame:
            return rows.join(losers, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
        return without(target, met.where("_replaced").select("_key")).unionByName(
            without(latest.select(*cols), met.where("not _replaced").select("_key")))
    t = target.withColumn("_held", F.lit(True)).alias("t")
    b = latest.select(*cols).withColumn("_came", F.lit(True)).alias("b")
    joined = t.join(b, F.col(f"t.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    take_batch = F.col("t._held").isNull() | (
        F.col("b._came").isNotNull() & (F.col(f"b.{order_col}") >= F.col(f"t.{order_col}")))
    return joined.select(*[
        F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols
    ])
