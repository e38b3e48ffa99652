"""Rows that one version of a table has and another lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_digest(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row. Each value is hashed with whether it is NULL, as a
    NULL alone would leave a hash unchanged."""
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_digest_{seed}") for seed in (1, 2)]


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``previous_rows``, ``current_rows``, ``rows_new`` and ``rows_gone``.

    Tables are compared as multisets of rows: NULL equals NULL, repeated rows count as often as
    they occur, and a changed row is one gone and one new. Only a 128-bit digest of each row is
    shuffled, and nothing is sorted. Both tables need the same columns.
    """
    columns = new.columns
    one = F.lit(1).cast("bigint")
    sides = new.select(*_row_digest(columns), one.alias("now"), (one - 1).alias("before")).unionByName(
        old.select(*_row_digest(columns), (one - 1).alias("now"), one.alias("before")))
    per_row = sides.groupBy("_digest_1", "_digest_2").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    total = {
        "previous_rows": F.col("before"), "current_rows": F.col("now"),
        "rows_new": F.greatest(F.col("now") - F.col("before"), F.lit(0)),
        "rows_gone": F.greatest(F.col("before") - F.col("now"), F.lit(0)),
    }
    return per_row.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
                         for name, value in total.items()])
