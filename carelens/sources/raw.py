"""Readers for the raw program feeds stored as Parquet tables.

``read_raw`` selects the declared columns and casts them to the declared types, so that a feed
with extra columns or a wider physical type still yields the documented table, and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import timestamp_literal
from carelens.sources.schemas import RAW_TABLES, raw_schema


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared column names and types."""
    schema = raw_schema(name)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy accessor for the six raw tables under one root folder.

    With ``delivered_before``, only screening deliveries ingested before that time are visible.
    ``tables`` gives tables that are read from elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str, delivered_before: dt.datetime | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.delivered_before = delivered_before
        self.tables = tables or {}

    def __getattr__(self, name: str) -> DataFrame:
        table = name if name.startswith("raw_") else f"raw_{name}"
        if table not in RAW_TABLES:
            raise AttributeError(name)
        return self.get(table)

    def get(self, table: str) -> DataFrame:
        df = self.tables.get(table)
        if df is None:
            df = read_raw(self.spark, self.root, table)
        if table == "raw_screenings" and self.delivered_before is not None:
            return df.where(F.col("ingested_at") < timestamp_literal(self.delivered_before))
        return df
