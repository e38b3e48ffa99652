"""File hand-off: typed ingestion of raw feeds, CSV import and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.sources.schemas import raw_schema
from carelens.sources.tables import VersionedTable

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "escape": "\"",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _parse(col: Column, dtype: T.DataType) -> Column:
    """Parse a column into ``dtype``; NULL when the value does not fit."""
    if isinstance(dtype, T.StringType):
        return col.cast("string")
    if isinstance(dtype, T.BooleanType):
        text = F.lower(col.cast("string"))
        return F.when(text == "true", True).when(text == "false", False)
    return col.try_cast(dtype)


def typed_with_rejects(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every declared column and add ``_rejected``: a non-NULL input that did not parse."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"the feed lacks the columns {', '.join(missing)}")
    cols, bad = [], F.lit(False)
    for f in schema.fields:
        src = F.col(f.name)
        parsed = src if df.schema[f.name].dataType == f.dataType else _parse(src, f.dataType)
        cols.append(parsed.alias(f.name))
        bad = bad | (src.isNotNull() & parsed.isNull())
    return df.select(*cols, bad.alias("_rejected"))


def ingest_table(spark: SparkSession, source_path: str, table: str, out_path: str,
                 rejects_path: str) -> DataFrame:
    """Read one raw feed, write the records that fit the declared schema as the newest version
    of the table at ``out_path`` (it replaces earlier copies for readers) and the rest as the
    newest version at ``rejects_path``; return the counts."""
    schema = raw_schema(table)
    typed = typed_with_rejects(spark.read.parquet(source_path), schema)
    good, bad = VersionedTable(spark, out_path), VersionedTable(spark, rejects_path)
    stored = good.read(good.write(typed.where(~F.col("_rejected")).drop("_rejected"))).count()
    rejected = bad.read(bad.write(typed.where(F.col("_rejected")).drop("_rejected"))).count()
    return spark.createDataFrame(
        [(table, stored + rejected, rejected, len(schema.fields))],
        "table_name string, rows_read bigint, rows_rejected bigint, columns bigint")


# Marks a quoted empty field while parsing, so that "" (empty text) and an empty field (NULL)
# stay apart; it is turned back into empty text right after the read.
_EMPTY_TEXT = "\u0000"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType,
              multi_line: bool = False) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    header = reader.csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    in_file = T.StructType([schema[name] if name in schema.names else
                            T.StructField(name, T.StringType()) for name in header])
    # Timestamps use Spark's ISO-8601 parser: optional fraction, "Z" or an offset. The header of
    # every file of a folder is compared with the schema.
    df = (reader.option("emptyValue", _EMPTY_TEXT).option("mode", "FAILFAST")
          .option("enforceSchema", "false").schema(in_file).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def load_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read a header CSV export of a raw table with its declared schema.

    Columns are matched by their header name, whatever their order, and others are ignored. A
    missing column fails at once, a record that does not parse when it is read. An empty field is
    NULL and a quoted empty field is empty text; booleans may be in any letter case. Text may hold
    line breaks with ``multi_line``; each file is then read by one task.
    """
    return _read_csv(spark, path, raw_schema(table), multi_line)


def export_csv(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` as a new CSV folder with one header line (``path`` must not exist yet);
    NULL as an empty field, text with commas or quotes quoted, dates as yyyy-MM-dd and
    timestamps as ISO-8601 with offset. ``compression`` names a codec such as ``gzip``."""
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("compression", compression)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with a known schema."""
    return _read_csv(spark, path, schema)
