"""Declarative data-quality checks.

A check names a table, a kind and its arguments. ``violations`` returns the offending rows (or
values) of one check; ``run_checks`` returns one report row per check with its failure count
and a pass, warn or error status. Row-level checks of a table (not_null, range, expression,
custom) share a single aggregate, so a table is scanned once for all of them; set-level checks
(unique, accepted_values, relationship) each need their own grouping or anti join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check on ``table``.

    kind: ``not_null``, ``unique``, ``accepted_values``, ``relationship`` (to ``parent`` table's
    ``parent_column``), ``range`` (inclusive ``lo``/``hi``, either optional), ``expression``
    (``predicate`` must hold; NULL passes) or ``custom`` (``predicate`` selects violating rows).
    Status is error when failures exceed ``error_above``, else warn when they exceed
    ``warn_above`` (if set), else pass.
    """

    table: str
    kind: str
    column: str | None = None
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    lo: float | None = None
    hi: float | None = None
    predicate: str | None = None
    name: str | None = None
    severity: str = "error"
    error_above: int = 0
    warn_above: int | None = None

    @property
    def check_name(self) -> str:
        if self.name:
            return self.name
        return f"{self.kind}:{self.column}"


ROW_LEVEL = {"not_null", "range", "expression", "custom"}


def _violation_condition(check: Check) -> Column:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "range":
        cond = F.lit(False)
        if check.lo is not None:
            cond = cond | (c < F.lit(check.lo))
        if check.hi is not None:
            cond = cond | (c > F.lit(check.hi))
        return F.coalesce(cond, F.lit(False))
    if check.kind == "expression":
        return F.coalesce(~F.expr(check.predicate), F.lit(False))
    if check.kind == "custom":
        return F.coalesce(F.expr(check.predicate), F.lit(False))
    raise ValueError(check.kind)


def violations(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """The rows (row-level kinds) or distinct values (set-level kinds) that fail ``check``."""
    df = tables[check.table]
    if check.kind in ROW_LEVEL:
        return df.where(_violation_condition(check))
    c = F.col(check.column)
    if check.kind == "unique":
        return (df.where(c.isNotNull()).groupBy(check.column)
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1))
    if check.kind == "accepted_values":
        return (df.where(c.isNotNull() & ~c.isin(*check.values))
                .groupBy(check.column).agg(F.count(F.lit(1)).alias("rows")))
    if check.kind == "relationship":
        return _without_parent(df.where(c.isNotNull()), tables, check)
    raise ValueError(check.kind)


def _without_parent(children: DataFrame, tables: Mapping[str, DataFrame],
                    check: Check) -> DataFrame:
    parent = tables[check.parent].select(
        F.col(check.parent_column or check.column).alias("_parent_key"))
    return children.join(parent, F.col(check.column) == F.col("_parent_key"), "left_anti")


def _status(failures: Column, check: Check) -> Column:
    status = F.when(failures > check.error_above, F.lit(check.severity))
    if check.warn_above is not None:
        status = status.when(failures > check.warn_above, F.lit("warn"))
    return status.otherwise(F.lit("pass"))


def _row_level_counts(df: DataFrame, row_checks: list[Check]) -> DataFrame:
    counts = df.agg(*[
        F.count_if(_violation_condition(ch)).alias(f"_c{i}") for i, ch in enumerate(row_checks)
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(ch.table).alias("table_name"), F.lit(ch.check_name).alias("check_name"),
                 F.col(f"_c{i}").cast("bigint").alias("failures"),
                 _status(F.col(f"_c{i}"), ch).alias("status"))
        for i, ch in enumerate(row_checks)
    ])))


def _value_counts(df: DataFrame, value_checks: list[Check]) -> DataFrame:
    """unique and accepted_values checks of one table in a single shuffle.

    Each row is expanded into one (check, value) item per check that concerns it (every
    non-NULL value for unique, only values outside the list for accepted_values); items are
    counted per (check, value) with map-side combine, then failures are counted per check.
    Of texts longer than an MD5 digest only the digest is moved.
    """
    items = []
    for i, ch in enumerate(value_checks):
        c = F.col(ch.column)
        keep = c.isNotNull() if ch.kind == "unique" else c.isNotNull() & ~c.isin(*ch.values)
        text = c.cast("string")
        value = F.when(F.length(text) > 16, F.unhex(F.md5(text))).otherwise(text.cast("binary"))
        items.append(F.when(keep, F.struct(F.lit(i).alias("i"), value.alias("v"))))
    per_value = (df.select(F.explode(F.array(*items)).alias("item")).where(F.col("item").isNotNull())
                 .groupBy("item.i", "item.v").agg(F.count(F.lit(1)).alias("n")))
    is_unique = F.element_at(F.array(*[F.lit(ch.kind == "unique") for ch in value_checks]),
                             F.col("i") + 1)
    failures = per_value.where(~is_unique | (F.col("n") > 1)).groupBy("i").agg(
        F.count(F.lit(1)).alias("failures"))
    listed = df.sparkSession.createDataFrame(
        [(i, ch.table, ch.check_name) for i, ch in enumerate(value_checks)],
        "i int, table_name string, check_name string")
    # failures has at most one row per declared check
    joined = listed.join(F.broadcast(failures), "i", "left").select(
        "i", "table_name", "check_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    status = None
    for i, ch in enumerate(value_checks):
        branch = _status(F.col("failures"), ch)
        status = (F.when(F.col("i") == i, branch) if status is None
                  else status.when(F.col("i") == i, branch))
    return joined.select("table_name", "check_name", "failures", status.alias("status"))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, check_name, failures, status.

    Per table, all row-level checks share one aggregate and all unique / accepted_values
    checks share one grouped count; each relationship check counts the child rows per key and
    joins only the keys with the parent's.
    """
    parts: list[DataFrame] = []
    row_level: dict[str, list[Check]] = {}
    value_level: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in ROW_LEVEL:
            row_level.setdefault(check.table, []).append(check)
        elif check.kind in ("unique", "accepted_values"):
            value_level.setdefault(check.table, []).append(check)
    for table, group in row_level.items():
        parts.append(_row_level_counts(tables[table], group))
    for table, group in value_level.items():
        parts.append(_value_counts(tables[table], group))
    for check in checks:
        if check.kind != "relationship":
            continue
        keys = (tables[check.table].where(F.col(check.column).isNotNull())
                .groupBy(check.column).agg(F.count(F.lit(1)).alias("_rows")))
        counted = _without_parent(keys, tables, check).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))
        parts.append(counted.select(F.lit(check.table).alias("table_name"),
                                    F.lit(check.check_name).alias("check_name"),
                                    F.col("failures").cast("bigint").alias("failures"),
                                    _status(F.col("failures"), check).alias("status")))
    return reduce(DataFrame.unionByName, parts)


def keys_present_and_unique(table: str, column: str) -> list[Check]:
    """A primary key: unique and not null."""
    return [Check(table, "unique", column), Check(table, "not_null", column)]


def flags(table: str, columns: Iterable[str], not_null: bool = True) -> list[Check]:
    """0/1 flag columns: accepted values 0 and 1, and not null."""
    out = []
    for c in columns:
        if not_null:
            out.append(Check(table, "not_null", c))
        out.append(Check(table, "accepted_values", c, values=(0, 1)))
    return out

