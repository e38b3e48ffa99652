"""Binary classification metrics from confusion counts, computed in one aggregate.

Ratios with a zero divisor are 0, as in common metric libraries' default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _div0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: tp, fp, fn, tn for class 1 as positive."""
    a, p = F.col(actual), F.col(predicted)
    return df.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def _f1(precision: Column, recall: Column) -> Column:
    return _div0(2 * precision * recall, precision + recall)


def binary_metrics(counts: DataFrame) -> DataFrame:
    """rows, accuracy, precision, recall, f1 (class 1 positive) from ``confusion_counts``."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    return counts.select(
        n.alias("rows"),
        _div0(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Exactly four rows (actual, predicted, rows) over {0,1} x {0,1}, empty cells 0."""
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("bigint").alias("actual"),
                 F.lit(p).cast("bigint").alias("predicted"),
                 F.col(c).cast("bigint").alias("rows"))
        for a, p, c in cells
    ]))).orderBy("actual", "predicted")


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, f1 and support, plus accuracy, macro and weighted rows."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = _div0(s1, n), _div0(s0, n)

    def row(label: str, precision: Column | None, recall: Column | None, f1: Column,
            support: Column) -> Column:
        null = F.lit(None).cast("double")
        return F.struct(
            F.lit(label).alias("label"),
            (precision if precision is not None else null).alias("precision"),
            (recall if recall is not None else null).alias("recall"),
            f1.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    return counts.select(F.inline(F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, _div0(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    )))
