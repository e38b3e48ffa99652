"""Exact global ranks and running sums without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are assigned to ordered
buckets (a bucket id that never decreases as the sort key grows); per-bucket totals form a
table bounded by the number of buckets, whose prefix sums are broadcast back; the remaining
running sum is computed inside each bucket, one task per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.sources.tables import cut_lineage

DEFAULT_BUCKETS = 4096


def running_sum_before(df: DataFrame, order_cols: Sequence[str], value: Column, bucket_col: str,
                       out_col: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows that sort strictly before this row.

    Rows are ordered by ``order_cols`` within ``partition_cols``; ``bucket_col`` must be
    monotone in that order. The order must be total (no ties) for the result to be exact.
    """
    parts = list(partition_cols)
    with_value = df.withColumn("_rv", value.cast("double"))
    totals = with_value.groupBy(*parts, bucket_col).agg(F.sum("_rv").alias("_bucket_total"))
    before = Window.partitionBy(*parts).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, bucket_col,
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0.0)).alias("_bucket_offset"))
    inner = Window.partitionBy(*parts, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    # offsets holds one row per (partition value, bucket): bounded by the bucket count.
    return (
        with_value.join(F.broadcast(offsets), [*parts, bucket_col], "inner")
        .withColumn(out_col, F.col("_bucket_offset")
                    + F.coalesce(F.sum("_rv").over(inner), F.lit(0.0)))
        .drop("_rv", "_bucket_offset")
    )


def quantile_buckets(df: DataFrame, col: str, out_col: str,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col``: an ordered bucket id of ``col`` with roughly equal counts per bucket.

    Split points come from ``percentile_approx`` (a bounded sketch); only the split points
    (at most ``buckets`` numbers) reach the driver. Buckets are found by binary search.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(col, probs, 10 * buckets).alias("q")).first()
    points = sorted(set(v for v in (row["q"] or []) if v is not None))
    splits = [float("-inf")] + [float(v) for v in points] + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(out_col, F.lit(0.0))
    casted = df.withColumn("_qb_in", F.col(col).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_qb_in", outputCol=out_col,
                       handleInvalid="keep")
            .transform(casted).drop("_qb_in"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], out_col: str
                 ) -> DataFrame:
    """Add ``out_col``: the row before this one among rows of the same ``keys``, as a struct of
    all columns; NULL for the first. ``order`` must tell rows of a key apart.

    Rows are dealt to tasks by ranges of keys and order, so that a key with very many rows spreads
    over several tasks; the last row of each range (one per task) is handed to the next range.
    """
    columns = df.columns
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, because another evaluation would sample other ranges
    dealt = cut_lineage(df.repartitionByRange(tasks, *keys, *order)
                        .withColumn("_range", F.spark_partition_id()))
    row = F.struct(*columns)
    last = dealt.groupBy("_range").agg(F.max_by(row, F.struct(*keys, *order)).alias("_last"))
    handed = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_handed"))
    inside = Window.partitionBy("_range", *keys).orderBy(*order)
    # one row per range: bounded by the number of tasks
    with_edges = dealt.join(F.broadcast(handed), "_range")
    same = F.struct(*[F.col(f"_handed.{k}").alias(k) for k in keys]).eqNullSafe(F.struct(*keys))
    return with_edges.select(*columns, F.coalesce(
        F.lag(row).over(inside), F.when(same, F.col("_handed"))).alias(out_col))


def roc_auc(scored: DataFrame, score_col: str, label_col: str,
            buckets: int = DEFAULT_BUCKETS, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve as one row, or one per value of ``by``: positives, negatives,
    roc_auc.

    roc_auc is the share of (positive, negative) pairs where the positive scores higher, a tie
    counting one half; NULL when either class is empty. Rows with a NULL score or label are
    ignored. Work is per distinct score, so ties cost nothing and no pair is ever formed.
    """
    rows = scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    # one row per distinct score, used by two actions (split points, then the sums)
    per_score = cut_lineage(rows.groupBy(*by, F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"),
    ))
    bucketed = quantile_buckets(per_score, "s", "_b", buckets)
    ranked = running_sum_before(bucketed, ["s"], F.col("neg"), "_b", "neg_below", by)
    return ranked.groupBy(*by).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    ).select(
        *by, F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("roc_auc"),
    )
