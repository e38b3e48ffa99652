"""Exact, repeatable stratified train/test split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.ranking import running_sum_before

HASH_BUCKET_BITS = 12


def class_quotas(class_counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(test_fraction * n) in total, each class its floor share and
    the remainder to the largest fractional parts (ties: larger class, then smaller label)."""
    n = sum(class_counts.values())
    total = math.ceil(test_fraction * n - 1e-12)
    shares = {c: total * k / n for c, k in class_counts.items()} if n else {}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(shares, key=lambda c: (-(shares[c] - quotas[c]), -class_counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row of ``df``.

    Within each class, rows are ordered by a seeded 64-bit hash of ``key`` (then the key), and
    the first ``quota`` rows go to test. The rank is exact and computed without collecting rows:
    the top bits of the hash give ordered buckets (see ``running_sum_before``). Only the class
    counts (one number per class) reach the driver.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn(
        "_hb", F.shiftrightunsigned("_h", 64 - HASH_BUCKET_BITS))
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = class_quotas(counts, test_fraction)
    ranked = running_sum_before(hashed, ["_h", key], F.lit(1), "_hb", "_rank", [label])
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) \
        if quotas else F.create_map()
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < F.element_at(quota, F.col(label)), "test")
        .otherwise("train")
    ).drop("_h", "_hb", "_rank")
