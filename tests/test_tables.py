"""Versioned tables: new versions never touch existing folders; readers see committed ones."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.sources.tables import (
    PartitionedVersionedTable,
    VersionedTable,
    publish_table,
    replace_table,
)


def test_publish_table_refuses_an_existing_folder(spark):
    path = tempfile.mkdtemp(prefix="pub-") + "/t"
    publish_table(spark.range(3), path)
    with pytest.raises(Exception):
        publish_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_versioned_table_keeps_old_versions_and_skips_uncommitted(spark):
    root = tempfile.mkdtemp(prefix="ver-") + "/t"
    table = VersionedTable(spark, root)
    assert table.read() is None
    table.write(spark.range(2))
    table.write(spark.range(4))
    assert table.read().count() == 4 and table.read(0).count() == 2
    # a folder left by an interrupted attempt (no _SUCCESS) is ignored and not reused
    spark.range(9).write.parquet(f"{root}/v=00000002/_temporary_like")
    assert table.current_version() == 1
    assert table.write(spark.range(6), version=2) == 2
    assert table.read().count() == 6
    assert spark.read.parquet(f"{root}/v=00000002/_temporary_like").count() == 9
    # writing a committed version again leaves it as it is
    table.write(spark.range(100), version=2)
    assert table.read().count() == 6


def test_partitioned_versions_shadow_only_rewritten_partitions(spark):
    root = tempfile.mkdtemp(prefix="part-") + "/t"
    table = PartitionedVersionedTable(spark, root, "bucket", F.col("id") % 3)
    table.write(spark.range(9), 0, full=True)
    table.write(spark.range(9).where("id % 3 = 1").where("id > 1"), 1, emptied=[2])
    rows = sorted(r["id"] for r in table.read().collect())
    assert rows == [0, 3, 4, 6, 7]
    assert sorted(r["id"] for r in table.read(0).collect()) == list(range(9))
    # an uncommitted version is invisible
    spark.range(1).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(
        f"{root}/v=00000002")
    assert table.current_version() == 1


def test_a_rerun_replaces_the_table_of_its_data_folder(spark):
    folder = tempfile.mkdtemp(prefix="data-")
    first = replace_table(spark, folder, spark.range(2), "numbers")
    second = replace_table(spark, folder + "/", spark.range(5), "numbers")
    roots = {df.inputFiles()[0].rsplit("/", 2)[0] for df in (first, second)}
    assert len(roots) == 1 and first.count() == 2
    assert VersionedTable(spark, roots.pop()).read().count() == 5
