"""Intermediate tables in the session's shared folder, so that lost executors lose nothing."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stored tables of a few numbers a row go to every task up to this size; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def sized(table: DataFrame) -> DataFrame:
    """A stored, narrow table with a broadcast hint if its counted rows allow one."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


class Workspace:
    """A fresh folder under the session's checkpoint folder that holds intermediate tables.

    A stored table is computed once and survives executors that are lost later. The folder comes
    from ``spark.checkpoint.dir``, else from ``SparkContext.setCheckpointDir``; on a cluster it
    must be storage that every node reaches.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        base = (spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())
        if not base:
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
        self.spark = spark
        self.path = f"{base.rstrip('/')}/{purpose}-{uuid4().hex}"
        self._made: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def new_path(self, name: str) -> str:
        self._count += 1
        return f"{self.path}/{self._count:03d}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table once and return it as read back."""
        path = self.new_path(name)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = stored, path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace stored and that no later result reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            made = self._made.pop(id(table), None)
            if made:
                target = jvm.org.apache.hadoop.fs.Path(made[1])
                target.getFileSystem(conf).delete(target, True)
