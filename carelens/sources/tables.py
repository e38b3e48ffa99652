"""Publishing tables and locating the shared work area.

Tables are Parquet folders, and nothing here deletes or overwrites a folder that already
exists: ``publish_table`` writes a new folder, ``VersionedTable`` keeps each rebuild (a full
refresh of a dimension or mart, or a merged fact) as a new numbered version and reads the newest
committed one, and ``PartitionedVersionedTable`` keeps versions holding only the partitions
they rewrote. Replacing a table therefore means committing a newer version; readers never see a
half-written one, and a retried write goes to a fresh attempt folder. Removing old versions
is left to the storage's retention policy.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


#: Hashed keys are random hexadecimal text: this codec halves them, Spark's default keeps them whole.
CODEC = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    This is the session's checkpoint folder (``spark.checkpoint.dir`` or one set on the
    context); it must live on shared storage so that any executor can read what another wrote.
    Without one, the session's warehouse folder is used.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder (shared storage) so later
    actions read it instead of recomputing its lineage. Without one, ``df`` is stored in the
    shared folder instead."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            return stash(spark, df, "lineage")
        spark.sparkContext.setCheckpointDir(named)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, uniquely named folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/carelens/{label}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                  sort_within: Iterable[str] = ()) -> str:
    """Write ``df`` as a new Parquet table at ``path``; fails if ``path`` already exists."""
    sort_within = list(sort_within)
    partition_by = list(partition_by)
    out = df.sortWithinPartitions(*partition_by, *sort_within) if sort_within else df
    writer = out.write.mode("errorifexists").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as temporary view ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in the same run."""
    _, fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def fresh_path(spark: SparkSession, path: str) -> str:
    """``path`` if nothing is there yet, else a sibling attempt folder with a unique suffix."""
    return path if not path_exists(spark, path) else f"{path}-{uuid.uuid4().hex[:8]}"


def _version_folders(spark: SparkSession, root: str, pattern) -> list[tuple[int, str]]:
    """(version number, folder path) of version folders under ``root``, ascending."""
    _, fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = pattern.match(status.getPath().getName())
        if m and status.isDirectory():
            out.append((int(m.group(1)), status.getPath().toString()))
    return sorted(out)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a progress marker) at ``path``, replacing it."""
    _, fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by ``write_marker``; None if it does not exist."""
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class VersionedTable:
    """A table kept as numbered, immutable versions under one root folder.

    Version ``n`` lives in ``root/v=<n>`` (or an attempt folder ``root/v=<n>-<suffix>`` when
    an earlier, uncommitted attempt left files there); it counts as committed once Spark's
    commit protocol has written its ``_SUCCESS`` file. Readers take the newest committed version.
    """

    _VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def _committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for number, folder in _version_folders(self.spark, self.root, self._VERSION):
            if number not in out and path_exists(self.spark, f"{folder}/_SUCCESS"):
                out[number] = folder
        return out

    def committed_versions(self) -> list[int]:
        return sorted(self._committed())

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def read_all(self) -> DataFrame | None:
        """Rows of every committed version together (for append-only tables such as a
        quarantine written once per batch), or None when there is none."""
        folders = [folder for _, folder in sorted(self._committed().items())]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given (or newest committed) version, or None when there is none."""
        committed = self._committed()
        version = max(committed) if version is None and committed else version
        if version is None or version not in committed:
            return None
        return self.spark.read.parquet(committed[version])

    def write(self, df: DataFrame, version: int | None = None,
              partition_by: Iterable[str] = ()) -> int:
        """Write ``df`` as ``version`` (default: next number) and return the version written.
        A version that is already committed is left as it is."""
        if version is None:
            folders = _version_folders(self.spark, self.root, self._VERSION)
            version = folders[-1][0] + 1 if folders else 0
        elif version in self._committed():
            return version
        publish_table(df, fresh_path(self.spark, self.version_path(version)), partition_by)
        return version


def stash(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back.

    Used to cut a long lineage that several later steps reuse: each reuse reads the stored
    table instead of recomputing it, and a lost executor only costs re-reading files.
    """
    path = publish_table(df, f"{new_run_dir(spark, label)}/{label}")
    return spark.read.parquet(path)


def table_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the table ``name`` built from ``data_dir`` is kept: the same place for every run."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/carelens/tables/{source}/{name}"


def replace_table(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the newest version of the table ``name`` built from ``data_dir``.

    Every build of one data folder finds the same table, so a rerun replaces the previous result
    for later readers while those still reading the older version are not disturbed.
    """
    table = VersionedTable(spark, table_root(spark, data_dir, name))
    return table.read(table.write(df))


class PartitionedVersionedTable:
    """A partitioned table whose versions rewrite only the partitions that changed.

    Version ``n`` lives in ``root/v=<n>`` and holds just the partitions it rewrote; it counts
    once its ``_COMMITTED`` marker exists (written after all its data). The current table is,
    for every partition, the copy in the newest committed version that holds it. A version
    marked ``full`` replaces the whole table. A partition that a version empties is written as
    a zero-row file, so the older copy stops counting. Readers therefore never see a half-written
    version, and earlier versions stay readable as they were.

    With ``carried`` columns, only these are moved when a version is written; ``derive`` then makes
    the stored row from them and the partition column, so that columns which follow from others are
    neither shuffled nor sorted.
    """

    COMMIT_MARKER = "_COMMITTED"
    _VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")

    def __init__(self, spark: SparkSession, root: str, partition_col: str, partition_expr,
                 carried: Iterable[str] = (),
                 derive: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self.partition_expr = partition_expr
        self.carried = tuple(carried)
        self.derive = derive

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def _committed(self) -> dict[int, tuple[str, str]]:
        """version -> (folder, marker text) of committed versions."""
        out: dict[int, tuple[str, str]] = {}
        for number, folder in _version_folders(self.spark, self.root, self._VERSION):
            if number in out:
                continue
            marker = read_marker(self.spark, f"{folder}/{self.COMMIT_MARKER}")
            if marker is not None:
                out[number] = (folder, marker.strip())
        return out

    def committed_versions(self) -> list[tuple[int, str]]:
        """(version, marker text) of committed versions, ascending."""
        return [(v, kind) for v, (_, kind) in sorted(self._committed().items())]

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1][0] if versions else None

    def _dir_name(self, value) -> str:
        text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        return f"{self.partition_col}={text}"

    def _partition_dirs(self, folder: str) -> list[str]:
        _, fs, hpath = _fs(self.spark, folder)
        prefix = f"{self.partition_col}="
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                      if s.isDirectory() and s.getPath().getName().startswith(prefix))

    def _layout_paths(self, upto: int | None = None) -> dict[str, tuple[int, str]]:
        current: dict[str, tuple[int, str]] = {}
        for version, (folder, kind) in sorted(self._committed().items()):
            if upto is not None and version > upto:
                break
            if kind == "full":
                current = {}
            for part in self._partition_dirs(folder):
                current[part] = (version, f"{folder}/{part}")
        return current

    def layout(self, upto: int | None = None) -> dict[str, int]:
        """Partition folder name -> version holding its current copy (bounded by partitions)."""
        return {part: v for part, (v, _) in self._layout_paths(upto).items()}

    def read(self, upto: int | None = None) -> DataFrame | None:
        """The table as of the newest committed version (or ``upto``), with its partition
        column; None when no committed version holds any partition."""
        return self._read_parts(self._layout_paths(upto))

    def _read_parts(self, parts: dict[str, tuple[int, str]]) -> DataFrame | None:
        if not parts:
            return None
        paths = [path for _, (_, path) in sorted(parts.items())]
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("v")

    def differing(self, since: int | None) -> tuple[DataFrame | None, DataFrame, DataFrame | None]:
        """Partitions rewritten after version ``since``, as they were then and as they are now, and
        the partitions that both versions share. ``since`` None stands for no table."""
        now = self._layout_paths()
        then = {} if since is None else self._layout_paths(since)
        shared = {part: at for part, at in now.items() if then.get(part) == at}
        old, new = ({part: at for part, at in layout.items() if part not in shared}
                    for layout in (then, now))
        current = self._read_parts(new)
        if current is None:  # nothing was rewritten
            current = self._read_parts(now).limit(0)
        return self._read_parts(old), current, self._read_parts(shared)

    def next_version(self) -> int:
        """One above every version folder present, committed or not, so an abandoned attempt
        is never reused."""
        folders = _version_folders(self.spark, self.root, self._VERSION)
        return folders[-1][0] + 1 if folders else 0

    def write(self, rows: DataFrame, version: int, emptied: Iterable = (),
              full: bool = False, touched: Iterable | None = None) -> int:
        """Write ``rows`` (without the partition column) as ``version``: the partitions they
        fall in, zero-row copies of the ``emptied`` partition values (plus every ``touched``
        value that received no rows), then the commit marker. A version that is already
        committed is left as it is."""
        if version in self._committed():
            return version
        path = fresh_path(self.spark, self.version_path(version))
        # rebalance lets adaptive execution size the write tasks: small partitions are
        # combined into few files and a very large one is split across tasks
        moved = rows.select(*self.carried) if self.carried else rows
        dealt = moved.withColumn(self.partition_col, self.partition_expr).hint(
            "rebalance", self.partition_col).sortWithinPartitions(self.partition_col)
        stored = self.derive(dealt) if self.derive else dealt
        stored.write.mode(
            "errorifexists").option("compression", CODEC).partitionBy(
            self.partition_col).parquet(path)
        if touched is not None:
            written = set(self._partition_dirs(path))
            emptied = [*emptied, *[v for v in touched if self._dir_name(v) not in written]]
        empty = stored.drop(self.partition_col).limit(0)
        for value in dict.fromkeys(emptied):
            empty.write.mode("errorifexists").parquet(f"{path}/{self._dir_name(value)}")
        write_marker(self.spark, f"{path}/{self.COMMIT_MARKER}", "full" if full else "delta")
        return version
