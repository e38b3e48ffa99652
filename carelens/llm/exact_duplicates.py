"""Exact duplicates: equal texts collapse first within each task, then within salted digest
groups, then across salts, and every stage compares whole texts, not only digests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.workspace import Workspace


def sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _keyed(docs: DataFrame, digest: Callable[[bytes], str], with_text: bool) -> DataFrame:
    """doc_id and digest of the normalised text (A-Z lower-cased, null as empty), and the text."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
            digests = pa.array([digest(t.as_buffer() or b"") for t in text], pa.string())
            columns = [batch.column(0), digests] + [text] * with_text
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "text"][:len(columns)])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(key, "doc_id long, digest string" + ", text string" * with_text))


def exact_duplicates(docs: DataFrame, salts: int = 16,
                     digest: Callable[[bytes], str] = sha256) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns a row per document: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of its group),
    ``group_size``, ``kept`` and ``digest`` of the normalised text. Null texts count as empty.
    Rows that repeat a ``doc_id`` stay rows of their own and count in ``group_size``; rows without
    a ``doc_id`` count too and are kept only if no row of their group has one. Other columns are
    ignored. ``salts`` is the number of tasks that a group's distinct senders spread over.
    """
    space = Workspace(docs.sparkSession, "exact-duplicates")
    texts = _keyed(docs, digest, with_text=True)
    salted = (texts.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts))
                            .alias("salt"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = (salted.groupBy("digest", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    by_digest = space.store(groups.drop("text"), "groups")
    clashes = by_digest.groupBy("digest").count().filter("count > 1")
    if clashes.isEmpty():
        members = _keyed(docs, digest, with_text=False).join(by_digest, "digest")
    else:  # different texts share a digest: only the texts themselves tell the groups apart
        members = texts.join(groups, ["digest", "text"])
    return members.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
