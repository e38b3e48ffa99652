"""Near-duplicate documents by minhash with tensored banding.

Two small collections of minhash bands give each document ``bands`` keys each; every pair of one
key from either collection forms a table key. ``bands`` squared tables so cost the minhashes of
only twice ``bands`` bands. Documents that share table keys are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import components, forest, meetings
from carelens.llm.encoding import together
from carelens.llm.shingles import MIX, mix, shingle_sets
from carelens.llm.workspace import Workspace, sized

#: A pair of sets at 80 % shares no table key in one of 13,700 cases.
BANDS, ROWS = 10, 2
#: Bytes of text whose shingles a worker holds at once; they take up to 60 times as much memory.
SKETCHED_BYTES = 500_000
#: About so many documents and shingles make up a block; larger groups are compared by blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 750_000


def table_keys(shingles: np.ndarray, offsets: np.ndarray, bands: int = BANDS,
               rows: int = ROWS) -> np.ndarray:
    """``bands`` squared table keys of each non-empty set, from 2 * bands * rows minhashes."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    halves = np.zeros((2, bands, len(starts)), np.uint64)
    for k in range(2 * bands * rows):
        seed = mix(np.array([k + 1], np.uint64) * MIX[0])[0]
        lowest = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
        band = halves[k % 2, k // 2 // rows]
        band[:] = mix(band + lowest + np.uint64(k))
    first, second = np.broadcast_arrays(halves[0][:, None], halves[1][None])
    table = np.arange(bands * bands, dtype=np.uint64).reshape(bands, bands, 1)
    return mix(mix(first + table) + second).reshape(bands * bands, -1).T


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in together(batch.column(1), SKETCHED_BYTES):
                part = batch.slice(first, last - first)
                shingles, offsets = shingle_sets(part.column(1), words)
                sizes = np.diff(offsets)
                full = sizes > 0
                # Two sums over mixed hashes identify a set.
                identity = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((len(sizes), BANDS * BANDS), np.uint64)
                if full.any():
                    starts = offsets[:-1][full]
                    identity[0, full] = np.add.reduceat(mix(shingles), starts)
                    identity[1, full] = np.add.reduceat(mix(shingles ^ MIX[0]), starts)
                    keys[full] = table_keys(shingles, offsets)
                width = np.arange(0, keys.size + 1, BANDS * BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()),
                     pa.array(identity[0].view(np.int64)), pa.array(identity[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(width), pa.array(
                         keys.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def linked_pairs(shingles: np.ndarray, offsets: np.ndarray, percent: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * intersection >= percent * union, from the full sets."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    value, owner = shingles[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    count = np.diff(np.append(new, len(value)))
    common = np.zeros((n, n), np.float32)
    # Shingles of few sets add up pair by pair, those of many as products of 0/1 matrices.
    rare = np.repeat(count, count)
    for lag in range(1, 9):
        pair = np.flatnonzero((rare[lag:] <= 8) & (value[lag:] == value[:-lag]))
        if len(pair):
            cells = owner[pair].astype(np.int64) * n + owner[pair + lag]
            common.ravel()[:] += np.bincount(cells, minlength=n * n).astype(np.float32)
    many = rare > 8
    holder, column = owner[many], np.repeat(np.arange((count > 8).sum()), count[count > 8])
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        start, end = np.searchsorted(column, [at, at + 2048])
        table = np.zeros((n, 2048), np.float32)
        table[holder[start:end], column[start:end] - at] = 1
        common += np.triu(table @ table.T, 1)
    left, right = np.nonzero(common)
    shared = common[left, right].astype(np.int64)
    union = sizes[left] + sizes[right] - shared
    linked = 100 * shared >= percent * union
    return left[linked], right[linked]


def _compare(words: int, percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        shingles, offsets = shingle_sets(pa.array(frame["text"], pa.large_string()), words)
        ids = frame["doc_id"].to_numpy()
        root = forest(len(ids), *linked_pairs(shingles, offsets, percent))
        moved = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return run


def _by_meeting(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The text of each member, once for every pair of blocks in which it is compared.

    Members multiply only after the join, so what goes to every task is as large as counted.
    """
    places = members.select(F.col("node").alias("doc_id"), "root", "block", "blocks")
    return (rows.join(sized(places), "doc_id")
            .select("doc_id", "text", "root", F.explode(meetings("block", "blocks")).alias("meeting"))
            .select("doc_id", "text", "root", "meeting.low", "meeting.high"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by word-shingle sets of ``percent`` Jaccard similarity or more.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is the document itself). Texts
    that are null or hold no word are linked with nothing. Rows that repeat a ``doc_id`` stay
    rows of their own in one component; rows without a ``doc_id`` are left out. Other columns
    are ignored.

    Documents with equal sets count once. Two sets at 80 % share a table key with a probability
    above 99.99 %. Groups of documents chained by table keys are compared completely, so any
    further link within a group is found as well; the largest groups in blocks, pair by pair of
    blocks, each task returning a spanning forest instead of pairs.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(
        "doc_id is not null")
    sketches = space.store(rows.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"),
        "sketches")
    sets = space.store(sketches.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                       .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                       "sets")
    firsts = sketches.join(sized(sets.select("first_id")), F.col("doc_id") == F.col("first_id"),
                           "left_semi").select("doc_id", F.explode("keys").alias("key"))
    shared = space.store(firsts.groupBy("key").agg(F.min("doc_id").alias("least"),
                                                   F.max("doc_id").alias("most"))
                         .filter("least < most").select("key", "least"), "shared keys")
    chained = components(space, firsts.join(sized(shared), "key").select(
        F.col("doc_id").alias("a"), F.col("least").alias("b")))
    weights = chained.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles").distinct(),
                           "node")
    blocks = (weights.groupBy("root").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / F.lit(BLOCK_SHINGLES),
        F.count(F.lit(1)) / F.lit(BLOCK_DOCS))).alias("blocks"))
              .select("root", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks"))
                      .cast("int").alias("blocks")))
    members = space.store(chained.join(blocks, "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "members")
    compared = _by_meeting(rows, members)
    links = compared.groupBy("root", "low", "high").applyInPandas(
        _compare(words, percent), "a long, b long")
    groups = components(space, links)
    by_set = space.store(sets.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("root", "first_id").alias("root")), "groups")
    joined = sketches.drop("keys").join(by_set, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("root", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         (component == F.col("doc_id")).alias("kept"))
