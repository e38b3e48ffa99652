"""Packing documents into training sequences with a grouping genetic algorithm.

Pieces of documents are dealt to shards of bounded size. Several islands evolve a packing of each
shard: crossover injects whole well-filled bins of one parent into the other, drops the bins that
then hold duplicates, and places the displaced pieces by best fit. Between epochs every island
receives the elite of its neighbour. Poorly filled bins of all shards are packed again together.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.encoding import encode_batches
from carelens.llm.workspace import Workspace

PIECES_PER_SHARD = 4096
#: Bins filled less than this are opened again and packed together with those of other shards.
WELL_FILLED = 0.97


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each text (null: empty), append ``end_id`` and cut every ``capacity`` ids.

    Rows: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the piece's ids as
    little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in encode_batches(batches, tokenizer_path, end_id):
            rows = [(doc_id, k // step, k // 4, min(step, len(ids) - k) // 4,
                     zlib.crc32(ids[k:k + step]))
                    for doc_id, ids in zip(doc_ids, encoded, strict=True)
                    for k in range(0, len(ids), step)]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    step = 4 * capacity
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], items, capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """Add items, longest first, each to the bin it fills best, else to a new one."""
    rooms = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(rooms, (lengths[item], -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
            bins[k].append(item)
        else:
            room, k = capacity, len(bins)
            bins.append([item])
        insort(rooms, (room - lengths[item], k))
    return bins


def fitness(lengths: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(lengths: list[int], receiver: list[list[int]], giver: list[list[int]],
              capacity: int, rng: np.random.Generator) -> list[list[int]]:
    full = [b for b in giver
            if sum(lengths[i] for i in b) >= WELL_FILLED * capacity and rng.random() < 0.5]
    injected = {i for b in full for i in b}
    kept = [list(b) for b in receiver if injected.isdisjoint(b)]
    placed = injected.union(*kept)
    displaced = [i for i in range(len(lengths)) if i not in placed]
    return best_fit(lengths, displaced, capacity, kept + [list(b) for b in full])


def evolve(lengths: list[int], capacity: int, seed: int, elite: list[list[int]] | None = None,
           population: int = 6, generations: int = 12) -> list[list[int]]:
    """The best packing an island finds; it stops early at the smallest possible number of bins."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    found = [best_fit(lengths, range(len(lengths)), capacity, [])]
    if elite:
        found.append(elite)

    def key(bins: list[list[int]]) -> tuple[int, float]:
        return fitness(lengths, bins, capacity)

    while len(found) < population and min(map(len, found)) > least:
        some = rng.random(len(lengths)) < 0.3
        start = best_fit(lengths, np.flatnonzero(some).tolist(), capacity, [])
        found.append(best_fit(lengths, np.flatnonzero(~some).tolist(), capacity, start))
    for _ in range(generations):
        found.sort(key=key, reverse=True)
        if len(found[0]) <= least:
            break
        a, b = rng.choice(len(found), 2, replace=False)
        child = crossover(lengths, found[max(a, b)], found[min(a, b)], capacity, rng)
        found[-1] = max(child, found[-1], key=key)
    return max(found, key=key)


def _as_bins(numbers) -> list[list[int]] | None:
    if numbers is None:
        return None
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        bins.setdefault(int(number), []).append(item)
    return list(bins.values())


def _epoch(capacity: int, seed: int):
    """Evolve each row's island and return its bin number per piece."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for shard, island, lengths, elite in frame.itertuples(index=False):
                lengths = [int(x) for x in lengths]
                bins = evolve(lengths, capacity, seed + 1000003 * int(shard) + int(island),
                              _as_bins(elite))
                number = np.empty(len(lengths), np.int32)
                for k, items in enumerate(bins):
                    number[items] = k
                rows.append((shard, island, number, len(bins),
                             -(-sum(lengths) // capacity)))
            yield pd.DataFrame(rows, columns=["shard", "island", "bins", "n_bins", "least"])

    return run


def _pack_once(space: Workspace, pieces: DataFrame, shards: int, capacity: int, islands: int,
               epochs: int, seed: int) -> DataFrame:
    """Pack each shard on its own; returns the pieces with ``shard``, ``bin`` and ``offset``."""
    dealt = space.store(
        pieces.withColumn("shard", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(shards)))
        .groupBy("shard").agg(F.collect_list(F.struct(*pieces.columns)).alias("pieces")), "shards")
    tasks = int(space.spark.conf.get("spark.sql.shuffle.partitions"))
    result = "shard long, island int, bins array<int>, n_bins int, least int"
    state = dealt.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))
                         .alias("island"), F.col("pieces.length").alias("lengths"),
                         F.lit(None).cast("array<int>").alias("elite"))
    best = None
    for epoch in range(epochs):
        evolved = space.store(state.repartition(tasks, "shard", "island")
                              .mapInPandas(_epoch(capacity, seed + epoch), result), "epoch")
        best = evolved if best is None else best.unionByName(evolved)
        open_ = evolved.groupBy("shard").agg(
            F.map_from_entries(F.collect_list(F.struct("island", "bins"))).alias("elites"),
            F.min("n_bins").alias("n_bins"), F.max("least").alias("least")).filter(
            "n_bins > least")
        if epoch + 1 == epochs or open_.isEmpty():
            break
        state = (state.drop("elite").join(open_.select("shard", "elites"), "shard")
                 .select("shard", "island", "lengths",
                         F.col("elites")[F.pmod(F.col("island") + 1, F.lit(islands))]
                         .alias("elite")))
    chosen = best.groupBy("shard").agg(F.min_by("bins", F.struct("n_bins", "island"))
                                       .alias("bins"))
    placed = dealt.join(chosen, "shard").select("shard", F.explode(
        F.arrays_zip("pieces", "bins")).alias("x")).select("shard", "x.pieces.*",
                                                           F.col("x.bins").alias("bin"))
    return space.store(placed, "placed")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096,
                   islands: int = 2, epochs: int = 2, seed: int = 7) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` ids as can be found.

    Only documents longer than ``capacity`` are cut. Returns a row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the
    sequence. Null texts count as empty and hold the end id alone; repeated ``doc_id`` values are
    packed as documents of their own; an empty table gives no rows. Other columns are ignored.
    """
    space = Workspace(docs.sparkSession, "packing")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = space.store(cut_pieces(docs, tokenizer_path, end_id, capacity)
                         .withColumn("item", F.monotonically_increasing_id()), "pieces")
    done, shards, turn = [], None, 0
    while True:
        left = -(-pieces.count() // PIECES_PER_SHARD) or 1
        last = shards is not None and left >= shards
        shards = left
        placed = _pack_once(space, pieces, shards, capacity, islands, epochs, seed + turn)
        members = Window.partitionBy("shard", "bin")
        fill = F.sum("length").over(members)
        before = F.coalesce(F.sum("length").over(
            members.orderBy("item").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = placed.select(
            "*", fill.alias("fill"), before.alias("offset"),
            (F.lit(turn) * F.lit(2 ** 56) + F.col("shard") * F.lit(2 ** 24)
             + F.col("bin")).cast("long").alias("sequence_id"))
        if shards == 1 or last:
            done.append(placed)
            break
        done.append(placed.filter(F.col("fill") >= WELL_FILLED * capacity))
        pieces = placed.filter(F.col("fill") < WELL_FILLED * capacity).select(*columns, "item")
        turn += 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*columns, "sequence_id", F.col("offset").cast("long").alias("offset"))
