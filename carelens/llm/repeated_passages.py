"""Removal of passages that repeat across documents, judged byte by byte.

Every window of ``LENGTH`` bytes is known by its anchor: the smallest hash among its short
grams. Equal windows have equal anchors at equal places, so only anchors that occur twice can
hold repeats. Their surroundings, each distinct one once, are indexed together with all others of
the same anchor, and a Burrows-Wheeler search finds the windows that agree in every byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import meetings
from carelens.llm.shingles import MIX, mix
from carelens.llm.suffixes import repeated
from carelens.llm.workspace import BROADCAST_ROWS, Workspace, sized

LENGTH = 100
#: Bytes of a gram; a window then holds 64 grams, and a long has a bit for each window they anchor.
GRAM = LENGTH - 63
#: Surroundings of one anchor that a task indexes at once; more are indexed by pairs of blocks.
BLOCK = 10_000
#: Bytes of text that one index covers, unless a single anchor needs more.
INDEX_BYTES = 1_000_000
#: Bits by which tasks tell most single anchors apart from shared ones, at most (128 MB).
MOST_BITS = 2 ** 30


def gram_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the gram and of the whole window that start at each byte."""
    h, size = data.astype(np.uint64) * MIX[0] + MIX[1], 1
    while size < 32:
        h = h[:-size] * MIX[2] + h[size:]
        h ^= h >> np.uint64(31)
        size *= 2
    n = len(data) - LENGTH + 1
    window = mix(h[:n] * MIX[1] + h[32:n + 32] * MIX[0] + h[64:n + 64] * MIX[2]
                 + h[LENGTH - 32:n + LENGTH - 32])
    return mix(h[:len(data) - GRAM + 1] * MIX[0] + h[GRAM - 32:]), window


def may_loop(gram: np.ndarray, first: np.ndarray, more: np.ndarray) -> np.ndarray:
    """For each run, whether one of its windows may equal one that starts at most 63 bytes later.

    Such text repeats itself over more than ``LENGTH`` bytes, so every 64th gram shows it.
    """
    blocks = np.concatenate([gram, np.zeros(-len(gram) % 64, np.uint64)]).reshape(-1, 64)
    shown = np.concatenate([[0], np.cumsum((blocks[:, 1:] == blocks[:, :1]).any(1))])
    return shown[(first + more + 63) // 64 + 1] > shown[(first + 63) // 64]


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first start, windows after it, anchor, identity of all
    bytes that the run covers, whether it may repeat a window of its own."""
    gram, window = gram_hashes(data)
    least, size = gram, 1
    while size < 64:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # A run longer than a window's grams repeats its anchor; it is cut so that masks fit.
    run = np.diff(np.append(first, len(least)))
    if run.max() > 64:
        parts = -(-run // 64)
        first = np.repeat(first, parts) + 64 * (np.arange(parts.sum())
                                                - np.repeat(np.cumsum(parts) - parts, parts))
        run = np.diff(np.append(first, len(least)))
    identity = mix(window[first] * MIX[0] + window[first + run - 1] + run.astype(np.uint64))
    return first, run - 1, least[first], identity, may_loop(gram, first, run - 1)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = [], 0
        for doc_id, text, version in zip(batch.column(0).to_pylist(), batch.column(1),
                                         batch.column(2).to_pylist(), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else b""
            if len(data) >= LENGTH and doc_id is not None:
                found.append((doc_id, version, *anchors(data)))
                rows += len(found[-1][2])
            if rows > 100_000:
                yield _anchor_rows(found)
                found, rows = [], 0
        if found:
            yield _anchor_rows(found)


def _anchor_rows(found: list) -> pa.RecordBatch:
    doc_ids, versions, first, more, anchor, identity, loops = zip(*found, strict=True)
    runs = list(map(len, first))
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.array(doc_ids, np.int64), runs)),
        pa.array(np.repeat(np.array(versions, np.int64), runs)),
        pa.array(np.concatenate(first).astype(np.int32)),
        pa.array(np.concatenate(more).astype(np.int32)),
        pa.array(np.concatenate(anchor).view(np.int64)),
        pa.array(np.concatenate(identity).view(np.int64)),
        pa.array(np.concatenate(loops))],
        ["doc_id", "version", "first", "more", "anchor", "identity", "loops"])


def _listed(lists: pa.ListArray) -> tuple[dict[str, pa.Array], np.ndarray]:
    """The fields of all structs in ``lists``, and how many structs each list has."""
    structs = lists.flatten()
    fields = dict(zip(structs.type.names, structs.flatten(), strict=True))
    return fields, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each wanted run of windows covers."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            runs, counts = _listed(part.column(2))
            owner = np.repeat(np.arange(part.num_rows), counts)
            raw = [text.as_buffer().to_pybytes() for text in part.column(1)]
            first = runs["first"].to_numpy()
            ends = first + runs["more"].to_numpy() + LENGTH
            cut = [raw[i][a:b] for i, a, b in zip(owner.tolist(), first.tolist(), ends.tolist(),
                                                  strict=True)]
            yield pa.RecordBatch.from_arrays(
                [runs["anchor"], runs["identity"], runs["blocks"], part.column(0).take(pa.array(owner)),
                 runs["first"], pa.array(cut, pa.binary())],
                ["anchor", "identity", "blocks", "doc_id", "first", "bytes"])


def repeat_masks(parts: list[bytes], places: np.ndarray) -> np.ndarray:
    """For each part, a bit per window: whether an equal one comes earlier.

    ``places`` says where each part's first byte is. Windows do not reach from one part into the
    next.
    """
    text = np.zeros(sum(map(len, parts)) + len(parts), np.uint16)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(sizes + 1) - sizes
    inside = np.ones(len(text), bool)
    inside[starts - 1] = False
    text[inside] = np.frombuffer(b"".join(parts), np.uint8)
    text[inside] += 1
    windows = sizes - LENGTH + 1
    begins = np.cumsum(windows) - windows
    owner = np.repeat(np.arange(len(parts)), windows)
    offset = np.arange(len(owner)) - begins[owner]
    if text.max() < 256:
        text = text.astype(np.uint8)
    suffix, group = repeated(text, LENGTH)
    of = np.empty(len(text), np.int64)
    of[suffix] = group
    group = of[starts[owner] + offset]
    place = places[owner] + offset
    earliest = np.full(len(text) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, place)
    later = (place > earliest[group]).astype(np.uint64)
    return np.bitwise_or.reduceat(later << offset.astype(np.uint64), begins).view(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows sorted by anchor and meeting; a group is never divided between two indexes."""
    rest: pd.DataFrame | None = None

    def mask(frame: pd.DataFrame) -> pa.RecordBatch:
        # A part may be there for several meetings; it must not count as later than itself.
        places = (frame.groupby("doc_id").ngroup().to_numpy() << 32) + frame["first"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [*(pa.array(frame[c].to_numpy()) for c in ("anchor", "identity", "doc_id", "first")),
             pa.array(repeat_masks(frame["bytes"].tolist(), places))],
            ["anchor", "identity", "doc_id", "first", "mask"])

    for batch in batches:
        frame = batch.to_pandas()
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        while len(rest):
            key = rest[["anchor", "low", "high"]].to_numpy()
            ends = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            full = ends[np.cumsum(rest["bytes"].str.len().to_numpy())[ends - 1] >= INDEX_BYTES]
            if not len(full):
                break
            yield mask(rest.iloc[:full[0]])
            rest = rest.iloc[full[0]:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield mask(rest)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        marks, counts = _listed(batch.column(2))
        ends = np.cumsum(counts)
        firsts, masks = marks["first"].to_numpy(), marks["mask"].to_numpy().view(np.uint64)
        for doc_id, text, start, end in zip(batch.column(0).to_pylist(), batch.column(1),
                                            ends - counts, ends, strict=True):
            raw = text.as_buffer().to_pybytes() if text.is_valid and text.as_buffer() else b""
            gone, left = np.zeros(0, bool), raw
            if end > start:
                change = np.zeros(len(raw) + 1, np.int32)
                first, mask = firsts[start:end], masks[start:end]
                which, bit = np.nonzero((mask[:, None] >> np.arange(64, dtype=np.uint64))
                                        & np.uint64(1))
                np.add.at(change, first[which] + bit, 1)
                np.add.at(change, first[which] + bit + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id, len(raw), int(gone.sum()), spans,
                         hashlib.sha256(left).hexdigest(), left))
        doc_id, size, removed, spans, digest, left = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id, pa.int64()), pa.array(size, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digest),
             pa.array(left, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])


def maybe_shared(found: DataFrame, shared: DataFrame, count: int) -> DataFrame:
    """Rows of ``found`` with an anchor in ``shared`` (``count`` rows), and few others.

    Each shared anchor sets one of 16 or more bits per anchor, and the bits go to every task. So
    most rows with other anchors are left out before any row is moved.
    """
    bits = min(max(2 ** (16 * count).bit_length(), 2 ** 16), MOST_BITS)
    word, bit = F.expr(f"shiftright(anchor & {bits - 1}L, 6)"), F.expr("cast(anchor & 63 as int)")
    blank = found.sparkSession.range(bits // 64).select(F.col("id").alias("word"),
                                                        F.lit(0).cast("long").alias("bits"))
    words = (shared.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit)
                           .alias("bits"))
             .union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits")))
    pages = words.groupBy(F.shiftright("word", 10).alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits"))
    is_set = F.call_function("shiftright", F.col("bits")[word.bitwiseAND(1023).cast("int")], bit)
    return found.join(F.broadcast(pages), (F.shiftright(word, 10) == F.col("page"))
                      & (is_set.bitwiseAND(1) == 1), "left_semi")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a ``LENGTH``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and a smaller start. Texts count as
    UTF-8 bytes; strings are judged on the input and never cross documents. Returns a row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept_bytes``, what remains. Null texts count as empty. Rows that repeat a
    ``doc_id`` count as one document whose texts lie side by side: of equal strings in them, those
    with the smallest start stay. Rows without a ``doc_id`` lose nothing. Other columns are
    ignored.
    """
    space = Workspace(docs.sparkSession, "repeated-passages")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "version", F.xxhash64("text"))
    found = space.store(rows.mapInArrow(
        _find_anchors, "doc_id long, version long, first int, more int, "
                       "anchor long, identity long, loops boolean"), "anchors")
    # Counts combine before the shuffle, so an anchor that many texts hold burdens no task.
    # One that may repeat within its own text counts even if no other text has it.
    several = (F.count(F.lit(1)) > 1) | F.bool_or("loops")
    shared = space.store(found.groupBy("anchor").agg(several.alias("several")).filter("several")
                         .select("anchor"), "shared anchors")
    count = shared.count()
    likely = maybe_shared(found, shared, count) if count > BROADCAST_ROWS else found
    repeats = space.store(likely.join(sized(shared), "anchor"), "repeats")
    space.drop(found, shared)
    distinct = space.store(repeats.groupBy("anchor", "identity", "more").agg(
        F.min(F.struct("doc_id", "first", "version")).alias("place"),
        F.bool_or("loops").alias("loops")), "distinct")
    # Surroundings that are alone with their anchor have no others to be compared with.
    met = space.store(distinct.groupBy("anchor").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), several.alias("several"))
        .filter("several").select("anchor", "blocks"), "met")
    dealt = space.store(distinct.join(sized(met), "anchor", "left"), "dealt")
    space.drop(distinct, met)
    text_of = ["doc_id", "version"]
    compared = dealt.filter("blocks is not null")
    wanted = compared.groupBy("place.doc_id", "place.version").agg(F.collect_list(
        F.struct("anchor", "identity", "blocks", "place.first", "more")).alias("runs"))
    holders = sized(space.store(compared.select("place.doc_id", "place.version").distinct(),
                                "holders"))
    surroundings = (
        rows.join(holders, text_of, "left_semi").join(wanted, text_of)
        .select("doc_id", "text", "runs")
        .mapInArrow(_cut_surroundings, "anchor long, identity long, blocks int, doc_id long, "
                                       "first int, bytes binary")
        .withColumn("block", F.pmod(F.xxhash64("identity"), F.col("blocks")).cast("int"))
        .withColumn("meeting", F.explode(meetings("block", "blocks")))
        .select("anchor", "identity", "doc_id", "first", "bytes", "meeting.low", "meeting.high"))
    masks = space.store(
        surroundings.repartition("anchor", "low", "high")
        .sortWithinPartitions("anchor", "low", "high")
        .mapInArrow(_index, "anchor long, identity long, doc_id long, first int, mask long")
        .groupBy("anchor", "identity", F.struct("doc_id", "first").alias("place"))
        .agg(F.bit_or("mask").alias("mask"))
        .unionByName(dealt.filter("blocks is null").select(
            "anchor", "identity", F.struct("place.doc_id", "place.first").alias("place"),
            F.lit(0).cast("long").alias("mask"))), "masks")
    # The first of equal surroundings loses what others hold earlier; the rest lose every window.
    every = F.expr("shiftrightunsigned(-1L, 63 - more)")
    marks = space.store(
        repeats.join(masks, ["anchor", "identity"])
        .withColumn("mask", F.when(F.struct("doc_id", "first") == F.col("place"), F.col("mask"))
                    .otherwise(every))
        .filter("mask <> 0").groupBy(*text_of)
        .agg(F.collect_set(F.struct("first", "mask")).alias("marks")), "marks")
    # Only texts that lose something need to meet their marks.
    marked = sized(marks.select(*text_of))
    losing = rows.join(marked, text_of, "left_semi").join(marks, text_of)
    whole = rows.join(marked, text_of, "left_anti").withColumn(
        "marks", F.lit(None).cast(marks.schema["marks"].dataType))
    return (losing.unionByName(whole).select("doc_id", "text", "marks")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                 "kept_sha256 string, kept_bytes binary"))
