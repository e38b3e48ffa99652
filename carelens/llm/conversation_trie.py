"""Prefix trie of conversations from vertical bitmaps.

Conversations are dealt to shards of consecutive ids. A shard indexes every (position, turn) as a
bitset of the conversations that have this turn there. Depth first, a prefix's bitset is
intersected with the postings of the next position: each non-empty intersection is a child, its
bits are the child's conversations. Shards name a prefix by a digest of its turns, so the parts of
one prefix are added up afterwards, however many conversations share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.workspace import Workspace

#: A shard is closed at so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 200_000
#: Characters between words: the space and the five control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"
ROOT = b""
PARTS = ("prefix binary, parent binary, depth long, tokens long, conv_id long, n_convs long, "
         "ends array<long>")


class Shard:
    """Conversations in ascending order of id, as bits 0, 1, ... of the postings."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.size = 0
        self.tokens: dict[bytes, int] = {}

    def add(self, conv_id: int, turns: list[bytes]) -> None:
        self.ids.append(conv_id)
        self.turns.append(turns)
        self.size += len(turns)

    def nodes(self) -> Iterator[tuple]:
        """Rows of ``PARTS`` for every prefix, parents before their children."""
        postings: dict[tuple[int, bytes], int] = {}
        ended: dict[int, int] = {}
        for bit, turns in enumerate(self.turns):
            ended[len(turns)] = ended.get(len(turns), 0) | 1 << bit
            for at, turn in enumerate(turns):
                postings[at, turn] = postings.get((at, turn), 0) | 1 << bit
        stack = [(ROOT, None, 0, 0, (1 << len(self.ids)) - 1)]
        while stack:
            prefix, parent, depth, tokens, members = stack.pop()
            ends = members & ended.get(depth, 0)
            yield (prefix, parent, depth, tokens, self.ids[_lowest(members)], members.bit_count(),
                   [self.ids[bit] for bit in _bits(ends)])
            left = members ^ ends
            while left:
                turn = self.turns[_lowest(left)][depth]
                child = members & postings[depth, turn]
                left &= ~child
                name = hashlib.blake2b(prefix + turn, digest_size=16).digest()
                stack.append((name, prefix, depth + 1, self.tokens[turn], child))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard, from turns sorted by conversation and position."""
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    names = [column.split()[0] for column in PARTS.split(", ")]

    def rows() -> Iterator[tuple]:
        shard, current, turns = Shard(), None, None
        for batch in batches:
            for conv_id, turn, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns is None or conv_id != current:
                    if turns is not None:
                        shard.add(current, turns)
                    if len(shard.ids) >= SHARD_CONVERSATIONS or shard.size >= SHARD_TURNS:
                        yield from shard.nodes()
                        shard = Shard()
                    current, turns = conv_id, []
                if turn is not None:
                    turns.append(turn)
                    shard.tokens[turn] = tokens
        if turns is not None:
            shard.add(current, turns)
            yield from shard.nodes()

    some = []
    for row in rows():
        some.append(row)
        if len(some) == 10_000:
            yield _batch(some, types, names)
            some = []
    if some:
        yield _batch(some, types, names)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row per prefix: ``prefix`` and ``parent`` (their names), ``depth``,
    ``conv_id`` (its smallest conversation), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``. ``ends`` lists the conversations that end at a prefix:
    ``prefix``, ``first`` and ``ends`` (ascending ids, the smallest in ``first``), a row per shard,
    whose ranges of ids do not overlap."""

    nodes: DataFrame
    ends: DataFrame


def _turn_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns as digests with their number of words; texts stay where they are read."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"), role.alias("role"),
        F.substring(text, 1, 200).alias("start"))
    if conversations is not None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in rows.dtypes if c != "conv_id"]
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), *nothing))
    return rows.filter("conv_id is not null")


def _add_up(space: Workspace, shared: DataFrame) -> DataFrame:
    """``prefix`` with ``n_leaves`` and ``saved_tokens`` summed over each subtree.

    Every turn doubles the depth that the sums reach down, and how far up a row's ``above`` is.
    """
    sums = space.store(shared, "subtrees")
    while True:
        below = sums.filter("above is not null").groupBy(F.col("above").alias("prefix")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        higher = sums.select(F.col("prefix").alias("above"), F.col("above").alias("next"))
        further = space.store(
            sums.join(below, "prefix", "left").join(higher, "above", "left").select(
                "prefix", F.col("next").alias("above"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")),
            "subtrees")
        space.drop(sums)
        sums = further
        if sums.filter("above is not null").isEmpty():
            return sums.drop("above")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all prefixes of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns follow
    ``turn``, null first, then ``role`` and the beginning of ``text``. Null roles and texts count as
    empty. ``conversations`` may name more ``conv_id`` values, so that those without turns count.
    Repeated rows are turns of their own, rows without a ``conv_id`` belong to no conversation,
    other columns are ignored, and empty tables give no nodes. A task holds the digests of one
    conversation's turns, not its texts.

    ``saved_tokens`` of a prefix adds up, over its subtree, the words of each node's last turn times
    its conversations but one: what need not be read again. Children of a prefix that many
    conversations share are counted before they are shuffled.
    """
    space = Workspace(turns.sparkSession, "trie")
    tasks = int(space.spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (_turn_rows(turns, conversations).repartitionByRange(tasks, "conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "start",
                                     "digest").select("conv_id", "digest", "tokens"))
    parts = space.store(ordered.mapInArrow(_parts, PARTS), "parts")
    nodes = space.store(parts.groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("tokens").alias("tokens"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs")), "nodes")
    # Below a prefix of a single conversation there is one leaf and nothing to save, so sums are
    # only needed for shared prefixes. The root counts as shared.
    is_shared = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("prefix")).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.count_if(F.col("n_convs") == 1).alias("single_children"))
    known = space.store(nodes.join(children, "prefix", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "children")
    shared = known.filter(is_shared)
    sums = _add_up(space, shared.select(
        "prefix", F.col("parent").alias("above"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("single_children")).cast("long")
        .alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")))
    parents = shared.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("above_conv"))
    # A parent that is not shared has the same single conversation.
    table = known.join(sums, "prefix", "left").join(parents, "parent", "left").select(
        "prefix", "parent", "depth", "conv_id",
        F.when(F.col("depth") > 0, F.coalesce("above_conv", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    ends = parts.filter(F.size("ends") > 0).select(
        "prefix", F.col("ends")[0].alias("first"), "ends")
    return Trie(table, ends)


def end_digests(trie: Trie) -> DataFrame:
    """``prefix`` and ``ends_sha256``: the digest of the ids, joined by commas, of the conversations
    that end there; prefixes where none ends are left out. Ids are read as a stream, so a prefix
    may end any number of conversations."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, state, done = None, None, []
        for batch in batches:
            for name, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                told = ",".join(map(str, ids)).encode()
                if name == prefix:
                    state.update(b"," + told)
                    continue
                if state:
                    done.append((prefix, state.hexdigest()))
                prefix, state = name, hashlib.sha256(told)
            if done:
                yield _batch(done, [pa.binary(), pa.string()], ["prefix", "ends_sha256"])
                done = []
        if state:
            yield _batch([(prefix, state.hexdigest())], [pa.binary(), pa.string()],
                         ["prefix", "ends_sha256"])

    tasks = int(trie.ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (trie.ends.repartition(tasks, "prefix").sortWithinPartitions("prefix", "first")
            .select("prefix", "ends").mapInArrow(digest, "prefix binary, ends_sha256 string"))


def trie_table(trie: Trie) -> DataFrame:
    """All nodes with ``ends_sha256``, the digest of no text where no conversation ends."""
    return trie.nodes.join(end_digests(trie), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
