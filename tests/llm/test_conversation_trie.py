"""The prefix trie against a plain one. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from carelens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, prefix string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1]))
                    for p in below if p)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        rows.add((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(ids),
                  len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    rows = [(i, at, role, text, "x") for i, turns in conversations.items()
            for at, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return trie.trie_table(trie.conversation_trie(
        spark.createDataFrame(rows, SCHEMA).repartition(5), ids))


def made_up(count: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(4)
    some = [("user", "hi"), ("user", "hello  there\n you"), ("assistant", "hi"), ("", "")]
    found = {3 * i: [draw.choice(some) for _ in range(draw.randint(0, 6))] for i in range(count)}
    return found | {5000 + i: found[30] for i in range(40)} | {9000: [some[0]] * 70, 9001: []}


def test_matches_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 7)
    conversations = made_up(150)
    assert {tuple(r) for r in table(spark, conversations).collect()} == plain_trie(conversations)


def test_order_nulls_and_repeats(spark):
    rows = [(1, 2, "user", "c", "x"), (1, None, "user", "a", "x"), (1, 1, None, None, "x"),
            (2, 0, "user", "a", "x"), (2, 1, "", "", "x"), (2, 5, "user", "c", "x"),
            (2, 5, "user", "c", "x"), (None, 0, "user", "a", "x")]
    found = trie.trie_table(trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    a, c = ("user", "a"), ("user", "c")
    assert {tuple(r) for r in found.collect()} == plain_trie(
        {1: [a, ("", ""), c], 2: [a, ("", ""), c, c]})


def test_without_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.trie_table(trie.conversation_trie(empty)).collect() == []
