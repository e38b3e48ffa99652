"""How much of the documents a mix uses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.llm import queries
from carelens.llm.mixing import allocate, count_tokens, mix_to_weights


def test_equal_weights_use_every_document_once(spark):
    rows = [(i, "word " * (1 + i % 7), "ab"[i % 2]) for i in range(0, 280)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_to_weights(docs.filter("source = 'a'"), {"source": F.col("source")}, {})
    assert {r["doc_id"]: r["copies"] for r in mixed.collect()} == {i: 1 for i in range(0, 280, 2)}


def test_training_mix_spends_all_tokens(spark, medium_dir):
    """Each leaf may stay below its share by less than its largest document."""
    docs = queries.table(spark, medium_dir, "documents")
    sizes = docs.select("doc_id", count_tokens(F.col("text")).alias("tokens"),
                        *[level.alias(f"level_{name}")
                          for name, level in queries.mix_levels(docs).items()])
    total = sizes.agg(F.sum("tokens")).first()[0]
    slack = sizes.groupBy("level_domain", "level_language", "level_source").agg(
        F.max("tokens").alias("largest")).agg(F.sum("largest")).first()[0]
    used = queries.training_mix(spark, medium_dir).join(sizes, "doc_id").agg(
        F.sum(F.col("copies") * F.col("tokens"))).first()[0]
    assert max(total - slack, total / 2) < used <= total


def shares_by_hand(leaves: dict[tuple, int], budget: float, weights: dict, depth: int = 0) -> dict:
    """Each leaf's share, found by raising one common rate per parent in bisection steps."""
    if depth == len(next(iter(leaves))):
        return {path: min(budget, size) for path, size in leaves.items()}
    children: dict = {}
    for path, size in leaves.items():
        children.setdefault(path[depth], {})[path] = size
    room = {name: sum(child.values()) for name, child in children.items()}
    low, high = 0.0, 1e9
    for _ in range(200):
        rate = (low + high) / 2
        spent = sum(min(room[n], rate * weights.get(n, 1.0)) for n in children)
        low, high = (rate, high) if spent < budget else (low, rate)
    return {path: share for name, child in children.items()
            for path, share in shares_by_hand(
                child, min(room[name], high * weights.get(name, 1.0)), weights, depth + 1).items()}


def test_shares_equal_those_found_by_hand(spark):
    sizes = {("web", "en", "a"): 900, ("web", "en", "b"): 40, ("web", "de", "a"): 10,
             ("book", "en", "c"): 300, ("book", "fr", "c"): 5, ("chat", "de", "d"): 70}
    weights = {"web": 1.0, "book": 3.0, "chat": 2.0, "en": 2.0, "de": 1.0, "fr": 4.0, "b": 5.0}
    leaves = spark.createDataFrame([(*path, size) for path, size in sizes.items()],
                                   "domain string, language string, source string, capacity long")
    levels = ["domain", "language", "source"]
    for budget in (30.0, 400.0, 1000.0, 1325.0, 5000.0):
        found = {tuple(r[level] for level in levels): r["share"]
                 for r in allocate(leaves, levels, budget, dict.fromkeys(levels, weights)).collect()}
        assert found == pytest.approx(shares_by_hand(sizes, budget, weights), abs=1e-6)


def test_rows_without_ids_are_chosen_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"four words in number{i}") for i in range(20)],
                                 "doc_id long, text string")
    mixed = mix_to_weights(docs, {"kind": F.lit("x")}, {}, fraction=0.5)
    assert mixed.count() == 10


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame(
        [(1, "one", 7, "p", None), (2, None, None, "q", 3), (3, "", 5, None, 4)],
        "doc_id long, text string, copies long, _place string, _level_0 long")
    mixed = mix_to_weights(docs, {"kind": F.col("_place")}, {}, count_name="times")
    assert mixed.columns == [*docs.columns, "times"]
    assert {r["doc_id"]: r["copies"] for r in mixed.collect()}[1] == 7
    assert mix_to_weights(docs, {"kind": F.col("_place")}, {}).columns == [
        "doc_id", "text", "_place", "_level_0", "copies"]


def test_no_documents_give_no_rows(spark, no_documents):
    assert mix_to_weights(no_documents, {"source": F.col("source")}, {}).count() == 0
