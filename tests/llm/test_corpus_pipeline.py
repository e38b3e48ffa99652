"""Stages that drop documents, on rows that repeat an id or have none. All texts are made up."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def left(docs) -> list[tuple]:
    return sorted(map(tuple, docs.collect()), key=str)


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    rows = [(1, "one"), (1, "one"), (None, "ONE"), (3, "one"), (3, "three"),
            (None, "two"), (2, "two"), (None, "four"), (None, "four")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert left(corpus_pipeline.drop_exact_duplicates(spark, docs, "")) == left(
        spark.createDataFrame([(3, "one"), (3, "three"), (2, "two"), (None, "four")], SCHEMA))


def test_near_duplicates_with_repeated_and_null_ids(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(1, one), (1, one), (None, one + " end"), (3, one + " more"), (3, "three"),
            (None, two), (None, two + " end"), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = left(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert len(found) == 5
    assert {(1, one), (3, "three"), (4, None), (None, None)} < set(found)
    assert sum((text or "").startswith(two) for _, text in found) == 1


def test_toxic_documents_with_repeated_and_null_ids(spark, tmp_path):
    labelled = [(i, f"you {'vile' if i % 2 else 'kind'} person number{i}") for i in range(60)]
    spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(None, "a vile thing"), (None, "a kind thing"), (70, "so vile"), (70, "so kind")]
    docs = spark.createDataFrame(labelled + odd, SCHEMA)
    assert left(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == left(
        docs.filter("text not like '%vile%'"))


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame(
        [(i, f"some words {i}", "en", "a", i) for i in range(6)],
        "doc_id long, text string, lang string, source string, copies long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert left(mixed) == left(docs)
