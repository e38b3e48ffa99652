"""Operators against plain versions, over a whole small data folder and over odd rows."""

from __future__ import annotations

import functools
import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import brute
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import near_duplicates as near_module
from carelens.llm import queries
from carelens.llm import repeated_passages as passages_module
from carelens.llm.exact_duplicates import exact_duplicates
from carelens.llm.near_duplicates import near_duplicates
from carelens.llm.near_vectors import near_vectors
from carelens.llm.packing import pack_documents
from carelens.llm.repeated_passages import remove_repeated_passages
from carelens.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return {r["doc_id"]: r["text"] for r in queries.table(spark, medium_dir, "documents").collect()}


load_tokenizer = functools.cache(Tokenizer.from_file)


def encoded(tokenizer_path: str, text: str | None, end_id: int) -> np.ndarray:
    ids = load_tokenizer(tokenizer_path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4")


def test_near_vectors(spark, medium_dir):
    rows = queries.table(spark, medium_dir, "embeddings")
    expected = brute.near_vectors([(r["vec_id"], r["label"], r["embedding"])
                                   for r in rows.collect()], 0.98)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows).collect()}
    assert found == expected


def test_near_vectors_of_dense_groups_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    rows = [(i, int(i % 2), (centre + rng.normal(scale=0.14, size=16)).tolist())
            for i in range(2500)]
    rows += [(i, 0, rows[0][2]) for i in range(2500, 2600)]
    rows += [(3000, None, rows[0][2]), (3001, 0, None), (3002, 0, []), (3003, 0, [0.0] * 16),
             (3004, 0, [float("nan")] * 16), (3005, 0, [None] + [1.0] * 15),
             (3006, 0, [float("inf")] * 16), (3007, 0, [1e-300] * 16), (3008, 0, [1e300] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    scaled = [(i, y, [v / max(map(abs, x)) for v in x] if i >= 3007 else x) for i, y, x in rows]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}
    assert found == brute.near_vectors(scaled, 0.98)
    assert near_vectors(df.limit(0)).count() == 0


def test_near_duplicates(spark, medium_dir, texts):
    expected = brute.near_documents(list(texts.items()), 4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in queries.near_duplicate_documents(spark, medium_dir).collect()}
    assert found == expected


def test_near_duplicates_of_a_large_group(spark, monkeypatch):
    """Copies of one text with a few changed words: many pairs link, many do not."""
    monkeypatch.setattr(near_module, "BLOCK_DOCS", 100)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(60)] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()}
    assert found == brute.near_documents(rows, 4)


def test_near_duplicates_send_each_member_once(spark, monkeypatch):
    """Members of a group of many blocks multiply after the join, not in the table that is sent."""
    links_of, plans = near_module.components, []

    def components(space, links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return links_of(space, links)

    monkeypatch.setattr(near_module, "components", components)
    near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f g")],
                                          "doc_id long, text string"), words=4)
    compared = plans[-1]
    assert 0 < compared.index("Generate") < compared.index("BroadcastExchange")


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = {r["doc_id"]: r for r in near_duplicates(odd_documents).collect()}
    assert found[2]["component_id"] == 1 and not found[2]["kept"]
    assert found[7]["component_id"] == 6
    assert all(found[i]["n_shingles"] == 0 and found[i]["kept"] for i in (3, 4, 5))
    assert near_duplicates(no_documents).count() == 0


def test_repeated_passages(spark, medium_dir, texts):
    some = {i: t for i, t in texts.items() if len(t) < 6000}
    expected = brute.repeated_bytes(list(some.items()), passages_module.LENGTH)
    docs = spark.createDataFrame(list(some.items()), "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept_bytes"]))
             for r in remove_repeated_passages(docs).collect()}
    assert found == expected


def test_repeated_passages_by_blocks_and_odd_rows(spark, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(passages_module, "BLOCK", 20)
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(130))
    rows = [(i, "".join(rng.choice("ijklmnop ") for _ in range(150)) + passage[:100 + i % 31]
             + "".join(rng.choice("qrstuv ") for _ in range(90))) for i in range(120)]
    rows += [(200, "xyz" * 90), (201, "of " * 33 + "o"), (202, "of " * 34), (203, "é" * 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept_bytes"]))
             for r in remove_repeated_passages(docs).collect()}
    assert found == brute.repeated_bytes(rows, passages_module.LENGTH)
    odd = remove_repeated_passages(odd_documents).collect()
    assert len(odd) == 12
    assert all(r["n_bytes"] == r["n_removed"] == 0 for r in odd if r["doc_id"] in (3, 4))
    assert remove_repeated_passages(no_documents).count() == 0


def test_single_anchors_are_left_out_before_rows_are_moved(spark, monkeypatch):
    found = spark.range(20_000).select(F.xxhash64("id").alias("anchor"), "id")
    shared = found.filter("id < 2000").select("anchor")
    left = {r["id"] for r in passages_module.maybe_shared(found, shared, 2000).collect()}
    assert left >= set(range(2000))
    assert len(left) < 4000
    monkeypatch.setattr(passages_module, "BROADCAST_ROWS", 0)
    rng = random.Random(7)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    rows = [(i, "".join(rng.choice("ijklmnop ") for _ in range(300)) + passage[i:i + 150])
            for i in range(60)]
    removed = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept_bytes"]))
            for r in removed.collect()} == brute.repeated_bytes(rows, passages_module.LENGTH)


def test_only_text_that_repeats_itself_is_compared_with_itself():
    rng, size = random.Random(8), passages_module.LENGTH
    plain = ["".join(rng.choice("abcdefgh ") for _ in range(3000)) for _ in range(2)]
    text = (plain[0] + "xyz" * 60 + plain[1] + "é" * 55 + plain[0][:500]).encode()
    first, more, _, _, loops = passages_module.anchors(np.frombuffer(text, np.uint8))
    repeats = []
    for start, end in zip(first.tolist(), (first + more + 1).tolist(), strict=True):
        windows = [text[at:at + size] for at in range(start, end)]
        repeats.append(len(set(windows)) < len(windows))
    assert any(repeats)
    assert not (np.array(repeats) & ~loops).any()
    assert loops.sum() < len(loops) / 4


def test_repeated_passages_of_texts_that_share_an_id(spark):
    """A string stays only where its id, then its start, is smallest."""
    rng, size = random.Random(6), passages_module.LENGTH
    passage = "".join(rng.choice("abcdefgh ") for _ in range(size + 20))
    rows = [(i // 3, "".join(rng.choice("ijklmnop ") for _ in range(rng.randrange(400)))
             + passage[:size + i % 20]) for i in range(30)] + [(1, ""), (2, passage), (2, passage)]
    earliest = {}
    for i, text in rows:
        for at in range(len(text) - size + 1):
            piece = text[at:at + size]
            earliest[piece] = min(earliest.get(piece, (i, at)), (i, at))
    expected = []
    for i, text in rows:
        gone = {k for at in range(len(text) - size + 1) if earliest[text[at:at + size]] < (i, at)
                for k in range(at, at + size)}
        expected.append((i, len(text), "".join(c for k, c in enumerate(text) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(r["doc_id"], r["n_bytes"], bytes(r["kept_bytes"]).decode())
             for r in remove_repeated_passages(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_sketching_holds_few_texts_at_once():
    texts = pa.array([" ".join(f"{i}w{k}" for k in range(20_000)) for i in range(20)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), texts], ["doc_id", "text"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in near_module._sketch(4)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 20
    assert peak < 40_000_000


def test_exact_duplicates(spark, medium_dir, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text.translate(brute.UPPER), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, medium_dir).collect()
            } == expected


def test_exact_duplicates_compare_texts_not_digests(odd_documents, no_documents):
    def weak(text: bytes) -> str:
        return str(len(text) % 2)

    def groups(**how):
        return sorted(tuple(r)[:4] for r in exact_duplicates(
            odd_documents.filter("doc_id is not null"), **how).collect())

    assert groups(digest=weak) == groups()
    assert (1, 2, 2, False) in groups() and (3, 4, 2, False) in groups()
    assert groups().count((9, 9, 2, True)) == 2
    assert exact_duplicates(odd_documents).count() == 12
    assert exact_duplicates(no_documents).count() == 0


def test_token_files_round_trip(spark, medium_dir, texts, tokenizer_path):
    start, expected = 0, set()
    for i in sorted(texts):
        ids = encoded(tokenizer_path, texts[i], 2)
        expected.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in queries.token_id_files(spark, medium_dir).collect()} == expected


def test_token_files_of_odd_rows(odd_documents, no_documents, tokenizer_path, tmp_path):
    for docs, rows in ((odd_documents, 12), (no_documents, 0)):
        files = write_token_files(docs, str(tmp_path / str(rows)), tokenizer_path, 2)
        files.write.parquet(str(tmp_path / f"files-{rows}"))
        files = docs.sparkSession.read.parquet(str(tmp_path / f"files-{rows}"))
        found = read_token_files(files, str(tmp_path / str(rows))).collect()
        assert len(found) == rows
        for r in found:
            if r["doc_id"] in (3, 4, 5):
                assert r["n_tokens"] == 1
            if r["doc_id"] == 8:
                ids = encoded(tokenizer_path, "Straße ÄÖÜ \x1c mit\x1fTrennern | hier", 2)
                assert r["ids_crc32"] == zlib.crc32(ids.tobytes())


def check_packing(rows, texts, tokenizer_path, capacity):
    """Every document is there in whole pieces, and sequences have neither gaps nor overlaps."""
    pieces, bins, total = {}, {}, 0
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total += r["length"]
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        ids = encoded(tokenizer_path, texts[i], 1)
        own.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), capacity))
        for r in own:
            part = ids[r["start"]:r["start"] + capacity]
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins), -(-total // capacity)


def test_packing(spark, medium_dir, texts, tokenizer_path):
    used, least = check_packing(queries.packed_sequences(spark, medium_dir).collect(), texts,
                                tokenizer_path, 4096)
    assert used <= least + 1


def test_packing_of_odd_rows(odd_documents, no_documents, tokenizer_path):
    docs = odd_documents.filter("doc_id < 9")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    check_packing(pack_documents(docs, tokenizer_path, capacity=100).collect(), texts,
                  tokenizer_path, 100)
    assert pack_documents(odd_documents, tokenizer_path).filter("doc_id = 9").count() == 2
    assert pack_documents(no_documents, tokenizer_path).count() == 0
