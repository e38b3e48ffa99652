"""Learned operators on texts made up for the tests, and on a small data folder's held-out rows."""

from __future__ import annotations

import os

import numpy as np

from carelens.llm import language, queries, toxicity


def test_language_of_held_out_documents(spark, medium_dir):
    truth = {r["doc_id"]: r["lang"] for r in queries.table(spark, medium_dir, "documents").collect()}
    rows = queries.document_languages(spark, medium_dir).filter("held_out").collect()
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.95


def test_language_of_odd_rows(odd_documents, no_documents):
    model = language.fit(["the", "and", "und", "der"] * 20, ["en", "en", "de", "de"] * 20)
    rows = {r["doc_id"]: r for r in language.predict_languages(odd_documents, model).collect()}
    assert len(rows) == 11
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} == {3, 4, 5, 10}
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.predict_languages(no_documents, None).count() == 0


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    layer = language.Direction(4, rng)
    x = language.word_bytes(["abc", "de"])[0][:, :3]
    weight = rng.normal(size=(3, 2, 4)).astype(np.float32)
    grads = layer.backward(x, layer.forward(x, keep=True)[1], weight)
    for name, part in layer.parts.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), part.shape)
        ends = []
        for step in (0.01, -0.02):
            part[at] += step
            ends.append(float((layer.forward(x)[0] * weight).sum()))
        part[at] += 0.01
        assert abs((ends[0] - ends[1]) / 0.02 - grads[name][at]) < 0.02


def test_naming_a_group_is_not_toxic():
    """Many toxic training texts have one group's name as their only sign; the penalty undoes
    that. Texts made up for the test."""
    base = [f"people went to place{i} and saw thing{i % 7} there" for i in range(200)]
    toxic = np.array([i % 2 for i in range(200)])
    texts = [t + (" muslim" if y and i % 3 == 0 else " idiot" if y else "")
             for i, (t, y) in enumerate(zip(base, toxic, strict=True))]
    plain, fair = (toxicity.fit(texts, toxic, fairness=f) for f in (0.0, 5.0))
    assert fair.word("muslim") < 0.5 * plain.word("muslim") + 1e-9
    assert fair.word("idiot") > 1


def test_toxicity_of_held_out_documents_and_odd_rows(spark, medium_dir, odd_documents):
    folder = os.path.join(os.path.dirname(medium_dir), "sf0.1")
    truth = {r["doc_id"]: r["toxic"] for r in queries.table(spark, folder, "labels").collect()}
    rows = [r for r in queries.document_toxicity(spark, folder).collect()
            if r["held_out"] and truth.get(r["doc_id"]) is not None]
    clean = [r["score"] for r in rows if truth[r["doc_id"]] == 0]
    bad = [r["score"] for r in rows if truth[r["doc_id"]] == 1]
    assert np.mean(np.array(clean) >= 0.7) < 0.02
    assert np.mean([b > c for b in bad for c in clean]) > 0.9
    assert toxicity.toxicity_scores(odd_documents, toxicity.fit([], np.array([]))).count() == 12
