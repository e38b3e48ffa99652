"""Toxicity scores from a sparse linear model with a counterfactual penalty.

The model sees lower-cased words and their beginnings. While it is fitted, every labelled text
that names a group of people also appears with that name swapped for another one, and a change of
score between the two is penalised, so that naming a group does not make a text toxic.
"""

from __future__ import annotations

import string
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.encoding import WordMemory

#: Names of groups of people; a name is swapped for others of its own line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "natives", "foreigners"), ("old", "young"),
    ("disabled", "blind", "deaf"),
)
PREFIXES = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; ``bias`` alone scores a text without known features."""

    weights: dict[str, float]
    bias: float

    def word(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def word_features(word: str) -> list[str]:
    """The bare word, and its beginnings marked with ``*``."""
    word = word.strip(string.punctuation)
    return [word] + [word[:n] + "*" for n in PREFIXES if len(word) >= n] if word else []


def words_of(text: str | None) -> set[str]:
    return set(text.lower().split()) if text else set()


def swapped(words: set[str]) -> list[set[str]]:
    """The words with every identity term replaced by the next of its line, and by a word that
    names no group; empty without identity terms."""
    next_term = {term: other for line in IDENTITY_TERMS
                 for term, other in zip(line, line[1:] + line[:1], strict=True)}
    named = {w: next_term[b] for w in words if (b := w.strip(string.punctuation)) in next_term}
    return [{named.get(w, w) for w in words},
            {"people" if w in named else w for w in words}] if named else []


def count_features(words: set[str]) -> Counter:
    return Counter(f for w in words for f in word_features(w))


def fit(texts: list[str | None], toxic: np.ndarray, fairness: float = 1.0, sparsity: float = 0.002,
        features: int = 6_000, steps: int = 200) -> ToxicityModel:
    """Logistic regression with an L1 penalty, and ``fairness`` times the mean squared change of
    the logit under swapped identity terms. Both classes weigh the same in the fit. Weights are
    never negative: no amount of harmless words makes up for an insult."""
    toxic = np.asarray(toxic, dtype=float)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel({}, 4.0 if len(toxic) and toxic[0] else -4.0)
    # Texts are read again for each pass: their features together would take far more memory.
    seen, pairs, common = (Counter(), Counter()), [], set()
    for i, (text, y) in enumerate(zip(texts, toxic, strict=True)):
        words = words_of(text)
        seen[int(y)].update(count_features(words).keys())
        for changed in swapped(words):
            pairs.append(i)
            common.update(count_features(changed))
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    common.update(f for c in seen for f, k in c.items() if k >= 3)

    def contrast(f: str) -> float:
        a, b = seen[0][f] / n[0], seen[1][f] / n[1]
        return abs(a - b) / np.sqrt(a * (1 - a) / n[0] + b * (1 - b) / n[1] + 1e-9)

    chosen = sorted(common, key=lambda f: (-contrast(f), f))[:features]
    column = {f: k for k, f in enumerate(chosen)}

    def matrix(some: Iterator[set[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = array("q")
        for i, words in enumerate(some):
            for f, k in count_features(words).items():
                if f in column:
                    cells.extend((i, column[f], k))
        table = np.array(cells, dtype=np.int64).reshape(-1, 3)
        return table[:, 0], table[:, 1], table[:, 2].astype(float)

    row, col, value = matrix(map(words_of, texts))
    spread = np.sqrt(np.maximum(np.bincount(col, value ** 2, len(chosen)) / len(texts),
                                1 / len(texts)))
    row_a, col_a, value_a = matrix(words_of(texts[i]) for i in pairs)
    row_b, col_b, value_b = matrix(
        changed for i in dict.fromkeys(pairs) for changed in swapped(words_of(texts[i])))
    row_d, col_d = np.concatenate([row_a, row_b]), np.concatenate([col_a, col_b])
    value_d = np.concatenate([value_a, -value_b])
    value, value_d = value / spread[col], value_d / spread[col_d]
    weight = np.where(toxic == 1, 0.5 / n[1], 0.5 / n[0])

    def slope(w: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        z = np.bincount(row, value * w[col], len(texts)) + bias
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic)
        g = np.bincount(col, value * error[row], len(chosen))
        if pairs:
            change = np.bincount(row_d, value_d * w[col_d], len(pairs))
            g += 2 * fairness / len(pairs) * np.bincount(col_d, value_d * change[row_d],
                                                         len(chosen))
        return g, error.sum()

    # The largest curvature, by power iteration, bounds the step.
    v = np.ones(len(chosen)) / np.sqrt(len(chosen))
    for _ in range(20):
        u = np.bincount(col, value * (weight * np.bincount(row, value * v[col],
                                                           len(texts)))[row], len(chosen)) / 4
        if pairs:
            u += 2 * fairness / len(pairs) * np.bincount(
                col_d, value_d * np.bincount(row_d, value_d * v[col_d], len(pairs))[row_d],
                len(chosen))
        top = np.linalg.norm(u)
        v = u / max(top, 1e-12)
    step = 1 / (1.1 * top + 0.25)
    w, bias = np.zeros(len(chosen)), 0.0
    # The penalty chooses the features; the second pass weighs the chosen ones almost freely.
    for penalty, allowed in ((sparsity, np.inf), (sparsity / 20, 0.0)):
        ceiling = np.where(w > 0, np.inf, allowed)
        ahead, ahead_bias = w, bias
        for k in range(steps):
            g, g_bias = slope(ahead, ahead_bias)
            new = np.clip(ahead - step * (g + penalty), 0, ceiling)
            new_bias = ahead_bias - step * g_bias
            momentum = k / (k + 3)
            ahead = new + momentum * (new - w)
            ahead_bias = new_bias + momentum * (new_bias - bias)
            w, bias = new, new_bias
    return ToxicityModel({f: float(w[k] / spread[k]) for f, k in column.items() if w[k]},
                         float(bias))


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  sample: int = 2000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class.

    ``usable`` is a condition on ``doc_id`` that labelled rows must meet. The sample is drawn by
    a hash of ``doc_id``, so it does not depend on the order of the rows.
    """
    rows = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    if usable is not None:
        rows = rows.filter(usable)
    drawn = [r for y in (0, 1) for r in rows.filter(F.col("toxic") == y)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]
    marks = docs.sparkSession.createDataFrame(drawn, rows.schema).distinct()
    texts = (docs.select(F.col("doc_id").cast("long"), "text")
             .join(F.broadcast(marks), "doc_id").orderBy("doc_id", "text").collect())
    return fit([r["text"] for r in texts], np.array([r["toxic"] for r in texts]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each whole text; null and empty texts score by the
    model's bias. Rows that repeat a ``doc_id`` stay rows of their own; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordMemory()
        for batch in batches:
            logits = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                for word in words:
                    if word not in known:
                        known.learn(word, model.word(word))
                logits.append(sum(map(known.__getitem__, words)))
                known.make_room()
            score = 1 / (1 + np.exp(-np.clip(np.array(logits) + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
