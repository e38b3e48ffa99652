"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's UTF-8 bytes in both directions and labels every byte position; a
document's probabilities are the mean over all its positions. Its state starts anew at white
space, so equal words get equal labels and each distinct word is labelled once per task. It is
trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Longer words are read in pieces of so many bytes.
WORD_BYTES = 24
#: The byte value that pads short words.
PAD = 256


def word_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte values of the words' pieces, padded, and the word that each piece belongs to."""
    pieces, owner = [], []
    for k, word in enumerate(words):
        raw = word.encode("utf-8", "replace")
        for at in range(0, len(raw), WORD_BYTES):
            pieces.append(raw[at:at + WORD_BYTES])
            owner.append(k)
    table = np.full((len(pieces), WORD_BYTES), PAD, dtype=np.int16)
    lengths = np.fromiter(map(len, pieces), int, len(pieces))
    table[np.arange(WORD_BYTES) < lengths[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
    return table, np.array(owner, dtype=int)


def turned(x: np.ndarray) -> np.ndarray:
    """Rows with the bytes before the padding in reverse order."""
    lengths = (x != PAD).sum(1)
    return np.take_along_axis(x, _turn(lengths, x.shape[1]), 1)


def _turn(lengths: np.ndarray, width: int) -> np.ndarray:
    at = np.arange(width)[None, :]
    return np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent layer that reads byte values from left to right."""

    def __init__(self, hidden: int, rng: np.random.Generator) -> None:
        self.hidden = hidden
        self.parts = {"input": rng.normal(0, 0.3, (PAD + 1, 3 * hidden)).astype(np.float32),
                      "gates": rng.normal(0, hidden ** -0.5, (hidden, 2 * hidden))
                      .astype(np.float32),
                      "state": rng.normal(0, hidden ** -0.5, (hidden, hidden)).astype(np.float32)}

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each position, and what ``backward`` needs."""
        n, h = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        states, trace = np.empty((x.shape[1], len(x), n), np.float32), []
        for t in range(x.shape[1]):
            fed = self.parts["input"][x[:, t]]
            gates = _sigmoid(fed[:, :2 * n] + h @ self.parts["gates"])
            update, reset = gates[:, :n], gates[:, n:]
            inner = h @ self.parts["state"]
            new = np.tanh(fed[:, 2 * n:] + reset * inner)
            if keep:
                trace.append((h, update, reset, inner, new))
            h = new + update * (h - new)
            states[t] = h
        return states, trace

    def backward(self, x: np.ndarray, trace: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the parameters, from those of the states."""
        n = self.hidden
        total = {k: np.zeros_like(v) for k, v in self.parts.items()}
        fed = np.empty((x.shape[1], len(x), 3 * n), np.float32)
        dh = np.zeros((len(x), n), np.float32)
        for t in reversed(range(x.shape[1])):
            h, update, reset, inner, new = trace[t]
            dh = dh + grad[t]
            d_new = dh * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([dh * (h - new) * update * (1 - update),
                                      d_new * inner * reset * (1 - reset)], axis=1)
            d_inner = d_new * reset
            total["gates"] += h.T @ d_gates
            total["state"] += h.T @ d_inner
            fed[t] = np.concatenate([d_gates, d_new], axis=1)
            dh = (dh * update + d_gates @ self.parts["gates"].T
                  + d_inner @ self.parts["state"].T)
        np.add.at(total["input"], x.T.ravel(), fed.reshape(-1, 3 * n))
        return total


@dataclass
class LanguageModel:
    """Two directions and an output layer over their states; ``languages`` names its outputs."""

    languages: list[str]
    ahead: Direction
    back: Direction
    out: dict[str, np.ndarray]

    def states(self, x: np.ndarray, keep: bool = False):
        right, trace_right = self.ahead.forward(x, keep)
        left, trace_left = self.back.forward(turned(x), keep)
        order = _turn((x != PAD).sum(1), x.shape[1]).T[:, :, None]
        both = np.concatenate([right, np.take_along_axis(left, order, 0)], axis=2)
        return both, trace_right, trace_left, order

    def positions(self, both: np.ndarray) -> np.ndarray:
        z = both @ self.out["weight"] + self.out["bias"]
        z = np.exp(z - z.max(-1, keepdims=True))
        return z / z.sum(-1, keepdims=True)

    def word_sums(self, words: list[str], rows: int = 4096) -> np.ndarray:
        """Per word: probabilities summed over its byte positions, and their number."""
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        words_by_length = sorted(range(len(words)), key=lambda k: len(words[k]))
        for at in range(0, len(words), rows):
            some = words_by_length[at:at + rows]
            x, owner = word_bytes([words[k] for k in some])
            x = x[:, :max(1, int((x != PAD).sum(1).max()))]
            real = (x != PAD).T[:, :, None]
            p = (self.positions(self.states(x)[0]) * real).sum(0)
            p = np.concatenate([p, real.sum(0)], axis=1)
            np.add.at(sums, np.array(some)[owner], p)
        return sums


def fit(words: list[str], languages: list[str], hidden: int = 20, epochs: int = 2,
        batch: int = 256, rate: float = 0.01, seed: int = 3) -> LanguageModel:
    """Train on words labelled with the language of the document that they come from."""
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    x, owner = word_bytes(words)
    y = np.searchsorted(names, languages)[owner] if len(owner) else np.empty(0, int)
    model = LanguageModel(names, Direction(hidden, rng), Direction(hidden, rng), {
        "weight": rng.normal(0, 0.1, (2 * hidden, len(names))).astype(np.float32),
        "bias": np.zeros(len(names), np.float32)})
    groups = (model.ahead.parts, model.back.parts, model.out)
    means = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
    squares = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
    step, steps = 0, epochs * -(-len(x) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            some = order[at:at + batch]
            part = x[some]
            part = part[:, :max(1, int((part != PAD).sum(1).max()))]
            both, trace_right, trace_left, turn = model.states(part, keep=True)
            error = model.positions(both)
            error[:, np.arange(len(some)), y[some]] -= 1
            real = (part != PAD).T[:, :, None]
            error *= real / real.sum()
            d_both = error @ model.out["weight"].T
            right, left = np.split(d_both, 2, axis=2)
            grads = (model.ahead.backward(part, trace_right, right),
                     model.back.backward(turned(part), trace_left,
                                         np.take_along_axis(left, turn, 0)),
                     {"weight": np.einsum("tbh,tbl->hl", both, error), "bias": error.sum((0, 1))})
            step += 1
            now = rate * (1 - 0.9 * step / steps)
            for group, grad, mean, square in zip(groups, grads, means, squares, strict=True):
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    group[k] -= now * (mean[k] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8))
    return model


def fit_on_documents(docs: DataFrame, usable: Column | None = None, docs_per_language: int = 300,
                     words_per_doc: int = 60) -> LanguageModel | None:
    """Train on about ``docs_per_language`` documents of each non-null ``lang``.

    From each document ``words_per_doc`` words count, taken evenly over its whole text.
    ``usable`` is a condition on ``doc_id`` that training rows must meet. None if no row does.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    if usable is not None:
        rows = rows.filter(usable)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(docs_per_language / size)).otherwise(share)
    words = F.split(F.trim("text"), r"\s+")
    spaced = F.expr(f"transform(sequence(0, {words_per_doc - 1}), "
                    f"i -> words[cast(i * size(words) / {words_per_doc} as int)])")
    drawn = (rows.filter(F.xxhash64("doc_id", F.lit(5)) / F.lit(2.0 ** 64) + 0.5 < share)
             .select("doc_id", "lang", words.alias("words"))
             .select("doc_id", "lang", spaced.alias("words")).orderBy("doc_id", "lang").collect())
    pairs = [(w.lower(), r["lang"]) for r in drawn for w in set(r["words"])
             if any(c.isalpha() for c in w)]
    pairs.sort()
    return fit([w for w, _ in pairs], [lang for _, lang in pairs]) if pairs else None


def predict_languages(docs: DataFrame, model: LanguageModel | None,
                      remembered: int = 500_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its mean probability) of each whole text.

    Texts that are null or hold no letter get ``und`` with score 0, as do all without a model.
    Words without letters are left out of the mean. Rows that repeat a ``doc_id`` stay rows of
    their own; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.zeros((0, 1), np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.lower().split() if t and model else [] for t in
                         part.column(1).to_pylist()]
                if len(known) > remembered:
                    known.clear()
                    table = table[:0]
                new = [w for w in set().union(*texts) if w not in known]
                if new:
                    sums = np.zeros((len(new), len(model.languages) + 1), np.float32)
                    lettered = [k for k, w in enumerate(new) if any(map(str.isalpha, w))]
                    if lettered:
                        sums[lettered] = model.word_sums([new[k] for k in lettered])
                    known.update(zip(new, range(len(table), len(table) + len(new)), strict=True))
                    table = np.concatenate([table, sums]) if len(table) else sums
                names, scores = [], []
                for words in texts:
                    total = table[list(map(known.__getitem__, words))].sum(0, dtype=float) \
                        if words else np.zeros(2)
                    sure = bool(total[-1])
                    best = int(total[:-1].argmax())
                    names.append(model.languages[best] if sure else UNDETERMINED)
                    scores.append(min(1.0, total[best] / total[-1]) if sure else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
