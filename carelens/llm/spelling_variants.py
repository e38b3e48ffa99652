"""Spelling variants of words, found with full-text indexes in both reading directions.

Two words that differ by one letter agree in one half. A word's exact half is matched from its end
delimiter in a Burrows-Wheeler index of the vocabulary, and the rank interval is then extended
across the other half with one error allowed. The second half is matched in an index of the words
as written, the first half in an index of the reversed words. Words are dealt to indexes by their
halves, so that a word meets all words that share one and no others need to be searched.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.suffixes import rotation_order
from carelens.llm.workspace import Workspace

#: Latin letters with and without accents; each is one byte in Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words per index, about; an index takes some 150 bytes of memory per letter.
INDEX_WORDS = 100_000


class WordIndex:
    """Full-text index of delimited words that extends matches backwards by a letter.

    A match is an interval of ranks: the sorted places of the text that start with it.
    """

    def __init__(self, words: list[str]) -> None:
        raw = [w.encode("latin-1") for w in words]
        self.text = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8).astype(np.int64)
        self.size = len(self.text)
        self.ends = np.flatnonzero(self.text == 0)
        self.lengths = np.array([len(r) for r in raw])
        # Two neighbouring words tell every place of the text apart.
        self.order = rotation_order(self.text.astype(np.uint8), 2 * int(self.lengths.max()) + 3)
        self.before = self.text[self.order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        self._places = self.before[by_letter] * self.size + by_letter

    def extend(self, letter, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches with ``letter`` put before them."""
        return (np.searchsorted(self._places, letter * self.size + low),
                np.searchsorted(self._places, letter * self.size + high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, the distinct letters that precede it: interval number, letter."""
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        start, end = spans // (self.size + 1), spans % (self.size + 1)
        sizes = end - start
        rows = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        seen = np.unique(np.repeat(np.arange(len(spans)), sizes) * 256 + self.before[rows])
        seen = seen[seen % 256 > 0]
        first = np.searchsorted(seen, np.arange(len(spans) + 1) * 256)
        counts = np.diff(first)[which]
        at = np.repeat(first[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(np.arange(len(low)), counts), seen[at] % 256


def one_error_matches(index: WordIndex, asks: np.ndarray, exact: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word of ``asks`` and a word of the index that agree in the last ``exact`` letters
    of the first and differ by one letter before them."""
    low, high = index.extend(0, np.zeros(len(asks), np.int64),
                             np.full(len(asks), index.size, np.int64))
    for k in range(int(exact.max(initial=0))):
        on = np.flatnonzero(exact > k)
        low[on], high[on] = index.extend(index.text[index.ends[asks[on]] - 1 - k], low[on], high[on])
    rest = index.lengths[asks] - exact
    word = np.arange(len(asks))
    none = np.empty(0, np.int64)
    erred, found = (none, none, none), []

    def kept(words, lows, highs):
        alive = highs > lows
        return words[alive], lows[alive], highs[alive]

    def joined(*some):
        return tuple(np.concatenate(columns) for columns in zip(*some, strict=True))

    step = 0
    while len(word) or len(erred[0]):
        def letter(words, at=step):
            """The next letter to read of each word, 0 behind its last one."""
            inside = rest[words] > at
            place = index.ends[asks[words]] - 1 - exact[words] - at
            return np.where(inside, index.text[np.where(inside, place, 0)], 0)

        one, other = index.branches(low, high)
        due = letter(word)[one]
        one, other, due = one[other != due], other[other != due], due[other != due]
        changed = (word[one], *index.extend(other, low[one], high[one]))
        more = due > 0
        replaced = tuple(c[more] for c in changed)
        left_out = tuple(c[rest[word] > step] for c in (word, low, high))
        erred = joined(erred, changed)  # a letter more than the word has
        due = letter(erred[0])
        ended = due == 0
        erred = kept(erred[0], *index.extend(due, *erred[1:])) if len(due) else erred
        if ended.any():
            done = rest[erred[0]] <= step
            found.append((erred[0][done], index.order[erred[1][done]]))
            erred = tuple(c[~done] for c in erred)
        erred = joined(erred, replaced, left_out)
        on = rest[word] > step
        word, low, high = word[on], low[on], high[on]
        if len(word):
            low, high = index.extend(letter(word), low, high)
        step += 1
    if not found:
        return none, none
    words, places = (np.concatenate(c) for c in zip(*found, strict=True))
    near = np.searchsorted(index.ends, (places + 1) % index.size)
    pairs = np.unique(asks[words] * len(index.ends) + near)
    return pairs // len(index.ends), pairs % len(index.ends)


def _half_keys() -> Column:
    """Halves under which a word is indexed, and whether it asks for its near words there.

    A near word may be one letter shorter or longer and then be divided elsewhere, so each word is
    indexed by both halves that its near words can have in common with it.
    """
    size = F.length("word")
    first, second = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")

    def key(reversed_: bool, part: Column, asks: Column) -> Column:
        return F.struct(F.lit(reversed_).alias("reversed"), part.alias("half"), asks.alias("asks"))

    def left(n: Column) -> Column:
        return F.substring("word", F.lit(1), n)

    def right(n: Column) -> Column:
        return F.substring("word", size - n + 1, n)

    shorter, longer = F.ceil(size / 2).cast("int") - 1, first + 1
    return F.array(
        key(True, left(first), F.lit(True)),
        key(True, left(F.when(size % 2 == 0, shorter).otherwise(longer)), F.lit(False)),
        key(False, right(second), F.lit(True)),
        key(False, right(F.when(size % 2 == 0, longer).otherwise(first)), F.lit(False)))


def _near_in_index(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("asks").drop_duplicates("word", keep="last")
    backwards = bool(frame["reversed"].iat[0])
    words, counts = frame["word"].to_numpy(), frame["n"].to_numpy()
    index = WordIndex([w[::-1] for w in words] if backwards else list(words))
    asks = np.flatnonzero(frame["asks"].to_numpy())
    sizes = index.lengths[asks]
    pair = one_error_matches(index, asks, sizes // 2 if backwards else sizes - sizes // 2)
    return pd.DataFrame({"word": words[pair[0]], "near": words[pair[1]], "near_n": counts[pair[1]]})


def count_words(docs: DataFrame, letters: int, occurrences: int) -> DataFrame:
    """Words of at least ``letters`` letters that occur ``occurrences`` times or more, and ``n``."""
    lowered = F.translate(F.col("text").cast("string"), string.ascii_uppercase,
                          string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0)))
                        .alias("word"))
            .filter(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= occurrences))


def near_words(words: DataFrame) -> DataFrame:
    """Stored ``word`` and ``n`` in; ``word``, ``near`` and ``near_n`` out for all words that differ
    by exactly one inserted, deleted or replaced letter. A pair may come twice."""
    indexes = 1 + 2 * words.count() // INDEX_WORDS
    dealt = words.select("word", "n", F.explode(_half_keys()).alias("key")).select(
        "word", "n", "key.reversed", "key.asks",
        F.pmod(F.xxhash64("key.half"), F.lit(indexes)).alias("shard"))
    return dealt.groupBy("reversed", "shard").applyInPandas(
        _near_in_index, "word string, near string, near_n long")


def follow(space: Workspace, steps: DataFrame) -> DataFrame:
    """Rows ``word``, ``root``: where each ``word`` ends up by following ``steps`` (``word``,
    ``form``, without circles). Every turn doubles the steps taken."""
    roots = space.store(steps.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = space.store(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "roots")
        space.drop(roots)
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, letters: int = 6, occurrences: int = 5, times: int = 5
                      ) -> DataFrame:
    """The usual spelling of each word of ``docs``.

    Words are runs of Latin letters of the whole texts, with A-Z lower-cased, that have at least
    ``letters`` letters (2 or more) and ``occurrences`` occurrences. Two words are near if they
    differ by one inserted, deleted or replaced letter. Returns ``word``, ``n`` (occurrences),
    ``n_near``, ``form`` (the most frequent near word, the first in code-point order among equals,
    if it occurs ``times`` times as often as the word; else null), ``form_n`` and ``root`` (the end
    of the chain of forms; the word itself without one). Null and empty texts add nothing, repeated
    rows count again, other columns are ignored, and an empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "spelling")
    words = space.store(count_words(docs, letters, occurrences), "words")
    # A word has a bounded number of near words: one letter at one place is free.
    best = near_words(words).groupBy("word").agg(
        F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near"))
    best = best.select("word", F.size("near").cast("long").alias("n_near"),
                       F.array_min("near").alias("top"))
    usual = -F.col("top.less") >= times * F.col("n")
    forms = space.store(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("top.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("top.less")).alias("form_n")), "forms")
    roots = follow(space, forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
