"""Spelling variants against a plain search over all edits. All words are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from carelens.llm.spelling_variants import LETTERS, WordIndex, one_error_matches, spelling_variants


def one_edit(word: str, letters: str) -> set[str]:
    shorter = {word[:i] + word[i + 1:] for i in range(len(word))}
    longer = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    changed = {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    return (shorter | longer | changed) - {word}


def plain_variants(texts, letters=6, occurrences=5, times=5) -> dict:
    import re
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(upper) for t in texts if t for w in re.findall(LETTERS, t))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= occurrences}
    alphabet = "".join(set("".join(counts)))
    rows = {}
    for word, n in counts.items():
        near = one_edit(word, alphabet) & counts.keys()
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form and counts[form] < times * n:
            form = None
        rows[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def found(result) -> dict:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
            for r in result.collect()}


def test_index_finds_every_pair_with_one_error():
    words = sorted({"".join(p) for n in (2, 3, 4, 5) for p in itertools.product("abé", repeat=n)})
    words = random.Random(3).sample(words, 200)
    everyone = np.arange(len(words))
    pairs = set()
    for backwards in (True, False):
        index = WordIndex([w[::-1] for w in words] if backwards else words)
        exact = index.lengths // 2 if backwards else index.lengths - index.lengths // 2
        a, b = one_error_matches(index, everyone, exact)
        pairs |= {(words[i], words[j]) for i, j in zip(a, b, strict=True)}
    known = set(words)
    assert pairs == {(w, x) for w in words for x in one_edit(w, "abé") & known}


def test_variants_match_a_plain_search(spark):
    draw = random.Random(5)
    common = ["".join(draw.choices("abcdé", k=draw.randint(6, 9))) for _ in range(40)]
    texts = []
    for word in common:
        near = draw.sample(sorted(one_edit(word, "abcdéz")), 12)
        texts += [" ".join([word] * draw.choice((8, 60, 400))), word.upper() + "1" + word]
        texts += [", ".join([w] * draw.choice((4, 6, 30))) for w in near]
    # A chain of forms, equal counts, words that are too short, and odd texts.
    texts += ["chaine " * 5, "chained " * 30, "chainedo " * 200, "tietie " * 6, "tietic " * 40,
              "tietib " * 40, "short " * 90, None, "", "12 ×÷ ?", "ab" * 5000 + " "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, word string").repartition(5)
    expected = plain_variants(texts)
    assert expected["chaine"][1] == "chainedo" and expected["tietie"][0] == "tietib"
    assert found(spelling_variants(docs)) == expected


def test_without_documents(spark, no_documents):
    assert spelling_variants(no_documents).collect() == []


def test_nulls_and_long_texts(spark, odd_documents):
    expected = plain_variants([r["text"] for r in odd_documents.collect()])
    assert found(spelling_variants(odd_documents)) == expected
