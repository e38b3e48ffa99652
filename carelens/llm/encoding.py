"""Text to token ids with a tokenizer file, one encoding per distinct word.

Tokenizers that drop white space encode each white-space-delimited chunk on its own, so a chunk's
ids can be remembered. Others encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARK = "|"
#: Characters that count as white space here but not in the tokenizers' patterns.
SEPARATORS = "[\x1c\x1d\x1e\x1f]"
#: Punctuation that is encoded on its own behind a letter or digit.
CLOSING = ",.;:!?"
#: Words of letters that no normalizer changes, and the pattern that takes a run of letters as one piece.
PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]{1,1000}")
LETTERS = "[\\p{L}]+"
#: Texts are encoded together up to this many bytes.
TOGETHER = 4_000_000


class WordMemory(dict):
    """What is known about words, forgotten as a whole when it takes more than ``limit`` bytes."""

    def __init__(self, limit: int = 60_000_000) -> None:
        super().__init__()
        self._limit, self._size = limit, 0

    def learn(self, word: str, value) -> None:
        """Add a new word; a string, a small value and their place take 200 bytes or more."""
        self[word] = value
        self._size += 200 + 2 * len(word)

    def make_room(self) -> None:
        """Call this only where no remembered word is needed any more."""
        if self._size > self._limit:
            self.clear()
            self._size = 0


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them.

    Words are remembered, which changes speed, never results.
    """

    def __init__(self, tokenizer_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._words = WordMemory()
        mark = self._ids(f"a {MARK} a")
        self._by_word = (drops_white_space(tokenizer_path)
                         and np.array_equal(mark, np.concatenate([self._ids(x) for x in
                                                                  ("a", MARK, "a")]))
                         and len(self._ids(MARK)) == 1)
        self._mark = int(self._ids(MARK)[0])
        self._fold = np.array_equal(*(self._ids(" ".join(x)) for x in (ascii_uppercase,
                                                                      ascii_lowercase)))
        self._closing = CLOSING if self._by_word and all(
            np.array_equal(self._ids(f"{x}{c}"), self._ids(f"{x} {c}"))
            for x in ("a", "1", "é") for c in (*CLOSING, CLOSING)) else ""
        self._model = (self._tokenizer.model if self._by_word
                       and keeps_letters_together(tokenizer_path) else None)

    def _ids(self, text: str) -> np.ndarray:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            return [self._ids(t).tobytes() for t in texts.to_pylist()]
        special = pc.match_substring_regex(texts, SEPARATORS)
        plain = pc.if_else(special, "", texts)
        chunks = pc.utf8_split_whitespace(pc.ascii_lower(plain) if self._fold else plain)
        coded = chunks.flatten().dictionary_encode()
        words, bare = (x.to_numpy(zero_copy_only=False).tolist()
                       for x in (coded.dictionary, self._bare(coded.dictionary)))
        tails = [w[len(b):] for w, b in zip(words, bare, strict=True)]
        self._words.make_room()
        self._learn([w for w in {*bare, *tails} if w not in self._words])
        look = self._words.__getitem__
        known = [look(b) + look(t) if t else look(b) for b, t in zip(bare, tails, strict=True)]
        placed = pa.array(known, pa.large_binary()).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(placed).to_numpy())])
        ids = placed.buffers()[2].to_pybytes() if ends[-1] else b""
        offsets = chunks.offsets.to_numpy()
        cuts = ends[offsets - offsets[0]].astype(np.int64).tolist()
        found = [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            found[i] = self._ids(texts[i].as_py()).tobytes()
        return found

    def _bare(self, words: pa.Array) -> pa.Array:
        """Words without closing punctuation, where that is encoded on its own."""
        if not self._closing:
            return words
        bare = pc.utf8_rtrim(words, self._closing)
        last = pc.utf8_slice_codeunits(bare, -1)
        return pc.if_else(pc.and_(pc.utf8_is_alnum(last), pc.less(last, "\u0250")), bare, words)

    def _learn_letters(self, words: list[str]) -> None:
        """Give words of plain letters to the model itself, without the steps that leave them as
        they are."""
        tokenize = self._model.tokenize
        found = [[t.id for t in tokenize(w)] for w in as_byte_characters(words)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = (4 * np.cumsum(sizes)).tolist()
        raw = np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())).tobytes()
        for word, a, b in zip(words, [0, *ends], ends, strict=False):
            self._words.learn(word, raw[a:b])

    def _learn(self, words: list[str]) -> None:
        if self._model is not None:
            letters = [w for w in words if PLAIN.fullmatch(w)]
            self._learn_letters(letters)
            words = [w for w in words if w not in self._words]
        plain = []
        for word in words:
            if MARK in word or len(word) > 1000:
                self._words.learn(word, self._ids(word).tobytes())
            else:
                plain.append(word)
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = self._ids(f" {MARK} ".join(some))
            marks = np.flatnonzero(ids == self._mark)
            if len(marks) != len(some) - 1:  # a character that turns into the mark
                for word in some:
                    self._words.learn(word, self._ids(word).tobytes())
                continue
            raw = ids.tobytes()
            starts, ends = [0, *(4 * (marks + 1)).tolist()], [*(4 * marks).tolist(), len(raw)]
            for word, a, b in zip(some, starts, ends, strict=True):
                self._words.learn(word, raw[a:b])


def drops_white_space(tokenizer_path: str) -> bool:
    """Whether a split pattern of the tokenizer removes white space and never matches any."""
    with open(tokenizer_path, encoding="utf-8") as file:
        steps = json.load(file).get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    return any(s.get("type") == "WhitespaceSplit"
               or s.get("type") == "Split" and s.get("behavior") == "Removed" and s.get("invert")
               and "\\s" not in s["pattern"].get("Regex", "\\s").replace("[^\\s", "[^")
               for s in steps)


def keeps_letters_together(tokenizer_path: str) -> bool:
    """Whether a word of ``PLAIN`` letters reaches a byte-pair model unchanged and in one piece.

    True for normalizers that compose, lower-case or replace white space, followed by a split that
    takes runs of letters whole and by the spelling of bytes as characters.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        made = json.load(file)
    normal, split = (made.get(k) or {} for k in ("normalizer", "pre_tokenizer"))
    normal = normal.get("normalizers", [normal] if normal else [])
    split = split.get("pretokenizers", [split])
    if len(split) != 2 or split[0].get("type") != "Split" or split[1].get("type") != "ByteLevel":
        return False
    before, found, _ = split[0]["pattern"].get("Regex", "").partition(LETTERS)
    return (made["model"].get("type") == "BPE" and not made["model"].get("dropout")
            and all(n["type"] in ("NFC", "Lowercase") or n["type"] == "Replace"
                    and n["pattern"].get("Regex") == "\\s+" for n in normal)
            and bool(found) and split[0]["invert"] and split[0]["behavior"] == "Removed"
            # what the pattern tries first starts with an apostrophe, so never inside a word
            and all(not x or x.startswith("'") for x in before.split("|"))
            and not split[1]["use_regex"] and not split[1]["add_prefix_space"]
            and not any(t["content"].isalpha() for t in made.get("added_tokens", [])))


@lru_cache(maxsize=1)
def byte_characters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies, as its code point."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = np.zeros(256, "<u2")
    table[shown] = shown
    table[table == 0] = 256 + np.arange(256 - len(shown))
    return table


def as_byte_characters(words: list[str]) -> list[str]:
    """Words without spaces, spelled with a character for each of their UTF-8 bytes."""
    if not words:
        return []
    table = byte_characters()
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    return table[raw].tobytes().decode("utf-16-le").split(chr(table[ord(" ")]))


def together(texts: pa.Array, limit: int = TOGETHER) -> list[tuple[int, int]]:
    """Runs of texts, as first and last index, of at most ``limit`` bytes or of a single text."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(size)])
    runs, at = [], 0
    while at < len(size):
        end = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
        runs.append((at, end))
        at = end
    return runs


@lru_cache(maxsize=1)
def encoder_of(tokenizer_path: str) -> TextEncoder:
    """The process's encoder: a Python worker keeps it and its words from task to task."""
    return TextEncoder(tokenizer_path)


def encode_batches(batches, tokenizer_path: str, end_id: int):
    """Yield (doc_ids, ids of each text with ``end_id`` appended) for Arrow batches of documents."""
    encoder = encoder_of(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for first, last in together(batch.column(1)):
            part: pa.RecordBatch = batch.slice(first, last - first)
            yield (part.column(0).to_pylist(), [ids + end for ids in encoder.encode(part.column(1))])
