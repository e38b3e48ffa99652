"""Words are encoded as the tokenizer encodes whole texts, and rare ones at little cost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from carelens.llm.encoding import TextEncoder

# Made up for the test.
TEXTS = [None, "", "Ungeheurlich, éaiellement... the THING!", "a|b | c,, ²³, ½! ª?",
         "İstanbul ΣΑΣ, don't we'll 's x's", "\x1c a\x1db", "ÀÉ é, ß. ÿ! ×÷ a×b", "x" * 3000 + ", y",
         "<|endoftext|> a<|endoftext|>b", "中文, ǅ. ɐ, ŉ! éa", "é" * 1200]


def test_same_ids_as_whole_texts(tokenizer_path):
    encoder = TextEncoder(tokenizer_path)
    tokenizer = encoder._tokenizer
    whole = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()
             for t in TEXTS]
    assert encoder.encode(pa.array(TEXTS)) == whole
    assert encoder.encode(pa.array([], pa.string())) == []


def test_words_of_letters_go_straight_to_the_model(tokenizer_path, monkeypatch):
    encoder = TextEncoder(tokenizer_path)
    expected = encoder._ids("Thlyedble, éauxtreê oionaire.").tobytes()
    encoder.encode(pa.array([",."]))  # now only the words are new
    encoder.encode(pa.array([", ."]))
    monkeypatch.setattr(encoder, "_ids", None)
    assert encoder.encode(pa.array(["Thlyedble, éauxtreê oionaire."])) == [expected]
