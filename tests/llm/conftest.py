"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label string"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, equal texts, a repeated row, and an
    extra column whose name other tables use."""
    long_text = " ".join(f"word{i % 700} and{i % 31}" for i in range(12_000))
    rows = [(1, "The same text, twice over.", "en", "a", 26, "x"),
            (2, "the SAME text, twice over.", "en", "a", 26, "x"),
            (3, None, "en", "b", 0, None), (4, "", None, "b", 0, "y"), (5, " \n\t ", "de", None, 4, "y"),
            (6, long_text, "en", "a", len(long_text), "z"), (7, long_text + " end", "en", "a", 0, "z"),
            (8, "Straße ÄÖÜ \x1c mit\x1fTrennern | hier", "de", "c", None, "z"),
            (9, "ab" * 400, "fr", "c", 800, "z"), (9, "ab" * 400, "fr", "c", 800, "z"),
            (10, "12345 --- !!!", "es", "d", 13, "z"), (None, "no id", "en", "d", 5, "z")]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
