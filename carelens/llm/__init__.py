"""Operators that prepare large text corpora and embeddings for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the standard
``documents``, ``labels`` and ``embeddings`` tables of a data folder.
"""
