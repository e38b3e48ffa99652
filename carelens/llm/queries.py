"""The operators applied to whole tables of a data folder, with production settings.

Each function takes a Spark session and a folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.exact_duplicates import exact_duplicates
from carelens.llm.language import fit_on_documents, predict_languages
from carelens.llm.mixing import mix_to_weights
from carelens.llm.near_duplicates import near_duplicates
from carelens.llm.near_vectors import near_vectors
from carelens.llm.packing import pack_documents
from carelens.llm.repeated_passages import remove_repeated_passages
from carelens.llm.secrets import RULES, findings, scan_unseen
from carelens.llm.token_files import read_token_files, write_token_files
from carelens.llm.toxicity import fit_on_labels, toxicity_scores
from carelens.llm.url_filter import UrlRule, judge_urls
from carelens.llm.workspace import Workspace

TOXIC_FROM = 0.7
#: Target weights of the training mix by level; other values weigh 1.
MIX_WEIGHTS = {"domain": {"long form": 2.0, "article": 3.0, "note": 1.0},
               "language": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}

URL_RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
             UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with cosine 0.98 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file())


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as bit-packed token ids, then read back from the files."""
    space = Workspace(spark, "token-files")
    target = space.new_path("ids")
    files = space.store(write_token_files(table(spark, folder, "documents"), target,
                                          tokenizer_file(), end_id=2), "files")
    return read_token_files(files, target)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal text but for the case of A-Z, and the one of each group to keep."""
    return (exact_duplicates(table(spark, folder, "documents"))
            .withColumnRenamed("digest", "text_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    predicted = predict_languages(docs, fit_on_documents(docs, _remainder(4) != 2))
    return predicted.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document, from one scan of each distinct text."""
    space = Workspace(spark, "secrets")
    versions = table(spark, folder, "documents").select("doc_id", "text")
    ledger = space.store(scan_unseen(versions), "ledger")
    told = F.coalesce(F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))
    counts = [_count_kind(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return (findings(versions, ledger).withColumn("told", told)
            .select("doc_id", *counts, F.sha2("told", 256).alias("base_sha256"),
                    F.col("told").alias("spans")))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages that appeared earlier are removed."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept_bytes")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document; a third of the labels is held out of training."""
    docs = table(spark, folder, "documents")
    model = fit_on_labels(docs, table(spark, folder, "labels"), _remainder(3) != 1)
    return toxicity_scores(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles agree to 80 % or more."""
    return near_duplicates(table(spark, folder, "documents"), words=4)


def mix_levels(docs: DataFrame) -> dict[str, Column]:
    """Domain by length of the text, then language, then source."""
    size = F.octet_length(docs["text"])
    return {"domain": F.when(size >= 8000, "long form").when(size >= 1000, "article")
            .otherwise("note"), "language": docs["lang"], "source": docs["source"]}


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents selected to the target weights, with the number of times each is used."""
    docs = table(spark, folder, "documents")
    return mix_to_weights(docs, mix_levels(docs), MIX_WEIGHTS).select(
        "doc_id", "lang", "source", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the URL rules or else by its host's place in the web."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)
