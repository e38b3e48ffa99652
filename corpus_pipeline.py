"""A corpus pipeline: from raw documents to packed training sequences.

Stages, each a function of (spark, docs, folder) whose result is written as Parquet and read again
as the next stage's documents: toxic documents go, then exact copies, then near copies; the rest
is mixed to target weights and packed. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.exact_duplicates import exact_duplicates
from carelens.llm.mixing import mix_to_weights
from carelens.llm.near_duplicates import near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.queries import MIX_WEIGHTS, TOXIC_FROM, mix_levels, table, tokenizer_file
from carelens.llm.toxicity import fit_on_labels, toxicity_scores
from carelens.llm.workspace import Workspace

#: Rows that go to a Python worker at once. Texts may be long, and a task holds a batch several times.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS``; batches that are smaller stay so."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, as ids may repeat or be null.

    The rows are stored, so that each keeps its number however often it is read.
    """
    _small_batches(docs.sparkSession)
    return Workspace(docs.sparkSession, "numbered").store(
        docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def _by_number(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the number as ``doc_id``."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered rows less those whose number is a ``doc_id`` of ``dropped``, which is stored first."""
    gone = Workspace(rows.sparkSession, "dropped").store(
        dropped.select(F.col("doc_id").alias("_gone")), "numbers")
    return rows.join(gone, rows["_row"] == gone["_gone"], "left_anti").drop("_row")


def _one_of_each(rows: DataFrame, groups: DataFrame, choice: Column) -> DataFrame:
    """Numbered rows less all of each group but the number that ``choice`` picks.

    ``groups`` has ``doc_id`` (the number) and ``group``; ``choice`` aggregates these and ``id``,
    the row's own id.
    """
    ids = rows.select("_row", F.col("doc_id").alias("id"))
    members = Workspace(rows.sparkSession, "groups").store(
        groups.join(ids, groups["doc_id"] == ids["_row"]).select("doc_id", "group", "id"), "members")
    chosen = members.groupBy("group").agg(choice.alias("doc_id")).select("doc_id")
    return _without(rows, members.join(chosen, "doc_id", "left_anti"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, fitted on all labels, does not score as toxic."""
    rows = _numbered(docs)
    model = fit_on_labels(rows, table(spark, folder, "labels"))
    scores = toxicity_scores(_by_number(rows), model)
    return _without(rows, scores.filter(F.col("score") >= TOXIC_FROM))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = _numbered(docs)
    groups = exact_duplicates(_by_number(rows)).select("doc_id", F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("id", "doc_id"))["doc_id"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicates(_by_number(rows)).select("doc_id", F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min(F.struct(F.isnull("id"), "id", "doc_id"))["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in proportion to the target weights, each as often as its share asks."""
    mixed = mix_to_weights(docs, mix_levels(docs), MIX_WEIGHTS, count_name="_times")
    return mixed.withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))
                            ).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    _small_batches(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact duplicates", drop_exact_duplicates),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources to target weights", mix_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    space, docs = Workspace(spark, "corpus-pipeline"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
