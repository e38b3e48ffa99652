"""Secret scans over versioned texts with a ledger of what was scanned before.

Every version of every path is addressed by the digest of its content. A content is scanned once
per version of the rules, however many paths hold it and however often the scan runs; findings
are joined back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("blob_id string, rule_version string, "
                 "spans array<struct<kind: string, start: int, end: int>>")


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets.

    ``needs`` lists lower-case strings of which any match holds at least one.
    """

    kind: str
    pattern: str
    group: int
    least: int
    needs: tuple[str, ...] = ()


RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 12,
         ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Change it with the rules: contents are then scanned again.
RULE_VERSION = "1"


def find_spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans of secrets by start, then by the order of the rules; ends are exclusive."""
    lowered = text.lower()
    found = []
    for order, rule in enumerate(rules):
        if rule.needs and not any(word in lowered for word in rule.needs):
            continue
        for match in re.finditer(rule.pattern, text):
            start, end = match.span(rule.group)
            if end - start >= rule.least:
                found.append((match.start(), order, match.end(), rule.kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def with_blob_ids(versions: DataFrame) -> DataFrame:
    """Texts (null: empty) with the digest of their content as ``blob_id``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return versions.withColumn("text", text).withColumn("blob_id", F.sha2(F.col("text"), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows for the contents in ``versions`` that ``ledger`` lacks under these rules.

    ``versions`` needs a ``text`` column only; append the result to the ledger. Contents without
    findings get a row with an empty list, so that they are not scanned again.
    """
    blobs = with_blob_ids(versions.select("text")).select("blob_id", "text").distinct()
    if ledger is not None:
        seen = ledger.filter(F.col("rule_version") == rule_version).select("blob_id").distinct()
        blobs = blobs.join(seen, "blob_id", "left_anti")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for batch in batches:
            spans = [find_spans(text.as_py(), rules) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([rule_version] * len(spans), pa.string()),
                 pa.array(spans, kind)], ["blob_id", "rule_version", "spans"])

    return blobs.select("blob_id", "text").mapInArrow(scan, LEDGER_SCHEMA)


def findings(versions: DataFrame, ledger: DataFrame,
             rule_version: str = RULE_VERSION) -> DataFrame:
    """Every version's columns but its text, with ``blob_id`` and its content's ``spans``."""
    known = (ledger.filter(F.col("rule_version") == rule_version)
             .select(F.col("blob_id").alias("_blob"), F.col("spans").alias("_spans")))
    keyed = with_blob_ids(versions).drop("text")
    return (keyed.join(known, keyed["blob_id"] == known["_blob"], "left")
            .withColumn("spans", F.col("_spans")).drop("_blob", "_spans"))
