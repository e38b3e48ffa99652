"""Token ids in bit-packed files: each id takes the fewest bits that hold the vocabulary.

A file holds the ids of a run of documents in ascending ``doc_id`` order, cut into blocks of a
fixed number of ids. Layout: magic bytes, the packed blocks, then a footer (zlib-compressed JSON
header, document ids, document starts and block offsets) and the footer's length. Any block
unpacks by itself with numpy, so one document is read without the ones before it.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.encoding import encode_batches, encoder_of

MAGIC = b"TOKBITS1"
BLOCK_IDS = 8192
#: Stands for a null document id in the footer, next to a flag.
NO_ID = -(2 ** 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide unsigned numbers, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    raw = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits],
                       bitorder="little").tobytes()


def unpack(raw: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(raw, dtype=f"<u{bits // 8}", count=count).astype("<u4")
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :bits] = np.unpackbits(np.frombuffer(raw, np.uint8), count=count * bits,
                                   bitorder="little").reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Appends documents to one file, keeping at most one block of ids in memory."""

    def __init__(self, stream, vocabulary: int) -> None:
        self._stream = stream
        self.bits = max(1, int(vocabulary - 1).bit_length())
        self._rest = np.empty(0, "<u4")
        self._doc_ids: list[int | None] = []
        self._starts, self._blocks = [0], [len(MAGIC)]
        stream.write(MAGIC)

    def append(self, doc_ids: list[int | None], encoded: list[bytes]) -> None:
        self._doc_ids += doc_ids
        lengths = np.fromiter((len(e) // 4 for e in encoded), np.int64, len(encoded))
        self._starts += (self._starts[-1] + np.cumsum(lengths)).tolist()
        ids = np.concatenate([self._rest, np.frombuffer(b"".join(encoded), "<u4")])
        whole = len(ids) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._write(ids[at:at + BLOCK_IDS])
        self._rest = ids[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        raw = pack(ids, self.bits)
        self._stream.write(raw)
        self._blocks.append(self._blocks[-1] + len(raw))

    def finish(self) -> tuple[int, int]:
        """Write the footer; returns the numbers of documents and ids."""
        if len(self._rest):
            self._write(self._rest)
        head = json.dumps({"bits": self.bits, "block_ids": BLOCK_IDS, "docs": len(self._doc_ids),
                           "blocks": len(self._blocks)}).encode()
        doc_ids = np.array([NO_ID if d is None else d for d in self._doc_ids], "<i8")
        foot = zlib.compress(struct.pack("<I", len(head)) + head + doc_ids.tobytes()
                             + np.array(self._starts, "<i8").tobytes()
                             + np.array(self._blocks, "<i8").tobytes(), 1)
        self._stream.write(foot + struct.pack("<Q", len(foot)))
        return len(self._doc_ids), self._starts[-1]


class TokenFile:
    """Reads a bit-packed file, whole or by document."""

    def __init__(self, source) -> None:
        self._source = source
        size = source.size()
        length = struct.unpack("<Q", source.read_at(8, size - 8))[0]
        foot = zlib.decompress(source.read_at(length, size - 8 - length))
        head_size = struct.unpack("<I", foot[:4])[0]
        head = json.loads(foot[4:4 + head_size])
        self.bits, self.block_ids = head["bits"], head["block_ids"]
        numbers = np.frombuffer(foot, "<i8", offset=4 + head_size)
        docs = head["docs"]
        self.doc_ids = [None if d == NO_ID else d for d in numbers[:docs].tolist()]
        self.starts = numbers[docs:2 * docs + 1]
        self.blocks = numbers[2 * docs + 1:]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids at positions ``start`` to ``end`` of the file; reads only their blocks."""
        if end <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        raw = self._source.read_at(int(self.blocks[last + 1] - self.blocks[first]),
                                   int(self.blocks[first]))
        parts = []
        for k in range(first, last + 1):
            at = int(self.blocks[k] - self.blocks[first])
            count = min(self.block_ids, int(self.starts[-1]) - k * self.block_ids)
            parts.append(unpack(raw[at:int(self.blocks[k + 1] - self.blocks[first])],
                                self.bits, count))
        return np.concatenate(parts)[start - first * self.block_ids:end - first * self.block_ids]

    def document(self, index: int) -> np.ndarray:
        return self.ids(int(self.starts[index]), int(self.starts[index + 1]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every document and write bit-packed files under ``folder``, in ``doc_id`` order.

    Each text (null: empty) is encoded without special tokens and followed by ``end_id``. Rows
    with a null ``doc_id`` come first; repeated ids stay as rows of their own. Returns one row per
    file: ``path``, ``part`` (its place in the order), ``n_docs``, ``n_ids``. Store the result
    once: each evaluation writes new files, and only files named in the stored rows count, so a
    task that runs again leaves at most an unnamed file.
    """
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith(
        "file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, writer = TaskContext.get().partitionId(), None
        path = f"{root}/{part:06d}-{uuid4().hex}.tok"
        for doc_ids, encoded in encode_batches(batches, tokenizer_path, end_id):
            if writer is None:
                stream = store.open_output_stream(path)
                writer = TokenFileWriter(stream, max(end_id + 1,
                                                     encoder_of(tokenizer_path).vocabulary))
            writer.append(doc_ids, encoded)
        if writer is not None:
            n_docs, n_ids = writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "part": pa.array([part], pa.int32()), "n_docs": [n_docs],
                 "n_ids": [n_ids]})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(write, "path string, part int, n_docs long, n_ids long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the written files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian unsigned 32-bit numbers."""
    store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith(
        "file:") else fs.LocalFileSystem()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    for at in range(0, len(file.doc_ids), 1000):
                        until = min(at + 1000, len(file.doc_ids))
                        first = int(file.starts[at])
                        ids = file.ids(first, int(file.starts[until]))
                        cuts = (file.starts[at:until + 1] - first).tolist()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(file.doc_ids[at:until], pa.int64()),
                            "start": pa.array(file.starts[at:until] + base, pa.int64()),
                            "n_tokens": pa.array(np.diff(cuts), pa.int64()),
                            "ids_crc32": pa.array(
                                [zlib.crc32(ids[a:b].tobytes())
                                 for a, b in zip(cuts, cuts[1:], strict=False)], pa.int64())})

    # One row per file: a handful of counts, summed in file order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.repartition(spread, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
