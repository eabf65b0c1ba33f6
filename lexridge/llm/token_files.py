"""Token-id files: a corpus as one long sequence of ids, packed in patched frame-of-reference blocks.

``write_token_files`` orders the documents by ``doc_id`` over range partitions; every task encodes
its documents and writes one file. ``read_token_files`` reads the files back, one task per file, and
returns each document's ids and its place in the whole sequence.

A file holds blocks of ``BLOCK`` ids. Of each block the smallest id is subtracted, the differences
are packed at the bit width that holds ``PERCENTILE`` per cent of them, and larger ones keep their
low bits there while their high bits go to an exception list. The footer has the start of every
block, so a reader can seek to any id, and the id and length of every document.

Files are written under names of their own, and the listing beside them is a Parquet table that
Spark commits. A task that is run again writes a new file, and only the committed one is listed.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexridge.llm.encoding import encoder, slices

BLOCK = 4096
PERCENTILE = 98
_MAGIC = b"PFORIDS1"
_HEAD = struct.Struct("<IIHBB")  # smallest id, exceptions, ids in the block less one, bit width, unused
_BATCH_IDS = 1_000_000


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to 65,536 unsigned 32-bit ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    rank = -(-PERCENTILE * (len(rest) - 1) // 100)
    width = int(np.partition(rest, rank)[rank]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    used = rest.view(np.uint8).reshape(-1, 4)[:, : (width + 7) // 8]
    bits = np.unpackbits(used, axis=1, bitorder="little")[:, :width]
    return b"".join(
        (
            _HEAD.pack(low, len(over), len(ids) - 1, width, 0),
            np.packbits(bits, bitorder="little").tobytes(),
            over.astype("<u2").tobytes(),
            (rest[over] >> np.uint32(width)).astype("<u4").tobytes() if len(over) else b"",
        )
    )


def unpack_block(block: bytes) -> np.ndarray:
    """The ids of one packed block."""
    low, n_over, last, width, _ = _HEAD.unpack_from(block)
    n = last + 1
    packed = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    raw = np.frombuffer(block, np.uint8, packed, _HEAD.size)
    bits[:, :width] = np.unpackbits(raw, count=n * width, bitorder="little").reshape(n, width)
    ids = np.packbits(bits, bitorder="little").view("<u4").copy()
    at = np.frombuffer(block, "<u2", n_over, _HEAD.size + packed)
    high = np.frombuffer(block, "<u4", n_over, _HEAD.size + packed + 2 * n_over)
    if n_over:
        ids[at] |= high << np.uint32(width)
    return ids + np.uint32(low)


class TokenFileWriter:
    """Writes documents to one open binary stream; holds less than a block between documents."""

    def __init__(self, stream):
        self._stream = stream
        self._stream.write(_MAGIC)
        self._at = len(_MAGIC)
        self._waiting = np.empty(0, "<u4")
        self._starts, self._doc_ids, self._lengths = [], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids) // 4)
        self._waiting = np.concatenate((self._waiting, np.frombuffer(ids, "<u4")))
        whole = len(self._waiting) // BLOCK * BLOCK
        for first in range(0, whole, BLOCK):
            self._write(self._waiting[first : first + BLOCK])
        self._waiting = self._waiting[whole:]

    def _write(self, ids: np.ndarray) -> None:
        block = pack_block(ids)
        self._starts.append(self._at)
        self._stream.write(block)
        self._at += len(block)

    def close(self) -> tuple[int, int]:
        """Ends the file; returns the numbers of documents and ids."""
        if len(self._waiting):
            self._write(self._waiting)
        self._starts.append(self._at)
        table = pa.table({"doc_id": pa.array(self._doc_ids, pa.int64()), "length": pa.array(self._lengths, pa.int64())})
        footer = io.BytesIO()
        with pa.ipc.new_stream(footer, table.schema) as out:
            out.write_table(table)
        starts = np.array(self._starts, "<u8").tobytes()
        self._stream.write(starts + footer.getvalue() + struct.pack("<QQ", len(self._starts), footer.tell()))
        return len(self._lengths), sum(self._lengths)


def documents_in(stream) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of an open token file: its id, its start in the file, its ids."""
    size = stream.size()
    stream.seek(size - 16)
    n_starts, footer_size = struct.unpack("<QQ", stream.read(16))
    stream.seek(size - 16 - footer_size - 8 * n_starts)
    starts = np.frombuffer(stream.read(8 * n_starts), "<u8").tolist()
    footer = pa.ipc.open_stream(stream.read(footer_size)).read_all()
    stream.seek(0)
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a token-id file")
    blocks = (unpack_block(stream.read(end - start)) for start, end in zip(starts, starts[1:]))
    held, n_held, at = [], 0, 0
    for doc_id, length in zip(footer["doc_id"].to_pylist(), footer["length"].to_pylist()):
        while n_held < length:
            held.append(next(blocks))
            n_held += len(held[-1])
        ids = held[0] if len(held) == 1 else np.concatenate(held) if held else np.empty(0, "<u4")
        yield doc_id, at, ids[:length]
        held, n_held, at = [ids[length:]], n_held - length, at + length


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Writes the ids of every text of ``docs`` (doc_id, text), in ascending doc_id order, under ``path``.

    Each document's ids end with ``end_id``. A null text counts as empty. Rows without a doc_id come
    first; rows that share a doc_id are ordered by text. Other columns are not read. An empty table
    gives an empty listing. ``path`` must be on storage that all executors share.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, struct.pack("<I", end_id)
        rows = (row for batch in slices(batches) for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))
        first = next(rows, None)
        if first is None:
            return
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(f"{folder}/ids")
        name = f"ids/{uuid.uuid4().hex}.pfor"
        with store.open_output_stream(f"{folder}/{name}") as stream:
            out = TokenFileWriter(stream)
            out.add(first[0], encode(first[1]) + end)
            for doc_id, text in rows:
                out.add(doc_id, encode(text) + end)
            n_docs, n_ids = out.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, file string, n_docs long, n_ids long").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document under ``path``: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for file in (file for batch in batches for file in batch.to_pylist()):
            with store.open_input_file(f"{folder}/{file['file']}") as stream:
                rows, size = [], 0
                for doc_id, start, ids in documents_in(stream):
                    rows.append((doc_id, file["before"] + start, len(ids), ids.tobytes()))
                    size += len(ids)
                    if size >= _BATCH_IDS:
                        yield _documents(rows)
                        rows, size = [], 0
                yield _documents(rows)

    files = spark.read.parquet(f"{path}/files")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [])
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "n_tokens", "ids"])
