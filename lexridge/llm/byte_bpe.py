"""Byte-level BPE encoding and decoding of texts of any length.

A text is cut into overlapping chunks, which separate tasks split into pre-tokens. Where the splits
of two neighbours have a boundary in common, they agree from there on, because a pre-token depends
only on what follows its start. Chunks are stitched at the first such boundary and the pieces between
stitches are encoded separately. Chunks without a common boundary (one unbroken word longer than the
overlap) are joined first. Most texts are one chunk and are encoded where they are read.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexridge.llm.encoding import SPLIT_PATTERN, slices

CHUNK = 1 << 15
OVERLAP = 1 << 12
_LOOK_AHEAD = 3  # a contraction needs two more letters to be told from an apostrophe
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


@functools.cache
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@functools.cache
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


def boundaries(text: str, last: bool) -> list[int]:
    """The starts of the pre-tokens of a chunk, without those that text after the chunk could move."""
    starts = [match.start() for match in _PRE_TOKEN.finditer(text)]
    if last:
        return starts
    ends = [*starts[1:], len(text)]
    return [start for start, before in zip(starts, [0, *ends]) if before <= len(text) - _LOOK_AHEAD]


def encode(docs: DataFrame, ranks_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The ids of every text of ``docs`` (doc_id, text): doc_id, ids (array of int).

    Every match of the split pattern is merged separately, without special tokens. A null or empty
    text has an empty array. Repeated rows and rows without a doc_id are kept. Other columns are not
    read. ``ranks_file`` must be readable on every executor.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        for batch in slices(batches):
            ids = [encoding.encode_ordinary(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, "doc_id long, ids array<int>")
    return short.union(_encode_long(rows.where(F.length("text") > chunk), ranks_file, chunk, overlap))


def _encode_long(rows: DataFrame, ranks_file: str, chunk: int, overlap: int) -> DataFrame:
    """Encodes texts of several chunks, each chunk in a task of its own."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=0):
            doc_id, text, row = batch.column("doc_id")[0].as_py(), batch.column("text")[0].as_py(), batch.column("row")[0].as_py()
            for start in range(0, len(text), chunk):
                yield pa.RecordBatch.from_pylist(
                    [{"row": row, "doc_id": doc_id, "start": start, "size": len(text), "text": text[start : start + chunk + overlap]}],
                    chunks,
                )

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            heads, tails = [], []
            for start, size, text in zip(*(batch.column(name).to_pylist() for name in ("start", "size", "text"))):
                found = [start + at for at in boundaries(text, start + len(text) == size)]
                heads.append([at for at in found if at < start + overlap])
                tails.append([at for at in found if at >= start + chunk])
            marks = [pa.array(column, pa.list_(pa.int64())) for column in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "head", "tail"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        for batch in slices(batches):
            ids = []
            for text, tail in zip(batch.column("text").to_pylist(), batch.column("after").to_pylist()):
                end = len(text) - tail
                ids.append([i for match in _PRE_TOKEN.finditer(text) if match.start() < end for i in encoding.encode_ordinary(match[0])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("first"), pa.array(ids, pa.list_(pa.int32()))],
                ["row", "doc_id", "first", "ids"],
            )

    chunks = pa.schema([("row", pa.string()), ("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("text", pa.string())])
    columns = "row string, doc_id long, start long, size long, text string"
    # Equal rows share a key and are counted, so that each chunk belongs to one text.
    keyed = rows.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    keyed = keyed.withColumn("row", F.concat_ws(":", F.sha2("text", 256), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "copies"))
    spread = keyed.mapInArrow(cut, columns).repartition("row", "start")
    marked = spread.mapInArrow(mark, f"{columns}, head array<long>, tail array<long>")

    in_text = Window.partitionBy("row").orderBy("start")
    stitch = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    stitched = marked.withColumn("from", F.when(F.col("start") == 0, F.lit(0)).otherwise(stitch))
    joined = stitched.withColumn("first", F.max("from").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = joined.groupBy("row", "doc_id", "first", "size").agg(
        F.array_sort(F.collect_list(F.struct("start", "text"))).alias("chunks"), F.max("start").alias("last")
    )
    # The text from the stitch on; where chunks were joined, each gives what the next one has not.
    whole = F.concat(
        F.array_join(F.transform(F.expr("slice(chunks, 1, size(chunks) - 1)"), lambda c: F.substring(c["text"], 1, chunk)), ""),
        F.element_at("chunks", -1)["text"],
    )
    text = F.expr(f"substring(whole, int(first - chunks[0].start) + 1, {2**31 - 1})")
    next_first = F.coalesce(F.lead("first").over(Window.partitionBy("row").orderBy("first")), "size")
    held_to = F.least(F.col("last") + chunk + overlap, F.col("size"))
    ready = pieces.withColumn("whole", whole).select(
        "row", "doc_id", "first", text.alias("text"), (held_to - next_first).alias("after")
    )
    encoded = ready.mapInArrow(merge, "row string, doc_id long, first long, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("first", "ids")))
    texts = encoded.groupBy("row", "doc_id").agg(F.flatten(F.transform(in_order, lambda piece: piece["ids"])).alias("ids"))
    copies = F.expr("sequence(1, int(substring_index(row, ':', -1)))")
    return texts.select("doc_id", "ids", F.explode(copies)).select("doc_id", "ids")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for, as ``decoded``.

    Bytes, not text: ids that were cut anywhere need not be whole characters. Null ids give no bytes.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks_file).__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                texts = [b"".join(map(token, ids or ())) for ids in some.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids array<int>, decoded binary")
