"""Harmonic packing of documents into training sequences.

A bin holds ``capacity`` ids. Lengths fall into reciprocal-capacity classes: a piece of class k is at
most capacity / k long, and k such pieces always fit, so every bin of the class takes exactly k. No
worker needs to know the open bins of another: pieces are numbered within their class, and the
number divided by k is the bin.

Documents may be cut, and cuts go where they cost no padding: whole bins first, then halves,
quarters and eighths of a bin, which fill their bins exactly. Only what is left, shorter than an
eighth, leaves a small gap. The last, incomplete bins of all classes (fewer pieces than classes times
their size, whatever the input) are filled anew one after another.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexridge.llm.encoding import encoder, slices
from lexridge.session import work_path

SMALLEST_EXACT = 8  # the exact classes are 1, 2, 4 and this one
_PIECES = "part long, size_class int, number long, doc_id long, start long, length long, doc_tokens long, ids binary"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """The pieces of a document of ``length`` ids, in order, as (length, class).

    Class k has pieces of exactly ``capacity / k``, class -k shorter ones of which k fit as well.
    """
    pieces = [(capacity, 1)] * (length // capacity)
    rest, k = length % capacity, 2
    while rest and k <= SMALLEST_EXACT:
        if capacity % k == 0 and rest >= capacity // k:
            pieces.append((capacity // k, k))
            rest -= capacity // k
        else:
            k *= 2
    if rest:
        pieces.append((rest, -(capacity // rest)))
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Places every id of ``docs`` (doc_id, text) in one sequence of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset (its place in the sequence, without gaps) and ids (little-endian unsigned
    32-bit integers). Each document ends with ``end_id``; a null text counts as empty and so is that
    one id. Repeated rows are packed as often as they occur, and a null doc_id is kept. Other columns
    are not read. An empty table gives no piece.
    """
    spark = docs.sparkSession

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(tokenizer_file).encode, struct.pack("<I", end_id), TaskContext.get().partitionId()
        numbers: dict[int, int] = {}
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids, start = encode(text) + end, 0
                total = len(ids) // 4
                for length, k in cut(total, capacity):
                    number = numbers.get(k, 0)
                    numbers[k] = number + 1
                    rows.append((part, k, number, doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

    path = work_path(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(pieces, _PIECES).write.parquet(path)
    stored = spark.read.parquet(path)

    # Whole bins need no neighbour. Of the rest, one row per task and class says where the task's
    # numbers start and where whole bins end.
    shared = ["doc_id", "start", "length", "doc_tokens"]
    of_task = (F.shiftleft("part", 24) + F.col("number")) * (2 * capacity + 1) + capacity + 1
    alone = stored.where("size_class = 1").select(*shared, of_task.alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")
    stored = stored.where("size_class <> 1")
    counts = stored.groupBy("size_class", "part").agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("size_class")
    before = F.sum("n").over(of_class.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("size_class", "part", F.coalesce(before, F.lit(0)).alias("first"), F.sum("n").over(of_class).alias("total"))
    numbered = stored.join(firsts, ["size_class", "part"]).withColumn("number", F.col("first") + F.col("number"))
    k = F.abs("size_class")
    whole = F.col("number") < F.col("total") - F.col("total") % k

    # Pieces of exact classes know their offset; the others are summed up within their bin.
    exact = F.col("size_class") > 0
    sequence = F.floor(F.col("number") / k) * (2 * capacity + 1) + capacity + F.col("size_class")
    placed = numbered.where(whole & exact).select(
        *shared, sequence.alias("sequence_id"), ((F.col("number") % k) * F.col("length")).alias("offset"), "ids"
    )
    in_bin = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        numbered.where(whole & ~exact)
        .select(*shared, "number", sequence.alias("sequence_id"), "ids")
        .withColumn("offset", F.coalesce(F.sum("length").over(in_bin), F.lit(0)))
        .select(*shared, "sequence_id", "offset", "ids")
    )
    return alone.unionByName(placed).unionByName(filled).unionByName(_remainder(numbered.where(~whole), shared, capacity))


def _remainder(pieces: DataFrame, shared: list[str], capacity: int) -> DataFrame:
    """The pieces of incomplete bins, one after another in bins of their own, cut where a bin ends."""
    in_order = Window.orderBy("size_class", "number").rowsBetween(Window.unboundedPreceding, -1)
    at = pieces.withColumn("at", F.coalesce(F.sum("length").over(in_order), F.lit(0)))
    end = F.col("at") + F.col("length")
    bins = F.sequence(F.floor(F.col("at") / capacity), F.floor((end - 1) / capacity))
    cuts = at.withColumn("bin", F.explode(bins)).withColumn("from", F.greatest("at", F.col("bin") * capacity))
    length = F.least(end, (F.col("bin") + 1) * capacity) - F.col("from")
    skipped = F.col("from") - F.col("at")
    return cuts.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        "doc_tokens",
        (F.col("bin") * (2 * capacity + 1) + capacity).alias("sequence_id"),  # as of class 0
        (F.col("from") % capacity).alias("offset"),
        F.expr("substring(ids, int(4 * (`from` - at)) + 1, int(4 * (least(at + length, (bin + 1) * %d) - `from`)))" % capacity).alias("ids"),
    )


_NAMES = [field.split()[0] for field in _PIECES.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[field.split()[1]] for field in _PIECES.split(", ")]
