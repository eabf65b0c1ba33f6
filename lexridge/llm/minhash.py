"""MinHash fingerprints of documents, and near-duplicate pairs by signature bands.

A text's shingles of ``WORDS`` words are hashed, and ``PERMUTATIONS`` universal hash functions reorder
the hashes. A signature keeps a short digest of the smallest one of each; the share of equal places in
two signatures estimates the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexridge.llm.encoding import slices
from lexridge.session import work_path

WORDS = 5
PERMUTATIONS = 128
BANDS = 32
SIMILAR = 0.8
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PERMUTATIONS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of a text's word shingles, A-Z as a-z. A text of fewer words is one
    shingle, one without words has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        runs = (runs ^ own[place : place + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(text: str | None) -> np.ndarray:
    """PERMUTATIONS digests of 16 bits; all are 0 for a text without words."""
    hashes, least = shingles(text), np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    for first in range(0, len(hashes), 1024):
        some = hashes[None, first : first + 1024]
        least = np.minimum(least, (some * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    digests = ((least ^ least >> np.uint64(32)) * _MIX >> np.uint64(48)).astype("<u2")
    return digests if len(hashes) else np.zeros(PERMUTATIONS, "<u2")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated similarity of two texts, 0 to 1."""
    return float(np.mean(one == other))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_NAMES = [column.split()[0] for column in _COLUMNS.split(", ")]


def _compare(doc_id: int | None, text: str, own: np.ndarray, following: str, next_signature: np.ndarray) -> tuple:
    changed = edited(text, following)
    of_changed = own if changed == text else signature(changed)
    digest = hashlib.sha256(changed.encode()).hexdigest()
    return doc_id, len(text), digest, own.tobytes(), of_changed.tobytes(), likeness(own, of_changed), likeness(own, next_signature)


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text of ``docs`` (doc_id, text) and an edited form of it.

    The edited form ends with the beginning of the next document in doc_id order (the first one
    follows the last). Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex),
    near_edited and near_next: the likeness to the edited form and to the next document. A null text
    counts as empty, rows without a doc_id come first, and rows that share one are ordered by text.
    Other columns are not read.

    Documents are ordered over range partitions. A task lacks only what follows its last document: it
    hands on that text and its first one, and these few rows are compared in a second step.
    """
    spark = docs.sparkSession

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, first = TaskContext.get().partitionId(), None, None
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                own = signature(text)
                if before:
                    rows.append((*_compare(*before, text, own), None, None, None))
                else:
                    first = text
                before = doc_id, text, own
            yield _batch(rows)
        if before:
            yield _batch([(before[0], *[None] * 6, part, first, before[1])])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "last", "following"))):
                yield _batch([(*_compare(doc_id, text, signature(text), following, signature(following)), None, None, None)]).select(_NAMES)

    path = work_path(spark, "minhash")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(compare, f"{_COLUMNS}, part long, first string, last string").write.parquet(path)
    stored = spark.read.parquet(path)
    ends, by_part = stored.where("part is not null"), Window.orderBy("part")
    wrapped = F.first("first").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    following = ends.select("doc_id", "last", F.coalesce(F.lead("first").over(by_part), wrapped).alias("following"))
    complete = stored.where("part is null").select(_NAMES).union(following.mapInArrow(finish, _COLUMNS))
    return complete.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_NAMES, "part", "first", "last"])


def similar_pairs(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Pairs of different texts of ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity
    of ``least`` or more: a, b (the smallest doc_id of each text, a < b) and similarity.

    Texts that share a band of their signatures are candidates, and the exact similarity of their
    shingles decides. Equal texts are one, so copies add no pair. Texts without words and rows without
    a doc_id are left out. A pair at 0.8 is missed with a chance of about one in ten million.
    """
    spark = docs.sparkSession
    rows_of_band = PERMUTATIONS // BANDS

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            bands = [signature(text).view("<i8").reshape(BANDS, -1)[:, 0].tolist() if text.split() else [] for text in texts]
            sets = [shingles(text).view(np.int64) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "bands", "shingles"])

    assert rows_of_band * 2 == 8, "a band is one 64-bit integer"
    distinct = docs.where("text is not null and doc_id is not null").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    path = work_path(spark, "minhash-bands")
    distinct.select("doc_id", "text").mapInArrow(sign, "doc_id long, bands array<long>, shingles array<long>").write.parquet(path)
    stored = spark.read.parquet(path)
    banded = stored.select("doc_id", F.posexplode("bands").alias("band", "value"))
    left, right = banded.withColumnRenamed("doc_id", "a"), banded.withColumnRenamed("doc_id", "b")
    pairs = left.join(right, ["band", "value"]).where("a < b").select("a", "b").distinct()
    sets = lambda name: stored.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    similarity = common / (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(sets("a"), "a").join(sets("b"), "b").select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= least)
