"""SimHash near-duplicate groups by the generalised pigeonhole principle.

Two fingerprints at ``max_bits`` or fewer differing bits are linked. The 64 bits are grouped into
parts, correlated bits together, and part i gets ``units[i]`` of ``max_bits + 1`` units. Linked
fingerprints then differ in fewer than ``units[i]`` bits of some part, whatever the allocation:
otherwise they would differ in ``max_bits + 1`` bits or more. So each fingerprint looks up, in every
part, the values at up to ``units[i] - 1`` bits from its own, and each pair found is verified. The
allocation that makes the fewest look-ups and candidates, estimated from statistics of all
fingerprints, is found by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb, exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexridge.llm.components import components
from lexridge.llm.encoding import free_name, slices
from lexridge.session import work_path

_BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer; 0 for a text without words.

    A-Z count as a-z, ASCII white space separates words, and repeated shingles count each time. A
    bit is set if it is set in over half of the shingles' XXH64 values. A text of fewer words than a
    shingle has is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(min(words, len(parts))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles), "<u8")
    set_in = np.zeros(_BITS, np.int64)
    for first in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[first : first + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as one more column, a signed 64-bit integer.

    No column may have the new name yet; :func:`~lexridge.llm.encoding.free_name` finds one.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(text, words) for text in batch.column("text").to_pylist()], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j, over all of them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((_BITS, _BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            yield pa.RecordBatch.from_pydict({"cell": pa.array([-1], pa.int32()), "n": pa.array([len(values)], pa.int64())})
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(_BITS**2), pa.int32()), "n": pa.array(both.ravel().astype(np.int64))})

    cells = {row[0]: row[1] for row in prints.mapInArrow(count, "cell int, n long").groupBy("cell").sum("n").collect()}
    return cells.get(-1, 0), np.array([cells.get(i, 0) for i in range(_BITS**2)], float).reshape(_BITS, _BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, each grown by the bit most correlated with it."""
    left, groups = set(range(len(correlation))), []
    for part in range(parts, 0, -1):
        group = [min(left)]
        left -= set(group)
        while len(group) * part < len(left) + len(group):
            group.append(max(left, key=lambda bit: (correlation[bit, group].sum(), -bit)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]]) -> tuple[float, list[int]]:
    """The cheapest way to give all units to the parts; ``costs[i][u]`` is the cost of u units for part i."""
    n_units = len(costs[0]) - 1
    best = {0: (0.0, [])}
    for cost in costs:
        best = {
            total: min((best[total - u][0] + cost[u], [*best[total - u][1], u]) for u in range(total + 1) if total - u in best)
            for total in range(n_units + 1)
        }
    return best[n_units]


def plan(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The groups of bits to look up, each with the number of bits that may differ there."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.clip((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread), -1, 1) ** 2
    np.fill_diagonal(correlation, 1)
    differ = np.clip(2 * share * (1 - share), 1e-6, 0.5)
    plans = []
    for parts in range(2, max_bits + 2):
        groups = group_bits(correlation, parts)
        costs = []
        for group in groups:
            # Correlated bits tell fingerprints apart as fewer independent ones would.
            free = len(group) ** 2 / correlation[np.ix_(group, group)].sum()
            p, cost = differ[group].mean(), [0.0]
            for units in range(1, max_bits + 2):
                near = sum(
                    exp(lgamma(free + 1) - lgamma(k + 1) - lgamma(free - k + 1) + k * log(p) + (free - k) * log(1 - p))
                    for k in range(min(units, int(free) + 1))
                )
                look_ups = 1 + sum(comb(len(group), k) for k in range(units))
                cost.append(n * look_ups + n * n / 2 * min(1.0, near))
            costs.append(cost)
        cost, units = allocate(costs)
        plans.append((cost, [(group, u - 1) for group, u in zip(groups, units) if u]))
    return min(plans)[1] if plans else [(list(range(_BITS)), 0)]


def _signed(bits: Iterable[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs a < b of the distinct values ``fingerprint`` that differ in at most ``max_bits`` bits."""
    spark = prints.sparkSession
    n, both = _bit_statistics(prints)
    stored, looked_up = [], []
    for part, (bits, near) in enumerate(plan(n, both, max_bits)):
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
        changes = [_signed(some) for k in range(near + 1) for some in combinations(bits, k)]
        stored.append(prints.select(F.lit(part).alias("part"), value.alias("value"), F.col("fingerprint").alias("a")))
        change = F.explode(F.array(*map(F.lit, changes))) if len(changes) > 1 else F.lit(0)
        looked_up.append(
            prints.select("fingerprint", value.alias("own"), change.alias("change")).select(
                F.lit(part).alias("part"), F.col("own").bitwiseXOR(F.col("change")).alias("value"), F.col("fingerprint").alias("b")
            )
        )
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    verified = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    path = work_path(spark, "simhash-links")
    union(stored).join(union(looked_up), ["part", "value"]).where(verified).select("a", "b").distinct().write.parquet(path)
    return spark.read.parquet(path)


def groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """The group of every fingerprint in ``prints`` (doc_id, fingerprint).

    Returns fingerprint, group_id (the smallest doc_id that is reached over links, null if none of
    the group's rows has one) and group_key (one fingerprint of the group). Equal fingerprints are
    one node, so groups of copies, of any size, add no pair.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    path = work_path(prints.sparkSession, "simhash-distinct")
    distinct.write.parquet(path)
    distinct = prints.sparkSession.read.parquet(path)
    roots = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    keyed = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("group_key")
    )
    smallest = keyed.groupBy("group_key").agg(F.min("doc_id").alias("group_id"))
    return keyed.join(smallest, "group_key").select("fingerprint", "group_id", "group_key")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its fingerprint and group: doc_id, fingerprint, group_id.

    A null or empty text has fingerprint 0, which links like any other. Repeated rows give repeated
    rows; rows without a doc_id are grouped but never name a group. Other columns are not read.
    """
    path = work_path(docs.sparkSession, "simhash")
    with_fingerprint(docs.select("doc_id", "text"), "fingerprint", words).select("doc_id", "fingerprint").write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    return prints.join(groups(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "group_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id.

    All columns are kept, whatever their names. Of repeated rows with that doc_id one stays, and of
    a group without any doc_id as well.
    """
    mark, key, first = (free_name(docs, name) for name in ("fingerprint_of_text", "group_key_of_text", "group_id_of_text"))
    path = work_path(docs.sparkSession, "simhash")
    with_fingerprint(docs.select("doc_id", "text"), "fingerprint", words).select("doc_id", "fingerprint").write.parquet(path)
    found = groups(docs.sparkSession.read.parquet(path), max_bits).toDF(mark, first, key)
    kept = with_fingerprint(docs, mark, words).join(found, mark).where(F.col("doc_id").eqNullSafe(F.col(first)))
    return kept.dropDuplicates([key]).select(*docs.columns)
