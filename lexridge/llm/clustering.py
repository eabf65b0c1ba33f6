"""Centroid clustering of embeddings in exact integer arithmetic.

The nearest centroid is found in the Walsh-Hadamard domain. The transform of integer vectors is exact
and keeps distances (64 times the squared one), but gathers what vectors have in common in the coarse
coefficients. Squared coefficient differences are therefore added up coarse to fine: what is still to come
lies between the squared difference and the squared sum of the two remaining lengths, so most centroids
are proved to be strictly farther than another one after a few coefficients. Those that are left, ties
included, get all 64.

Centroids and sums are integers, so the result depends neither on the number of tasks nor on their order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexridge.session import work_path

COMPONENTS = 64
SCALE = 256
LARGEST = 1 << 24  # of a scaled component, so that 64 times a squared distance fits into 64 bits
_LEVELS = (0, 2, 6, 16, 64)  # coefficients after which centroids are dropped
_AT_ONCE = 4096
_places = np.arange(COMPONENTS)
_signs = 1.0 - 2.0 * (np.bitwise_count(_places[:, None] & _places) % 2)
_TRANSFORM = _signs[np.argsort((np.diff(_signs, axis=1) != 0).sum(axis=1))].T  # by the number of sign changes


def transformed(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of integer rows, coarse to fine; exact up to ``LARGEST``."""
    return (vectors.astype(float) @ _TRANSFORM).astype(np.int64)


def _remaining(coefficients: np.ndarray) -> np.ndarray:
    """The length of each row from each level on."""
    return np.sqrt(np.stack([(coefficients[:, level:].astype(float) ** 2).sum(axis=1) for level in _LEVELS[1:]], axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, the smaller one on a tie, and the squared distance."""
    own, theirs = transformed(vectors), transformed(centroids)
    own_rest, their_rest = _remaining(own), _remaining(theirs)
    row, centroid = (places.ravel() for places in np.indices((len(own), len(theirs))))
    distance = np.zeros(len(row), np.int64)
    for level, (start, end) in enumerate(zip(_LEVELS, _LEVELS[1:])):
        distance += ((own[row, start:end] - theirs[centroid, start:end]) ** 2).sum(axis=1)
        if end < COMPONENTS:
            one, other = own_rest[row, level], their_rest[centroid, level]
            most = np.full(len(own), np.inf)
            np.minimum.at(most, row, distance + (one + other) ** 2)
            # The margin is far above the rounding of the bounds, so no nearest centroid is lost.
            left = distance + (one - other) ** 2 <= most[row] * (1 + 1e-9) + 1
            row, centroid, distance = row[left], centroid[left], distance[left]
    first = np.lexsort((centroid, distance, row))
    first = first[np.unique(row[first], return_index=True)[1]]
    return centroid[first], distance[first] // COMPONENTS


def scaled(vector: str) -> Column:
    """Each component times ``SCALE``, rounded down. Null for a vector that cannot be used: one with another
    number of components, or with one that is null, not finite or beyond ``LARGEST``."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE <= LARGEST, F.lit(False)))
    return F.when((F.size(vector) == COMPONENTS) & usable, values)


@dataclass
class Clusters:
    """``assigned`` has one row per usable vector: vec_id, cluster, distance (squared). ``centroids`` are the
    ones that it was assigned by, and ``inertia`` their clusters' summed distances."""

    assigned: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """The number of vectors next to each centroid and the sum of each component; every task adds up its own."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, _AT_ONCE):
                some = _matrix(batch.slice(first, _AT_ONCE))
                cluster, _ = nearest(some, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, some)
        columns = [pa.array(range(len(centroids)), pa.int32()), pa.array(counts), *map(pa.array, sums.T)]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *names])

    names = [f"sum_{place}" for place in range(COMPONENTS)]
    of_tasks = vectors.select("vector").mapInArrow(add, ", ".join(["cluster int", *(f"{name} long" for name in ["n", *names])]))
    totals = of_tasks.groupBy("cluster").agg(*(F.sum(name).alias(name) for name in ["n", *names])).collect()
    return {row["cluster"]: (row["n"], [row[name] for name in names]) for row in totals}


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2") -> Clusters:
    """Groups the rows of ``vectors`` (vec_id, embedding) around ``clusters`` centroids.

    The first centroids are the vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256.
    Each round moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    Vectors that :func:`scaled` cannot use are left out, repeated rows count each time, and rows without a
    vec_id come last among the first centroids. With fewer usable vectors than ``clusters`` there are as
    many centroids as vectors, and an empty table gives none. Other columns are not read.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "vectors")
    vectors.select("vec_id", scaled("embedding").alias("vector")).where("vector is not null").write.parquet(path)
    stored = spark.read.parquet(path)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if first else 0):
        for number, (n, total) in _sums(stored, centroids).items():
            if n:
                centroids[number] = [value // n for value in total]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _AT_ONCE):
                some = batch.slice(start, _AT_ONCE)
                cluster, distance = nearest(_matrix(some), centroids)
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    path = work_path(spark, "clusters")
    stored.mapInArrow(assign, "vec_id long, cluster int, distance long").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {row[0]: row[1] for row in assigned.groupBy("cluster").sum("distance").collect()}
    return Clusters(assigned, centroids, [inertia.get(number, 0) for number in range(len(centroids))])
