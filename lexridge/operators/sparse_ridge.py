"""Ridge regression on sparse rows, for feature counts that no single machine should hold.

A model minimises ``mean((y - x.beta)^2) + lam |beta|^2`` without intercept, one feature per term. Its
coefficients are rows of a table, as are the rows' entries, so both are spread over the executors.

The minimum solves ``(X'X / n + lam) beta = X'y / n``. Conjugate gradients find it from products with X
and X' alone. For rows of length 1 or less the number of steps depends on ``lam`` and the wanted precision, not on the
number of rows or features. Several models share the steps.

Rows are dealt into blocks once and stay where they are. In a step a block gets the coefficients of its own terms and
gives one sum per term, so what is shuffled per step grows with the blocks' vocabularies, not with their entries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexridge.session import work_path

MODELS_AT_ONCE = 32  # four columns each
BLOCK_ENTRIES = 3_000_000  # 24 bytes each
SMALL_BLOCK, SPREAD = 500_000, 12  # a small table has up to SPREAD blocks, to have more tasks, but none smaller than this


def fit_one_per_class(entries: DataFrame, classes: DataFrame, names: Sequence[str], lam: float, precision: float = 3e-4) -> DataFrame:
    """Fits, for each class in ``names``, a model whose label is 1 on the rows of that class and 0 on all others.

    ``entries`` (key, term, u) are the non-zero values of the rows and are read more than once, so they should be a
    stored table. ``classes`` (key, class) names every row once, rows without entries included; a null class is none of
    ``names``. Returns (class, term, value) without zeros.

    The coefficients are at most ``precision`` from the exact ones (Euclidean distance), and so is the score of any row of
    length 1. ``lam`` must be positive, or there may be no single minimum.
    """
    if not lam > 0:
        raise ValueError("lam must be positive")
    n, size = classes.count(), entries.count()
    blocks = max(math.ceil(size / BLOCK_ENTRIES), min(SPREAD, math.ceil(size / SMALL_BLOCK)), 1)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")
    # With fewer partitions than a shuffle has by default, Spark would deal the stored blocks again in every step.
    parts = max(blocks, int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    held = entries.where("key is not null").select(block, "key", _term_id().alias("id"), "u")
    held = held.repartition(parts, "block").sortWithinPartitions("block", "key").persist()
    rows = classes.where("key is not null").select(block, F.col("key").alias("row"), "class")
    groups = [names[first : first + MODELS_AT_ONCE] for first in range(0, len(names), MODELS_AT_ONCE)]
    try:
        models = [_fit(held, rows, n, group, lam, precision) for group in groups]
    finally:
        held.unpersist()
    none = entries.sparkSession.createDataFrame([], "class string, id long, value double")
    terms = entries.select(_term_id().alias("id"), "term").distinct()
    return reduce(DataFrame.union, models, none).join(terms, "id").select("class", "term", "value")


def _term_id() -> Column:
    """Terms are 64-bit hashes while the models are fitted."""
    return F.xxhash64("term")


def _stored(frame: DataFrame) -> DataFrame:
    path = work_path(frame.sparkSession, "sparse-ridge")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _class_sums(held: pd.DataFrame, rows: pd.DataFrame, names: Sequence[str]) -> pd.DataFrame:
    """For each term of a block the sum of its values in the rows of each class."""
    at, ids = pd.factorize(held["id"])
    own = np.append(pd.Categorical(rows["class"], categories=names).codes, -1)  # the last is for keys that are not found
    own, u = own[pd.Index(rows["row"]).get_indexer(held["key"])], held["u"].to_numpy()
    return pd.DataFrame({"id": ids} | {f"rest{i}": np.bincount(at, u * (own == i), len(ids)) for i in range(len(names))})


def _turned(held: pd.DataFrame, ways: pd.DataFrame, models: int) -> pd.DataFrame:
    """``X'X way`` for the rows X of a block. ``ways`` has all terms of the block."""
    row, at = pd.factorize(held["key"])[0], pd.Index(ways["id"]).get_indexer(held["id"])
    u, sums = held["u"].to_numpy(), {"id": ways["id"]}
    for i in range(models):
        dots = np.bincount(row, u * ways[f"way{i}"].to_numpy()[at])
        sums[f"sum{i}"] = np.bincount(at, u * dots[row], len(ways))
    return pd.DataFrame(sums)


def _fit(held: DataFrame, rows: DataFrame, n: int, names: Sequence[str], lam: float, precision: float) -> DataFrame:
    each = range(len(names))
    doubles = lambda name: "".join(f", {name}{i} double" for i in each)
    by_block = held.groupBy("block")

    def start_of(key: tuple, own: pd.DataFrame, classes: pd.DataFrame) -> pd.DataFrame:
        return _class_sums(own, classes, names).assign(block=key[0])

    start = by_block.cogroup(rows.groupBy("block")).applyInPandas(start_of, f"block int, id long{doubles('rest')}").groupBy("id")
    start = _stored(start.agg(F.collect_list("block").alias("blocks"), *((F.sum(f"rest{i}") / n).alias(f"rest{i}") for i in each)))
    state = start.select("*", *(F.lit(0.0).alias(f"beta{i}") for i in each), *(F.col(f"rest{i}").alias(f"way{i}") for i in each))
    while True:
        # X'X way / n + lam way
        ways = state.select(F.explode("blocks").alias("block"), "id", *(f"way{i}" for i in each)).groupBy("block")
        sums = by_block.cogroup(ways).applyInPandas(lambda own, way: _turned(own, way, len(names)), f"id long{doubles('sum')}")
        by_term = sums.groupBy("id").agg(*((F.sum(f"sum{i}") / n).alias(f"mean{i}") for i in each))
        turned = [(F.col(f"mean{i}") + lam * F.col(f"way{i}")).alias(f"turned{i}") for i in each]
        stored = _stored(state.join(by_term, "id").select(*state.columns, *turned))

        products = [("rest", "rest"), ("rest", "turned"), ("turned", "turned"), ("way", "turned")]
        sums = stored.agg(*(F.coalesce(F.sum(F.col(f"{a}{i}") * F.col(f"{b}{i}")), F.lit(0.0)) for i in each for a, b in products)).first()
        columns, open_models = [F.col("id"), F.col("blocks")], 0
        for i in each:
            square, mixed, of_turned, bend = sums[4 * i : 4 * i + 4]
            step = square / bend if bend > 0 else 0.0
            left = max(square - 2 * step * mixed + step * step * of_turned, 0.0)
            open_models += math.sqrt(left) > lam * precision
            rest = F.col(f"rest{i}") - step * F.col(f"turned{i}")
            columns += [
                rest.alias(f"rest{i}"),
                (F.col(f"beta{i}") + step * F.col(f"way{i}")).alias(f"beta{i}"),
                (rest + (left / square if square > 0 else 0.0) * F.col(f"way{i}")).alias(f"way{i}"),
            ]
        state = stored.select(*columns)
        if not open_models:
            values = F.array(*(F.struct(F.lit(names[i]).alias("class"), F.col(f"beta{i}").alias("value")) for i in each))
            return state.select("id", F.explode(values).alias("own")).where("own.value <> 0").select("own.class", "id", "own.value")
