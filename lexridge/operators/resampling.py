"""Bootstrap intervals of a mean, over groups of any size."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 100_000
RESAMPLES = 4000


def mean_intervals(
    rows: DataFrame, by: str, value: str, at: Sequence[float] = (0.025, 0.975), resamples: int = RESAMPLES, part_rows: int = PART_ROWS
) -> DataFrame:
    """The mean of ``value`` in each group and how it would vary: ``by``, n_rows, mean, lower, upper.

    Each of ``resamples`` means is over as many rows as the group has, drawn from it with replacement; lower and
    upper are their quantiles ``at``. A large group is dealt out in parts of about ``part_rows`` rows, which draw
    apart from each other; how many rows fall on a part is then random as well, a Poisson number as in a draw from
    the whole group. Draws are seeded by the group's name, so other groups don't matter.
    Null values are left out. ``by`` is a string column.
    """
    rows = rows.where(F.col(value).isNotNull()).select(F.col(by).alias("name"), F.col(value).cast("double").alias("value"))
    totals = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean"), F.min("value").alias("least"), F.max("value").alias("most"))
    # A random part, so that equal values are spread too. Which rows share a part doesn't matter.
    parts = F.ceil(F.col("n_rows") / part_rows).alias("parts")
    dealt = rows.join(totals.select("name", parts), "name").withColumn("part", F.floor(F.rand(1) * F.col("parts")).cast("int"))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        name, part, alone = group["name"].iloc[0], int(group["part"].iloc[0]), group["parts"].iloc[0] == 1
        values, random = np.sort(group["value"].to_numpy()), np.random.default_rng([zlib.crc32(name.encode()), part])
        n = np.full(resamples, len(values)) if alone else random.poisson(len(values), resamples)
        sums = [values[random.integers(0, len(values), some)].sum() for some in n]
        return pd.DataFrame({"name": name, "resample": np.arange(resamples), "drawn": n, "total": sums})

    drawn = dealt.groupBy("name", "part").applyInPandas(draw, "name string, resample int, drawn long, total double")
    means = drawn.groupBy("name", "resample").agg((F.sum("total") / F.sum("drawn")).alias("value"))
    quantiles = means.groupBy("name").agg(F.percentile("value", F.array(*map(F.lit, at))).alias("found"))
    within = lambda place: F.greatest("least", F.least("most", F.col("found")[place]))  # against rounding
    return totals.join(quantiles, "name").select(F.col("name").alias(by), "n_rows", "mean", within(0).alias("lower"), within(1).alias("upper"))
