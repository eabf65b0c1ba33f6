"""Results that are sums: every batch stores its own counts, and reading adds them up.

A batch writes only what its own rows give, however large the result has become. One that is repeated after a
failure replaces its part, so nothing counts twice, and what an attempt that was cut short left behind is not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexridge.session import path_exists, subfolders


def adding_to(folder: str, count: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A handler of micro-batches that stores what ``count`` makes of each."""

    def store(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id:012d}")

    return store


def completed_parts(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """The rows of all parts that were written to the end."""
    paths = [path for path in subfolders(spark, folder) if path_exists(spark, f"{path}/_SUCCESS")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def totals(spark: SparkSession, folder: str, by: str, sums: str) -> DataFrame:
    """The sums over all parts; ``by`` and ``sums`` declare the columns, such as ``"term string", "tf long"``."""
    names = lambda columns: [column.split()[0] for column in columns.split(", ")]
    parts = completed_parts(spark, folder, f"{by}, {sums}")
    return parts.groupBy(*names(by)).agg(*(F.sum(name).alias(name) for name in names(sums)))
