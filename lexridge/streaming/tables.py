"""Result tables that each batch of documents makes anew, such as vectors whose weights all change with N.

``<folder>/v=<n>/`` holds the whole table after update ``n``. Readers see the latest complete version, one with a
``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexridge.session import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Complete version numbers under ``folder``, ascending."""
    if not path_exists(spark, folder):
        return []
    hpath, fs = _fs(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame | None:
    """The latest complete version, or None when nothing was written yet."""
    vs = versions(spark, folder)
    if not vs:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/v={vs[-1]:012d}")


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write the whole table as version ``version`` (overwriting a partial earlier attempt)."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/v={version:012d}")
