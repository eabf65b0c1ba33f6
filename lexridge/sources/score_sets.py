"""Many saved score sets written and read by one job.

A few large sets (one per corpus, say) get a folder of pair-text part files each, as
:func:`~lexridge.sources.scores.write_pair_text` would write it. Very many small ones (one per document) would
drown a file system in files, so they share a store: a table of their pair lines in the shape of the stored
listing ``score_lines``, one file per bucket, sorted by set. The bucket of a set follows from its name, and the
value ranges kept in a file tell where in it the set is, so a single set is read without the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexridge.functions.pairtext import pair_line, parse_pair_line
from lexridge.session import path_exists, subfolders

BUCKETS = 64
_NAMES = "set_path string, part_file string, line_no long, line string, buckets int, bucket int"


def write_set_folders(scores: DataFrame, path: str, key: str, value: str, integral: bool = False, order: str | None = None) -> None:
    """Writes the rows (key, term, value) as one pair-text set per key, in ``<path>/<key>=<name>/``.

    Large sets are split over several files, small ones are not. Sets that are to be in ``order`` of a column have
    one file each. An existing ``path`` is an error.
    """
    dealt = scores.repartition(key).sortWithinPartitions(key, order) if order else scores.hint("rebalance", key)
    dealt.select(key, pair_line("term", value, integral).alias("value")).write.partitionBy(key).text(path)


def read_set_folders(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The readable lines of all sets written by :func:`write_set_folders`: key, term, score."""
    if not subfolders(spark, path):  # nothing was written, and without a folder Spark knows no key
        return spark.createDataFrame([], f"{key} string, term string, score double")
    lines = spark.read.schema(f"value string, {key} string").text(path)  # names such as 007 stay text
    parsed = lines.select(F.coalesce(key, F.lit("")).alias(key), parse_pair_line("value").alias("pair"))
    return parsed.where("pair.ok").select(key, "pair.term", "pair.score")


def _bucket(name: F.Column | str, buckets: F.Column | int) -> F.Column:
    """The task that ``repartition(buckets, name)`` sends a name to."""
    return F.pmod(F.hash(name), F.lit(buckets) if isinstance(buckets, int) else buckets)


def write_score_store(scores: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Stores ``scores`` (set_path, term, score), any number of sets, in ``buckets`` files.

    A bucket should hold some hundred megabytes. An existing ``path`` is an error.
    """
    if path_exists(scores.sparkSession, path):
        raise FileExistsError(f"output folder already exists: {path}")
    in_set = Window.partitionBy("set_path").orderBy("term")
    numbered = scores.repartition(buckets, "set_path").select(
        "set_path",
        F.lit("part-00000").alias("part_file"),
        F.row_number().over(in_set).cast("long").alias("line_no"),
        pair_line("term", "score").alias("line"),
        F.lit(buckets).alias("buckets"),
        _bucket("set_path", buckets).alias("bucket"),
    )
    numbered.sortWithinPartitions("bucket", "set_path", "line_no").write.partitionBy("buckets", "bucket").parquet(path)


def read_score_store(spark: SparkSession, path: str, *names: str) -> DataFrame:
    """The lines of the named sets, or of all, as (set_path, part_file, line_no, line).

    Only the buckets of the named sets are opened. A set that was never stored has no lines.
    """
    lines = spark.read.schema(_NAMES).parquet(path)
    if names:
        own = F.array(*(_bucket(F.lit(name), F.col("buckets")) for name in names))
        lines = lines.where(F.array_contains(own, F.col("bucket")) & F.col("set_path").isin(*names))
    return lines.select("set_path", "part_file", "line_no", "line")
