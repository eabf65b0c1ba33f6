"""Line files and whole-file corpora.

Two shapes of text input:

* line files -- one row per line, keyed by ``(path, line_no)``; a pooled read of
  several files is the union of their lines.
* a corpus -- one row per file read, the whole file as ``content``; a file listed
  twice is read twice, and an unreadable file is an empty document, so the number
  of documents is the number of rows.

Both come either from the stored listing tables or from real files through
Spark's text reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _path_list(paths: Iterable[str] | str | None) -> list[str]:
    if paths is None:
        return []
    if isinstance(paths, str):
        return [p.strip() for p in paths.split(",") if p.strip()]
    return [p for p in dict.fromkeys(paths) if p]


def scan_text_lines(lines: DataFrame, paths: Iterable[str] | str | None = None) -> DataFrame:
    """Lines of the selected files, unchanged; an empty selection means every file.

    ``paths`` is a list or a comma-separated string. A path named twice is read
    once and an unknown path yields nothing. The filter is pushed into the scan.
    """
    selected = _path_list(paths)
    out = lines.select("path", "line_no", "line")
    if selected:
        out = out.where(F.col("path").isin(selected))
    return out


def scan_text_corpus(docs: DataFrame) -> DataFrame:
    """One document per listed file; unreadable (null) content becomes the empty string."""
    return docs.select(
        "doc_id",
        "path",
        "corpus",
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
    )


def numbered_lines(spark: SparkSession, paths: Iterable[str] | str) -> DataFrame:
    """Read text files as ``(path, file_name, line_no, line)`` with 1-based numbers per file.

    Files are read line by line in splits, never whole. Within a split, rows keep
    their file order and ``monotonically_increasing_id`` counts them consecutively;
    a small table of one row per split (its line count) gives each split its
    offset in the file, so numbering needs no shuffle of the lines and no window
    over a whole file.
    """
    selected = _path_list(paths)
    raw = spark.read.text(selected).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "path", "_block", "_first", "_offset"
    )
    numbered = raw.join(offsets, ["path", "_block"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long")
    return numbered.select("path", "file_name", line_no.alias("line_no"), "line")


def read_line_files(spark: SparkSession, paths: Iterable[str] | str) -> DataFrame:
    """Read real text files as ``(path, line_no, line)``; line numbers follow each file's order."""
    return numbered_lines(spark, paths).select("path", "line_no", "line")


def read_corpus_folder(spark: SparkSession, paths: Iterable[str] | str) -> DataFrame:
    """Read real files as whole documents ``(path, content)``, empty files included.

    The text reader returns no row for a zero-byte file, yet an empty file is a
    document that counts in N. The input file list still names it, so the file
    list is joined with what was read and a missing row becomes empty content.
    """
    selected = _path_list(paths)
    read = spark.read.text(selected, wholetext=True)
    content = read.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))

    def norm(p: str) -> str:
        return "file:/" + p[len("file:"):].lstrip("/") if p.startswith("file:") else p

    listed = spark.createDataFrame([(norm(p),) for p in read.inputFiles()], "path string")
    return listed.join(content, "path", "left").select(
        "path", F.coalesce("content", F.lit("")).alias("content")
    )
