"""Saved term-score sets: pair-text part files, read and written without ``eval``.

A score set is a folder of part files with one ``(u'term', value)`` line per term
(TF counts, IDF or TF-IDF values). The stored listing table ``score_lines`` holds
such lines with their set, part file and line number; real folders are read with
Spark's text reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.functions.pairtext import pair_line, parse_pair_line
from lexridge.session import path_exists
from lexridge.sources.text import numbered_lines

_KEYS = ["set_path", "part_file", "line_no"]


def parsed_score_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``ok``, decoded ``term`` and ``score``."""
    return lines.select(*_KEYS, "line", parse_pair_line("line").alias("p")).select(
        *_KEYS, "line", "p.ok", "p.term", "p.score"
    )


def scan_term_scores(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed ``(set_path, part_file, line_no, term, score)`` rows.

    Repeated terms are kept; every other line is left out (see ``score_line_audit``).
    """
    return parsed_score_lines(lines).where("ok").select(*_KEYS, "term", "score")


def score_line_audit(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read, and well-formed lines whose term repeats within a set.

    ``reason`` is ``blank`` (empty or white space only), ``malformed`` (any other
    unreadable line) or ``repeated_term`` (every line of a term stored on two or more
    well-formed lines of the same set).
    """
    parsed = parsed_score_lines(lines)
    bad = parsed.where(~F.col("ok")).select(
        *_KEYS,
        "line",
        F.when(F.trim(F.col("line"), F.lit(" \t\r\n\f\u000b")) == "", F.lit("blank"))
        .otherwise(F.lit("malformed"))
        .alias("reason"),
    )
    good = parsed.where("ok")
    repeated_terms = (
        good.groupBy("set_path", "term").agg(F.count("*").alias("n")).where("n > 1").select("set_path", "term")
    )
    repeated = good.join(repeated_terms, ["set_path", "term"], "left_semi").select(
        *_KEYS, "line", F.lit("repeated_term").alias("reason")
    )
    return bad.unionByName(repeated)


def write_pair_text(
    scores: DataFrame,
    path: str,
    term_col: str = "term",
    value_col: str = "score",
    integral: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``(u'term', value)`` lines as text part files and return the lines written.

    ``mode`` is ``errorifexists`` (the default: fail without writing when the folder
    exists) or ``overwrite``.
    """
    spark = scores.sparkSession
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if mode != "overwrite" and path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    lines = scores.select(F.col(term_col).alias("term"), pair_line(term_col, value_col, integral).alias("line"))
    lines.select("line").write.mode("overwrite" if mode == "overwrite" else "errorifexists").text(path)
    return lines


def read_pair_text(spark: SparkSession, path: str) -> DataFrame:
    """Read pair-text part files as ``(set_path, part_file, line_no, line)`` rows.

    Line numbers count within each part file (see ``sources.text.numbered_lines``).
    """
    lines = numbered_lines(spark, path)
    return lines.select(F.lit(path).alias("set_path"), F.col("file_name").alias("part_file"), "line_no", "line")
