"""Labelled CSV lines: features then the label, split on commas, no header.

A line is valid for dataset D when it has exactly ``d(D) + 1`` comma fields and
every field, trimmed of surrounding white space (CR included), is a finite decimal
number. Valid lines become ``features ARRAY<DOUBLE>`` and ``label DOUBLE``; every
other line is reported with the first reason that applies.

``dims`` maps each dataset to its feature count; it is a small table of settings,
joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexridge.functions.numbers import DECIMAL, is_decimal, is_finite, is_special_float, strip_space

# One field of a valid line: a finite decimal number with optional surrounding white space.
_FIELD = r"\s*" + DECIMAL + r"\s*"


def valid_line_pattern(d: int) -> str:
    """A regular expression matching exactly the valid lines of a dataset with ``d`` features."""
    return rf"^{_FIELD}(?:,{_FIELD}){{{d}}}\z"


def feature_counts(lines: DataFrame, known: Mapping[str, int]) -> dict[str, int]:
    """``known``, and the feature count of every other dataset of ``lines``, learned from its lines.

    It is the count that most lines of finite numbers have, the smaller one on a tie. A dataset without
    a line of two or more numbers has none.
    """
    others = lines.where(~F.col("dataset").isin(list(known)) & F.col("line").rlike(rf"^{_FIELD}(?:,{_FIELD})+\z"))
    counts = others.groupBy("dataset", (F.size(F.split("line", ",")) - 1).alias("d")).count()
    learned = counts.groupBy("dataset").agg(F.max_by("d", F.struct("count", -F.col("d"))).alias("d"))
    return {**known, **{row["dataset"]: row["d"] for row in learned.collect()}}


def _is_valid(dims: Mapping[str, int]) -> Column:
    """Whether ``line`` is valid for its ``dataset``: one compiled regex test per row."""
    out = F.lit(False)
    for name, d in dims.items():
        out = F.when(F.col("dataset") == name, F.col("line").rlike(valid_line_pattern(int(d)))).otherwise(out)
    # Only a long exponent or a very long number, whose exponent may be short, can be beyond a double's range.
    in_range = F.when(F.col("line").rlike(r"[eE][+-]?[0-9]{3}|[0-9]{200}"), F.forall(_numbers(), is_finite)).otherwise(True)
    return F.coalesce(out & in_range, F.lit(False))


def numeric_rows(lines: DataFrame) -> DataFrame:
    """The lines of two or more finite decimal numbers, whatever their dataset: ``numbers`` instead of ``line``.

    Unlike :func:`scan_labelled_csv` this needs no feature counts, so there may be any number of datasets.
    """
    rows = lines.where(F.col("line").rlike(r"^[0-9+\-.eE,\s]+\z")).withColumn("numbers", _numbers())
    return rows.where((F.size("numbers") > 1) & F.forall("numbers", is_finite)).drop("line")


def _numbers() -> Column:
    return F.split(F.col("line"), ",").try_cast("array<double>")


def _dim(dims: Mapping[str, int]) -> Column:
    out = F.lit(None).cast("int")
    for name, d in dims.items():
        out = F.when(F.col("dataset") == name, F.lit(int(d))).otherwise(out)
    return out


def dims_frame(spark, dims: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in dims.items()], "dataset string, d int")


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), strip_space)


def parse_labelled_lines(lines: DataFrame, dims: Mapping[str, int] | DataFrame) -> DataFrame:
    """Every line with its classification. ``dims`` may also be a table (dataset, d).

    Adds ``d``, the trimmed ``fields``, ``reason`` (null for a valid line) and,
    for valid lines, ``features`` and ``label``.
    """
    counts = dims if isinstance(dims, DataFrame) else F.broadcast(dims_frame(lines.sparkSession, dims))
    with_d = lines.join(counts, "dataset", "left")
    fields = _fields(F.col("line"))
    staged = with_d.withColumn("fields", fields)
    n = F.size("fields")
    all_decimal = F.forall("fields", is_decimal)
    all_numeric = F.forall("fields", lambda f: is_decimal(f) | is_special_float(f))
    any_numeric = F.exists("fields", lambda f: is_decimal(f) | is_special_float(f))
    reason = (
        F.when(strip_space(F.col("line")) == "", F.lit("blank"))
        .when(F.col("d").isNull() | (n != F.col("d") + 1), F.lit("field_count"))
        .when(~any_numeric, F.lit("header"))
        .when(all_decimal, F.lit(None).cast("string"))
        .when(all_numeric, F.lit("not_finite"))
        .otherwise(F.lit("bad_number"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    numbers = F.transform("fields", lambda f: f.try_cast("double"))
    return staged.withColumn(
        "features", F.when(valid, F.slice(numbers, 1, F.col("d")))
    ).withColumn("label", F.when(valid, F.element_at(numbers, -1)))


def scan_labelled_csv(lines: DataFrame, dims: Mapping[str, int]) -> DataFrame:
    """Valid rows as ``(dataset, split, path, line_no, features, label)``; repeated rows kept.

    A line is recognised by one regular expression for its dataset and parsed by
    splitting on commas and casting the array (the cast trims white space), all
    in compiled code; the same lines as ``parse_labelled_lines`` pass.
    """
    numbers = _numbers()
    return lines.where(_is_valid(dims)).select(
        "dataset",
        "split",
        "path",
        "line_no",
        F.slice(numbers, 1, _dim(dims)).alias("features"),
        F.element_at(numbers, -1).alias("label"),
    )


def labelled_csv_audit(lines: DataFrame, dims: Mapping[str, int] | DataFrame) -> DataFrame:
    """One row per distinct invalid ``(path, line_no)`` with its reason and how often it was read."""
    parsed = parse_labelled_lines(lines if isinstance(dims, DataFrame) else lines.where(~_is_valid(dims)), dims)
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("path", "line_no")
        .agg(
            F.first("dataset").alias("dataset"),
            F.first("split").alias("split"),
            F.first("line").alias("line"),
            F.first("reason").alias("reason"),
            F.count("*").alias("occurrences"),
        )
        .select("dataset", "split", "path", "line_no", "line", "reason", "occurrences")
    )
