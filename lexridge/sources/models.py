"""Saved coefficient files: one CSV line of ``d`` numbers per model.

The stored listing ``model_lines`` holds each file's content with the model path
and the dataset it is meant for. A line is stripped of surrounding white space
(CR and LF included), split on commas and each field trimmed. Its status is
``empty``, ``bad_number`` (a field that is not a finite decimal number),
``wrong_length`` (a count other than the dataset's d) or ``ok``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.functions.numbers import csv_line, is_decimal, strip_space
from lexridge.sources.labelled import dims_frame


def parse_model_lines(models: DataFrame, dims: Mapping[str, int]) -> DataFrame:
    """``(model_path, dataset, lam, n_values, status, beta)``; ``beta`` is set only when ok."""
    spark = models.sparkSession
    stripped = strip_space(F.col("line"))
    fields = F.transform(F.split(stripped, ",", -1), strip_space)
    staged = models.join(F.broadcast(dims_frame(spark, dims)), "dataset", "left").select(
        "model_path",
        "dataset",
        "d",
        F.regexp_extract("model_path", r"(?:^|/)lam=([^/]+)", 1).alias("lam_text"),
        F.when(stripped == "", F.array().cast("array<string>")).otherwise(fields).alias("fields"),
    )
    n = F.size("fields")
    status = (
        F.when(n == 0, F.lit("empty"))
        .when(~F.forall("fields", is_decimal), F.lit("bad_number"))
        .when(F.col("d").isNull() | (n != F.col("d")), F.lit("wrong_length"))
        .otherwise(F.lit("ok"))
    )
    lam = F.when(is_decimal(F.col("lam_text")), F.col("lam_text").cast("double"))
    return staged.select(
        "model_path",
        "dataset",
        lam.alias("lam"),
        n.cast("int").alias("n_values"),
        status.alias("status"),
        F.when(status == "ok", F.transform("fields", lambda f: f.cast("double"))).alias("beta"),
    )


def model_coefficients(parsed: DataFrame) -> DataFrame:
    """Ok models in long form: ``(model_path, feature_idx, value)``, 0-based index."""
    return parsed.where(F.col("status") == "ok").select(
        "model_path", F.posexplode("beta").alias("feature_idx", "value")
    )


def write_model_line(models: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each model's ``beta`` as one CSV line file under ``path/model=<key>/``.

    ``models`` has a ``model`` key column and a ``beta`` array; one file per model.
    """
    lines = models.select("model", csv_line("beta").alias("value"))
    lines.repartition("model").write.mode(mode).partitionBy("model").text(path)


def read_model_line(spark: SparkSession, path: str) -> DataFrame:
    """Read model line files written by ``write_model_line`` as ``(model, beta)``."""
    raw = spark.read.schema("value string, model string").option("basePath", path).text(path)  # keys such as 007 stay text
    stripped = strip_space(F.col("value"))
    return raw.where(stripped != "").select(
        F.coalesce("model", F.lit("")).alias("model"),
        F.transform(F.split(stripped, ","), lambda f: strip_space(f).cast("double")).alias("beta"),
    )
