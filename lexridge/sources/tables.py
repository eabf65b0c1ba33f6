"""Declared schemas of the stored input tables, read without inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "text_docs": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("corpus", T.StringType()),
            T.StructField("mtime", T.TimestampType()),
            T.StructField("content", T.StringType()),
        ]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "score_lines": T.StructType(
        [
            T.StructField("set_path", T.StringType()),
            T.StructField("part_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "example_lines": T.StructType(
        [
            T.StructField("dataset", T.StringType()),
            T.StructField("split", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "model_lines": T.StructType(
        [
            T.StructField("model_path", T.StringType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "doc_pairs": T.StructType(
        [
            T.StructField("pair_id", T.LongType()),
            T.StructField("left_doc", T.LongType()),
            T.StructField("right_doc", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "probe_texts": T.StructType(
        [
            T.StructField("probe_id", T.LongType()),
            T.StructField("submitted_at", T.TimestampType()),
            T.StructField("corpus", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
