"""Helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexridge.sources.tables import read_table

# Feature counts of the datasets that have a fixed one (the label is one more field); others are learned.
DATASET_DIMS = {"sensors": 50, "prices": 12, "energy": 8, "tiny": 3}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def persist_to(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return a fresh read of it."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def duckdb_terms(col: str) -> str:
    """The term list of ``col`` as a DuckDB expression, the same rule as the Spark tokenizer."""
    ws = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"
    cleaned = f"regexp_replace(lower(replace({col}, 'Σ', 'σ')), '[^\\p{{L}}{ws}]', '', 'g')"
    return f"list_filter(regexp_split_to_array({cleaned}, '[{ws}]+'), lambda t: t <> '')"
