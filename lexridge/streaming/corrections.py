"""Stored document frequencies that stay right when documents change or go.

Each batch of changes stores two things: the distinct terms of its documents, and signed counts, which
take off what the documents' earlier versions had added. The frequencies are the sums of all counts, so
a correction reads the changed documents and their stored terms, never the texts of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.functions.text import terms
from lexridge.operators import text as ops
from lexridge.session import path_exists

_TERMS = "doc_id long, terms array<string>, batch int"  # terms are null for a deleted document
_COUNTS = "term string, df long"  # the null term counts documents


def apply_changes(spark: SparkSession, changes: DataFrame, folder: str, batch: int) -> bool:
    """Takes in ``changes`` (doc_id, content, deleted) as batch number ``batch``, from 1 upwards.

    A row replaces what is stored of its document; with ``deleted`` the document goes. Rows that share a doc_id are
    copies of one document, which stays if one of them does. Deleting an unknown document has no effect.
    Batches are applied in order. One that is complete is not applied again (the result is False), and one that
    was cut short is redone.
    """
    root, own = folder.rstrip("/"), f"batch={batch}"
    if path_exists(spark, f"{root}/counts/{own}/_SUCCESS"):
        return False
    if batch > 1 and not path_exists(spark, f"{root}/counts/batch={batch - 1}/_SUCCESS"):
        raise ValueError(f"batch {batch} cannot be applied before batch {batch - 1}")
    held = F.when(~F.coalesce("deleted", F.lit(False)), F.coalesce(F.array_distinct(terms("content")), F.array().cast("array<string>")))
    now = changes.select("doc_id", held.alias("terms")).groupBy("doc_id").agg(F.max("terms").alias("terms"))
    now.write.mode("overwrite").parquet(f"{root}/terms/{own}")
    now = spark.read.parquet(f"{root}/terms/{own}")

    stored = spark.read.schema(_TERMS).parquet(f"{root}/terms").where(F.col("batch") < batch)
    before = stored.join(now.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by("terms", "batch").alias("terms"))
    signed = [
        version.where("terms is not null").select(F.explode(F.concat("terms", F.array(F.lit(None).cast("string")))).alias("term"), F.lit(sign).alias("df"))
        for version, sign in ((now, 1), (before, -1))
    ]
    counts = signed[0].union(signed[1]).groupBy("term").agg(F.sum("df").alias("df")).where("df <> 0")
    counts.write.mode("overwrite").parquet(f"{root}/counts/{own}")
    return True


def current_document_frequency(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """``(term, df, n_docs, idf)`` after the latest batch, or as it was after ``batch``."""
    counts = spark.read.schema(f"{_COUNTS}, batch int").parquet(f"{folder.rstrip('/')}/counts")
    if batch is not None:
        counts = counts.where(F.col("batch") <= batch)
    totals = counts.groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")
    n_docs = totals.where("term is null").select(F.col("df").alias("n_docs"))
    return ops.idf_from_counts(totals.where("term is not null"), n_docs).select("term", "df", "n_docs", "idf")
