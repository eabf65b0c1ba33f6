"""Stored term statistics kept current batch by batch.

Every named batch of documents stores its own partial counts; the statistics are their sums.
Batches can arrive in any order, and a batch that is applied again replaces nothing and adds
nothing. A new batch changes N and therefore every IDF, so the stored TF-IDF vectors are written
anew after each.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.operators import text as ops
from lexridge.session import path_exists
from lexridge.streaming import tables as vt
from lexridge.streaming.parts import completed_parts, totals


def _batch_counts(docs: DataFrame, text_col: str) -> DataFrame:
    dfs = ops.row_document_frequency(docs, (), text_col)
    n = docs.agg(F.count(F.lit(1)).alias("df")).select(F.lit(None).cast("string").alias("term"), "df")
    return dfs.select("term", F.col("df").cast("long")).unionByName(n.select("term", F.col("df").cast("long")))


def _batch_path(folder: str, batch: str) -> str:
    return f"{folder.rstrip('/')}/batch={quote(batch, safe='')}"


def merge_document_frequency(spark: SparkSession, docs: DataFrame, folder: str, batch: str, text_col: str = "content") -> bool:
    """Add one batch's document frequencies to those stored at ``folder``.

    Returns False when the batch was already applied. An attempt that was cut short is redone.
    """
    path = _batch_path(folder, batch)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return False
    _batch_counts(docs, text_col).write.mode("overwrite").parquet(path)
    return True


def stored_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df, n_docs, idf)`` over all stored batches."""
    stored = totals(spark, folder, "term string", "df long")
    n = stored.where(F.col("term").isNull()).select(F.col("df").alias("n_docs"))
    dfs = stored.where(F.col("term").isNotNull()).select("term", "df")
    return ops.idf_from_counts(dfs, n).select("term", "df", "n_docs", "idf")


def refresh_document_vectors(
    spark: SparkSession, docs: DataFrame, folder: str, batch: str, key: str = "doc_id", text_col: str = "content"
) -> None:
    """Apply one batch: merge its df, store its per-document TF, rewrite all vectors.

    Layout under ``folder``: ``df/`` and ``tf/`` (the counts of each batch) and ``vectors/``
    (versioned ``(doc_id, term, tf, idf, tfidf)``). A document that an earlier batch listed keeps
    the terms stored then.
    """
    root = folder.rstrip("/")
    merge_document_frequency(spark, docs, f"{root}/df", batch, text_col)
    path = _batch_path(f"{root}/tf", batch)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        tf = ops.document_term_counts(docs, key, text_col).select(key, "term", "tf")
        stored = completed_parts(spark, f"{root}/tf", tf.schema)
        tf.join(stored.select(key).distinct(), key, "left_anti").write.mode("overwrite").parquet(path)
    tf = completed_parts(spark, f"{root}/tf", docs.select(key).schema.add("term", "string").add("tf", "long"))
    idf = stored_document_frequency(spark, f"{root}/df").select("term", "idf")
    vectors = ops.tfidf(tf, idf).select(key, "term", "tf", "idf", "tfidf")
    vt.write_version(vectors, f"{root}/vectors", max(vt.versions(spark, f"{root}/vectors"), default=0) + 1)
