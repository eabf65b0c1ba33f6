"""Samples of labelled rows, of about a given size, for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 30


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` texts of each value of ``label``, or all if there are fewer: (text, label).

    A text is taken if the hash of its doc_id is below its label's share, so the sample is spread over
    the whole table, is the same on every run and needs no ranking. Rows without a doc_id or label are
    never taken.
    """
    rows = docs.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", "text", F.col(label).alias("label"))
    counts = rows.groupBy("label").count()  # one row per label
    share = F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)) * F.col("count") < F.lit(float(per_label) * _HASHES)
    return rows.join(F.broadcast(counts), "label").where(share).select("text", "label")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: dict[int, int]) -> DataFrame:
    """About ``per_label[value]`` texts of ``docs`` whose ``label`` in ``labels`` (doc_id and labels) is that value: (text, label).

    The rows are chosen by their ids. Since their number is bounded, the chosen ids are sent to the texts, so no
    text is shuffled. A doc_id that occurs more than once gives one text.
    """
    known = docs.select("doc_id").distinct().join(labels.select("doc_id", label).distinct(), "doc_id")
    samples = [
        labelled_sample(known.where(F.col(label) == value).withColumn("text", F.col("doc_id")), label, n)
        for value, n in per_label.items()
    ]
    chosen = reduce(DataFrame.union, samples).select(F.col("text").alias("doc_id"), "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
