"""What the corpus was about over time: keywords of each month, and the vocabulary of any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.functions.text import terms
from lexridge.operators import text as ops
from lexridge.plans.common import duckdb_terms, persist_to, table
from lexridge.session import work_path
from lexridge.streaming.jobs import utc_day

PRECISION = 14  # 2^14 registers of six bits a day: a standard error of 0.8 %


def month_keywords(docs: DataFrame, k: int = 20) -> DataFrame:
    """The k terms that set the files of each UTC month apart: month, rank, term, tf, score.

    All files (mtime, content) of a month are one document, so a term of every month scores 0. Rows without an
    mtime belong to no month.
    """
    dated = docs.where("mtime is not null").select(F.trunc(utc_day(F.col("mtime")), "month").alias("month"), "content")
    tf = ops.term_frequency(dated, ["month"])
    # A month has each of its terms once in tf, so the months of a term are counted there, not in the texts.
    months = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = ops.idf_from_counts(months, dated.agg(F.countDistinct("month").alias("n_docs")))
    scores = ops.tfidf(tf, idf.select("term", "idf"))
    return ops.top_k(scores, k, "tfidf", ["month"]).select("month", F.col("rank").cast("int"), "term", "tf", F.col("tfidf").alias("score"))


def month_keywords_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The keywords of every month of the stored files."""
    return month_keywords(table(spark, tables_dir, "text_docs").select("mtime", "content"), k)


MONTH_KEYWORDS_SQL = f"""
WITH d AS (SELECT date_trunc('month', mtime::TIMESTAMP)::DATE AS month, content FROM text_docs),
tf AS (SELECT month, term, count(*)::BIGINT AS tf FROM (SELECT month, unnest({duckdb_terms("content")}) AS term FROM d) GROUP BY ALL),
s AS (SELECT month, term, tf, tf * ln((SELECT count(DISTINCT month) FROM d) / count(*) OVER (PARTITION BY term)) AS score FROM tf),
r AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY score DESC, term)::INTEGER AS rank, term, tf, score FROM s)
SELECT * FROM r WHERE rank <= 20
"""


def store_daily_vocabulary(docs: DataFrame, folder: str) -> DataFrame:
    """Stores one HyperLogLog sketch of the terms of each UTC day of ``docs`` (mtime, content): day, terms.

    Every row's day is there, with a null sketch if its files have no terms.
    """
    dated = docs.where("mtime is not null").select(utc_day(F.col("mtime")).alias("day"), F.explode_outer(F.array_distinct(terms("content"))).alias("term"))
    return persist_to(dated.groupBy("day").agg(F.hll_sketch_agg("term", PRECISION).alias("terms")), folder)


def vocabulary_size(days: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` (day, days) with ``estimate``, the approximate number of distinct terms on that day and the ones before it.

    Only the stored sketches of ``days`` are read. Each is handed to the spans that it belongs to and merged there.
    """
    in_span = days.join(F.broadcast(spans.select(F.col("day").alias("until"), "days")), F.col("day").between(F.expr("date_sub(until, days - 1)"), F.col("until")))
    merged = in_span.where("terms is not null").groupBy("until", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("estimate"))
    found = merged.withColumnRenamed("until", "day")
    return spans.join(found, ["day", "days"], "left").select("day", "days", F.coalesce("estimate", F.lit(0)).cast("double").alias("estimate"))


def rolling_vocabulary_size(spark: SparkSession, tables_dir: str, days: int = 30, folder: str | None = None) -> DataFrame:
    """For each day with files, the approximate vocabulary of the ``days`` days up to it."""
    stored = store_daily_vocabulary(table(spark, tables_dir, "text_docs").select("mtime", "content"), folder or work_path(spark, "daily_vocabulary"))
    return vocabulary_size(stored, stored.select("day", F.lit(days).alias("days"))).select("day", "estimate")
