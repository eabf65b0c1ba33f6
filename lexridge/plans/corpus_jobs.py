"""Jobs that save many term-score sets and go on from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.functions.pairtext import parse_pair_line
from lexridge.operators import text as ops
from lexridge.plans.common import persist_to, table
from lexridge.plans.text_queries import DOC_TFIDF_VECTORS_SQL, IDF_SQL, TF_BY_CORPUS_SQL, doc_tfidf_vectors
from lexridge.session import path_exists, work_path
from lexridge.sources.score_sets import read_score_store, read_set_folders, write_score_store, write_set_folders
from lexridge.sources.scores import scan_term_scores, write_pair_text

_OUTPUTS = ("tf", "idf", "tfidf", "top", "similarity")


def compare_corpora(docs: DataFrame, run: str, k: int = 20) -> DataFrame:
    """Compares all corpora of ``docs`` (corpus, content) by the cosine of their TF-IDF sets.

    Each step reads what the earlier ones saved under ``run``: ``tf`` (a pair-text set per corpus), ``idf`` (one set
    over all rows), ``tfidf`` (a set per corpus), ``top`` (the k highest of each, in order) and ``similarity``. If any of
    these folders exists, nothing is written.

    Returns every pair corpus_a < corpus_b with its similarity: 0 without a shared term, null if one of
    them has no term, or only terms that every document has.
    """
    spark = docs.sparkSession
    for name in _OUTPUTS:
        if path_exists(spark, f"{run}/{name}"):
            raise FileExistsError(f"output folder already exists: {run}/{name}")
    write_set_folders(ops.term_frequency(docs, ["corpus"]), f"{run}/tf", "corpus", "tf", integral=True)
    write_pair_text(ops.inverse_document_frequency(docs), f"{run}/idf", "term", "idf")

    tf = read_set_folders(spark, f"{run}/tf", "corpus").withColumnRenamed("score", "tf")
    idf = spark.read.text(f"{run}/idf").select(parse_pair_line("value").alias("pair")).select("pair.term", F.col("pair.score").alias("idf"))
    write_set_folders(ops.tfidf(tf, idf), f"{run}/tfidf", "corpus", "tfidf")

    scores = read_set_folders(spark, f"{run}/tfidf", "corpus")
    top = ops.top_k(scores, k, "score", ["corpus"])
    write_set_folders(top, f"{run}/top", "corpus", "score", order="rank")

    squares = scores.groupBy("corpus").agg(F.sum(F.col("score") * F.col("score")).alias("square"))
    corpora = docs.select("corpus").distinct().join(squares, "corpus", "left")
    side = lambda frame, letter: frame.select(*(F.col(name).alias(name if name == "term" else f"{name}_{letter}") for name in frame.columns))
    dots = side(scores, "a").join(side(scores, "b"), "term").where("corpus_a < corpus_b")
    dots = dots.groupBy("corpus_a", "corpus_b").agg(F.sum(F.col("score_a") * F.col("score_b")).alias("dot"))
    pairs = side(corpora, "a").join(side(corpora, "b"), F.col("corpus_a") < F.col("corpus_b"))  # as many as the result has
    cosine = F.coalesce("dot", F.lit(0.0)) / F.sqrt(F.col("square_a") * F.col("square_b"))
    similarity = F.when((F.col("square_a") > 0) & (F.col("square_b") > 0), cosine).alias("similarity")
    return persist_to(pairs.join(dots, ["corpus_a", "corpus_b"], "left").select("corpus_a", "corpus_b", similarity), f"{run}/similarity")


def corpus_comparison_job(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Compares the corpus folders of the stored files; see :func:`compare_corpora`."""
    run = (run_folder or work_path(spark, "corpus_comparison_job")).rstrip("/")
    return compare_corpora(table(spark, tables_dir, "text_docs").select("corpus", "content"), run)


CORPUS_COMPARISON_SQL = f"""
WITH s AS (SELECT corpus, term, tf * idf AS score FROM ({TF_BY_CORPUS_SQL}) JOIN ({IDF_SQL}) USING (term)),
n AS (SELECT corpus, sum(score * score) AS square FROM (SELECT DISTINCT corpus FROM text_docs) LEFT JOIN s USING (corpus) GROUP BY corpus),
d AS (SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, sum(a.score * b.score) AS dot
      FROM s a JOIN s b ON a.term = b.term AND a.corpus < b.corpus GROUP BY ALL)
SELECT a.corpus AS corpus_a, b.corpus AS corpus_b,
       CASE WHEN a.square > 0 AND b.square > 0 THEN coalesce(dot, 0.0) / sqrt(a.square * b.square) END AS similarity
FROM n a JOIN n b ON a.corpus < b.corpus LEFT JOIN d ON d.corpus_a = a.corpus AND d.corpus_b = b.corpus
"""


def doc_vector_store_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Saves each document's TF-IDF vector as a pair-text set named by its doc_id, and reads all of them back.

    Returns every term of every document with its score before saving and as restored.
    """
    run = (output or work_path(spark, "doc_vector_store")).rstrip("/")
    vectors = doc_tfidf_vectors(spark, tables_dir, f"{run}-source").select("doc_id", "term", "tfidf")
    write_score_store(vectors.select(F.col("doc_id").cast("string").alias("set_path"), "term", F.col("tfidf").alias("score")), run)
    restored = scan_term_scores(read_score_store(spark, run)).select(
        F.col("set_path").cast("long").alias("doc_id"), "term", F.col("score").alias("restored_tfidf")
    )
    return vectors.join(restored, ["doc_id", "term"], "full_outer").select("doc_id", "term", "tfidf", "restored_tfidf")


DOC_VECTOR_STORE_ROUNDTRIP_SQL = f"SELECT doc_id, term, tfidf, tfidf AS restored_tfidf FROM ({DOC_TFIDF_VECTORS_SQL})"
