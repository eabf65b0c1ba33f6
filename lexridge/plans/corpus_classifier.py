"""Which corpus does a new text read like? One sparse ridge model per corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.operators import text as ops
from lexridge.operators.sparse_ridge import fit_one_per_class
from lexridge.plans.common import persist_to, table
from lexridge.session import path_exists, work_path
from lexridge.sources.score_sets import read_set_folders, write_set_folders


def _units(counts: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """TF-IDF vectors of length 1 as (key, term, u), without zeros."""
    vectors = ops.tfidf(counts, idf).where("tfidf > 0")
    return ops.unit_vectors(vectors, ops.vector_norms(vectors, vectors, key), key).select(F.col(key).alias("key"), "term", "u")


def learn_corpora(docs: DataFrame, run: str, lam: float = 0.001) -> list[str]:
    """Trains one model per corpus of ``docs`` (doc_id, corpus, content) and returns the corpora's names.

    A model tells the documents of its corpus from all others by their unit TF-IDF vectors. Repeated rows are one
    training document, and one without terms counts as a row of zeros. Under ``run``, which must be a new folder, the
    job leaves ``counts``, ``idf``, ``vectors`` and ``models``: a pair-text set of (term, coefficient) per corpus. A
    corpus whose documents have no telling term gets no set. The driver holds the names of the corpora.
    """
    if path_exists(docs.sparkSession, run):
        raise FileExistsError(f"output folder already exists: {run}")
    counts = persist_to(ops.document_term_counts(docs.select("doc_id", "content")), f"{run}/counts")
    idf = persist_to(ops.corpus_idf(counts, docs).select("term", "idf"), f"{run}/idf")
    vectors = persist_to(_units(counts, idf, "doc_id"), f"{run}/vectors")
    classes = docs.select(F.col("doc_id").alias("key"), F.col("corpus").alias("class")).dropDuplicates(["key"])
    names = [row[0] for row in docs.select("corpus").where("corpus is not null").distinct().orderBy("corpus").collect()]
    models = fit_one_per_class(vectors, classes, names, lam)
    write_set_folders(models.withColumnRenamed("class", "corpus"), f"{run}/models", "corpus", "value")
    return names


def score_texts(texts: DataFrame, run: str, names: list[str]) -> DataFrame:
    """Scores ``texts`` (probe_id, text) with the models that :func:`learn_corpora` saved under ``run``.

    Returns probe_id, corpus and score for every text and each corpus in ``names``: about 1 for a text like those of
    the corpus, about 0 for others, and 0 for one that is null or has no term with a weight. The score depends on the
    share of each term only, so a text written twice keeps it. Rows with the same probe_id are one text.
    """
    spark = texts.sparkSession
    vectors = _units(ops.term_frequency(texts, ["probe_id"], "text"), spark.read.parquet(f"{run}/idf"), "probe_id")
    models = read_set_folders(spark, f"{run}/models", "corpus")
    scores = vectors.join(models, "term").groupBy(F.col("key").alias("probe_id"), "corpus").agg(F.sum(F.col("u") * F.col("score")).alias("score"))
    wanted = texts.select("probe_id").distinct().select("probe_id", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("corpus"))
    return wanted.join(scores, ["probe_id", "corpus"], "left").select("probe_id", "corpus", F.coalesce("score", F.lit(0.0)).alias("score"))


def corpus_classifier_job(spark: SparkSession, tables_dir: str, lam: float = 0.001, run_folder: str | None = None) -> DataFrame:
    """Learns how each corpus folder of the stored files reads, then scores every probe text against all of them."""
    run = (run_folder or work_path(spark, "corpus_classifier_job")).rstrip("/")
    names = learn_corpora(table(spark, tables_dir, "text_docs"), run, lam)
    return score_texts(table(spark, tables_dir, "probe_texts"), run, names)
