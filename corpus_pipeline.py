"""From raw documents to training sequences: quality, toxicity, near duplicates, packing.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns the documents
that it keeps, with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.llm import quality_rules, toxicity
from lexridge.llm.encoding import default_tokenizer, free_name
from lexridge.llm.packing import pack
from lexridge.llm.queries import TOXIC_FROM, toxicity_model
from lexridge.llm.simhash import without_near_duplicates
from lexridge.session import work_path
from lexridge.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Those with a null or short text go."""
    counts, path = free_name(docs, "counts_of_text"), work_path(spark, "quality")
    quality_rules.with_counts(docs, counts).write.parquet(path)
    counted = spark.read.parquet(path)
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("labelled"), "quality")
    # Only ids and counts are joined with the labels, not the texts.
    labelled = counted.select("doc_id", F.col(counts).alias("counts")).join(labels, F.col("doc_id") == F.col("labelled"))
    rules = quality_rules.learn(labelled.select("doc_id", "quality", "counts"))
    return counted.where(quality_rules.kept(rules, counts)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as not toxic."""
    score = free_name(docs, "toxicity_of_text")
    scored = toxicity.with_score(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")), score)
    return scored.where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    return without_near_duplicates(docs, words=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed in sequences of 1,024."""
    return pack(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table. Each stage's result is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = work_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
