"""Jobs over stored tables, each taking a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.llm import language_id, quality_rules, toxicity
from lexridge.llm.byte_bpe import decode, encode
from lexridge.llm.clustering import cluster
from lexridge.llm.encoding import default_tokenizer
from lexridge.llm.license_scan import scan
from lexridge.llm.minhash import fingerprints_with_edits
from lexridge.llm.packing import pack
from lexridge.llm.simhash import near_duplicates
from lexridge.llm.token_files import read_token_files, write_token_files
from lexridge.llm.training import labelled_sample, labelled_texts
from lexridge.llm.url_filter import ALLOW, BLOCK, UNWANTED_HOSTS, judge, prefix_rule
from lexridge.llm.warc import read_archives, write_archives
from lexridge.session import work_path
from lexridge.sources.tables import read_table

TEXTS_PER_LANGUAGE = 1500
TOXIC_TEXTS, OTHER_TEXTS = 1000, 3000
TOXIC_FROM = 0.7


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id; null without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and returns each document's place and checksum read back."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, default_tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the corpus into sequences of 1,024 ids and returns the place and checksum of each piece."""
    packed = pack(read_table(spark, tables_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes the corpus and returns digests of the ids and of the decoded bytes."""
    ranks = default_tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages as web archives and returns what the archives say of each page when read."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts each document's language; learns from the labels of three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.learn(labelled_sample(docs.where(fold(4) != 2), "lang", TEXTS_PER_LANGUAGE))
    return language_id.identify(docs, model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of each document and whether the quality rules, learned from the labels, keep it."""
    path = work_path(spark, "quality")
    quality_rules.with_counts(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text").write.parquet(path)
    counted = spark.read.parquet(path)
    rules = quality_rules.learn(counted.join(read_table(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id"))
    counts = [F.col(f"counts.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return counted.select("doc_id", *counts, quality_rules.base_failed().alias("base_failed"), quality_rules.kept(rules).alias("kept"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of each document and of an edited form, with their likeness."""
    return fingerprints_with_edits(read_table(spark, tables_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from a bounded sample of the labelled documents in two of three folds."""
    sample = labelled_texts(docs.where(fold(3) != 1), labels, "toxic", {1: TOXIC_TEXTS, 0: OTHER_TEXTS})
    rows = sample.where("text is not null").orderBy("label", "text").collect()
    return toxicity.learn([row["text"] for row in rows], [row["label"] for row in rows])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores each document's toxicity; learns from the labels of two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_score(docs, model, "score").select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices in each document."""
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score"
    )


# Hosts that are judged by name, some of them by language folder.
HOST_RULES = [
    prefix_rule("org/", ALLOW),
    prefix_rule("example.org/es/", BLOCK),
    prefix_rule("example.org/en/1", BLOCK),
    prefix_rule("com/fr/", ALLOW),
    prefix_rule("com/de/", BLOCK),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL: by the rules for named hosts, else by the words in its host."""
    judged = judge(read_table(spark, tables_dir, "pages"), HOST_RULES + UNWANTED_HOSTS)
    named = F.when(F.col("rule").isin([rule.text for rule in HOST_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", named.alias("rule"), F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, with the summed distances and a digest of the centroids."""
    found = cluster(read_table(spark, tables_dir, "embeddings"))
    digests = [F.sha2(F.lit(",".join(map(str, centroid.tolist()))), 256) for centroid in found.centroids]
    pick = lambda values: F.element_at(F.array(*values), F.col("cluster") + 1) if values else F.lit(None)
    return found.assigned.select(
        "vec_id",
        "cluster",
        "distance",
        pick([F.lit(total).cast("long") for total in found.inertia]).cast("long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        pick(digests).cast("string").alias("centroid_sha256"),
    )
