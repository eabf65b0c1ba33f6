"""Text-statistics queries over the stored corpus listing and line files.

Tables: ``text_docs`` (one row per file read of a corpus listing), ``text_lines``
(one row per line of a set of line files), ``doc_pairs`` (requested document
comparisons) and ``probe_texts`` (query texts to match against the corpus).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.operators import blocks
from lexridge.operators import text as ops
from lexridge.plans.common import duckdb_terms, persist_to, table
from lexridge.session import work_path
from lexridge.sources.text import scan_text_corpus as _scan_corpus
from lexridge.sources.text import scan_text_lines as _scan_lines

TERMS_CONTENT = duckdb_terms("content")
TERMS_LINE = duckdb_terms("line")
TERMS_TEXT = duckdb_terms("text")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_docs")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_lines")


# ---------------------------------------------------------------- sources


def scan_text_lines(spark: SparkSession, tables_dir: str, paths: Sequence[str] | str | None = None) -> DataFrame:
    """Lines of the selected line files (all files when none are named), unchanged."""
    return _scan_lines(table(spark, tables_dir, "text_lines"), paths)


SCAN_TEXT_LINES_SQL = "SELECT path, line_no, line FROM text_lines"


def scan_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per listed file, unreadable files kept as empty documents."""
    return _scan_corpus(table(spark, tables_dir, "text_docs"))


SCAN_TEXT_CORPUS_SQL = "SELECT doc_id, path, corpus, coalesce(content, '') AS content FROM text_docs"


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's normalised terms in order, ``pos`` counting kept terms from 0."""
    docs = ops.distinct_documents(_docs(spark, tables_dir).select("doc_id", "content"))
    return ops.tokenize(docs, ["doc_id"], "content")


TOKENIZE_SQL = f"""
WITH d AS (SELECT doc_id, any_value(content) AS content FROM text_docs GROUP BY doc_id),
t AS (SELECT doc_id, {TERMS_CONTENT} AS terms FROM d)
SELECT doc_id, CAST(generate_subscripts(terms, 1) - 1 AS INTEGER) AS pos, unnest(terms) AS term FROM t
"""

# ---------------------------------------------------------------- term frequency


def tf_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequency of all line files pooled into one bag of words."""
    return ops.term_frequency(_lines(spark, tables_dir), (), "line")


TF_CORPUS_SQL = f"""
SELECT term, count(*)::BIGINT AS tf FROM (SELECT unnest({TERMS_LINE}) AS term FROM text_lines) GROUP BY term
"""


def tf_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequency of every line file, keyed by path."""
    return ops.term_frequency(_lines(spark, tables_dir), ["path"], "line")


TF_BY_FILE_SQL = f"""
SELECT path, term, count(*)::BIGINT AS tf
FROM (SELECT path, unnest({TERMS_LINE}) AS term FROM text_lines) GROUP BY path, term
"""


def tf_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequency of every document; a document listed twice counts once."""
    return ops.document_term_counts(_docs(spark, tables_dir)).select("doc_id", "term", "tf")


TF_BY_DOC_SQL = f"""
WITH d AS (SELECT doc_id, any_value(content) AS content FROM text_docs GROUP BY doc_id)
SELECT doc_id, term, count(*)::BIGINT AS tf
FROM (SELECT doc_id, unnest({TERMS_CONTENT}) AS term FROM d) GROUP BY doc_id, term
"""


def tf_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequency pooled per corpus folder, every row read counted."""
    return ops.term_frequency(_docs(spark, tables_dir), ["corpus"], "content")


TF_BY_CORPUS_SQL = f"""
SELECT corpus, term, count(*)::BIGINT AS tf
FROM (SELECT corpus, unnest({TERMS_CONTENT}) AS term FROM text_docs) GROUP BY corpus, term
"""

# ---------------------------------------------------------------- document frequency and IDF


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of every term and the corpus size; every row is one document read."""
    return ops.inverse_document_frequency(_docs(spark, tables_dir)).select("term", "df", "n_docs")


DOC_FREQUENCY_SQL = f"""
WITH n AS (SELECT count(*)::BIGINT AS n_docs FROM text_docs),
t AS (SELECT DISTINCT rid, term FROM (SELECT rid, unnest({TERMS_CONTENT}) AS term
      FROM (SELECT row_number() OVER () AS rid, content FROM text_docs)))
SELECT term, count(*)::BIGINT AS df, any_value(n.n_docs) AS n_docs FROM t, n GROUP BY term
"""


def idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsmoothed ``ln(N / df)`` of every term of the whole-file corpus."""
    return ops.inverse_document_frequency(_docs(spark, tables_dir)).select("term", "idf")


IDF_SQL = f"""
WITH n AS (SELECT count(*)::BIGINT AS n_docs FROM text_docs),
t AS (SELECT DISTINCT rid, term FROM (SELECT rid, unnest({TERMS_CONTENT}) AS term
      FROM (SELECT row_number() OVER () AS rid, content FROM text_docs)))
SELECT term, ln(any_value(n.n_docs) / count(*)) AS idf FROM t, n GROUP BY term
"""


def idf_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF computed separately for each corpus folder, in one job."""
    return ops.inverse_document_frequency(_docs(spark, tables_dir), ["corpus"]).select("corpus", "term", "df", "idf")


IDF_BY_CORPUS_SQL = f"""
WITH n AS (SELECT corpus, count(*)::BIGINT AS n_docs FROM text_docs GROUP BY corpus),
t AS (SELECT DISTINCT rid, corpus, term FROM (SELECT rid, corpus, unnest({TERMS_CONTENT}) AS term
      FROM (SELECT row_number() OVER () AS rid, corpus, content FROM text_docs)))
SELECT t.corpus, term, count(*)::BIGINT AS df, ln(any_value(n.n_docs) / count(*)) AS idf
FROM t JOIN n USING (corpus) GROUP BY t.corpus, term
"""


def idf_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF over line files where each distinct path is one document."""
    lines = _lines(spark, tables_dir)
    path_terms = ops.document_terms(lines, ["path"], "line").distinct()
    dfs = path_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = lines.select("path").distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    return ops.idf_from_counts(dfs, n).select("term", "df", "idf")


IDF_BY_FILE_SQL = f"""
WITH n AS (SELECT count(DISTINCT path)::BIGINT AS n_docs FROM text_lines),
t AS (SELECT DISTINCT path, unnest({TERMS_LINE}) AS term FROM text_lines)
SELECT term, count(*)::BIGINT AS df, ln(any_value(n.n_docs) / count(*)) AS idf FROM t, n GROUP BY term
"""

# ---------------------------------------------------------------- TF-IDF


def tfidf(spark: SparkSession, tables_dir: str, paths: Sequence[str] | str | None = None) -> DataFrame:
    """TF-IDF of the pooled terms of chosen line files against the corpus IDF."""
    lines = _scan_lines(_lines(spark, tables_dir), paths)
    tf = ops.term_frequency(lines, (), "line")
    idf_table = ops.inverse_document_frequency(_docs(spark, tables_dir)).select("term", "idf")
    return ops.tfidf(tf, idf_table).select("term", "tf", "idf", "tfidf")


TFIDF_SQL = f"""
WITH tf AS (SELECT term, count(*)::BIGINT AS tf FROM (SELECT unnest({TERMS_LINE}) AS term FROM text_lines) GROUP BY term),
idf AS ({IDF_SQL})
SELECT term, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (term)
"""


def tfidf_external_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of each probe text with the IDF of the document corpus."""
    probes = table(spark, tables_dir, "probe_texts").select("probe_id", "text")
    tf = ops.term_frequency(probes, ["probe_id"], "text")
    idf_table = ops.inverse_document_frequency(_docs(spark, tables_dir)).select("term", "idf")
    return ops.tfidf(tf, idf_table).select("probe_id", "term", "tf", "tfidf")


TFIDF_EXTERNAL_IDF_SQL = f"""
WITH tf AS (SELECT probe_id, term, count(*)::BIGINT AS tf
            FROM (SELECT probe_id, unnest({TERMS_TEXT}) AS term FROM probe_texts) GROUP BY probe_id, term),
idf AS ({IDF_SQL})
SELECT probe_id, term, tf, tf * idf AS tfidf FROM tf JOIN idf USING (term)
"""


def cross_corpus_tfidf(
    spark: SparkSession, tables_dir: str, source: str = "news", reference: str = "legal"
) -> DataFrame:
    """TF-IDF of the documents of corpus ``source`` scored with the IDF of corpus ``reference``."""
    docs = _docs(spark, tables_dir)
    tf = ops.document_term_counts(docs.where(F.col("corpus") == source))
    ref = docs.where(F.col("corpus") == reference)
    idf_table = ops.inverse_document_frequency(ref).select("term", "idf")
    return ops.tfidf(tf, idf_table).select("doc_id", "term", "tfidf")


CROSS_CORPUS_TFIDF_SQL = f"""
WITH d AS (SELECT doc_id, any_value(content) AS content FROM text_docs WHERE corpus = 'news' GROUP BY doc_id),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM (SELECT doc_id, unnest({TERMS_CONTENT}) AS term FROM d) GROUP BY doc_id, term),
n AS (SELECT count(*)::BIGINT AS n_docs FROM text_docs WHERE corpus = 'legal'),
r AS (SELECT DISTINCT rid, term FROM (SELECT rid, unnest({TERMS_CONTENT}) AS term
      FROM (SELECT row_number() OVER () AS rid, content FROM text_docs WHERE corpus = 'legal'))),
idf AS (SELECT term, ln(any_value(n.n_docs) / count(*)) AS idf FROM r, n GROUP BY term)
SELECT doc_id, term, tf * idf AS tfidf FROM tf JOIN idf USING (term)
"""


def tfidf_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every line file against the IDF of the set of line files."""
    lines = _lines(spark, tables_dir)
    tf = ops.term_frequency(lines, ["path"], "line")
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = lines.select("path").distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    idf_table = ops.idf_from_counts(dfs, n).select("term", "idf")
    return ops.tfidf(tf, idf_table).select("path", "term", "tf", "idf", "tfidf")


TFIDF_BY_FILE_SQL = f"""
WITH tf AS (SELECT path, term, count(*)::BIGINT AS tf
            FROM (SELECT path, unnest({TERMS_LINE}) AS term FROM text_lines) GROUP BY path, term),
n AS (SELECT count(DISTINCT path)::BIGINT AS n_docs FROM text_lines),
idf AS (SELECT term, ln(any_value(n.n_docs) / count(*)) AS idf FROM tf, n GROUP BY term)
SELECT path, term, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (term)
"""

# ---------------------------------------------------------------- top-k


def top_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of all line files, ``score`` the count as a double."""
    tf = ops.term_frequency(_lines(spark, tables_dir), (), "line")
    scores = tf.select("term", F.col("tf").cast("double").alias("score"))
    return ops.top_k(scores, k, "score").select(F.col("rank").cast("int"), "term", "score")


TOP_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) AS INTEGER) AS rank, term, tf::DOUBLE AS score
FROM ({TF_CORPUS_SQL}) ORDER BY tf DESC, term LIMIT 20
"""


def top_terms_by_doc(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of every document."""
    tf = tf_by_doc(spark, tables_dir)
    return ops.top_k(tf, k, "tf", ["doc_id"]).select("doc_id", F.col("rank").cast("int"), "term", "tf")


TOP_TERMS_BY_DOC_SQL = f"""
SELECT doc_id, rank, term, tf FROM (
  SELECT doc_id, term, tf, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY tf DESC, term) AS INTEGER) AS rank
  FROM ({TF_BY_DOC_SQL})) WHERE rank <= 20
"""


def top_terms_by_corpus(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of each corpus folder."""
    tf = tf_by_corpus(spark, tables_dir)
    return ops.top_k(tf, k, "tf", ["corpus"]).select("corpus", F.col("rank").cast("int"), "term", "tf")


TOP_TERMS_BY_CORPUS_SQL = f"""
SELECT corpus, rank, term, tf FROM (
  SELECT corpus, term, tf, CAST(row_number() OVER (PARTITION BY corpus ORDER BY tf DESC, term) AS INTEGER) AS rank
  FROM ({TF_BY_CORPUS_SQL})) WHERE rank <= 20
"""


def corpus_top_tfidf_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k terms with the highest pooled TF times corpus IDF."""
    docs = _docs(spark, tables_dir)
    tf = ops.term_frequency(docs, (), "content")
    idf_table = ops.inverse_document_frequency(docs).select("term", "idf")
    scored = ops.tfidf(tf, idf_table).withColumnRenamed("tfidf", "score")
    return ops.top_k(scored, k, "score").select(F.col("rank").cast("int"), "term", "tf", "idf", "score")


CORPUS_TOP_TFIDF_TERMS_SQL = f"""
WITH tf AS (SELECT term, count(*)::BIGINT AS tf FROM (SELECT unnest({TERMS_CONTENT}) AS term FROM text_docs) GROUP BY term),
idf AS ({IDF_SQL})
SELECT CAST(row_number() OVER (ORDER BY tf * idf DESC, term) AS INTEGER) AS rank, term, tf, idf, tf * idf AS score
FROM tf JOIN idf USING (term) ORDER BY tf * idf DESC, term LIMIT 20
"""

# ---------------------------------------------------------------- document vectors


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_vectors(_docs(spark, tables_dir).select("doc_id", "content"))


def doc_tfidf_vectors(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and store the TF-IDF vector of every document against the whole-corpus IDF.

    The vectors are written as a parquet table (under the session's checkpoint
    folder unless ``output`` is given) and the stored table is returned.
    """
    out = output or work_path(spark, "doc_tfidf_vectors")
    return persist_to(_vectors(spark, tables_dir), out)


DOC_TFIDF_VECTORS_SQL = f"""
WITH d AS (SELECT doc_id, any_value(content) AS content FROM text_docs GROUP BY doc_id),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM (SELECT doc_id, unnest({TERMS_CONTENT}) AS term FROM d) GROUP BY doc_id, term),
idf AS ({IDF_SQL})
SELECT doc_id, term, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (term)
"""


def doc_tfidf_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean norm of each document's TF-IDF vector, documents without terms included."""
    docs = _docs(spark, tables_dir)
    return ops.vector_norms(_vectors(spark, tables_dir), docs.select("doc_id"))


DOC_TFIDF_NORMS_SQL = f"""
WITH v AS ({DOC_TFIDF_VECTORS_SQL}),
a AS (SELECT doc_id, count(*)::BIGINT AS n_terms, sqrt(sum(tfidf * tfidf)) AS norm FROM v GROUP BY doc_id)
SELECT d.doc_id, coalesce(a.n_terms, 0)::BIGINT AS n_terms, coalesce(a.norm, 0.0) AS norm
FROM (SELECT DISTINCT doc_id FROM text_docs) d LEFT JOIN a USING (doc_id)
"""


def doc_top_tfidf_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k terms with the highest TF-IDF in each document, its keywords."""
    v = _vectors(spark, tables_dir)
    return ops.top_k(v, k, "tfidf", ["doc_id"]).select("doc_id", F.col("rank").cast("int"), "term", "tfidf")


DOC_TOP_TFIDF_TERMS_SQL = f"""
SELECT doc_id, rank, term, tfidf FROM (
  SELECT doc_id, term, tfidf, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS INTEGER) AS rank
  FROM ({DOC_TFIDF_VECTORS_SQL})) WHERE rank <= 20
"""

# ---------------------------------------------------------------- similarity


class CorpusModel:
    """The corpus side of every similarity query, with one pass over the text.

    The per-document term counts ``(doc_id, term, tf, copies)`` -- the only step
    that reads and tokenises the text -- are written once under the session's
    checkpoint folder and read back. ``idf``, ``vectors`` (doc_id, term, tf, idf,
    tfidf), ``norms`` (doc_id, n_terms, norm; documents without terms included)
    and ``docs`` (doc_id, corpus) are derived from the stored counts and the
    listing, so a query that uses them several times rescans compact columns,
    never the raw text, and a lost executor does not send the plan back to it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None):
        root = (folder or work_path(spark, "corpus_model")).rstrip("/")
        docs = _docs(spark, tables_dir)
        counts = persist_to(ops.document_term_counts(docs.select("doc_id", "content")), f"{root}/counts")
        listing = table(spark, tables_dir, "text_docs")
        self.counts = counts
        self.idf = ops.corpus_idf(counts, listing).select("term", "df", "n_docs", "idf")
        self.vectors = ops.tfidf(counts, self.idf.select("term", "idf")).select("doc_id", "term", "tf", "idf", "tfidf")
        self.docs = listing.select("doc_id", "corpus").dropDuplicates(["doc_id"])
        self.norms = ops.vector_norms(self.vectors, self.docs)

    def of(self, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The vectors and norms of the documents in ``ids`` (doc_id) alone, chosen before terms are weighted."""
        counts = self.counts.join(ids, "doc_id", "left_semi")
        vectors = ops.tfidf(counts, self.idf.select("term", "idf")).select("doc_id", "term", "tfidf")
        return vectors, ops.vector_norms(vectors, self.docs.join(ids, "doc_id", "left_semi"))

    def units(self) -> DataFrame:
        """Unit-length document vectors ``(doc_id, term, u)``; documents without terms have none.

        Entries of weight 0 (terms in every document) are left out: they add
        nothing to any dot product, norm or prefix, and would otherwise join every
        document with every query.
        """
        vectors = self.vectors.where(F.col("tfidf") > 0).select("doc_id", "term", "tfidf")
        return ops.unit_vectors(vectors, self.norms, "doc_id").select("doc_id", "term", "u")


def cosine_similarity(spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Cosine similarity of the TF-IDF vectors of documents ``a`` and ``b``.

    Without ids the smallest and largest ``doc_id`` of the listing are compared.
    """
    docs = _docs(spark, tables_dir)
    if a is None or b is None:
        lo, hi = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        a = lo if a is None else a
        b = hi if b is None else b
    model = CorpusModel(spark, tables_dir)
    lo, hi = min(a, b), max(a, b)
    pair = spark.createDataFrame([(lo, hi)], "doc_lo bigint, doc_hi bigint")
    sim = ops.pair_similarity(pair, *model.of(_members(pair)))
    return sim.select(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"), "similarity")


_NORMS_CTE = f"""v AS ({DOC_TFIDF_VECTORS_SQL}),
nm AS (SELECT d.doc_id, coalesce(sqrt(s.ss), 0.0) AS norm FROM (SELECT DISTINCT doc_id FROM text_docs) d
       LEFT JOIN (SELECT doc_id, sum(tfidf * tfidf) AS ss FROM v GROUP BY doc_id) s USING (doc_id))"""

COSINE_SIMILARITY_SQL = f"""
WITH {_NORMS_CTE},
ids AS (SELECT min(doc_id) AS a, max(doc_id) AS b FROM text_docs),
dot AS (SELECT sum(x.tfidf * y.tfidf) AS dot FROM ids, v x JOIN v y ON x.term = y.term WHERE x.doc_id = ids.a AND y.doc_id = ids.b)
SELECT ids.a, ids.b, CASE WHEN na.norm > 0 AND nb.norm > 0 THEN coalesce(dot.dot, 0.0) / (na.norm * nb.norm) END AS similarity
FROM ids CROSS JOIN dot LEFT JOIN nm na ON na.doc_id = ids.a LEFT JOIN nm nb ON nb.doc_id = ids.b
"""


def _members(pairs: DataFrame) -> DataFrame:
    """The documents that occur in ``pairs`` (doc_lo, doc_hi)."""
    return pairs.select(F.explode(F.array("doc_lo", "doc_hi")).alias("doc_id")).distinct()


def _requested_pairs(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("right_doc").isNotNull()).select(
        "pair_id",
        "requested_at",
        F.least("left_doc", "right_doc").alias("doc_lo"),
        F.greatest("left_doc", "right_doc").alias("doc_hi"),
    )


def cosine_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity for every requested pair; each request keeps its own row.

    Repeated and reversed requests are compared once as an unordered pair and the
    result joined back to every request.
    """
    requests = table(spark, tables_dir, "doc_pairs")
    model = CorpusModel(spark, tables_dir)
    distinct_pairs = _requested_pairs(requests).select("doc_lo", "doc_hi").distinct()
    sims = ops.pair_similarity(distinct_pairs, *model.of(_members(distinct_pairs))).select("doc_lo", "doc_hi", "similarity")
    keyed = requests.select(
        "pair_id",
        "left_doc",
        "right_doc",
        F.least("left_doc", "right_doc").alias("doc_lo"),
        F.greatest("left_doc", "right_doc").alias("doc_hi"),
    )
    return keyed.join(sims, ["doc_lo", "doc_hi"], "left").select("pair_id", "left_doc", "right_doc", "similarity")


_PAIR_SIM_CTE = f"""{_NORMS_CTE},
p AS (SELECT DISTINCT least(left_doc, right_doc) AS lo, greatest(left_doc, right_doc) AS hi FROM doc_pairs WHERE right_doc IS NOT NULL),
dots AS (SELECT p.lo, p.hi, sum(x.tfidf * y.tfidf) AS dot FROM p JOIN v x ON x.doc_id = p.lo JOIN v y ON y.doc_id = p.hi AND y.term = x.term GROUP BY p.lo, p.hi),
sims AS (SELECT p.lo, p.hi, CASE WHEN na.norm > 0 AND nb.norm > 0 THEN coalesce(dots.dot, 0.0) / (na.norm * nb.norm) END AS similarity
         FROM p LEFT JOIN dots USING (lo, hi) LEFT JOIN nm na ON na.doc_id = p.lo LEFT JOIN nm nb ON nb.doc_id = p.hi)"""

COSINE_PAIRS_SQL = f"""
WITH {_PAIR_SIM_CTE}
SELECT r.pair_id, r.left_doc, r.right_doc, s.similarity FROM doc_pairs r
LEFT JOIN sims s ON s.lo = least(r.left_doc, r.right_doc) AND s.hi = greatest(r.left_doc, r.right_doc)
"""


def doc_pair_similarity(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Deduplicated compared pairs with request counts, similarity and latest request, stored as a table."""
    requests = _requested_pairs(table(spark, tables_dir, "doc_pairs"))
    counted = requests.groupBy("doc_lo", "doc_hi").agg(
        F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_requested_at")
    )
    model = CorpusModel(spark, tables_dir)
    pairs = counted.select("doc_lo", "doc_hi")
    sims = ops.pair_similarity(pairs, *model.of(_members(pairs))).select("doc_lo", "doc_hi", "similarity")
    result = counted.join(sims, ["doc_lo", "doc_hi"], "left").select(
        "doc_lo", "doc_hi", "requests", "similarity", "last_requested_at"
    )
    return persist_to(result, output or work_path(spark, "doc_pair_similarity"))


DOC_PAIR_SIMILARITY_SQL = f"""
WITH {_PAIR_SIM_CTE},
c AS (SELECT least(left_doc, right_doc) AS lo, greatest(left_doc, right_doc) AS hi, count(*)::BIGINT AS requests,
             max(requested_at) AS last_requested_at FROM doc_pairs WHERE right_doc IS NOT NULL GROUP BY ALL)
SELECT c.lo AS doc_lo, c.hi AS doc_hi, c.requests, s.similarity, c.last_requested_at FROM c JOIN sims s USING (lo, hi)
"""


def _probe_units(spark: SparkSession, tables_dir: str, model: CorpusModel) -> DataFrame:
    """Unit TF-IDF vectors of the probe texts under the corpus IDF, with the corpus that a probe names."""
    probes = table(spark, tables_dir, "probe_texts").select("probe_id", "corpus", "text")
    tf = ops.term_frequency(probes, ["probe_id", "corpus"], "text")
    pv = ops.tfidf(tf, model.idf.select("term", "idf")).select("probe_id", "corpus", "term", "tfidf")
    pn = ops.vector_norms(pv, probes.select("probe_id"), key="probe_id")
    return ops.unit_vectors(pv.where(F.col("tfidf") > 0), pn, "probe_id").select("probe_id", "corpus", "term", "u")


def cosine_probe(spark: SparkSession, tables_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Every corpus document at or above ``min_similarity`` for every probe text.

    A probe naming a corpus is compared only with that corpus. Whole vectors meet in
    blocks, and only the pairs that reach the threshold leave them.
    """
    model = CorpusModel(spark, tables_dir)
    probes = blocks.packed(_probe_units(spark, tables_dir, model), "probe_id", "corpus")
    docs = blocks.packed(model.units().join(model.docs, "doc_id"), "doc_id", "corpus")
    found = blocks.matches(probes, docs, min_similarity)
    return found.select(F.col("left").alias("probe_id"), F.col("right").alias("doc_id"), "similarity")


_PROBE_CTE = f"""{_NORMS_CTE},
pt AS (SELECT probe_id, term, count(*)::BIGINT AS tf FROM (SELECT probe_id, unnest({TERMS_TEXT}) AS term FROM probe_texts) GROUP BY ALL),
idf AS ({IDF_SQL}),
pv AS (SELECT probe_id, term, tf * idf AS w FROM pt JOIN idf USING (term)),
pn AS (SELECT probe_id, sqrt(sum(w * w)) AS norm FROM pv GROUP BY probe_id),
dc AS (SELECT doc_id, any_value(corpus) AS corpus FROM text_docs GROUP BY doc_id),
sc AS (SELECT pv.probe_id, v.doc_id, sum(pv.w * v.tfidf) / (any_value(pn.norm) * any_value(nm.norm)) AS similarity
       FROM pv JOIN v USING (term) JOIN pn USING (probe_id) JOIN nm ON nm.doc_id = v.doc_id
       JOIN probe_texts p ON p.probe_id = pv.probe_id JOIN dc ON dc.doc_id = v.doc_id
       WHERE pn.norm > 0 AND nm.norm > 0 AND (p.corpus IS NULL OR p.corpus = dc.corpus)
       GROUP BY pv.probe_id, v.doc_id)"""

COSINE_PROBE_SQL = f"""
WITH {_PROBE_CTE}
SELECT probe_id, doc_id, similarity FROM sc WHERE similarity >= 0.5
"""


def probe_nearest_docs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every probe text, the k most similar documents sharing a term with it.

    Probe and document unit vectors meet in blocks, each block gives its best k per
    probe, and a window keeps the best of these.
    """
    model = CorpusModel(spark, tables_dir)
    docs = model.units().join(model.docs, "doc_id")
    return ops.nearest_by_cosine(_probe_units(spark, tables_dir, model), docs, k, "probe_id", "doc_id", scope="corpus")


PROBE_NEAREST_DOCS_SQL = f"""
WITH {_PROBE_CTE}
SELECT probe_id, rank, doc_id, similarity FROM (
  SELECT probe_id, doc_id, similarity,
         CAST(row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, doc_id) AS INTEGER) AS rank
  FROM sc WHERE similarity > 0) WHERE rank <= 10
"""


def all_pairs_similarity(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Every pair of documents of one corpus whose TF-IDF cosine reaches ``threshold``.

    Exact: within a corpus every vector meets every other in blocks, with all its terms. Only
    pairs that reach the threshold leave the blocks and are scored.

    Documents of a corpus with the same term counts are scored as one. Their pairs
    are only written out in the result.
    """
    model = CorpusModel(spark, tables_dir)
    same = persist_to(ops.equal_documents(model.counts, model.docs), work_path(spark, "equal_documents"))
    units = model.units().join(same.where("doc_id = first_doc").select("doc_id", "corpus"), "doc_id")
    close = blocks.close_pairs(blocks.packed(units, "doc_id", "corpus"), threshold - 1e-9)
    cands = persist_to(close.select(F.col("left").alias("a"), F.col("right").alias("b")), work_path(spark, "close_pairs"))
    uv = units.select("doc_id", "term", "u")
    scores = ops.pair_scores(cands, uv.withColumnRenamed("doc_id", "a"), uv.withColumnRenamed("doc_id", "b"), "a", "b")
    with_itself = uv.groupBy("doc_id").agg(F.sum(F.col("u") * F.col("u")).alias("similarity"))
    links = scores.union(with_itself.select("doc_id", "doc_id", "similarity")).where(F.col("similarity") >= threshold)
    return ops.between_members(links, same).select("corpus", "doc_lo", "doc_hi", "similarity")


ALL_PAIRS_SIMILARITY_SQL = f"""
WITH {_NORMS_CTE},
dc AS (SELECT doc_id, any_value(corpus) AS corpus FROM text_docs GROUP BY doc_id),
s AS (SELECT x.doc_id AS lo, y.doc_id AS hi, any_value(dx.corpus) AS corpus,
             sum(x.tfidf * y.tfidf) / (any_value(nx.norm) * any_value(ny.norm)) AS similarity
      FROM v x JOIN v y ON x.term = y.term AND x.doc_id < y.doc_id
      JOIN dc dx ON dx.doc_id = x.doc_id JOIN dc dy ON dy.doc_id = y.doc_id
      JOIN nm nx ON nx.doc_id = x.doc_id JOIN nm ny ON ny.doc_id = y.doc_id
      WHERE dx.corpus = dy.corpus AND nx.norm > 0 AND ny.norm > 0 GROUP BY x.doc_id, y.doc_id)
SELECT corpus, lo AS doc_lo, hi AS doc_hi, similarity FROM s WHERE similarity >= 0.9
"""

# ---------------------------------------------------------------- corpus reports


def corpus_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: repeated listings, unreadable, empty and term-less files, exact content copies.

    Copies are found by grouping non-empty contents on a SHA-256 digest with the
    content length, so no full text is shuffled.
    """
    docs = _docs(spark, tables_dir)
    rows = docs.groupBy("corpus").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = docs.select(
        "doc_id",
        "corpus",
        F.col("content").isNull().alias("is_null"),
        (F.col("content") == "").alias("is_empty"),
        ((F.col("content") != "") & (F.size(ops.terms("content")) == 0)).alias("no_terms"),
        F.when(F.col("content") != "", F.concat_ws(":", F.sha2("content", 256), F.length("content"))).alias("digest"),
    )
    flagged = listed.groupBy("doc_id").agg(*(F.first(c).alias(c) for c in listed.columns if c != "doc_id"))
    # A text's copies are counted per corpus first, so a text that many documents share is no large group.
    held = flagged.where(F.col("digest").isNotNull()).groupBy("digest", "corpus").agg(F.count(F.lit(1)).alias("n"))
    shared = held.groupBy("digest").agg(F.sum("n").alias("holders"), F.collect_list(F.struct("corpus", "n")).alias("held"))
    copies = (
        shared.where(F.col("holders") > 1)
        .select(F.inline("held"))
        .groupBy("corpus")
        .agg(F.sum("n").alias("copies"))
    )
    counts = flagged.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if("is_null").alias("null_content"),
        F.count_if(F.coalesce("is_empty", F.lit(False))).alias("empty_content"),
        F.count_if(F.coalesce("no_terms", F.lit(False))).alias("no_terms"),
    )
    out = rows.join(counts, "corpus").join(copies, "corpus", "left").fillna(0, ["copies"])
    return out.select(
        "corpus",
        "n_rows",
        "n_docs",
        (F.col("n_rows") - F.col("n_docs")).alias("repeated_rows"),
        *[F.col(c).cast("long").alias(c) for c in ("null_content", "empty_content", "no_terms", "copies")],
    )


CORPUS_FILE_AUDIT_SQL = f"""
WITH r AS (SELECT corpus, count(*)::BIGINT AS n_rows FROM text_docs GROUP BY corpus),
d AS (SELECT doc_id, any_value(corpus) AS corpus, any_value(content) AS content FROM text_docs GROUP BY doc_id),
c AS (SELECT content FROM d WHERE content <> '' GROUP BY content HAVING count(*) > 1),
f AS (SELECT d.corpus, d.content IS NULL AS is_null, coalesce(d.content = '', false) AS is_empty,
             coalesce(d.content <> '' AND len({TERMS_CONTENT}) = 0, false) AS no_terms,
             d.content IN (SELECT content FROM c) AS is_copy FROM d)
SELECT r.corpus, r.n_rows, count(*)::BIGINT AS n_docs, (r.n_rows - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE is_null)::BIGINT AS null_content, count(*) FILTER (WHERE is_empty)::BIGINT AS empty_content,
       count(*) FILTER (WHERE no_terms)::BIGINT AS no_terms, count(*) FILTER (WHERE coalesce(is_copy, false))::BIGINT AS copies
FROM f JOIN r USING (corpus) GROUP BY r.corpus, r.n_rows
"""


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: documents read, term occurrences, distinct vocabulary and the largest df."""
    docs = _docs(spark, tables_dir)
    sizes = docs.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.coalesce(F.size(ops.terms("content")), F.lit(0))).cast("long").alias("n_tokens"),
    )
    dfs = ops.row_document_frequency(docs, ["corpus"], "content")
    vocab = dfs.groupBy("corpus").agg(F.count(F.lit(1)).alias("vocabulary"), F.max("df").alias("max_df"))
    return sizes.join(vocab, "corpus", "left").select(
        "corpus",
        "n_docs",
        "n_tokens",
        F.coalesce("vocabulary", F.lit(0)).cast("long").alias("vocabulary"),
        F.coalesce("max_df", F.lit(0)).cast("long").alias("max_df"),
    )


VOCABULARY_STATS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, corpus, {TERMS_CONTENT} AS terms FROM text_docs),
s AS (SELECT corpus, count(*)::BIGINT AS n_docs, sum(coalesce(len(terms), 0))::BIGINT AS n_tokens FROM r GROUP BY corpus),
t AS (SELECT DISTINCT rid, corpus, unnest(terms) AS term FROM r),
dfs AS (SELECT corpus, term, count(*) AS df FROM t GROUP BY corpus, term),
v AS (SELECT corpus, count(*)::BIGINT AS vocabulary, max(df)::BIGINT AS max_df FROM dfs GROUP BY corpus)
SELECT s.corpus, s.n_docs, s.n_tokens, coalesce(v.vocabulary, 0)::BIGINT AS vocabulary, coalesce(v.max_df, 0)::BIGINT AS max_df
FROM s LEFT JOIN v USING (corpus)
"""


def day_of(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def daily_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency per UTC day of file modification time, repeated rows included."""
    docs = _docs(spark, tables_dir).select(day_of("mtime").alias("day"), "content")
    return ops.term_frequency(docs, ["day"], "content")


DAILY_TERM_COUNTS_SQL = f"""
SELECT day, term, count(*)::BIGINT AS tf FROM (
  SELECT CAST(timezone('UTC', mtime) AS DATE) AS day, unnest({TERMS_CONTENT}) AS term FROM text_docs)
GROUP BY day, term
"""
