"""Term statistics over documents and line files.

Every operator takes and returns DataFrames; nothing is collected. Term vectors
stay in long form, one row per ``(key, term)``, so they join and aggregate
natively and need no vocabulary index.

Counting conventions:

* A corpus read counts every row as one document read: a file listed twice is
  read twice, and an empty or unreadable file is a document with no terms. The
  corpus size N and document frequencies count rows.
* Per-document statistics (TF per document, TF-IDF vectors) treat rows repeated
  under the same ``doc_id`` as one document. Texts are never shuffled for it:
  ``document_term_counts`` counts terms over all rows and divides by the number of
  rows that list the document.
* IDF is ``ln(N / df)``, natural log, unsmoothed; a term in every document scores
  0 and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexridge.functions.text import terms
from lexridge.operators import blocks


def _cols(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def _listed_again(docs: DataFrame, key: str) -> DataFrame:
    """``(_listed, copies)``: the keys that more than one row has."""
    counts = docs.groupBy(F.col(key).alias("_listed")).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def distinct_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document key.

    Rows under one key are exact copies, so any row represents the document. Only
    documents listed more than once are grouped; the others stay where they are.
    """
    again, same = _listed_again(docs, key), F.col(key).eqNullSafe(F.col("_listed"))
    others = [F.first(c).alias(c) for c in docs.columns if c != key]
    repeated = docs.join(again, same, "left_semi").groupBy(key).agg(*others)
    return docs.join(again, same, "left_anti").unionByName(repeated)


def tokenize(docs: DataFrame, keys: Sequence[str] | str = ("doc_id",), text_col: str = "content") -> DataFrame:
    """One row per kept term occurrence: ``(keys..., pos, term)``, ``pos`` 0-based."""
    k = _cols(keys)
    return docs.select(*k, F.posexplode(terms(text_col)).alias("pos", "term"))


def term_occurrences(rows: DataFrame, keep: Sequence[str] | str = (), text_col: str = "content") -> DataFrame:
    """One row per term occurrence, keeping the ``keep`` columns."""
    k = _cols(keep)
    return rows.select(*k, F.explode(terms(text_col)).alias("term"))


def term_frequency(rows: DataFrame, by: Sequence[str] | str = (), text_col: str = "content") -> DataFrame:
    """Raw term counts ``(by..., term, tf)`` over all rows; no length normalisation.

    Counts are combined map-side before the shuffle on ``(by..., term)``.
    """
    k = _cols(by)
    return term_occurrences(rows, k, text_col).groupBy(*k, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_terms(rows: DataFrame, keep: Sequence[str] | str = (), text_col: str = "content") -> DataFrame:
    """The distinct terms of each row: one row per ``(row, term)``."""
    k = _cols(keep)
    return rows.select(*k, F.explode(F.array_distinct(terms(text_col))).alias("term"))


def row_document_frequency(
    rows: DataFrame, by: Sequence[str] | str = (), text_col: str = "content", weight: str | None = None
) -> DataFrame:
    """``(by..., term, df)``: the number of rows holding each term.

    With ``weight`` (a column with a number of copies) each row counts that many times.
    """
    k = _cols(by)
    keep = k + ([weight] if weight else [])
    w = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return document_terms(rows, keep, text_col).groupBy(*k, "term").agg(w.alias("df"))


def document_count(rows: DataFrame, by: Sequence[str] | str = (), weight: str | None = None) -> DataFrame:
    """``(by..., n_docs)``: the number of rows (documents read), empty ones included."""
    k = _cols(by)
    w = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return rows.groupBy(*k).agg(w.alias("n_docs"))


def idf_from_counts(df_table: DataFrame, n_docs: DataFrame, by: Sequence[str] | str = ()) -> DataFrame:
    """Attach ``n_docs`` and ``idf = ln(n_docs / df)``.

    Without ``by`` the corpus size is a scalar subquery evaluated once; with ``by``
    the per-group sizes are joined (one row per group, so Spark broadcasts them
    whenever they are small).
    """
    k = _cols(by)
    if k:
        out = df_table.join(n_docs, k, "inner")
    else:
        out = df_table.withColumn("n_docs", n_docs.select("n_docs").scalar())
    return out.withColumn("idf", F.ln(F.col("n_docs") / F.col("df")))


def inverse_document_frequency(
    rows: DataFrame, by: Sequence[str] | str = (), text_col: str = "content", weight: str | None = None
) -> DataFrame:
    """``(by..., term, df, n_docs, idf)`` with every row one document."""
    k = _cols(by)
    dfs = row_document_frequency(rows, k, text_col, weight)
    return idf_from_counts(dfs, document_count(rows, k, weight), k)


def tfidf(tf: DataFrame, idf: DataFrame, on: Sequence[str] | str = ("term",)) -> DataFrame:
    """Inner join of term counts with IDF values and their product ``tfidf``.

    Terms without an IDF are dropped. The vocabulary grows with the corpus, so no
    side is forced to broadcast; adaptive execution broadcasts a small IDF table
    at run time and splits a skewed term otherwise.
    """
    return tf.join(idf, _cols(on), "inner").withColumn("tfidf", F.col("tf") * F.col("idf"))


def top_k(
    scores: DataFrame,
    k: int,
    score_col: str,
    by: Sequence[str] | str = (),
    tie_col: str = "term",
) -> DataFrame:
    """The ``k`` highest rows per group with ``rank`` 1..k; ties by ``tie_col`` ascending.

    Without groups this is a bounded top-k (``TakeOrderedAndProject``), never a
    full sort. With groups a window rank is limited per group, and Spark applies
    the limit on each task before the shuffle, so a large group moves at most k
    rows per task.
    """
    g = _cols(by)
    order = [F.col(score_col).desc(), F.col(tie_col).asc()]
    if g:
        w = Window.partitionBy(*g).orderBy(*order)
        return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = scores.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def document_term_counts(docs: DataFrame, key: str = "doc_id", text_col: str = "content") -> DataFrame:
    """``(key, term, tf, copies)``: per-document term counts, each row tokenised once.

    ``copies`` is how many rows listed the document; it lets document frequencies
    be summed from these rows without tokenising again. Terms are counted before the
    shuffle, over all copies, and the count is divided by their number.
    """
    counts = term_frequency(docs, [key], text_col)
    copies = F.coalesce("copies", F.lit(1).cast("long"))
    return counts.join(_listed_again(docs, key), F.col(key).eqNullSafe(F.col("_listed")), "left").select(
        key, "term", F.floor(F.col("tf") / copies).alias("tf"), copies.alias("copies")
    )


def corpus_idf(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """``(term, df, n_docs, idf)`` from ``document_term_counts``; every row of ``docs`` is a document."""
    dfs = counts.groupBy("term").agg(F.sum("copies").cast("long").alias("df"))
    return idf_from_counts(dfs, docs.agg(F.count(F.lit(1)).alias("n_docs")))


def document_vectors(docs: DataFrame, key: str = "doc_id", text_col: str = "content") -> DataFrame:
    """TF-IDF vector of every document against the IDF of all rows.

    Returns ``(key, term, tf, idf, tfidf)``. Repeated rows are one document for TF
    but count as documents for the corpus IDF, as a whole-file read of the listing
    counts them.
    """
    counts = document_term_counts(docs, key, text_col)
    idf = corpus_idf(counts, docs).select("term", "idf")
    return tfidf(counts, idf).select(key, "term", "tf", "idf", "tfidf")


def vector_norms(vectors: DataFrame, ids: DataFrame, key: str = "doc_id", score_col: str = "tfidf") -> DataFrame:
    """``(key, n_terms, norm)`` for every id in ``ids``; 0 terms and norm 0.0 without terms."""
    agg = vectors.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_terms"), F.sqrt(F.sum(F.col(score_col) * F.col(score_col))).alias("norm")
    )
    return ids.select(key).distinct().join(agg, key, "left").select(
        key,
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        F.coalesce("norm", F.lit(0.0)).alias("norm"),
    )


def _similarity(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine from a dot product and two norms; null when a norm is 0 or unknown."""
    ok = (norm_a > 0) & (norm_b > 0)
    return F.when(ok, F.coalesce(dot, F.lit(0.0)) / (norm_a * norm_b))


def pair_dot_products(pairs: DataFrame, vectors: DataFrame, key: str = "doc_id", score_col: str = "tfidf") -> DataFrame:
    """``(doc_lo, doc_hi, dot)`` for pairs sharing at least one term.

    The lower document's vector is joined to the pair, then matched term by term
    with the higher document's vector, and the products are summed per pair.
    """
    v = vectors.select(F.col(key).alias("_doc"), "term", F.col(score_col).alias("_w"))
    left = pairs.select("doc_lo", "doc_hi").join(v.withColumnRenamed("_doc", "doc_lo").withColumnRenamed("_w", "w_lo"), "doc_lo")
    both = left.join(
        v.withColumnRenamed("_doc", "doc_hi").withColumnRenamed("_w", "w_hi"), ["doc_hi", "term"]
    )
    return both.groupBy("doc_lo", "doc_hi").agg(F.sum(F.col("w_lo") * F.col("w_hi")).alias("dot"))


def pair_similarity(pairs: DataFrame, vectors: DataFrame, norms: DataFrame, key: str = "doc_id") -> DataFrame:
    """Cosine similarity for distinct ``(doc_lo, doc_hi)`` pairs.

    Null when either id has no norm (absent) or a zero norm; 0.0 when both norms
    are positive and no term is shared. Each norm uses the whole vector.
    """
    dots = pair_dot_products(pairs, vectors, key)
    n = norms.select(F.col(key).alias("_doc"), "norm")
    out = (
        pairs.join(dots, ["doc_lo", "doc_hi"], "left")
        .join(n.withColumnRenamed("_doc", "doc_lo").withColumnRenamed("norm", "norm_lo"), "doc_lo", "left")
        .join(n.withColumnRenamed("_doc", "doc_hi").withColumnRenamed("norm", "norm_hi"), "doc_hi", "left")
    )
    return out.withColumn("similarity", _similarity(F.col("dot"), F.col("norm_lo"), F.col("norm_hi")))


def unit_vectors(vectors: DataFrame, norms: DataFrame, key: str, score_col: str = "tfidf") -> DataFrame:
    """Vectors scaled to unit length; zero-norm vectors are dropped."""
    n = norms.where(F.col("norm") > 0).select(key, "norm")
    return vectors.join(n, key).select(*[c for c in vectors.columns if c != score_col], (F.col(score_col) / F.col("norm")).alias("u"))


def prefix_terms(units: DataFrame, key: str, order_cols: Sequence[str], threshold: float) -> DataFrame:
    """The prefix of each unit vector under a global term order (rarest first).

    A term belongs to the prefix while the squared norm of the vector from that
    term to the end of the order is at least ``threshold**2``. Two unit vectors
    whose cosine reaches ``threshold`` always share a term in both prefixes: if
    not, every shared term lies after the earlier of the two prefix ends, and by
    Cauchy-Schwarz their dot product is below ``threshold``. Candidate pairs from
    prefixes are therefore complete; the exact cosine decides afterwards.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slack = 1e-9
    return units.withColumn("_suffix", F.sum(F.col("u") * F.col("u")).over(w)).where(
        F.col("_suffix") >= threshold * threshold - slack
    ).drop("_suffix")


def pair_scores(pairs: DataFrame, left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``(left_key, right_key, similarity)``: dot products of unit vectors for the given pairs.

    ``left`` and ``right`` are ``(key, term, u)``. The left vector is attached to
    each pair and matched term by term with the right one, so the work grows with
    the pairs' vector lengths, not with the posting lists.
    """
    lv = left.select(F.col(left_key), "term", F.col("u").alias("_lu"))
    rv = right.select(F.col(right_key), "term", F.col("u").alias("_ru"))
    matched = pairs.select(left_key, right_key).join(lv, left_key).join(rv, [right_key, "term"])
    return matched.groupBy(left_key, right_key).agg(F.sum(F.col("_lu") * F.col("_ru")).alias("similarity"))


def equal_documents(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, corpus, first_doc)``: the smallest id in the corpus with the same terms, each as often.

    ``counts`` is ``(doc_id, term, tf)`` and ``docs`` ``(doc_id, corpus)``, each id once; documents without terms are
    left out. Term counts are compared by their number and 128 bits of hashes, which combine before the shuffle.
    """
    held = [F.bit_xor(F.xxhash64(F.lit(seed), "term", "tf")).alias(f"_held{seed}") for seed in (0, 1)]
    prints = counts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_terms"), *held).join(docs.select("doc_id", "corpus"), "doc_id")
    alike = ["corpus", "_terms", "_held0", "_held1"]
    return prints.join(prints.groupBy(*alike).agg(F.min("doc_id").alias("first_doc")), alike).select("doc_id", "corpus", "first_doc")


def between_members(links: DataFrame, members: DataFrame) -> DataFrame:
    """Links between the first documents of groups, written out for all their members.

    ``links`` is ``(a, b, similarity)``; one with a = b stands for the pairs within a group. ``members`` is
    ``(doc_id, corpus, first_doc)``. Returns ``(corpus, doc_lo, doc_hi, similarity)``.
    """
    left = members.select(F.col("first_doc").alias("a"), F.col("doc_id").alias("_one"), "corpus")
    right = members.select(F.col("first_doc").alias("b"), F.col("doc_id").alias("_other"))
    return links.join(left, "a").join(right, "b").where("a <> b or _one < _other").select(
        "corpus", F.least("_one", "_other").alias("doc_lo"), F.greatest("_one", "_other").alias("doc_hi"), "similarity"
    )


def nearest_by_cosine(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    query_key: str = "query_id",
    doc_key: str = "doc_id",
    scope: str | None = None,
) -> DataFrame:
    """The ``k`` documents with the highest cosine for every query, exactly.

    ``queries`` and ``docs`` are unit vectors ``(key, term, u)``. Documents must
    share a term with the query and have a positive similarity; ties go to the
    smaller document key. ``scope`` names a column of both sides (such as the corpus):
    a query that has a value there only meets documents with the same one, before
    anything is scored. Vectors meet in blocks, so no row per scored pair is shuffled:
    a block gives at most k rows per query.
    """
    found = blocks.matches(blocks.packed(queries, query_key, scope), blocks.packed(docs, doc_key, scope), k=k)
    w = Window.partitionBy("left").orderBy(F.round("similarity", blocks.TIE_DIGITS).desc(), F.col("right").asc())
    ranked = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("left").alias(query_key), F.col("rank").cast("int"), F.col("right").alias(doc_key), "similarity")
