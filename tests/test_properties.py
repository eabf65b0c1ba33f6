"""Laws that hold for any input, and plan shapes of the main queries."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexridge.functions.text import terms
from lexridge.operators import text as ops
from lexridge.plans import regression_queries as rq
from lexridge.plans import text_queries as tq

WORDS = ["alpha", "Beta", "gamma!", "δέλτα", "x-ray", "123", "ÉTÉ", "ΣΟΦΟΣ", "", "a b"]

docs_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.lists(st.sampled_from(WORDS), max_size=8).map(" ".join)),
    min_size=1,
    max_size=10,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=docs_strategy)
def test_counting_laws(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, content string")
    n_tokens = docs.select(F.sum(F.size(terms("content")))).first()[0] or 0
    tf = ops.term_frequency(docs, (), "content")
    assert (tf.agg(F.sum("tf")).first()[0] or 0) == n_tokens
    idf = ops.inverse_document_frequency(docs).collect()
    assert all(1 <= r.df <= r.n_docs == len(rows) for r in idf)
    assert all(r.idf >= 0 for r in idf)
    v = ops.document_vectors(docs)
    ids = docs.select("doc_id").distinct()
    norms = ops.vector_norms(v, ids)
    all_ids = sorted(r.doc_id for r in ids.collect())
    pairs = spark.createDataFrame([(a, b) for a in all_ids for b in all_ids if a <= b], "doc_lo long, doc_hi long")
    for r in ops.pair_similarity(pairs, v, norms).collect():
        if r.similarity is not None:
            assert -1e-12 <= r.similarity <= 1 + 1e-12
            if r.doc_lo == r.doc_hi:
                assert r.similarity == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    base = {(r.term, r.tf) for r in tq.tf_corpus(spark, sf0001).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert {(r.term, r.tf) for r in tq.tf_corpus(spark, sf0001).collect()} == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").repartition(5)
    again = {(r.term, r.tf) for r in ops.term_frequency(lines, (), "line").collect()}
    assert again == base


@pytest.mark.parametrize(
    "query",
    [tq.tf_corpus, tq.idf, tq.tfidf, tq.top_terms_by_doc, tq.doc_tfidf_norms, tq.cosine_pairs, rq.predict, rq.ridge_gradient, rq.line_search],
    ids=lambda f: f.__name__,
)
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
