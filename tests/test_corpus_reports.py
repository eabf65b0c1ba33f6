"""Corpus audits and vocabulary statistics on a small listing built here, with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lexridge.plans import text_queries as tq
from lexridge.sources.tables import SCHEMAS

T = dt.datetime(2026, 5, 1, 8, 0)


@pytest.fixture
def listing(spark, tmp_path):
    rows = [
        (1, "file:/c/news/a.txt", "news", T, "Hello world"),
        (1, "file:/c/news/a.txt", "news", T, "Hello world"),  # the same file listed twice
        (2, "file:/c/news/b.txt", "news", T, "Hello world"),  # same bytes as doc 1
        (3, "file:/c/news/c.txt", "news", T, None),  # unreadable
        (4, "file:/c/news/d.txt", "news", T, ""),  # empty
        (5, "file:/c/news/e.txt", "news", T, "123 456 !!"),  # no terms
        (6, "file:/c/mail/f.txt", "mail", T, "hello there"),
        (7, "file:/c/mail/g.txt", "mail", T, "Hello world"),  # same bytes as docs 1 and 2
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, SCHEMAS["text_docs"]).coalesce(1).write.parquet(str(folder / "text_docs.parquet"))
    return str(folder)


def test_corpus_file_audit(spark, listing):
    got = {r.corpus: tuple(r)[1:] for r in tq.corpus_file_audit(spark, listing).collect()}
    # n_rows, n_docs, repeated_rows, null_content, empty_content, no_terms, copies
    assert got["news"] == (6, 5, 1, 1, 1, 1, 2)
    assert got["mail"] == (2, 2, 0, 0, 0, 0, 1)


def test_vocabulary_stats(spark, listing):
    got = {r.corpus: tuple(r)[1:] for r in tq.vocabulary_stats(spark, listing).collect()}
    # n_docs counts rows; n_tokens every term occurrence; max_df over rows holding a term
    assert got["news"] == (6, 6, 2, 3)
    assert got["mail"] == (2, 4, 3, 2)


def test_idf_counts_every_row(spark, listing):
    got = {r.term: (r.df, r.n_docs) for r in tq.doc_frequency(spark, listing).collect()}
    assert got["hello"] == (5, 8)
    assert got["there"] == (1, 8)


def test_requested_pairs(spark, listing):
    import os

    folder = listing
    reqs = [
        (10, 1, 2, T),
        (11, 2, 1, T + dt.timedelta(hours=1)),  # reversed
        (12, 1, 2, T + dt.timedelta(hours=2)),  # repeated
        (13, 6, 6, T),  # self pair
        (14, 1, None, T),  # no right document
        (15, 1, 99, T),  # unknown id
        (16, 4, 1, T),  # an empty document has norm 0
    ]
    spark.createDataFrame(reqs, SCHEMAS["doc_pairs"]).coalesce(1).write.parquet(os.path.join(folder, "doc_pairs.parquet"))
    sims = {r.pair_id: r.similarity for r in tq.cosine_pairs(spark, folder).collect()}
    assert len(sims) == 7
    assert sims[10] == sims[11] == sims[12] == pytest.approx(1.0)  # same words in both files
    assert sims[13] == pytest.approx(1.0)
    assert sims[14] is None and sims[15] is None and sims[16] is None
    stored = {(r.doc_lo, r.doc_hi): (r.requests, r.last_requested_at) for r in tq.doc_pair_similarity(spark, folder).collect()}
    assert stored[(1, 2)][0] == 3
    assert stored[(1, 2)][1] == T + dt.timedelta(hours=2)
    assert (1, None) not in stored and len(stored) == 4


def test_line_selection(spark, tmp_path):
    lines = [("a.log", 1, "Alpha beta"), ("a.log", 2, ""), ("b.log", 1, "beta  \t"), ("c.log", 1, "gamma")]
    folder = tmp_path / "t"
    spark.createDataFrame(lines, SCHEMAS["text_lines"]).coalesce(1).write.parquet(str(folder / "text_lines.parquet"))
    picked = tq.scan_text_lines(spark, str(folder), ["a.log", "a.log", "missing.log"]).collect()
    assert sorted((r.line_no, r.line) for r in picked) == [(1, "Alpha beta"), (2, "")]
    assert tq.scan_text_lines(spark, str(folder), "b.log, c.log").count() == 2
    assert {r.line for r in tq.scan_text_lines(spark, str(folder)).collect()} >= {"beta  \t"}


def test_probes_stay_in_their_corpus(spark, listing):
    import os

    probes = [(1, T, "mail", "hello world"), (2, T, None, "hello world"), (3, T, "legal", "hello"), (4, T, None, None)]
    spark.createDataFrame(probes, SCHEMAS["probe_texts"]).coalesce(1).write.parquet(os.path.join(listing, "probe_texts.parquet"))
    got = {}
    for r in tq.probe_nearest_docs(spark, listing).collect():
        got.setdefault(r.probe_id, []).append(r.doc_id)
    assert set(got[1]) == {6, 7}  # only mail documents
    assert set(got[2]) == {1, 2, 6, 7}  # every document sharing a term
    assert 3 not in got and 4 not in got  # no document in that corpus; no text
