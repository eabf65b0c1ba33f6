"""Many score sets saved by one job: folders per corpus and a store of document vectors. Texts are made up for the tests."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lexridge.plans import corpus_jobs
from lexridge.sources.score_sets import read_score_store, read_set_folders, write_score_store
from lexridge.sources.scores import scan_term_scores
from tests.conftest import assert_matches_sql


def test_corpora_are_compared_through_their_saved_sets(spark, tmp_path):
    docs = [("007", "a a b"), ("007", "c é"), ("7", "a d"), ("Mail", None), ("mail", "x"), ("mail", "x a")]
    frame, run = spark.createDataFrame(docs, "corpus string, content string"), str(tmp_path / "run")
    found = {(row.corpus_a, row.corpus_b): row.similarity for row in corpus_jobs.compare_corpora(frame, run, k=2).collect()}
    idf = {term: math.log(6 / df) for term, df in {"a": 3, "b": 1, "c": 1, "é": 1, "d": 1, "x": 2}.items()}
    scores = {"007": {"a": 2, "b": 1, "c": 1, "é": 1}, "7": {"a": 1, "d": 1}, "mail": {"x": 2, "a": 1}}
    scores = {name: {term: tf * idf[term] for term, tf in own.items()} for name, own in scores.items()}
    norm = lambda name: math.sqrt(sum(score**2 for score in scores[name].values()))
    expected = {(a, b): scores[a]["a"] * scores[b]["a"] / norm(a) / norm(b) for a, b in (("007", "7"), ("007", "mail"), ("7", "mail"))}
    assert {pair for pair, value in found.items() if value is None} == {("007", "Mail"), ("7", "Mail"), ("Mail", "mail")}
    assert {pair: value for pair, value in found.items() if value is not None} == pytest.approx(expected)

    saved = {(row.corpus, row.term): row.score for row in read_set_folders(spark, f"{run}/tfidf", "corpus").collect()}
    assert saved == pytest.approx({(name, term): score for name, own in scores.items() for term, score in own.items()})
    lines = [row.value for row in spark.read.text(f"{run}/top/corpus=007").collect()]
    assert lines == [f"(u'b', {saved['007', 'b']!r})", f"(u'c', {saved['007', 'c']!r})"]  # ties by term


@pytest.mark.parametrize("existing", ["tf", "top"])
def test_nothing_is_written_if_an_output_exists(spark, tmp_path, existing):
    (tmp_path / existing).mkdir()
    with pytest.raises(FileExistsError):
        corpus_jobs.compare_corpora(spark.createDataFrame([("a", "b")], "corpus string, content string"), str(tmp_path))
    assert os.listdir(tmp_path) == [existing] and not os.listdir(tmp_path / existing)


def test_one_set_is_read_from_its_own_bucket(spark, tmp_path):
    rows = [(f"set {n}", term, n / 7 + value) for n in range(500) for term, value in (("é'\\", 0.1), ("b", 5e-324), ("𝒳", 0.0))]
    path = str(tmp_path / "store")
    write_score_store(spark.createDataFrame(rows, "set_path string, term string, score double"), path, buckets=16)
    assert read_score_store(spark, path, "set 1", "set 2", "no set").count() == 6
    assert {(row.set_path, row.term, row.score) for row in scan_term_scores(read_score_store(spark, path)).collect()} == set(rows)
    with pytest.raises(FileExistsError):
        write_score_store(spark.createDataFrame(rows[:1], "set_path string, term string, score double"), path)

    one = scan_term_scores(read_score_store(spark, path, "set 77"))
    own = {row[0] for row in one.select(F.input_file_name()).distinct().collect()}
    assert len(own) == 1
    for file in (tmp_path / "store").rglob("*.parquet"):
        if not own.copy().pop().endswith(file.name):
            file.write_bytes(b"no table")  # whoever opens another bucket fails
    one = scan_term_scores(read_score_store(spark, path, "set 77"))
    assert {(row.term, row.score) for row in one.collect()} == {row[1:] for row in rows if row[0] == "set 77"}


def test_stored_corpora_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(corpus_jobs.corpus_comparison_job(spark, tables), corpus_jobs.CORPUS_COMPARISON_SQL, tables)


def test_every_vector_is_restored_bit_for_bit(spark, sf001, odd):
    found = corpus_jobs.doc_vector_store_roundtrip(spark, odd)
    assert found.where("not (tfidf <=> restored_tfidf)").count() == 0
    assert_matches_sql(corpus_jobs.doc_vector_store_roundtrip(spark, sf001), corpus_jobs.DOC_VECTOR_STORE_ROUNDTRIP_SQL, sf001)
