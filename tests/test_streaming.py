"""Streaming jobs: files landing in batches, restarts, and the versioned tables."""

from __future__ import annotations

import os


from lexridge.operators import text as ops
from lexridge.sources.tables import SCHEMAS
from lexridge.streaming import incremental, parts
from lexridge.streaming import tables as vt


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["text_lines"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_a_repeated_or_broken_batch_counts_once(spark, tmp_path):
    folder = str(tmp_path / "t")
    store = parts.adding_to(folder, lambda batch: batch)
    frame = lambda *rows: spark.createDataFrame(rows, "term string, df long")
    store(frame((None, 1), ("a", 1)), 0)
    store(frame((None, 99)), 1)
    store(frame((None, 2), ("b", 1)), 1)  # the same batch again
    store(frame((None, 50)), 2)
    os.remove(f"{folder}/batch={2:012d}/_SUCCESS")  # as if the attempt had died before it was complete
    assert {tuple(row) for row in parts.totals(spark, folder, "term string", "df long").collect()} == {(None, 3), ("a", 1), ("b", 1)}
    assert parts.totals(spark, f"{folder}/none", "term string", "df long").count() == 0


def test_merge_twice_adds_nothing(spark, tmp_path):
    folder = str(tmp_path / "df")
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, content string")
    more = spark.createDataFrame([(3, "b c"), (4, None)], "doc_id long, content string")
    assert incremental.merge_document_frequency(spark, docs, folder, "one")
    assert incremental.merge_document_frequency(spark, more, folder, "two")
    assert not incremental.merge_document_frequency(spark, more, folder, "two")
    got = {r.term: (r.df, r.n_docs) for r in incremental.stored_document_frequency(spark, folder).collect()}
    exact = ops.inverse_document_frequency(docs.unionByName(more))
    assert got == {r.term: (r.df, r.n_docs) for r in exact.collect()}


def test_batches_count_in_any_order_and_documents_once(spark, tmp_path):
    folder = str(tmp_path / "stored")
    schema = "doc_id long, content string"
    first, second, third = ([(1, "a b")], [(2, "b c")], [(3, "c"), (1, "a b")])
    for name, rows in (("one", first), ("three", third), ("two", second), ("three", third)):
        incremental.refresh_document_vectors(spark, spark.createDataFrame(rows, schema), folder, name)
    got = {r.term: (r.df, r.n_docs) for r in incremental.stored_document_frequency(spark, f"{folder}/df").collect()}
    assert got == {"a": (2, 4), "b": (3, 4), "c": (2, 4)}
    vectors = vt.latest(spark, f"{folder}/vectors").select("doc_id", "term").collect()
    assert sorted(map(tuple, vectors)) == [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c")]
