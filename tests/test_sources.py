"""Reading real files: line numbers across splits, and empty files kept as documents."""

from __future__ import annotations

import os

from lexridge.operators import text as ops
from lexridge.sources.text import read_corpus_folder, read_line_files


def test_line_numbers_follow_each_file_across_splits(spark, tmp_path):
    lines_a = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines_a) + "\n")
    (tmp_path / "b.txt").write_text("one\ntwo\n\nfour\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_line_files(spark, [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")])
        rows = {(os.path.basename(r.path), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3004
    assert all(rows[("a.txt", i + 1)] == line for i, line in enumerate(lines_a))
    assert [rows[("b.txt", i)] for i in range(1, 5)] == ["one", "two", "", "four"]


def test_empty_files_count_as_documents(spark, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    (folder / "one.txt").write_text("apple banana")
    (folder / "two.txt").write_text("apple")
    (folder / "empty.txt").write_text("")
    docs = read_corpus_folder(spark, str(folder))
    assert docs.count() == 3
    idf = {r.term: (r.df, r.n_docs) for r in ops.inverse_document_frequency(docs.withColumnRenamed("path", "doc_id")).collect()}
    assert idf == {"apple": (2, 3), "banana": (1, 3)}
