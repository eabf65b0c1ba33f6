"""Documents with the same terms are compared once. Texts are made up for the tests."""

from __future__ import annotations

from lexridge.operators import text as ops
from lexridge.plans import text_queries


def test_equal_documents_share_their_first_one(spark):
    rows = [(5, "a", "x y y"), (3, "a", "Y x y"), (4, "a", "x x y"), (2, "b", "x y y"), (6, "a", None), (7, "a", "x y y z"), (9, "a", "x, y y!")]
    docs = spark.createDataFrame(rows, "doc_id long, corpus string, content string")
    found = ops.equal_documents(ops.document_term_counts(docs), docs).collect()
    assert {row.doc_id: row.first_doc for row in found} == {5: 3, 3: 3, 9: 3, 4: 4, 2: 2, 7: 7}


def test_many_equal_documents_need_one_comparison(spark, tmp_path, monkeypatch):
    texts = {n: "copied words of one text" for n in range(200)} | {n: "copied words of one text twice" for n in (200, 201)}
    texts |= {300: "something else", 301: "", 302: None}
    rows = [(n, f"{n}.txt", "mail", None, text) for n, text in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, path string, corpus string, mtime timestamp, content string")
    frame.write.parquet(str(tmp_path / "text_docs.parquet"))
    compared, plain = [], ops.pair_scores

    def counted(pairs, *others):
        compared.append(pairs.count())
        return plain(pairs, *others)

    monkeypatch.setattr(ops, "pair_scores", counted)
    found = text_queries.all_pairs_similarity(spark, str(tmp_path), threshold=0.001).collect()
    pairs = {(row.doc_lo, row.doc_hi): row.similarity for row in found}
    assert compared == [1]
    assert len(found) == len(pairs) == 202 * 201 // 2 and all(lo < hi <= 201 for lo, hi in pairs)
    assert abs(pairs[7, 150] - 1) < 1e-9 and abs(pairs[200, 201] - 1) < 1e-9 and pairs[7, 200] == pairs[199, 201] < 0.5
