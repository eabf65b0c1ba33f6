"""Small hand-worked examples with known answers, one per operator family."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from lexridge.functions.pairtext import parse_pair_line
from lexridge.functions.text import terms
from lexridge.operators import regression as reg
from lexridge.operators import text as ops
from lexridge.sources.labelled import scan_labelled_csv
from lexridge.sources.models import model_coefficients, parse_model_lines
from lexridge.sources.text import read_corpus_folder, read_line_files


@pytest.mark.parametrize(
    "text,expected",
    [
        ("BaNaNa", ["banana"]),
        ("B:a,n+a1n$a", ["banana"]),
        ("Ba,Na:Na.123", ["banana"]),
        ("don't re-use e-mail", ["dont", "reuse", "email"]),
        ("123 !!!", []),
        ("", []),
        ("Été Straße ÑU", ["été", "straße", "ñu"]),
        ("a b c\u001cd\u0085e", ["a", "b", "c", "d", "e"]),
        ("İstanbul ΟΔΟΣ", ["istanbul", "οδοσ"]),
    ],
)
def test_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(terms("text")).first()[0] == expected


FOUR = [
    (1, "The cat, the CAT; the dog!"),
    (2, "the cat\nbird"),
    (3, "The d0og bird Bird fi-sh"),
    (4, "THE 123"),
]


def _four(spark, extra=()):
    return spark.createDataFrame(list(FOUR) + list(extra), "doc_id long, content string")


def test_four_documents_tf_and_tfidf(spark):
    docs = _four(spark)
    tf = {(r.doc_id, r.term): r.tf for r in ops.term_frequency(docs, ["doc_id"], "content").collect()}
    assert tf[(1, "the")] == 3 and tf[(1, "cat")] == 2 and tf[(3, "bird")] == 2 and tf[(3, "fish")] == 1
    assert tf[(4, "the")] == 1 and len([k for k in tf if k[0] == 4]) == 1
    v = {(r.doc_id, r.term): r.tfidf for r in ops.document_vectors(docs).collect()}
    assert v[(1, "the")] == 0.0
    assert v[(1, "cat")] == pytest.approx(1.386294, abs=1e-6)
    assert v[(3, "fish")] == pytest.approx(1.386294, abs=1e-6)
    assert v[(2, "bird")] == pytest.approx(0.693147, abs=1e-6)


def test_four_documents_top_terms(spark):
    tf = ops.term_frequency(_four(spark), (), "content").select("term", F.col("tf").cast("double").alias("score"))
    top = ops.top_k(tf, 3, "score").orderBy("rank").collect()
    assert [(r.term, r.score) for r in top] == [("the", 6.0), ("bird", 3.0), ("cat", 3.0)]


def test_four_documents_cosines(spark):
    docs = _four(spark)
    v = ops.document_vectors(docs)
    norms = ops.vector_norms(v, docs.select("doc_id"))
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (1, 4), (3, 4)], "doc_lo long, doc_hi long")
    sims = {(r.doc_lo, r.doc_hi): r.similarity for r in ops.pair_similarity(pairs, v, norms).collect()}
    assert sims[(1, 2)] == pytest.approx(0.632456, abs=1e-6)
    assert sims[(1, 3)] == pytest.approx(0.149071, abs=1e-6)
    assert sims[(2, 3)] == pytest.approx(0.471405, abs=1e-6)
    assert sims[(1, 4)] is None and sims[(3, 4)] is None


def test_an_empty_document_changes_n(spark):
    idf = {r.term: r.idf for r in ops.inverse_document_frequency(_four(spark, [(5, "")])).collect()}
    assert idf["the"] == pytest.approx(0.223144, abs=1e-6)


def test_pair_text_lines(spark):
    lines = ["(u'banana', 3)", "(u'\\xe9t\\xe9', 0.5)", "('a', 7L)", "(u'a', 1e-05)", "1 + 1"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [tuple(r) for r in df.orderBy("i").select(parse_pair_line("line").alias("p")).select("p.ok", "p.term", "p.score").collect()]
    assert got == [(True, "banana", 3.0), (True, "été", 0.5), (True, "a", 7.0), (True, "a", 0.00001), (False, None, None)]


def test_single_row_gradient_check(spark):
    t = np.arange(5)
    x, beta = np.cos(t), np.sin(t)
    row = spark.createDataFrame([([float(v) for v in x], 1.0, [float(v) for v in beta])], "features array<double>, label double, beta array<double>")
    scored = reg.add_predictions(row).select("prediction", "squared_error", reg.row_gradient().alias("g")).first()
    assert scored.prediction == pytest.approx(0.431219, abs=1e-6)
    assert scored.squared_error == pytest.approx(0.323512, abs=1e-6)
    assert scored.g == pytest.approx([-1.137562, -0.614628, 0.473393, 1.126178, 0.743560], abs=1e-6)


def _f5_moments(spark):
    lines = ["1,0,1", "0,1,2", "1,1,3", "2,1,4"]
    df = spark.createDataFrame([("two", "train", "f", i + 1, s) for i, s in enumerate(lines)],
                               "dataset string, split string, path string, line_no long, line string")
    rows = scan_labelled_csv(df, {"two": 2})
    return reg.collect_moments(reg.second_moments(rows, ["dataset"]), "dataset")["two"]


def test_four_examples_objective_and_gradient(spark):
    m = _f5_moments(spark)
    assert m.objective(np.zeros(2), 0.0) == pytest.approx(7.5)
    assert m.gradient(np.zeros(2), 0.0) == pytest.approx([-6.0, -4.5])
    assert m.objective(np.ones(2), 1.0) == pytest.approx(2.75)
    assert m.gradient(np.ones(2), 1.0) == pytest.approx([0.5, 0.5])
    g = m.gradient(np.zeros(2), 0.0)
    ladder = [(t, m.objective(-t * g, 0.0), 7.5 - 0.2 * t * (g @ g)) for t in (1.0, 0.6, 0.36)]
    assert [round(o, 4) for _, o, _ in ladder] == [60.9375, 13.2375, 1.4655]
    assert [o <= b for _, o, b in ladder] == [False, False, True]
    assert reg.backtrack(g @ g, m.curvature(g, 0.0))[0] == 2


@pytest.mark.parametrize(
    "lam,first,updates,final,norm",
    [
        (0.0, [2.16, 1.62], 16, [1.003419, 1.991158], 0.008671),
        (1.0, [1.296, 0.972], 7, [0.935093, 0.885484], 0.004120),
    ],
)
def test_four_examples_training(spark, lam, first, updates, final, norm):
    m = _f5_moments(spark)
    res = reg.train_on_moments(m, lam, 100, 0.01)
    one = reg.train_on_moments(m, lam, 1, 0.01)
    assert one.beta == pytest.approx(first, abs=1e-9)
    assert res.iterations == updates and res.converged
    assert res.beta == pytest.approx(final, abs=1e-6)
    assert res.grad_norm == pytest.approx(norm, abs=1e-6)


def test_files(spark, tmp_path):
    lines = spark.createDataFrame([("d", "train", "f", 1, "1.0,2.1,3.1,4.5")], "dataset string, split string, path string, line_no long, line string")
    row = scan_labelled_csv(lines, {"d": 3}).first()
    assert row.features == [1.0, 2.1, 3.1] and row.label == 4.5
    model = spark.createDataFrame([("m", "d", "0.5,-1.25,3.0")], "model_path string, dataset string, line string")
    coef = sorted((r.feature_idx, r.value) for r in model_coefficients(parse_model_lines(model, {"d": 3})).collect())
    assert coef == [(0, 0.5), (1, -1.25), (2, 3.0)]
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.txt").write_text("x y\nz")
    (folder / "b.txt").write_text("")
    (folder / "c.txt").write_text("12")
    assert read_line_files(spark, str(folder)).count() == 3
    docs = read_corpus_folder(spark, str(folder))
    assert docs.count() == 3
    assert sorted(r.term for r in ops.term_frequency(docs, (), "content").collect()) == ["x", "y", "z"]
