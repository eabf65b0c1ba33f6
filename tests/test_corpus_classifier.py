"""Sparse ridge models per corpus, against the exact solution by dense linear algebra. Texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexridge.operators import sparse_ridge
from lexridge.plans import corpus_classifier

DOCS = "doc_id long, corpus string, content string"


def exact_scores(docs, texts, lam):
    """Scores by solving the normal equations; ``docs`` may repeat rows, texts are of lower-case words."""
    df = Counter(term for _, _, text in docs for term in set((text or "").split()))
    terms = {term: place for place, term in enumerate(sorted(df))}

    def unit(text):
        row = np.zeros(len(terms))
        for term, tf in Counter((text or "").split()).items():
            if term in terms:
                row[terms[term]] = tf * math.log(len(docs) / df[term])
        return row / (np.linalg.norm(row) or 1)

    distinct = sorted(set(docs), key=lambda row: row[0])
    x = np.array([unit(text) for _, _, text in distinct])
    result = {}
    for corpus in {row[1] for row in docs}:
        y = np.array([float(row[1] == corpus) for row in distinct])
        beta = np.linalg.solve(x.T @ x / len(x) + lam * np.eye(len(terms)), x.T @ y / len(x))
        result |= {(key, corpus): float(unit(text) @ beta) for key, text in texts}
    return result


@pytest.mark.parametrize("at_once", [32, 2])
def test_scores_are_those_of_the_exact_models(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(sparse_ridge, "MODELS_AT_ONCE", at_once)
    draw = random.Random(3)
    words = [a + b for a in "abcdefgh" for b in "klmnop"]
    text = lambda first: " ".join(["all", *draw.choices(words[first : first + 20] + words[:6], k=12)])
    docs = [(n, ("news", "News", "mail ")[n % 3], text(n % 3 * 12)) for n in range(60)]
    docs += [docs[4], docs[4], (60, "silent", None), (61, "silent", "12 !"), (62, "mail ", "")]
    texts = [(1, text(0)), (2, text(24)), (3, None), (4, "unseen"), (5, "all"), (6, docs[0][2])]
    run = str(tmp_path / "run")
    names = corpus_classifier.learn_corpora(spark.createDataFrame(docs, DOCS), run, 0.01)
    assert names == ["News", "mail ", "news", "silent"]
    odd = [*texts, (7, " ".join(reversed(texts[0][1].upper().split() * 2)))]
    found = corpus_classifier.score_texts(spark.createDataFrame(odd, "probe_id long, text string"), run, names).collect()
    scores = {(row.probe_id, row.corpus): row.score for row in found}
    assert len(found) == len(scores) == 28
    expected = exact_scores(docs, texts, 0.01)
    expected |= {(7, name): expected[1, name] for name in names}
    assert scores == pytest.approx(expected, abs=3e-4)
    assert scores[6, "news"] > 0.5 > scores[6, "News"]
    with pytest.raises(FileExistsError):
        corpus_classifier.learn_corpora(spark.createDataFrame(docs, DOCS), run)


def test_a_million_features(spark):
    rows = spark.range(1_000_000).selectExpr("id % 1000 as key", "concat('t', id) as term", "sqrt(0.001D) as u")
    path = sparse_ridge.work_path(spark, "entries")
    rows.write.parquet(path)
    classes = spark.range(1000).selectExpr("id as key", "if(id < 500, 'a', 'b') as class")
    model = sparse_ridge.fit_one_per_class(spark.read.parquet(path), classes, ["a"], lam=0.001)
    # Rows share no feature, so each is fitted alone: u / (1 + n lam) on the rows of the class.
    count, least, most = model.selectExpr("count(*)", "min(value)", "max(value)").first()
    assert count == 500_000 and (least, most) == pytest.approx((math.sqrt(0.001) / 2,) * 2)


def test_rows_in_several_blocks_stay_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(sparse_ridge, "BLOCK_ENTRIES", 50)
    plans, stored = [], sparse_ridge._stored
    monkeypatch.setattr(sparse_ridge, "_stored", lambda frame: plans.append(frame._jdf.queryExecution().executedPlan().toString()) or stored(frame))
    draw = np.random.default_rng(5)
    x = draw.random((60, 12)) * (draw.random((60, 12)) < 0.5) / 4
    entries = [(row, f"t{term}", float(x[row, term])) for row, term in zip(*x.nonzero())]
    entries = spark.createDataFrame([(int(row), term, u) for row, term, u in entries], "key long, term string, u double")
    classes = spark.createDataFrame([(row, "abc"[row % 3] if row % 4 else None) for row in range(60)], "key long, class string")
    found = sparse_ridge.fit_one_per_class(entries, classes, ["a", "b"], lam=0.01).collect()
    for at, name in enumerate("ab"):
        y = np.array([float(row % 3 == at and row % 4 > 0) for row in range(60)])
        beta = np.linalg.solve(x.T @ x / 60 + 0.01 * np.eye(12), x.T @ y / 60)
        assert {row.term: row.value for row in found if row["class"] == name} == pytest.approx({f"t{i}": b for i, b in enumerate(beta)}, abs=3e-4)
    # Once the rows are kept (the first plan does that), nothing shuffles or sorts them on their way into a step.
    assert len(plans) > 2 and all(re.search(r"FlatMapCoGroups.*\n.*InMemoryTableScan", plan) for plan in plans[1:])


def test_empty_tables_and_a_penalty_of_zero(spark, tmp_path):
    docs, run = spark.createDataFrame([], DOCS), str(tmp_path / "run")
    names = corpus_classifier.learn_corpora(docs, run)
    texts = spark.createDataFrame([(1, "a")], "probe_id long, text string")
    assert names == [] and corpus_classifier.score_texts(texts, run, names).collect() == []
    with pytest.raises(ValueError):
        corpus_classifier.learn_corpora(docs, str(tmp_path / "other"), lam=0)
