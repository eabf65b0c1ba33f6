"""Labelled CSV parsing, model files and ridge training against brute-force loops."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lexridge.operators import regression as reg
from lexridge.plans import regression_queries
from lexridge.sources.labelled import labelled_csv_audit, parse_labelled_lines, scan_labelled_csv
from lexridge.sources.models import parse_model_lines

DIMS = {"tiny": 3}


def _lines(spark, lines):
    rows = [("tiny", "train", "f.csv", i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset string, split string, path string, line_no long, line string")


def test_csv_reasons(spark):
    lines = [
        "1,2,3,4",
        " 1 , 2.5e0 ,-3 , .5\r",
        "",
        "a,b,c,d",
        "1,2,3",
        "1,nan,3,4",
        "1,2,inf,4",
        "1,2.3.4,3,4",
        "1,NA,3,4",
        "1,2,3,4,",
        "1,,3,4",
    ]
    parsed = {r.line_no: (r.reason, r.features, r.label) for r in parse_labelled_lines(_lines(spark, lines), DIMS).collect()}
    assert parsed[1] == (None, [1.0, 2.0, 3.0], 4.0)
    assert parsed[2] == (None, [1.0, 2.5, -3.0], 0.5)
    assert [parsed[i][0] for i in range(3, 12)] == [
        "blank", "header", "field_count", "not_finite", "not_finite", "bad_number", "bad_number", "field_count", "bad_number",
    ]


def test_repeated_rows_are_kept_and_audited_once(spark):
    df = _lines(spark, ["1,2,3,4", "x"]).unionByName(_lines(spark, ["1,2,3,4", "x"]))
    assert scan_labelled_csv(df, DIMS).count() == 2
    audit = labelled_csv_audit(df, DIMS).collect()
    assert [(r.line_no, r.reason, r.occurrences) for r in audit] == [(2, "field_count", 2)]


def test_model_lines(spark):
    rows = [
        ("models/tiny/lam=0.1/beta", "tiny", "1.5, -2,3e-1\r\n"),
        ("models/tiny/draft-1/beta", "tiny", "1,2"),
        ("models/tiny/draft-2/beta", "tiny", ""),
        ("models/tiny/draft-3/beta", "tiny", "nan,1,2"),
    ]
    df = spark.createDataFrame(rows, "model_path string, dataset string, line string")
    got = {r.model_path: (r.lam, r.n_values, r.status, r.beta) for r in parse_model_lines(df, DIMS).collect()}
    assert got["models/tiny/lam=0.1/beta"] == (0.1, 3, "ok", [1.5, -2.0, 0.3])
    assert got["models/tiny/draft-1/beta"][1:3] == (2, "wrong_length")
    assert got["models/tiny/draft-2/beta"][1:3] == (0, "empty")
    assert got["models/tiny/draft-3/beta"][2] == "bad_number"
    assert got["models/tiny/draft-3/beta"][0] is None


def _data(n=60, d=4, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(n), rng.normal(size=(n, d - 1))])
    y = x @ rng.normal(size=d) + 0.1 * rng.normal(size=n)
    return x, y


def _rows_frame(spark, x, y):
    rows = [("tiny", [float(v) for v in xi], float(yi)) for xi, yi in zip(x, y)]
    return spark.createDataFrame(rows, "dataset string, features array<double>, label double")


def _brute_force_train(x, y, lam, max_iter, eps):
    """Gradient descent with backtracking written row by row, the plain way."""
    n, d = x.shape

    def f(b):
        return sum((yi - xi @ b) ** 2 for xi, yi in zip(x, y)) / n + lam * b @ b

    def grad(b):
        return sum(-2 * (yi - xi @ b) * xi for xi, yi in zip(x, y)) / n + 2 * lam * b

    beta = np.zeros(d)
    g = grad(beta)
    k = 0
    norm = np.linalg.norm(g)
    while k < max_iter:
        t = 1.0
        while f(beta - t * g) > f(beta) - 0.2 * t * (g @ g):
            t *= 0.6
        beta = beta - t * g
        k += 1
        g = grad(beta)
        norm = np.linalg.norm(g)
        if norm < eps:
            break
    return beta, k, norm


@pytest.mark.parametrize("lam", [0.0, 0.5])
def test_training_on_moments_matches_brute_force(spark, lam):
    x, y = _data()
    moments = reg.collect_moments(reg.second_moments(_rows_frame(spark, x, y), ["dataset"]), "dataset")["tiny"]
    res = reg.train_on_moments(moments, lam, 100, 0.01)
    beta, k, norm = _brute_force_train(x, y, lam, 100, 0.01)
    assert res.iterations == k
    assert np.allclose(res.beta, beta, rtol=1e-7, atol=1e-9)
    assert res.grad_norm == pytest.approx(norm, rel=1e-6, abs=1e-9)
    objectives = [s.objective for s in res.trace]
    assert all(b <= a + 1e-12 for a, b in zip(objectives, objectives[1:]))
    assert res.trace[-1].converged == (res.grad_norm < 0.01)


def test_training_by_scan_agrees_with_moments(spark):
    x, y = _data(n=40, d=3, seed=5)
    rows = _rows_frame(spark, x, y).cache()
    moments = reg.collect_moments(reg.second_moments(rows, ["dataset"]), "dataset")["tiny"]
    a = reg.train_on_moments(moments, 0.1, 20, 1e-6)
    b = reg.train_by_scan(rows, 0.1, 20, 1e-6)
    rows.unpersist()
    assert a.iterations == b.iterations
    assert np.allclose(a.beta, b.beta, rtol=1e-8, atol=1e-10)


def test_two_thousand_features_are_trained_by_scan(spark):
    x, y = _data(n=60, d=2000, seed=6)
    rows = _rows_frame(spark, x / 50, y).cache()
    found = reg.train_by_scan(rows, 0.1, 3, 1e-6)
    rows.unpersist()
    beta, steps, _ = _brute_force_train(x / 50, y, 0.1, 3, 1e-6)
    assert found.iterations == steps == 3
    assert np.allclose(found.beta, beta, rtol=1e-8, atol=1e-10)


def test_max_iter_zero_returns_zeros(spark):
    x, y = _data()
    moments = reg.collect_moments(reg.second_moments(_rows_frame(spark, x, y), ["dataset"]), "dataset")["tiny"]
    res = reg.train_on_moments(moments, 0.0, 0, 0.01)
    assert res.iterations == 0 and not res.converged and np.all(res.beta == 0)


def test_exact_solution_solves_normal_equations(spark):
    x, y = _data()
    moments = reg.collect_moments(reg.second_moments(_rows_frame(spark, x, y), ["dataset"]), "dataset")["tiny"]
    beta = reg.exact_solution(moments, 0.1)
    n = len(y)
    assert np.allclose((x.T @ x / n + 0.1 * np.eye(x.shape[1])) @ beta, x.T @ y / n)
    long_run = reg.train_on_moments(moments, 0.1, 5000, 1e-10)
    assert moments.objective(beta, 0.1) <= moments.objective(long_run.beta, 0.1) * (1 + 1e-9)


def test_moments_match_numpy(spark):
    x, y = _data(n=25, d=3)
    got = reg.collect_moments(reg.second_moments(_rows_frame(spark, x, y), ["dataset"]), "dataset")["tiny"]
    assert got.n_rows == 25
    assert np.allclose(got.gram, x.T @ x / 25)
    assert np.allclose(got.xy, x.T @ y / 25)
    assert math.isclose(got.yy, y @ y / 25)


def test_backtracking_rule():
    assert reg.backtrack(0.0, 5.0) == (0, 1.0)
    j, t = reg.backtrack(1.0, 2.0)
    assert t * 2.0 <= 0.8 and (t / 0.6) * 2.0 > 0.8 and t == pytest.approx(0.6**j)


def test_length_mismatch_raises(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1.0, [1.0])], "features array<double>, label double, beta array<double>")
    with pytest.raises(Exception):
        reg.add_predictions(df).collect()


def test_model_lines_round_trip_exactly(spark, tmp_path):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from lexridge.sources.models import read_model_line, write_model_line

    counter = iter(range(1000))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(betas=st.lists(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=6), min_size=1, max_size=3))
    def check(betas):
        models = spark.createDataFrame([(f"m{i}", b) for i, b in enumerate(betas)], "model string, beta array<double>")
        out = str(tmp_path / f"models{next(counter)}")
        write_model_line(models, out, mode="errorifexists")
        back = {r.model: r.beta for r in read_model_line(spark, out).collect()}
        assert back == {f"m{i}": b for i, b in enumerate(betas)}

    check()


@pytest.mark.parametrize("name", ["ridge_objective", "mse", "ridge_gradient", "gradient_check", "line_search"])
def test_rows_are_not_shuffled_by_their_dataset(spark, sf0001, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rows were many
    try:
        plan = getattr(regression_queries, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [dataset" in plan and " SortMergeJoin [dataset" not in plan
