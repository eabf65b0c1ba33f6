"""Training queries on the stored tables against a plain NumPy loop over the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from lexridge.plans import regression_queries as rq
from tests.conftest import duck
from tests.test_regression import _brute_force_train


def _train_rows(tables_dir: str, dataset: str):
    sql = f"WITH {rq.PARSED_EXAMPLES_SQL} SELECT features, label FROM rows WHERE split = 'train' AND dataset = '{dataset}'"
    pdf = duck(tables_dir).sql(sql).df()
    return np.array([list(v) for v in pdf["features"]]), pdf["label"].to_numpy()


@pytest.mark.parametrize("dataset,lam", [("tiny", 0.0), ("energy", 0.1)])
def test_ridge_train_matches_plain_loop(spark, sf001, dataset, lam):
    x, y = _train_rows(sf001, dataset)
    beta, k, norm = _brute_force_train(x, y, lam, 100, 0.01)
    got = rq.ridge_train(spark, sf001, dataset=dataset, lam=lam).orderBy("feature_idx").collect()
    assert np.allclose([r.value for r in got], beta, rtol=1e-6, atol=1e-8)
    trace = rq.ridge_train_trace(spark, sf001, dataset=dataset, lam=lam).orderBy("iteration").collect()
    assert len(trace) == k
    assert trace[-1].grad_norm == pytest.approx(norm, rel=1e-6, abs=1e-9)
    assert all(b.objective <= a.objective + 1e-12 for a, b in zip(trace, trace[1:]))


def test_resume_equals_uninterrupted_run(spark, sf001):
    plain = rq.ridge_train_by_dataset(spark, sf001).where("dataset = 'prices'").orderBy("feature_idx").collect()
    resumed = rq.ridge_train_resume(spark, sf001, dataset="prices", stop_after=3).orderBy("feature_idx").collect()
    # Sums over partitions may be added in another order, so values agree to rounding.
    assert np.allclose([r.value for r in resumed], [r.value for r in plain], rtol=1e-12, atol=1e-14)
    assert resumed[0].iterations == plain[0].iterations


def test_fit_reaches_the_optimum(spark, sf001):
    fit = {(r.dataset, r.feature_idx): r.value for r in rq.ridge_fit(spark, sf001).collect()}
    for ds in ("tiny", "energy", "prices", "sensors"):
        x, y = _train_rows(sf001, ds)
        beta = np.array([fit[(ds, i)] for i in range(x.shape[1])])
        opt = np.linalg.solve(x.T @ x / len(y) + 0.1 * np.eye(x.shape[1]), x.T @ y / len(y))

        def f(b):
            return np.mean((y - x @ b) ** 2) + 0.1 * b @ b

        assert f(beta) <= f(opt) * (1 + 1e-6)


def test_lambda_sweep_marks_one_best_per_dataset(spark, sf001):
    rows = rq.ridge_lambda_sweep(spark, sf001).collect()
    by_ds = {}
    for r in rows:
        by_ds.setdefault(r.dataset, []).append(r)
    for ds, rs in by_ds.items():
        assert len(rs) == 5 and sum(r.best for r in rs) == 1
        best = min(rs, key=lambda r: (r.test_mse, r.lam))
        assert best.best


def test_train_test_job_scores_the_saved_model(spark, sf001):
    out = rq.ridge_train_test_job(spark, sf001, dataset="tiny").first()
    hold = rq.ridge_holdout_mse(spark, sf001, dataset="tiny").first()
    assert out.iterations == hold.iterations
    assert out.test_mse == pytest.approx(hold.test_mse, rel=1e-12)


def test_test_job_rejects_a_broken_model(spark, sf001):
    with pytest.raises(ValueError):
        rq.ridge_test_job(spark, sf001, model_path="models/tiny/draft-2/beta").collect()


def test_resume_continues_from_the_checkpoint(spark, sf001, tmp_path):
    moments = rq._dataset_moments(spark, sf001, "energy")
    ckpt = rq.TrainingCheckpoint(spark, str(tmp_path / "ckpt"))
    first = rq.train_with_checkpoints(moments, ckpt, 0.0, 100, 0.01, stop_after=4)
    assert first.iterations == 4 and ckpt.latest()[0] == 4
    second = rq.train_with_checkpoints(moments, ckpt, 0.0, 100, 0.01)
    assert second.trace[0].iteration == 5
    whole = rq.reg.train_on_moments(moments, 0.0, 100, 0.01)
    assert second.iterations == whole.iterations
    assert np.array_equal(second.beta, whole.beta)


def test_scan_method_matches_moments(spark, sf001):
    a = rq.ridge_train(spark, sf001, dataset="tiny", lam=0.1, max_iter=15).orderBy("feature_idx").collect()
    b = rq.ridge_train(spark, sf001, dataset="tiny", lam=0.1, max_iter=15, method="scan").orderBy("feature_idx").collect()
    assert np.allclose([r.value for r in a], [r.value for r in b], rtol=1e-8, atol=1e-10)


def test_each_half_runs_alone(spark, sf001, tmp_path):
    model_file = str(tmp_path / "beta")
    coef = rq.ridge_train_job(spark, sf001, dataset="tiny", model_path=model_file, run_folder=str(tmp_path / "run"))
    trained = [r.value for r in coef.orderBy("feature_idx").collect()]
    saved = [float(v) for v in open(model_file).read().strip().split(",")]
    assert saved == trained
    alone = rq.ridge_test_model_file(spark, sf001, "tiny", model_file).first()
    hold = rq.ridge_holdout_mse(spark, sf001, dataset="tiny").first()
    assert alone.mse == pytest.approx(hold.test_mse, rel=1e-12)
    quarantine = spark.read.parquet(str(tmp_path / "run" / "quarantine"))
    assert set(quarantine.columns) >= {"path", "line_no", "reason"}


def test_cross_validation_matches_a_plain_loop(spark, sf001):
    rows = rq._rows(spark, sf001, "train", "energy").withColumn("fold", rq.fold_of(3)).toPandas()
    x = np.array([list(v) for v in rows["features"]])
    y = rows["label"].to_numpy()
    folds = rows["fold"].to_numpy()
    errors = []
    for f in range(3):
        tr, va = folds != f, folds == f
        beta, _, _ = _brute_force_train(x[tr], y[tr], 0.1, 100, 0.01)
        errors.append(np.mean((y[va] - x[va] @ beta) ** 2))
    got = rq.ridge_cross_validation(spark, sf001, grid=(0.1,), k=3).where("dataset = 'energy'").first()
    assert got.folds == 3
    assert got.valid_mse == pytest.approx(np.mean(errors), rel=1e-6)


def test_cross_validation_marks_one_best(spark, sf001):
    rows = rq.ridge_cross_validation(spark, sf001, k=4).collect()
    for ds in {r.dataset for r in rows}:
        mine = [r for r in rows if r.dataset == ds]
        assert len(mine) == 5 and sum(r.best for r in mine) == 1


def test_train_job_fails_without_valid_rows(spark, tmp_path):
    from lexridge.sources.tables import SCHEMAS

    # Made-up lines for the test: a header, a blank line and a short record.
    rows = [("tiny", "train", "t.csv", 1, "a,b,c,y"), ("tiny", "train", "t.csv", 2, ""), ("tiny", "train", "t.csv", 3, "1,2")]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, SCHEMAS["example_lines"]).coalesce(1).write.parquet(str(folder / "example_lines.parquet"))
    run = tmp_path / "run"
    with pytest.raises(ValueError):
        rq.ridge_train_job(spark, str(folder), dataset="tiny", run_folder=str(run))
    reasons = sorted(r.reason for r in spark.read.parquet(str(run / "quarantine")).collect())
    assert reasons == ["blank", "field_count", "header"]


def test_model_file_of_the_wrong_length_is_refused(spark, sf001, tmp_path):
    bad = tmp_path / "beta"
    bad.write_text("0.5,1.5\n")  # tiny needs three coefficients
    with pytest.raises(ValueError):
        rq.ridge_test_model_file(spark, sf001, "tiny", str(bad))
    empty = tmp_path / "empty"
    empty.write_text("")
    with pytest.raises(ValueError):
        rq.ridge_test_model_file(spark, sf001, "tiny", str(empty))


def test_a_dataset_without_a_fixed_feature_count_is_trained(spark, tmp_path):
    rows = [("other", "train", "p", n, f"{n % 5},{n % 3},{2 * (n % 5) - n % 3}") for n in range(30)]
    rows += [("other", "train", "p", 30, "1,2,3,4"), ("other", "train", "p", 31, "x,y,z")]
    schema = "dataset string, split string, path string, line_no long, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/example_lines.parquet")
    got = rq.ridge_exact_solution(spark, str(tmp_path), lam=0.0).orderBy("feature_idx").collect()
    assert [r.value for r in got] == pytest.approx([2.0, -1.0])
    bad = {r.line_no: r.reason for r in rq.labelled_csv_audit(spark, str(tmp_path)).collect()}
    assert bad == {30: "field_count", 31: "header"}


def test_training_and_testing_on_csv_files_with_fifty_features(spark, tmp_path):
    rng = np.random.default_rng(5)
    true = rng.normal(size=50)
    for split, n in (("train", 400), ("test", 100)):
        features = rng.normal(size=(n, 50))
        table = np.column_stack((features, features @ true))
        (tmp_path / split).mkdir()
        np.savetxt(tmp_path / split / "part-00000", table, delimiter=",", fmt="%.17g")
    (tmp_path / "train" / "part-00001").write_text("a line without numbers\n")
    model = str(tmp_path / "model")
    got = rq.train_on_files(spark, str(tmp_path / "train"), model, run_folder=str(tmp_path / "run")).orderBy("feature_idx").collect()
    assert [r.value for r in got] == pytest.approx(true.tolist(), abs=0.05)
    assert spark.read.parquet(str(tmp_path / "run" / "quarantine")).count() == 1
    n, error = rq.error_on_files(spark, str(tmp_path / "test"), model)
    assert n == 100 and error < 0.01
