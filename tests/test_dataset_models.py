"""Models of many datasets at once, and models that follow a stream. All numbers are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lexridge.operators.regression import Moments, train_on_moments
from lexridge.plans.folder_models import folder_lines, train_folders
from lexridge.sources.labelled import labelled_csv_audit, scan_labelled_csv
from lexridge.sources.models import read_model_line
from lexridge.sources.tables import SCHEMAS
from lexridge.streaming import incremental

LINES = SCHEMAS["example_lines"]


def examples(n: int, d: int, seed: int) -> np.ndarray:
    random = np.random.default_rng(seed)
    x = np.hstack([np.ones((n, 1)), random.normal(size=(n, d - 1))])
    return np.hstack([x, x @ random.normal(size=(d, 1)) + 0.1 * random.normal(size=(n, 1))])


def csv(rows: np.ndarray) -> list[str]:
    return [",".join(map(repr, row.tolist())) for row in rows]


def listed(dataset: str, split: str, lines: list[str]) -> list[tuple]:
    return [(dataset, split, f"{dataset}/{split}.csv", n, line) for n, line in enumerate(lines, 1)]


def fit(rows: np.ndarray) -> tuple[np.ndarray, int]:
    moments = Moments.from_flat((rows.T @ rows / len(rows)).ravel(), len(rows))
    fitted = train_on_moments(moments, 0.0, 100, 0.01)
    return fitted.beta, fitted.iterations


def test_a_thousand_datasets_train_apart_from_each_other(spark, tmp_path):
    rows, expected = [], {}
    for number in range(1000):
        name, own, test = f"{number:04d}", examples(12, 3, number), examples(5, 3, number + 5000)
        rows += listed(name, "train", csv(own)) + listed(name, "test", csv(test))
        beta, iterations = fit(own)
        expected[name] = (3, 12, 5, iterations, float(np.mean((test[:, :-1] @ beta - test[:, -1]) ** 2)))
    rows += listed("tie", "train", ["1,2", "1,3", "1,2,3", "1,4,3", "x,y"]) + listed("untested", "train", ["1,1", "1,1\r"])
    rows += listed("huge", "train", ["1e300,1e300"]) + listed("huge", "test", ["1,1"]) + listed("no numbers", "train", ["a,b", ""])
    found = train_folders(spark.createDataFrame(rows, LINES), str(tmp_path / "run"))
    got = {row.dataset: tuple(row)[1:] for row in found.collect()}
    assert got.keys() == expected.keys() | {"tie", "untested", "huge"}
    for name, (*counts, mse) in expected.items():
        assert list(got[name][:4]) == counts and got[name][5] == pytest.approx(mse)
    assert got["tie"][:3] == (2, 2, 0) and got["untested"][:3] == (1, 2, 0) and got["untested"][5] is None
    assert got["huge"] == (1, 1, 1, 0, False, None)

    models = {row.model: row.beta for row in read_model_line(spark, str(tmp_path / "run/models")).collect()}
    assert "0007" in models and np.allclose(models["0007"], fit(examples(12, 3, 7))[0])
    bad = spark.read.parquet(str(tmp_path / "run/quarantine"))
    assert sorted((row.dataset, row.line_no) for row in bad.collect()) == [("no numbers", 1), ("no numbers", 2), ("tie", 1), ("tie", 2), ("tie", 5)]
    with pytest.raises(FileExistsError):
        train_folders(spark.createDataFrame(rows[:9], LINES), str(tmp_path / "run"))


def test_dataset_folders_are_read_from_files(spark, tmp_path):
    for split, lines in (("train", ["1,2,3", "1,4,5"]), ("test", ["1,1,1"])):
        (tmp_path / split / "small+new set").mkdir(parents=True)
        (tmp_path / split / "small+new set" / "a.csv").write_text("\n".join(lines))
    found = {(row.dataset, row.split, row.line_no, row.line) for row in folder_lines(spark, str(tmp_path / "train"), str(tmp_path / "test")).collect()}
    assert {(split, n, line) for _, split, n, line in found} == {("train", 1, "1,2,3"), ("train", 2, "1,4,5"), ("test", 1, "1,1,1")}
    assert {dataset for dataset, *_ in found} == {"small+new set"}


def test_numbers_beyond_the_range_are_no_labels(spark):
    lines = spark.createDataFrame(listed("own", "train", ["1," + "9" * 250 + "e99", "1," + "9" * 200 + "e99", "1,1e400", "1,2"]), LINES)
    assert [row.line_no for row in scan_labelled_csv(lines, {"own": 1}).orderBy("line_no").collect()] == [2, 4]
    assert {(row.line_no, row.reason) for row in labelled_csv_audit(lines, {"own": 1}).collect()} == {(1, "not_finite"), (3, "not_finite")}


def test_a_batch_that_was_cut_short_keeps_its_documents(spark, tmp_path):
    folder, schema = str(tmp_path / "stored"), "doc_id long, content string"
    incremental.refresh_document_vectors(spark, spark.createDataFrame([(1, "a b")], schema), folder, "one")
    more = spark.createDataFrame([(2, "b c"), (3, "c")], schema)
    incremental.refresh_document_vectors(spark, more, folder, "two")
    for part in ("df", "tf"):  # as if the second attempt had died before it was complete
        (tmp_path / "stored" / part / "batch=two" / "_SUCCESS").unlink()
    assert {row.term: row.df for row in incremental.stored_document_frequency(spark, f"{folder}/df").collect()} == {"a": 1, "b": 1}
    incremental.refresh_document_vectors(spark, more, folder, "two")
    assert {row.term: row.df for row in incremental.stored_document_frequency(spark, f"{folder}/df").collect()} == {"a": 1, "b": 2, "c": 2}
    from lexridge.streaming import tables as vt

    assert sorted((row.doc_id, row.term) for row in vt.latest(spark, f"{folder}/vectors").collect()) == [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c")]
