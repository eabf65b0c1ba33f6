"""Bootstrap intervals against exact chances and known errors. All numbers are made up for the tests."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest

from lexridge.operators.resampling import mean_intervals
from lexridge.plans import regression_queries as rq
from tests.conftest import duck


def below(bound: float, ones: int, n: int, equal: bool) -> float:
    """The chance that the mean of n draws from ``ones`` ones among n numbers, else 0, is below ``bound``, or equal."""
    p = ones / n
    return sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1) if k / n < bound - 1e-12 or equal and k / n <= bound + 1e-12)


@pytest.mark.parametrize("part_rows", [100_000, 300])
def test_intervals_have_the_stated_chances(spark, part_rows):
    groups = {"few": (3, 10), "half": (50, 100), "rare": (10, 1000), "all": (7, 7)}
    rows = [(name, float(n < ones), 1) for name, (ones, size) in groups.items() for n in range(size)] + [("half", None, 1)]
    frame = spark.createDataFrame(rows, "name string, error double, part int").repartition(5)
    for row in mean_intervals(frame, "name", "error", part_rows=part_rows).collect():
        ones, n = groups[row.name]
        assert (row.n_rows, row.mean) == (n, pytest.approx(ones / n)) and 0 <= row.lower <= row.upper <= 1
        for bound, q in ((row.lower, 0.025), (row.upper, 0.975)):
            assert below(bound, ones, n, False) <= q + 0.02 and below(bound, ones, n, True) >= q - 0.02, (row, q)


def test_intervals_cover_the_known_error_as_often_as_stated(spark):
    values = np.random.default_rng(3).normal(size=(400, 200)) ** 2  # 400 models whose true error is 1
    frame = spark.createDataFrame([(f"model {n}", float(value)) for n, own in enumerate(values) for value in own], "name string, error double")
    covered = mean_intervals(frame, "name", "error", resamples=500).where("lower <= 1 and 1 <= upper").count()
    assert 0.90 <= covered / 400 <= 0.98


def test_saved_models_have_their_scoreboard_error(spark, odd):
    found = {row.model_path: (row.n_rows, row.test_mse, row.lower, row.upper) for row in rq.model_error_intervals(spark, odd).collect()}
    scores = duck(odd).sql(rq.MODEL_SCOREBOARD_SQL).df().dropna(subset=["n_rows"])
    assert {path: found[path][0] for path in found} == dict(zip(scores.model_path, scores.n_rows.astype(int)))
    for path, mse in zip(scores.model_path, scores.test_mse):
        assert found[path][1] == pytest.approx(mse) and found[path][2] <= mse <= found[path][3]
