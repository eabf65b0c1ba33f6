"""Each query with check SQL returns what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest
from lexridge.plans import text_queries as tq
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("threshold", [0.1, 0.3])
def test_cosine_probe_at_lower_thresholds(spark, sf001, threshold):
    sql = tq.COSINE_PROBE_SQL.replace("similarity >= 0.5", f"similarity >= {threshold}")
    df = tq.cosine_probe(spark, sf001, min_similarity=threshold)
    assert df.count() > 0
    assert_matches_sql(df, sql, sf001)


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_all_pairs_at_lower_thresholds(spark, sf001, threshold):
    sql = tq.ALL_PAIRS_SIMILARITY_SQL.replace("similarity >= 0.9", f"similarity >= {threshold}")
    df = tq.all_pairs_similarity(spark, sf001, threshold=threshold)
    assert df.count() > 0
    assert_matches_sql(df, sql, sf001)
