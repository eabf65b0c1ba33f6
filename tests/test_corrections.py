"""Corrected document frequencies and vocabulary over time, against full recounts of texts made up for the tests."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from lexridge.operators.text import inverse_document_frequency
from lexridge.plans import vocabulary_queries as vq
from lexridge.streaming.corrections import apply_changes, current_document_frequency
from tests.conftest import assert_matches_sql

CHANGES = "doc_id long, content string, deleted boolean"


def test_any_mix_of_changes_equals_a_recount(spark, tmp_path):
    choose, folder, held = random.Random(4), str(tmp_path / "df"), {}
    for batch in range(1, 5):
        changes = {}
        for _ in range(25):
            text = choose.choice([None, "", " ".join(choose.choices("abcdefgh", k=4))])
            changes[choose.randint(1, 40)] = (text, choose.random() < 0.3)
        rows = [(doc_id, *change) for doc_id, change in changes.items()]
        frame = spark.createDataFrame(rows + rows[:5], CHANGES)  # some are listed twice
        assert apply_changes(spark, frame, folder, batch)
        if batch == 3:  # as if the attempt had died before it was complete
            (tmp_path / "df" / "counts" / "batch=3" / "_SUCCESS").unlink()
            assert apply_changes(spark, frame, folder, batch)
        assert not apply_changes(spark, frame, folder, batch)
        for doc_id, (text, deleted) in changes.items():
            held.pop(doc_id, None)
            held |= {} if deleted else {doc_id: text}
        found = {tuple(row) for row in current_document_frequency(spark, folder).collect()}
        assert found == {tuple(row) for row in inverse_document_frequency(spark.createDataFrame([*held.items()], "doc_id long, content string")).collect()}
    with pytest.raises(ValueError):
        apply_changes(spark, frame, folder, 9)
    assert current_document_frequency(spark, folder, batch=1).count() > 0


def test_vocabulary_of_any_span_comes_from_the_daily_sketches(spark, tmp_path, sf001):
    day = lambda n: datetime.datetime(2026, 3, n, 23, 59, tzinfo=datetime.timezone.utc)
    docs = spark.createDataFrame([(day(1), "a b"), (day(1), "B c"), (day(3), None), (day(4), "a d"), (None, "z")], "mtime timestamp, content string")
    stored = vq.store_daily_vocabulary(docs, str(tmp_path / "days"))
    spans = spark.createDataFrame([(datetime.date(2026, 3, end), days) for end, days in ((1, 1), (3, 1), (3, 3), (4, 3), (4, 4))], "day date, days int")
    found = {(row.day.day, row.days): round(row.estimate) for row in vq.vocabulary_size(stored, spans).collect()}
    assert found == {(1, 1): 3, (3, 1): 0, (3, 3): 3, (4, 3): 2, (4, 4): 4}

    texts = spark.read.parquet(f"{sf001}/text_docs.parquet").select(vq.utc_day(F.col("mtime")).alias("on"), F.explode(vq.terms("content")).alias("term")).distinct()
    estimates = vq.rolling_vocabulary_size(spark, sf001)
    exact = estimates.join(texts, F.col("on").between(F.date_sub("day", 29), F.col("day"))).groupBy("day", "estimate").agg(F.countDistinct("term").alias("n"))
    worst = exact.agg(F.count("*"), F.max(F.abs(F.col("estimate") / F.col("n") - 1))).first()
    assert worst[0] > 100 and worst[1] <= 0.05


def test_month_keywords_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(vq.month_keywords_job(spark, tables), vq.MONTH_KEYWORDS_SQL, tables)
