"""Damaged lines are reported, and every other line is still read. All lines are made up for the test."""

import pytest

from lexridge.functions.pairtext import parse_pair_line
from lexridge.sources.labelled import labelled_csv_audit, scan_labelled_csv
from lexridge.sources.models import parse_model_lines


@pytest.mark.parametrize(
    "line",
    ["(u'a', 1)\r", "(u'a', 1)\u2028", "(u'a', 1)\x85", "(u'a', 1e999)", "(u'\\ud83d', 1)", "(u'\\U00110000', 1)", "(u'\\U0000d800', 1)"],
)
def test_damaged_pair_lines_are_refused(spark, line):
    rows = spark.createDataFrame([(line,), ("(u'\\U0010ffff', 2.5)",)], "line string").select(parse_pair_line("line").alias("p")).collect()
    assert [row.p.ok for row in rows] == [False, True]
    assert rows[1].p.term == "\U0010ffff" and rows[1].p.score == 2.5


def test_damaged_csv_lines_are_audited(spark):
    lines = ["1,2,3", "1,2,1e999", "1,2,3\u2028", "1,2,3\x85", "1,2,3\r", "1," + "9" * 400 + ",3"]
    frame = spark.createDataFrame(
        [("d", "train", "p", i, line) for i, line in enumerate(lines)], "dataset string, split string, path string, line_no long, line string"
    )
    assert sorted(row.line_no for row in scan_labelled_csv(frame, {"d": 2}).collect()) == [0, 4]
    audit = {row.line_no: row.reason for row in labelled_csv_audit(frame, {"d": 2}).collect()}
    assert audit == {1: "not_finite", 2: "bad_number", 3: "bad_number", 5: "not_finite"}


def test_a_model_with_an_infinite_coefficient_is_not_ok(spark):
    frame = spark.createDataFrame([("m/1", "d", "1,1e999"), ("m/2", "d", "1,2")], "model_path string, dataset string, line string")
    assert {row.model_path: row.status for row in parse_model_lines(frame, {"d": 2}).collect()} == {"m/1": "bad_number", "m/2": "ok"}
