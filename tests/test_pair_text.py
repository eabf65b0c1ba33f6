"""Pair-text lines: parsing without evaluation, and an exact write and read."""

from __future__ import annotations


from lexridge.functions.pairtext import escape_term, parse_pair_line
from lexridge.sources.scores import read_pair_text, scan_term_scores, score_line_audit, write_pair_text


def _parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return [tuple(r) for r in df.orderBy("i").select(parse_pair_line("line").alias("p")).select("p.ok", "p.term", "p.score").collect()]


def test_well_formed_lines(spark):
    got = _parse(spark, ["(u'banana', 3)", "('abc', 7L)", "(u'caf\\xe9', 0.693)", "(u'\\u03c3\\U0001f600', 1e-05)"])
    assert got == [(True, "banana", 3.0), (True, "abc", 7.0), (True, "café", 0.693), (True, "σ\U0001f600", 1e-05)]


def test_malformed_lines_are_rejected(spark):
    # Code-like and damaged lines, made up for the test: none of them may be evaluated.
    bad = ["1 + 1", "None", "(u'x', nan)", "(u'x', inf)", "(u'x', 3", "", "   ", "__import__('os')"]
    assert all(ok is False for ok, _, _ in _parse(spark, bad))


def test_escape_round_trip_characters():
    assert escape_term("café") == "caf\\xe9"
    assert escape_term("σ") == "\\u03c3"
    assert escape_term("\U0001f600") == "\\U0001f600"


def test_write_and_read_back_exactly(spark, tmp_path):
    values = [("café", 0.1 + 0.2), ("σίσυφοσ", 1e-05), ("x", 1.0 / 3.0), ("日本", 12345.678901234567)]
    df = spark.createDataFrame(values, "term string, score double")
    out = str(tmp_path / "scores")
    write_pair_text(df, out)
    back = {r.term: r.score for r in scan_term_scores(read_pair_text(spark, out)).collect()}
    assert back == dict(values)


def test_integral_values_print_as_integers(spark, tmp_path):
    df = spark.createDataFrame([("a", 3), ("é", 10)], "term string, tf long")
    out = str(tmp_path / "tf")
    lines = {r.line for r in write_pair_text(df, out, "term", "tf", integral=True).collect()}
    assert lines == {"(u'a', 3)", "(u'\\xe9', 10)"}


def test_existing_output_is_an_error(spark, tmp_path):
    import pytest

    df = spark.createDataFrame([("a", 1.0)], "term string, score double")
    out = str(tmp_path / "s")
    write_pair_text(df, out)
    with pytest.raises(FileExistsError):
        write_pair_text(df, out)


def test_audit_lists_repeated_terms_and_bad_lines(spark):
    rows = [
        ("s", "p", 1, "(u'a', 1)"),
        ("s", "p", 2, "(u'a', 2)"),
        ("s", "p", 3, "(u'b', 1)"),
        ("s", "p", 4, ""),
        ("s", "p", 5, "(u'c', 1"),
        ("t", "p", 1, "(u'a', 1)"),
    ]
    df = spark.createDataFrame(rows, "set_path string, part_file string, line_no long, line string")
    got = {(r.set_path, r.line_no, r.reason) for r in score_line_audit(df).collect()}
    assert got == {("s", 1, "repeated_term"), ("s", 2, "repeated_term"), ("s", 4, "blank"), ("s", 5, "malformed")}


def test_any_term_and_value_round_trip(spark, tmp_path):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.characters(blacklist_categories=("Cs",))
    entries = st.dictionaries(
        st.text(alphabet=alphabet, min_size=1, max_size=8),
        st.floats(allow_nan=False, allow_infinity=False, width=64),
        min_size=1,
        max_size=6,
    )
    counter = iter(range(1000))

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=entries)
    def check(values):
        df = spark.createDataFrame(list(values.items()), "term string, score double")
        out = str(tmp_path / f"s{next(counter)}")
        write_pair_text(df, out)
        back = {r.term: r.score for r in scan_term_scores(read_pair_text(spark, out)).collect()}
        assert back == values

    check()
