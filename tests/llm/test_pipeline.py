"""The rows that each filtering stage of the corpus pipeline keeps. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Columns of the caller's that are named like the stages' own, in other letters.
CLASHES = ["Counts_of_text", "counts_of_TEXT_words", "Toxicity_of_text", "Fingerprint_of_text", "group_key_of_text"]
SYLLABLES = ["ta", "re", "lon", "mi", "so", "ka", "ve"]


def prose(choose: random.Random, words: int = 90) -> str:
    return " ".join("".join(choose.choices(SYLLABLES, k=choose.randint(1, 4))) for _ in range(words)) + "."


def table(spark, texts: list[str | None]):
    rows = [(n, text, *[f"own {n}"] * len(CLASHES)) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHES))


def labelled(spark, folder, rows: list[tuple[int, int, int]]) -> str:
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def check(kept, docs, expected: set[int]) -> None:
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {row.doc_id for row in rows} == expected and len(rows) == len(expected)
    assert all(row[2:] == tuple([f"own {row.doc_id}"] * len(CLASHES)) for row in rows)


@pytest.mark.parametrize("good, junk", [(300, 300), (8, 600), (600, 24)])
def test_quality_rules_reject_junk_however_common(spark, tmp_path, good, junk):
    choose = random.Random(1)
    texts = [prose(choose) for _ in range(good)] + [prose(choose).replace(" ", " #|$ ") for _ in range(junk)]
    docs = table(spark, [*texts, None, "too short"])
    folder = labelled(spark, tmp_path, [(n, int(n < good), 0) for n in range(good + junk)])
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    left = {row.doc_id for row in kept.collect()}
    # All good ones stay; a threshold that another half of the junk confirmed may miss one in a hundred.
    assert left >= set(range(good)) and len(left) <= good + junk / 100
    check(kept, docs, left)


def test_toxic_documents_go(spark, tmp_path):
    choose = random.Random(2)
    texts = [f"{prose(choose, 40)} {'gudwif' if n % 4 == 0 else ''} {prose(choose, 40)}" for n in range(400)]
    docs = table(spark, [*texts, None])
    folder = labelled(spark, tmp_path, [(n, 1, int(n % 4 == 0)) for n in range(300)])
    check(corpus_pipeline.drop_toxic(spark, docs, folder), docs, {n for n in range(400) if n % 4} | {400})


def test_one_of_each_group_of_near_duplicates_stays(spark):
    choose = random.Random(3)
    texts = [prose(choose, 400) for _ in range(20)]
    docs = table(spark, [*texts, *texts, *[f"{texts[0]} again"] * 30])
    check(corpus_pipeline.drop_near_duplicates(spark, docs, ""), docs, set(range(20)))


def test_empty_tables_pass_every_stage(spark, tmp_path):
    docs, folder = table(spark, ["x"]).limit(0), labelled(spark, tmp_path, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
