"""Corpus jobs against plain calculations over small rows made up for the tests."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexridge.llm import byte_bpe, language_id, license_scan, minhash, quality_rules, simhash, toxicity, warc
from lexridge.llm.components import components
from lexridge.llm.encoding import Encoder
from lexridge.llm.packing import pack
from lexridge.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files

DOCS = "doc_id long, text string, fingerprint string, counts long"
# Nulls, empty and repeated rows, a repeated and a missing id, and columns named like the jobs' own.
ODD = [(5, "one two  three\n\nfour", "x", 1), (2, None, None, None), (3, "", "", 0), (7, "a b c d e f g", None, 2), (7, "a b c d e f g", None, 2), (None, "last words", "y", 3)]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts(n: int, longest: int) -> list[str]:
    letters = [*" \n\t'srtveml!?.1é中\0\x1c　", "  ", "'re", "\r\n", "      ", "<|endoftext|>"]
    choose = random.Random(3)
    return ["".join(choose.choices(letters, k=choose.randint(0, longest))) for _ in range(n)]


def test_cached_encoding_equals_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(vocabulary), Encoder(vocabulary)
    plain.encode_special_tokens = True
    for text in texts(3000, 30):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("top", [1, 2, 50_257, 2**32])
def test_blocks_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, 4096, np.uint64).astype("<u4")
    ids[::97] = 2**32 - 1
    for n in (1, 7, 4096):
        assert (unpack_block(pack_block(ids[:n])) == ids[:n]).all()


def test_token_files_and_packing_hold_every_id_once(spark, tmp_path, vocabulary):
    docs, own = spark.createDataFrame(ODD * 40, DOCS), Encoder(vocabulary)
    write_token_files(docs, f"file://{tmp_path}/ids", vocabulary)
    rows = sorted(read_token_files(spark, f"file://{tmp_path}/ids").collect(), key=lambda row: row.start)
    ordered = sorted(ODD * 40, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or ""))
    assert [(row.doc_id, bytes(row.ids)) for row in rows] == [(row[0], own.encode(row[1]) + bytes(4)) for row in ordered]
    assert [row.start for row in rows] == np.cumsum([0, *(row.n_tokens for row in rows)])[:-1].tolist()

    pieces = pack(docs, vocabulary, capacity=16).collect()
    assert sorted(i for p in pieces for i in np.frombuffer(p.ids, "<u4")) == sorted(i for row in rows for i in np.frombuffer(row.ids, "<u4"))
    bins: dict[int, list] = {}
    for piece in pieces:
        bins.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for held in bins.values():
        assert [offset for offset, _ in sorted(held)] == np.cumsum([0, *(n for _, n in sorted(held))])[:-1].tolist()
        assert sum(n for _, n in held) <= 16
    assert pack(docs.limit(0), vocabulary).count() == 0


def test_chunks_are_stitched_as_if_encoded_whole(spark, ranks):
    rows = [*enumerate(texts(300, 120)), (1, "a" * 90), (1, "a" * 90), (None, " " * 70), (4, None)]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), ranks, chunk=17, overlap=8)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    plain = byte_bpe._encoding(ranks).encode_ordinary
    assert sorted(((r.doc_id, list(r.ids)) for r in encoded.collect()), key=key) == sorted(((i, plain(t or "")) for i, t in rows), key=key)
    assert sorted(bytes(r.decoded) for r in byte_bpe.decode(encoded, ranks).collect()) == sorted((t or "").encode() for _, t in rows)


def test_simhash_finds_all_close_pairs_and_components(spark):
    choose = np.random.default_rng(5)
    prints = choose.integers(0, 2**64, 400, np.uint64)
    near = prints[:200] ^ np.bitwise_or.reduce(np.uint64(1) << choose.integers(0, 64, (4, 200)).astype(np.uint64))
    values = np.unique(np.concatenate((prints, near, [0]))).view(np.int64)
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    close = {(int(a), int(b)) for a in values for b in values if a < b and (int(a) ^ int(b)).__and__(2**64 - 1).bit_count() <= 3}
    assert {tuple(row) for row in simhash.links(frame, 3).collect()} == close and close
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 40), (None, 3)], "a long, b long")
    assert {tuple(row) for row in components(chain).collect()} == {(i, 0) for i in range(31)} | {(50, 40), (40, 40)}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0) for row in kept.collect()) == [0, 2, 5, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_archives_round_trip_and_damage_is_noticed(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (4, None, "same"), (2, "u", None), (3, "v", ""), (None, "w", "x" * 3_000_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/a")
    rows = {row.page_id: row for row in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in rows.items()} == {
        1: ("revisit", 4), 4: ("response", None), 2: ("revisit", 3), 3: ("response", None), None: ("response", None)
    }
    assert rows[1].payload_digest == rows[4].payload_digest == warc.digest(b"same") and rows[1].payload_bytes == 4
    assert bytes(rows[None].payload) == b"x" * 3_000_000
    whole = warc.record(1, "u", b"text", "2026-01-01T00:00:00Z")
    for damaged in (whole[:-20], whole + b"\x1f"):
        with pytest.raises(ValueError):
            list(warc.records(io.BytesIO(damaged)))


def test_language_filter_on_invented_languages(spark):
    choose = random.Random(2)
    speak = lambda parts: " ".join("".join(choose.choices(parts, k=3)) for _ in range(40))
    parts = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["ker", "sch", "ung", "wot"]}
    rows = [(speak(own), name) for name, own in parts.items() for _ in range(40)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, label string"))
    docs = [(1, speak(parts["aa"])), (2, speak(parts["bb"])), (3, None), (4, "12 %"), (None, "")]
    found = language_id.identify(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()
    assert [row.language for row in found] == ["aa", "bb", "und", "und", "und"] and all(0 <= row.score <= 1 for row in found)


def test_quality_counts_and_learned_rules(spark):
    text = "a b c a b c\n\n \nx\nx\n#$ | É"
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)), 1) for i in range(60)]
    rows += [(100 + i, " ".join(f"w{i}$x{j}$" for j in range(60)), 0) for i in range(60)]
    counted = quality_rules.with_counts(spark.createDataFrame([(1, text, None), (2, None, 1), *rows], "doc_id long, text string, quality int"))
    first, second = (tuple(counted.where(f"doc_id = {i} and text is {null} null").first().counts) for i, null in ((1, "not"), (2, "")))
    assert first == (11, 12, 3, 1, 6, 4, 1)
    assert second == (0,) * 7
    labelled = counted.where("counts.n_words > 50")
    rules = quality_rules.learn(labelled)
    kept = {row.doc_id: row.kept for row in labelled.select("doc_id", quality_rules.kept(rules).alias("kept")).collect()}
    assert rules and all(kept[i] == (i < 100) for i in kept)


def test_rare_junk_gets_its_own_threshold(spark):
    # Made-up rows: most junk has three symbols a word, some has one in two words, and much else is too short anyway.
    text = lambda i, mark, n=60: " ".join(f"w{i}x{j}{mark if j % 2 else mark[1:]}" for j in range(n))
    rows = [(i, text(i, ""), 1) for i in range(300)] + [(1000 + i, text(i, "$$$$"), 0) for i in range(600)]
    rows += [(2000 + i, text(i, "$"), 0) for i in range(50)] + [(3000 + i, text(i, "", 9), 0) for i in range(100)]
    counted = quality_rules.with_counts(spark.createDataFrame(rows, "doc_id long, text string, quality int")).localCheckpoint()
    few = counted.where("doc_id < 300 or doc_id between 2000 and 2020")
    for labelled in (counted, few):
        rules = quality_rules.learn(labelled)
        assert labelled.where(quality_rules.kept(rules) != (F.col("quality") == 1)).count() == 0


def test_minhash_estimates_and_pairs(spark):
    words = [f"w{i}" for i in range(400)]
    text, near, far = " ".join(words), " ".join([*words[:390], "new", *words[391:]]), " ".join(words[::-1])
    exact = len({*minhash.shingles(text)} & {*minhash.shingles(near)}) / len({*minhash.shingles(text)} | {*minhash.shingles(near)})
    assert abs(minhash.likeness(minhash.signature(text), minhash.signature(near)) - exact) < 0.1
    docs = spark.createDataFrame([(1, text), (2, near), (3, far), (4, text), (5, ""), (6, None)], "doc_id long, text string")
    assert [(row.a, row.b, round(row.similarity, 6)) for row in minhash.similar_pairs(docs).collect()] == [(1, 2, round(exact, 6))]
    rows = {row.doc_id: row for row in minhash.fingerprints_with_edits(docs).collect()}
    assert rows[1].fingerprint == rows[4].fingerprint and rows[5].near_next == 1.0 and len(rows) == 6


def test_toxic_words_are_found_with_gaps():
    # Invented insults in invented sentences.
    choose = random.Random(4)
    plain = lambda: " ".join("".join(choose.choices(["ta", "re", "lon", "mi", "so"], k=3)) for _ in range(30))
    labels = [i % 2 for i in range(200)]
    model = toxicity.learn([f"{plain()}. {plain()} {'zwuffkopf' if label else ''} x" for label in labels], labels)
    assert all(model.score(f"{plain()} {word} {plain()}") >= 0.7 for word in ("zwuffkopf", "zwuf-fkopf", "z w u f f k o p f", "ZWUFFkopfen"))
    assert max(model.score(text) for text in (None, "", plain())) < 0.5


def test_toxic_words_are_found_with_inserted_letters():
    # Invented insults in invented sentences.
    choose = random.Random(6)
    plain = lambda: " ".join("".join(choose.choices(["ta", "re", "lon", "mi", "so"], k=3)) for _ in range(30))
    labels = [i % 2 for i in range(200)]
    model = toxicity.learn([f"{plain()} {'gudwif' if label else ''} {plain()}" for label in labels], labels)
    assert all(model.score(f"{plain()} {word} {plain()} {word}.") >= 0.7 for word in ("gudwif", "gudxwif"))
    near = toxicity.Landmarks(["^idiot$"]).near(["^idxiot$", "^idiot$", "^ordinary$"])[:, 0] ** (1 / toxicity.SHARPNESS)
    assert near[0] > 0.6 and near[1] == pytest.approx(1) and near[2] < 0.1


def test_toxic_words_are_told_from_harmless_words_with_the_same_beginning():
    # Invented insults in invented sentences.
    choose = random.Random(6)
    plain = lambda: " ".join("".join(choose.choices(["ta", "re", "lon", "mi", "so"], k=3)) for _ in range(30))
    insults, harmless = ["bramolinkux", "zub"], ["bramolinta", "bramolinso"]
    labels = [i % 2 for i in range(200)]
    model = toxicity.learn([f"{plain()} {(insults if label else harmless)[i // 2 % 2]} {plain()}" for i, label in enumerate(labels)], labels)
    assert all(model.score(f"{plain()} {word} {plain()}") >= 0.7 for word in insults)
    assert all(model.score(f"{plain()} {word} {plain()}") < 0.5 for word in harmless)


def test_license_phrases_and_changed_notices(spark):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    rows = [(1, "Under the MIT License under the mit-license"), (2, notice), (3, None), (3, None), (None, "CC BY-NC 4.0")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_phrases, row.first_word, row.phrase_labels, row.labels) for row in found if row.doc_id != 3) == [
        (0, 1, 0, "cc-by-nc", "cc-by-nc"), (1, 2, 0, "mit", "mit"), (2, 0, None, "", "mit")
    ]
    assert sum(row.doc_id == 3 and row.n_words == 0 for row in found) == 2


def test_standard_license_headers_are_found_with_a_changed_word(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        "Some words under the terms of the GNU General Public License as published by": "gpl",
        gnu.format("program", ""): "gpl",
        gnu.format("package", "").replace("redistribute", "share"): "gpl",
        gnu.format("library", "Lesser "): "lgpl",
        gnu.format("program", "Affero "): "agpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "Redistributions of source code must retain the above copyright notice, this list of terms and the following disclaimer": "bsd",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "you can modify the terms of the general public library": "",
    }
    found = license_scan.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [row.labels for row in sorted(found, key=lambda row: row.doc_id)] == [*texts.values()]
