"""Finds license notices in documents by diagonal voting.

The hash of every run of K words, at every place of every document, is joined with those of the
notices. Where a document repeats a notice, place in the document less place in the notice stays the
same: the hits lie on one diagonal. Hits are counted per diagonal, diagonals next to each other (a
word added or left out) are merged, and a span counts if it holds enough of the notice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexridge.llm.encoding import slices

K = 3
MIN_SHARE = 0.75  # of a notice's word runs must be in a span
MAX_SHIFT = 2  # words added or left out between two diagonals of one span

# Phrases that name a license wherever they stand, word for word.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Passages of common license notices, found with small changes too. One changed word costs K runs, so the
# long passages tolerate changes; the short ones are for texts that only name the license.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "use of this source code is governed by an mit style license that can be found in the license file": "mit",
    "licensed under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "use of this source code is governed by a bsd style license that can be found in the license file": "bsd",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "licensed to the apache software foundation asf under one or more contributor license agreements": "apache-2",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "gnu affero general public license": "agpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
# Notices of these licenses differ in little but the name. A passage with one of its license's names counts
# only where the document has that name too.
NAMES = {
    "gpl": ["gnu general public"],
    "lgpl": ["lesser general public", "library general public"],
    "agpl": ["affero general public"],
    "cc-by-nc": ["commons attribution noncommercial", "attribution non commercial"],
    "cc-by-sa": ["commons attribution sharealike", "attribution share alike"],
}
# Bytes of ASCII digits and letters and of all other characters stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text: ASCII digits, letters (A-Z as a-z) and characters beyond ASCII."""
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


def run_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of K words."""
    if len(found) < K:
        return np.empty(0, np.int64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    runs = np.zeros(len(found) - K + 1, np.uint64)
    for place in range(K):
        runs = (runs ^ own[place : place + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs.view(np.int64)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The license notices in every text of ``docs`` (doc_id, text), one row per row.

    Returns doc_id, n_words, n_phrases (places of all phrases), first_word and last_word (the smallest
    and largest start of a phrase, counted from 0, else null), phrase_labels and labels (distinct,
    sorted, comma-joined, empty if none) and score (the largest share of a notice that was found). A
    null text has no words. Repeated rows and rows without a doc_id give a row each. Other columns are
    not read.
    """
    spark = docs.sparkSession
    listed = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in notices.items()]
    runs = [(n, run_hashes(words(text))) for n, (text, _, _) in enumerate(listed)]
    names = {label: {int(run_hashes(words(name))[0]) for name in own} for label, own in NAMES.items()}
    places = [(int(run), n, at, int(run) in names.get(listed[n][1], ())) for n, found in runs for at, run in enumerate(found)]
    of_notice = spark.createDataFrame(places, "run long, notice int, at int, name boolean")
    named = {n for _, n, _, name in places if name}
    about = spark.createDataFrame(
        [(n, listed[n][1], listed[n][2], len(found), n in named) for n, found in runs], "notice int, label string, exact boolean, n_runs int, named boolean"
    )

    def all_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, size=1_000_000):
            columns: list[list[np.ndarray]] = [[], [], []]
            firsts, ids, sizes = [], [], []
            for text, doc_id in zip(batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()):
                found = words(text)
                hashes = run_hashes(found)
                columns[0].append(np.full(len(hashes), row))
                columns[1].append(np.arange(len(hashes)))
                columns[2].append(hashes)
                firsts.append(row)
                ids.append(doc_id)
                sizes.append(len(found))
                row += 1
            n, none = sum(map(len, columns[0])), pa.nulls
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), none(len(ids), pa.int64()), none(len(ids), pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], _RUNS)
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(column).astype(np.int64)) for column in columns), none(n, pa.int64()), none(n, pa.int64())], _RUNS)

    # A row without a run stands for the document itself, so that one without any hit is kept.
    found = docs.select("doc_id", "text").mapInArrow(all_runs, ", ".join(f"{name} long" for name in _RUNS))
    # The notices are a fixed list of a few hundred runs, so they go to the documents.
    hits = found.join(F.broadcast(of_notice), "run", "left").where("notice is not null or run is null")
    votes = hits.groupBy("row", "notice", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("at").alias("votes"), F.max("name").alias("name"), F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words")
    )
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    in_span = Window.partitionBy("row", "notice", "span")
    known = spans.join(F.broadcast(about), "notice", "left").withColumn("share", F.least(F.sum("votes").over(in_span) / F.col("n_runs"), F.lit(1.0))).withColumn("name_found", F.max("name").over(in_span))
    place = F.when(F.col("exact") & (F.col("votes") == F.col("n_runs")), F.col("diagonal"))
    good = place.isNotNull() | ~F.col("exact") & (F.col("share") >= MIN_SHARE) & (~F.col("named") | F.col("name_found"))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    return known.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.count(place).alias("n_phrases"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        joined(F.when(place.isNotNull(), F.col("label"))).alias("phrase_labels"),
        joined(F.when(good, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(good, F.when(place.isNotNull(), F.lit(1.0)).otherwise(F.col("share")))), F.lit(0.0)).alias("score"),
    ).drop("row")


_RUNS = ["row", "place", "run", "doc_id", "n_words"]
