"""Language identification with bit-sliced Bloom filters of character n-grams.

Every slot of the filter is a bit mask of languages. An n-gram's slots, combined with AND, give all
languages that have the n-gram in one look-up, however many languages there are. A text's n-grams are
counted per language, each count is corrected for the share of foreign n-grams that the language's
filter lets through, and the largest count decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexridge.llm.encoding import slices

N = 4
SLOT_BITS = 18
MIN_SHARE = 0.01  # of a language's texts must have an n-gram for the filter to take it
UNDETERMINED = "und"
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_PROBES = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """A hash of each run of N letters or word ends in a text; empty if it has no letter."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, np.uint32(0))
    points = points[1:][(points[1:] != 0) | (points[:-1] != 0)].astype(np.uint64)
    if len(points) < 2:
        return np.empty(0, np.uint64)
    points = np.concatenate((np.zeros(1, np.uint64), points, np.zeros(max(0, N - 1 - len(points)), np.uint64)))
    size = len(points) - N + 1
    return functools.reduce(np.add, (points[i : i + size] * _PLACES[i] for i in range(N)))


def _slots(grams: np.ndarray) -> np.ndarray:
    mixed = grams ^ (grams >> np.uint64(31))
    return (mixed[None, :] * _PROBES[:, None]) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilter:
    """Languages and their Bloom filters; ``slots`` has one mask of up to 64 languages per slot and word."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        places = np.arange(len(self.languages))
        filled = [np.mean(self.slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in places]
        self.let_through = np.minimum(np.array(filled) ** len(_PROBES), 0.99)

    def counts(self, text: str | None) -> np.ndarray | None:
        """The text's n-grams in each language, without those expected by chance; None without a letter."""
        grams = ngrams(text)
        if not len(grams):
            return None
        at = _slots(grams)
        found = []
        for masks in self.slots:
            common = functools.reduce(np.bitwise_and, (masks[slots] for slots in at))
            found += [np.count_nonzero(common & np.uint64(1 << bit)) for bit in range(min(64, len(self.languages) - len(found)))]
        return np.maximum(np.array(found) - len(grams) * self.let_through, 0) / (1 - self.let_through)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all languages' counts.

        ``und`` and 0 for a text that is null or has no letter; of equal counts, the first language wins.
        """
        counts = self.counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        best = int(np.argmax(counts))
        return self.languages[best], float(counts[best] / max(counts.sum(), 1.0))


def learn(labelled: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Fits the filter to ``labelled`` (text, label). Only n-grams that are frequent in a language count,
    so stray foreign passages don't enter its filter. No labelled rows give a filter without languages."""

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for text, label in zip(*(batch.column(name).to_pylist() for name in ("text", "label"))):
                grams = np.unique(ngrams(text)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams), pa.string()), pa.array(grams)], ["label", "gram"])

    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    languages = sorted(sizes)
    least = F.create_map([F.lit(x) for name in languages for x in (name, max(2.0, min_share * sizes[name]))]) if languages else None
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
    if languages:
        counted = labelled.mapInArrow(distinct, "label string, gram long").groupBy("label", "gram").count()
        frequent = counted.where(F.col("count") >= least[F.col("label")]).groupBy("label").agg(F.collect_list("gram").alias("grams"))
        for row in frequent.collect():
            place = languages.index(row["label"])
            at = np.unique(_slots(np.array(row["grams"], np.int64).view(np.uint64)))
            slots[place // 64, at] |= np.uint64(1 << place % 64)
    return LanguageFilter(languages, slots)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text): doc_id, language, score (0 to 1).

    Every row gives one row, repeated rows and rows without a doc_id too. Other columns are not read.
    """

    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB for every 64 languages

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages, scores = zip(*map(shared.value.predict, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "language", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, language string, score double")
