"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel of two words counts the three-letter subsequences that they share, with gaps of any length;
each letter skipped costs a factor ``DECAY``, and the sum is divided by the lengths of both words in that
space. So ``idxiot`` and ``stuupid`` still resemble ``idiot`` and ``stupid``, and so do other endings of the
same stem. A document is the sum of its different words, so that several doubtful words weigh as much as one
clear insult. Nyström's method turns its kernels to a few landmarks (words and word beginnings that stand out
in toxic documents, and some common ones) into a short vector on which a linear machine is trained. Since
documents are sums, a word's share in the score is one number, and a task computes it once for each different
word.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lexridge.llm.encoding import slices

DECAY = 0.8
SHARPNESS = 3  # the power of the kernel: a positive-definite kernel's whole powers are so too
STEMS = (4, 5, 6)  # letters of a word beginning after the mark of the word's start
COVERED = 20  # landmarks that a toxic text is to have, where it has as many
TOXIC_LANDMARKS = 256
COMMON_LANDMARKS = 4
_LONGEST = 32
_MOST_KEPT = 700_000
_AT_ONCE = 50_000  # subsequences looked up together
_WORDS_AT_ONCE = 10_000
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
_NOT_LETTERS = re.compile(r"[\W_]+")


def words(text: str) -> list[str]:
    """The words of a lower-case text; letters spaced out one by one are one word."""
    if _SPACED.search(text):
        text = _SPACED.sub(lambda found: re.sub(r"\s", "", found[0]), text)
    return text.split()


def parts(word: str) -> list[str]:
    """A word's letters and digits between marks of its start and end; long ones in overlapping parts."""
    marked = "^" + _NOT_LETTERS.sub("", word) + "$"
    if len(marked) <= _LONGEST:
        return [marked]
    return [marked[at : at + _LONGEST] for at in range(0, len(marked) - _LONGEST // 2, _LONGEST // 2)]


@functools.cache
def _places(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The places of all three-letter subsequences of a part, and their weights."""
    first, second, third = np.array([*combinations(range(length), 3)], np.intp).reshape(-1, 3).T
    return first, second, third, DECAY ** (third - first - 2.0)


def subsequences(part: str) -> dict[str, float]:
    """The three-letter subsequences of a part with their weights, summed over all places."""
    found: dict[str, float] = {}
    for first, second, third, weight in zip(*_places(len(part))):
        letters = part[first] + part[second] + part[third]
        found[letters] = found.get(letters, 0.0) + float(weight)
    return found


def to_itself(letters: np.ndarray) -> np.ndarray:
    """The kernel of each row of letters to itself, before any division; rows have three letters or more.

    Subsequences grow letter by letter: ``ending`` has, for each pair of places with the same letter, the weight of
    all equal subsequences that end there, and ``gaps`` lets them go on after any number of skipped letters.
    """
    places = np.arange(letters.shape[1])
    skipped = places[None, :] - places[:, None] - 1
    gaps = np.where(skipped >= 0, DECAY ** np.maximum(skipped, 0), 0.0)
    same = (letters[:, :, None] == letters[:, None, :]).astype(float)
    ending = same
    for _ in range(2):
        ending = same * (gaps.T @ ending @ gaps)
    return ending.sum(axis=(1, 2))


class Landmarks:
    """The kernel between words and fixed landmarks: from 0 to 1, which only the landmark itself has."""

    def __init__(self, landmarks: list[str]):
        self.names = landmarks
        letters = {letter: code for code, letter in enumerate(sorted({*"".join(landmarks)}), 1)}
        self._codes = np.zeros(max(map(ord, letters), default=0) + 2, np.intp)  # 0: in no landmark
        self._codes[[*map(ord, letters)]] = [*letters.values()]
        of_landmark = [subsequences(landmark) for landmark in landmarks]
        known = {found: n for n, found in enumerate(sorted({found for own in of_landmark for found in own}), 1)}
        pairs = {pair: n for n, pair in enumerate(sorted({found[:2] for found in known}), 1)}
        self._pairs = np.zeros((len(letters) + 1,) * 2, np.intp)
        self._triples = np.zeros((len(pairs) + 1, len(letters) + 1), np.intp)
        for pair, n in pairs.items():
            self._pairs[letters[pair[0]], letters[pair[1]]] = n
        for found, n in known.items():
            self._triples[pairs[found[:2]], letters[found[2]]] = n
        # The landmarks that have a subsequence follow each other, with its share in each one's kernel.
        shares: list[list[tuple[int, float]]] = [[] for _ in range(len(known) + 1)]
        for place, own in enumerate(of_landmark):
            size = sum(weight**2 for weight in own.values())
            for found, weight in own.items():
                shares[known[found]].append((place, weight / size**0.5))
        self._sizes = np.array([*map(len, shares)])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._places = np.array([place for own in shares for place, _ in own], np.intp)
        self._shares = np.array([share for own in shares for _, share in own])

    def near(self, some: list[str]) -> np.ndarray:
        """The kernel of each part to every landmark."""
        near = np.zeros((len(some), len(self.names)))
        by_length: dict[int, list[int]] = {}
        for row, part in enumerate(some):
            by_length.setdefault(len(part), []).append(row)
        for length, rows in by_length.items():
            first, second, third, weight = _places(length)
            step = max(1, _AT_ONCE // max(1, len(weight)))
            for at in range(0, len(rows) if len(weight) else 0, step):
                these = np.array(rows[at : at + step])
                text = "".join([some[row] for row in these]).encode("utf-32-le", "surrogatepass")
                letters = np.frombuffer(text, "<u4").reshape(-1, length)
                codes = self._codes[np.minimum(letters, len(self._codes) - 1)]
                found = self._triples[self._pairs[codes[:, first], codes[:, second]], codes[:, third]]
                row, place = np.nonzero(found)
                found = found[row, place]
                sizes = self._sizes[found]
                share = np.arange(sizes.sum()) + np.repeat(self._starts[found] - np.cumsum(sizes) + sizes, sizes)
                cell = np.repeat(row * len(self.names), sizes) + self._places[share]
                shared = self._shares[share] * np.repeat(weight[place], sizes)
                of_landmarks = np.bincount(cell, shared, len(these) * len(self.names)).reshape(len(these), -1)
                near[these] = of_landmarks / np.sqrt(to_itself(letters))[:, None]
        return near**SHARPNESS

    def of_words(self, some: list[str]) -> np.ndarray:
        """The kernel of each word to every landmark, summed over its parts."""
        own = [parts(word) for word in some]
        starts = np.cumsum([0, *map(len, own)])[:-1]
        near = self.near([part for found in own for part in found])
        return np.add.reduceat(near, starts) if some else near


def _candidates(text: str) -> set[str]:
    """The whole words of a text and their beginnings, marked like the parts of words."""
    own = {_NOT_LETTERS.sub("", word) for word in words(text.lower())} - {""}
    return {part for word in own for part in parts(word)} | {"^" + word[:size] for word in own for size in STEMS if len(word) >= size}


def choose_landmarks(texts: list[str], labels: list[int]) -> list[str]:
    """Words and word beginnings that together cover the toxic texts and hardly occur in others, and common ones."""
    n_toxic, n_other = max(1, sum(labels)), max(1, len(labels) - sum(labels))
    least = max(3, n_toxic // 200)
    toxic = Counter(part for text, label in zip(texts, labels) if label for part in _candidates(text))
    toxic = {part: n for part, n in toxic.items() if n >= least}  # the others are not worth their memory
    other = Counter(part for text, label in zip(texts, labels) if not label for part in _candidates(text) & toxic.keys())
    telling = {part for part, n in toxic.items() if n / n_toxic > 50 * other[part] / n_other}
    open_texts = [[_candidates(text) & telling, COVERED] for text, label in zip(texts, labels) if label]
    chosen: list[str] = []
    while len(chosen) < TOXIC_LANDMARKS:
        left = Counter(stem for found, _ in open_texts for stem in found)
        best = max(left, key=lambda stem: (left[stem] - 10 * n_toxic * other[stem] / n_other, len(stem), stem), default="")
        if left[best] < least:
            break
        chosen.append(best)
        for text in open_texts:
            if best in text[0]:
                text[0] = {stem for stem in text[0] if not (stem.startswith(best) or best.startswith(stem))}
                text[1] -= 1
        open_texts = [text for text in open_texts if text[1]]
    return chosen + [stem for stem, _ in other.most_common(COMMON_LANDMARKS) if stem not in chosen]


def nystroem(kernel: np.ndarray) -> np.ndarray:
    """Maps kernels to the landmarks to features whose products are the kernel: its inverse square root."""
    values, vectors = np.linalg.eigh(kernel)
    large = values > 1e-6 * values.max()
    return vectors[:, large] / np.sqrt(values[large]) @ vectors[:, large].T


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """The weights and intercept of a linear machine with squared hinge loss, by Newton's method; y is 1 or -1."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        weighted = x[active] * weight[active, None]
        new = np.linalg.solve(penalty + weighted.T @ x[active], weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Landmarks, each landmark's weight, the intercept, and the slope and shift from margin to score."""

    landmarks: Landmarks
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        self._known: dict[str, float] = {}

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """The machine's value of each text."""
        known = self._known
        if len(known) > _MOST_KEPT:
            known.clear()
        own = [set(words((text or "").lower())) for text in texts]
        new = list({word for found in own for word in found if word not in known})
        for at in range(0, len(new), _WORDS_AT_ONCE):
            some = new[at : at + _WORDS_AT_ONCE]
            known.update(zip(some, (self.landmarks.of_words(some) @ self.weights).tolist()))
        margins = np.array([sum(map(known.__getitem__, found)) for found in own]) + self.intercept
        for word in new:
            if len(word) > _LONGEST:
                del known[word]
        return margins

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1 for each text; a null or empty one scores as one without a telling word."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -50, 50)))

    def score(self, text: str | None) -> float:
        """The score of one text."""
        return float(self.scores([text])[0])


def _near(texts: list[str], landmarks: Landmarks) -> np.ndarray:
    """The kernel of each text to every landmark, summed over its different words."""
    near = np.zeros((len(texts), len(landmarks.names)))
    for first in range(0, len(texts), 100):
        own = [set(words(text.lower())) for text in texts[first : first + 100]]
        known = list(set().union(*own))
        for at in range(0, len(known), _WORDS_AT_ONCE):
            some = known[at : at + _WORDS_AT_ONCE]
            place, of_word = {word: n for n, word in enumerate(some)}, landmarks.of_words(some)
            for row, found in enumerate(own, first):
                near[row] += of_word[[place[word] for word in found if word in place]].sum(axis=0)
    return near


def learn(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fits a model to texts labelled 1 (toxic) or 0."""
    landmarks = Landmarks(choose_landmarks(texts, labels))
    if not landmarks.names or len(set(labels)) < 2:
        return ToxicityModel(Landmarks([]), np.zeros(0), -1.0)
    near, y = _near(texts, landmarks), np.where(np.array(labels) == 1, 1.0, -1.0)
    to_features = nystroem(landmarks.near(landmarks.names))
    w = fit_svm(near @ to_features, y, np.where(y > 0, (y < 0).sum() / (y > 0).sum() / 10, 1.0))
    weights, intercept = to_features @ w[:-1], float(w[-1])
    slope, shift = _calibrate(near @ weights + intercept, np.array(labels, float))
    return ToxicityModel(landmarks, weights, intercept, slope, shift)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through labelled margins, by Newton's method."""
    x, w = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (labels - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def with_score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of ``text`` as one more column. All rows and columns are kept.

    No column may have the new name yet; :func:`~lexridge.llm.encoding.free_name` finds one.
    """

    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few landmarks; a process keeps its word scores

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
