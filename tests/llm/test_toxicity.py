"""The string kernel of the toxicity scores against a count of all subsequences. Words are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lexridge.llm.toxicity import DECAY, SHARPNESS, Landmarks, nystroem, parts
from lexridge.llm.training import labelled_texts

WORDS = ["idiot", "idxiot", "idioidioidio", "stupid", "hello", "a", "é", "1234567890" * 5]


def weights(part: str) -> dict[str, float]:
    found: dict[str, float] = {}
    for places in combinations(range(len(part)), 3):
        letters = "".join(part[place] for place in places)
        found[letters] = found.get(letters, 0.0) + DECAY ** (places[2] - places[0] - 2)
    return found


def kernel(one: str, other: str) -> float:
    of_one, of_other = weights(one), weights(other)
    product = lambda a, b: sum(weight * b.get(letters, 0.0) for letters, weight in a.items())
    return (product(of_one, of_other) / (product(of_one, of_one) * product(of_other, of_other)) ** 0.5) ** SHARPNESS


def test_kernel_equals_a_count_of_all_subsequences():
    landmarks = ["^idiot$", "^idio", "^stupid$", "^the$"]
    expected = [[sum(kernel(part, landmark) for part in parts(word)) for landmark in landmarks] for word in WORDS]
    assert np.allclose(Landmarks(landmarks).of_words(WORDS), expected)
    near = Landmarks(landmarks).of_words(["idiot", "idxiot", "idioidioidio"])[:, 0]
    assert np.isclose(near[0], 1) and near[0] > near[1] > near[2]


def test_nystroem_features_have_the_kernel_as_their_product():
    landmarks = Landmarks(["^idiot$", "^idio", "^stupid$", "^the$"])
    between = landmarks.near(landmarks.names)
    features = between @ nystroem(between)
    assert np.allclose(features @ features.T, between)


def test_texts_are_not_shuffled_for_their_labels(spark):
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(200)] + [(7, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(150)] + [(8, 1), (9, None)], "doc_id long, toxic int")
    found = labelled_texts(docs, labels, "toxic", {1: 1000, 0: 1000})
    assert sorted(tuple(row) for row in found.collect()) == sorted((f"text {n}", int(n % 4 == 0)) for n in range(150))
    few = labelled_texts(docs, labels, "toxic", {1: 10, 0: 0}).groupBy("label").agg(F.count("*")).collect()
    assert [row[0] for row in few] == [1] and 2 <= few[0][1] <= 25
