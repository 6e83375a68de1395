"""Logistic regression over hashed features, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.llm.tables import broadcast_if_small, saved

FEATURE_BITS = 22
BIAS = 0
SAMPLE_ROWS = 20_000


class Learner:
    """Follow-the-regularised-leader with per-coordinate rates; every feature has value 1."""

    def __init__(self, rate: float = 3.0, l1: float = 2.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros(1 << FEATURE_BITS)
        self.seen = np.zeros(1 << FEATURE_BITS)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, seen = self.pull[features], self.seen[features]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(seen)) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        """One update; ``features`` must not repeat."""
        weights = self.weights(features)
        slope = probability(weights.sum()) - label
        seen = self.seen[features]
        self.pull[features] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / self.rate * weights
        self.seen[features] += slope**2


def probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class Features(NamedTuple):
    """Feature numbers found in a group of texts, and the text that each belongs to."""

    row: np.ndarray
    number: np.ndarray


Featurise = Callable[[list[bytes | None]], Iterator[Features]]


def fold(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of 64-bit hashes."""
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def distinct_features(texts: list[bytes | None], featurise: Featurise) -> Iterator[Features]:
    """Each feature once per text.

    Texts come in order, and a long one may come in several groups; its
    features are held back until the next text begins.
    """
    held = np.zeros(0, np.int64)
    for row, number in featurise(texts):
        held = np.unique(np.concatenate((held, row.astype(np.int64) << FEATURE_BITS | number)))
        if len(held):
            ready = np.searchsorted(held, held[-1] >> FEATURE_BITS << FEATURE_BITS)
            yield Features(held[:ready] >> FEATURE_BITS, held[:ready] & (1 << FEATURE_BITS) - 1)
            held = held[ready:]
    yield Features(held >> FEATURE_BITS, held & (1 << FEATURE_BITS) - 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(place, text, label) of about ``rows`` labelled documents, or all if there are fewer.

    The choice and the order depend on doc_id alone. Only rows of ``labels``
    that pass ``usable`` and have a label are taken. The sample's ids are
    small enough to be broadcast, so texts are not shuffled for the join.
    """
    known = labels.where(usable & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    total = max(known.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    chosen = known.withColumn("place", place).where(F.col("place") < int((1 << 40) * min(1.0, rows / total)))
    ids = broadcast_if_small(saved(chosen.dropDuplicates(["doc_id"]), "sample"))
    return docs.select("doc_id", "text").join(ids, "doc_id").select("place", "text", "label")


def train(sample: DataFrame, featurise: Featurise, passes: int = 5) -> np.ndarray:
    """Weights by feature number, learned from a bounded sample (place, text, label).

    Updates are sequential, so one task reads the sample in the order of
    ``place``; it keeps feature numbers, not texts. Without any row all weights
    are 0, and every score is one half.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, examples = Learner(), []
        for batch in batches:
            labels = batch.column("label").to_pylist()
            own: list[list[np.ndarray]] = [[] for _ in labels]
            for row, number in distinct_features(batch.column("text").to_pylist(), featurise):
                cuts = np.flatnonzero(np.diff(row)) + 1
                for first, numbers in zip(np.append(0, cuts), np.split(number.astype(np.int32), cuts)):
                    if len(numbers):
                        own[row[first]].append(numbers)
            bias = np.array([BIAS], np.int32)
            examples += [(np.unique(np.concatenate([bias, *numbers])), label) for numbers, label in zip(own, labels)]
        for _ in range(passes):
            for numbers, label in examples:
                learner.learn(numbers, label)
        weights = learner.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    texts = sample.select("place", F.col("text").cast("binary").alias("text"), "label")
    ordered = texts.repartition(1).sortWithinPartitions("place", "text")
    learned = ordered.mapInArrow(learn, "feature long, weight double").toArrow()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def scores(texts: list[bytes | None], weights: np.ndarray, featurise: Featurise) -> np.ndarray:
    """Probability of label 1 for each text."""
    totals = np.full(len(texts), float(weights[BIAS]))
    for row, number in distinct_features(texts, featurise):
        totals += np.bincount(row, np.where(number == BIAS, 0, weights[number]), len(texts))
    return 1 / (1 + np.exp(-np.clip(totals, -30, 30)))


def score(docs: DataFrame, weights: np.ndarray, featurise: Featurise) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; predicted is 1 from a score of one half."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(batch.column("text").to_pylist(), model.value, featurise)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    scored = rows.mapInArrow(compute, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
