"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

Features are a text's distinct words and their beginnings, word pairs and
pairs with one word between them, hashed to 32 bits. Follow-the-regularised-
leader learning gives every feature its own rate and sets weights without
evidence to zero, so the model is small enough to broadcast.

Defined results: a text without words scores by the bias alone. Without
labelled rows of both kinds nothing is called toxic: every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import pair_hashes, read_words, slices, text_column


@dataclass(frozen=True)
class Settings:
    """Learning rate, L1 and L2 strength, and passes over the sample.

    A feature needs ``least`` sample texts; rarer ones carry no evidence.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 1.0
    passes: int = 5
    least: int = 3


# Lengths in bytes of the word beginnings that count as features, so that
# inflected and compound forms share evidence.
BEGINNINGS = (4, 5, 6, 7, 8)
# The bias is a feature that every text has.
BIAS = 0


def gram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature number (32 bits) and row of every word, its beginnings, word pair and skip pair."""
    words = read_words(column, BEGINNINGS)
    hashes, rows = words.hashes, words.rows
    grams, owners = [hashes], [rows]
    for size, beginning in zip(BEGINNINGS, words.beginnings):
        longer = words.stops - words.starts > size
        grams.append(beginning[longer] + np.uint64(size))
        owners.append(rows[longer])
    for gap in (1, 2):
        together = rows[gap:] == rows[:-gap]
        grams.append(pair_hashes(hashes[:-gap][together] + np.uint64(gap), hashes[gap:][together]))
        owners.append(rows[gap:][together])
    return np.concatenate(grams) >> np.uint64(32) | np.uint64(1), np.concatenate(owners)


def distinct_features(column: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text; a feature counts once, however often it occurs."""
    grams, rows = gram_features(column)
    present = np.unique(rows.astype(np.uint64) << np.uint64(32) | grams)
    bounds = np.searchsorted(present >> np.uint64(32), np.arange(len(column) + 1))
    present = (present & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return [present[a:b] for a, b in zip(bounds, bounds[1:])]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FollowTheLeader:
    """FTRL-proximal logistic regression over sets of feature positions."""

    def __init__(self, size: int, settings: Settings) -> None:
        self.settings = settings
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at) -> np.ndarray:
        s, sums = self.settings, self.sums[at]
        rate = (s.beta + np.sqrt(self.squares[at])) / s.alpha + s.l2
        return np.where(np.abs(sums) <= s.l1, 0.0, (np.sign(sums) * s.l1 - sums) / rate)

    def learn(self, at: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        slope = _sigmoid(weights.sum()) - label
        before = self.squares[at]
        after = before + slope * slope
        self.sums[at] += slope - (np.sqrt(after) - np.sqrt(before)) / self.settings.alpha * weights
        self.squares[at] = after


def learn_weights(texts: list[np.ndarray], labels: list[float], settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Features with non-zero weights, and the weights, from each text's distinct features."""
    known, counts = np.unique(np.concatenate(texts), return_counts=True)
    known = np.concatenate([np.array([BIAS], np.uint32), known[counts >= settings.least]])
    examples = []
    for features in texts:
        at = np.minimum(np.searchsorted(known, features), len(known) - 1)
        examples.append(np.append(at[known[at] == features], 0).astype(np.int32))
    model, order = FollowTheLeader(len(known), settings), np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in order.permutation(len(examples)):
            model.learn(examples[i], labels[i])
    weights = model.weights(slice(None))
    return known[weights != 0], weights[weights != 0]


@dataclass(frozen=True)
class Model:
    """Feature numbers in order and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of each text being toxic."""
        grams, rows = gram_features(column)
        # Most features have no weight: a small table of their low bits rules out nearly all of them.
        possible = np.zeros(1 << 20, bool)
        possible[self.features >> 12] = True
        maybe = possible[(grams >> np.uint64(12)).astype(np.int64)]
        present = np.unique(rows[maybe].astype(np.uint64) << np.uint64(32) | grams[maybe])
        features, rows = (present & np.uint64(0xFFFFFFFF)).astype(np.uint32), (present >> np.uint64(32)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        weights = np.where(self.features[at] == features, self.weights[at], 0.0)
        bias = self.weights[0] if self.features[0] == BIAS else 0.0
        return _sigmoid(np.bincount(rows, weights, len(column)) + bias)


def fit(sample: DataFrame, settings: Settings = Settings()) -> Model | None:
    """Learn from a bounded sample (doc_id, text, label).

    One task learns from the whole sample, so that rare words keep all their
    evidence. Only non-zero weights leave it.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in slices(batches, "text"):
            rows += zip(batch.column(0).to_pylist(), distinct_features(text_column(batch, "text")), batch.column(2).to_pylist())
        rows.sort(key=lambda row: row[0])
        labels = [label for _, _, label in rows]
        if {0.0, 1.0} <= set(labels):
            features, weights = learn_weights([features for _, features, _ in rows], labels, settings)
            yield pa.RecordBatch.from_arrays([pa.array(features.astype(np.int64)), pa.array(weights)], ["feature", "weight"])

    found = sample.select("doc_id", "text", "label").repartition(1).mapInArrow(train, "feature long, weight double").toPandas()
    if found.empty:
        return None
    return Model(found["feature"].to_numpy().astype(np.uint32), found["weight"].to_numpy())


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.scores(text_column(batch, "text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double")
