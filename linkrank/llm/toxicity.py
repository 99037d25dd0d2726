"""Toxicity scoring: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term keeps all but the telling coordinates at
exactly zero, so the fitted model is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import BASE, BYTE_VALUES, PUNCTUATION, annotated, as_bytes, scrambled, shingled, slices, words_of

DIMENSIONS = 1 << 20


class Settings(NamedTuple):
    """Learning rate alpha / (beta + root of summed squared gradients), penalties l1 and l2, passes over the sample."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    epochs: int = 2
    sample: int = 16_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct coordinates of each text, and where each text's begin and end: words, pairs, and pairs around a word."""
    words = words_of(as_bytes(texts), BYTE_VALUES, PUNCTUATION)
    pairs, at = shingled(words, 2)
    around = np.flatnonzero(words.text[:-2] == words.text[2:])
    skips = scrambled(words.hash[around] * np.uint64(BASE) ^ scrambled(words.hash[around + 2]))
    of = np.concatenate([words.text, words.text[at], words.text[around]])
    both = np.unique(of * DIMENSIONS + (np.concatenate([words.hash, pairs, skips]) % np.uint64(DIMENSIONS)).astype(np.int64))
    return both % DIMENSIONS, np.searchsorted(both, np.arange(len(texts) + 1) * DIMENSIONS)


def fit(examples: list[tuple[np.ndarray, int]], settings: Settings) -> dict[int, float]:
    """FTRL-proximal over the examples in a fixed shuffled order; the weights that are not zero, intercept at -1."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == DIMENSIONS, 0.0, settings.l1)
        return -(z[at] - np.sign(z[at]) * l1) * (np.abs(z[at]) > l1) / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)).tolist():
            at, label = examples[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += slope * slope
    used = np.flatnonzero((np.abs(z) > settings.l1) | (np.arange(DIMENSIONS + 1) == DIMENSIONS))
    return {int(i) if i < DIMENSIONS else -1: float(w) for i, w in zip(used, weights(used), strict=True)}


def train(docs: DataFrame, labels: DataFrame, train_rows: Column, key: str = "doc_id", text: str = "text", label: str = "toxic", settings: Settings = Settings()) -> dict[int, float]:
    """Fit on labelled texts among the rows that train_rows (over the key) selects.

    The sample is bounded: at most settings.sample labelled keys, chosen by a hash of the key, are learned
    from, in one task. Repeated rows of a key count once each. Without labelled texts the model is empty.
    """
    chosen = labels.where(train_rows & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct().orderBy(F.xxhash64("key"), "key", "label").limit(settings.sample)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key").select("key", "text", "label")

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            at, bounds = features(part["text"])
            yield pa.RecordBatch.from_arrays([part["key"].cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(at, pa.int32())), part["label"]], names=["key", "at", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(k or "", x.values.to_numpy(), y) for b in batches for k, x, y in zip(b["key"].to_pylist(), b["at"], b["label"].to_pylist(), strict=True)]
        found.sort(key=lambda x: (x[0], x[2], len(x[1])))
        model = fit([(np.append(x, DIMENSIONS), y) for _, x, y in found], settings) if found else {}
        yield pa.RecordBatch.from_arrays([pa.array(model.keys(), pa.int64()), pa.array(model.values(), pa.float64())], names=["at", "weight"])

    one = rows.mapInArrow(coordinates, "key string, at array<int>, label int").repartition(1)
    return {r.at: r.weight for r in one.mapInArrow(learn, "at long, weight double").collect()}


def score(docs: DataFrame, model: dict[int, float], threshold: float = 0.3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add score, the probability that a whole text is toxic, and predicted, 1 from the threshold on.

    A null or empty text has the score of the intercept alone; an empty model scores 0.
    """
    at = np.array([k for k in model if k >= 0], np.int64)
    values = np.array([model[k] for k in at.tolist()], float)

    def compute(texts: pa.Array) -> list:
        weights = np.zeros(DIMENSIONS)
        weights[at] = values
        found, bounds = features(texts)
        sums = np.append(0, np.cumsum(weights[found]))[bounds]
        p = 1 / (1 + np.exp(-np.clip(np.diff(sums) + model.get(-1, -np.inf), -30, 30)))
        return [p, (p >= threshold).astype(np.int32)]

    return annotated(docs, text, "score double, predicted int", compute, keep)
