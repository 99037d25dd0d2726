"""Language-model scoring with a hidden Markov model.

Words fall into classes by hash. Latent states emit classes, and a class emits its words by their corpus
counts, so every word of any vocabulary has a probability while the trained part keeps its size.
Baum-Welch counts are summed over all partitions in each round of training; a scaled forward recursion
then gives the exact likelihood of each whole text. Word counts stay a distributed table: frequent words
are looked up in the tasks, all others meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import annotated, as_bytes, slices, words_of, written

#: Stands for the end of a text, which counts as a token; its class is its own.
END = np.uint64(0)
SEGMENT = 64
#: How much likelier than a change of state its persistence is at first: topics and languages last.
STAY = 20


class Settings(NamedTuple):
    """Latent states, word classes (a power of two), rounds of training, and the most words to send to every task."""

    states: int = 6
    classes: int = 4096
    rounds: int = 3
    frequent: int = 1 << 20


class Model(NamedTuple):
    """Chances of first states, of next states, and of classes by state (the last class is the end)."""

    first: np.ndarray
    following: np.ndarray
    emitted: np.ndarray


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, END after each text, and where each text's tokens begin and end."""
    words = words_of(as_bytes(texts))
    bounds = np.append(0, np.cumsum(np.bincount(words.text, minlength=len(texts)) + 1)).astype(np.int64)
    out = np.full(bounds[-1], END)
    out[np.arange(len(words.hash)) + words.text] = np.where(words.hash == END, np.uint64(1), words.hash)
    return out, bounds


def classes_of(tokens: np.ndarray, n: int) -> np.ndarray:
    return np.where(tokens == END, n, (tokens % np.uint64(n)).astype(np.int64))


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """(word, n): how often each token occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

        as_batch = lambda x: pa.RecordBatch.from_arrays([pa.array(x[0].view(np.int64)), pa.array(x[1])], names=["word", "n"])
        for part in slices(batches, "text"):
            held.append(np.unique(tokens_of(part["text"])[0], return_counts=True))
            if sum(len(w) for w, _ in held) > 4_000_000:
                held = [merged()]
                if len(held[0][0]) > 2_000_000:
                    yield as_batch(held.pop())
        if held:
            yield as_batch(merged())

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def expected(model: Model, seen: np.ndarray) -> list[np.ndarray]:
    """Baum-Welch counts over segments of classes, one a row: first states, transitions, emissions."""
    seen = np.ascontiguousarray(seen.T)
    chance = np.ascontiguousarray(model.emitted.T)[seen]
    held, scale = np.empty_like(chance), np.empty(seen.shape)
    for t, now in enumerate(chance):
        now = now * (held[t - 1] @ model.following if t else model.first)
        scale[t] = now @ np.ones(len(model.first))
        held[t] = now / scale[t][:, None]
    chance /= scale[:, :, None]
    back, moves = np.ones_like(held[0]), np.zeros_like(model.following)
    for t in range(len(seen) - 1, -1, -1):
        ahead = back * chance[t]
        held[t] *= back
        if t:
            # held[t - 1] is still the forward part.
            moves += held[t - 1].T @ ahead
            back = ahead @ model.following.T
    emitted = [np.bincount(seen.ravel(), held[:, :, k].ravel(), model.emitted.shape[1]) for k in range(len(model.first))]
    return [held[0].sum(axis=0), moves * model.following, np.array(emitted)]


def train(docs: DataFrame, text: str, class_counts: np.ndarray, settings: Settings) -> Model:
    """Fit the model to all texts, taken as one stream of tokens cut into segments of equal length."""
    draw = np.random.default_rng(0)
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    k, c = settings.states, settings.classes + 1
    model = Model(np.full(k, 1 / k), norm(np.eye(k) * k * STAY + draw.random((k, k))), norm((class_counts + 1) * draw.gamma(2.0, size=(k, c))))
    rows = docs.select(F.col(text).cast("string").alias("text"))
    for _ in range(settings.rounds):

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros_like(x) for x in model]
            for part in slices(batches, "text"):
                seen = classes_of(tokens_of(part["text"])[0], settings.classes)
                whole = len(seen) // SEGMENT * SEGMENT
                for segments in (seen[:whole].reshape(-1, SEGMENT), seen[whole:].reshape(1, -1)):
                    if segments.size:
                        sums = [a + b for a, b in zip(sums, expected(model, segments), strict=True)]
            flat = np.concatenate([x.ravel() for x in sums])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "n"])

        sums = np.full(k + k * k + k * c, 0.01)
        for at, n in rows.mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
            sums[at] += n
        model = Model(norm(sums[:k]), norm(sums[k : k + k * k].reshape(k, k)), norm(sums[k + k * k :].reshape(k, c)))
    return model


def log_likelihoods(model: Model, seen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of the chance of each text's classes, by the scaled forward recursion over all texts at once."""
    order = np.argsort(np.diff(bounds))[::-1]
    starts, lengths = bounds[:-1][order], np.diff(bounds)[order]
    total, chance = np.zeros(len(order)), model.emitted.T
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left").tolist()
    now = np.tile(model.first, (len(order), 1))
    for t, n in enumerate(running):
        now = (now[:n] if t == 0 else now[:n] @ model.following) * chance[seen[starts[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def score_texts(docs: DataFrame, train_rows, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Score every whole text: key, n_tokens, n_known, train_tokens, base_score, score.

    Counts and model come from the rows that train_rows selects. base_score is the smoothed unigram log10
    probability, score that of the model. A null or empty text is the end token alone; repeated rows stay
    repeated. With no training rows all tokens are unknown.
    """
    learned = docs.where(train_rows)
    counts = written(word_counts(learned, text))
    by_class = np.zeros((2, settings.classes + 1))
    word_class = F.when(F.col("word") == 0, settings.classes).otherwise(F.pmod("word", F.lit(settings.classes)))
    for c, n, v in counts.groupBy(word_class.alias("c")).agg(F.sum("n"), F.count("*")).collect():
        by_class[:, int(c)] = n, v
    n_all, v_all = (int(x) for x in by_class.sum(axis=1))
    model = train(learned, text, by_class[0], settings)
    # A class gives each of its words, and all unknown ones together, their smoothed share.
    within = np.log10(by_class[0] + 0.5 * (by_class[1] + 1))

    # Frequent words: those above the smallest count that few enough words reach.
    size = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for r in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("size")).collect():
        held += r.words
        if held > settings.frequent:
            break
        least = r.n
    frequent = counts.where(F.col("n") >= least if least else F.lit(False)).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, logs = np.append(words[order], np.uint64(2**64 - 1)), np.append(np.log10(frequent["n"].to_numpy()[order] + 0.5), 0.0)

    def compute(texts: pa.Array) -> list:
        tokens, bounds = tokens_of(texts)
        at = np.searchsorted(words, tokens)
        known = (words[at] == tokens) & (at < len(words) - 1)
        sums = lambda x: np.add.reduceat(x, bounds[:-1]) if len(x) else np.zeros(0)
        seen = classes_of(tokens, settings.classes)
        rare = tokens[~known].view(np.int64)
        where = np.append(0, np.cumsum(~known))[bounds]
        return [np.diff(bounds), sums(known.astype(np.int64)), sums(logs[at] * known), log_likelihoods(model, seen, bounds) - sums(within[seen]), pa.ListArray.from_arrays(pa.array(where, pa.int32()), pa.array(rare))]

    first = written(annotated(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "n_tokens long, known long, logs double, model double, rare array<long>", compute, ["key"]).withColumn("row", F.monotonically_increasing_id()))
    looked_up = first.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least if least else F.lit(True)), "word", "left")
    rest = looked_up.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    logs_of_all = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return first.join(rest, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (logs_of_all - F.col("n_tokens") * math.log10(n_all + 0.5 * (v_all + 1))).alias("base_score"), (logs_of_all + F.col("model")).alias("score"))
