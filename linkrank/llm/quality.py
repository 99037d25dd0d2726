"""Quality filtering by a log-likelihood ratio of hashed n-grams, after simple counting rules.

Two multinomials over hashed words and word pairs, one of trusted texts and one of the whole corpus,
give each bucket a weight. A text's score is the mean weight of its n-grams, and every text at or above
the threshold is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import BLANK, CASED_VALUES, Words, annotated, as_bytes, shingled, slices, words_of

BUCKETS = 1 << 16
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text of each."""
    pairs, at = shingled(words, 2)
    return (np.concatenate([words.hash, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([words.text, words.text[at]])


def ngram_weights(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", trusted: str = "quality", sample: int = 20_000) -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted texts against all texts.

    The trusted texts are at most sample rows whose label is 1, chosen by a hash of their key; the other
    side counts every n-gram of every text. Without trusted texts all weights are 0.
    """
    chosen = labels.where(F.col(trusted) == 1).select(F.col(key).alias("trusted key")).distinct().orderBy(F.xxhash64("trusted key"), "trusted key").limit(sample)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), F.col("key") == F.col("trusted key"), "left").select("text", F.col("trusted key").isNotNull().alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "text"):
            buckets, of = ngram_buckets(words_of(as_bytes(part["text"])))
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[part["trusted"].to_numpy(zero_copy_only=False)[of]], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])], names=["bucket", "everywhere", "in_trusted"])

    counts = np.zeros((2, BUCKETS))
    for b, n, m in rows.mapInArrow(count, "bucket long, everywhere long, in_trusted long").groupBy("bucket").agg(F.sum("everywhere"), F.sum("in_trusted")).collect():
        counts[:, b] = n, m
    everywhere, good = counts
    if not good.sum():
        return np.zeros(BUCKETS)
    raw = (everywhere + 0.5) / (everywhere.sum() + 0.5 * BUCKETS)
    return np.log((good + 100 * raw) / (good.sum() + 100) / raw)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, texts: int) -> np.ndarray:
    """For each text, its words that stand in a three-word window found twice or more in it."""
    windows, at = shingled(words, 3)
    _, which, n = np.unique(windows ^ (words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    again = at[n[which] > 1]
    inside = np.zeros(len(words.hash), bool)
    for i in range(3):
        inside[again + i] = True
    return np.bincount(words.text[inside], minlength=texts)


def judge(docs: DataFrame, weights: np.ndarray, threshold: float, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add counts, score and verdict to every row, from its whole text.

    A text with under 50 words, or more than half of them in repeated three-word windows, fails the base
    rules whatever its score. Null counts as empty: no words, score 0, not kept.
    """
    weights = weights.astype(np.float32)

    def compute(texts: pa.Array) -> list:
        data = as_bytes(texts)
        words, n = words_of(data, CASED_VALUES, BLANK), len(texts)
        points = np.append(0, np.cumsum((data.data & 0xC0) != 0x80))
        symbols = np.append(0, np.cumsum(SYMBOL[data.data]))[data.bounds]
        buckets, of = ngram_buckets(words_of(data))
        n_words = np.bincount(words.text, minlength=n)
        chars = np.bincount(words.text, points[words.end] - points[words.start], n).astype(np.int64)
        score = np.bincount(of, weights[buckets], n) / np.maximum(1, np.bincount(of, minlength=n))
        again = repeated_words(words, n)
        failed = (n_words < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * n_words)
        return [n_words, chars, np.diff(symbols), [repeated_lines(t or "") for t in texts.to_pylist()], again, failed, score, ~failed & (score >= threshold)]

    return annotated(docs, text, COUNTS, compute, keep)
