"""Passages that repeat themselves: stretches of words with a period, found as maximal pairs.

Two places of a text from which the same words follow are a maximal pair if neither the words before nor the
words after them agree. Where the places are closer to each other than the words in common are long, the
pair spans a stretch that repeats itself, and no neighbouring word extends it. The pairs come from the tree of
common prefixes of all suffixes, built from the bottom up. Each of its intervals holds its places in order,
and each place belongs to the class of its left word; when intervals join, only neighbours of different
classes can be such a pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import CASED_VALUES, annotated, as_bytes, words_of

RUNS = "array<struct<start:long, length:long, period:long>>"


class Settings(NamedTuple):
    """The fewest words of a run, and how often its period fits into it at least (2 or more)."""

    length: int = 6
    times: int = 4

    @property
    def common(self) -> int:
        """The fewest words that follow both places of a pair which spans a run."""
        return min(max(self.length - q, (self.times - 1) * q) for q in range(1, self.length + 1))


class Suffixes(NamedTuple):
    """Places in the order of the words that follow them, and how many of these each shares with the place before it."""

    place: np.ndarray
    common: np.ndarray


def sorted_suffixes(words: np.ndarray, end: np.ndarray, least: int) -> Suffixes:
    """All places that share least words or more with another, by prefix doubling.

    words: numbers that tell words of different texts apart, too. end: for each word, the end of its text.
    """
    _, kind, count = np.unique(words, return_inverse=True, return_counts=True)
    # A rank is the number of places before the first one with the same words, so it holds while others are parted.
    rank = (np.cumsum(count) - count)[kind]
    tied, levels, width = np.flatnonzero(count[kind] > 1), [rank], 1
    shared = tied if least < 2 else None
    while len(tied):
        ahead = tied + width
        then = np.where(ahead < end[tied], rank[np.minimum(ahead, len(rank) - 1)] + 1, 0)
        order = np.lexsort((then, rank[tied]))
        tied, then = tied[order], then[order]
        old = np.append(True, np.diff(rank[tied]) != 0)
        new = old | np.append(True, np.diff(then) != 0)
        at = np.arange(len(tied))
        moved = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(old, at, 0))
        rank = rank.copy()
        rank[tied] += moved
        tied = tied[~(new & np.append(new[1:], True))]
        levels.append(rank)
        width *= 2
        # Later widths only part these places further.
        if shared is None and 2 * width > least:
            shared = tied
    if shared is None or not len(shared):
        return Suffixes(np.zeros(0, np.int64), np.zeros(0, np.int64))
    place = shared[np.argsort(rank[shared])]
    common = np.zeros(len(place), np.int64)
    one, two = place[:-1].copy(), place[1:].copy()
    for level in reversed(range(len(levels))):
        inside = (one < end[place[:-1]]) & (two < end[place[1:]])
        same = np.flatnonzero(inside)[levels[level][one[inside]] == levels[level][two[inside]]]
        one[same] += 1 << level
        two[same] += 1 << level
    common[1:] = one - place[:-1]
    return Suffixes(place, common)


def near_enough(suffixes: Suffixes, settings: Settings) -> list[tuple[int, int]]:
    """The stretches of the suffix order that share enough words, and hold two places near enough for a run."""
    place, common = suffixes
    if not len(place):
        return []
    opens = common < settings.common
    opens[0] = True
    group = np.cumsum(opens) - 1
    first = np.flatnonzero(opens)
    order = np.lexsort((place, group))
    gap = np.append(np.iinfo(np.int64).max, np.diff(place[order]))
    gap[first] = np.iinfo(np.int64).max // settings.times
    nearest = np.minimum.reduceat(gap, first)
    most = np.maximum.reduceat(np.where(opens, 0, common), first)
    use = np.flatnonzero(most >= (settings.times - 1) * nearest)
    last = np.append(first[1:], len(place))
    return list(zip(first[use].tolist(), last[use].tolist(), strict=True))


def maximal_pairs(place: list[int], common: list[int], left: list[int], settings: Settings) -> dict[tuple[int, int], int]:
    """Runs (start, length) and their smallest period, from one stretch of the suffix order.

    left: the class of the word before each place, by place; places without one have classes of their own.
    """
    found: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, depth: int) -> None:
        period = b - a
        if period * (settings.times - 1) <= depth and period + depth >= settings.length and left[a] != left[b]:
            run = a, period + depth
            found[run] = min(period, found.get(run, period))

    def join(some: deque[int], more: deque[int], depth: int) -> deque[int]:
        """The places of two parts of an interval in one; nearest neighbours from different parts are right-maximal."""
        if len(more) > len(some):
            some, more = more, some

        def spot(x: int) -> int:
            return 0 if x < some[0] else len(some) if x > some[-1] else bisect_left(some, x)

        for x in more:
            at = spot(x)
            if at:
                pair(some[at - 1], x, depth)
            if at < len(some):
                pair(x, some[at], depth)
        for x in more:
            some.insert(spot(x), x)
        return some

    open_: list[tuple[int, deque[int]]] = []
    part = deque(place[:1])
    for x, depth in zip([*place[1:], -1], [*common[1:], 0], strict=True):
        while open_ and open_[-1][0] > depth:
            inner, places = open_.pop()
            part = join(places, part, inner)
        if open_ and open_[-1][0] == depth:
            part = join(open_.pop()[1], part, depth)
        open_.append((depth, part))
        part = deque([x])
    return found


def runs_of(texts: pa.Array, settings: Settings) -> list[list[dict[str, int]]]:
    """The runs of each text, by start, then period."""
    words = words_of(as_bytes(texts), CASED_VALUES)
    out: list[list[dict[str, int]]] = [[] for _ in texts]
    if not len(words.hash):
        return out
    first = np.searchsorted(words.text, np.arange(len(texts) + 1))
    kinds = np.unique(words.hash, return_inverse=True)[1]
    suffixes = sorted_suffixes(words.text * (int(kinds.max()) + 1) + kinds, first[words.text + 1], settings.common)
    left = np.append(-1, kinds[:-1])
    starts = first[:-1][first[:-1] < len(left)]
    left[starts] = -1 - np.arange(len(starts))
    for a, b in near_enough(suffixes, settings):
        place = suffixes.place[a:b]
        text = int(words.text[place[0]])
        base = int(first[text])
        runs = maximal_pairs((place - base).tolist(), suffixes.common[a:b].tolist(), left[base : first[text + 1]], settings)
        out[text].extend({"start": s, "length": n, "period": q} for (s, n), q in runs.items())
    return [sorted(runs, key=lambda r: (r["start"], r["period"])) for runs in out]


def collapsed(text: str | None, runs: list[dict[str, int]]) -> bytes:
    """The words of a text, joined by one space, with a single period left of each run."""
    words = (text or "").encode().split()
    if runs:
        gone = np.zeros(len(words), bool)
        for r in runs:
            gone[r["start"] + r["period"] : r["start"] + r["length"]] = True
        words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
    return b" ".join(words)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """For each row its key, runs (start, length, period; in words from 0) and the collapsed text.

    A run is a stretch of words in which words one period apart are equal, that no neighbouring word extends and
    that has settings.length words and settings.times periods or more. Runs may overlap. Each text is judged by
    itself, so repeated rows give repeated results; null and empty texts have no run and an empty collapsed text.
    """

    def compute(texts: pa.Array) -> list:
        runs = runs_of(texts, settings)
        return [runs, [collapsed(t, r) for t, r in zip(texts.to_pylist(), runs, strict=True)]]

    return annotated(docs, text, f"runs {RUNS}, collapsed string", compute, [key])


def summarised(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The result of find_runs in one flat row each: how many runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("size"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    rows = found.withColumn("longest", longest)
    length = -F.col("longest.size")
    return rows.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
